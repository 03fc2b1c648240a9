"""Helpers shared by the text operators: adding computed columns, stored steps, reading tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pitwall.sources.raw import table_path
from pitwall.sources.scratch import work_folder

PIECE_BYTES = 1 << 21


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Lazy scan of ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(base_dir, table))


def store(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to the session's shared checkpoint folder and read it back.

    This cuts lineage: a lost executor costs a reread, not a recomputation,
    and later readers scan only the columns they need.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], most_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``most_bytes``; a row is never split.

    Values converted to Python objects take several times their space, and a
    worker process keeps what it once took. So long texts are converted a few at a time.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_columns(rows: DataFrame, inputs: list[str], added: StructType,
                make: Callable[[], Callable[..., list[tuple]]]) -> DataFrame:
    """Append columns computed in Python from ``inputs``, keeping every other column untouched.

    ``make`` runs once per task and returns a function that takes one list per
    input column and returns one tuple of new values per row. A column of
    ``rows`` whose name clashes with an added one is replaced by it. Batches
    pass through as Arrow data, so memory is bounded by one batch.
    """
    rows = rows.drop(*added.names)
    types = [to_arrow_type(f.dataType) for f in added]
    names = added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            values = compute(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in inputs))
            new = [pa.array([v[i] for v in values], type=t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *names])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, *added.fields]))


def keep_rows(rows: DataFrame, added: list[str], annotate: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows for which ``condition`` holds after ``annotate``, with exactly their own columns.

    Columns named like one that ``annotate`` adds are set aside meanwhile.
    """
    taken = {name.lower() for name in added}
    aside = {c: f"own_{i}_{c}" for i, c in enumerate(rows.columns) if c.lower() in taken}
    kept = annotate(rows.withColumnsRenamed(aside)).where(condition)
    return kept.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in rows.columns))
