"""Publishing built tables: whole-table writes, contracts and the run audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

AUDIT_SCHEMA = "model_name string, row_count bigint, loaded_at timestamp_ntz"
COMPRESSION = "zstd"  # half the size of Snappy for surrogate keys, which are most of a staged table


class ContractError(ValueError):
    """A table's columns or types differ from its declared contract."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table (a folder with a ``_SUCCESS`` marker) exists at ``path``.

    Asks the path's Hadoop file system, so it works for any storage Spark can
    write to; falls back to reading the footers where that API is unavailable.
    """
    try:
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
        return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))
    except AttributeError:
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            return False
        return True


def read_table(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under ``name`` for SQL without storing it (a session temporary view)."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` whole.

    Writers must not read the same path they overwrite; incremental loads
    write each new version to a fresh location (see ``pitwall.plans.refresh``).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def conform(df: DataFrame, contract: str | StructType, name: str = "table") -> DataFrame:
    """Enforce a contract: the same column names and types, emitted in the declared order.

    Missing, extra or differently typed columns raise ``ContractError``; nothing
    is cast silently, so a change in a model surfaces before it is published.
    """
    schema = StructType.fromDDL(contract) if isinstance(contract, str) else contract
    actual = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in declared if c not in actual]
    extra = [c for c in actual if c not in declared]
    wrong = [f"{c}: {actual[c].simpleString()} != {t.simpleString()}"
             for c, t in declared.items() if c in actual and actual[c] != t]
    if missing or extra or wrong:
        raise ContractError(f"{name} breaks its contract; missing={missing} extra={extra} types={wrong}")
    return df.select(*declared)
