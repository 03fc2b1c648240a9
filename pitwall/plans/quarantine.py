"""Building from sound raw rows only, with all others set aside in a quarantine table.

Every raw row is held against the checks declared for its table. A row whose
parent was rejected is rejected too, so tables are checked after their parents:
a race without a known circuit takes its results, laps and stops with it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.operators.checks import check_unique
from pitwall.plans.build import full_build
from pitwall.plans.models import RaceModels
from pitwall.plans.quality import source_check_plan
from pitwall.sources.scratch import work_folder
from pitwall.sources.tables import COMPRESSION

col = F.col
FAILED, ACCEPTED = "failed_checks", "is_accepted"

# Tables that others refer to, parents first; all remaining tables come after them.
PARENTS_FIRST = (("circuits", "race_status", "seasons", "drivers", "constructors"), ("races",))


def failed_checks(table: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed_checks``: the declared checks that each row fails, such as ``not_null(raceId)``.

    ``accepted`` has the accepted rows of the table's parents. All rows that
    share a key fail its uniqueness. Keys are looked up by joins on one column,
    which Spark broadcasts if they are small and otherwise splits where one key is frequent.
    """
    columns, failures = rows.columns, []

    def fails(check: str, column: str, when: Column) -> None:
        failures.append(F.when(when, F.lit(f"{check}({column})")))

    checked = rows
    for i, (_, check, column, parent) in enumerate(source_check_plan({table: columns})):
        if check == "not_null":
            fails(check, column, col(column).isNull())
            continue
        if check == "unique":
            keys = check_unique(rows.select(column), column)
        else:
            keys = accepted[parent[0]].withColumnRenamed(parent[1], column)
        found = f"found_{i}"
        checked = checked.join(keys.select(col(column).alias(found)), col(column) == col(found), "left")
        fails(check, column, col(found).isNotNull() if check == "unique" else col(column).isNotNull() & col(found).isNull())
    return checked.select(*columns, F.array_compact(F.array(*failures)).alias(FAILED))


def check_sources(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every raw table with ``failed_checks`` and ``is_accepted``, stored once; readers of one kind of row skip the other's files."""
    checked: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}

    def store(table: str) -> DataFrame:
        rows = failed_checks(table, raw[table], accepted).withColumn(ACCEPTED, F.size(FAILED) == 0)
        path = work_folder(spark, f"checked-{table}")
        rows.write.partitionBy(ACCEPTED).parquet(path, compression=COMPRESSION)
        return spark.read.schema(rows.schema).parquet(path)

    last = tuple(t for t in raw if not any(t in level for level in PARENTS_FIRST))
    for level in (*PARENTS_FIRST, last):
        with ThreadPoolExecutor(max_workers=8) as pool:
            checked.update(zip(level, pool.map(store, level)))
        accepted.update({t: accepted_rows(checked[t]) for t in level})
    return checked


def accepted_rows(checked: DataFrame) -> DataFrame:
    """The raw rows that passed, with their own columns."""
    return checked.where(col(ACCEPTED)).drop(FAILED, ACCEPTED)


def quarantined_rows(checked: dict[str, DataFrame]) -> DataFrame:
    """Each rejected row once: its source table, its values as JSON (NULLs included) and all checks it fails."""
    return reduce(DataFrame.unionByName, [
        rows.where(~col(ACCEPTED)).select(
            F.lit(table).alias("source_table"),
            F.to_json(F.struct(*[c for c in rows.columns if c not in (FAILED, ACCEPTED)]), {"ignoreNullFields": "false"}).alias("row_values"),
            FAILED)
        for table, rows in checked.items()])


def source_counts(checked: dict[str, DataFrame]) -> DataFrame:
    """Rows read, accepted and quarantined of every raw table; empty tables have a row too."""
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(col(ACCEPTED)).alias("accepted_rows"),
                 F.count_if(~col(ACCEPTED)).alias("quarantined_rows")).select(F.lit(table).alias("source_table"), "*")
        for table, rows in checked.items()])


def checked_build(spark: SparkSession, raw: dict[str, DataFrame], warehouse_dir: str, loaded_at: datetime) -> DataFrame:
    """Build and store every table from the accepted rows alone; returns the audit rows.

    ``raw`` needs all tables that others refer to. The same run stores
    ``quarantine`` and ``source_counts``, so tables and rejected rows always belong together.
    """
    checked = check_sources(spark, raw)
    models = RaceModels(spark, raw={table: accepted_rows(rows) for table, rows in checked.items()})
    return full_build(spark, None, warehouse_dir, loaded_at, models,
                      alongside={"quarantine": quarantined_rows(checked), "source_counts": source_counts(checked)})
