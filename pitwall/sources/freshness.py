"""Source freshness: how old is the newest loaded row of each raw table?"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from pitwall.functions.parsing import wall_clock

# Freshness thresholds, in days: warn after 300, error after 365.
WARN_DAYS = 300
ERROR_DAYS = 365


def source_freshness(tables: dict[str, DataFrame], as_of: datetime, warn_days: int = WARN_DAYS,
                     error_days: int = ERROR_DAYS, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """One row per table: newest load time, whole hours to ``as_of`` and pass / warn / error.

    Each table is reduced to one row by a global ``max`` (a partial aggregate on
    every task, so the scan reads a single column and ships one value per task).
    A table with no timestamp at all is graded ``error``.
    """
    as_of_col = wall_clock(as_of)
    rows = [
        df.agg(F.max(ts_col).alias("max_ingestion_timestamp")).select(
            F.lit(name).alias("table_name"), "max_ingestion_timestamp")
        for name, df in tables.items()
    ]
    newest = reduce(DataFrame.unionByName, rows)
    micros = F.unix_micros(as_of_col.cast("timestamp")) - F.unix_micros(
        F.col("max_ingestion_timestamp").cast("timestamp"))
    age_hours = F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") > error_days * 24, "error")
              .when(F.col("age_hours") > warn_days * 24, "warn")
              .otherwise("pass"))
    return (newest.withColumn("age_hours", age_hours)
            .withColumn("freshness_status", status)
            .select("table_name", "max_ingestion_timestamp", "age_hours", "freshness_status"))
