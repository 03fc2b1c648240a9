"""Reading raw tables with their declared schema (no inference, no full-file scan for types)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(base_dir: str, table: str) -> str:
    """``<base_dir>/<table>.parquet``; works for local paths and object-store URIs alike."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever the caller selects.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_sources(spark: SparkSession, base_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Lazy scans of several raw tables, by name."""
    return {t: read_source(spark, base_dir, t) for t in tables}
