"""Comparing a Spark result with a DuckDB result, row for row, ignoring order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import RAW_TABLES


def duck_rows(sql: str, raw_dir: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, duck_cols, duck_data, name=""):
    assert spark_df.columns == list(duck_cols), f"{name}: columns {spark_df.columns} != {duck_cols}"
    a = normalize(spark_df.collect())
    b = normalize(duck_data)
    assert len(a) == len(b), f"{name}: {len(a)} rows in Spark, {len(b)} in DuckDB"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{name}: {len(diffs)} rows differ, first {diffs[:2]}"
