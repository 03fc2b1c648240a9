"""Contracts, freshness grading and the warehouse run log, on small hand-built tables (made up for the test)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
import tempfile

import pytest
from pitwall.sources import source_freshness


def test_freshness_grades(spark):
    as_of = dt.datetime(2027, 1, 1)
    schema = "ingestion_timestamp timestamp_ntz"
    tables = {
        "fresh": spark.createDataFrame([(as_of - dt.timedelta(hours=5, minutes=59),), (None,)], schema),
        "stale": spark.createDataFrame([(as_of - dt.timedelta(days=301),)], schema),
        "old": spark.createDataFrame([(as_of - dt.timedelta(days=366),)], schema),
        "edge": spark.createDataFrame([(as_of - dt.timedelta(days=300),)], schema),
        "empty": spark.createDataFrame([(None,)], schema),
    }
    got = {r["table_name"]: (r["age_hours"], r["freshness_status"])
           for r in source_freshness(tables, as_of).collect()}
    assert got == {"fresh": (5, "pass"), "stale": (7224, "warn"), "old": (8784, "error"), "edge": (7200, "pass"),
                   "empty": (None, "error")}


def files_of(root) -> dict[str, int]:
    """Every data file under a folder, with the time of its last change."""
    return {str(p): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}
