"""Incremental operators: marks, new rows, upsert and upsert with new columns."""

from __future__ import annotations

import datetime as dt

from pitwall.operators import high_water_mark, new_rows, upsert, upsert_new_columns
from pitwall.operators.upsert import EPOCH_MARK

T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
SCHEMA = "k bigint, v string, ingestion_timestamp timestamp_ntz"


def test_marks_and_new_rows(spark):
    target = spark.createDataFrame([(1, "a", T1), (2, "b", T2)], SCHEMA)
    assert high_water_mark(target) == T2
    assert high_water_mark(None) == EPOCH_MARK
    assert high_water_mark(target.limit(0)) == EPOCH_MARK
    source = spark.createDataFrame([(3, "c", T2), (4, "d", T3), (5, "e", None)], SCHEMA)
    assert [r["k"] for r in new_rows(source, T2).collect()] == [4]


def test_upsert_replaces_adds_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", T1), (2, "b", T1), (None, "n", T1)], SCHEMA)
    delta = spark.createDataFrame([(2, "B", T2), (3, "c", T2)], SCHEMA)
    out = sorted((r["k"] or 0, r["v"]) for r in upsert(target, delta, ["k"]).collect())
    assert out == [(0, "n"), (1, "a"), (2, "B"), (3, "c")]
    assert upsert(target, delta, ["k"]).columns == target.columns
    assert upsert(None, delta, ["k"]).count() == 2


def test_upsert_new_columns(spark):
    target = spark.createDataFrame([(1, "a", T1), (2, "b", T1)], SCHEMA)
    delta = spark.createDataFrame([(2, "B", T2, "x")], SCHEMA + ", extra string")
    out = upsert_new_columns(target, delta, ["k"])
    assert out.columns == ["k", "v", "ingestion_timestamp", "extra"]
    assert sorted((r["k"], r["extra"]) for r in out.collect()) == [(1, None), (2, "x")]


def test_replaying_a_delta_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", T1)], SCHEMA)
    delta = spark.createDataFrame([(1, "A", T2), (2, "b", T2)], SCHEMA)
    once = upsert(target, delta, ["k"])
    twice = upsert(once, delta, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_refresh_groups_rebuilds_from_full_history(spark):
    from pyspark.sql import functions as F
    from pitwall.operators import refresh_groups
    laps = spark.createDataFrame([(1, 1, 100), (1, 2, 110), (2, 1, 90)], "g bigint, lap int, ms bigint")
    stored = spark.createDataFrame([(1, 1), (2, 1)], "g bigint, n bigint")
    # group 1 received lap 2 in this load; its count must come from both laps
    changed = spark.createDataFrame([(1,)], "g bigint")
    out = refresh_groups(stored, changed, [laps], ["g"], lambda df: df.groupBy("g").agg(F.count("*").alias("n")))
    assert sorted(map(tuple, out.collect())) == [(1, 2), (2, 1)]


def test_publish_view(spark):
    from pitwall.sources import publish_view
    publish_view(spark.createDataFrame([(1,)], "k int"), "pitwall_view_test")
    assert spark.sql("SELECT count(*) FROM pitwall_view_test").first()[0] == 1


def test_null_key_parts_replace_their_stored_rows(spark):
    stored = spark.createDataFrame([(1, None, "old"), (1, 2, "old"), (2, None, "old")], "race int, lap int, v string")
    delta = spark.createDataFrame([(1, None, "new")], "race int, lap int, v string")
    expected = {(1, None, "new"), (1, 2, "old"), (2, None, "old")}
    assert {tuple(r) for r in upsert(stored, delta, ["race", "lap"]).collect()} == expected
    assert {tuple(r) for r in upsert_new_columns(stored, delta, ["race", "lap"]).collect()} == expected
