"""Generic checks fire on faulty rows and stay silent on clean ones."""

from __future__ import annotations

from types import SimpleNamespace

from pitwall.operators import checks
from pitwall.plans import rules


def test_not_null_unique_and_combination(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, None), (None, None)], "k bigint, v string")
    assert checks.check_not_null(df, "k").count() == 2
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [(1, 2)]
    combos = {tuple(r) for r in checks.check_unique_combination(df, ["k", "v"]).collect()}
    assert combos == {(1, "a", 2), (None, None, 2)}
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert checks.check_unique(clean, "k").count() == 0
    assert checks.check_unique_combination(clean, ["k", "v"]).count() == 0


def test_unique_numbers_are_counted_in_runs(spark):
    """The same repeats as by comparing each combination, from a row for each run of numbers instead of each number."""
    keys = [(k, n) for k in (1, 2, None) for n in range(-9, 40)] + [(1, 7), (1, 7), (1, 8), (2, -9), (None, 0), (3, None), (3, None), (4, None)]
    df = spark.createDataFrame([*keys, (5, 2**31 - 1), (5, 2**31 - 1), (5, -2**31), (5, -2**31)], "k bigint, lap int")
    found, expected = checks.check_unique_numbers(df, ["k"], "lap", "times"), checks.check_unique_combination(df, ["k", "lap"], "times")
    assert found.dtypes == expected.dtypes
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() == 7


def test_laps_are_not_grouped_one_by_one(spark):
    laps = spark.createDataFrame([(1, 1, lap) for lap in range(80)], "raceId bigint, driverId bigint, lap int")
    plan = rules.rule_lap_grain(SimpleNamespace(raw={"lap_times": laps}))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [race_id" in plan and "lap_number" not in plan.split("Aggregate [race_id")[1].split("]")[0]


def test_relationship_and_not_in(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "s bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [r["s"] for r in checks.check_relationship(child, "s", parent, "id").collect()] == [2]
    assert [r["s"] for r in checks.check_exists_in(child, "s", parent, "id").collect()] == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert checks.check_exists_in(child, "s", with_null, "id").count() == 0
    assert checks.check_relationship(child, "s", with_null, "id").count() == 1
    empty = spark.createDataFrame([], "id bigint")
    assert checks.check_exists_in(child, "s", empty, "id").count() == 3


def test_value_checks(spark):
    df = spark.createDataFrame([(-1, 0, 121, 1949, 700000), (0, 1, 1, 1950, 600000), (None, None, None, None, None)],
                               "a int, b int, lap int, y int, ms bigint")
    assert checks.check_non_negative(df, "a").count() == 1
    assert checks.check_positive(df, "b").count() == 1
    assert checks.check_lap_range(df, "lap").count() == 1
    assert checks.check_year_range(df, "y").count() == 1
    assert checks.check_position_range(df, "b", 1, 39).count() == 1
    assert checks.check_max_ms(df, "ms", 600000).count() == 1
    assert [tuple(r) for r in checks.check_max_race_ms(df, "ms", 600000).collect()] == [(700000,)]
    assert checks.check_where(checks.check_max_ms, df, "a >= 0", "ms", 600000).count() == 0
    accepted = checks.check_accepted_values(spark.createDataFrame([("X",), ("DNF",), (None,)], "o string"), "o",
                                            ["DNF"])
    assert [tuple(r) for r in accepted.collect()] == [("X", 1)]


def test_repeated_hashes_and_texts_are_told_apart(spark):
    """Hexadecimal hashes are compared as bytes, but capitals and other texts still count as they are."""
    values = ["00ff", "00ff", "00FF", "0ff", "x", "x", "", "", None, None]
    found = checks.check_unique(spark.createDataFrame([(v,) for v in values], "k string"), "k")
    assert {tuple(r) for r in found.collect()} == {("00ff", 2), ("x", 2), ("", 2)}
    assert "unhex" in found._jdf.queryExecution().optimizedPlan().toString()
