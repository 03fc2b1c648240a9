"""The quality report lists every check once and counts the faults of made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.plans import quality
from pitwall.plans.models import RaceModels
from pitwall.sources import read_sources
from pitwall.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def reports(spark, sf0001):
    """The report on the tables as they are, and with faults put into them for the test."""
    raw = read_sources(spark, sf0001, RAW_SCHEMAS)
    standing = raw["drivers_standings"].orderBy("driverStandingsId").limit(1)
    award = raw["constructor_results"].orderBy("constructorResultsId").limit(1)
    faulted = raw | {
        "drivers_standings": raw["drivers_standings"].unionByName(standing.withColumns(
            {"driverStandingsId": F.lit(90_000_001).cast("bigint"), "raceId": F.lit(90_000_002).cast("bigint"), "points": F.lit(-1.0)})),
        "constructor_results": raw["constructor_results"].unionByName(award.withColumns(
            {"constructorResultsId": F.lit(90_000_003).cast("bigint"), "raceId": F.lit(90_000_004).cast("bigint")})).unionByName(
            award.withColumns({"constructorResultsId": F.lit(90_000_005).cast("bigint"), "raceId": F.lit(90_000_004).cast("bigint")})),
    }
    return [{(r.model_name, r.check_name, r.column_name): r for r in rows} for rows in (
        quality.quality_report(RaceModels(spark, raw=tables)).collect() for tables in (raw, faulted))]


def test_every_check_has_one_graded_row(reports):
    sound, _ = reports
    models = Counter(model for model, _, _ in sound)
    assert all(models[name] == 1 for name, _, _ in quality.RULES)
    assert all(models[name] == 1 for name, *_ in quality.CONSTRUCTOR_RULES)
    assert all(models[name] == len(rules) for name, _, rules in quality.LOGIC_CHECKS)
    for row in sound.values():
        assert row.check_status == ("pass" if row.failures == 0 else row.severity)


def test_faults_are_counted(reports):
    sound, faulted = reports
    more = {key: row.failures - sound[key].failures for key, row in faulted.items() if row.failures != sound[key].failures}
    assert more.pop(("rule_negative_points", "rule", "")) == 1
    assert more.pop(("rule_constructor_results_grain", "rule", "")) == 1
    assert set(more) <= {key for key in more if key[0] == "stg_driver_standings"}


def test_only_checks_with_a_chosen_tag_run(spark, sf0001):
    models = RaceModels(spark, sf0001)
    every = quality.checks_by_tag(models).collect()
    assert len(every) == 33 and {r["check_status"] for r in every} <= {"pass", "warn", "error"}
    chosen = quality.checks_by_tag(models, ["laps", "range_check"])
    expected = sorted(tuple(r) for r in every if r["tag"] in ("laps", "range_check"))
    assert sorted(map(tuple, chosen.collect())) == expected and len(expected) == 6
    with pytest.raises(ValueError):
        quality.checks_by_tag(models, ["lapz"])


def test_tagged_checks_read_each_raw_table_once(spark, sf0001):
    raw = read_sources(spark, sf0001)
    read = {table: spark.sparkContext.accumulator(0) for table in ("lap_times", "pit_stops", "results", "qualifying")}

    def counted(table):
        seen = read[table]

        def count(row):
            seen.add(1)
            return row
        return spark.createDataFrame(raw[table].rdd.map(count), raw[table].schema)

    found = quality.checks_by_tag(RaceModels(spark, raw=raw | {table: counted(table) for table in read})).collect()
    assert len(found) == 33
    assert {table: seen.value for table, seen in read.items()} == {table: raw[table].count() for table in read}


def test_tagged_checks_count_faults_and_missing_keys(spark, sf0001):
    models = RaceModels(spark, sf0001)
    qualified = models.qualifying_best
    # made up: sessions entered are miscounted, also for entries without ids
    models.qualifying_best = qualified.withColumn("qualifying_sessions_entered", F.lit(9)).unionByName(
        qualified.limit(1).withColumns({"qualify_id": F.lit(None).cast("bigint"), "qualifying_sessions_entered": F.lit(9)}))
    found = quality.checks_by_tag(models, ["qualifying"]).where("check_name = 'sessions_entered'").collect()
    assert [tuple(r) for r in found] == [("qualifying", "sessions_entered", qualified.count() + 1, "error", "error")]
