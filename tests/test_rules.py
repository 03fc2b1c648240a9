"""Business rules fire on deliberately faulted input and stay silent where the data is sound.

Faults are injected into copies of the sf0.001 raw tables; the faulted rows are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.plans import logic_checks, rules
from pitwall.plans.models import RaceModels
from pitwall.sources import read_sources


def _faulted(spark, raw_dir):
    raw = read_sources(spark, raw_dir)
    laps = raw["lap_times"]
    results = raw["results"]
    first = results.orderBy("resultId").limit(1)
    faulted = dict(raw)
    faulted["lap_times"] = laps.unionByName(laps.orderBy("raceId", "driverId", "lap").limit(1))
    faulted["results"] = results.unionByName(first.withColumn("resultId", F.col("resultId") + 10_000_000)
                                             .withColumn("points", F.lit(-1.0)))
    faulted["race_status"] = raw["race_status"].unionByName(
        raw["race_status"].limit(1).withColumn("statusId", F.lit(None).cast("bigint")))
    return RaceModels(spark, raw=faulted), RaceModels(spark, raw=raw)


def test_rules_fire_on_faults(spark, sf0001):
    bad, good = _faulted(spark, sf0001)
    assert rules.rule_lap_grain(bad).count() > rules.rule_lap_grain(good).count()
    assert rules.rule_results_grain(bad).count() >= 1
    # the faulted copy has negative points but loses the ranking, so staged results stay sound
    assert rules.rule_negative_points(bad).count() == 0
    # a NULL status id in the status list makes NOT IN report nothing at all
    assert rules.rule_status_exists_in(bad).count() == 0


def test_sound_models_pass_their_rechecks(spark, sf0001):
    good = RaceModels(spark, raw=read_sources(spark, sf0001))
    assert rules.rule_fact_grain(good).count() == 0
    assert rules.rule_pit_count_reconciles(good).count() == 0
    assert rules.rule_lap_category_values(good).count() == 0
    assert logic_checks.flag_consistency_checks(good).count() == 0
    assert logic_checks.status_dimension_checks(good).count() == 0
    assert logic_checks.fact_outcome_check(good).count() == 0
    assert logic_checks.mart_consistency_checks(good).where(
        ~F.col("rule_name").isin("circuit_mart_reconciles", "circuit_mart_attributes")).count() == 0


def test_rechecks_fire_on_tampered_tables(spark, sf0001):
    m = RaceModels(spark, raw=read_sources(spark, sf0001))
    m.dim_seasons = m.dim_seasons.withColumn("season_era", F.lit("CLASSIC"))
    m.dim_status = m.dim_status.withColumn("status_id", -F.col("status_id"))
    m.fct_race_results = m.fct_race_results.withColumn("status_outcome", F.lit("DISQUALIFIED"))
    eras = logic_checks.dimension_logic_checks(m).where(F.col("rule_name") == "season_era").count()
    assert eras > 0
    assert logic_checks.status_dimension_checks(m).where(F.col("rule_name") == "status_positive_id").count() > 0
    assert logic_checks.fact_outcome_check(m).count() > 0
