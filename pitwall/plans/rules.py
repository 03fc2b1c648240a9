"""Business rules over the built tables. Each returns its violations (empty when the data is sound).

Rules marked *warn* report conditions the data may legitimately show; the
others are errors. They take the lazily built models of ``RaceModels``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from pitwall.operators.checks import check_exists_in, check_unique_combination, check_unique_numbers
from pitwall.plans.models import RaceModels
from pitwall.plans.rollups import LAP_MATCH_CATEGORIES

col = F.col

# Most rows a race may hold in each table before it is suspect.
MAX_DRIVER_STANDINGS = 30
MAX_CONSTRUCTOR_STANDINGS = 24
MAX_POSITIONED_RESULTS = 33
MAX_POSITIONED_SPRINT_RESULTS = 22


def rule_negative_points(m: RaceModels) -> DataFrame:
    """Negative points in staged results, sprint results or driver standings (NULL passes)."""
    parts = [
        (m.stg_results, "stg_results", "race_result_id", "race_points"),
        (m.stg_sprint_results, "stg_sprint_results", "sprint_result_id", "sprint_points"),
        (m.stg_driver_standings, "stg_driver_standings", "driver_standing_id", "driver_points"),
    ]
    return reduce(DataFrame.unionByName, [
        df.where(col(points) < 0).select(
            F.lit(name).alias("source_table"), col(row_id).alias("row_id"), "race_id", "driver_id",
            col(points).cast("double").alias("points"))
        for df, name, row_id, points in parts])


def _size(df: DataFrame, limit: int, count_col: str = "row_count") -> DataFrame:
    return df.groupBy("race_id").agg(F.count(F.lit(1)).alias(count_col)).where(col(count_col) > limit)


def rule_driver_standings_size(m: RaceModels) -> DataFrame:
    """Races whose driver standings hold more than 30 rows."""
    return _size(m.stg_driver_standings, MAX_DRIVER_STANDINGS)


def rule_driver_standings_grain(m: RaceModels) -> DataFrame:
    """Race and driver pairs repeated in the driver standings."""
    return check_unique_combination(m.stg_driver_standings, ["race_id", "driver_id"], "row_count")


def rule_driver_missing_laps(m: RaceModels) -> DataFrame:
    """*warn*: staged results whose race entry has no lap timing at all."""
    laps = m.stg_lap_times.select("race_id", "driver_id").distinct()
    return (m.stg_results.join(laps, ["race_id", "driver_id"], "left_anti")
            .select("race_result_id", "race_id", "driver_id", F.lit(0).cast("bigint").alias("lap_count")))


def rule_lap_grain(m: RaceModels) -> DataFrame:
    """Race, driver and lap combinations delivered more than once in the raw lap timings."""
    raw = m.raw["lap_times"].select(col("raceId").alias("race_id"), col("driverId").alias("driver_id"),
                                    col("lap").alias("lap_number"))
    return check_unique_numbers(raw, ["race_id", "driver_id"], "lap_number", "row_count")


def rule_pit_stop_grain(m: RaceModels) -> DataFrame:
    """Race, driver and stop combinations delivered more than once in the raw pit stops."""
    raw = m.raw["pit_stops"].select(col("raceId").alias("race_id"), col("driverId").alias("driver_id"),
                                    col("stop").alias("stop_number"))
    return check_unique_combination(raw, ["race_id", "driver_id", "stop_number"], "row_count")


def rule_qualifying_progression(m: RaceModels) -> DataFrame:
    """A second or third session time without a first session time."""
    q = m.stg_qualifying
    return (q.where((col("q2_time_milliseconds").isNotNull() | col("q3_time_milliseconds").isNotNull())
                    & col("q1_time_milliseconds").isNull())
            .select("qualify_id", "race_id", "driver_id"))


def rule_qualifying_grain(m: RaceModels) -> DataFrame:
    """Race and driver pairs with more than one qualifying entry."""
    return check_unique_combination(m.stg_qualifying, ["race_id", "driver_id"], "row_count")


def rule_season_round_grain(m: RaceModels) -> DataFrame:
    """Season and round numbers shared by more than one race."""
    return check_unique_combination(m.stg_races, ["race_year", "race_round"], "row_count")


def rule_race_year_known(m: RaceModels) -> DataFrame:
    """Distinct race years (NULL included) missing from the season list."""
    seasons = m.stg_seasons.select(col("season_year"))
    years = m.stg_races.select("race_year").distinct()
    return years.join(seasons, years["race_year"] == seasons["season_year"], "left_anti")


def rule_results_grain(m: RaceModels) -> DataFrame:
    """Race and driver pairs delivered more than once in the raw results."""
    raw = m.raw["results"].select(col("raceId").alias("race_id"), col("driverId").alias("driver_id"))
    return check_unique_combination(raw, ["race_id", "driver_id"], "row_count")


def rule_results_size(m: RaceModels) -> DataFrame:
    """Races with more than 33 classified positions after deduplication."""
    return _size(m.stg_results.where(col("race_position").isNotNull()), MAX_POSITIONED_RESULTS,
                 "positioned_count")


def rule_fastest_lap_has_time(m: RaceModels) -> DataFrame:
    """A fastest lap named without a usable fastest-lap time."""
    return (m.stg_results.where(col("race_fastest_lap").isNotNull()
                                & col("race_fastest_lap_time_milliseconds").isNull())
            .select("race_result_id", "race_id", "driver_id"))


def rule_lap_counts_agree(m: RaceModels) -> DataFrame:
    """*warn*: race entries whose two lap counts differ."""
    r = m.lap_reconciliation
    return (r.where(col("lap_match_category").isin("small_mismatch", "large_mismatch")
                    | col("lap_data_mismatch_flag"))
            .select("race_id", "driver_id", "lap_match_category", "laps_from_lap_times", "laps_from_results"))


def rule_no_large_mismatch(m: RaceModels) -> DataFrame:
    """*warn*: race entries whose two lap counts differ by more than five."""
    return (m.lap_reconciliation.where(col("lap_match_category") == "large_mismatch")
            .select("race_id", "driver_id", "laps_from_lap_times", "laps_from_results"))


def rule_lap_rollup_ranges(m: RaceModels) -> DataFrame:
    """*warn*: lap counts outside 0-200, or non-positive times for entries of at least 3 laps."""
    a, r = col("laps_from_lap_times"), col("laps_from_results")
    bad_count = F.coalesce(~a.between(0, 200), F.lit(False)) | F.coalesce(~r.between(0, 200), F.lit(False))
    non_positive = [F.coalesce(col(c) <= 0, F.lit(False)) for c in (
        "best_lap_time_milliseconds", "avg_lap_time_milliseconds", "total_lap_time_milliseconds")]
    bad_time = F.coalesce((a >= 3) & (r >= 3) & reduce(lambda x, y: x | y, non_positive), F.lit(False))
    return (m.lap_reconciliation.where(bad_count | bad_time)
            .select("race_id", "driver_id", "laps_from_lap_times", "laps_from_results"))


def rule_sprint_grain(m: RaceModels) -> DataFrame:
    """Race and driver pairs with more than one sprint result."""
    return check_unique_combination(m.stg_sprint_results, ["race_id", "driver_id"], "row_count")


def rule_sprint_size(m: RaceModels) -> DataFrame:
    """Sprints with more than 22 classified (non-empty) positions."""
    positioned = m.stg_sprint_results.where(col("sprint_position").isNotNull() & (col("sprint_position") != ""))
    return _size(positioned, MAX_POSITIONED_SPRINT_RESULTS, "positioned_count")


def rule_sprint_fastest_lap_has_time(m: RaceModels) -> DataFrame:
    """A sprint fastest lap named without a usable time."""
    return (m.stg_sprint_results.where(col("sprint_fastest_lap").isNotNull()
                                       & col("sprint_fastest_lap_time").isNull())
            .select("sprint_result_id", "race_id", "driver_id"))


def rule_pit_count_reconciles(m: RaceModels) -> DataFrame:
    """Pit rollup counts that differ from a recount of staged stops, or exist on one side only."""
    staged = m.stg_pit_stops.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("staged_count"))
    rollup = m.pit_stop_rollup.select("race_id", "driver_id", col("pit_stop_count").alias("rollup_count"))
    both = rollup.join(staged, ["race_id", "driver_id"], "full")
    return (both.where(~col("rollup_count").eqNullSafe(col("staged_count"))
                       | col("rollup_count").isNull() | col("staged_count").isNull())
            .select("race_id", "driver_id", "rollup_count", "staged_count"))


def rule_pit_duration_ranges(m: RaceModels) -> DataFrame:
    """*warn*: non-positive durations, or best, worst or mean above ten minutes."""
    names = ("best", "worst", "avg", "total")
    cols = {n: col(f"{n}_pit_stop_duration_milliseconds") for n in names}
    conds = [cols[n] <= 0 for n in names] + [cols[n] > 600_000 for n in ("best", "worst", "avg")]
    bad = reduce(lambda x, y: x | y, [F.coalesce(c, F.lit(False)) for c in conds])
    return (m.pit_stop_rollup.where(bad)
            .select("race_id", "driver_id", "best_pit_stop_duration_milliseconds",
                    "worst_pit_stop_duration_milliseconds"))


def rule_pit_lap_bounds(m: RaceModels) -> DataFrame:
    """First pit lap after the last, or either not positive (NULLs pass)."""
    first, last = col("first_pit_lap_number"), col("last_pit_lap_number")
    bad = (F.coalesce(first > last, F.lit(False)) | F.coalesce(first <= 0, F.lit(False))
           | F.coalesce(last <= 0, F.lit(False)))
    return m.pit_stop_rollup.where(bad).select("race_id", "driver_id", "first_pit_lap_number",
                                               "last_pit_lap_number")


def rule_fact_keys_complete(m: RaceModels) -> DataFrame:
    """Fact rows missing a dimension key (unknown season or circuit of a race, among others)."""
    pairs = [("race_id", "race_key"), ("driver_id", "driver_key"), ("constructor_id", "constructor_key"),
             ("race_status_id", "status_key")]
    missing = reduce(lambda x, y: x | y, [col(i).isNotNull() & col(k).isNull() for i, k in pairs])
    no_context = col("race_key").isNotNull() & (col("season_key").isNull() | col("circuit_key").isNull())
    return (m.fct_race_results.where(missing | no_context)
            .select("race_id", "driver_id", "season_key", "circuit_key"))


def rule_fact_finished(m: RaceModels) -> DataFrame:
    """Finished fact rows with missing or impossible laps, final position or points."""
    laps, order, points = col("race_laps_completed"), col("race_final_position_order"), col("race_points")
    bad = (laps.isNull() | (laps <= 0) | order.isNull() | (order <= 0) | points.isNull() | (points < 0))
    return (m.fct_race_results.where((col("status_outcome") == "FINISHED") & bad)
            .select("race_id", "driver_id", "race_laps_completed", "race_final_position_order", "race_points"))


def rule_fact_grain(m: RaceModels) -> DataFrame:
    """Race and driver pairs that occur more than once in the fact."""
    return check_unique_combination(m.fct_race_results, ["race_id", "driver_id"], "row_count")


def rule_status_exists_in(m: RaceModels) -> DataFrame:
    """Staged results whose status id is NOT IN the status list (SQL NOT IN semantics)."""
    return check_exists_in(m.stg_results.select("race_result_id", "race_id", "driver_id", "race_status_id"),
                           "race_status_id", m.stg_status, "status_id")


def rule_lap_category_values(m: RaceModels) -> DataFrame:
    """Reconciliation rows with a category outside the six defined ones."""
    return m.lap_reconciliation.where(~col("lap_match_category").isin(*LAP_MATCH_CATEGORIES))


# Constructor tables are optional raw inputs; these rules take their staged forms directly.

def constructor_results_grain(staged_constructor_results: DataFrame) -> DataFrame:
    """Race and constructor pairs repeated in staged constructor results."""
    return check_unique_combination(staged_constructor_results, ["race_id", "constructor_id"], "row_count")


def constructor_standings_size(staged_constructor_standings: DataFrame) -> DataFrame:
    """Races whose constructor standings hold more than 24 rows."""
    return _size(staged_constructor_standings, MAX_CONSTRUCTOR_STANDINGS)


def constructor_standings_grain(staged_constructor_standings: DataFrame) -> DataFrame:
    """Race and constructor pairs repeated in staged constructor standings."""
    return check_unique_combination(staged_constructor_standings, ["race_id", "constructor_id"], "row_count")
