"""Ready-to-run jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls. They read the
raw Parquet tables named in ``pitwall.sources.RAW_TABLES`` under ``raw_dir``
and build only what the job needs; nothing is collected to the driver except
row counts and high-water marks in the load jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.functions import duration_ms
from pitwall.plans import (build, comparisons, constructors, history, logic_checks, marts, quality, quarantine, rules, staging,
                           standings, strength)
from pitwall.plans.models import DEFAULT_AS_OF, RaceModels
from pitwall.sources import freshness, read_source, read_sources
from pitwall.sources.schemas import RAW_SCHEMAS
from pitwall.sources.scratch import work_folder
from pitwall.sources.warehouse import Warehouse


def _models(spark: SparkSession, raw_dir: str) -> RaceModels:
    return RaceModels(spark, raw_dir)


# ---------------------------------------------------------------- staging

def stg_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Finishing statuses, keyed and upper-cased."""
    return _models(spark, raw_dir).stg_status


def stg_circuits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Circuits, keyed and cleaned."""
    return _models(spark, raw_dir).stg_circuits


def stg_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructors, keyed and cleaned."""
    return _models(spark, raw_dir).stg_constructors


def stg_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers, keyed and cleaned, car number and birth date typed."""
    return _models(spark, raw_dir).stg_drivers


def stg_seasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seasons, keyed by year."""
    return _models(spark, raw_dir).stg_seasons


def stg_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race calendar, typed."""
    return _models(spark, raw_dir).stg_races


def stg_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race results, one per race and driver."""
    return _models(spark, raw_dir).stg_results


def stg_sprint_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sprint results, typed, not deduplicated."""
    return _models(spark, raw_dir).stg_sprint_results


def stg_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lap timings, one per race, driver and lap."""
    return _models(spark, raw_dir).stg_lap_times


def stg_pit_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pit stops, one per race, driver and stop."""
    return _models(spark, raw_dir).stg_pit_stops


def stg_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Qualifying with session times in milliseconds."""
    return _models(spark, raw_dir).stg_qualifying


def stg_driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers' standings after each race."""
    return _models(spark, raw_dir).stg_driver_standings


def stg_constructor_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructors' awarded points per race."""
    return staging.stg_constructor_results(read_source(spark, raw_dir, "constructor_results"))


def stg_constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructors' standings after each race, as published."""
    return staging.stg_constructor_standings(read_source(spark, raw_dir, "constructor_standings"))


def constructor_standings_from_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructors' season points, position and wins after each race, derived from the results."""
    m = _models(spark, raw_dir)
    return standings.constructor_standings_from_results(m.stg_results, m.stg_races)


def standings_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Published standings of both championships against season totals derived from the results."""
    m = _models(spark, raw_dir)
    return standings.standings_reconciliation(m.stg_results, m.stg_races, m.raw["drivers_standings"],
                                              read_source(spark, raw_dir, "constructor_standings"))


def stint_pace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Length, pace and lap-time drift of every stint between pit stops."""
    m = _models(spark, raw_dir)
    return comparisons.stint_pace(m.stg_lap_times, m.stg_pit_stops)


def teammate_head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teammates compared over each season: finishes, qualifying and points."""
    m = _models(spark, raw_dir)
    return comparisons.teammate_head_to_head(m.stg_results, m.stg_races, m.qualifying_best)


def rule_constructor_results_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race and constructor pairs repeated in the constructor results."""
    return rules.constructor_results_grain(stg_constructor_results(spark, raw_dir))


def rule_constructor_standings_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Races with more than 24 rows of constructor standings."""
    return rules.constructor_standings_size(stg_constructor_standings(spark, raw_dir))


def rule_constructor_standings_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race and constructor pairs repeated in the constructor standings."""
    return rules.constructor_standings_grain(stg_constructor_standings(spark, raw_dir))


# (source table, text column, id column) of every duration text that staging parses.
DURATION_COLUMNS = (
    ("results", "fastestLapTime", "resultId"),
    ("sprint_results", "fastestLapTime", "resultId"),
    ("qualifying", "q1", "qualifyId"),
    ("qualifying", "q2", "qualifyId"),
    ("qualifying", "q3", "qualifyId"),
)


def normalize_durations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every non-NULL lap or session time text with its value in milliseconds (NULL if unparsable)."""
    parts = [
        read_source(spark, raw_dir, table).where(F.col(column).isNotNull()).select(
            F.lit(table).alias("source_table"), F.lit(column).alias("source_column"),
            F.col(id_col).alias("source_id"), F.col(column).alias("duration_text"),
            duration_ms(column).alias("milliseconds"))
        for table, column, id_col in DURATION_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- rollups

def lap_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Laps rolled up per race and driver."""
    return _models(spark, raw_dir).lap_rollup


def lap_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lap counts from timings against laps completed in results."""
    return _models(spark, raw_dir).lap_reconciliation


def pit_stop_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pit stops rolled up per race and driver."""
    return _models(spark, raw_dir).pit_stop_rollup


def qualifying_best(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Qualifying rows with best time, best session and progression flags."""
    return _models(spark, raw_dir).qualifying_best


# ---------------------------------------------------------------- star

def dim_circuits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Circuit dimension."""
    return _models(spark, raw_dir).dim_circuits


def dim_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Constructor dimension."""
    return _models(spark, raw_dir).dim_constructors


def dim_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver dimension."""
    return _models(spark, raw_dir).dim_drivers


def dim_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race dimension."""
    return _models(spark, raw_dir).dim_races


def dim_seasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Season dimension."""
    return _models(spark, raw_dir).dim_seasons


def dim_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Finishing-status dimension."""
    return _models(spark, raw_dir).dim_status


def classify_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcome of every deduplicated result."""
    return _models(spark, raw_dir).classify_outcomes


def fct_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The race-result fact."""
    return _models(spark, raw_dir).fct_race_results


# ---------------------------------------------------------------- marts

def mart_circuit_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Circuit performance per season era."""
    return _models(spark, raw_dir).mart_circuit_performance


def mart_driver_racecraft(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver racecraft per season."""
    return _models(spark, raw_dir).mart_driver_racecraft


def driver_racecraft_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver racecraft from only results, races, drivers, seasons and statuses.

    The driver mart reads keys, grid, finish, points and outcome from the fact,
    none of which depend on laps, stops or qualifying, so those tables are not
    read at all.
    """
    m = _models(spark, raw_dir)
    return marts.mart_driver_racecraft(m.results_only_fact, m.dim_drivers, m.dim_seasons)


# ---------------------------------------------------------------- sources and quality

def source_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Age of each raw table's newest row against the fixed reference time, graded pass / warn / error."""
    return freshness.source_freshness(read_sources(spark, raw_dir), DEFAULT_AS_OF)


def source_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared not-null, unique and referential checks on every raw table."""
    return quality.source_tests(read_sources(spark, raw_dir))


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All declared checks and business rules over every built table, graded by severity."""
    return quality.quality_report(_models(spark, raw_dir))


def quality_report_with_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The quality report over all tables, those of the constructors' championship included."""
    return quality.quality_report(RaceModels(spark, raw=read_sources(spark, raw_dir, RAW_SCHEMAS)))


def constructor_championship_load(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                                  by_day: bool = False) -> DataFrame:
    """Load what is new in both constructor tables; returns the current record per race and constructor.

    Without ``warehouse_dir`` the load starts from empty tables in a new folder.
    ``by_day`` makes each calendar day a run of its own, with the same result.
    """
    wh = Warehouse(spark, warehouse_dir or work_folder(spark, "constructors"))
    raw = read_sources(spark, raw_dir, ["constructor_results", "constructor_standings", "races", "constructors"])
    if by_day:
        constructors.load_by_day(raw, wh)
    else:
        constructors.load_constructors(raw, wh, DEFAULT_AS_OF)
    return constructors.championship(wh.read("stg_constructor_results"), wh.read("stg_constructor_standings"))


def checks_by_tag(spark: SparkSession, raw_dir: str, tags: Sequence[str] | None = None) -> DataFrame:
    """The business rules under each of their tags, or only those with one of ``tags``."""
    return quality.checks_by_tag(_models(spark, raw_dir), tags)


def race_lap_chart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running order, gaps and places gained after every lap of every race."""
    return comparisons.race_lap_chart(_models(spark, raw_dir).stg_lap_times)


def full_build(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
               loaded_at=DEFAULT_AS_OF) -> DataFrame:
    """Build and store every table from the whole raw tables; returns the audit rows appended.

    Without ``warehouse_dir`` the tables go to a new folder under the
    session's checkpoint directory.
    """
    return build.full_build(spark, raw_dir, warehouse_dir or work_folder(spark, "full-build"), loaded_at)


def checked_build(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, loaded_at=DEFAULT_AS_OF) -> DataFrame:
    """Build every table from raw rows that pass the source checks, the others quarantined; returns the stored fact."""
    root = warehouse_dir or work_folder(spark, "checked-build")
    quarantine.checked_build(spark, read_sources(spark, raw_dir, RAW_SCHEMAS), root, loaded_at)
    return Warehouse(spark, root).read("fct_race_results")


def record_history(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, loaded_at=DEFAULT_AS_OF) -> DataFrame:
    """Every version of every raw racing record, how long it was valid and what changed.

    With the ``warehouse_dir`` of an earlier run, only what arrived since is added.
    """
    wh = Warehouse(spark, warehouse_dir or work_folder(spark, "record-history"))
    history.record_changes(read_sources(spark, raw_dir, history.RECORDED), wh, loaded_at)
    return history.record_history(wh)


def driver_strength(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers of all eras ranked by whom they finished ahead of."""
    return strength.driver_strength(staging.results_with(read_source(spark, raw_dir, "results"), "race_final_position_order"))


def _rule(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(_models(spark, raw_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


rule_negative_points = _rule(rules.rule_negative_points)
rule_driver_standings_size = _rule(rules.rule_driver_standings_size)
rule_driver_standings_grain = _rule(rules.rule_driver_standings_grain)
rule_driver_missing_laps = _rule(rules.rule_driver_missing_laps)
rule_lap_grain = _rule(rules.rule_lap_grain)
rule_pit_stop_grain = _rule(rules.rule_pit_stop_grain)
rule_qualifying_progression = _rule(rules.rule_qualifying_progression)
rule_qualifying_grain = _rule(rules.rule_qualifying_grain)
rule_season_round_grain = _rule(rules.rule_season_round_grain)
rule_race_year_known = _rule(rules.rule_race_year_known)
rule_results_grain = _rule(rules.rule_results_grain)
rule_results_size = _rule(rules.rule_results_size)
rule_fastest_lap_has_time = _rule(rules.rule_fastest_lap_has_time)
rule_lap_counts_agree = _rule(rules.rule_lap_counts_agree)
rule_no_large_mismatch = _rule(rules.rule_no_large_mismatch)
rule_lap_rollup_ranges = _rule(rules.rule_lap_rollup_ranges)
rule_sprint_grain = _rule(rules.rule_sprint_grain)
rule_sprint_size = _rule(rules.rule_sprint_size)
rule_sprint_fastest_lap_has_time = _rule(rules.rule_sprint_fastest_lap_has_time)
rule_pit_count_reconciles = _rule(rules.rule_pit_count_reconciles)
rule_pit_duration_ranges = _rule(rules.rule_pit_duration_ranges)
rule_pit_lap_bounds = _rule(rules.rule_pit_lap_bounds)
rule_fact_keys_complete = _rule(rules.rule_fact_keys_complete)
rule_fact_finished = _rule(rules.rule_fact_finished)
rule_fact_grain = _rule(rules.rule_fact_grain)
rule_status_exists_in = _rule(rules.rule_status_exists_in)
flag_consistency_checks = _rule(logic_checks.flag_consistency_checks)
qualifying_logic_checks = _rule(logic_checks.qualifying_logic_checks)
dimension_logic_checks = _rule(logic_checks.dimension_logic_checks)
status_dimension_checks = _rule(logic_checks.status_dimension_checks)
fact_outcome_check = _rule(logic_checks.fact_outcome_check)
mart_consistency_checks = _rule(logic_checks.mart_consistency_checks)
rule_lap_category_values = _rule(rules.rule_lap_category_values)


__all__ = [name for name in dir() if not name.startswith("_")] + ["DEFAULT_AS_OF"]
