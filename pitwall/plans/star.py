"""Star schema: six dimensions, the outcome classification and the race-result fact.

Dimensions are rebuilt whole from staging. The fact is staged results enriched
with three race-driver rollups (joined on the natural ids, which staging and
the rollups already hash partition on) and with small reference dimensions
(broadcast only after their size is checked).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.functions import surrogate_key
from pitwall.operators import broadcast_if_small, highest, keep_best_row, newest
from pitwall.plans.rollups import lap_match_category, lap_mismatch_flag

col = F.col

# ---------------------------------------------------------------- dimensions


def dim_circuits(stg: DataFrame) -> DataFrame:
    """Circuits with display name, hemisphere and altitude band.

    A NULL latitude counts as south; altitude bands: below 200 LOW, 200 to 800
    MEDIUM, above HIGH, NULL UNKNOWN; high altitude means 1000 m or more.
    """
    alt = col("altitude_meters")
    return stg.select(
        col("circuit_surrogate_key").alias("circuit_key"),
        "circuit_id",
        col("circuit_referency").alias("circuit_reference"),
        "circuit_name",
        F.concat(col("circuit_name"), F.lit(" ("), col("city"), F.lit(", "), col("country"), F.lit(")"))
        .alias("circuit_display_name"),
        "city", "country", "latitude", "longitude", "altitude_meters",
        F.when(col("latitude") >= 0, "NORTH").otherwise("SOUTH").alias("hemisphere"),
        F.when(alt.isNull(), "UNKNOWN").when(alt < 200, "LOW").when(alt <= 800, "MEDIUM").otherwise("HIGH")
        .alias("altitude_category"),
        F.coalesce(alt >= 1000, F.lit(False)).alias("is_high_altitude_circuit"),
    )


def dim_constructors(stg: DataFrame) -> DataFrame:
    """Constructors with a display name ``Name (NATIONALITY)``."""
    return stg.select(
        col("constructor_surrogate_key").alias("constructor_key"),
        "constructor_id",
        col("constructor_referency").alias("constructor_reference"),
        "constructor_name",
        col("nationality").alias("constructor_nationality"),
        F.concat(col("constructor_name"), F.lit(" ("), col("nationality"), F.lit(")"))
        .alias("constructor_display_name"),
    )


def dim_drivers(stg: DataFrame) -> DataFrame:
    """Drivers with full name (``John Doe``), short name (``J. Doe``), birth year and decade."""
    year = F.year("date_of_birth")
    return stg.select(
        col("driver_surrogate_key").alias("driver_key"),
        "driver_id", "driver_reference", "driver_number", "driver_code", "driver_forename", "driver_surname",
        F.concat(col("driver_forename"), F.lit(" "), col("driver_surname")).alias("driver_full_name"),
        F.concat(F.substring("driver_forename", 1, 1), F.lit(". "), col("driver_surname"))
        .alias("driver_display_name"),
        "date_of_birth",
        year.alias("birth_year"),
        (F.floor(year / 10) * 10).cast("int").alias("birth_decade"),
        "driver_nationality",
    )


def dim_races(stg: DataFrame) -> DataFrame:
    """Races with display name ``2020 - Name``, start date-time and calendar attributes.

    The start is the date at its time of day (midnight without one), with no
    zone shift; weekday and month names are three-letter English abbreviations.
    """
    start = F.to_timestamp_ntz(
        F.concat(F.date_format("race_date", "yyyy-MM-dd"), F.lit(" "),
                 F.coalesce(col("race_time_of_day"), F.lit("00:00:00"))),
        F.lit("yyyy-MM-dd HH:mm:ss"))
    return stg.select(
        col("race_surrogate_key").alias("race_key"),
        "race_id", "race_year",
        col("race_round").alias("round_number"),
        "race_name",
        F.concat(col("race_year").cast("string"), F.lit(" - "), col("race_name")).alias("race_display_name"),
        "circuit_surrogate_key", "circuit_id", "race_date", "race_time_of_day",
        start.alias("race_datetime_utc"),
        F.dayname("race_date").alias("race_weekday_name"),
        F.month("race_date").alias("race_month_number"),
        F.monthname("race_date").alias("race_month_name"),
    )


def season_era(year: Column) -> Column:
    """CLASSIC before 1990, MODERN 1990 to 2013, HYBRID_ERA after (and for a NULL year)."""
    return F.when(year < 1990, "CLASSIC").when(year <= 2013, "MODERN").otherwise("HYBRID_ERA")


def dim_seasons(stg: DataFrame) -> DataFrame:
    """Seasons with name, decade and era."""
    year = col("season_year")
    return stg.select(
        col("season_surrogate_key").alias("season_key"),
        "season_year",
        F.concat(F.lit("Season "), year.cast("string")).alias("season_name"),
        (F.floor(year / 10) * 10).cast("int").alias("season_decade"),
        season_era(year).alias("season_era"),
    )


def dim_status(stg: DataFrame) -> DataFrame:
    """Finishing statuses."""
    return stg.select(col("status_surrogate_key").alias("status_key"), "status_id", "status_description")


# ---------------------------------------------------------------- outcomes

# Upper-cased status descriptions, by outcome, tested in this order; anything
# else (a missing status included) did not finish.
FINISHED_STATUSES = ("FINISHED",)
DISQUALIFIED_STATUSES = ("DISQUALIFIED", "EXCLUDED", "UNDERWEIGHT")
NOT_STARTED_STATUSES = (
    "DID NOT PREQUALIFY", "DID NOT QUALIFY", "107% RULE", "WITHDREW", "ILLNESS", "INJURED", "INJURY",
    "DRIVER UNWELL", "DRIVER UNWELL.", "EYE INJURY", "EYE PROBLEM", "SAFETY", "SAFETY CONCERNS",
)
OUTCOMES = ("FINISHED", "DISQUALIFIED", "NOT_STARTED_OR_CLASSIFIED", "DNF")


def status_outcome(description: Column, case_sensitive_laps: bool = False) -> Column:
    """Outcome of a result from its status text.

    Lapped finishers (``+1 Lap``, ``+3 Laps``) count as finished; with
    ``case_sensitive_laps`` the lap pattern only matches ``Lap`` in that case,
    so upper-cased descriptions of lapped finishers fall through to DNF.
    """
    text = F.upper(description)
    lapped = description.like("+%Lap%") if case_sensitive_laps else text.like("+%LAP%")
    return (F.when(text.isin(*FINISHED_STATUSES) | lapped, "FINISHED")
            .when(text.isin(*DISQUALIFIED_STATUSES), "DISQUALIFIED")
            .when(text.isin(*NOT_STARTED_STATUSES), "NOT_STARTED_OR_CLASSIFIED")
            .otherwise("DNF"))


def classify_outcomes(results: DataFrame, status_dim: DataFrame, case_sensitive_laps: bool = False) -> DataFrame:
    """Each staged result with its status text and outcome (a missing status gives DNF)."""
    status = broadcast_if_small(status_dim.select(col("status_id").alias("race_status_id"), "status_description"))
    return results.select("race_id", "driver_id", "race_result_id", "race_status_id").join(
        status, "race_status_id", "left").select(
        "race_id", "driver_id", "race_result_id", "race_status_id", "status_description",
        status_outcome(col("status_description"), case_sensitive_laps).alias("status_outcome"))


# ---------------------------------------------------------------- fact

FACT_CONTRACT = (
    "race_result_key string, race_driver_key string, race_key string, driver_key string, constructor_key string, "
    "status_key string, season_key string, circuit_key string, race_id bigint, driver_id bigint, "
    "constructor_id bigint, race_status_id bigint, car_number int, race_grid_position int, race_position int, "
    "race_final_position_order int, race_points decimal(3,1), race_laps_completed int, "
    "race_duration_milliseconds bigint, race_fastest_lap int, race_fastest_lap_rank int, "
    "race_fastest_lap_time_milliseconds bigint, race_fastest_lap_top_speed decimal(10,3), "
    "is_inconsistent_fastest_lap boolean, duplicate_race_result_count bigint, lap_match_category string, "
    "lap_data_mismatch_flag boolean, laps_from_lap_times bigint, best_lap_time_milliseconds bigint, "
    "avg_lap_time_milliseconds double, total_lap_time_milliseconds bigint, best_lap_position int, "
    "worst_lap_position int, avg_lap_position double, pit_stop_count bigint, "
    "best_pit_stop_duration_milliseconds bigint, worst_pit_stop_duration_milliseconds bigint, "
    "avg_pit_stop_duration_milliseconds double, total_pit_stop_duration_milliseconds bigint, "
    "first_pit_lap_number int, last_pit_lap_number int, qualifying_position int, "
    "best_qualifying_time_milliseconds bigint, qualifying_sessions_entered int, qualified_for_q2 boolean, "
    "qualified_for_q3 boolean, status_outcome string, ingestion_timestamp timestamp_ntz"
)

# Races are looked up by broadcast while the dimension stays below this many rows.
RACE_BROADCAST_ROWS = 1_000_000


def latest_qualifying(best: DataFrame) -> DataFrame:
    """One qualifying row per race and driver: the latest load, then the highest id."""
    rows = best.select("race_id", "driver_id", "ingestion_timestamp", "qualify_id", *QUALIFYING_MEASURES)
    return keep_best_row(rows, ["race_id", "driver_id"], (newest("ingestion_timestamp"), highest("qualify_id")))


def race_context(races: DataFrame, circuits: DataFrame | None, seasons: DataFrame) -> DataFrame:
    """Per race: its season and circuit keys (NULL when the year or circuit is unknown).

    Without ``circuits`` the circuit key is left NULL and the table is not read.
    The result is one row per race and is size-checked as a whole where it is
    joined to the results; the joins inside it are left to Spark's planner.
    """
    out = (races.select("race_id", "race_year", "circuit_id")
           .join(seasons.select(col("season_year").alias("race_year"), "season_key"), "race_year", "left"))
    if circuits is None:
        out = out.withColumn("circuit_key", F.lit(None).cast("string"))
    else:
        out = out.join(circuits.select("circuit_id", "circuit_key"), "circuit_id", "left")
    return out.select("race_id", "season_key", "circuit_key")


LAP_MEASURES = {
    "laps_from_lap_times": "bigint", "best_lap_time_milliseconds": "bigint", "avg_lap_time_milliseconds": "double",
    "total_lap_time_milliseconds": "bigint", "best_lap_position": "int", "worst_lap_position": "int",
    "avg_lap_position": "double",
}
PIT_MEASURES = {
    "pit_stop_count": "bigint", "best_pit_stop_duration_milliseconds": "bigint",
    "worst_pit_stop_duration_milliseconds": "bigint", "avg_pit_stop_duration_milliseconds": "double",
    "total_pit_stop_duration_milliseconds": "bigint", "first_pit_lap_number": "int", "last_pit_lap_number": "int",
}
QUALIFYING_MEASURES = {
    "qualifying_position": "int", "best_qualifying_time_milliseconds": "bigint",
    "qualifying_sessions_entered": "int", "qualified_for_q2": "boolean", "qualified_for_q3": "boolean",
}


def _attach(df: DataFrame, rollup: DataFrame | None, measures: dict[str, str]) -> DataFrame:
    """Left join a race-driver rollup's measures, or add them as typed NULLs when it is not given."""
    if rollup is None:
        return df.withColumns({m: F.lit(None).cast(t) for m, t in measures.items()})
    return df.join(rollup.select("race_id", "driver_id", *measures), ["race_id", "driver_id"], "left")


def fct_race_results(results: DataFrame, races: DataFrame, circuits: DataFrame | None, seasons: DataFrame,
                     status: DataFrame, laps: DataFrame | None = None, pits: DataFrame | None = None,
                     qualifying: DataFrame | None = None, case_sensitive_laps: bool = False) -> DataFrame:
    """The race-result fact: one row per staged result, in the 48 contract columns.

    ``results`` is staged results, ``laps`` the lap rollup, ``pits`` the pit-stop
    rollup and ``qualifying`` the best-qualifying rows; the others are
    dimensions. Rollup measures stay NULL without a match (no zero fill), and
    are all NULL when a rollup is not given. The lap category is computed from
    the two lap counts exactly as in the lap reconciliation, for the result
    rows that the fact keeps.

    Staged results and the rollups are all hash partitioned on
    ``(race_id, driver_id)``, so the three race-driver joins are sort-merge
    joins without further shuffles. The per-race context and the status list
    are broadcast after a row-count check (the status key is heavily skewed,
    so it must not become a shuffle join); neither disturbs that partitioning.
    """
    enriched = _attach(results, laps, LAP_MEASURES)
    enriched = _attach(enriched, pits, PIT_MEASURES)
    enriched = _attach(enriched, None if qualifying is None else latest_qualifying(qualifying), QUALIFYING_MEASURES)
    context = broadcast_if_small(race_context(races, circuits, seasons), RACE_BROADCAST_ROWS)
    # one status (finished) covers a large share of results: never a shuffle join on it
    status_text = broadcast_if_small(status.select(col("status_key").alias("race_status_surrogate_key"),
                                                   "status_description"))
    full = enriched.join(context, "race_id", "left").join(status_text, "race_status_surrogate_key", "left")
    counted, reported = col("laps_from_lap_times"), col("race_laps_completed")
    return full.select(
        col("race_result_surrogate_key").alias("race_result_key"),
        surrogate_key("race_surrogate_key", "driver_surrogate_key").alias("race_driver_key"),
        col("race_surrogate_key").alias("race_key"),
        col("driver_surrogate_key").alias("driver_key"),
        col("constructor_surrogate_key").alias("constructor_key"),
        col("race_status_surrogate_key").alias("status_key"),
        "season_key", "circuit_key", "race_id", "driver_id", "constructor_id", "race_status_id",
        "car_number", "race_grid_position", "race_position", "race_final_position_order", "race_points",
        "race_laps_completed", "race_duration_milliseconds", "race_fastest_lap", "race_fastest_lap_rank",
        "race_fastest_lap_time_milliseconds", "race_fastest_lap_top_speed", "is_inconsistent_fastest_lap",
        "duplicate_race_result_count",
        lap_match_category(counted, reported).alias("lap_match_category"),
        lap_mismatch_flag(counted, reported).alias("lap_data_mismatch_flag"),
        *LAP_MEASURES, *PIT_MEASURES, *QUALIFYING_MEASURES,
        status_outcome(col("status_description"), case_sensitive_laps).alias("status_outcome"),
        "ingestion_timestamp",
    )
