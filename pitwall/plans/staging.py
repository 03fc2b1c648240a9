"""Staging: one cleaned, keyed, typed table per raw table.

Each function takes the raw DataFrame and returns the staged one. Only row
order-independent expressions are used, so everything except the three
deduplicating models (results, lap times, pit stops) is a narrow, single-stage
projection that Spark fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.functions import (
    bounded_int, date_from_text, decimal_from_text, duration_ms, exceeds, int_from_text, null_if_exceeds,
    over_threshold, surrogate_key, time_of_day_text,
)
from pitwall.operators import highest, keep_best_row, lowest, newest

col = F.col


def stg_status(raw: DataFrame) -> DataFrame:
    """Finishing statuses: keyed, description trimmed of spaces and upper-cased."""
    return raw.select(
        surrogate_key("statusId").alias("status_surrogate_key"),
        col("statusId").alias("status_id"),
        F.upper(F.trim(col("status"))).alias("status_description"),
        "ingestion_timestamp",
    )


def stg_circuits(raw: DataFrame) -> DataFrame:
    """Circuits: keyed, renamed, text trimmed of spaces, country upper-cased."""
    return raw.select(
        surrogate_key("circuitId").alias("circuit_surrogate_key"),
        col("circuitId").alias("circuit_id"),
        F.trim(col("circuitRef")).alias("circuit_referency"),
        F.trim(col("name")).alias("circuit_name"),
        F.trim(col("location")).alias("city"),
        F.upper(F.trim(col("country"))).alias("country"),
        col("lat").alias("latitude"),
        col("lng").alias("longitude"),
        col("alt").alias("altitude_meters"),
        "ingestion_timestamp",
    )


def stg_constructors(raw: DataFrame) -> DataFrame:
    """Constructors: keyed, trimmed, nationality upper-cased."""
    return raw.select(
        surrogate_key("constructorId").alias("constructor_surrogate_key"),
        col("constructorId").alias("constructor_id"),
        F.trim(col("constructorRef")).alias("constructor_referency"),
        F.trim(col("name")).alias("constructor_name"),
        F.upper(F.trim(col("nationality"))).alias("nationality"),
        "ingestion_timestamp",
    )


def stg_drivers(raw: DataFrame) -> DataFrame:
    """Drivers: keyed, trimmed (case kept), car number and birth date typed."""
    return raw.select(
        surrogate_key("driverId").alias("driver_surrogate_key"),
        col("driverId").alias("driver_id"),
        F.trim(col("driverRef")).alias("driver_reference"),
        int_from_text("number", 3).alias("driver_number"),
        F.trim(col("code")).alias("driver_code"),
        F.trim(col("forename")).alias("driver_forename"),
        F.trim(col("surname")).alias("driver_surname"),
        date_from_text("dob").alias("date_of_birth"),
        F.trim(col("nationality")).alias("driver_nationality"),
        "ingestion_timestamp",
    )


def stg_seasons(raw: DataFrame) -> DataFrame:
    """Seasons: keyed by year."""
    return raw.select(
        surrogate_key("year").alias("season_surrogate_key"),
        col("year").alias("season_year"),
        "ingestion_timestamp",
    )


SESSIONS = ("fp1", "fp2", "fp3", "quali", "sprint")


def stg_races(raw: DataFrame) -> DataFrame:
    """Race calendar: keys, typed year and round, dates, times of day and the session schedule."""
    sessions = []
    for s in SESSIONS:
        sessions.append(date_from_text(f"{s}_date").alias(f"{s}_session_date"))
        sessions.append(time_of_day_text(f"{s}_time").alias(f"{s}_session_time"))
    return raw.select(
        surrogate_key("raceId").alias("race_surrogate_key"),
        col("raceId").alias("race_id"),
        surrogate_key("circuitId").alias("circuit_surrogate_key"),
        col("circuitId").alias("circuit_id"),
        bounded_int("year", 4).alias("race_year"),
        bounded_int("round", 3).alias("race_round"),
        F.trim(col("name")).alias("race_name"),
        date_from_text("date").alias("race_date"),
        time_of_day_text("time").alias("race_time_of_day"),
        *sessions,
        "ingestion_timestamp",
    )


def typed_results(raw: DataFrame, pad_fraction: bool = True) -> DataFrame:
    """Typed race results without surrogate keys (one row per raw row)."""
    fastest = int_from_text("fastestLap", 15)
    laps = col("laps")
    return raw.select(
        col("resultId").alias("race_result_id"),
        col("raceId").alias("race_id"),
        col("driverId").alias("driver_id"),
        col("constructorId").alias("constructor_id"),
        col("statusId").alias("race_status_id"),
        col("number").alias("car_number"),
        col("grid").alias("race_grid_position"),
        int_from_text("position", 3).alias("race_position"),
        F.trim(col("positionText")).alias("race_position_label"),
        col("positionOrder").alias("race_final_position_order"),
        decimal_from_text("points", 3, 1).alias("race_points"),
        laps.alias("race_laps_completed"),
        int_from_text("milliseconds", 20, "bigint").alias("race_duration_milliseconds"),
        null_if_exceeds(fastest, laps).alias("race_fastest_lap"),
        exceeds(fastest, laps).alias("is_inconsistent_fastest_lap"),
        col("rank").alias("race_fastest_lap_rank"),
        duration_ms("fastestLapTime", pad_fraction).alias("race_fastest_lap_time_milliseconds"),
        decimal_from_text(F.trim(col("fastestLapSpeed")), 10, 3).alias("race_fastest_lap_top_speed"),
        "ingestion_timestamp",
    )


def with_result_keys(results: DataFrame) -> DataFrame:
    """Put the surrogate key of each id of typed results in front of it."""
    keyed = {"race_result_id", "race_id", "driver_id", "constructor_id", "race_status_id"}
    columns = []
    for name in results.columns:
        if name in keyed:
            columns.append(surrogate_key(name).alias(name.removesuffix("_id") + "_surrogate_key"))
        columns.append(col(name))
    return results.select(*columns)


def clean_results(raw: DataFrame, pad_fraction: bool = True) -> DataFrame:
    """Typed and keyed race results, before deduplication (one row per raw row)."""
    return with_result_keys(typed_results(raw, pad_fraction))


def result_ranking() -> tuple:
    """Ranking of copies of one race entry: most points, then most laps (NULL as 0), then lowest id."""
    return (
        highest(F.coalesce(col("race_points"), F.lit(0))),
        highest(F.coalesce(col("race_laps_completed"), F.lit(0))),
        lowest("race_result_id"),
    )


def lap_ranking() -> tuple:
    """Ranking of copies of one lap: newest load (NULL oldest), then lowest time, then lowest position."""
    return newest("ingestion_timestamp"), lowest("lap_time_milliseconds"), lowest("lap_position")


def stop_ranking() -> tuple:
    """Ranking of copies of one stop: newest load (NULL oldest), then shortest, then earliest lap."""
    return (newest("ingestion_timestamp"), lowest("pit_stop_duration_milliseconds"), lowest("lap_number"),
            col("pit_stop_time_of_day"))


def stg_results(raw: DataFrame, pad_fraction: bool = True) -> DataFrame:
    """Race results: typed, fastest laps checked against laps, one row per race and driver.

    Copies of an entry are ranked by ``result_ranking()``; the winner keeps the
    number of copies in ``duplicate_race_result_count``. The output is hash
    partitioned on ``(race_id, driver_id)``, the grain every later join uses.
    Keys are hashed after the copies are resolved, so they are not shuffled.
    """
    return with_result_keys(keep_best_row(typed_results(raw, pad_fraction), ["race_id", "driver_id"], result_ranking(),
                                          count_col="duplicate_race_result_count"))


def results_with(raw: DataFrame, *columns: str) -> DataFrame:
    """Some columns of each race entry, as in ``stg_results``; reads and shuffles only what these take."""
    needed = ["race_result_id", "race_id", "driver_id", "race_points", "race_laps_completed", "ingestion_timestamp"]
    return keep_best_row(typed_results(raw).select(*dict.fromkeys([*needed, *columns])), ["race_id", "driver_id"], result_ranking())


def results_laps(raw: DataFrame) -> DataFrame:
    """The laps completed of each race entry."""
    return results_with(raw)


def stg_sprint_results(raw: DataFrame, pad_fraction: bool = True) -> DataFrame:
    """Sprint results: keys, typed numbers and parsed times; no deduplication."""
    return raw.select(
        surrogate_key("resultId").alias("sprint_result_surrogate_key"),
        col("resultId").alias("sprint_result_id"),
        surrogate_key("raceId").alias("race_surrogate_key"),
        col("raceId").alias("race_id"),
        surrogate_key("driverId").alias("driver_surrogate_key"),
        col("driverId").alias("driver_id"),
        surrogate_key("constructorId").alias("constructor_surrogate_key"),
        col("constructorId").alias("constructor_id"),
        surrogate_key("statusId").alias("sprint_status_surrogate_key"),
        col("statusId").alias("sprint_status_id"),
        col("number").alias("car_number"),
        col("grid").alias("sprint_grid_position"),
        F.trim(col("position")).alias("sprint_position"),
        F.trim(col("positionText")).alias("sprint_position_label"),
        col("positionOrder").alias("sprint_final_position_order"),
        decimal_from_text("points", 3, 1).alias("sprint_points"),
        col("laps").alias("sprint_laps_completed"),
        int_from_text("milliseconds", 20, "bigint").alias("sprint_duration_milliseconds"),
        int_from_text("fastestLap", 15).alias("sprint_fastest_lap"),
        duration_ms("fastestLapTime", pad_fraction).alias("sprint_fastest_lap_time"),
        "ingestion_timestamp",
    )


def stg_lap_times(raw: DataFrame) -> DataFrame:
    """Lap timings: one row per race, driver and lap, with keys and the anomaly flag.

    Re-sent laps are resolved to the newest load (NULL load time counts oldest),
    then the lowest time and position, by an aggregation that combines copies
    on every task before the shuffle, so a lap sent many times stays cheap.
    The ranking holds all values of a lap, so these are read back from it and
    not shuffled a second time.
    """
    laps = raw.select(
        col("raceId").alias("race_id"),
        col("driverId").alias("driver_id"),
        col("lap").alias("lap_number"),
        col("position").alias("lap_position"),
        col("milliseconds").alias("lap_time_milliseconds"),
        "ingestion_timestamp",
    )
    ranking = F.struct(*[part.alias(name) for name, part in zip(("loaded", "faster", "ahead"), lap_ranking())])
    best = laps.groupBy("race_id", "driver_id", "lap_number").agg(F.max(ranking).alias("best")).select(
        "race_id", "driver_id", "lap_number", (-col("best.ahead")).alias("lap_position"),
        (-col("best.faster")).alias("lap_time_milliseconds"), col("best.loaded").alias("ingestion_timestamp"))
    return best.select(
        surrogate_key("race_id", "driver_id", "lap_number").alias("lap_time_surrogate_key"),
        surrogate_key("race_id").alias("race_surrogate_key"),
        "race_id",
        surrogate_key("driver_id").alias("driver_surrogate_key"),
        "driver_id", "lap_number", "lap_position", "lap_time_milliseconds",
        over_threshold("lap_time_milliseconds").alias("is_anomalous_lap"),
        "ingestion_timestamp",
    )


def stg_pit_stops(raw: DataFrame, keep_duration_text: bool = False) -> DataFrame:
    """Pit stops: one row per race, driver and stop, keyed, with the clock time as ``HH:mm:ss``.

    Copies are resolved like laps (newest load, then shortest, then earliest
    lap). ``keep_duration_text`` adds the kept row's raw duration text as a last
    column, ``duration_text``.
    """
    stops = raw.select(
        col("raceId").alias("race_id"),
        col("driverId").alias("driver_id"),
        col("stop").alias("stop_number"),
        col("lap").alias("lap_number"),
        time_of_day_text("time").alias("pit_stop_time_of_day"),
        col("milliseconds").alias("pit_stop_duration_milliseconds"),
        col("duration").alias("duration_text"),
        "ingestion_timestamp",
    )
    best = keep_best_row(stops, ["race_id", "driver_id", "stop_number"], stop_ranking())
    return best.select(
        surrogate_key("race_id", "driver_id", "stop_number").alias("pit_stop_surrogate_key"),
        surrogate_key("race_id").alias("race_surrogate_key"),
        "race_id",
        surrogate_key("driver_id").alias("driver_surrogate_key"),
        "driver_id", "stop_number", "lap_number", "pit_stop_time_of_day", "pit_stop_duration_milliseconds",
        "ingestion_timestamp", *(["duration_text"] if keep_duration_text else []),
    )


def stg_qualifying(raw: DataFrame, pad_fraction: bool = True) -> DataFrame:
    """Qualifying: keys, typed numbers, three session times in milliseconds with anomaly flags."""
    sessions = []
    for n in (1, 2, 3):
        ms = duration_ms(f"q{n}", pad_fraction)
        sessions.append(ms.alias(f"q{n}_time_milliseconds"))
        sessions.append(over_threshold(ms).alias(f"is_anomalous_q{n}"))
    return raw.select(
        surrogate_key("qualifyId").alias("qualify_surrogate_key"),
        col("qualifyId").alias("qualify_id"),
        surrogate_key("raceId").alias("race_surrogate_key"),
        col("raceId").alias("race_id"),
        surrogate_key("driverId").alias("driver_surrogate_key"),
        col("driverId").alias("driver_id"),
        surrogate_key("constructorId").alias("constructor_surrogate_key"),
        col("constructorId").alias("constructor_id"),
        col("number").alias("car_number"),
        col("position").alias("qualifying_position"),
        *sessions,
        "ingestion_timestamp",
    )


def stg_driver_standings(raw: DataFrame) -> DataFrame:
    """Drivers' championship standings after each race, as delivered (never recomputed)."""
    return raw.select(
        surrogate_key("driverStandingsId").alias("driver_standing_surrogate_key"),
        col("driverStandingsId").alias("driver_standing_id"),
        surrogate_key("raceId").alias("race_surrogate_key"),
        col("raceId").alias("race_id"),
        surrogate_key("driverId").alias("driver_surrogate_key"),
        col("driverId").alias("driver_id"),
        decimal_from_text("points", 4, 1).alias("driver_points"),
        col("position").alias("driver_position_number"),
        F.trim(col("positionText")).alias("driver_position_label"),
        col("wins").alias("driver_wins"),
        "ingestion_timestamp",
    )


def stg_constructor_results(raw: DataFrame) -> DataFrame:
    """Per-race constructor results: keys, points and an upper-cased status code."""
    return raw.select(
        surrogate_key("constructorResultsId").alias("constructor_result_surrogate_key"),
        col("constructorResultsId").alias("constructor_result_id"),
        surrogate_key("raceId").alias("race_surrogate_key"),
        col("raceId").alias("race_id"),
        surrogate_key("constructorId").alias("constructor_surrogate_key"),
        col("constructorId").alias("constructor_id"),
        decimal_from_text("points", 3, 1).alias("constructor_points"),
        F.upper(F.trim(col("status"))).alias("status_code"),
        "ingestion_timestamp",
    )


def stg_constructor_standings(raw: DataFrame) -> DataFrame:
    """Constructors' championship standings after each race."""
    return raw.select(
        surrogate_key("constructorStandingsId").alias("constructor_standing_surrogate_key"),
        col("constructorStandingsId").alias("constructor_standing_id"),
        surrogate_key("raceId").alias("race_surrogate_key"),
        col("raceId").alias("race_id"),
        surrogate_key("constructorId").alias("constructor_surrogate_key"),
        col("constructorId").alias("constructor_id"),
        decimal_from_text("points", 4, 1).alias("constructor_points"),
        col("position").alias("constructor_position"),
        F.upper(F.trim(col("positionText"))).alias("constructor_position_text"),
        col("wins").alias("constructor_wins"),
        "ingestion_timestamp",
    )
