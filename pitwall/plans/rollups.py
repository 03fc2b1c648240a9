"""Race-driver rollups: laps, lap reconciliation, pit stops and best qualifying.

All rollups group on the natural ids ``(race_id, driver_id)``. Staged laps and
stops arrive hash partitioned on those ids, so the aggregations need no second
shuffle, and the reconciliation's full outer join with staged results (also
partitioned on them) is a co-partitioned sort-merge join. Surrogate keys are
hashed once per group, after aggregating, instead of once per lap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.functions import exact_mean, surrogate_key, wall_clock

col = F.col

# Largest lap-count gap still called a small mismatch.
SMALL_MISMATCH_LAPS = 5

# The six reconciliation categories, in the order they are tested.
LAP_MATCH_CATEGORIES = ("only_results", "only_lap_times", "no_data", "match", "small_mismatch", "large_mismatch")


def _ts(as_of: datetime) -> Column:
    return wall_clock(as_of)


def with_race_driver_keys(df: DataFrame) -> DataFrame:
    """Add race, driver and race-driver surrogate keys computed from the ids."""
    race_key = surrogate_key("race_id")
    driver_key = surrogate_key("driver_id")
    return df.withColumns({
        "race_driver_surrogate_key": surrogate_key(race_key, driver_key),
        "race_surrogate_key": race_key,
        "driver_surrogate_key": driver_key,
    })


def lap_rollup(laps: DataFrame, as_of: datetime) -> DataFrame:
    """One row per race and driver with at least one staged lap.

    Counts and positions use every lap; best, mean and total time use only laps
    not flagged anomalous. A NULL load time is read as ``as_of``.
    """
    clean_ms = F.when(~col("is_anomalous_lap"), col("lap_time_milliseconds"))
    agg = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_from_lap_times"),
        F.min(clean_ms).alias("best_lap_time_milliseconds"),
        exact_mean(clean_ms).alias("avg_lap_time_milliseconds"),
        F.sum(clean_ms).alias("total_lap_time_milliseconds"),
        F.min("lap_position").alias("best_lap_position"),
        F.max("lap_position").alias("worst_lap_position"),
        exact_mean("lap_position").alias("avg_lap_position"),
        F.max(F.coalesce(col("ingestion_timestamp"), _ts(as_of))).alias("ingestion_timestamp"),
    )
    return with_race_driver_keys(agg).select(
        "race_driver_surrogate_key", "race_surrogate_key", "race_id", "driver_surrogate_key", "driver_id",
        "laps_from_lap_times", "best_lap_time_milliseconds", "avg_lap_time_milliseconds",
        "total_lap_time_milliseconds", "best_lap_position", "worst_lap_position", "avg_lap_position",
        "ingestion_timestamp",
    )


def lap_match_category(counted: Column, reported: Column, small: int = SMALL_MISMATCH_LAPS) -> Column:
    """Category of the gap between laps counted in timings and laps reported in results."""
    return (F.when(counted.isNull() & reported.isNotNull(), "only_results")
            .when(counted.isNotNull() & reported.isNull(), "only_lap_times")
            .when(counted.isNull() & reported.isNull(), "no_data")
            .when(counted == reported, "match")
            .when(F.abs(counted - reported) <= small, "small_mismatch")
            .otherwise("large_mismatch"))


def lap_mismatch_flag(counted: Column, reported: Column) -> Column:
    """True when both counts are known and differ."""
    return F.coalesce(counted != reported, F.lit(False))


ROLLUP_MEASURES = (
    "best_lap_time_milliseconds", "avg_lap_time_milliseconds", "total_lap_time_milliseconds",
    "best_lap_position", "worst_lap_position", "avg_lap_position",
)


def lap_reconciliation(rollup: DataFrame, results: DataFrame, as_of: datetime) -> DataFrame:
    """Full outer match of the lap rollup with staged results on ``(race_id, driver_id)``.

    One row per pair present on either side, with both lap counts, the gap's
    category and a mismatch flag. The load time is the later of the two sides'
    (the one present if only one is; ``as_of`` if neither has one).
    """
    a = rollup.alias("a")
    r = results.select("race_id", "driver_id", "race_laps_completed", "ingestion_timestamp").alias("r")
    joined = a.join(r, (col("a.race_id") == col("r.race_id")) & (col("a.driver_id") == col("r.driver_id")), "full")
    counted, reported = col("a.laps_from_lap_times"), col("r.race_laps_completed")
    out = joined.select(
        F.coalesce(col("a.race_id"), col("r.race_id")).alias("race_id"),
        F.coalesce(col("a.driver_id"), col("r.driver_id")).alias("driver_id"),
        counted.alias("laps_from_lap_times"),
        reported.alias("laps_from_results"),
        *[col(f"a.{m}").alias(m) for m in ROLLUP_MEASURES],
        F.coalesce(F.greatest(col("a.ingestion_timestamp"), col("r.ingestion_timestamp")), _ts(as_of))
        .alias("ingestion_timestamp"),
        lap_match_category(counted, reported).alias("lap_match_category"),
        lap_mismatch_flag(counted, reported).alias("lap_data_mismatch_flag"),
    )
    return with_race_driver_keys(out).select(
        "race_driver_surrogate_key", "race_surrogate_key", "race_id", "driver_surrogate_key", "driver_id",
        "laps_from_lap_times", "laps_from_results", *ROLLUP_MEASURES, "ingestion_timestamp",
        "lap_match_category", "lap_data_mismatch_flag",
    )


def pit_stop_rollup(stops: DataFrame) -> DataFrame:
    """One row per race and driver with at least one staged stop; no outlier filter."""
    ms = col("pit_stop_duration_milliseconds")
    agg = stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("pit_stop_count"),
        F.min(ms).alias("best_pit_stop_duration_milliseconds"),
        F.max(ms).alias("worst_pit_stop_duration_milliseconds"),
        exact_mean(ms).alias("avg_pit_stop_duration_milliseconds"),
        F.sum(ms).alias("total_pit_stop_duration_milliseconds"),
        F.min("lap_number").alias("first_pit_lap_number"),
        F.max("lap_number").alias("last_pit_lap_number"),
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
    )
    return with_race_driver_keys(agg).select(
        "race_driver_surrogate_key", "race_surrogate_key", "race_id", "driver_surrogate_key", "driver_id",
        "pit_stop_count", "best_pit_stop_duration_milliseconds", "worst_pit_stop_duration_milliseconds",
        "avg_pit_stop_duration_milliseconds", "total_pit_stop_duration_milliseconds", "first_pit_lap_number",
        "last_pit_lap_number", "ingestion_timestamp",
    )


SESSION_TIMES = ("q1_time_milliseconds", "q2_time_milliseconds", "q3_time_milliseconds")


def qualifying_best(qualifying: DataFrame, require_all_sessions: bool = False) -> DataFrame:
    """Each staged qualifying row plus its best non-zero time, the session that set it and flags.

    Row-wise, no shuffle. ``best_qualifying_session`` prefers ``Q3``, then
    ``Q2``, then ``Q1`` on ties and is ``NONE`` without a best time. With
    ``require_all_sessions`` the best time is NULL unless all three sessions
    have a time (the strict ``least`` of some warehouses).
    """
    nonzero = [F.nullif(col(c), F.lit(0)) for c in SESSION_TIMES]
    best = F.least(*nonzero)
    if require_all_sessions:
        best = F.when(nonzero[0].isNotNull() & nonzero[1].isNotNull() & nonzero[2].isNotNull(), best)
    q1, q2, q3 = (col(c) for c in SESSION_TIMES)
    session = (F.when(best.isNull(), "NONE")
               .when(q3 == best, "Q3").when(q2 == best, "Q2").when(q1 == best, "Q1")
               .otherwise("NONE"))
    entered = sum((c.isNotNull().cast("int") for c in (q1, q2, q3)), F.lit(0))
    keyed = qualifying.withColumn(
        "race_driver_surrogate_key", surrogate_key(col("race_surrogate_key"), col("driver_surrogate_key")))
    return keyed.select(
        "race_driver_surrogate_key", *[c for c in qualifying.columns],
        best.alias("best_qualifying_time_milliseconds"),
        session.alias("best_qualifying_session"),
        entered.cast("int").alias("qualifying_sessions_entered"),
        q2.isNotNull().alias("qualified_for_q2"),
        q3.isNotNull().alias("qualified_for_q3"),
    )
