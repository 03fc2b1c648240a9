"""Comparisons within a race weekend: the order lap by lap, pace from stint to stint, and teammates against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitwall.operators import highest, keep_best_row, newest

col = F.col


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per race, driver and stint: its laps, best and mean lap time, and how lap times drift.

    ``laps`` and ``stops`` are the staged tables. A stop ends the stint with
    the lap it is made on; several stops on one lap end one stint. Rows without
    a lap number are left out. Times count only if known and not anomalous;
    ``lap_time_trend`` is the slope of the least-squares line in milliseconds
    per lap, NULL below two such laps. The running count of stops spans one
    driver's laps of one race.
    """
    entry = ["race_id", "driver_id"]
    timed = F.when(~F.coalesce(col("is_anomalous_lap"), F.lit(False)), col("lap_time_milliseconds"))
    rows = laps.where(col("lap_number").isNotNull()).select(*entry, "lap_number", timed.alias("time"), F.lit(0).alias("stop"))
    ends = stops.where(col("lap_number").isNotNull()).select(*entry, "lap_number").distinct() \
        .select("*", F.lit(None).cast("bigint").alias("time"), F.lit(1).alias("stop"))
    # a stop sorts behind its own lap, so it counts only for later ones
    before = Window.partitionBy(*entry).orderBy("lap_number", "stop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.unionByName(ends).withColumn("stint_number", (F.sum("stop").over(before) + 1).cast("int")).where("stop = 0")
    x = F.when(col("time").isNotNull(), col("lap_number")).cast("double")
    y = col("time").cast("double")
    n = F.count("time")
    # whole numbers throughout, so only the division rounds
    slope = F.when(n > 1, (n * F.sum(x * y) - F.sum(x) * F.sum(y)) / F.nullif(n * F.sum(x * x) - F.sum(x) * F.sum(x), F.lit(0.0)))
    return numbered.groupBy(*entry, "stint_number").agg(
        F.min("lap_number").alias("first_lap_number"), F.max("lap_number").alias("last_lap_number"),
        F.count(F.lit(1)).alias("lap_count"), F.min("time").alias("best_lap_time_milliseconds"),
        F.avg("time").alias("avg_lap_time_milliseconds"), F.round(slope, 3).alias("lap_time_trend"))


def teammate_head_to_head(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per season, constructor and pair of its drivers, over the races that both entered for it.

    ``results`` holds one row per race and driver, ``qualifying`` the rows with
    their best time; of several for a race and driver the newest load counts.
    Equal or missing positions count for neither driver. A race and constructor
    is the join key, so a constructor that enters every race spreads over them.
    """
    years = races.where(col("race_year").isNotNull()).select("race_id", "race_year")
    sessions = keep_best_row(
        qualifying.select("race_id", "driver_id", "qualify_id", "ingestion_timestamp",
                          col("qualifying_position").alias("grid"), col("best_qualifying_time_milliseconds").alias("lap")),
        ["race_id", "driver_id"], (newest("ingestion_timestamp"), highest("qualify_id")))
    entries = results.select("race_id", "driver_id", "constructor_id", col("race_final_position_order").alias("finish"),
                             F.coalesce("race_points", F.lit(0)).alias("points")) \
        .join(sessions.select("race_id", "driver_id", "grid", "lap"), ["race_id", "driver_id"], "left").join(years, "race_id")
    mates = entries.select("race_id", "constructor_id", col("driver_id").alias("teammate_id"),
                           *(col(c).alias(f"mate_{c}") for c in ("finish", "points", "grid", "lap")))
    pairs = entries.join(mates, ["race_id", "constructor_id"]).where("driver_id < teammate_id")

    def ahead(a: str, b: str):
        return F.count_if(F.coalesce(col(a) < col(b), F.lit(False)))

    return pairs.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races_together"),
        ahead("finish", "mate_finish").alias("driver_finished_ahead"),
        ahead("mate_finish", "finish").alias("teammate_finished_ahead"),
        ahead("grid", "mate_grid").alias("driver_qualified_ahead"),
        ahead("mate_grid", "grid").alias("teammate_qualified_ahead"),
        F.sum("points").cast("decimal(13,1)").alias("driver_points"),
        F.sum("mate_points").cast("decimal(13,1)").alias("teammate_points"),
        F.avg(col("lap") - col("mate_lap")).alias("avg_qualifying_gap_milliseconds"))


def race_lap_chart(laps: DataFrame) -> DataFrame:
    """Where every driver stood after each lap by the timings: order, gaps, and places gained since the lap before.

    ``laps`` is the staged table; only laps from number 1 on count. A driver's
    elapsed time is known while every lap so far has a time; without it the row has
    no position and no gaps. Drivers with equal times share a position. Each window
    spans one driver's race or one lap of a race.
    """
    entry, lap = Window.partitionBy("race_id", "driver_id").orderBy("lap_number"), Window.partitionBy("race_id", "lap_number")
    so_far = entry.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    time, elapsed = col("lap_time_milliseconds"), col("elapsed_milliseconds")
    timed = laps.where("lap_number >= 1").select(
        "race_id", "driver_id", "lap_number",
        F.when(F.count(time).over(so_far) == col("lap_number"), F.sum(time).over(so_far)).alias("elapsed_milliseconds"))
    in_order = lap.orderBy(elapsed.asc_nulls_last())
    ahead = F.max(elapsed).over(lap.orderBy(elapsed).rangeBetween(Window.unboundedPreceding, -1))
    placed = timed.select(
        "*", F.when(elapsed.isNotNull(), F.rank().over(in_order)).alias("running_position"),
        (elapsed - F.min(elapsed).over(lap)).alias("gap_to_leader_milliseconds"),
        (elapsed - ahead).alias("gap_to_next_milliseconds"))
    # A known elapsed time means that the row before is the lap before.
    return placed.withColumn("places_gained", F.lag("running_position").over(entry) - col("running_position"))
