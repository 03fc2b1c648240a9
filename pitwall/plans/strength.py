"""Strength of drivers across eras, from who finished ahead of whom.

In every race each driver votes for all drivers who finished ahead. A vote weighs
as much as its voter's strength, divided by all votes the driver gave (PageRank).
Votes are never written out pair by pair: the votes that reach a driver in a race are a
running sum over the drivers further back, so each round grows with the entries and not with their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitwall.operators.sizing import DEFAULT_MAX_ROWS
from pitwall.sources.scratch import work_folder

col = F.col
ROUNDS_AT_ONCE = 8


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def driver_strength(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """One row per driver: races, votes received and given, and ``strength``; strengths sum to 1.

    ``results`` has one row per race and driver with ``race_final_position_order``;
    rows without one are left out, and equal positions give no vote. Drivers without a
    vote to give spread their strength evenly. Every strength is within
    ``tolerance`` (relative) of the exact solution. An empty table gives no rows.
    """
    place = "race_final_position_order"
    race = Window.partitionBy("race_id")
    behind = race.orderBy(col(place).desc()).rangeBetween(Window.unboundedPreceding, -1)
    ahead = race.orderBy(col(place)).rangeBetween(Window.unboundedPreceding, -1)
    entries = _stored(results.where(col(place).isNotNull()).select(
        "race_id", "driver_id", place, F.count(F.lit(1)).over(behind).alias("received"), F.count(F.lit(1)).over(ahead).alias("given")), "entries")
    drivers = _stored(entries.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races_count"), F.sum("received").alias("votes_received"), F.sum("given").alias("votes_given")), "drivers")
    small = drivers.count() <= DEFAULT_MAX_ROWS

    def one_per_driver(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    votes = _stored(entries.join(one_per_driver(drivers.select("driver_id", "votes_given")), "driver_id")
                    .select("race_id", "driver_id", place, F.when(col("votes_given") > 0, 1 / col("votes_given")).otherwise(0.0).alias("share")), "votes")

    def next_round(weights: DataFrame) -> DataFrame:
        reached = votes.join(one_per_driver(weights.select("driver_id", "weight")), "driver_id").select(
            "driver_id", col("weight").alias("before"), F.sum(col("weight") * col("share")).over(behind).alias("votes"))
        return reached.groupBy("driver_id").agg(
            (1 + damping * F.coalesce(F.sum("votes"), F.lit(0.0))).alias("weight"), F.first("before").alias("before"))

    # Weights solve w = 1 + damping * votes(w). What all drivers get alike only scales them, so the sum is set to 1 at the end.
    # A round shrinks the summed change by the damping at least, which bounds all changes still to come; no weight is below 1.
    weights = drivers.select("driver_id", F.lit(1 / (1 - damping)).alias("weight"))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            weights = next_round(weights)
        weights = _stored(weights, "weights")
        total, change = weights.agg(F.sum("weight"), F.sum(F.abs(col("weight") - col("before")))).first()
        if not total or change * damping / (1 - damping) < tolerance / 2:
            break
        # Drivers of one era seldom meet those of another, so what is still to come is mostly the last change times a geometric series.
        weights = weights.withColumn("weight", col("weight") + (col("weight") - col("before")) * damping / (1 - damping))
    return drivers.join(one_per_driver(weights.select("driver_id", "weight")), "driver_id").select(
        "driver_id", "races_count", "votes_received", "votes_given", (col("weight") / F.lit(total or 1.0)).alias("strength"))
