"""Marts: circuit performance per season era, and driver racecraft per season.

Both aggregate the fact on the group keys first (partial aggregation on every
task, so a driver or circuit holding a large share of rows is combined before
the shuffle) and only then attach the dimension attributes by key, which avoids
carrying strings through the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.functions import exact_mean, ratio
from pitwall.operators import broadcast_if_small

col = F.col

CIRCUIT_MART_CONTRACT = (
    "circuit_key string, season_era string, circuit_name string, circuit_display_name string, "
    "circuit_country string, circuit_city string, altitude_meters int, altitude_category string, "
    "is_high_altitude_circuit boolean, hemisphere string, driver_race_count bigint, distinct_seasons_count bigint, "
    "distinct_decades_count bigint, avg_positions_gained double, gain_positions_ratio double, "
    "lose_positions_ratio double, points_finish_ratio double, avg_grid_position_points_finishers double, "
    "pole_to_win_ratio double, dnf_ratio double, finished_ratio double, disqualified_ratio double, "
    "avg_pit_stops_per_entry double, avg_best_lap_time_ms double"
)

DRIVER_MART_CONTRACT = (
    "driver_key string, driver_full_name string, driver_display_name string, driver_code string, "
    "season_year int, season_era string, races_count bigint, avg_positions_gained double, finish_ratio double, "
    "dnf_ratio double, avg_points_per_race double, points_finish_ratio double, salvage_ratio double, "
    "throw_away_ratio double"
)

# Dimension sides joined to the marts are broadcast below this many rows.
MART_DIM_BROADCAST_ROWS = 1_000_000


def _season_lookup(seasons: DataFrame) -> DataFrame:
    return broadcast_if_small(seasons.select("season_key", "season_year", "season_decade", "season_era"))


def mart_circuit_performance(fact: DataFrame, circuits: DataFrame, seasons: DataFrame) -> DataFrame:
    """24 columns per ``(circuit_key, season_era)``, sorted by circuit name then era (NULLs last).

    ``n`` counts every fact row of the group; ratios are rows meeting a
    condition over ``n``; the pole ratio is NULL for a group without a pole.
    Distinct seasons and decades are exact: the sets are bounded by the
    calendar (one entry per year), so ``collect_set`` keeps them in one pass
    with partial aggregation, instead of the expand-and-reshuffle plan of two
    ``count(distinct)``.
    """
    grid, finish, points = col("race_grid_position"), col("race_final_position_order"), col("race_points")
    gained = grid - finish
    outcome = col("status_outcome")
    rows = fact.select("circuit_key", "season_key", "race_grid_position", "race_final_position_order",
                       "race_points", "status_outcome", "pit_stop_count", "best_lap_time_milliseconds")
    with_season = rows.join(_season_lookup(seasons), "season_key", "left")
    agg = with_season.groupBy("circuit_key", "season_era").agg(
        F.count(F.lit(1)).alias("driver_race_count"),
        F.size(F.collect_set("season_year")).cast("bigint").alias("distinct_seasons_count"),
        F.size(F.collect_set("season_decade")).cast("bigint").alias("distinct_decades_count"),
        exact_mean(gained).alias("avg_positions_gained"),
        ratio(gained > 0).alias("gain_positions_ratio"),
        ratio(gained < 0).alias("lose_positions_ratio"),
        ratio(points > 0).alias("points_finish_ratio"),
        exact_mean(F.when(points > 0, grid)).alias("avg_grid_position_points_finishers"),
        ratio(finish == 1, over=F.coalesce(grid == 1, F.lit(False))).alias("pole_to_win_ratio"),
        ratio(outcome == "DNF").alias("dnf_ratio"),
        ratio(outcome == "FINISHED").alias("finished_ratio"),
        ratio(outcome == "DISQUALIFIED").alias("disqualified_ratio"),
        exact_mean("pit_stop_count").alias("avg_pit_stops_per_entry"),
        exact_mean("best_lap_time_milliseconds").alias("avg_best_lap_time_ms"),
    )
    attrs = broadcast_if_small(circuits.select(
        "circuit_key", "circuit_name", "circuit_display_name", col("country").alias("circuit_country"),
        col("city").alias("circuit_city"), "altitude_meters", "altitude_category", "is_high_altitude_circuit",
        "hemisphere"), MART_DIM_BROADCAST_ROWS)
    out = agg.join(attrs, "circuit_key", "left")
    return (out.select(*[f.split(" ")[0] for f in CIRCUIT_MART_CONTRACT.split(", ")])
            .orderBy(col("circuit_name").asc_nulls_last(), col("season_era").asc_nulls_last()))


def mart_driver_racecraft(fact: DataFrame, drivers: DataFrame, seasons: DataFrame) -> DataFrame:
    """14 columns per ``(driver_key, season_year, season_era)``, sorted by name, then year descending.

    Salvage: scoring from a start outside the top ten; throw-away: no points
    from a top-five start (grid 0, a pit-lane start, counts as top five). Both
    are 0.0 for a driver-season without such starts.
    """
    grid, finish, points = col("race_grid_position"), col("race_final_position_order"), col("race_points")
    outcome = col("status_outcome")
    rows = fact.select("driver_key", "season_key", "race_grid_position", "race_final_position_order",
                       "race_points", "status_outcome")
    with_season = rows.join(_season_lookup(seasons), "season_key", "left")
    agg = with_season.groupBy("driver_key", "season_year", "season_era").agg(
        F.count(F.lit(1)).alias("races_count"),
        exact_mean(grid - finish).alias("avg_positions_gained"),
        ratio(outcome.isin("FINISHED", "CLASSIFIED")).alias("finish_ratio"),
        ratio(outcome == "DNF").alias("dnf_ratio"),
        exact_mean(points).alias("avg_points_per_race"),
        ratio(points > 0).alias("points_finish_ratio"),
        F.coalesce(ratio(points > 0, over=F.coalesce(grid > 10, F.lit(False))), F.lit(0.0)).alias("salvage_ratio"),
        F.coalesce(ratio(points == 0, over=F.coalesce(grid <= 5, F.lit(False))), F.lit(0.0))
        .alias("throw_away_ratio"),
    )
    names = broadcast_if_small(drivers.select(
        "driver_key", "driver_full_name", "driver_display_name",
        F.coalesce(col("driver_code"), F.lit("NO DATA")).alias("driver_code")), MART_DIM_BROADCAST_ROWS)
    out = agg.join(names, "driver_key", "left").withColumn(
        "driver_code", F.coalesce(col("driver_code"), F.lit("NO DATA")))
    return (out.select(*[f.split(" ")[0] for f in DRIVER_MART_CONTRACT.split(", ")])
            .orderBy(col("driver_full_name").asc_nulls_last(), col("season_year").desc_nulls_first()))
