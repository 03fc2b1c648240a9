"""Championship standings derived from race results, and their reconciliation with the published ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitwall.functions import decimal_from_text
from pitwall.operators import highest, keep_best_row, newest

col = F.col


def season_totals(results: DataFrame, races: DataFrame, competitor: str) -> DataFrame:
    """``points`` and ``wins`` of the season so far, per race and ``competitor`` (a driver or constructor id column).

    ``results`` holds one row per race entry. It is summed per race and
    competitor before anything is windowed, so a season's running total spans
    at most that season's races. Races without a known year are left out.
    """
    known = races.where(col("race_year").isNotNull()).select("race_id", "race_year", "race_round")
    per_race = results.groupBy("race_id", competitor).agg(
        F.coalesce(F.sum("race_points"), F.lit(0)).alias("points"),
        F.count_if(F.coalesce(col("race_final_position_order") == 1, F.lit(False))).alias("wins")).join(known, "race_id")
    so_far = Window.partitionBy("race_year", competitor).orderBy(col("race_round").asc_nulls_last(), "race_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_race.withColumns({
        "points": F.sum("points").over(so_far).cast("decimal(13,1)"), "wins": F.sum("wins").over(so_far)})


def constructor_standings_from_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per race and constructor: points and wins of the season so far, and the rank among that race's entrants.

    Full ties share a position.
    """
    rank = F.rank().over(Window.partitionBy("race_id").orderBy(F.desc("points"), F.desc("wins")))
    return season_totals(results, races, "constructor_id").select(
        "race_id", "constructor_id", "race_year", "race_round", col("points").alias("constructor_points"),
        rank.alias("constructor_position"), col("wins").alias("constructor_wins"))


def standings_reconciliation(results: DataFrame, races: DataFrame, drivers_standings: DataFrame,
                             constructor_standings: DataFrame) -> DataFrame:
    """Published season points and wins beside those recomputed from results, with the kind of difference.

    The standings are the raw tables; of rows that repeat a race and competitor
    the newest load counts, then the highest id. Each side has one row per
    competitor and race, so both are stacked and grouped rather than joined: a
    missing side leaves NULLs, and NULL ids meet.
    """
    sides = []
    for championship, published, row_id, raw_id, competitor in (
            ("drivers", drivers_standings, "driverStandingsId", "driverId", "driver_id"),
            ("constructors", constructor_standings, "constructorStandingsId", "constructorId", "constructor_id")):
        rows = published.select(
            col("raceId").alias("race_id"), col(raw_id).alias("competitor_id"), row_id, "ingestion_timestamp",
            decimal_from_text("points", 13, 1).alias("points"), col("wins").cast("bigint").alias("wins"))
        newest_rows = keep_best_row(rows, ["race_id", "competitor_id"], (newest("ingestion_timestamp"), highest(row_id)))
        totals = season_totals(results, races, competitor).withColumnRenamed(competitor, "competitor_id")
        for side, df in (("published", newest_rows), ("computed", totals)):
            sides.append(df.select(F.lit(championship).alias("championship"), "race_id", "competitor_id",
                                   F.struct("points", "wins").alias(side)))
    stacked = sides[0]
    for side in sides[1:]:
        stacked = stacked.unionByName(side, allowMissingColumns=True)
    both = stacked.groupBy("championship", "race_id", "competitor_id").agg(
        F.max("published").alias("published"), F.max("computed").alias("computed"))
    published, computed = col("published"), col("computed")
    category = (F.when(computed.isNull(), "only_published").when(published.isNull(), "only_computed")
                .when(~published["points"].eqNullSafe(computed["points"]), "points_differ")
                .when(~published["wins"].eqNullSafe(computed["wins"]), "wins_differ").otherwise("match"))
    return both.select(
        "championship", "race_id", "competitor_id", published["points"].alias("published_points"),
        computed["points"].alias("computed_points"), (published["points"] - computed["points"]).alias("points_gap"),
        published["wins"].alias("published_wins"), computed["wins"].alias("computed_wins"),
        category.alias("standings_match_category"))
