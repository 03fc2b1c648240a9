"""Golden cases: dimensions, outcome classification, fact and marts on small rows.

The rows were written for these tests; names, places and numbers are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pitwall.plans import marts, star


def test_circuit_dimension(spark):
    stg = spark.createDataFrame([
        ("k-dune", 31, "dune", "Dune Loop", "Port Hale", "Norland", 12.25, -3.5, 18),
        ("k-fern", 32, "fern", "Fern Valley Ring", "Ostby", "Sudria", -41.0, 171.5, 512),
        ("k-peak", 33, "peak", "Círculo Alto", "Villa Niebla", "Andara", 0.5, -70.25, 3100),
        ("k-gap", 34, "gap", "Unsurveyed Track", "Lowtown", "Sudria", -0.5, 20.0, None),
        ("k-lost", 35, "lost", "Lost Mile", None, "Norland", None, None, 1400),
    ], "circuit_surrogate_key string, circuit_id bigint, circuit_referency string, circuit_name string, city string, "
       "country string, latitude double, longitude double, altitude_meters int")
    rows = {r["circuit_id"]: r for r in star.dim_circuits(stg).collect()}
    bands = {i: (r["hemisphere"], r["altitude_category"], r["is_high_altitude_circuit"]) for i, r in rows.items()}
    assert bands == {31: ("NORTH", "LOW", False), 32: ("SOUTH", "MEDIUM", False), 33: ("NORTH", "HIGH", True),
                     34: ("SOUTH", "UNKNOWN", False), 35: ("SOUTH", "HIGH", True)}
    assert rows[31]["circuit_display_name"] == "Dune Loop (Port Hale, Norland)"
    assert rows[35]["circuit_display_name"] is None


def test_altitude_band_edges(spark):
    stg = spark.createDataFrame([(a,) for a in (199, 200, 800, 801, 1000)], "altitude_meters int").select(
        F.lit("k").alias("circuit_surrogate_key"), F.lit(1).cast("bigint").alias("circuit_id"),
        *[F.lit("x").alias(c) for c in ("circuit_referency", "circuit_name", "city", "country")],
        F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"), "altitude_meters")
    out = [(r["altitude_category"], r["is_high_altitude_circuit"])
           for r in star.dim_circuits(stg).orderBy("altitude_meters").collect()]
    assert out == [("LOW", False), ("MEDIUM", False), ("MEDIUM", False), ("HIGH", False), ("HIGH", True)]


def test_race_dimension(spark):
    stg = spark.createDataFrame([
        ("r-7", 7, 2011, 3, "Harbour Sprint Cup", "k-dune", 31, dt.date(2011, 2, 28), "09:05:30"),
        ("r-8", 8, 1987, 12, "Fern Trophy", "k-fern", 32, dt.date(1987, 11, 4), None),
        ("r-9", 9, 2011, 4, "Postponed Cup", "k-dune", 31, None, "09:05:30"),
    ], "race_surrogate_key string, race_id bigint, race_year int, race_round int, race_name string, "
       "circuit_surrogate_key string, circuit_id bigint, race_date date, race_time_of_day string")
    rows = {r["race_id"]: r for r in star.dim_races(stg).collect()}
    assert [rows[i]["race_datetime_utc"] for i in (7, 8, 9)] == [
        dt.datetime(2011, 2, 28, 9, 5, 30), dt.datetime(1987, 11, 4), None]
    calendar = [(rows[i]["race_weekday_name"], rows[i]["race_month_number"], rows[i]["race_month_name"]) for i in (7, 8)]
    assert calendar == [("Mon", 2, "Feb"), ("Wed", 11, "Nov")]
    assert rows[8]["race_display_name"] == "1987 - Fern Trophy" and rows[9]["race_weekday_name"] is None


def test_season_dimension(spark):
    years = {1951: "CLASSIC", 1989: "CLASSIC", 1990: "MODERN", 2013: "MODERN", 2014: "HYBRID_ERA", 2026: "HYBRID_ERA", None: "HYBRID_ERA"}
    stg = spark.createDataFrame([(f"s-{y}", y) for y in years], "season_surrogate_key string, season_year int")
    rows = {r["season_year"]: r for r in star.dim_seasons(stg).collect()}
    assert {y: r["season_era"] for y, r in rows.items()} == years
    assert (rows[1951]["season_name"], rows[1951]["season_decade"], rows[1990]["season_decade"]) == ("Season 1951", 1950, 1990)


def test_status_outcomes(spark):
    texts = ["FINISHED", "+1 LAP", "+3 LAPS", "DISQUALIFIED", "DID NOT QUALIFY", "ENGINE", None, "DRIVER UNWELL."]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(star.status_outcome(F.col("d"))).collect()]
    assert got == ["FINISHED", "FINISHED", "FINISHED", "DISQUALIFIED", "NOT_STARTED_OR_CLASSIFIED", "DNF", "DNF",
                   "NOT_STARTED_OR_CLASSIFIED"]
    strict = [r[0] for r in df.select(star.status_outcome(F.col("d"), case_sensitive_laps=True)).collect()]
    assert strict[1] == "DNF"


RESULT_COLS = ("race_result_surrogate_key string, race_result_id bigint, race_surrogate_key string, race_id bigint, "
               "driver_surrogate_key string, driver_id bigint, constructor_surrogate_key string, "
               "constructor_id bigint, race_status_surrogate_key string, race_status_id bigint, car_number int, "
               "race_grid_position int, race_position int, race_position_label string, "
               "race_final_position_order int, race_points decimal(3,1), race_laps_completed int, "
               "race_duration_milliseconds bigint, race_fastest_lap int, is_inconsistent_fastest_lap boolean, "
               "race_fastest_lap_rank int, race_fastest_lap_time_milliseconds bigint, "
               "race_fastest_lap_top_speed decimal(10,3), ingestion_timestamp timestamp_ntz, "
               "duplicate_race_result_count bigint")


def _result(key, race, driver, status, grid, finish, points, laps):
    return (key, 1, f"R{race}", race, f"D{driver}", driver, "C1", 1, f"ST{status}", status, None, grid, finish,
            None, finish, Decimal(points), laps, None, None, False, None, None, None, dt.datetime(2025, 1, 1), 1)


def test_fact_outcomes(spark):
    cases = [("FINISHED", "FINISHED", 4, 2, 18, 61), ("+4 LAPS", "FINISHED", 12, 9, 2, 57), ("DISQUALIFIED", "DISQUALIFIED", 6, None, 0, 61),
             ("DID NOT QUALIFY", "NOT_STARTED_OR_CLASSIFIED", None, None, 0, 0), ("GEARBOX", "DNF", 9, None, 0, 13)]
    results = spark.createDataFrame(
        [_result(f"entry-{i}", 600 + i % 2, 20 + i, i, grid, finish, points, laps)
         for i, (_, _, grid, finish, points, laps) in enumerate(cases)], RESULT_COLS)
    status = spark.createDataFrame([(f"ST{i}", i, c[0]) for i, c in enumerate(cases)],
                                   "status_key string, status_id bigint, status_description string")
    races = spark.createDataFrame([(600, 1996, 31), (601, 1996, 32)], "race_id bigint, race_year int, circuit_id bigint")
    circuits = spark.createDataFrame([(31, "k-dune"), (32, "k-fern")], "circuit_id bigint, circuit_key string")
    seasons = spark.createDataFrame([(1996, "s-1996")], "season_year int, season_key string")
    fact = star.fct_race_results(results, races, circuits, seasons, status)
    rows = fact.collect()
    assert {r["race_result_key"]: r["status_outcome"] for r in rows} == {f"entry-{i}": c[1] for i, c in enumerate(cases)}
    assert len(fact.columns) == 48 and {r["season_key"] for r in rows} == {"s-1996"}
    assert all(r["pit_stop_count"] is None for r in rows)


FACT_MART_COLS = ("circuit_key string, driver_key string, season_key string, race_grid_position int, "
                  "race_final_position_order int, race_points decimal(3,1), status_outcome string, "
                  "pit_stop_count bigint, best_lap_time_milliseconds bigint")


CIRCUIT_COLS = ("circuit_key string, circuit_name string, circuit_display_name string, country string, city string, "
                "altitude_meters int, altitude_category string, is_high_altitude_circuit boolean, hemisphere string")
DRIVER_COLS = "driver_key string, driver_full_name string, driver_display_name string, driver_code string"


def _seasons(spark):
    return spark.createDataFrame([("s-1996", 1996, 1990, "MODERN"), ("s-2001", 2001, 2000, "MODERN")],
                                 "season_key string, season_year int, season_decade int, season_era string")


def test_circuit_mart(spark):
    fact = spark.createDataFrame([
        ("k-fern", "d-1", "s-1996", 1, 3, Decimal(4), "FINISHED", 3, 91000),
        ("k-fern", "d-2", "s-1996", 6, 1, Decimal(10), "FINISHED", 1, 90000),
        ("k-fern", "d-1", "s-2001", 1, 1, Decimal(10), "FINISHED", None, None),
        ("k-fern", "d-3", "s-2001", 8, None, Decimal(0), "DISQUALIFIED", 2, 95000)], FACT_MART_COLS)
    circuits = spark.createDataFrame(
        [("k-fern", "Fern Valley Ring", "Fern Valley Ring (Ostby, Sudria)", "SUDRIA", "Ostby", 512, "MEDIUM", False, "SOUTH")], CIRCUIT_COLS)
    r = marts.mart_circuit_performance(fact, circuits, _seasons(spark)).collect()[0]
    assert (r["driver_race_count"], r["distinct_seasons_count"], r["distinct_decades_count"]) == (4, 2, 2)
    assert r["avg_positions_gained"] == 1.0  # lost 2, gained 5, kept first place
    assert (r["pole_to_win_ratio"], r["points_finish_ratio"]) == (0.5, 0.75)
    assert (r["dnf_ratio"], r["finished_ratio"], r["disqualified_ratio"]) == (0.0, 0.75, 0.25)
    assert (r["avg_pit_stops_per_entry"], r["avg_best_lap_time_ms"]) == (2.0, 92000.0)


def test_circuit_mart_without_pole_has_null_ratio(spark):
    fact = spark.createDataFrame([("k-none", "d-1", "s-1996", 2, 4, Decimal(3), "FINISHED", None, None)], FACT_MART_COLS)
    r = marts.mart_circuit_performance(fact, spark.createDataFrame([], CIRCUIT_COLS), _seasons(spark)).collect()[0]
    assert r["pole_to_win_ratio"] is None and r["avg_pit_stops_per_entry"] is None


def test_driver_mart(spark):
    fact = spark.createDataFrame([
        (None, "d-1", "s-2001", 18, 6, Decimal(1), "FINISHED", None, None),
        (None, "d-1", "s-2001", 14, 12, Decimal(0), "FINISHED", None, None),
        (None, "d-1", "s-2001", 2, 17, Decimal(0), "DNF", None, None),
        (None, "d-1", "s-2001", 1, 1, Decimal(10), "FINISHED", None, None),
        (None, "d-2", "s-2001", 7, 7, Decimal(2), "FINISHED", None, None)], FACT_MART_COLS)
    drivers = spark.createDataFrame([("d-1", "Mira Tolland", "M. Tolland", "TOL"), ("d-2", "Oke Brandt", "O. Brandt", None)], DRIVER_COLS)
    rows = {r["driver_key"]: r for r in marts.mart_driver_racecraft(fact, drivers, _seasons(spark)).collect()}
    r = rows["d-1"]
    assert (r["races_count"], r["finish_ratio"], r["dnf_ratio"], r["avg_points_per_race"]) == (4, 0.75, 0.25, 2.75)
    assert (r["points_finish_ratio"], r["salvage_ratio"], r["throw_away_ratio"], r["driver_code"]) == (0.5, 0.5, 0.5, "TOL")
    r = rows["d-2"]
    assert (r["salvage_ratio"], r["throw_away_ratio"], r["driver_code"]) == (0.0, 0.0, "NO DATA")
