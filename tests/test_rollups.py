"""Deduplication and race-driver rollups on small hand-built rows, odd rows included.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pitwall.plans import rollups, staging

AS_OF = dt.datetime(2027, 1, 1)
T1, T2 = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 9)

RESULTS = ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int, "
           "position string, positionText string, positionOrder int, points double, laps int, time string, "
           "milliseconds string, fastestLap string, rank int, fastestLapTime string, fastestLapSpeed string, "
           "statusId bigint, ingestion_timestamp timestamp_ntz")


def _result(rid, race, driver, points, laps, fastest="9", t=T1):
    return (rid, race, driver, 1, 44, 3, "2", "2", 2, points, laps, None, "5400000", fastest, 1, "1:23.4", "210.5",
            1, t)


def test_results_keep_best_copy_and_count(spark):
    raw = spark.createDataFrame([_result(1, 10, 7, None, 50), _result(2, 10, 7, 0.0, 60), _result(3, 10, 7, 0.0, 60),
                                 _result(4, 11, 7, 1.0, None, fastest="58")], RESULTS)
    rows = {r["race_id"]: r for r in staging.stg_results(raw).collect()}
    assert (rows[10]["race_result_id"], rows[10]["duplicate_race_result_count"]) == (2, 3)
    assert rows[10]["race_fastest_lap_time_milliseconds"] == 83400
    # fastest lap 58 with unknown laps is kept and not flagged
    assert (rows[11]["race_fastest_lap"], rows[11]["is_inconsistent_fastest_lap"]) == (58, False)


def test_fastest_lap_beyond_laps_is_flagged_and_cleared(spark):
    raw = spark.createDataFrame([_result(1, 10, 7, 1.0, 58, fastest="59"), _result(2, 10, 8, 1.0, 58, fastest="9")],
                                RESULTS)
    rows = {r["driver_id"]: r for r in staging.stg_results(raw).collect()}
    assert (rows[7]["race_fastest_lap"], rows[7]["is_inconsistent_fastest_lap"]) == (None, True)
    assert (rows[8]["race_fastest_lap"], rows[8]["is_inconsistent_fastest_lap"]) == (9, False)


LAPS = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds bigint, " \
       "ingestion_timestamp timestamp_ntz"


def test_lap_dedup_and_rollup(spark):
    raw = spark.createDataFrame([
        (1, 7, 1, 3, None, 90000, T1), (1, 7, 1, 3, None, 90000, T1),      # exact repeat
        (1, 7, 2, 2, None, 95000, T1), (1, 7, 2, 2, None, 91000, T2),      # re-sent correction wins
        (1, 7, 3, None, None, 700000, None),                               # anomalous, no load time
        (2, 7, 1, 5, None, 700001, T1), (2, 7, 2, 6, None, 800000, T1),   # every lap anomalous
    ], LAPS)
    laps = staging.stg_lap_times(raw)
    assert laps.count() == 5
    rows = {r["race_id"]: r for r in rollups.lap_rollup(laps, AS_OF).collect()}
    r1 = rows[1]
    assert (r1["laps_from_lap_times"], r1["best_lap_time_milliseconds"], r1["total_lap_time_milliseconds"]) == \
        (3, 90000, 181000)
    assert r1["avg_lap_time_milliseconds"] == 90500.0
    assert (r1["best_lap_position"], r1["worst_lap_position"], r1["avg_lap_position"]) == (2, 3, 2.5)
    assert r1["ingestion_timestamp"] == AS_OF
    r2 = rows[2]
    assert (r2["laps_from_lap_times"], r2["best_lap_time_milliseconds"], r2["avg_lap_time_milliseconds"],
            r2["total_lap_time_milliseconds"]) == (2, None, None, None)
    assert (r2["best_lap_position"], r2["worst_lap_position"]) == (5, 6)


def test_reconciliation_categories(spark):
    rollup = spark.createDataFrame(
        [(1, 1, 10, T1), (2, 1, 10, T1), (3, 1, 10, T2), (5, 1, 3, T1)],
        "race_id bigint, driver_id bigint, laps_from_lap_times bigint, ingestion_timestamp timestamp_ntz")
    for c in rollups.ROLLUP_MEASURES:
        rollup = rollup.withColumn(c, rollup["laps_from_lap_times"] * 0)
    results = spark.createDataFrame([(1, 1, 10, T1), (2, 1, 15, T2), (3, 1, 16, T1), (4, 1, 0, T1), (6, 1, None, T1)],
                                    "race_id bigint, driver_id bigint, race_laps_completed int, "
                                    "ingestion_timestamp timestamp_ntz")
    out = {r["race_id"]: r for r in rollups.lap_reconciliation(rollup, results, AS_OF).collect()}
    assert {k: v["lap_match_category"] for k, v in out.items()} == {
        1: "match", 2: "small_mismatch", 3: "large_mismatch", 4: "only_results", 5: "only_lap_times",
        6: "no_data"}
    assert {k: v["lap_data_mismatch_flag"] for k, v in out.items()} == {
        1: False, 2: True, 3: True, 4: False, 5: False, 6: False}
    assert out[2]["ingestion_timestamp"] == T2 and out[3]["ingestion_timestamp"] == T2


QUALI = ("qualify_surrogate_key string, qualify_id bigint, race_surrogate_key string, race_id bigint, "
         "driver_surrogate_key string, driver_id bigint, constructor_surrogate_key string, constructor_id bigint, "
         "car_number int, qualifying_position int, q1_time_milliseconds bigint, is_anomalous_q1 boolean, "
         "q2_time_milliseconds bigint, is_anomalous_q2 boolean, q3_time_milliseconds bigint, "
         "is_anomalous_q3 boolean, ingestion_timestamp timestamp_ntz")


def test_best_qualifying(spark):
    def q(i, a, b, c):
        return ("k", i, "r", 1, "d", i, "c", 1, 1, 1, a, False, b, False, c, False, T1)
    df = spark.createDataFrame([q(1, 80000, None, None), q(2, 80000, 80000, 80000), q(3, 0, 79000, None),
                                q(4, None, None, None), q(5, 0, None, None)], QUALI)
    rows = {r["qualify_id"]: r for r in rollups.qualifying_best(df).collect()}
    got = {k: (v["best_qualifying_time_milliseconds"], v["best_qualifying_session"], v["qualifying_sessions_entered"])
           for k, v in rows.items()}
    assert got == {1: (80000, "Q1", 1), 2: (80000, "Q3", 3), 3: (79000, "Q2", 2), 4: (None, "NONE", 0),
                   5: (None, "NONE", 1)}
    strict = {r["qualify_id"]: r["best_qualifying_time_milliseconds"]
              for r in rollups.qualifying_best(df, require_all_sessions=True).collect()}
    assert strict[1] is None and strict[2] == 80000
