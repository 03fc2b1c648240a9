"""Each recheck of derived columns reports exactly the one row that was falsified.

A small sound set of tables is built from made-up races; every case then changes one value of one row.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pitwall.plans import logic_checks
from pitwall.plans.models import DEFAULT_AS_OF, RaceModels
from pitwall.sources.schemas import RAW_SCHEMAS, raw_schema

LOADED = dt.datetime(2026, 5, 1)
ROWS = {
    "circuits": [dict(circuitId=i, circuitRef=f"c{i}", name=f"Loop {i}", location="Port Hale", country="Norland", lat=10.0 * i, lng=5.0,
                      alt=100 * i) for i in (1, 2)],
    "race_status": [dict(statusId=1, status="Finished"), dict(statusId=2, status="Engine")],
    "seasons": [dict(year=y) for y in (1985, 2005)],
    "drivers": [dict(driverId=i, driverRef=f"d{i}", number=str(i), code=f"DR{i}", forename=f"Ana{i}", surname=f"Rook{i}", dob=f"196{i}-02-03",
                     nationality="Norish") for i in (1, 2)],
    "constructors": [dict(constructorId=1, constructorRef="k1", name="Kestrel", nationality="Norish")],
    "races": [dict(raceId=i, year=y, round=1, circuitId=i, name=f"Cup {i}", date=f"{y}-06-0{i}", time="14:00:00")
              for i, y in ((1, 1985), (2, 2005))],
    "results": [dict(resultId=10 * r + d, raceId=r, driverId=d, constructorId=1, number=d, grid=d, position=str(d), positionText=str(d),
                     positionOrder=d, points=10.0 / d, laps=2, fastestLap="2", rank=d, fastestLapTime="1:20.5", statusId=d)
                for r in (1, 2) for d in (1, 2)],
    "sprint_results": [],
    "lap_times": [dict(raceId=r, driverId=d, lap=n, position=d, time="1:21.0", milliseconds=81_000 + n)
                  for r in (1, 2) for d in (1, 2) for n in (1, 2)],
    "pit_stops": [dict(raceId=1, driverId=1, stop=1, lap=1, time="14:10:00", duration="22.5", milliseconds=22_500)],
    "qualifying": [dict(qualifyId=10 * r + d, raceId=r, driverId=d, constructorId=1, number=d, position=d, q1="1:20.1", q2="1:19.9")
                   for r in (1, 2) for d in (1, 2)],
    "drivers_standings": [],
}

# rule, recheck, model, row to falsify, {column: false value}
FLAGS, DIMENSIONS, STATUSES, MARTS = (logic_checks.flag_consistency_checks, logic_checks.dimension_logic_checks,
                                      logic_checks.status_dimension_checks, logic_checks.mart_consistency_checks)
CASES = [
    ("lap_anomaly_flag", FLAGS, "stg_lap_times", "race_id = 1 AND driver_id = 1 AND lap_number = 2", {"is_anomalous_lap": "true"}),
    ("qualifying_anomaly_flags", FLAGS, "stg_qualifying", "qualify_id = 11", {"is_anomalous_q2": "true"}),
    ("fastest_lap_cleaned", FLAGS, "stg_results", "race_result_id = 11", {"is_inconsistent_fastest_lap": "true"}),
    ("fastest_lap_within_laps", FLAGS, "stg_results", "race_result_id = 11", {"race_fastest_lap": "3"}),
    ("lap_mismatch_flag", FLAGS, "lap_reconciliation", "race_id = 2 AND driver_id = 1", {"lap_data_mismatch_flag": "true"}),
    ("circuit_altitude", DIMENSIONS, "dim_circuits", "circuit_id = 1", {"altitude_category": "'HIGH'"}),
    ("circuit_hemisphere", DIMENSIONS, "dim_circuits", "circuit_id = 1", {"hemisphere": "'SOUTH'"}),
    ("driver_birthdate", DIMENSIONS, "dim_drivers", "driver_id = 2", {"birth_year": "1900"}),
    ("driver_names", DIMENSIONS, "dim_drivers", "driver_id = 2", {"driver_full_name": "'Somebody Else'"}),
    ("race_calendar", DIMENSIONS, "dim_races", "race_id = 1", {"race_month_number": "1"}),
    ("race_display_name", DIMENSIONS, "dim_races", "race_id = 1", {"race_display_name": "'Cup'"}),
    ("race_datetime", DIMENSIONS, "dim_races", "race_id = 1", {"race_datetime_utc": "race_datetime_utc + INTERVAL 1 HOUR"}),
    ("season_era", DIMENSIONS, "dim_seasons", "season_year = 1985", {"season_era": "'MODERN'"}),
    ("season_name_decade", DIMENSIONS, "dim_seasons", "season_year = 1985", {"season_decade": "1990"}),
    ("status_integrity", STATUSES, "dim_status", "status_id = 2", {"status_description": "'GEARBOX'"}),
    ("circuit_mart_reconciles", MARTS, "mart_circuit_performance", "season_era = 'CLASSIC'", {"driver_race_count": "3"}),
    ("circuit_mart_attributes", MARTS, "mart_circuit_performance", "season_era = 'CLASSIC'", {"circuit_city": "'Elsewhere'"}),
    ("circuit_mart_ranges", MARTS, "mart_circuit_performance", "season_era = 'CLASSIC'", {"pole_to_win_ratio": "1.5"}),
    ("driver_mart_attributes", MARTS, "mart_driver_racecraft", "season_year = 1985 AND driver_code = 'DR1'", {"driver_full_name": "'Somebody Else'"}),
    ("driver_mart_ranges", MARTS, "mart_driver_racecraft", "season_year = 1985 AND driver_code = 'DR1'", {"finish_ratio": "-0.1"}),
]


@pytest.fixture(scope="module")
def sound(spark):
    """All models over the made-up races, stored once."""
    def table(name):
        columns = raw_schema(name).fieldNames()
        rows = [tuple((row | {"ingestion_timestamp": LOADED}).get(c) for c in columns) for row in ROWS[name]]
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])
    m = RaceModels(spark, raw={name: table(name) for name in ROWS})
    m.materialize("stg_status", "dim_circuits", "dim_drivers", "dim_races", "dim_seasons", "dim_status", "stg_lap_times", "stg_qualifying",
                  "stg_results", "lap_reconciliation", "fct_race_results", "mart_circuit_performance", "mart_driver_racecraft")
    return m


def _with(m, **changed):
    """The stored models, some of them replaced."""
    models = {name: getattr(m, name) for name in m._stored}
    return SimpleNamespace(**(models | changed), as_of=DEFAULT_AS_OF, case_sensitive_laps=False, materialize=lambda *names: None)


def test_sound_tables_pass(sound):
    for recheck in (FLAGS, DIMENSIONS, STATUSES, MARTS):
        assert recheck(_with(sound)).collect() == []


@pytest.mark.parametrize("rule, recheck, model, row, false", CASES, ids=[case[0] for case in CASES])
def test_recheck_reports_the_falsified_row(sound, rule, recheck, model, row, false):
    stored = getattr(sound, model)
    assert stored.where(row).count() == 1
    tampered = stored.withColumns({c: F.when(F.expr(row), F.expr(v).cast(stored.schema[c].dataType)).otherwise(F.col(c)) for c, v in false.items()})
    found = recheck(_with(sound, **{model: tampered})).collect()
    assert [r["rule_name"] for r in found if r["rule_name"] == rule] == [rule]
    if model.startswith("dim_") or model == "stg_results":
        key = {"stg_results": "race_result_surrogate_key", "dim_seasons": "season_year"}.get(model, model[4:].rstrip("s") + "_id")
        key = "status_id" if model == "dim_status" else key
        assert [r[1] for r in found if r["rule_name"] == rule] == [stored.where(row).first()[key]]


def test_a_status_with_two_keys_is_reported(sound):
    again = sound.dim_status.where("status_id = 2").withColumn("status_key", F.lit("another key"))
    found = STATUSES(_with(sound, dim_status=sound.dim_status.unionByName(again))).collect()
    assert [tuple(r) for r in found] == [("status_key_alignment", 2)]
