"""Declared schemas of the raw tables, as an upstream loader lands them.

Numbers that the source keeps as text stay text here; staging types them.
Every table ends with its load time, ``ingestion_timestamp`` (without zone).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_TS = "ingestion_timestamp timestamp_ntz"

RAW_SCHEMAS: dict[str, str] = {
    "circuits": "circuitId bigint, circuitRef string, name string, location string, country string, "
                f"lat double, lng double, alt int, url string, {_TS}",
    "race_status": f"statusId bigint, status string, {_TS}",
    "seasons": f"year int, url string, {_TS}",
    "drivers": "driverId bigint, driverRef string, number string, code string, forename string, "
               f"surname string, dob string, nationality string, url string, {_TS}",
    "constructors": f"constructorId bigint, constructorRef string, name string, nationality string, url string, {_TS}",
    "races": "raceId bigint, year int, round int, circuitId bigint, name string, date string, time string, "
             "url string, fp1_date string, fp1_time string, fp2_date string, fp2_time string, fp3_date string, "
             "fp3_time string, quali_date string, quali_time string, sprint_date string, sprint_time string, "
             f"{_TS}",
    "results": "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int, "
               "position string, positionText string, positionOrder int, points double, laps int, time string, "
               "milliseconds string, fastestLap string, rank int, fastestLapTime string, fastestLapSpeed string, "
               f"statusId bigint, {_TS}",
    "sprint_results": "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
                      "grid int, position string, positionText string, positionOrder int, points double, "
                      "laps int, time string, milliseconds string, fastestLap string, fastestLapTime string, "
                      f"statusId bigint, {_TS}",
    "lap_times": f"raceId bigint, driverId bigint, lap int, position int, time string, milliseconds bigint, {_TS}",
    "pit_stops": "raceId bigint, driverId bigint, stop int, lap int, time string, duration string, "
                 f"milliseconds bigint, {_TS}",
    "qualifying": "qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
                  f"position int, q1 string, q2 string, q3 string, {_TS}",
    "drivers_standings": "driverStandingsId bigint, raceId bigint, driverId bigint, points double, position int, "
                         f"positionText string, wins int, {_TS}",
    "constructor_results": "constructorResultsId bigint, raceId bigint, constructorId bigint, points double, "
                           f"status string, {_TS}",
    "constructor_standings": "constructorStandingsId bigint, raceId bigint, constructorId bigint, points double, "
                             f"position int, positionText string, wins int, {_TS}",
}

# The twelve tables every build reads; the two constructor tables are optional inputs.
RAW_TABLES: tuple[str, ...] = (
    "circuits", "race_status", "seasons", "drivers", "constructors", "races", "results",
    "sprint_results", "lap_times", "pit_stops", "qualifying", "drivers_standings",
)

# The key column of each raw table that has one.
RAW_KEYS: dict[str, str] = {
    "circuits": "circuitId", "race_status": "statusId", "seasons": "year", "drivers": "driverId",
    "constructors": "constructorId", "races": "raceId", "results": "resultId", "sprint_results": "resultId",
    "qualifying": "qualifyId", "drivers_standings": "driverStandingsId",
    "constructor_results": "constructorResultsId", "constructor_standings": "constructorStandingsId",
}


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])
