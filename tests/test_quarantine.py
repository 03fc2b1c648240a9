"""Builds from checked rows: what is set aside, why, and what the remaining rows give."""

from __future__ import annotations

import json

from pitwall import jobs
from pitwall.plans.models import RaceModels
from pitwall.plans.quarantine import checked_build
from pitwall.plans.quality import quality_report
from pitwall.sources import read_sources
from pitwall.sources.schemas import RAW_SCHEMAS
from tests.compare import normalize


def brute_force(tables):
    """Rejected rows of each table by plain loops over the rules; tables are lists of dicts."""
    keys = {"circuits": "circuitId", "seasons": "year", "race_status": "statusId", "drivers": "driverId", "constructors": "constructorId",
            "races": "raceId", "results": "resultId", "sprint_results": "resultId", "qualifying": "qualifyId",
            "drivers_standings": "driverStandingsId", "constructor_results": "constructorResultsId",
            "constructor_standings": "constructorStandingsId"}
    parents = {"raceId": "races", "driverId": "drivers", "constructorId": "constructors", "statusId": "race_status"}
    accepted, rejected = {}, {}
    for table in [*keys, "lap_times", "pit_stops"]:
        rows, key = tables[table], keys.get(table)
        own = [r[key] for r in rows] if key else []
        refs = {c: p for c, p in parents.items() if p != table} | ({"circuitId": "circuits", "year": "seasons"} if table == "races" else {})
        needed = {key, "ingestion_timestamp", "raceId", "driverId", "constructorId"} | ({"year", "circuitId"} if table == "races" else set())
        repeated = {v for v in own if own.count(v) > 1} if len(set(own)) < len(own) else set()
        bad = [any(r[c] is None for c in needed if c in r) or (key and r[key] in repeated)
               or any(r[c] is not None and r[c] not in accepted[p] for c, p in refs.items() if c in r) for r in rows]
        rejected[table] = sum(map(bool, bad))
        accepted[table] = {r[key] for r, b in zip(rows, bad) if not b} if key else set()
    return rejected


def test_sound_rows_give_the_plain_fact(spark, sf0001):
    raw = read_sources(spark, sf0001, RAW_SCHEMAS)
    sound = jobs.source_tests(spark, sf0001).where("failures > 0").count() == 0
    fact = jobs.checked_build(spark, sf0001)
    plain = RaceModels(spark, raw=raw).fct_race_results
    assert fact.columns == plain.columns
    if sound:
        assert normalize(fact.collect()) == normalize(plain.collect())
    else:
        assert 0 < fact.count() <= plain.count()
