"""The history of corrected records against a plain loop over all deliveries, loaded at once and in steps."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pitwall.plans import history
from pitwall.sources.schemas import RAW_KEYS, RAW_SCHEMAS

DAY = [None, *(dt.datetime(2026, 1, d) for d in range(1, 6))]


def brute_force(table, rows):
    """Versions of a table's rows (dicts) by sorting and comparing in plain Python."""
    own, item = RAW_KEYS.get(table), history.RECORDED[table]
    competitor = "constructorId" if table.startswith("constructor_") else "driverId"
    values = [c for c in RAW_SCHEMAS[table].replace(",", "").split()[::2] if c not in (own, "ingestion_timestamp")]
    records = defaultdict(lambda: defaultdict(list))
    for r in rows:
        records[r["raceId"], r[competitor], r[item] if item else None][r["ingestion_timestamp"]].append(r)
    found = set()
    for record, times in records.items():
        before, versions = None, []
        for at in sorted(times, key=lambda t: (t is not None, t or dt.datetime.min)):
            if own:
                row = max(times[at], key=lambda r: r[own])
            else:
                order = ["milliseconds", *(c for c in values if c != "milliseconds")]
                row = min(times[at], key=lambda r: [(r[c] is None, r[c] if r[c] is not None else 0) for c in order])
            changed = sorted(c for c in values if before and row[c] != before[c])
            if before is None or changed:
                versions.append((row[own] if own else None, at, tuple(changed)))
            before = row
        ends = [v[1] for v in versions[1:]] + [None]
        found |= {(table, *record, n, row_id, at, end, changed) for n, ((row_id, at, changed), end) in enumerate(zip(versions, ends), 1)}
    return found


def as_set(df):
    rows = [(*tuple(r)[:-1], tuple(r["changed_columns"])) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_corrections(spark):
    """Standings and laps that are corrected, repeated, delivered twice at once and put back to an older value."""
    standings = [(1, 7, 1, 5.0, 1, "1", 0, DAY[1]), (2, 7, 1, 5.0, 1, "1", 0, DAY[2]), (3, 7, 1, 8.0, 1, None, 0, DAY[3]),
                 (4, 7, 1, 5.0, 1, "1", 0, DAY[4]), (5, 7, 1, 6.0, 1, "1", 0, DAY[4]), (6, 7, 2, None, 2, "2", 0, DAY[0]),
                 (7, 7, 2, 1.0, 2, "2", 0, DAY[5]), (8, 9, 2, 1.0, 2, "2", 0, DAY[5]), (9, 7, 3, 1.0, 2, "2", 0, DAY[0])]
    laps = [(7, 1, 1, 2, "1:20", 80_000, DAY[1]), (7, 1, 1, 3, "1:19", 79_000, DAY[1]), (7, 1, 1, 3, "1:19", None, DAY[1]),
            (7, 1, 1, 3, "1:19", 79_000, DAY[3]), (7, 1, None, None, None, None, DAY[2]), (7, 1, None, None, "x", None, DAY[4]),
            (7, 1, 2, 1, "1:21", 81_000, DAY[2]), (7, 1, 2, 1, "1:21", 81_000, DAY[2]), (7, 1, 2, 1, "1:22", 82_000, DAY[5])]
    return {"drivers_standings": spark.createDataFrame(standings, RAW_SCHEMAS["drivers_standings"]),
            "lap_times": spark.createDataFrame(laps, RAW_SCHEMAS["lap_times"])}


def expected(raw):
    return set().union(*(brute_force(table, [r.asDict() for r in df.collect()]) for table, df in raw.items()))


def test_values_that_name_a_record_are_not_shuffled_again(spark):
    for table, rows in made_up_corrections(spark).items():
        lines = history.deliveries(table, rows)._jdf.queryExecution().executedPlan().toString().splitlines()
        partial = [line for line in lines if "partial_m" in line]
        assert partial and not any("raceId, raceId" in line or "driverId, driverId" in line for line in partial)
