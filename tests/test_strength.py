"""Driver strengths against the exact solution of the vote matrix."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from pitwall import jobs
from pitwall.plans.strength import driver_strength

SCHEMA = "race_id bigint, driver_id bigint, race_final_position_order int"


def exact(rows, damping=0.85):
    """Strength, votes received and given of each driver, by counting every pair and solving the equations."""
    races, ids = defaultdict(list), sorted({d for _, d, place in rows if place is not None})
    for race, driver, place in rows:
        if place is not None:
            races[race].append((driver, place))
    at, votes = {d: i for i, d in enumerate(ids)}, np.zeros((len(ids), len(ids)))
    for entries in races.values():
        for voter, behind in entries:
            for driver, place in entries:
                votes[at[driver], at[voter]] += place < behind
    given, n = votes.sum(axis=0), len(ids)
    matrix = np.where(given > 0, votes / np.maximum(given, 1), 1 / n)
    strength = np.linalg.solve(np.eye(n) - damping * matrix, np.full(n, (1 - damping) / n))
    return {d: (strength[i], votes[i].sum(), given[i]) for d, i in at.items()}


def compare(found, rows):
    wanted = exact(rows)
    assert {r["driver_id"] for r in found} == set(wanted) and len(found) == len(wanted)
    for r in found:
        strength, received, given = wanted[r["driver_id"]]
        assert r["strength"] == pytest.approx(strength, rel=1e-4)
        assert (r["votes_received"], r["votes_given"]) == (received, given)
    assert sum(r["strength"] for r in found) == pytest.approx(1)


def test_eras_ties_and_unbeaten_drivers(spark):
    # made-up races of three eras that share few drivers, with tied and missing places; driver 999 is never beaten
    draw, rows = random.Random(5), []
    for race in range(60):
        era = race // 20
        field = draw.sample(range(era * 12, era * 12 + 14), 10)
        rows += [(race, d, draw.choice([None, *range(2, 9)])) for d in field]
    rows += [(0, 999, 1), (70, 998, 4)]
    compare(driver_strength(spark.createDataFrame(rows, SCHEMA)).collect(), rows)


def test_no_results_give_no_drivers(spark):
    assert driver_strength(spark.createDataFrame([(1, 1, None)], SCHEMA)).collect() == []


def test_given_results(spark, sf0001):
    rows = [tuple(r) for r in jobs.stg_results(spark, sf0001).select("race_id", "driver_id", "race_final_position_order").collect()]
    compare(jobs.driver_strength(spark, sf0001).collect(), rows)
