"""Each rule reports exactly the faulty row among sound ones. All rows are made up for the test."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from pitwall.plans import logic_checks, rules

PAIR = "race_id bigint, driver_id bigint"
RECON = f"{PAIR}, laps_from_lap_times bigint, laps_from_results int, best_lap_time_milliseconds bigint, " \
        "avg_lap_time_milliseconds double, total_lap_time_milliseconds bigint, lap_match_category string"
FACT = f"{PAIR}, constructor_id bigint, race_status_id bigint, race_key string, driver_key string, constructor_key string, " \
       "status_key string, season_key string, circuit_key string"
KEYS = ("r", "d", "c", "s", "y", "t")

# rule, tables as {model: (schema, rows)}, the first columns of the rows it must report
CASES = [
    (rules.rule_driver_standings_size, {"stg_driver_standings": (PAIR, [(1, d) for d in range(31)] + [(2, d) for d in range(30)])},
     [(1, 31)]),
    (rules.rule_results_size, {"stg_results": (f"{PAIR}, race_position int", [(1, d, d) for d in range(34)]
                                               + [(2, d, d or None) for d in range(34)])}, [(1, 34)]),
    (rules.rule_sprint_size, {"stg_sprint_results": (f"{PAIR}, sprint_position string", [(1, d, "5") for d in range(23)]
                                                     + [(2, d, "5" if d else "") for d in range(23)])}, [(1, 23)]),
    (rules.rule_sprint_grain, {"stg_sprint_results": (PAIR, [(1, 1), (1, 1), (1, 2)])}, [(1, 1, 2)]),
    (rules.rule_season_round_grain, {"stg_races": ("race_year int, race_round int", [(1990, 1), (1990, 1), (1990, 2)])},
     [(1990, 1, 2)]),
    (rules.rule_race_year_known, {"stg_races": ("race_year int", [(1990,), (1991,), (1991,)]),
                                  "stg_seasons": ("season_year int", [(1990,)])}, [(1991,)]),
    (rules.rule_lap_rollup_ranges, {"lap_reconciliation": (RECON, [
        (1, 1, 50, 50, 80_000, 81_000.0, 4_000_000, "match"), (1, 2, 201, 50, 80_000, 81_000.0, 4_000_000, "match"),
        (1, 3, 3, 3, 0, 81_000.0, 4_000_000, "match"), (1, 4, 2, 2, 0, 0.0, 0, "match")])}, [(1, 2), (1, 3)]),
    (rules.rule_lap_category_values, {"lap_reconciliation": (RECON, [
        (1, 1, 50, 50, 1, 1.0, 1, "large_mismatch"), (1, 2, 50, 50, 1, 1.0, 1, "unheard_of")])}, [(1, 2)]),
    (rules.rule_pit_count_reconciles, {"stg_pit_stops": (PAIR, [(1, 1), (1, 1), (1, 2), (1, 3)]),
                                       "pit_stop_rollup": (f"{PAIR}, pit_stop_count bigint", [(1, 1, 2), (1, 2, 2), (1, 4, 1)])},
     [(1, 2, 2, 1), (1, 3, None, 1), (1, 4, 1, None)]),
    (rules.rule_pit_lap_bounds, {"pit_stop_rollup": (f"{PAIR}, first_pit_lap_number int, last_pit_lap_number int", [
        (1, 1, 5, 9), (1, 2, 9, 5), (1, 3, 0, 5), (1, 4, None, None)])}, [(1, 2), (1, 3)]),
    (rules.rule_fact_keys_complete, {"fct_race_results": (FACT, [
        (1, 1, 1, 1, *KEYS), (1, 2, 1, 1, "r", "d", None, "s", "y", "t"), (1, 3, 1, 1, "r", "d", "c", "s", None, "t"),
        (1, 4, None, 1, "r", "d", None, "s", "y", "t")])}, [(1, 2), (1, 3)]),
    (rules.rule_fact_grain, {"fct_race_results": (PAIR, [(1, 1), (1, 1), (1, 2)])}, [(1, 1, 2)]),
]


def _models(spark, tables):
    return SimpleNamespace(**{name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()})


@pytest.mark.parametrize("rule, tables, expected", CASES, ids=[rule.__name__ for rule, *_ in CASES])
def test_rule_reports_the_faulty_rows(spark, rule, tables, expected):
    found = [tuple(row)[:len(expected[0])] for row in rule(_models(spark, tables)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_negative_points_of_each_table(spark):
    columns = {"stg_results": ("race_result_id", "race_points"), "stg_sprint_results": ("sprint_result_id", "sprint_points"),
               "stg_driver_standings": ("driver_standing_id", "driver_points")}
    tables = {model: (f"{PAIR}, {row_id} bigint, {points} double", [(1, 1, 7, -1.0), (1, 2, 8, 0.0), (1, 3, 9, None)])
              for model, (row_id, points) in columns.items()}
    found = rules.rule_negative_points(_models(spark, tables)).collect()
    assert sorted((r.source_table, r.row_id) for r in found) == sorted((model, 7) for model in columns)


def test_constructor_rules(spark):
    rows = spark.createDataFrame([(1, c) for c in range(25)] + [(2, 1), (2, 1)], "race_id bigint, constructor_id bigint")
    assert [tuple(r) for r in rules.constructor_standings_size(rows).collect()] == [(1, 25)]
    assert [tuple(r) for r in rules.constructor_standings_grain(rows).collect()] == [(2, 1, 2)]
    assert [tuple(r) for r in rules.constructor_results_grain(rows).collect()] == [(2, 1, 2)]


def test_qualifying_rechecks(spark):
    schema = "qualify_id bigint, q1_time_milliseconds bigint, q2_time_milliseconds bigint, q3_time_milliseconds bigint, " \
             "best_qualifying_time_milliseconds bigint, best_qualifying_session string, qualified_for_q2 boolean, " \
             "qualified_for_q3 boolean, qualifying_sessions_entered int"
    rows = [(1, 90, 80, None, 80, "Q2", True, False, 2),
            (2, 90, 80, None, 90, "Q2", True, False, 2),
            (3, 90, 80, None, 80, "Q2", False, False, 2),
            (4, 90, 80, None, 80, "Q2", True, False, 3),
            (5, 90, 80, None, 80, "Q4", True, False, 2)]
    found = logic_checks.qualifying_logic_checks(_models(spark, {"qualifying_best": (schema, rows)})).collect()
    assert {tuple(r) for r in found} == {("best_session", 2), ("qualified_flags", 3), ("sessions_entered", 4),
                                         ("best_session_values", 5)}
