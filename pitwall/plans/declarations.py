"""Declared column checks of every built table, as data.

Each model maps check kinds to their targets. ``pitwall.plans.quality`` runs
them: row-level kinds (not_null, non_negative, positive, ranges, maxima)
share one scan per table; the others are one aggregation or anti join each.
Severity is ``error`` unless a target says ``warn``.
"""

from __future__ import annotations

OUTCOMES = ["FINISHED", "DISQUALIFIED", "NOT_STARTED_OR_CLASSIFIED", "DNF"]
ERAS = ["CLASSIC", "MODERN", "HYBRID_ERA"]

# Keys of the race-driver tables.
_RD = ["race_driver_surrogate_key", "race_surrogate_key", "race_id", "driver_surrogate_key", "driver_id"]

DECLARED: dict[str, dict[str, list]] = {
    "stg_circuits": {
        "not_null": ["circuit_surrogate_key", "circuit_id", "country", "ingestion_timestamp"],
        "unique": ["circuit_surrogate_key", "circuit_id"],
    },
    "stg_constructors": {
        "not_null": ["constructor_surrogate_key", "constructor_id", "ingestion_timestamp"],
        "unique": ["constructor_surrogate_key", "constructor_id"],
    },
    "stg_driver_standings": {
        "not_null": ["driver_standing_surrogate_key", "driver_standing_id", "race_surrogate_key", "race_id",
                     "driver_surrogate_key", "driver_id", "ingestion_timestamp"],
        "unique": ["driver_standing_surrogate_key", "driver_standing_id"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id")],
        "non_negative": ["driver_points", "driver_wins"],
        "position_range": [("driver_position_number", 1, 28)],
    },
    "stg_drivers": {
        "not_null": ["driver_surrogate_key", "driver_id", "ingestion_timestamp"],
        "unique": ["driver_surrogate_key", "driver_id"],
    },
    "stg_lap_times": {
        "not_null": ["lap_time_surrogate_key", "race_surrogate_key", "race_id", "driver_surrogate_key", "driver_id",
                     "is_anomalous_lap", "ingestion_timestamp"],
        "unique": ["lap_time_surrogate_key"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id")],
        "positive": ["lap_number", "lap_time_milliseconds"],
        "lap_range": ["lap_number"],
        "max_ms": [("lap_time_milliseconds", 600_000, "is_anomalous_lap = false")],
    },
    "stg_pit_stops": {
        "not_null": ["pit_stop_surrogate_key", "race_surrogate_key", "race_id", "driver_surrogate_key", "driver_id",
                     "ingestion_timestamp"],
        "unique": ["pit_stop_surrogate_key"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id")],
        "positive": ["stop_number", "lap_number", "pit_stop_duration_milliseconds"],
        "lap_range": ["lap_number"],
        "max_ms": [("pit_stop_duration_milliseconds", 120_000, None)],
    },
    "stg_qualifying": {
        "not_null": ["qualify_surrogate_key", "qualify_id", "race_surrogate_key", "race_id", "driver_surrogate_key",
                     "driver_id", "constructor_surrogate_key", "constructor_id", "is_anomalous_q1", "is_anomalous_q2",
                     "is_anomalous_q3", "ingestion_timestamp"],
        "unique": ["qualify_surrogate_key", "qualify_id"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id"),
                          ("constructor_id", "stg_constructors", "constructor_id")],
        "position_range": [("qualifying_position", 1, 39)],
        "max_ms": [(f"q{n}_time_milliseconds", 600_000, f"is_anomalous_q{n} = false") for n in (1, 2, 3)],
    },
    "stg_races": {
        "not_null": ["race_surrogate_key", "race_id", "circuit_surrogate_key", "circuit_id", "race_year",
                     "ingestion_timestamp"],
        "unique": ["race_surrogate_key", "race_id"],
        "relationships": [("circuit_id", "stg_circuits", "circuit_id")],
        "year_range": [("race_year", 1950, 2050)],
        "positive": ["race_round"],
    },
    "stg_results": {
        "not_null": ["race_result_surrogate_key", "race_result_id", "race_surrogate_key", "race_id",
                     "driver_surrogate_key", "driver_id", "constructor_surrogate_key", "constructor_id",
                     "race_status_surrogate_key", "is_inconsistent_fastest_lap", "ingestion_timestamp",
                     "duplicate_race_result_count"],
        "unique": ["race_result_surrogate_key", "race_result_id"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id"),
                          ("constructor_id", "stg_constructors", "constructor_id")],
        "exists_in": [("race_status_id", "stg_status", "status_id")],
        "position_range": [("race_grid_position", 0, 39), ("race_position", 1, 39),
                           ("race_final_position_order", 1, 39)],
        "non_negative": ["race_points", "race_laps_completed", "race_duration_milliseconds", "race_fastest_lap",
                         "race_fastest_lap_rank", "race_fastest_lap_time_milliseconds", "race_fastest_lap_top_speed",
                         "duplicate_race_result_count"],
        "max_race_ms": [("race_duration_milliseconds", 28_800_000, "warn")],
        "lap_range": ["race_fastest_lap"],
        "max_ms": [("race_fastest_lap_time_milliseconds", 600_000, None)],
    },
    "stg_seasons": {
        "not_null": ["season_surrogate_key", "season_year", "ingestion_timestamp"],
        "unique": ["season_surrogate_key", "season_year"],
        "year_range": [("season_year", 1950, 2050)],
    },
    "stg_sprint_results": {
        "not_null": ["sprint_result_surrogate_key", "sprint_result_id", "race_surrogate_key", "race_id",
                     "driver_surrogate_key", "driver_id", "constructor_surrogate_key", "constructor_id",
                     "ingestion_timestamp"],
        "unique": ["sprint_result_surrogate_key", "sprint_result_id"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id"),
                          ("constructor_id", "stg_constructors", "constructor_id")],
        "exists_in": [("sprint_status_id", "stg_status", "status_id")],
        "position_range": [("sprint_grid_position", 0, 40), ("sprint_final_position_order", 1, 39)],
        "non_negative": ["sprint_points", "sprint_laps_completed", "sprint_duration_milliseconds",
                         "sprint_fastest_lap", "sprint_fastest_lap_time"],
        "lap_range": ["sprint_fastest_lap"],
        "max_ms": [("sprint_fastest_lap_time", 600_000, None)],
    },
    "stg_status": {
        "not_null": ["status_surrogate_key", "status_id", "ingestion_timestamp"],
        "unique": ["status_surrogate_key", "status_id"],
    },
    "lap_reconciliation": {
        "not_null": _RD + ["lap_data_mismatch_flag", "ingestion_timestamp"],
        "unique": ["race_driver_surrogate_key"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id")],
        "non_negative": ["laps_from_lap_times", "laps_from_results", "best_lap_time_milliseconds",
                         "avg_lap_time_milliseconds", "total_lap_time_milliseconds"],
        "max_ms": [("best_lap_time_milliseconds", 600_000, "best_lap_time_milliseconds is not null"),
                   ("avg_lap_time_milliseconds", 600_000, "avg_lap_time_milliseconds is not null and "
                    "laps_from_lap_times >= 4 and best_lap_time_milliseconds < 300000")],
        "position_range": [("best_lap_position", 1, 39), ("worst_lap_position", 1, 39)],
        "unique_combination": [(["race_surrogate_key", "driver_surrogate_key"], "error")],
    },
    "pit_stop_rollup": {
        "not_null": _RD + ["ingestion_timestamp"],
        "unique": ["race_driver_surrogate_key"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id")],
        "non_negative": ["pit_stop_count", "best_pit_stop_duration_milliseconds",
                         "worst_pit_stop_duration_milliseconds", "avg_pit_stop_duration_milliseconds",
                         "total_pit_stop_duration_milliseconds", "first_pit_lap_number", "last_pit_lap_number"],
        "max_ms": [(f"{n}_pit_stop_duration_milliseconds", 120_000, f"{n}_pit_stop_duration_milliseconds is not null")
                   for n in ("best", "worst", "avg")],
        "lap_range": ["first_pit_lap_number", "last_pit_lap_number"],
        "unique_combination": [(["race_surrogate_key", "driver_surrogate_key"], "error")],
    },
    "qualifying_best": {
        "not_null": ["race_driver_surrogate_key", "qualify_surrogate_key", "qualify_id", "race_surrogate_key",
                     "race_id", "driver_surrogate_key", "driver_id", "constructor_surrogate_key", "constructor_id",
                     "is_anomalous_q1", "is_anomalous_q2", "is_anomalous_q3", "ingestion_timestamp",
                     "qualified_for_q2", "qualified_for_q3"],
        "unique": ["race_driver_surrogate_key", "qualify_surrogate_key", "qualify_id"],
        "relationships": [("race_id", "stg_races", "race_id"), ("driver_id", "stg_drivers", "driver_id"),
                          ("constructor_id", "stg_constructors", "constructor_id")],
        "position_range": [("qualifying_position", 1, 39)],
        "max_ms": [(f"q{n}_time_milliseconds", 600_000, f"is_anomalous_q{n} = false") for n in (1, 2, 3)]
        + [("best_qualifying_time_milliseconds", 600_000, "best_qualifying_time_milliseconds is not null")],
        "non_negative": ["best_qualifying_time_milliseconds", "qualifying_sessions_entered"],
        "unique_combination": [(["race_surrogate_key", "driver_surrogate_key"], "error")],
    },
    "dim_circuits": {
        "not_null": ["circuit_key", "circuit_id", "circuit_name", "circuit_display_name", "country", "hemisphere",
                     "altitude_category", "is_high_altitude_circuit"],
        "unique": ["circuit_key", "circuit_id"],
    },
    "dim_drivers": {
        "not_null": ["driver_key", "driver_id", "driver_full_name", "driver_display_name"],
        "unique": ["driver_key", "driver_id"],
        "non_negative": ["driver_number", "birth_year", "birth_decade"],
        "year_range": [("birth_year", 1850, 2050)],
    },
    "dim_races": {
        "not_null": ["race_key", "race_id", "race_year", "race_display_name", "circuit_id", "race_date"],
        "unique": ["race_key", "race_id"],
        "year_range": [("race_year", 1950, 2050)],
        "positive": ["round_number"],
        "relationships": [("circuit_id", "dim_circuits", "circuit_id")],
        "non_negative": ["race_month_number"],
    },
    "dim_seasons": {
        "not_null": ["season_key", "season_year", "season_name", "season_era"],
        "unique": ["season_key", "season_year"],
        "year_range": [("season_year", 1950, 2050)],
        "non_negative": ["season_decade"],
    },
    "dim_status": {
        "not_null": ["status_key", "status_id", "status_description"],
        "unique": ["status_key", "status_id"],
    },
    "fct_race_results": {
        "not_null": ["race_result_key", "race_driver_key", "race_key", "driver_key", "constructor_key", "status_key",
                     "race_id", "driver_id", "constructor_id", "is_inconsistent_fastest_lap",
                     "duplicate_race_result_count", "lap_data_mismatch_flag", "status_outcome",
                     "ingestion_timestamp"],
        "not_null_where": [("lap_match_category", "lap_data_mismatch_flag = true")],
        "unique": ["race_result_key"],
        "relationships": [("race_key", "dim_races", "race_key"), ("driver_key", "dim_drivers", "driver_key"),
                          ("constructor_key", "dim_constructors", "constructor_key"),
                          ("status_key", "dim_status", "status_key"), ("season_key", "dim_seasons", "season_key"),
                          ("circuit_key", "dim_circuits", "circuit_key"), ("race_id", "dim_races", "race_id"),
                          ("driver_id", "dim_drivers", "driver_id"),
                          ("constructor_id", "dim_constructors", "constructor_id"),
                          ("race_status_id", "dim_status", "status_id")],
        "non_negative": ["car_number", "race_points", "race_laps_completed", "race_duration_milliseconds",
                         "race_fastest_lap", "race_fastest_lap_rank", "race_fastest_lap_time_milliseconds",
                         "race_fastest_lap_top_speed", "duplicate_race_result_count", "laps_from_lap_times",
                         "best_lap_time_milliseconds", "avg_lap_time_milliseconds", "total_lap_time_milliseconds",
                         "best_lap_position", "worst_lap_position", "avg_lap_position", "pit_stop_count",
                         "best_pit_stop_duration_milliseconds", "worst_pit_stop_duration_milliseconds",
                         "avg_pit_stop_duration_milliseconds", "total_pit_stop_duration_milliseconds",
                         "first_pit_lap_number", "last_pit_lap_number", "best_qualifying_time_milliseconds",
                         "qualifying_sessions_entered"],
        "position_range": [("race_grid_position", 0, 39), ("race_position", 1, 39),
                           ("race_final_position_order", 1, 39), ("qualifying_position", 1, 39)],
        "max_race_ms": [("race_duration_milliseconds", 28_800_000, "warn")],
        "lap_range": ["race_fastest_lap"],
        "max_ms": [("race_fastest_lap_time_milliseconds", 600_000, None),
                   ("best_qualifying_time_milliseconds", 600_000, None)],
        "accepted_values": [("status_outcome", OUTCOMES)],
        "unique_combination": [(["race_id", "driver_id"], "warn")],
    },
    "mart_circuit_performance": {
        "not_null": ["circuit_key", "season_era", "circuit_name", "circuit_display_name", "driver_race_count"],
        "relationships": [("circuit_key", "dim_circuits", "circuit_key")],
        "accepted_values": [("season_era", ERAS)],
        "non_negative": ["driver_race_count", "distinct_seasons_count", "distinct_decades_count",
                         "gain_positions_ratio", "lose_positions_ratio", "points_finish_ratio",
                         "avg_grid_position_points_finishers", "pole_to_win_ratio", "dnf_ratio", "finished_ratio",
                         "disqualified_ratio", "avg_pit_stops_per_entry", "avg_best_lap_time_ms"],
        "unique_combination": [(["circuit_key", "season_era"], "error")],
    },
    "mart_driver_racecraft": {
        "not_null": ["driver_key", "driver_full_name", "driver_display_name", "season_year", "season_era",
                     "races_count"],
        "relationships": [("driver_key", "dim_drivers", "driver_key")],
        "year_range": [("season_year", 1950, 2050)],
        "accepted_values": [("season_era", ERAS)],
        "non_negative": ["races_count", "finish_ratio", "dnf_ratio", "avg_points_per_race", "points_finish_ratio",
                         "salvage_ratio", "throw_away_ratio"],
        "unique_combination": [(["driver_key", "season_year"], "error")],
    },
}
