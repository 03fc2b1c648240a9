"""Rechecks of derived columns against their definitions, grouped by subject.

Each check returns ``(rule_name, <id>)`` rows, one per violating row and rule,
built as a union of filters over the models: one scan per model, no shuffle
except where a rule compares two tables.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.plans.models import RaceModels
from pitwall.plans.rollups import LAP_MATCH_CATEGORIES, lap_mismatch_flag
from pitwall.plans.star import season_era, status_outcome
from pitwall.functions import over_threshold

col = F.col


def _differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality."""
    return ~a.eqNullSafe(b)


def _rows(df: DataFrame, rule: str, cond: Column, id_col: Column, id_name: str) -> DataFrame:
    return _violations(df, {rule: cond}, id_col, id_name)


def _violations(df: DataFrame, conditions: dict[str, Column], id_col: Column, id_name: str) -> DataFrame:
    """``(rule_name, id)`` for every row and every rule whose condition holds.

    All conditions are evaluated in one projection over one scan (Spark shares
    their common subexpressions), then the names of the rules that fired are
    exploded; the filter sits above the explode, so the conditions are not
    pushed down and inlined into the scan once per rule.
    """
    fired = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in conditions.items()])
    return (df.select(id_col.alias(id_name), F.explode(fired).alias("rule_name"))
            .where(col("rule_name").isNotNull())
            .select("rule_name", id_name))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def flag_consistency_checks(m: RaceModels, rules: Collection[str] | None = None) -> DataFrame:
    """Stored flags and categories of laps, qualifying, results and the reconciliation, rechecked.

    With ``rules`` only these run, and tables that none of them needs are not read.
    """
    quali_bad = reduce(lambda x, y: x | y, [
        _differs(col(f"is_anomalous_q{n}"), over_threshold(f"q{n}_time_milliseconds")) for n in (1, 2, 3)])
    checks = [
        (m.stg_lap_times, "lap_time_surrogate_key", {
            "lap_anomaly_flag": _differs(col("is_anomalous_lap"), over_threshold("lap_time_milliseconds"))}),
        (m.stg_qualifying, "qualify_surrogate_key", {"qualifying_anomaly_flags": quali_bad}),
        (m.stg_results, "race_result_surrogate_key", {
            "fastest_lap_cleaned": col("is_inconsistent_fastest_lap") & col("race_fastest_lap").isNotNull(),
            "fastest_lap_within_laps": col("race_fastest_lap") > col("race_laps_completed")}),
        (m.lap_reconciliation, "race_driver_surrogate_key", {
            "lap_mismatch_flag": _differs(col("lap_data_mismatch_flag"), lap_mismatch_flag(
                col("laps_from_lap_times"), col("laps_from_results"))),
            "lap_category_values": ~col("lap_match_category").isin(*LAP_MATCH_CATEGORIES)}),
    ]
    chosen = [(df, key, {name: bad for name, bad in conditions.items() if rules is None or name in rules})
              for df, key, conditions in checks]
    return _union([_violations(df, conditions, col(key), "row_key") for df, key, conditions in chosen if conditions])


def qualifying_logic_checks(m: RaceModels, rules: Collection[str] | None = None) -> DataFrame:
    """Best session, best time, sessions entered and progression flags of qualifying, rechecked; with ``rules`` only these."""
    q = m.qualifying_best
    best, session = col("best_qualifying_time_milliseconds"), col("best_qualifying_session")
    times = {s: col(f"q{s[1]}_time_milliseconds") for s in ("Q1", "Q2", "Q3")}
    named_wrong = reduce(lambda x, y: x | y, [
        (session == s) & (t.isNull() | _differs(t, best)) for s, t in times.items()])
    has_time = reduce(lambda x, y: x | y, [F.coalesce(t != 0, F.lit(False)) for t in times.values()])
    best_bad = named_wrong | ((session == "NONE") & has_time) | ((session != "NONE") & best.isNull())
    flags_bad = (_differs(col("qualified_for_q2"), times["Q2"].isNotNull())
                 | _differs(col("qualified_for_q3"), times["Q3"].isNotNull())
                 | (times["Q3"].isNotNull() & times["Q2"].isNull()))
    entered = sum((t.isNotNull().cast("int") for t in times.values()), F.lit(0))
    count_bad = _differs(col("qualifying_sessions_entered"), entered) | ~col("qualifying_sessions_entered").between(0, 3)
    conditions = {
        "best_session": best_bad,
        "qualified_flags": flags_bad,
        "sessions_entered": count_bad,
        "best_session_values": ~session.isin("Q1", "Q2", "Q3", "NONE") | session.isNull(),
    }
    return _violations(q, {name: bad for name, bad in conditions.items() if rules is None or name in rules},
                       col("qualify_id"), "qualify_id")


def dimension_logic_checks(m: RaceModels, as_of: date | None = None) -> DataFrame:
    """Derived attributes of the circuit, driver, race and season dimensions, rechecked.

    Birth dates after ``as_of`` (default: the models' reference time) are
    reported, so this fires on sound dimensions when the source holds them.
    """
    as_of = as_of or m.as_of.date()
    c, d, r, s = m.dim_circuits, m.dim_drivers, m.dim_races, m.dim_seasons
    alt = col("altitude_meters")
    band = F.when(alt.isNull(), "UNKNOWN").when(alt < 200, "LOW").when(alt <= 800, "MEDIUM").otherwise("HIGH")
    altitude_bad = (_differs(col("altitude_category"), band)
                    | _differs(col("is_high_altitude_circuit"), F.coalesce(alt >= 1000, F.lit(False))))
    lat = col("latitude")
    hemisphere_bad = lat.isNotNull() & _differs(col("hemisphere"), F.when(lat >= 0, "NORTH").otherwise("SOUTH"))
    dob = col("date_of_birth")
    birth_bad = ((dob.isNotNull() & (_differs(col("birth_year"), F.year(dob))
                                     | _differs(col("birth_decade"), (F.floor(F.year(dob) / 10) * 10).cast("int"))))
                 | (dob > F.lit(as_of))
                 | (dob.isNull() & (col("birth_year").isNotNull() | col("birth_decade").isNotNull())))
    fore, sur = col("driver_forename"), col("driver_surname")
    names_bad = (_differs(col("driver_full_name"), F.concat(fore, F.lit(" "), sur))
                 | _differs(col("driver_display_name"), F.concat(F.substring(fore, 1, 1), F.lit(". "), sur)))
    rd = col("race_date")
    calendar_bad = ((rd.isNotNull() & (_differs(col("race_weekday_name"), F.dayname(rd))
                                       | _differs(col("race_month_number"), F.month(rd))
                                       | _differs(col("race_month_name"), F.monthname(rd))))
                    | (rd.isNull() & (col("race_weekday_name").isNotNull() | col("race_month_number").isNotNull()
                                      | col("race_month_name").isNotNull())))
    display_bad = _differs(col("race_display_name"),
                           F.concat(col("race_year").cast("string"), F.lit(" - "), col("race_name")))
    start = F.to_timestamp_ntz(F.concat(F.date_format(rd, "yyyy-MM-dd"), F.lit(" "),
                                        F.coalesce(col("race_time_of_day"), F.lit("00:00:00"))),
                               F.lit("yyyy-MM-dd HH:mm:ss"))
    datetime_bad = (rd.isNotNull() & (col("race_datetime_utc").isNull() | _differs(col("race_datetime_utc"), start)))
    year = col("season_year")
    era_bad = _differs(col("season_era"), season_era(year))
    name_bad = (_differs(col("season_name"), F.concat(F.lit("Season "), year.cast("string")))
                | _differs(col("season_decade"), (F.floor(year / 10) * 10).cast("int")))
    nid = "natural_id"
    return _union([
        _violations(c, {"circuit_altitude": altitude_bad, "circuit_hemisphere": hemisphere_bad},
                    col("circuit_id"), nid),
        _violations(d, {"driver_birthdate": birth_bad, "driver_names": names_bad}, col("driver_id"), nid),
        _violations(r, {"race_calendar": calendar_bad, "race_display_name": display_bad,
                        "race_datetime": datetime_bad}, col("race_id"), nid),
        _violations(s, {"season_era": era_bad, "season_name_decade": name_bad}, year.cast("bigint"), nid),
    ])


def status_dimension_checks(m: RaceModels) -> DataFrame:
    """The status dimension against staging: integrity, positive ids, one key per id."""
    dim, stg = m.dim_status, m.stg_status
    s = stg.select(col("status_id").alias("s_id"), col("status_description").alias("s_desc"))
    absent = dim.join(s, col("status_id").eqNullSafe(col("s_id"))
                      & col("status_description").eqNullSafe(col("s_desc")), "left_anti")
    keys = dim.groupBy("status_id").agg(F.count_distinct("status_key").alias("keys")).where(col("keys") > 1)
    return _union([
        absent.select(F.lit("status_integrity").alias("rule_name"), "status_id"),
        _rows(dim, "status_positive_id", col("status_id") <= 0, col("status_id"), "status_id"),
        keys.select(F.lit("status_key_alignment").alias("rule_name"), "status_id"),
    ])


def fact_outcome_check(m: RaceModels) -> DataFrame:
    """Fact rows whose stored outcome differs from the outcome recomputed from the status dimension."""
    status = m.dim_status.select("status_key", "status_description")
    fact = m.fct_race_results.select("race_id", "driver_id", "status_key", "status_outcome")
    expected = status_outcome(col("status_description"), m.case_sensitive_laps)
    joined = fact.join(status, "status_key", "left")
    return (joined.where(_differs(col("status_outcome"), expected))
            .select("race_id", "driver_id", col("status_outcome").alias("stored_outcome"),
                    expected.alias("expected_outcome")))


def _ratio_bad(*names: str) -> Column:
    return reduce(lambda x, y: x | y, [F.coalesce(~col(n).between(0, 1), F.lit(False)) for n in names])


def mart_consistency_checks(m: RaceModels) -> DataFrame:
    """Both marts against the fact and dimensions: recounts, carried attributes and value ranges.

    Lookups match keys by equality, so a group with a NULL key part has no
    recount and no dimension row and is reported. The fact feeds three branches
    here, so it is stored once first.
    """
    m.materialize("fct_race_results")
    circuit_mart, driver_mart = m.mart_circuit_performance, m.mart_driver_racecraft
    seasons = m.dim_seasons.select("season_key", "season_year", "season_decade", "season_era")
    recount = (m.fct_race_results.select("circuit_key", "season_key").join(seasons, "season_key", "left")
               .groupBy("circuit_key", "season_era").agg(
                   F.count(F.lit(1)).alias("fact_rows"),
                   F.count_distinct("season_year").alias("fact_seasons"),
                   F.count_distinct("season_decade").alias("fact_decades"))
               .select(col("circuit_key").alias("r_circuit"), col("season_era").alias("r_era"),
                       "fact_rows", "fact_seasons", "fact_decades"))
    circuit_key = F.concat(F.coalesce(col("circuit_key"), F.lit("")), F.lit("|"),
                           F.coalesce(col("season_era"), F.lit("")))
    reconciled = circuit_mart.join(recount, (col("circuit_key") == col("r_circuit"))
                                   & (col("season_era") == col("r_era")), "left")
    reconcile_bad = (col("fact_rows").isNull() | _differs(col("driver_race_count"), col("fact_rows"))
                     | _differs(col("distinct_seasons_count"), col("fact_seasons"))
                     | _differs(col("distinct_decades_count"), col("fact_decades")))
    dim_c = m.dim_circuits.select(
        col("circuit_key").alias("d_key"), col("circuit_name").alias("d_name"),
        col("circuit_display_name").alias("d_display"), col("country").alias("d_country"),
        col("city").alias("d_city"), col("altitude_meters").alias("d_alt"),
        col("altitude_category").alias("d_band"), col("is_high_altitude_circuit").alias("d_high"),
        col("hemisphere").alias("d_hemi"))
    with_dim = circuit_mart.join(dim_c, col("circuit_key") == col("d_key"), "left")
    pairs = [("circuit_name", "d_name"), ("circuit_display_name", "d_display"), ("circuit_country", "d_country"),
             ("circuit_city", "d_city"), ("altitude_meters", "d_alt"), ("altitude_category", "d_band"),
             ("is_high_altitude_circuit", "d_high"), ("hemisphere", "d_hemi")]
    attr_bad = col("d_key").isNull() | reduce(lambda x, y: x | y, [
        F.coalesce(col(a) != col(b), F.lit(False)) for a, b in pairs])
    negative = reduce(lambda x, y: x | y, [F.coalesce(col(n) < 0, F.lit(False)) for n in (
        "driver_race_count", "distinct_seasons_count", "distinct_decades_count", "avg_pit_stops_per_entry",
        "avg_best_lap_time_ms")])
    outcome_sum = (F.coalesce(col("dnf_ratio"), F.lit(0.0)) + F.coalesce(col("finished_ratio"), F.lit(0.0))
                   + F.coalesce(col("disqualified_ratio"), F.lit(0.0)))
    circuit_ranges_bad = negative | _ratio_bad(
        "gain_positions_ratio", "lose_positions_ratio", "points_finish_ratio", "pole_to_win_ratio", "dnf_ratio",
        "finished_ratio", "disqualified_ratio") | (outcome_sum > 1.000001)
    driver_key = F.concat(F.coalesce(col("driver_key"), F.lit("")), F.lit("|"),
                          F.coalesce(col("season_year").cast("string"), F.lit("")))
    dim_d = m.dim_drivers.select(col("driver_key").alias("d_key"), col("driver_full_name").alias("d_full"),
                                 col("driver_display_name").alias("d_display"),
                                 F.coalesce(col("driver_code"), F.lit("NO DATA")).alias("d_code"))
    d_joined = driver_mart.join(dim_d, col("driver_key") == col("d_key"), "left")
    driver_attr_bad = (col("d_key").isNull() | _differs(col("driver_full_name"), col("d_full"))
                       | _differs(col("driver_display_name"), col("d_display"))
                       | _differs(col("driver_code"), col("d_code")))
    driver_ranges_bad = (F.coalesce(col("races_count") <= 0, F.lit(False))
                         | _ratio_bad("finish_ratio", "dnf_ratio", "points_finish_ratio", "salvage_ratio",
                                      "throw_away_ratio")
                         | F.coalesce(col("avg_points_per_race") < 0, F.lit(False)))
    gk = "group_key"
    return _union([
        _rows(reconciled, "circuit_mart_reconciles", reconcile_bad, circuit_key, gk),
        _rows(with_dim, "circuit_mart_attributes", attr_bad, circuit_key, gk),
        _rows(circuit_mart, "circuit_mart_ranges", circuit_ranges_bad, circuit_key, gk),
        _rows(d_joined, "driver_mart_attributes", driver_attr_bad, driver_key, gk),
        _rows(driver_mart, "driver_mart_ranges", driver_ranges_bad, driver_key, gk),
    ])
