"""Running declared checks and business rules, and grading their failure counts.

Row-level checks on one table are folded into a single aggregation (one
``count_if`` per check), so a table is scanned once however many checks it
carries; each task sends one partial row per table. Uniqueness, grain and
reference checks are one aggregation or anti join each. Every count is a
one-row aggregate; the report is the union of those rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.operators import checks
from pitwall.plans import logic_checks, rules, staging
from pitwall.plans.declarations import DECLARED
from pitwall.plans.models import RaceModels
from pitwall.sources.schemas import RAW_KEYS, RAW_TABLES

col = F.col

REPORT_SCHEMA = "model_name string, check_name string, column_name string, failures bigint, severity string, " \
                "check_status string"


@dataclass(frozen=True)
class RowCheck:
    """A row-level check: a violation predicate, optionally limited to rows matching ``where``."""
    check_name: str
    column_name: str
    violation: Callable[[], Column]
    where: str | None = None
    severity: str = "error"


def _row_checks(spec: dict[str, list]) -> list[RowCheck]:
    out: list[RowCheck] = []
    for c in spec.get("not_null", []):
        out.append(RowCheck("not_null", c, lambda c=c: col(c).isNull()))
    for c, where in spec.get("not_null_where", []):
        out.append(RowCheck("not_null", c, lambda c=c: col(c).isNull(), where))
    for c in spec.get("non_negative", []):
        out.append(RowCheck("non_negative_values", c, lambda c=c: checks.non_negative(c)))
    for c in spec.get("positive", []):
        out.append(RowCheck("positive_values", c, lambda c=c: checks.positive(c)))
    for c in spec.get("lap_range", []):
        out.append(RowCheck("valid_lap_range", c, lambda c=c: checks.lap_range(c)))
    for c, lo, hi in spec.get("position_range", []):
        out.append(RowCheck("valid_position_range", c, lambda c=c, lo=lo, hi=hi: checks.in_range(c, lo, hi)))
    for c, lo, hi in spec.get("year_range", []):
        out.append(RowCheck("valid_year_range", c, lambda c=c, lo=lo, hi=hi: checks.in_range(c, lo, hi)))
    for c, limit, where in spec.get("max_ms", []):
        out.append(RowCheck("max_time_ms", c, lambda c=c, limit=limit: checks.max_value(c, limit), where))
    for c, limit, severity in spec.get("max_race_ms", []):
        out.append(RowCheck("max_milliseconds_race", c, lambda c=c, limit=limit: checks.max_value(c, limit),
                            None, severity))
    return out


def _failures(rc: RowCheck) -> Column:
    """How many rows fail a row-level check."""
    cond = F.coalesce(rc.violation(), F.lit(False))
    if rc.where:
        cond = cond & F.coalesce(F.expr(rc.where), F.lit(False))
    return F.count_if(cond)


def row_check_metrics(name: str) -> dict[str, Column]:
    """The failure count of every row-level check declared for a model, to be observed while it is written."""
    return {f"c{i}": _failures(rc) for i, rc in enumerate(_row_checks(DECLARED.get(name, {})))}


def observed_report(spark: SparkSession, observed: dict[str, dict[str, int]]) -> DataFrame:
    """The graded report of row-level checks from the counts observed for each model: one row per check."""
    rows = [(name, rc.check_name, rc.column_name, int(observed[name][f"c{i}"]), rc.severity)
            for name in observed for i, rc in enumerate(_row_checks(DECLARED.get(name, {})))]
    return grade(spark.createDataFrame(rows, REPORT_SCHEMA.rsplit(",", 1)[0]))


def _row_check_counts(name: str, df: DataFrame, row_checks: list[RowCheck]) -> DataFrame:
    """All row-level failure counts of one table from one scan, one output row per check."""
    counts = df.agg(*[_failures(rc).alias(f"c{i}") for i, rc in enumerate(row_checks)])
    entries = F.array(*[F.struct(F.lit(rc.check_name).alias("check_name"), F.lit(rc.column_name).alias("column_name"),
                                 F.col(f"c{i}").alias("failures"), F.lit(rc.severity).alias("severity"))
                        for i, rc in enumerate(row_checks)])
    return counts.select(F.lit(name).alias("model_name"), F.inline(entries))


def _count_row(name: str, check: str, column: str, violations: DataFrame, severity: str = "error") -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("model_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        "failures", F.lit(severity).alias("severity"))


def _total_row(name: str, check: str, column: str, violations: DataFrame, severity: str = "error") -> DataFrame:
    """Like ``_count_row`` for violations that stand for ``n`` rows each."""
    return violations.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures")).select(
        F.lit(name).alias("model_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        "failures", F.lit(severity).alias("severity"))


def declared_check_counts(name: str, df: DataFrame, spec: dict[str, list],
                          lookup: Callable[[str], DataFrame]) -> list[DataFrame]:
    """Failure counts of every check declared for one table."""
    parts: list[DataFrame] = []
    row_checks = _row_checks(spec)
    if row_checks:
        parts.append(_row_check_counts(name, df, row_checks))
    for c in spec.get("unique", []):
        parts.append(_count_row(name, "unique", c, checks.check_unique(df.select(c), c)))
    for c, parent, field in spec.get("relationships", []):
        values = df.groupBy(c).agg(F.count(F.lit(1)).alias("n"))  # a frequent id is looked up once
        parts.append(_total_row(name, "relationships", c, checks.check_relationship(values, c, lookup(parent), field)))
    for c, parent, field in spec.get("exists_in", []):
        parts.append(_count_row(name, "exists_in_model", c,
                                checks.check_exists_in(df.select(c), c, lookup(parent), field)))
    for c, values in spec.get("accepted_values", []):
        parts.append(_count_row(name, "accepted_values", c, checks.check_accepted_values(df, c, values)))
    for cols, severity in spec.get("unique_combination", []):
        parts.append(_count_row(name, "no_duplicate_combination", ",".join(cols),
                                checks.check_unique_combination(df, cols), severity))
    return parts


def grade(counts: DataFrame) -> DataFrame:
    """``pass`` without failures, else the check's severity (``warn`` or ``error``)."""
    return counts.withColumn("check_status", F.when(col("failures") == 0, "pass").otherwise(col("severity")))


# Business rules in the report: (name, function, severity).
RULES: list[tuple[str, Callable[[RaceModels], DataFrame], str]] = [
    ("rule_negative_points", rules.rule_negative_points, "error"),
    ("rule_driver_standings_size", rules.rule_driver_standings_size, "error"),
    ("rule_driver_standings_grain", rules.rule_driver_standings_grain, "error"),
    ("rule_driver_missing_laps", rules.rule_driver_missing_laps, "warn"),
    ("rule_lap_grain", rules.rule_lap_grain, "error"),
    ("rule_pit_stop_grain", rules.rule_pit_stop_grain, "error"),
    ("rule_qualifying_progression", rules.rule_qualifying_progression, "error"),
    ("rule_qualifying_grain", rules.rule_qualifying_grain, "error"),
    ("rule_season_round_grain", rules.rule_season_round_grain, "error"),
    ("rule_race_year_known", rules.rule_race_year_known, "error"),
    ("rule_results_grain", rules.rule_results_grain, "error"),
    ("rule_results_size", rules.rule_results_size, "error"),
    ("rule_fastest_lap_has_time", rules.rule_fastest_lap_has_time, "error"),
    ("rule_lap_counts_agree", rules.rule_lap_counts_agree, "warn"),
    ("rule_no_large_mismatch", rules.rule_no_large_mismatch, "warn"),
    ("rule_lap_rollup_ranges", rules.rule_lap_rollup_ranges, "warn"),
    ("rule_sprint_grain", rules.rule_sprint_grain, "error"),
    ("rule_sprint_size", rules.rule_sprint_size, "error"),
    ("rule_sprint_fastest_lap_has_time", rules.rule_sprint_fastest_lap_has_time, "error"),
    ("rule_pit_count_reconciles", rules.rule_pit_count_reconciles, "error"),
    ("rule_pit_duration_ranges", rules.rule_pit_duration_ranges, "warn"),
    ("rule_pit_lap_bounds", rules.rule_pit_lap_bounds, "error"),
    ("rule_fact_keys_complete", rules.rule_fact_keys_complete, "error"),
    ("rule_fact_finished", rules.rule_fact_finished, "error"),
    ("rule_fact_grain", rules.rule_fact_grain, "error"),
    ("rule_status_exists_in", rules.rule_status_exists_in, "error"),
]

# Rules on the constructor tables, run if these are given: (name, raw table, staging, function).
CONSTRUCTOR_RULES = [
    ("rule_constructor_results_grain", "constructor_results", staging.stg_constructor_results,
     rules.constructor_results_grain),
    ("rule_constructor_standings_size", "constructor_standings", staging.stg_constructor_standings,
     rules.constructor_standings_size),
    ("rule_constructor_standings_grain", "constructor_standings", staging.stg_constructor_standings,
     rules.constructor_standings_grain),
]

# Grouped rechecks in the report, with the rules that each one holds.
LOGIC_CHECKS: list[tuple[str, Callable[[RaceModels], DataFrame], tuple[str, ...]]] = [
    ("flag_consistency_checks", logic_checks.flag_consistency_checks,
     ("lap_anomaly_flag", "qualifying_anomaly_flags", "fastest_lap_cleaned", "fastest_lap_within_laps",
      "lap_mismatch_flag", "lap_category_values")),
    ("qualifying_logic_checks", logic_checks.qualifying_logic_checks,
     ("best_session", "qualified_flags", "sessions_entered", "best_session_values")),
    ("dimension_logic_checks", logic_checks.dimension_logic_checks,
     ("circuit_altitude", "circuit_hemisphere", "driver_birthdate", "driver_names", "race_calendar",
      "race_display_name", "race_datetime", "season_era", "season_name_decade")),
    ("status_dimension_checks", logic_checks.status_dimension_checks,
     ("status_integrity", "status_positive_id", "status_key_alignment")),
    ("fact_outcome_check", lambda m: logic_checks.fact_outcome_check(m).select(
        F.lit("fact_outcome").alias("rule_name"), "race_id"), ("fact_outcome",)),
    ("mart_consistency_checks", logic_checks.mart_consistency_checks,
     ("circuit_mart_reconciles", "circuit_mart_attributes", "circuit_mart_ranges", "driver_mart_attributes",
      "driver_mart_ranges")),
]

# Rules that may fire on sound data and are graded warn in the report.
WARN_LOGIC_RULES = {"qualifying_anomaly_flags", "lap_anomaly_flag", "qualified_flags", "driver_birthdate"}


def _logic_counts(name: str, violations: DataFrame, rule_names: tuple[str, ...]) -> DataFrame:
    """One row per rule from a single aggregation, whether it fired or not."""
    counts = violations.agg(*[F.count_if(col("rule_name") == rule).alias(rule) for rule in rule_names])
    return counts.select(F.lit(name).alias("model_name"), F.inline(F.array(*[
        F.struct(F.lit(rule).alias("check_name"), F.lit("").alias("column_name"), col(rule).alias("failures"),
                 F.lit("warn" if rule in WARN_LOGIC_RULES else "error").alias("severity")) for rule in rule_names])))


def quality_report(m: RaceModels, persist: bool = True) -> DataFrame:
    """Every declared check and business rule over every built table, with failure counts and status.

    With ``persist`` the shared models (staged results, laps, rollups, fact
    and marts) are stored first, so the many checks read stored rows instead of
    rebuilding them. Checks that pass have a row too. The rules on constructor
    tables run if ``m.raw`` holds these.
    """
    if persist:
        m.materialize("stg_results", "stg_lap_times", "stg_pit_stops", "lap_reconciliation", "pit_stop_rollup",
                      "qualifying_best", "fct_race_results", "mart_circuit_performance", "mart_driver_racecraft")

    def lookup(model: str) -> DataFrame:
        return getattr(m, model)

    parts: list[DataFrame] = []
    for name, spec in DECLARED.items():
        parts.extend(declared_check_counts(name, lookup(name), spec, lookup))
    for name, fn, severity in RULES:
        parts.append(_count_row(name, "rule", "", fn(m), severity))
    for name, table, stage, fn in CONSTRUCTOR_RULES:
        if table in m.raw:
            parts.append(_count_row(name, "rule", "", fn(stage(m.raw[table]))))
    for name, fn, rule_names in LOGIC_CHECKS:
        parts.append(_logic_counts(name, fn(m), rule_names))
    return grade(reduce(DataFrame.unionByName, parts))


# ---------------------------------------------------------------- checks by tag

@dataclass(frozen=True)
class TaggedCheck:
    """A business rule with the tags under which it can be run: its subject and what kind of check it is.

    ``violations`` gives the rows that break it; a ``grouped`` recheck takes the names of its rules and gives those of each.
    ``reads`` names the models that are worth storing if other checks read them too.
    """
    check_name: str
    subject: str
    kind: str
    severity: str
    violations: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()
    grouped: bool = False

    @property
    def tags(self) -> tuple[str, ...]:
        return "f1", self.subject, self.kind


LAPS, STOPS = ("lap_reconciliation",), ("stg_pit_stops", "pit_stop_rollup")


TAGGED = [
    TaggedCheck("rule_no_large_mismatch", "laps", "quality", "warn", rules.rule_no_large_mismatch, LAPS),
    TaggedCheck("rule_lap_rollup_ranges", "laps", "range_check", "warn", rules.rule_lap_rollup_ranges, LAPS),
    TaggedCheck("rule_pit_count_reconciles", "pit_stops", "consistency", "error", rules.rule_pit_count_reconciles, STOPS),
    TaggedCheck("rule_pit_lap_bounds", "pit_stops", "consistency", "error", rules.rule_pit_lap_bounds, STOPS),
    TaggedCheck("rule_pit_duration_ranges", "pit_stops", "range_check", "warn", rules.rule_pit_duration_ranges, STOPS),
    TaggedCheck("lap_mismatch_flag", "laps", "consistency", "error", logic_checks.flag_consistency_checks, LAPS, True),
    TaggedCheck("lap_category_values", "laps", "accepted_values", "error", logic_checks.flag_consistency_checks, LAPS, True),
    TaggedCheck("best_session", "qualifying", "best_session", "error", logic_checks.qualifying_logic_checks, grouped=True),
    TaggedCheck("qualified_flags", "qualifying", "flags", "warn", logic_checks.qualifying_logic_checks, grouped=True),
    TaggedCheck("sessions_entered", "qualifying", "consistency", "error", logic_checks.qualifying_logic_checks, grouped=True),
    TaggedCheck("best_session_values", "qualifying", "accepted_values", "error", logic_checks.qualifying_logic_checks, grouped=True),
]


def checks_by_tag(m: RaceModels, tags: Sequence[str] | None = None) -> DataFrame:
    """The business rules that carry one of ``tags``, reported once under each of these; without ``tags``, all under all.

    Only the chosen rules run, each once however many of its tags are chosen. Checks that pass have rows too.
    Models that several chosen rules read are stored first, and the rules of one grouped recheck are counted together.
    """
    known = {tag for check in TAGGED for tag in check.tags}
    if unknown := set(tags or ()) - known:
        raise ValueError(f"no check has the tags {sorted(unknown)}; known are {sorted(known)}")
    chosen = [check for check in TAGGED if tags is None or set(check.tags) & set(tags)]
    readers = Counter(model for check in chosen for model in check.reads)
    m.materialize(*(model for model, n in readers.items() if n > 1))
    counts = [_count_row("", check.check_name, "", check.violations(m), check.severity) for check in chosen if not check.grouped]
    for recheck in dict.fromkeys(check.violations for check in chosen if check.grouped):
        names = tuple(check.check_name for check in chosen if check.violations is recheck)
        counts.append(_logic_counts("", recheck(m, names), names))
    tagged = F.explode(F.filter(F.element_at(F.create_map(*[
        part for check in chosen for part in (F.lit(check.check_name), F.array(*map(F.lit, check.tags)))]), col("check_name")),
        lambda tag: F.lit(True) if tags is None else tag.isin(*tags)))
    return grade(reduce(DataFrame.unionByName, counts).select(tagged.alias("tag"), "check_name", "failures", "severity"))


# ---------------------------------------------------------------- raw source checks

# Parent of each id column, as (table, key column).
PARENTS = {
    "raceId": ("races", "raceId"), "driverId": ("drivers", "driverId"),
    "constructorId": ("constructors", "constructorId"), "statusId": ("race_status", "statusId"),
}
NO_KEY = ("lap_times", "pit_stops")


def source_check_plan(columns: dict[str, list[str]]) -> list[tuple[str, str, str, tuple | None]]:
    """(table, check, column, parent) for every declared raw-table check, derived from the schemas."""
    plan = []
    for table, cols in columns.items():
        key = RAW_KEYS.get(table) if table not in NO_KEY else None
        not_null = []
        if key:
            not_null.append(key)
        not_null += [c for c in cols if c in PARENTS and c not in not_null and c != "statusId"]
        if table == "races":
            not_null += ["year", "circuitId"]
        not_null.append("ingestion_timestamp")
        plan += [(table, "not_null", c, None) for c in not_null]
        if key:
            plan.append((table, "unique", key, None))
        own = {"races": "raceId", "drivers": "driverId", "constructors": "constructorId",
               "race_status": "statusId"}.get(table)
        for c in cols:
            if c in PARENTS and c != own:
                plan.append((table, "relationships", c, PARENTS[c]))
        if table == "races":
            plan += [(table, "relationships", "circuitId", ("circuits", "circuitId")),
                     (table, "relationships", "year", ("seasons", "year"))]
    return plan


def source_tests(raw: dict[str, DataFrame], tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Declared not-null, unique and referential checks on the raw ``tables``, with failure counts.

    ``raw`` must also have the tables that these refer to.

    One scan per table counts how often each checked column holds each value,
    combined on every task before the shuffle; all checks are read off these
    counts. An id that fills much of a table is thus one row when it is looked
    up among the parents' keys.
    """
    plan = source_check_plan({t: raw[t].columns for t in tables})
    keyed = {(table, column) for table, kind, column, _ in plan if kind != "not_null"}
    counts = []
    for table in tables:
        columns = dict.fromkeys(column for t, _, column, _ in plan if t == table)
        # a column that is only checked for NULLs needs no distinct values
        values = [F.struct(F.lit(c).alias("column_name"), (
            col(c).cast("bigint") if (table, c) in keyed else F.when(col(c).isNotNull(), F.lit(0).cast("bigint"))).alias("value"))
            for c in columns]
        counts.append(raw[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*values))))
    counts = reduce(DataFrame.unionByName, counts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    checked = raw[tables[0]].sparkSession.createDataFrame(
        [(t, kind, c, ".".join(parent) if parent else None) for t, kind, c, parent in plan],
        "table_name string, check_name string, column_name string, parent string")
    parents = reduce(DataFrame.unionByName, [
        raw[table].select(F.lit(f"{table}.{key}").alias("parent"), col(key).cast("bigint").alias("value"))
        for table, key in sorted({parent for *_, parent in plan if parent})]).distinct().withColumn("known", F.lit(True))
    value, n = col("value"), col("n")
    failed = (F.when(col("check_name") == "not_null", F.when(value.isNull(), n))
              .when(col("check_name") == "unique", F.when(value.isNotNull() & (n > 1), 1))
              .otherwise(F.when(value.isNotNull() & col("known").isNull(), n)))
    found = checked.join(counts, ["table_name", "column_name"], "left").join(parents, ["parent", "value"], "left")
    return found.groupBy("table_name", "check_name", "column_name").agg(F.coalesce(F.sum(failed), F.lit(0)).alias("failures")) \
        .withColumn("check_status", F.when(col("failures") == 0, "pass").otherwise("fail")) \
        .select("table_name", "check_name", "column_name", "failures", "check_status")
