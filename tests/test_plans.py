"""Plan shape: no Python UDFs, no cartesian products, shuffles only where the grain changes."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pitwall import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_plan_has_no_udf_or_cartesian(spark, sf0001):
    text = plan(jobs.fct_race_results(spark, sf0001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def hash_shuffles(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("Arguments: hashpartitioning("))


def test_results_dedup_is_one_shuffle(spark, sf0001):
    assert hash_shuffles(plan(jobs.stg_results(spark, sf0001))) == 1


def test_lap_rollup_aggregates_before_each_shuffle(spark, sf0001):
    """Copies of a lap, then laps of an entry, are combined on every task before their shuffle."""
    text = plan(jobs.lap_rollup(spark, sf0001))
    assert hash_shuffles(text) == 2
    assert "Window" not in text


def test_reconciliation_joins_co_partitioned_inputs(spark, sf0001):
    """The full outer join reuses the partitioning of the rollup and of the results dedup."""
    assert hash_shuffles(plan(jobs.lap_reconciliation(spark, sf0001))) == 3


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(jobs.rule_results_grain(spark, sf0001))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and "points" not in scan[0] and "raceId" in scan[0]


def test_reference_lists_are_broadcast(spark, sf0001):
    text = plan(jobs.classify_outcomes(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_fact_joins_add_no_shuffle_at_scale(spark, sf0001):
    """With automatic broadcasts off (large rollups), the race-driver joins reuse their inputs' partitioning.

    Result rows are shuffled once, on (race_id, driver_id); the size-checked race context and
    status list are broadcast, so no shuffle runs on a race, status or season key alone.
    """
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.fct_race_results(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert not any("status" in k or "season" in k for k in keys)
    pair_shuffles = [k for k in keys if "driver_id" in k]
    assert len(pair_shuffles) == 6
    assert "SortMergeJoin" in text


def test_lap_counts_read_only_the_results_columns_they_need(spark, sf0001):
    text = plan(jobs.rule_lap_counts_agree(spark, sf0001))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema") and "resultId" in line)
    assert not any(column in schema for column in ("constructorId", "statusId", "fastestLap", "milliseconds", "grid"))


def test_the_racecraft_mart_reads_no_timings(spark, sf0001):
    text = plan(jobs.mart_driver_racecraft(spark, sf0001))
    assert not any(table in text for table in ("lap_times.parquet", "pit_stops.parquet", "qualifying.parquet"))


def test_values_of_a_lap_are_shuffled_once(spark, sf0001):
    assert "max_by" not in plan(jobs.stg_lap_times(spark, sf0001))
