"""Full build: every staging, rollup, dimension, fact and mart table from the whole raw tables.

Tables are written in dependency order and each downstream model is built
from the stored version of its inputs, so no model is computed twice and
every stage starts from stored rows rather than a long lineage. Gold tables
must match their contracts before they are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.constructors import LOGGED as LOGGED_CONSTRUCTORS, new_constructor_rows
from pitwall.plans.contracts import GOLD_CONTRACTS
from pitwall.plans.models import RaceModels
from pitwall.plans.quality import observed_report, row_check_metrics
from pitwall.sources import conform, read_sources
from pitwall.sources.warehouse import Warehouse, Written

# Models whose total row count is logged after every load.
LOGGED_MODELS = (
    "stg_driver_standings", "stg_lap_times", "stg_pit_stops", "stg_qualifying", "stg_results", "stg_sprint_results",
    "lap_reconciliation", "pit_stop_rollup", "qualifying_best", "fct_race_results", "dim_races",
    "mart_circuit_performance", "mart_driver_racecraft",
)

# Build levels: a model only reads models of earlier levels, so each level's
# tables are written concurrently.
BUILD_LEVELS = (
    ("stg_status", "stg_circuits", "stg_constructors", "stg_drivers", "stg_seasons", "stg_races", "stg_results",
     "stg_sprint_results", "stg_lap_times", "stg_pit_stops", "stg_qualifying", "stg_driver_standings"),
    ("lap_rollup", "pit_stop_rollup", "qualifying_best", "dim_circuits", "dim_constructors", "dim_drivers",
     "dim_races", "dim_seasons", "dim_status"),
    ("lap_reconciliation", "fct_race_results"),
    ("mart_circuit_performance", "mart_driver_racecraft"),
)
BUILD_CHECKS = "build_checks"
BUILD_ORDER = tuple(name for level in BUILD_LEVELS for name in level)


def full_build(spark: SparkSession, raw_dir: str | None, warehouse_dir: str, loaded_at: datetime,
               models: RaceModels | None = None, alongside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build and store every table; append and return one audit row per logged model.

    The staged constructor tables are stored too if ``models`` has their raw tables.
    The declared row checks of each table are counted while it is written, without another
    scan, and stored as ``build_checks``. ``alongside`` has further tables to commit with these.
    """
    m = models or RaceModels(spark, raw=read_sources(spark, raw_dir))
    wh = Warehouse(spark, warehouse_dir)
    run_id = wh.next_run()
    written: dict[str, Written] = {}
    for level in BUILD_LEVELS:
        tables = {}
        for name in level:
            df = getattr(m, name)
            tables[name] = conform(df, GOLD_CONTRACTS[name], name) if name in GOLD_CONTRACTS else df
        written.update(wh.write_many(tables, run_id, observed={name: row_check_metrics(name) for name in level}))
        for name in level:
            # downstream models read the stored rows, not the lineage that produced them
            setattr(m, name, spark.read.parquet(written[name][0]))
    constructors = new_constructor_rows(m.raw, lambda name: None, use_incremental=False)
    further = {name: rows for name, (rows, _) in constructors.items()} | (alongside or {})
    further[BUILD_CHECKS] = observed_report(spark, {name: w.observed for name, w in written.items()})
    written.update(wh.write_many(further, run_id))
    return wh.commit(written, run_id, loaded_at, logged=(*LOGGED_MODELS, LOGGED_CONSTRUCTORS))
