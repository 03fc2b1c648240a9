"""Incremental refresh: load only new raw rows, rebuild what they touch, upsert, never delete.

One run, against a ``Warehouse`` of stored tables:

1. Per incremental staging target, take raw rows strictly newer than the
   target's stored high-water mark (rows without a load time are never
   loaded), stage them and upsert by the target's key.
2. Race results keep every cleaned copy (``results_copies``); a touched race
   entry is re-ranked from all its stored copies, so a late copy that
   outranks the kept one replaces it and the copy count stays exact.
3. Every race-driver group touched by new laps, stops, qualifying or results
   is rebuilt from the full stored staging tables, not from the new rows alone.
4. Fact rows are rebuilt for touched entries, for entries of races whose race,
   season or circuit row changed, and for results whose status changed.
5. Dimensions and marts are rebuilt whole if anything below them changed; all
   that was written is committed together, with an audit row per logged model.

Tables without new rows are left alone, and of large tables only the buckets that
new rows fall into are written (see ``Warehouse.merge``).

Replaying rows that were already loaded changes nothing: they are older than
the marks (or, when the filter is switched off, recomputed to the same rows).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.operators import keep_best_row
from pitwall.operators.upsert import high_water_mark, matching, new_rows
from pitwall.plans import rollups, staging, star, marts
from pitwall.plans.build import LOGGED_MODELS
from pitwall.plans.constructors import IDS_TOGETHER, LOGGED as LOGGED_CONSTRUCTORS, new_constructor_rows
from pitwall.plans.contracts import GOLD_CONTRACTS
from pitwall.plans.models import DEFAULT_AS_OF
from pitwall.sources import conform
from pitwall.sources.warehouse import Warehouse, Written

col = F.col
PAIR = ["race_id", "driver_id"]

# Staging tables rebuilt whole from their raw tables on every run.
WHOLE_STAGING = {
    "stg_status": ("race_status", staging.stg_status),
    "stg_circuits": ("circuits", staging.stg_circuits),
    "stg_constructors": ("constructors", staging.stg_constructors),
    "stg_drivers": ("drivers", staging.stg_drivers),
    "stg_seasons": ("seasons", staging.stg_seasons),
    "stg_races": ("races", staging.stg_races),
}


def _keys(*frames: DataFrame, cols=PAIR) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select(*cols) for f in frames]).distinct()


def _semi(df: DataFrame, keys: DataFrame, cols=PAIR) -> DataFrame:
    return df.join(keys, list(cols), "left_semi")


INCREMENTAL_SOURCES = {
    "results_copies": "results", "stg_lap_times": "lap_times", "stg_pit_stops": "pit_stops",
    "stg_qualifying": "qualifying", "stg_sprint_results": "sprint_results", "stg_driver_standings": "drivers_standings",
}


def refresh(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse, loaded_at: datetime,
            use_incremental: bool = True, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply the raw rows visible now to the stored tables; returns the audit rows appended.

    With ``use_incremental=False`` every raw row (with or without a load time)
    is treated as new: all groups are rebuilt and upserted, and stored rows
    with no counterpart stay. The constructor tables are optional in ``raw``. Independent tables are written concurrently,
    level by level.
    """
    run_id = warehouse.next_run()
    written: dict[str, Written] = {}
    sources = {**{name: src for name, (src, _) in WHOLE_STAGING.items()}, **INCREMENTAL_SOURCES}

    def now(name: str) -> DataFrame:
        """A table as this run has left it so far."""
        return warehouse.read(name, written.get(name))

    def checked(name: str, df: DataFrame) -> DataFrame:
        return conform(df, GOLD_CONTRACTS[name], name) if name in GOLD_CONTRACTS else df

    def save_all(tables: dict[str, DataFrame]) -> None:
        written.update(warehouse.write_many({n: checked(n, df) for n, df in tables.items()}, run_id))

    def merge_all(deltas: dict[str, tuple[DataFrame, list[str]]]) -> None:
        """Upsert each delta by its key; those without rows leave their table as it is."""
        def merge(name: str) -> Written | None:
            delta, keys = deltas[name]
            near = F.floor(col(keys[0]) / IDS_TOGETHER) if len(keys) == 1 else None
            return warehouse.merge(name, checked(name, delta), keys, run_id, near, touched.get(name))
        with ThreadPoolExecutor(max_workers=8) as pool:
            written.update({n: w for n, w in zip(deltas, pool.map(merge, deltas)) if w is not None})

    # marks of every incremental target, read from the stored targets (one small job each, concurrently)
    if use_incremental:
        with ThreadPoolExecutor(max_workers=8) as pool:
            marks = dict(zip(sources, pool.map(lambda t: high_water_mark(warehouse.read(t)), sources)))

    def delta(target: str) -> DataFrame:
        rows = raw[sources[target]]
        return new_rows(rows, marks[target]) if use_incremental else rows

    def loaded(source: str) -> DataFrame:
        rows = raw[source]
        return rows.where(col("ingestion_timestamp").isNotNull()) if use_incremental else rows

    # 1. staging: reference lists whole if they have new rows, the others upserted by key; all cleaned result copies kept
    new_ref = {name: build(delta(name)) for name, (_, build) in WHOLE_STAGING.items()}
    with ThreadPoolExecutor(max_workers=8) as pool:
        has_new = dict(zip(WHOLE_STAGING, pool.map(lambda n: n not in warehouse.current() or not delta(n).isEmpty(), WHOLE_STAGING)))
    copies_delta = staging.clean_results(delta("results_copies"))
    laps_delta = staging.stg_lap_times(delta("stg_lap_times"))
    pits_delta = staging.stg_pit_stops(delta("stg_pit_stops"))
    quali_delta = staging.stg_qualifying(delta("stg_qualifying"))

    def keep_keys(keys: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store the race-driver pairs that this run touches, since many steps look them up."""
        with ThreadPoolExecutor(max_workers=8) as pool:
            return dict(zip(keys, pool.map(lambda n: warehouse.keep(f"{n}-touched", keys[n], run_id), keys)))

    # the pairs of new raw rows are those of the staged ones, without resolving copies first
    touched = keep_keys({n: delta(n).select(col("raceId").alias("race_id"), col("driverId").alias("driver_id")).distinct()
                         for n in ("results_copies", "stg_lap_times", "stg_pit_stops")})
    touched_results, touched_laps, touched_pits = touched.pop("results_copies"), touched["stg_lap_times"], touched["stg_pit_stops"]
    touched |= {"stg_results": touched_results, "lap_rollup": touched_laps, "pit_stop_rollup": touched_pits}
    save_all({name: build(loaded(source)) for name, (source, build) in WHOLE_STAGING.items() if has_new[name]})
    merge_all({
        "results_copies": (copies_delta, ["race_result_id"]),
        "stg_lap_times": (laps_delta, PAIR + ["lap_number"]),
        "stg_pit_stops": (pits_delta, PAIR + ["stop_number"]),
        "stg_qualifying": (quali_delta, ["qualify_id"]),
        "stg_sprint_results": (staging.stg_sprint_results(delta("stg_sprint_results")), ["sprint_result_id"]),
        "stg_driver_standings": (staging.stg_driver_standings(delta("stg_driver_standings")), ["driver_standing_id"]),
        **new_constructor_rows(raw, warehouse.read, use_incremental),
    })

    # 2. best result of each touched entry from all its copies; pit and qualifying rollups; dimensions
    def groups(name: str, keys: DataFrame) -> DataFrame:
        """The full stored history of the touched groups, not only their new rows."""
        return matching(now(name), keys, PAIR)

    best = keep_best_row(groups("results_copies", touched_results), PAIR, staging.result_ranking(), count_col="duplicate_race_result_count")
    merge_all({
        "stg_results": (best, PAIR),
        "pit_stop_rollup": (matching(rollups.pit_stop_rollup(now("stg_pit_stops")), touched_pits, PAIR), PAIR),
        "qualifying_best": (rollups.qualifying_best(_semi(now("stg_qualifying"), _keys(quali_delta, cols=["qualify_id"]), ["qualify_id"])),
                            ["qualify_id"]),
    })
    dimensions = {"dim_circuits": star.dim_circuits, "dim_constructors": star.dim_constructors, "dim_drivers": star.dim_drivers,
                  "dim_races": star.dim_races, "dim_seasons": star.dim_seasons, "dim_status": star.dim_status}
    save_all({name: build(now(name.replace("dim_", "stg_"))) for name, build in dimensions.items() if has_new[name.replace("dim_", "stg_")]})
    results = now("stg_results")

    # 3. lap reconciliation of groups touched by new laps or results, from the full stored tables
    touched |= keep_keys({"lap_reconciliation": _keys(touched_laps, touched_results)})
    recon_groups = touched["lap_reconciliation"]
    # laps are rolled up before groups are chosen: that shuffles a row per entry and task instead of every lap
    merge_all({"lap_rollup": (matching(rollups.lap_rollup(now("stg_lap_times"), as_of), touched_laps, PAIR), PAIR)})
    merge_all({"lap_reconciliation": (rollups.lap_reconciliation(
        groups("lap_rollup", recon_groups), groups("stg_results", recon_groups), as_of), PAIR)})

    # 4. fact rows touched by new results, laps, stops or qualifying, or by changed reference rows
    races = now("stg_races")
    changed_races = reduce(DataFrame.unionByName, [
        new_ref["stg_races"].select("race_id"),
        races.join(new_ref["stg_seasons"].select(col("season_year").alias("race_year")), "race_year",
                   "left_semi").select("race_id"),
        races.join(new_ref["stg_circuits"].select("circuit_id"), "circuit_id", "left_semi").select("race_id"),
    ]).distinct()
    changed_status = new_ref["stg_status"].select(col("status_id").alias("race_status_id"))
    by_reference = (results.join(changed_races, "race_id", "left_semi")
                    .unionByName(results.join(changed_status, "race_status_id", "left_semi")).select(*PAIR))
    touched |= keep_keys({"fct_race_results": _semi(_keys(touched_results, touched_laps, touched_pits, quali_delta.select(*PAIR), by_reference),
                                                    results.select(*PAIR))})
    touched_fact = touched["fct_race_results"]
    merge_all({"fct_race_results": (star.fct_race_results(
        _semi(results, touched_fact), now("dim_races"), now("dim_circuits"), now("dim_seasons"), now("dim_status"),
        *(_semi(now(name), touched_fact) for name in ("lap_reconciliation", "pit_stop_rollup", "qualifying_best"))), PAIR)})

    # 5. marts, whole
    fact = now("fct_race_results")
    builds = {
        "mart_circuit_performance": (marts.mart_circuit_performance, "dim_circuits"),
        "mart_driver_racecraft": (marts.mart_driver_racecraft, "dim_drivers"),
    }
    save_all({name: build(fact, now(dimension), now("dim_seasons")) for name, (build, dimension) in builds.items()
              if written.keys() & {"fct_race_results", dimension, "dim_seasons"}})
    return warehouse.commit(written, run_id, loaded_at, logged=(*LOGGED_MODELS, LOGGED_CONSTRUCTORS))


def reprocess_all(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse,
                  loaded_at: datetime) -> DataFrame:
    """Reprocess every raw row with the incremental filter off; upsert, delete nothing."""
    return refresh(spark, raw, warehouse, loaded_at, use_incremental=False)
