"""The history of raw racing records as upstream corrects them.

A record (a driver's result in a race, a lap, a pit stop) may be delivered many
times. Each delivery that changes a value starts a new version, which is valid
until the next one. Every raw table has its own history table with all raw
values; a later load compares new deliveries with the open versions only, so it
never rereads the raw rows behind the stored history.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.functions import wall_clock
from pitwall.sources.schemas import RAW_KEYS
from pitwall.sources.warehouse import Warehouse, Written

col = F.col
LOAD_TIME = "ingestion_timestamp"
RECORD = ["race_id", "competitor_id", "item_number"]
VERSION = ["version_number", "row_id", "valid_from", "valid_to", "changed_columns"]

# Raw tables with a history, and the column that numbers the items of a race entry, if it has several.
RECORDED = {"results": None, "sprint_results": None, "qualifying": None, "drivers_standings": None, "constructor_results": None,
            "constructor_standings": None, "lap_times": "lap", "pit_stops": "stop"}


def _competitor(table: str) -> str:
    return "constructorId" if table.startswith("constructor_") else "driverId"


def _named(table: str) -> dict[str | None, str]:
    """The raw columns that name a record, and what they are called here."""
    return {"raceId": "race_id", _competitor(table): "competitor_id", RECORDED[table]: "item_number"}


def deliveries(table: str, rows: DataFrame) -> DataFrame:
    """One row per record and load time, with the record's columns, ``row_id``, ``valid_from`` and its other raw ``values``.

    Of rows with the same load time (or none) the one with the highest id
    counts; of laps and stops, which have no id, the fastest, then the one with the lowest
    other values. Repeated rows are combined on every task before the shuffle.
    """
    item, own_id = RECORDED[table], RAW_KEYS.get(table)
    # Values that name the record are equal in all its rows: only the others are compared and shuffled.
    others = [c for c in rows.columns if c not in (own_id, LOAD_TIME, *_named(table))]
    keys = [col("raceId").alias("race_id"), col(_competitor(table)).alias("competitor_id"),
            (col(item) if item else F.lit(None)).cast("int").alias("item_number"), col(LOAD_TIME).alias("valid_from")]
    if own_id:
        # the rest of the row decides between rows that share an id, so repeated runs agree
        chosen = F.max(F.struct(col(own_id).cast("bigint").alias("row_id"), *others))
    else:
        order = sorted(others, key=lambda c: c != "milliseconds")
        chosen = F.min(F.struct(*[part for c in order for part in (col(c).isNull().alias(f"no_{c}"), col(c))]))
    packed = F.struct(*[col(f"row.{c}") for c in others])
    row_id = col("row.row_id") if own_id else F.lit(None).cast("bigint")
    return rows.groupBy(*keys).agg(chosen.alias("row")).select(*RECORD, "valid_from", row_id.alias("row_id"), packed.alias("values"))


def _changed(values: list[str], before: Column, now: Column) -> Column:
    """Sorted names of the values that differ; a NULL equals a NULL."""
    return F.array_compact(F.array(*[F.when(~before[c].eqNullSafe(now[c]), F.lit(c)) for c in sorted(values)]))


def versions(delivered: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """The versions that deliveries give, in order of load time (none first), numbered from 1.

    ``opened`` has the stored open version of records that are delivered
    again. It comes before their deliveries and keeps its number; returned with an end
    if a newer version replaces it. Each record is compared in order of time on one
    task, which holds one row at a time.
    """
    names = delivered.schema["values"].dataType.names
    first = delivered.select("*", F.lit(None).cast("int").alias("number"), F.lit(None).cast("array<string>").alias("stored_changes"))
    if opened is not None:
        first = first.unionByName(opened.select(*RECORD, "valid_from", "row_id", F.struct(*names).alias("values"),
                                                col("version_number").alias("number"), col("changed_columns").alias("stored_changes")))
    in_time = Window.partitionBy(*RECORD).orderBy(col("number").asc_nulls_last(), col("valid_from").asc_nulls_first())
    before = F.lag("values").over(in_time)
    compared = first.withColumn("before", before).withColumn(
        "changed_columns", F.when(col("before").isNull(), F.coalesce("stored_changes", F.array().cast("array<string>")))
        .otherwise(_changed(names, col("before"), col("values"))))
    started = compared.where(col("before").isNull() | (F.size("changed_columns") > 0))
    numbered = started.withColumns({
        "version_number": (F.coalesce(F.first("number").over(in_time), F.lit(1)) + F.row_number().over(in_time) - 1).cast("int"),
        "valid_to": F.lead("valid_from").over(in_time)})
    # an open version that nothing replaced is stored as it is
    return numbered.where("number IS NULL OR valid_to IS NOT NULL").select(*RECORD, *VERSION, "values.*")


def with_raw_names(table: str, rows: DataFrame, found: DataFrame) -> DataFrame:
    """Versions with all raw values of ``rows``, in their order: those that name the record are read off its columns."""
    values = [c for c in rows.columns if c not in (RAW_KEYS.get(table), LOAD_TIME)]
    return found.select(*RECORD, *VERSION, *[col(_named(table).get(c, c)).cast(rows.schema[c].dataType).alias(c) for c in values])


def record_changes(raw: dict[str, DataFrame], warehouse: Warehouse, loaded_at: datetime) -> None:
    """Bring the stored history of every recorded table in ``raw`` up to date, in one run.

    The first load takes all rows. Later ones take rows newer than the newest
    stored version; rows that arrive late with an older load time, or without one, are left out.
    Only versions that end or begin are written, to the buckets that hold them.
    """
    run_id, tables = warehouse.next_run(), [t for t in RECORDED if t in raw]
    warehouse.current()  # read once, before the tables are written side by side
    with ThreadPoolExecutor(max_workers=8) as pool:
        changes = list(pool.map(lambda t: _changes(t, raw[t], warehouse, run_id), tables))
    warehouse.commit({history_table(t): w for t, w in zip(tables, changes) if w is not None}, run_id, loaded_at)


def _changes(table: str, rows: DataFrame, warehouse: Warehouse, run_id: int) -> Written | None:
    name = history_table(table)
    stored = warehouse.read(name)
    mark = None if stored is None else stored.agg(F.max("valid_from")).first()[0]
    if mark is None:  # nothing stored, or only rows without a load time: all is built anew
        return warehouse.write(name, with_raw_names(table, rows, versions(deliveries(table, rows))), run_id)
    new = deliveries(table, rows.where(col(LOAD_TIME) > wall_clock(mark)))
    touched = new.select(*[col(c).alias(f"new_{c}") for c in RECORD]).distinct()
    same = reduce(Column.__and__, [col(c).eqNullSafe(col(f"new_{c}")) for c in RECORD])
    opened = stored.where("valid_to IS NULL").join(touched, same, "left_semi")
    return warehouse.merge(name, with_raw_names(table, rows, versions(new, opened)), [*RECORD, "version_number"], run_id)


def history_table(table: str) -> str:
    """Name of the stored history of a raw table."""
    return f"history_{table}"


def record_history(warehouse: Warehouse) -> DataFrame:
    """All versions of all recorded tables, without their raw values."""
    return reduce(DataFrame.unionByName, [
        warehouse.read(history_table(table)).select(F.lit(table).alias("table_name"), *RECORD, *VERSION)
        for table in RECORDED if history_table(table) in warehouse.current()])
