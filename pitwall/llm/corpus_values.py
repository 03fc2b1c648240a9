"""Statistics of a whole corpus, looked up for every text.

Counting is done in runs on every task, so only distinct keys are shuffled. For
the lookup, the most frequent keys (a fixed number at most) are sent to every
task; they answer nearly all of it. What they lack is joined with the whole
table, so results are exact however large the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import store

SENT_KEYS = 1 << 21  # bounds what is sent to every task (about 50 MB)
COUNTED_AT_ONCE = 1 << 22
HELD_KEYS = 1 << 21
STEPS = 8  # classes of counts per power of two


def count_keys(found: Iterator[tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    """(key, n) for distinct keys, from arrays of keys that each count ``weight`` times; a key may come again in a later run.

    Keys of weight 0 are passed on with ``n`` 0, so that the table has them.
    """
    held = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting: dict[int, list[np.ndarray]] = {}
    size = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        parts = [held]
        for weight, arrays in waiting.items():
            keys, n = np.unique(np.concatenate(arrays), return_counts=True)
            parts.append((keys, n * weight))
        keys, n = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        return keys[first], np.add.reduceat(n, first) if len(keys) else n

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["key", "n"])

    for keys, weight in found:
        waiting.setdefault(weight, []).append(keys)
        size += len(keys)
        if size >= COUNTED_AT_ONCE:
            held, waiting, size = merged(), {}, 0
            if len(held[0]) >= HELD_KEYS:
                yield batch()
                held = np.empty(0, np.int64), np.empty(0, np.int64)
    held = merged()
    if len(held[0]):
        yield batch()


def most_frequent(table: DataFrame, most: int) -> pa.Table:
    """The rows of ``table`` with the highest ``n``, whole classes of counts at a time and at most ``most`` rows."""
    step = F.floor(F.log2(F.col("n") + 1) * STEPS)
    sizes = table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # at most 64 * STEPS rows
    lowest, rows = None, 0
    for size in sizes:
        rows += size["count"]
        if rows > most:
            break
        lowest = size["step"]
    return table.where(F.lit(False) if lowest is None else step >= lowest).drop("n").toArrow()


def add_key_sums(rows: DataFrame, inputs: list[str], keys_of: Callable[..., tuple[np.ndarray, np.ndarray]],
                 table: DataFrame, most: int = SENT_KEYS) -> DataFrame:
    """Replace the ``inputs`` columns by the sums of ``table``'s values over all keys of each row.

    ``keys_of`` gets a slice of each input column, as lists, and returns all keys and, for
    each, the place of its row. ``table`` has ``key`` (long), ``n`` (how often it
    occurs) and value columns, whose sums come back as doubles. Keys that the table lacks
    count nothing.
    """
    values = [c for c in table.columns if c not in ("key", "n")]
    kept = [c for c in rows.columns if c not in inputs]
    known = most_frequent(table, most).sort_by("key")
    sent = rows.sparkSession.sparkContext.broadcast(
        (known["key"].to_numpy(), [known[c].to_numpy() for c in values]))
    names = ["row_number", *kept]

    def run(batches):
        keys, numbers = sent.value
        for batch in batches:
            for part in slices(batch, inputs):
                found, owner = keys_of(*(part[c].to_pylist() for c in inputs))
                at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                sums = [np.bincount(owner[hit], v[at[hit]], len(part)) if len(keys) else np.zeros(len(part)) for v in numbers]
                rest, rest_owner = found[~hit], owner[~hit]
                order = np.argsort(rest_owner, kind="stable")
                ends = np.append(0, np.cumsum(np.bincount(rest_owner, minlength=len(part)))).astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(rest[order]))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *map(pa.array, sums), others],
                                                 names=[*names, *values, "other_keys"])

    numbered = rows.withColumn("row_number", F.monotonically_increasing_id())
    fields = ", ".join(["row_number long", *(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema),
                        *(f"{c} double" for c in values), "other_keys array<long>"])
    partial = store(numbered.mapInArrow(run, fields), "partial-sums")
    others = partial.select("row_number", F.explode("other_keys").alias("key")).groupBy("row_number", "key").agg(F.count("*").alias("times"))
    others = others.join(table.drop("n"), "key").groupBy("row_number").agg(*(F.sum(F.col(c) * F.col("times")).alias(f"more_{c}") for c in values))
    return partial.join(others, "row_number", "left").select(
        *kept, *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0))).alias(c) for c in values))


def slices(batch: pa.RecordBatch, inputs: list[str], most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``inputs`` hold about ``most_bytes``, at least one row each."""
    sizes = np.zeros(len(batch), np.int64)
    for c in inputs:
        if pa.types.is_string(batch[c].type) or pa.types.is_binary(batch[c].type):
            sizes += pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes) // most_bytes
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1])) if len(batch) else np.empty(0, np.int64)
    for first, last in zip(starts, np.append(starts[1:], len(batch))):
        yield batch.slice(first, last - first)
