"""Incremental loading: high-water marks, new-row filters and merge by key.

Plain Parquet has no MERGE, so a merge returns the new version of the table as
a DataFrame and the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from pitwall.functions.parsing import wall_clock

# Mark used when the target is empty or missing: everything later is new.
EPOCH_MARK = datetime(1900, 1, 1)


def high_water_mark(target: DataFrame | None, ts_col: str = "ingestion_timestamp") -> datetime:
    """Newest ``ts_col`` stored in the target, or 1900-01-01 when it is empty or absent.

    A single global ``max``: each task sends one value to the driver.
    """
    if target is None:
        return EPOCH_MARK
    mark = target.agg(F.max(ts_col)).first()[0]
    return mark if mark is not None else EPOCH_MARK


def new_rows(source: DataFrame, mark: datetime, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Rows strictly newer than ``mark``; NULL timestamps are never new.

    The mark is a literal, so the comparison is pushed into the Parquet scan
    and row groups older than the mark are skipped.
    """
    return source.where(F.col(ts_col) > wall_clock(mark))


def matching(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], matched: bool = True) -> DataFrame:
    """The rows whose key is among those of ``wanted`` (or is not); a NULL key part equals a NULL one."""
    others = wanted.select(*[F.col(k).alias(f"wanted_{i}") for i, k in enumerate(keys)])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"wanted_{i}")) for i, k in enumerate(keys)])
    return rows.join(others, same, "left_semi" if matched else "left_anti")


def upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``delta``, add the other delta rows, delete nothing.

    The delta must hold one row per key. Columns are matched by name; the anti
    join shuffles both sides on the key once. A NULL key part is a value of its
    own, so a stored row with one is replaced like any other.
    """
    if target is None:
        return delta
    kept = matching(target, delta, keys, matched=False)
    return kept.unionByName(delta)


def upsert_new_columns(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``upsert`` that also adds columns the delta brings; they are NULL on rows kept from the target.

    Columns only the target has are kept too (NULL on delta rows). The target's
    columns come first, in their order, then the new ones.
    """
    if target is None:
        return delta
    kept = matching(target, delta, keys, matched=False)
    merged = kept.unionByName(delta, allowMissingColumns=True)
    order = list(target.columns) + [c for c in delta.columns if c not in target.columns]
    return merged.select(*order)


def refresh_groups(target: DataFrame | None, changed_keys: DataFrame, inputs: Sequence[DataFrame],
                   keys: Sequence[str], build: Callable[..., DataFrame]) -> DataFrame:
    """Keep a grouped model current: rebuild every changed group from its full input history, then upsert.

    ``inputs`` are the complete (stored) inputs, not only the new rows; each is
    narrowed to the changed groups with a semi join before ``build`` runs, so
    a group whose rows arrive over several loads is never rebuilt from part of
    them.
    """
    wanted = changed_keys.select(*keys).distinct()
    narrowed = [matching(df, wanted, keys) for df in inputs]
    return upsert(target, build(*narrowed), keys)
