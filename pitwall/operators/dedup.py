"""Keep the best row of each key, and count the copies, as an aggregation.

Copies of a key are resolved with ``max_by`` over a ranking struct, so Spark
combines them on every task before the shuffle (partial aggregation): a key
that holds a large share of all rows costs one row per task in the shuffle,
not all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def newest(col) -> Column:
    """Ranking part: a later value is better; NULL is worst."""
    return F.col(col) if isinstance(col, str) else col


def highest(col) -> Column:
    """Ranking part: a larger number is better; NULL is worst."""
    return F.col(col) if isinstance(col, str) else col


def lowest(col) -> Column:
    """Ranking part: a smaller number is better; NULL is worst."""
    return -(F.col(col) if isinstance(col, str) else col)


def keep_best_row(df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column],
                  count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` group: the row whose ``rank_by`` struct is greatest.

    ``rank_by`` parts compare in order; a NULL part ranks below any value
    (build parts with ``newest``, ``highest`` and ``lowest``). With
    ``count_col``, the group's row count is added as the last column. NULL key
    parts form their own group. Columns keep their order.
    """
    values = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*values), F.struct(*rank_by)).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    best = df.groupBy(*keys).agg(*aggs)
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns],
                       *([count_col] if count_col else []))
