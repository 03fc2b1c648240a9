"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Default bound for a broadcast side: a dimension with more rows than this is
# shuffled instead, however small it looked when the code was written.
DEFAULT_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs ``limit(max_rows + 1).count()``, which stops reading once the
    bound is passed, so it costs at most ``max_rows + 1`` rows however large the
    input is. Above the bound the join falls back to a shuffle join (and AQE may
    still switch to a broadcast at run time from measured sizes).
    """
    n = df.limit(max_rows + 1).agg(F.count(F.lit(1))).first()[0]
    return F.broadcast(df) if n <= max_rows else df
