"""Threshold flags and NULL-safe averages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Laps and session times above ten minutes are anomalous (suspended sessions).
ANOMALOUS_LAP_MS = 600_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def over_threshold(col, limit: int = ANOMALOUS_LAP_MS) -> Column:
    """True when strictly above ``limit``; NULL gives false."""
    return F.coalesce(_as_col(col) > F.lit(limit), F.lit(False))


def exceeds(col, bound) -> Column:
    """True when ``col > bound``; false when either side is NULL."""
    return F.coalesce(_as_col(col) > _as_col(bound), F.lit(False))


def null_if_exceeds(col, bound) -> Column:
    """The value, or NULL when it is above ``bound``; a NULL bound keeps it."""
    c = _as_col(col)
    return F.when(c > _as_col(bound), F.lit(None)).otherwise(c)


def exact_mean(col) -> Column:
    """Mean of the non-NULL values: the exact sum as a double over their count; NULL if none."""
    c = _as_col(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def ratio(condition: Column, over: Column | None = None) -> Column:
    """Rows meeting ``condition`` over rows meeting ``over`` (all rows if omitted), as a double."""
    hits = F.count_if(condition if over is None else (condition & over))
    base = F.count(F.lit(1)) if over is None else F.count_if(over)
    return F.try_divide(hits.cast("double"), base)
