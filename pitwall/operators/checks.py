"""Generic data-quality checks. Each returns its violations as a DataFrame.

A NULL value passes every check except ``check_not_null``. Row-level checks
are plain filters (they fuse into the scan); grain and uniqueness checks are
one partially aggregated group-by; reference checks are anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

col = F.col
RUN = 8


def _c(c) -> Column:
    return col(c) if isinstance(c, str) else c


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values, with how often each occurs (``n``).

    Hashes kept as hexadecimal text are grouped as bytes, which take half the space in the shuffle.
    """
    known = df.where(col(column).isNotNull())
    if df.schema[column].dataType != StringType():
        return known.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(col("n") > 1)
    is_hex = F.lower(F.hex(F.unhex(column))).eqNullSafe(col(column))
    counts = known.groupBy(F.when(is_hex, F.unhex(column)).alias("bytes"), F.when(~is_hex, col(column)).alias("text"))
    return (counts.agg(F.count(F.lit(1)).alias("n")).where(col("n") > 1)
            .select(F.coalesce("text", F.lower(F.hex("bytes"))).alias(column), "n"))


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_col: str = "n") -> DataFrame:
    """Repeated tuples of ``columns`` with their counts; NULL parts group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col)).where(col(count_col) > 1)


def check_unique_numbers(df: DataFrame, columns: Sequence[str], number: str, count_col: str = "n") -> DataFrame:
    """``check_unique_combination`` of ``columns`` and an integer column that mostly runs on within them, such as laps.

    ``RUN`` neighbouring numbers share one row of counters, so a task holds
    far fewer groups than there are different combinations.
    """
    slot = F.coalesce(F.pmod(number, F.lit(RUN)), F.lit(0))  # NULL numbers have a run of their own, with one counter
    runs = df.groupBy(*columns, (col(number) - slot).alias("_start")).agg(
        *(F.count(F.when(slot == i, 1)).alias(f"_n{i}") for i in range(RUN)))
    counts = F.array(*(F.struct((col("_start") + i).cast(df.schema[number].dataType).alias(number), col(f"_n{i}").alias(count_col))
                       for i in range(RUN)))
    return runs.select(*columns, F.inline(F.filter(counts, lambda c: c[count_col] > 1)))


def check_relationship(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no ``parent.field`` (an anti join on the value)."""
    keys = parent.select(col(field).alias("_parent_key")).where(col("_parent_key").isNotNull()).distinct()
    return (df.where(col(column).isNotNull())
            .join(keys, col(column) == col("_parent_key"), "left_anti"))


def check_exists_in(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows for which SQL ``column NOT IN (SELECT field FROM parent)`` is true.

    That is: every row when the parent is empty; no row at all when the parent
    holds a NULL; otherwise rows whose non-NULL value is missing from the
    parent. The two emptiness probes read at most one row each.
    """
    values = parent.select(col(field).alias("_parent_key"))
    if values.limit(1).count() == 0:
        return df
    if values.where(col("_parent_key").isNull()).limit(1).count() > 0:
        return df.limit(0)
    return (df.where(col(column).isNotNull())
            .join(values.distinct(), col(column) == col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with counts (``n``)."""
    return (df.where(col(column).isNotNull() & ~col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


# Row-level checks: each is a violation predicate, so that many checks on one
# table can share one scan (see ``pitwall.plans.quality``).

def non_negative(c) -> Column:
    """Violation: below 0."""
    return _c(c) < 0


def positive(c) -> Column:
    """Violation: 0 or below."""
    return _c(c) <= 0


def max_value(c, limit: int) -> Column:
    """Violation: above ``limit`` (600,000 ms for laps, 120,000 for stops, 28,800,000 for races)."""
    return _c(c) > limit


def in_range(c, low, high) -> Column:
    """Violation: outside the inclusive range."""
    return ~_c(c).between(low, high)


def lap_range(c) -> Column:
    """Violation: a lap number outside 1 to 120."""
    return in_range(c, 1, 120)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    return df.where(non_negative(column))


def check_positive(df: DataFrame, column: str) -> DataFrame:
    return df.where(positive(column))


def check_max_ms(df: DataFrame, column: str, max_ms: int) -> DataFrame:
    """Whole rows above the limit."""
    return df.where(max_value(column, max_ms))


def check_max_race_ms(df: DataFrame, column: str, max_value_ms: int = 28_800_000) -> DataFrame:
    """Only the offending values, as ``value``."""
    return df.where(max_value(column, max_value_ms)).select(col(column).alias("value"))


def check_lap_range(df: DataFrame, column: str) -> DataFrame:
    return df.where(lap_range(column))


def check_position_range(df: DataFrame, column: str, min_value: int = 1, max_value_: int = 39) -> DataFrame:
    return df.where(in_range(column, min_value, max_value_))


def check_year_range(df: DataFrame, column: str, min_year: int = 1950, max_year: int = 2050) -> DataFrame:
    return df.where(in_range(column, min_year, max_year))


def check_where(check, df: DataFrame, predicate, *args, **kwargs) -> DataFrame:
    """Run ``check`` only on the rows ``predicate`` selects."""
    return check(df.where(predicate), *args, **kwargs)
