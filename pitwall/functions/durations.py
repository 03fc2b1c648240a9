"""Lap and session times written as text, turned into milliseconds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# H:MM:SS.f, M:SS.f or S.f: digits only, a fraction of one to three digits.
DURATION_PATTERN = r"^(?:(?:(\d+):)?(\d+):)?(\d+)\.(\d{1,3})\z"


def _field(text: Column, index: int) -> Column:
    raw = F.regexp_extract(text, DURATION_PATTERN, index)
    return F.when(raw == "", F.lit(0)).otherwise(raw.try_cast("bigint"))


def duration_ms(col, pad_fraction: bool = True) -> Column:
    """Milliseconds of a duration text; NULL for NULL, empty or malformed text.

    Spaces around the text are ignored. With ``pad_fraction`` (the default) the
    fraction is right-padded to three digits, so ``1:23.4`` is 83400; without it
    the fraction is read as a whole number of milliseconds (83004).
    Values are not range-checked; overflow gives NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = F.trim(col)
    fraction = F.regexp_extract(text, DURATION_PATTERN, 4)
    if pad_fraction:
        fraction = F.rpad(fraction, 3, "0")
    total = F.try_add(
        F.try_add(F.try_multiply(_field(text, 1), F.lit(3_600_000)), F.try_multiply(_field(text, 2), F.lit(60_000))),
        F.try_add(F.try_multiply(_field(text, 3), F.lit(1_000)), fraction.try_cast("bigint")),
    )
    return F.when(text.rlike(DURATION_PATTERN), total).cast("bigint")
