"""Column expressions: surrogate keys, duration parsing, typed text and flags."""

from pitwall.functions.keys import NULL_PART, surrogate_key
from pitwall.functions.durations import DURATION_PATTERN, duration_ms
from pitwall.functions.parsing import (
    bounded_int, date_from_text, decimal_from_text, int_from_text, time_of_day_text, wall_clock,
)
from pitwall.functions.flags import exceeds, null_if_exceeds, over_threshold, exact_mean, ratio

__all__ = [
    "NULL_PART", "surrogate_key", "DURATION_PATTERN", "duration_ms", "date_from_text", "int_from_text",
    "decimal_from_text", "time_of_day_text", "bounded_int", "exceeds", "null_if_exceeds", "over_threshold",
    "exact_mean", "ratio", "wall_clock",
]
