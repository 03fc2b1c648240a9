"""Surrogate keys: an MD5 of the natural key, recomputed wherever it is needed.

Keys are deterministic, so every table derives the same key for the same id
without a lookup (and without a shuffle to fetch it).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that stands for a NULL key part before hashing; keys must equal those
# already stored by earlier loads, so this spelling is fixed.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; a NULL part is ``NULL_PART``.

    ``surrogate_key("raceId")`` of 1 is ``c4ca4238a0b923820dcc509a6f75849b``.
    The key is never NULL, even when every part is.
    """
    texts = [F.coalesce(_as_col(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
