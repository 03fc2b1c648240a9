"""Generic DataFrame operators: best row per key, incremental merge, size-checked broadcast, checks."""

from pitwall.operators.dedup import highest, keep_best_row, lowest, newest
from pitwall.operators.upsert import high_water_mark, new_rows, refresh_groups, upsert, upsert_new_columns
from pitwall.operators.sizing import broadcast_if_small

__all__ = ["keep_best_row", "newest", "highest", "lowest", "high_water_mark", "new_rows", "upsert", "upsert_new_columns", "refresh_groups", "broadcast_if_small"]
