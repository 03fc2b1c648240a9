"""A filter of fixed size that spares a join most of the rows it would drop anyway."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import pieces

BITS = 1 << 25  # 4 MB, sent to every task whatever the number of keys


def key_filter(keys: DataFrame, column: str, bits: int = BITS) -> Callable[[DataFrame], DataFrame]:
    """A function that drops rows whose long ``column`` is surely not among ``keys``.

    Each key sets one bit, so some rows without a key pass: a join must follow.
    The more keys, the more pass; with far more keys than bits, all do.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(bits))
    parts = (
        keys.select((slot + 1).alias("slot"))  # bitmap functions number values from 1
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")).toArrow()
    )
    table = np.zeros((bits // 32768 + 1, 4096), np.uint8)
    for part, bitmap in zip(parts["part"].to_pylist(), parts["bitmap"].to_pylist()):
        table[part - 1] |= np.frombuffer(bitmap, np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        flags = sent.value
        for batch in pieces(batches):
            slots = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            part, position = np.divmod(slots, 32768)
            hit = flags[part, position // 8] >> (position % 8).astype(np.uint8) & 1
            yield batch.filter(pa.array(hit.astype(bool))).select(batch.schema.names[:-1])

    def keep(rows: DataFrame) -> DataFrame:
        return rows.withColumn("key_slot", slot).mapInArrow(run, rows.schema)

    return keep
