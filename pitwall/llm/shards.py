"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import store


def text_bytes(text: Column | str = "text") -> Column:
    """UTF-8 bytes of a text plus one for its separator (a NULL text has none of its own)."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def running_offsets(rows: DataFrame, key: str, size: str) -> DataFrame:
    """Add ``offset`` (sum of ``size`` over all rows before this one by ``key``) and ``position`` (their number).

    Rows are range partitioned by key and stored with their partition's number.
    Each partition's total is one small row; running sums of those totals give
    every partition its start, and a window inside the partition does the rest.
    Rows with equal keys get an arbitrary order among themselves.
    """
    parts = store(rows.repartitionByRange(F.col(key)).withColumn("part", F.spark_partition_id()), "sizes-by-range")
    # One row per partition, so at most as many as there are shuffle partitions.
    totals = parts.groupBy("part").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_offset"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_position"))
    within = Window.partitionBy("part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("offset", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .withColumn("position", F.count("*").over(within))
        .join(F.broadcast(starts), "part")
        .withColumn("offset", F.col("offset") + F.col("first_offset"))
        .withColumn("position", F.col("position") + F.col("first_position"))
        .drop("part", "first_offset", "first_position")
    )


def assign_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to rows with a ``size``.

    A row belongs to the shard in whose equal share of all bytes its middle
    lies, so shards are contiguous by key and differ by about one row's size.
    ``rows`` should carry only small columns. NULL keys come first; ties by key
    are ordered arbitrarily; with fewer rows than shards some stay empty, and an
    empty table gives an empty result. Columns called ``offset``, ``position``,
    ``shard`` or ``slot`` are replaced.
    """
    rows = store(running_offsets(rows.drop("offset", "position", "shard", "slot"), key, size), "offsets")
    total = rows.agg(F.sum(size)).first()[0] or 1
    middle = F.col("offset") * 2 + F.col(size)
    placed = rows.withColumn("shard", F.least(F.floor(middle / (2 * total / shards)), F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("position") - F.col("first")) \
        .drop("offset", "position", "first")


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's size, text checksum, shard and slot; documents are balanced by bytes."""
    sizes = docs.select("doc_id", text_bytes().alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(sizes, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def add_shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """All documents with their ``shard``; texts stay where they are.

    Shards are contiguous by ``doc_id``, so the first id of each shard says
    where a document belongs, and no text has to move.
    """
    sizes = docs.select("doc_id", text_bytes().alias("size"))
    firsts = assign_shards(sizes, shards).groupBy("shard").agg(F.min("doc_id").alias("first_id")).orderBy("shard").collect()
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        shard = F.when(F.col("doc_id") >= row["first_id"], row["shard"]).otherwise(shard)
    return docs.drop("shard").withColumn("shard", shard)
