"""From raw documents to training shards: toxicity, near copies, benchmark leaks, mixture, shards.

Each stage takes ``(spark, docs, base_dir)``; its result is stored as Parquet and is the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.decontaminate import remove_contaminated
from pitwall.llm.mixture import sample_mixture
from pitwall.llm.ngram_join import keep_one_per_group
from pitwall.llm.rows import read_table, store
from pitwall.llm.shards import add_shard
from pitwall.llm.toxicity import remove_toxic, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return remove_toxic(docs, train_toxicity(docs, read_table(spark, base_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights."""
    return sample_mixture(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with the number of their shard."""
    return add_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", draw_mixture),
    ("shards", deal_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), f"stage-{name}")
    return docs
