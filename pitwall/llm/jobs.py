"""Ready-made jobs on a folder of corpus tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.alignment import alignment_report
from pitwall.llm.decontaminate import contamination_report
from pitwall.llm.fuzzy_lines import drop_repeated_lines
from pitwall.llm.mixture import mixture_report
from pitwall.llm.ngram_join import similar_groups
from pitwall.llm.ppm import score_report
from pitwall.llm.pseudonyms import pseudonymize
from pitwall.llm.rows import read_table
from pitwall.llm.secrets import secrets_report
from pitwall.llm.shards import shard_report
from pitwall.llm.toxicity import toxicity_report


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels outside a held-out fifth."""
    return toxicity_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def mixture_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability and draw of every document for the target mixture."""
    return mixture_report(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by word 5-gram similarity of 0.8 or more."""
    return similar_groups(read_table(spark, base_dir, "documents"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into eight contiguous shards of nearly equal bytes."""
    return shard_report(read_table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens found in every document."""
    return secrets_report(read_table(spark, base_dir, "documents"))


def private_values_replaced(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format.

    The secret ``key`` may come from the session's setting ``pitwall.pseudonym.key``; there is no default.
    """
    key = key or spark.conf.get("pitwall.pseudonym.key", "")
    return pseudonymize(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that repeat or nearly repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary, both from the folder TOKENIZER_DIR, cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(read_table(spark, base_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is by a model of nine tenths of them."""
    return score_report(read_table(spark, base_dir, "documents"))
