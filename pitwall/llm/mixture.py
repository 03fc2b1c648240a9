"""Sampling a corpus so that sources, languages and topics get their target shares of the tokens.

Iterative proportional fitting: the tokens of every (source, language, topic)
cell are scaled to the target shares of each column in turn until all hold at
once. The fitted weight of a cell, against the tokens it has, gives every
document its sampling probability. Documents of cells that have too few tokens
are drawn several times.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import keep_rows, store

MARGINS = ("source", "lang", "topic")
CELL = [f"cell_{m}" for m in MARGINS]

# A text has the first topic whose pattern it contains, or the last one.
TOPICS = (
    ("legal", r"(?i)\b(licen[cs]e|copyright|warranty|liabilit)"),
    ("contact", r"[\w.+-]@[\w-]+\.\w|\(\d{3}\) \d{3}-\d{4}"),
    ("technical", r"\w ?= ?[\"']?\w|[{};]\s*\n|\b\d{1,3}(\.\d{1,3}){3}\b"),
    ("general", ""),
)


def topic_of(text: Column | str = "text", topics=TOPICS) -> Column:
    """Name of the first topic whose pattern occurs in the text; the last topic if none does."""
    topic = F.lit(topics[-1][0])
    for name, pattern in reversed(topics[:-1]):
        topic = F.when(F.coalesce(F.col(text).rlike(pattern), F.lit(False)), name).otherwise(topic)
    return topic


def word_tokens(text: Column | str = "text") -> Column:
    """Words of a text, at least one, so that every document has some weight."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def with_cell(docs: DataFrame) -> DataFrame:
    """Add the cell of each document; a NULL source or language counts as an empty one."""
    return docs.withColumns({"cell_source": F.coalesce("source", F.lit("")), "cell_lang": F.coalesce("lang", F.lit("")),
                             "cell_topic": topic_of()})


def tempered_targets(cells: DataFrame, exponent: float) -> DataFrame:
    """Target shares for each margin: observed shares to the power ``exponent`` (0: all equal, 1: as they are)."""
    for column in CELL:
        powers = cells.groupBy(column).agg((F.sum("tokens").cast("double") ** exponent).alias("power"))
        whole = powers.agg(F.sum("power").alias("whole"))
        shares = powers.join(F.broadcast(whole)).select(column, (F.col("power") / F.col("whole")).alias(f"{column}_target"))
        cells = cells.join(shares, column)
    return cells


def largest_gap(cells: DataFrame) -> float:
    """How far the weights of any source, language or topic are from its target, as a part of the target."""
    shares = F.array(*[F.struct(F.lit(c).alias("margin"), F.col(c).alias("value"), F.col(f"{c}_target").alias("target"), "weight") for c in CELL])
    sums = cells.select(F.inline(shares)).groupBy("margin", "value").agg((F.sum("weight") / F.first("target") - 1).alias("gap"))
    return sums.agg(F.max(F.abs("gap"))).first()[0] or 0.0


def fit_weights(cells: DataFrame, tolerance: float = 1e-3, rounds_at_once: int = 3, most_rounds: int = 60) -> DataFrame:
    """Scale ``weight`` of the cells until the sums of all margins match their targets.

    ``cells`` has the cell columns, ``tokens`` and a ``..._target`` share for
    each margin. Cells are few, since documents are summed first. Targets that
    contradict each other (a language that only one source has, say) have no exact fit;
    the last round then stands, and a warning tells how far the shares are off.
    """
    cells = store(cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0)))), "cells")
    gap = float("inf")
    for _ in range(0, most_rounds, rounds_at_once):
        for _ in range(rounds_at_once):
            for column in CELL:
                whole = F.sum("weight").over(Window.partitionBy(column))
                cells = cells.withColumn("weight", F.col("weight") * F.col(f"{column}_target") / whole)
        cells = store(cells, "cells")
        before, gap = gap, largest_gap(cells)
        if gap < tolerance:
            return cells
        if gap > 0.99 * before:  # more rounds would not bring the shares closer
            break
    warnings.warn(f"the target shares contradict each other; some are missed by up to {gap:.1%} of their size", stacklevel=2)
    return cells


def sampling_rates(tokens: DataFrame, budget: float = 0.9, exponent: float = 0.7) -> DataFrame:
    """The cells with ``probability`` and ``repeat``: together they give each cell its target tokens.

    ``tokens`` has the cell and the ``tokens`` of each document.
    ``budget`` is the size of the sample as a share of all tokens. A cell that
    wants more tokens than it has gives all its documents, and ``repeat`` says
    how often each on average (1 for all other cells).
    """
    cells = store(tokens.groupBy(*CELL).agg(F.sum("tokens").alias("tokens")), "cell-tokens")
    cells = fit_weights(tempered_targets(cells, exponent))
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    rate = F.col("weight") * (budget * whole) / F.col("tokens")
    return cells.select(*CELL, F.least(rate, F.lit(1.0)).alias("probability"), F.greatest(rate, F.lit(1.0)).alias("repeat"))


def chance(seed: int) -> Column:
    """A number from 0 to 1 that depends on ``doc_id`` and the seed only, so a repeated task draws it again."""
    return (F.xxhash64(F.lit(seed), "doc_id").cast("double") / 2.0**64) + 0.5


def copies(seed: int) -> Column:
    """How often a document is drawn: its rate, rounded up or down by chance so that the average is right."""
    return F.floor(F.col("probability") * F.col("repeat") + chance(seed)).cast("int")


def mixture_report(docs: DataFrame, budget: float = 0.9, exponent: float = 0.7, seed: int = 1) -> DataFrame:
    """One row per document: its cell, sampling probability, repeat factor, whether it was drawn, and how often."""
    tokens = with_cell(docs.select("doc_id", "source", "lang", "text")).select("doc_id", *CELL, word_tokens().alias("tokens"))
    tokens = store(tokens, "document-tokens")  # texts are read once
    return tokens.join(sampling_rates(tokens, budget, exponent), CELL).select(
        "doc_id", F.col("cell_source").alias("source"), F.col("cell_lang").alias("lang"), F.col("cell_topic").alias("topic"),
        "tokens", "probability", "repeat", (copies(seed) > 0).alias("sampled"), copies(seed).alias("copies"))


def sample_mixture(docs: DataFrame, budget: float = 0.9, exponent: float = 0.7, seed: int = 1) -> DataFrame:
    """The drawn documents, with their own columns; one that is drawn several times gives as many equal rows.

    A NULL text counts as one token and a NULL ``doc_id`` as one id. Repeated
    rows are drawn or left together. An empty table gives an empty sample.
    """
    tokens = with_cell(docs.select("source", "lang", "text")).withColumn("tokens", word_tokens())
    rates = sampling_rates(tokens, budget, exponent)

    def drawn(rows: DataFrame) -> DataFrame:
        return with_cell(rows).join(rates, CELL).withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies(seed))))
    return keep_rows(docs, [*CELL, "probability", "repeat", "copy"], drawn, F.col("copy"))
