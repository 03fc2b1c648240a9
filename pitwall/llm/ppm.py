"""Scoring texts by prediction by partial matching over the bytes of a corpus.

The model is a trie of byte contexts, kept as a table with one row per context
and following byte. A byte that has followed the longest context gets its share
of the counts there. Otherwise the model escapes to the context that is one byte
shorter, where bytes that the longer one has seen are excluded. An escape counts
as often as there are different bytes after the context. Every row's
parent is the row without the first byte, so one join per length gives all
probabilities, and no context has more than 256 rows.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus_values import SENT_KEYS, add_key_sums, count_keys, slices
from pitwall.llm.rows import store

ORDER = 4  # bytes of context
BEFORE, END = 0xFE, 0xFF  # bytes that UTF-8 never uses: what stands before a text, and its end
SYMBOLS = 255  # every byte but BEFORE may follow
WORD = 1 << 62  # marks keys of words; those of contexts are below
SMOOTHING = 0.1


def context_keys(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """For each byte of the texts, and each end: the ``order`` bytes before it and the byte itself, as one number."""
    before = bytes([BEFORE]) * order
    codes = np.frombuffer(b"".join(before + t + bytes([END]) for t in texts), np.uint8).astype(np.int64)
    keys = np.zeros(max(len(codes) - order, 0), np.int64)
    for i in range(order + 1):
        keys = keys << 8 | codes[i:len(codes) - order + i]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1 + order
    inside = np.ones(len(codes), bool)  # windows that end within the filling before a text
    starts = np.cumsum(lengths) - lengths
    for i in range(order):
        inside[starts + i] = False
    return keys[inside[order:]]


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and of an end after the last, with each text's number of them; ASCII letters are lower-cased."""
    words = [[*t.lower().split(), b" "] for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in words for w in ws), np.uint64, int(counts.sum()))
    return (hashes >> np.uint64(2)).astype(np.int64) | WORD, counts


def encoded(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def corpus_keys(docs: DataFrame, order: int) -> DataFrame:
    """(key, n) of all words and contexts, with how often the rows marked ``learned`` have them."""
    def run(batches):
        def found():
            for batch in batches:
                for part in slices(batch, ["text"]):
                    texts, learned = encoded(part["text"].to_pylist()), part["learned"].to_pylist()
                    for weight in (0, 1):
                        own = [t for t, learn in zip(texts, learned) if learn == bool(weight)]
                        if own:
                            yield context_keys(own, order), weight
                            yield word_keys(own)[0], weight
        return count_keys(found())
    return docs.select("text", "learned").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def context_scores(contexts: DataFrame, order: int = ORDER) -> DataFrame:
    """(key, n, score) with the log10 probability of each byte after its context, from their counts ``n``.

    Rows with a count of 0 get a probability too. Without any counts all bytes are equally likely.
    """
    below = None
    for k in range(order + 1):
        own = contexts.groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("key", 8))
        seen = F.col("n") > 0
        if below is None:
            own = own.withColumns({"parent_n": F.lit(0), "left_n": F.lit(0), "left_kinds": F.lit(0), "parent_p": F.lit(1 / SYMBOLS)})
            own = own.withColumns({"total": F.sum("n").over(context), "kinds": F.count_if(seen).over(context)})
            escaped = 1 / F.greatest(SYMBOLS - F.col("kinds"), F.lit(1))
        else:
            own = own.withColumn("parent", F.col("key").bitwiseAND((1 << 8 * k) - 1)).join(below, "parent")
            own = own.withColumns({"total": F.sum("n").over(context), "kinds": F.count_if(seen).over(context),
                                   "left_n": F.col("parent_total") - F.sum(F.when(seen, F.col("parent_n")).otherwise(0)).over(context)})
            own = own.withColumn("left_kinds", F.col("parent_kinds") - F.col("kinds"))
            left = F.greatest(F.col("left_n") + F.col("left_kinds"), F.lit(1))
            escaped = F.when(F.col("parent_n") > 0, F.col("parent_n") / left) \
                .when(F.col("left_kinds") == 0, F.col("parent_escaped")).otherwise(F.col("left_kinds") / left * F.col("parent_escaped"))
        whole = F.col("total") + F.col("kinds")
        own = own.withColumn("escaped", escaped).withColumn("p", F.when(F.col("total") == 0, F.col("parent_p")).when(
            seen, F.col("n") / whole).otherwise(F.col("kinds") / whole * F.col("escaped")))
        below = own.select(F.col("key").alias("parent"), F.col("n").alias("parent_n"), F.col("total").alias("parent_total"),
                           F.col("kinds").alias("parent_kinds"), F.col("p").alias("parent_p"), F.col("escaped").alias("parent_escaped"))
    return own.select("key", "n", F.log10("p").alias("score"))


def score_texts(docs: DataFrame, learned: Column, order: int = ORDER, most_sent: int = SENT_KEYS) -> DataFrame:
    """One row per row of ``docs``: how likely its text is, by a model of all texts for which ``learned`` holds.

    ``score`` is the log10 probability of the text's bytes and its end.
    ``base_score`` is that of its words and end by their counts alone, with
    ``SMOOTHING`` added to each. ``n_tokens`` counts words and end, ``n_known``
    those that the learned texts have; ``train_tokens`` is the number of all in
    learned texts. NULL and empty texts consist of an end. Repeated rows count and
    are scored each time; where ``learned`` is NULL, a row is not learned. Only ``doc_id``
    and ``text`` are read, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    keys = store(corpus_keys(rows, order), "corpus-keys")
    words = keys.where(F.col("key") >= WORD)
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    word_score = F.log10(F.col("n") + SMOOTHING) - math.log10(tokens + SMOOTHING * (kinds + 1))
    zero = F.lit(0.0)
    table = store(
        words.select("key", "n", F.lit(1.0).alias("n_tokens"), (F.col("n") > 0).cast("double").alias("n_known"),
                     word_score.alias("base_score"), zero.alias("score"))
        .unionByName(context_scores(keys.where(F.col("key") < WORD), order).select(
            "key", "n", zero.alias("n_tokens"), zero.alias("n_known"), zero.alias("base_score"), "score")), "key-scores")

    def keys_of(texts):
        texts = encoded(texts)
        words, counts = word_keys(texts)
        numbers = np.arange(len(texts))
        return np.concatenate([context_keys(texts, order), words]), np.concatenate(
            [np.repeat(numbers, np.fromiter(map(len, texts), np.int64, len(texts)) + 1), np.repeat(numbers, counts)])

    scored = add_key_sums(rows, ["text"], keys_of, table, most_sent)
    return scored.select("doc_id", "learned", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def score_report(docs: DataFrame) -> DataFrame:
    """Scores of all texts by a model of nine tenths of them; the others are ``held_out``, by the checksum of their id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
