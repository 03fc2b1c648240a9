"""Scores by prediction by partial matching against a plain version, on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm import ppm

TEXTS = [None, "", " \n", "a", "abracadabra", "ABRA cadabra abra", "é ü 漢字 é", "the same text", "the same text", "other words here",
         "abracadabra zebra", "the text", "x" * 300]
LEARNED = [i % 4 != 1 for i in range(len(TEXTS))]


def plain_scores(texts, learned, order=ppm.ORDER):
    """Each text's log10 probability, by walking from the longest context to the shortest."""
    after: dict[bytes, Counter] = {}
    padded = [b"\xfe" * order + (t or "").encode() + b"\xff" for t in texts]
    for text, learn in zip(padded, learned):
        if learn:
            for i in range(order, len(text)):
                for k in range(order + 1):
                    after.setdefault(text[i - k:i], Counter())[text[i]] += 1

    def probability(context, byte):
        excluded, p = set(), 1.0
        for k in range(order, -1, -1):
            counts = {b: n for b, n in after.get(context[order - k:], {}).items() if b not in excluded}
            if counts:
                whole = sum(counts.values()) + len(counts)
                if byte in counts:
                    return p * counts[byte] / whole
                p *= len(counts) / whole
                excluded |= counts.keys()
        return p / (ppm.SYMBOLS - len(excluded))
    return [sum(math.log10(probability(t[i - order:i], t[i])) for i in range(order, len(t))) for t in padded]


def plain_base(texts, learned):
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for ws, learn in zip(tokens, learned) if learn for w in ws)
    whole = sum(counts.values())
    return [(len(ws), sum(w in counts for w in ws), whole,
             sum(math.log10((counts[w] + 0.1) / (whole + 0.1 * (len(counts) + 1))) for w in ws)) for ws in tokens]


def documents(spark, texts, learned):
    return spark.createDataFrame([(i, t, w, 5) for i, (t, w) in enumerate(zip(texts, learned))], "doc_id long, text string, teach boolean, score int")


@pytest.mark.parametrize("most_sent", [ppm.SENT_KEYS, 40, 0])
def test_scores_equal_a_plain_version(spark, most_sent):
    docs = documents(spark, TEXTS, LEARNED).repartition(3)
    got = {r["doc_id"]: r for r in ppm.score_texts(docs, F.col("teach"), most_sent=most_sent).collect()}
    for i, (score, base) in enumerate(zip(plain_scores(TEXTS, LEARNED), plain_base(TEXTS, LEARNED))):
        r = got[i]
        assert r["score"] == pytest.approx(score), i
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == (*base[:3], pytest.approx(base[3]))


def test_nothing_learned_and_no_rows(spark):
    docs = documents(spark, ["ab", None], [False, None])
    scores = {r["doc_id"]: r["score"] for r in ppm.score_texts(docs, F.col("teach")).collect()}
    assert scores == {0: pytest.approx(-3 * math.log10(ppm.SYMBOLS)), 1: pytest.approx(-math.log10(ppm.SYMBOLS))}
    assert ppm.score_texts(docs.limit(0), F.col("teach")).count() == 0


def test_probabilities_after_a_context_sum_to_one(spark):
    learned = ppm.context_keys([b"abcab", b"abd", b"b"], order=2)
    contexts = [int(k) >> 8 for k in learned] + [int.from_bytes(b"zb"), int.from_bytes(b"zz")]
    counts = Counter(map(int, learned))
    rows = [(c << 8 | s, counts[c << 8 | s]) for c in set(contexts) for s in range(256) if s != ppm.BEFORE]
    scores = ppm.context_scores(spark.createDataFrame(rows, "key long, n long"), order=2)
    sums = scores.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).collect()
    assert len(sums) == len(set(contexts)) and all(r["p"] == pytest.approx(1) for r in sums)


def test_longer_contexts_predict_unseen_texts_better(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    learned = F.col("doc_id") % 10 != 0
    unseen = [ppm.score_texts(docs, learned, order).where("NOT learned").agg(F.sum("score")).first()[0] for order in (1, ppm.ORDER)]
    assert unseen[1] > 0.9 * unseen[0]
