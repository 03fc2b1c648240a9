"""A toxicity classifier that is trained not to react to the mention of a group.

Logistic regression on the words of a text and on the beginnings of its words
(which catches inflected forms). Labelled texts that mention an identity term
get a counterfactual twin, in which every such term is swapped for another of
its kind; the training loss adds the squared change of the score between
twins, so terms of a kind end up with equal weights and neutral mentions do
not raise a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from pitwall.llm.rows import add_columns, keep_rows, store

WORD = re.compile(r"[^\W\d_]+")
PREFIX_LENGTHS = (4, 5, 6)

# Groups of identity terms; a term is swapped for the next one of its group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives"), ("disabled", "elderly", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"),
    ("muslime", "christen", "juden"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

TOXICITY = StructType([StructField("toxicity", DoubleType())])
FEATURES = StructType([StructField("features", ArrayType(StringType())), StructField("swapped", ArrayType(StringType()))])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a score is the logistic function of the bias plus the weights of a text's features."""

    bias: float
    weights: dict[str, float]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased runs of letters."""
    return set(WORD.findall(text.lower())) if text else set()


def features_of(words: set[str]) -> set[str]:
    """The words themselves and the beginnings of longer ones (written with a trailing ``*``)."""
    found = set(words)
    for n in PREFIX_LENGTHS:
        found.update(w[:n] + "*" for w in words if len(w) > n)
    return found


def swap_terms(words: set[str], swaps: dict[str, str]) -> set[str] | None:
    """The words with every identity term exchanged, or None if there is none."""
    present = words & swaps.keys()
    return (words - present) | {swaps[w] for w in present} if present else None


def term_swaps(groups=IDENTITY_TERMS) -> dict[str, str]:
    """Each identity term and the one that replaces it."""
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``rows_per_class`` labelled texts of each class, chosen by a hash of ``doc_id``, and all class sizes."""
    labelled = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"))
    sizes = {r["y"]: r["n"] for r in labelled.groupBy("y").agg(F.count("*").alias("n")).collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [labelled.where(F.col("y") == y).orderBy(*order).limit(rows_per_class) for y in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * rows_per_class small rows
    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", "y"), sizes


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 10_000,
                   max_features: int = 5_000, min_documents: int = 5, swap_penalty: float = 1.0,
                   groups=IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on a bounded sample of labelled texts.

    ``rows_per_class`` bounds the sample and ``max_features`` the model; both
    keep the driver's share small whatever the corpus size. Features are
    extracted and counted on the executors; the driver gets the feature lists
    of the sample restricted to the chosen features. Rows without a label or
    text add nothing. With no labelled row of one class, every score is that of
    the other class's share (0.5 without any labels).
    """
    sample, sizes = training_rows(docs, labels, label, rows_per_class)
    swaps = term_swaps(groups)

    def extract():
        def compute(texts):
            out = []
            for text in texts:
                words = words_of(text)
                other = swap_terms(words, swaps)
                out.append((list(features_of(words)), list(features_of(other)) if other else None))
            return out
        return compute

    sample = store(add_columns(sample, ["text"], FEATURES, extract).select("features", "swapped", "y"), "toxicity-sample")
    n = {0: 0, 1: 0} | {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if not n[0] or not n[1]:
        return ToxicityModel(float(np.log((n[1] + 0.5) / (n[0] + 0.5))), {})
    chosen = _choose_features(sample, n, max_features, min_documents) | features_of(set(swaps))
    chosen = sorted(chosen)
    rows = _as_numbers(sample, chosen).toArrow()
    share = np.array([sizes[y] / n[y] for y in (0, 1)])[rows["y"].to_numpy()]
    weights, bias = fit_pairs(
        _lists(rows["features"]), _lists(rows["swapped"]), rows["y"].to_numpy(), share, len(chosen), swap_penalty)
    return ToxicityModel(bias, {f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-4})


def _choose_features(sample: DataFrame, n: dict[int, int], most: int, least: int) -> set[str]:
    """The features whose document counts depend most on the label (chi-squared above 10.8, one chance in 1000)."""
    counts = (
        sample.select(F.explode("features").alias("feature"), "y").groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("y").alias("toxic")).where(F.col("n") >= least)
    )
    total = n[0] + n[1]
    expected = F.col("n") * (n[1] / total)
    spread = expected * (n[0] / total) * (1 - F.col("n") / (total + 1))
    evidence = (F.col("toxic") - expected) ** 2 / spread
    best = counts.where(evidence > 10.8).orderBy(evidence.desc(), "feature").limit(most)
    return {r["feature"] for r in best.select("feature").collect()}


def _as_numbers(sample: DataFrame, chosen: list[str]) -> DataFrame:
    """Feature lists as positions in ``chosen``; texts without identity terms have no twin (NULL)."""
    sent = sample.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(chosen)})
    numbers = StructType([StructField(c, ArrayType(IntegerType())) for c in FEATURES.names])
    sample = sample.withColumnsRenamed({"features": "own", "swapped": "twin"})

    def look_up():
        positions = sent.value

        def known(features):
            return None if features is None else sorted(positions[f] for f in features if f in positions)
        return lambda own, twin: [(known(a), known(b)) for a, b in zip(own, twin)]

    return add_columns(sample, ["own", "twin"], numbers, look_up).select("features", "swapped", "y")


def _lists(column) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of lists as (row, value) pairs."""
    column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False)


def fit_pairs(own, twin, y, weight, size: int, swap_penalty: float, ridge: float = 2e-5,
              steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Minimise weighted log loss + ridge + ``swap_penalty`` * mean squared score change between twins (Adam)."""
    rows, features = own
    twin_rows, twin_features = twin
    paired = np.unique(twin_rows)
    in_pair = np.isin(rows, paired)
    pair_rows = np.concatenate([rows[in_pair], twin_rows])
    pair_features = np.concatenate([features[in_pair], twin_features]).astype(np.int64)
    sign = np.concatenate([np.ones(in_pair.sum()), -np.ones(len(twin_rows))])
    weight = weight / weight.sum()
    w, b = np.zeros(size), float(np.log((weight @ y) / (weight @ (1 - y))))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = b + np.bincount(rows, w[features], len(y))
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y)
        slope = np.append(np.bincount(features, error[rows], size) + ridge * w, error.sum())
        if len(paired):
            change = np.bincount(pair_rows, sign * w[pair_features], len(y))
            slope[:-1] += 2 * swap_penalty / len(paired) * np.bincount(pair_features, sign * change[pair_rows], size)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Every row with ``toxicity`` (0 to 1) of its whole text; an existing column of that name is replaced.

    NULL and empty texts have no words and get the score of the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, bias = sent.value.weights, sent.value.bias

        def compute(texts):
            sums = (sum(weights[f] for f in features_of(words_of(t)) & weights.keys()) for t in texts)
            return [(float(1 / (1 + np.exp(-np.clip(bias + total, -30, 30)))),) for total in sums]
        return compute

    return add_columns(docs, [text_column], TOXICITY, make)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model trained on the labels outside the held-out fifth."""
    model = train_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return keep_rows(docs, TOXICITY.names, lambda rows: score_toxicity(rows, model), F.col("toxicity") < threshold)
