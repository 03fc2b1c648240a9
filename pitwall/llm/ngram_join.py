"""Documents that share most of their word n-grams, by a blocked sparse product of documents and n-grams.

The incidence matrix has a row per document and a column per n-gram. Columns
are dealt out over the cluster by n-gram; each column yields the pairs of
documents that meet in it. Two facts about sizes keep the product sparse. If
two sets reach the similarity, their overlap has a smallest possible size, so
with one fixed order of all n-grams they already meet within a short front
part of each set; only that part enters the product. And where a pair first
meets, the rest of both sets bounds its overlap, which discards most pairs.
Common n-grams come last in the order, so passages that many documents share
seldom enter at all. Pairs that pass are verified on their whole sets.

Groups of near copies would still give all their pairs. So each column first
proposes only links to its most typical document; what these connect needs no
more links, and the full product then runs between different components only.
Every link between documents is covered by one of the two passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.key_filter import key_filter
from pitwall.llm.rows import pieces, store

GRAM_WORDS = 5
HASH_BYTES = 6  # 48-bit n-gram hashes: a set of 20,000 n-grams is miscounted by one in about a million cases
COMMON_GRAMS = 1 << 18  # n-grams that go last in the order; bounds what is sent to every task (4 MB)
COUNTED_AT_ONCE = 1 << 21


def gram_set(text: str | None, n: int = GRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word sequences of a text; a shorter text is one sequence.

    Words are separated by ASCII white space; ASCII letters are lower-cased.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = (grams ^ hashes[i:len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    grams >>= np.uint64(64 - 8 * HASH_BYTES)
    grams.sort()
    return grams[np.append(True, grams[1:] != grams[:-1])]


def pack(grams: np.ndarray) -> bytes:
    """A set as bytes, ``HASH_BYTES`` for each n-gram."""
    return grams.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The n-grams of a packed set, in ascending order."""
    parts = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(parts, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()


def front_length(n: int) -> int:
    """How many of a set's ``n`` n-grams enter the product, counted for the smallest set that can be similar."""
    overlap = -(-4 * (n - (-4 * n // 5)) // 9)
    return n - (overlap - overlap // 40) + 1


def similar(overlap: int, a: int, b: int) -> bool:
    """Jaccard similarity of at least 0.8: 100 * overlap >= 80 * union, for sets of ``a`` and ``b`` n-grams."""
    return 9 * overlap >= 4 * (a + b)


def text_sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, size, node, grams): each text's set and its 64-bit digest.

    A task keeps the set of the first copy it meets only; later ones are NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in pieces(batches):
            sizes, nodes, sets = [], [], []
            for text in batch.column(1).to_pylist():
                grams = gram_set(text, n)
                packed = pack(grams)
                node = xxhash.xxh3_64_intdigest(packed) - (1 << 63) if packed else None
                sizes.append(len(grams))
                nodes.append(node)
                sets.append(packed if packed and node not in seen else None)
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())],
                names=["doc_id", "size", "node", "grams"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, size long, node long, grams binary")


def common_grams(sets: DataFrame, most: int = COMMON_GRAMS) -> np.ndarray:
    """The ``most`` most frequent n-grams, rarest first (fewer if fewer repeat).

    Tasks count runs of about two million n-grams at a time and pass on those
    that repeat within a run; the sums only set the order of n-grams, on which
    the speed of the join depends but not its result.
    """
    def count(batches):
        def counted(parts):
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams[n > 1].astype(np.int64)), pa.array(n[n > 1])], names=["gram", "n"])
        parts, held = [], 0
        for batch in pieces(batches):
            for packed in batch.column(0).to_pylist():
                parts.append(unpack(packed))
                held += len(parts[-1])
                if held >= COUNTED_AT_ONCE:
                    yield counted(parts)
                    parts, held = [], 0
        if parts:
            yield counted(parts)
    counts = sets.where("grams IS NOT NULL").select("grams").mapInArrow(count, "gram long, n long")
    top = counts.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "gram").limit(most).toArrow()
    return top["gram"].to_numpy()[::-1].astype(np.uint64)


def front_postings(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """(gram, node, size, place) for the front part of every set, uncommon n-grams first."""
    order = np.argsort(common)
    sent = sets.sparkSession.sparkContext.broadcast((common[order], order))

    def run(batches):
        known, ranks = sent.value
        for batch in pieces(batches):
            grams, nodes, sizes, places = [], [], [], []
            for node, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = unpack(packed)
                front = front_length(len(own))
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                is_common = known[at] == own if len(known) else np.zeros(len(own), bool)
                first = own[~is_common][:front]
                if len(first) < front:
                    late = own[is_common][np.argsort(ranks[at[is_common]])]
                    first = np.concatenate([first, late[:front - len(first)]])
                grams.append(first)
                nodes.append(np.full(front, node, np.int64))
                sizes.append(np.full(front, len(own), np.int32))
                places.append(np.arange(front, dtype=np.int32))
            if grams:
                columns = [np.concatenate(grams).astype(np.int64), *map(np.concatenate, (nodes, sizes, places))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["gram", "node", "size", "place"])
    return sets.where("grams IS NOT NULL").select("node", "grams").mapInArrow(run, "gram long, node long, size int, place int")


def meeting_pairs(met: DataFrame) -> DataFrame:
    """Pairs (a, b) that meet often enough, from one row (x, y) for each n-gram in which two sets meet.

    Similar sets overlap in at least ``least`` n-grams. When the first 1 +
    ``least`` / 40 of these have been met, in the common order, the others still
    have to follow in both sets. So only meetings with that much behind them
    count, and pairs with fewer of them are dropped.
    """
    least = "((4 * (x.size + y.size) + 8) div 9)"
    early = f"least(x.size, y.size) >= {least} AND least(x.size - x.place, y.size - y.place) >= {least} - {least} div 40"
    return (
        met.where(early).selectExpr("x.node AS a", "y.node AS b", f"1 + {least} div 40 AS needed")
        .groupBy("a", "b").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
        .where("n >= needed").select("a", "b")
    )


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    pairs = store(pairs, "pairs")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    wanted = key_filter(nodes, "node")(sets.where("grams IS NOT NULL").select("node", "grams"))
    wanted = wanted.groupBy("node").agg(F.first("grams").alias("grams"))
    both = pairs.join(wanted.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a") \
        .join(wanted.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")

    def run(batches):
        for batch in pieces(batches):
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = unpack(a), unpack(b)
                merged = np.concatenate([a, b])
                merged.sort()
                keep.append(bool(similar(int((merged[1:] == merged[:-1]).sum()), len(a), len(b))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return both.select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a long, b long")


def similar_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect exactly the sets that chains of similar sets connect."""
    by_gram = Window.partitionBy("gram")
    met = store(
        front_postings(sets, common_grams(sets))
        .withColumns({"low": F.min("node").over(by_gram), "high": F.max("node").over(by_gram),
                      "hub": F.min(F.struct("place", "node", "size")).over(by_gram)})
        .where("low != high").drop("low", "high"), "postings")

    own = F.struct("node", "size", "place")
    near = store(verified(meeting_pairs(met.where("node != hub.node").select(own.alias("x"), F.col("hub").alias("y"))), sets), "hub-links")

    groups = connected_components(near)
    apart = met.drop("hub").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = store(apart.withColumns({"low": F.min("component").over(by_gram), "high": F.max("component").over(by_gram)})
                  .where("low != high").select("gram", "component", own.alias("set")), "postings-apart")
    x, y = (apart.select("gram", F.col("component").alias(f"{c}_component"), F.col("set").alias(c)) for c in "xy")
    across = x.join(y, "gram").where("x.node < y.node AND x_component != y_component")
    return near.unionByName(verified(meeting_pairs(across), sets))


def similar_groups(docs: DataFrame, n: int = GRAM_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the number of distinct ``n``-word sequences;
    ``component_id`` the smallest ``doc_id`` that links of similarity 0.8 or
    more reach from the document. Texts without words (NULL, empty, white space)
    have no sequence and stand alone. Rows are told apart by ``doc_id``;
    repeated rows give repeated results. Other columns are ignored.
    """
    sets = store(text_sets(docs, n), "text-sets")
    members = connected_components(similar_links(sets))
    first = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    first = store(first.join(members, "node", "left").withColumn("component", F.coalesce("component", "node")), "classes")
    smallest = first.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = store(first.join(smallest, "component").select("node", "component_id"), "class-names")
    return sets.select("doc_id", F.col("size").alias("n_shingles"), "node").join(named, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their group of similar texts, with their own columns."""
    others = store(similar_groups(docs).where("component_id != doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
