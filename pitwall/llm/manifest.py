"""A manifest of a dataset: a tree of SHA-256 digests over all rows, against which received rows are checked.

Rows of one source form a tree in which each parent is the digest of three
neighbours, and the roots of all sources form another. While a parent is hashed,
it keeps a copy of the hash state before each child. To put another digest in a
child's place, the kept state goes on with that digest and the children to
its right; what lies to its left is not hashed again.

Trees are built in blocks of 243 neighbours, five levels at a time, so no task
needs more of a source than one block however many rows the source has. Back
down, every block gets the siblings that lead from it to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import store

FAN, LEVELS = 3, 5
BLOCK = FAN ** LEVELS
PATH = "array<struct<left: string, right: string>>"


class Parent:
    """The digest of up to three children, with the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """The digest if ``digest`` stood in this slot."""
        return resumed(self.states[slot], digest, "".join(self.children[slot + 1:]))

    def siblings(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])


def resumed(state, digest: str, right: str) -> str:
    """The digest of what ``state`` has hashed, then ``digest`` and ``right``."""
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def grow(nodes: list[str], count: int) -> list[list[Parent]]:
    """The levels of parents above a block of neighbours, in a tree that has ``count`` nodes beside and including them."""
    levels: list[list[Parent]] = []
    while count > 1 and len(levels) < LEVELS:
        levels.append([Parent(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes, count = [p.digest for p in levels[-1]], -(-count // FAN)
    return levels


def way_up(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents above a node of a block, each with the slot that the way comes from."""
    for parents in levels:
        yield parents[place // FAN], place % FAN
        place //= FAN


def row_digest(*values: Column) -> Column:
    """Digest of a row: its values in order, each as UTF-8 byte count, colon and text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` in the row's tree, from 0, and the tree's ``count``; rows are range partitioned, so no tree is sorted in one task."""
    parts = store(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaves-by-range")
    tree = Window.partitionBy("tree")
    starts = parts.groupBy("tree", "part").agg(F.count("*").alias("own")).select(
        "tree", "part", F.sum("own").over(tree).alias("count"),
        F.coalesce(F.sum("own").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return store(parts.withColumn("place", place).join(starts, ["tree", "part"])
                 .withColumn("position", F.col("start") + F.col("place")).drop("part", "place", "start"), "leaves")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """(tree, position, count, digest) of the leaves, of what every 243 of them give, and so on up to one root per tree."""
    def up(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, first, count = (block[c][0].as_py() for c in ("tree", "position", "count"))
        nodes = block["digest"].to_pylist()
        levels = grow(nodes, count)
        return pa.Table.from_pylist([{"tree": tree, "position": first // BLOCK, "count": -(-count // BLOCK),
                                      "digest": levels[-1][0].digest if levels else nodes[0]}])
    levels = [leaves.select("tree", "position", "count", "digest")]
    most = leaves.agg(F.max("count")).first()[0] or 0
    while most > 1:
        levels.append(store(levels[-1].groupBy("tree", _block()).applyInArrow(up, "tree string, position long, count long, digest string"), "tree-level"))
        most = -(-most // BLOCK)
    return levels


def paths_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, block, path): the siblings from each node of the lowest level to the root.

    ``levels`` lie below ``above``, which has the same columns for the nodes of the next level.
    """
    def down(nodes: pa.Table, path: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        parents, upper = grow(nodes["digest"].to_pylist(), nodes["count"][0].as_py()), path["path"][0].as_py()
        ways = [[dict(zip(("left", "right"), p.siblings(slot))) for p, slot in way_up(parents, i)] + upper for i in range(len(nodes))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": nodes["tree"], "block": nodes["position"], "path": pa.array(ways, kind)})
    for nodes in reversed(levels):
        above = store(nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block")).applyInArrow(
            down, f"tree string, block long, path {PATH}"), "tree-paths")
    return above


def check_rows(rows: DataFrame) -> DataFrame:
    """Check the digest ``received`` of each row against the manifest of all rows.

    ``rows`` has ``tree`` (the source; NULL is one of its own and comes first), ``key`` (the order in
    the source), ``digest`` and ``received``. Added are ``subroot`` and ``root``;
    ``proof_sha256``, the digest of all siblings from the row to the root; ``folded_root``, the root with
    ``received`` in the row's place; and ``verified``, whether that is the root. Rows with equal
    keys are ordered by their digests. An empty table gives an empty result.
    """
    rows = rows.select(F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "key", "digest", "received")
    leaves = numbered(store(rows, "row-digests"), ["key", "digest", "received"])
    levels = build_levels(leaves)
    sources = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = numbered(sources, ["source"])
    upper = build_levels(sources)
    top = upper[-1].first()
    root = top["digest"] if top else None
    spark = rows.sparkSession
    whole = spark.createDataFrame([("", 0, [])], f"tree string, block long, path {PATH}")
    to_root = paths_down(upper[:-1], whole).withColumnRenamed("block", "position").drop("tree")
    subroots = store(sources.join(to_root, "position").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "path", "digest"), "subroots")
    above = paths_down(levels[1:-1], subroots.drop("digest"))

    key = leaves.schema["key"].dataType.simpleString()

    def fold(block: pa.Table, path: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        parents = grow(block["digest"].to_pylist(), block["count"][0].as_py())
        upper = path["path"][0].as_py()
        states = [(hashlib.sha256(step["left"].encode()), step["right"]) for step in upper]
        upper_siblings = "".join(step["left"] + step["right"] for step in upper)
        proofs, roots = [], []
        for place, digest in enumerate(block["received"].to_pylist()):
            siblings = []
            for parent, slot in way_up(parents, place):
                siblings += parent.siblings(slot)
                digest = parent.with_child(slot, digest)
            for state, right in states:
                digest = resumed(state, digest, right)
            proofs.append(hashlib.sha256(("".join(siblings) + upper_siblings).encode()).hexdigest())
            roots.append(digest)
        return block.select(["tree", "key", "digest"]).append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(roots))
    folded = leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block")).applyInArrow(
        fold, f"tree string, key {key}, digest string, proof_sha256 string, folded_root string")
    return folded.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("tree"), "key", "digest", "subroot",
        F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def manifest_report(docs: DataFrame, received_text: Column) -> DataFrame:
    """Check documents whose texts arrived as ``received_text`` against the manifest of ``docs``.

    Sources are trees, ordered inside by ``doc_id``. A row's digest covers ``doc_id``,
    ``source``, ``lang``, ``n_chars`` and ``text``, so a change to any of them fails; other columns do not count.
    """
    def digest(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    text = F.col("text")
    same = received_text.eqNullSafe(text)
    rows = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), digest(text).alias("digest"),
                       F.when(~same, digest(received_text)).alias("received"))
    checked = check_rows(rows.withColumn("received", F.coalesce("received", "digest")))
    return checked.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", "verified")
