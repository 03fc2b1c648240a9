"""Removing lines that repeat, word for word or nearly so, across a corpus.

Each distinct line gets a MinHash signature of its five-character sequences,
which unrelated lines seldom share. Lines that agree in a whole band of the
signature may be similar. If their lengths and a sketch of a few bits of their signatures
leave room for it, they are compared in full: how many sequences of three characters
they have in common, counted as often as they occur. Every line is
compared with one line of each band first, then with all its lines that are not
connected yet. Many of these may just miss the similarity, such as lines that quote the same
passage, so a finer sketch first tells which pairs surely do: from it follows a least number
of sequences that two lines do not share. Similar lines are joined into components; of each
component only the first line in the corpus stays.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.key_filter import key_filter
from pitwall.llm.rows import store

SIGNED_CHARS, SHINGLE_CHARS = 5, 3  # a changed character breaks few short sequences, but unrelated lines share many of them
BANDS, ROWS = 12, 5  # lines that just reach the similarity agree in some band in about 87 of 100 cases, at 0.85 in 98
SKETCH_VALUES, SKETCH_DIFFERENCES = 64, 42  # unrelated lines differ in about 60 of the sketch's 128 bits, similar ones in 20
PARITY_WORDS = 32  # 2,048 bits: for lines of 500 characters, drops pairs with a likeness of less than about 0.79
SIMILARITY = 0.8
CHARS_AT_ONCE = 1 << 18
PARITY_COLUMNS = [f"parity_{i}" for i in range(PARITY_WORDS)]


def char_shingles(lines: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``n`` characters of many lines at once, and the line each belongs to.

    Shorter lines are filled up with NUL characters, so every line has a sequence.
    """
    lines = [line.ljust(n, "\0") for line in lines]
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    hashes = np.zeros(len(codes) - n + 1, np.uint64)
    for i in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[i:len(codes) - n + 1 + i]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    inside = np.ones(len(codes), bool)  # sequences that start near a line's end would reach into the next
    ends = np.cumsum(lengths)
    for i in range(1, n):
        inside[ends - i] = False
    inside = inside[:len(hashes)]
    return (hashes ^ (hashes >> np.uint64(29)))[inside], np.repeat(np.arange(len(lines)), lengths - n + 1)


def signature(lines: list[str], values: int) -> np.ndarray:
    """A row of ``values`` MinHash values for each line: shingles fall into bins, of which each keeps its smallest.

    An empty bin borrows from the next one that is not.
    """
    hashes, owner = char_shingles(lines, SIGNED_CHARS)
    empty = np.uint64(1 << 32)
    smallest = np.full(len(lines) * values, empty)
    np.minimum.at(smallest, owner * values + ((hashes >> np.uint64(32)) % np.uint64(values)).astype(np.int64), hashes & np.uint64(0xFFFFFFFF))
    smallest = smallest.reshape(-1, values)
    step = 1
    while step < values:
        smallest = np.where(smallest == empty, np.roll(smallest, -step, axis=1), smallest)
        step *= 2
    return smallest


def band_keys(lines: list[str]) -> np.ndarray:
    """``BANDS`` hashes for each line, one for each ``ROWS`` values of its signature."""
    values = signature(lines, BANDS * ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for row in range(ROWS):
        keys = (keys ^ values[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def sketches(lines: list[str]) -> np.ndarray:
    """Two bits of each signature value, as two numbers for each line: the more of them differ, the less alike are two lines."""
    values, place = signature(lines, SKETCH_VALUES), np.arange(SKETCH_VALUES, dtype=np.uint64)
    return np.stack([((values >> np.uint64(bit) & np.uint64(1)) << place).sum(axis=1, dtype=np.uint64) for bit in (0, 1)], axis=1).view(np.int64)


def parities(lines: list[str]) -> np.ndarray:
    """``PARITY_WORDS`` numbers for each line, whose bits tell whether an odd number of its sequences falls on them.

    Sequences that two lines share cancel out, so the lines have at least as many others as bits that differ.
    """
    hashes, owner = char_shingles(lines, SHINGLE_CHARS)
    bits = 64 * PARITY_WORDS
    counts = np.bincount(owner * bits + (hashes >> np.uint64(40)).astype(np.int64) % bits, minlength=len(lines) * bits)
    return np.packbits((counts & 1).astype(bool).reshape(-1, bits), axis=1).view(np.int64)


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, key) for every line that is not blank; spaces around a line do not count."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(" \t\r\f\v"))).where("line != ''") \
        .withColumn("key", F.xxhash64("line"))


def stored_lines(docs: DataFrame) -> DataFrame:
    """``lines_of`` the documents, cut and hashed once for all later passes."""
    return store(lines_of(docs).select("key", "doc_id", "line_no", "line"), "lines", "zstd")


def runs(lengths: list[int], most: int = CHARS_AT_ONCE) -> list[slice]:
    """Neighbouring places whose lengths add up to about ``most``, and at most 512 of them."""
    run = np.cumsum(np.maximum(lengths, most // 512)) // most
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1])) if len(run) else np.empty(0, np.int64)
    return [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(run)))]


def _distinct_lines(batches):
    """(keys, lines) of about ``CHARS_AT_ONCE`` characters; a task gives each distinct line once."""
    seen: set[int] = set()
    for batch in batches:
        new = {k: line for k, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if k not in seen}
        seen |= new.keys()
        keys, lines = np.fromiter(new, np.int64, len(new)), list(new.values())
        for part in runs([len(line) for line in lines]):
            yield keys[part], lines[part]


def _bands(batches):
    for keys, lines in _distinct_lines(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, BANDS)), pa.array(band_keys(lines).ravel())], names=["key", "band"])


def _sketches(batches):
    for keys, lines in _distinct_lines(batches):
        sizes = np.maximum(np.fromiter(map(len, lines), np.int32, len(lines)), SHINGLE_CHARS) - SHINGLE_CHARS + 1
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sketches(lines).T), pa.array(sizes.astype(np.int32))],
                                         names=["key", "low_bits", "high_bits", "size"])


def _parities(batches):
    for keys, lines in _distinct_lines(batches):
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, parities(lines).T)], names=["key", *PARITY_COLUMNS])


def _similar(batches):
    for batch in batches:
        a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        keep = [similar(a[part], b[part]) for part in runs([len(x) + len(y) for x, y in zip(a, b)])]
        yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(keep) if keep else np.empty(0, bool)))


def likeness(a: str, b: str) -> float:
    """Sequences that two lines have in common, as a share of all they have together; repeated ones count each time."""
    def counts(line):
        line = line.ljust(SHINGLE_CHARS, "\0")
        return Counter(line[i:i + SHINGLE_CHARS] for i in range(len(line) - SHINGLE_CHARS + 1))
    return (counts(a) & counts(b)).total() / (counts(a) | counts(b)).total()


def similar(a: list[str], b: list[str]) -> np.ndarray:
    """Whether each line of ``a`` reaches the similarity with the line of ``b`` in its place, for up to 513 pairs at once."""
    hashes, owner = zip(*(char_shingles(lines, SHINGLE_CHARS) for lines in (a, b)))
    members = np.concatenate([o.astype(np.uint64) << np.uint64(54) | h >> np.uint64(10) for h, o in zip(hashes, owner)])
    shingles, at = np.unique(members, return_inverse=True)
    times = [np.bincount(part, minlength=len(shingles)) for part in np.split(at, [len(hashes[0])])]
    common = np.bincount((shingles >> np.uint64(54)).astype(np.int64), np.minimum(*times), len(a))
    sizes = sum(np.bincount(o, minlength=len(a)) for o in owner)
    return common >= SIMILARITY * (sizes - common)


def verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose lines reach the similarity."""
    pairs = store(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "line-pairs")
    keys = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key")))
    texts = key_filter(keys, "key")(lines.select("key", "line")).groupBy("key").agg(F.first("line").alias("line"))
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a") \
        .join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
    return both.select("a", "b", "line_a", "line_b").mapInArrow(_similar, "a long, b long")


def alike(x: str, y: str) -> Column:
    """Whether the lengths and sketches of two lines leave room for the similarity, so that their texts are worth comparing.

    Two lines have at most all sequences of the shorter one in common, and at least those of the longer one together.
    """
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    differences = sum(F.bit_count(F.col(f"{x}.{bits}").bitwiseXOR(F.col(f"{y}.{bits}"))) for bits in ("low_bits", "high_bits"))
    return (F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (differences <= SKETCH_DIFFERENCES)


def within_reach(x: str, y: str) -> Column:
    """False only for lines that surely miss the similarity, by their sizes and the bits in which their parities differ."""
    sizes = F.col(f"{x}.own.size") + F.col(f"{y}.own.size")
    others = sum(F.bit_count(F.col(f"{x}.{bits}").bitwiseXOR(F.col(f"{y}.{bits}"))) for bits in PARITY_COLUMNS)
    return sizes - others >= SIMILARITY * (sizes + others)


def similar_lines(docs: DataFrame) -> DataFrame:
    """(node, component) for the keys of all lines that have a nearly equal line."""
    return line_groups(stored_lines(docs))


def line_groups(lines: DataFrame) -> DataFrame:
    """``similar_lines`` of stored lines (key, line)."""
    lines = lines.select("key", "line")
    in_band = Window.partitionBy("band")
    banded = store(lines.mapInArrow(_bands, "key long, band long")
                   .withColumns({"low": F.min("key").over(in_band), "high": F.max("key").over(in_band)})
                   .where("low != high").select("key", "band").distinct(), "line-bands")
    sketched = key_filter(banded, "key")(lines).mapInArrow(_sketches, "key long, low_bits long, high_bits long, size int").dropDuplicates(["key"])
    own = F.struct("key", "low_bits", "high_bits", "size").alias("own")
    # Another member of each band serves as its hub, so near copies meet through several lines.
    hub = F.min(F.struct(F.xxhash64("band", "own.key").alias("draw"), "own")).over(in_band)
    members = store(banded.join(sketched, "key").select("band", own).withColumn("hub", hub["own"]), "band-members")
    near = store(verified(members.where((F.col("own.key") != F.col("hub.key")) & alike("own", "hub")).selectExpr("own.key AS a", "hub.key AS b"), lines), "hub-lines")

    groups = connected_components(near)
    apart = members.select("band", "own", F.col("own.key").alias("node")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = store(apart.withColumns({"low": F.min("component").over(in_band), "high": F.max("component").over(in_band)})
                  .where("low != high").select("band", "own", "component"), "bands-apart")
    apart = apart.withColumn("key", F.col("own.key"))
    fine = store(key_filter(apart.select("key"), "key")(lines).mapInArrow(_parities, ", ".join(f"{c} long" for c in ["key", *PARITY_COLUMNS]))
                 .dropDuplicates(["key"]), "line-parities")
    # Lines of a band's largest component are compared with its other lines only, not with each other.
    largest = apart.groupBy("band", "component").count().groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = store(apart.join(largest, "band").withColumn("outside", F.col("component") != F.col("largest")).drop("largest"), "bands-outside").join(fine, "key")
    x, y = apart.where("outside").alias("x"), apart.alias("y")
    across = x.join(y, F.col("x.band") == F.col("y.band")).where(
        (~F.col("y.outside") | (F.col("x.key") > F.col("y.key"))) & (F.col("x.component") != F.col("y.component"))
        & alike("x.own", "y.own") & within_reach("x", "y"))
    return connected_components(near.unionByName(verified(across.selectExpr("x.key AS a", "y.key AS b"), lines)))


def without(text: Column, dropped: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(dropped, i)), "\n")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row with its text freed of repeated lines, and their number as ``n_dropped_lines``.

    The first line of each group by ``doc_id`` and line number stays. Blank lines
    stay, NULL texts stay NULL, a text may become empty, and rows that repeat a
    ``doc_id`` lose the same lines. An existing column ``n_dropped_lines`` is replaced.
    """
    place = F.struct("doc_id", "line_no")
    lines = stored_lines(docs)
    firsts = lines.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    groups = line_groups(lines)
    firsts = store(firsts.join(groups.withColumnRenamed("node", "key"), "key", "left").where("component IS NOT NULL OR first != last")
                   .withColumn("component", F.coalesce("component", "key")), "repeated-lines")
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"))
    kept = firsts.join(kept, "component").select("key", "kept")
    dropped = lines.join(kept, "key").where(place != F.col("kept")) \
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped_lines"))
    return docs.drop("n_dropped_lines").join(dropped, "doc_id", "left").select(
        *(F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(without(F.col("text"), F.col("dropped_lines"))).alias("text")
          if c == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_dropped_lines"),
        F.greatest(F.size("dropped_lines"), F.lit(0)).alias("n_dropped_lines"))
