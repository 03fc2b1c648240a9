"""Finding benchmark passages in documents with a Wu-Manber multi-pattern search over words.

Texts are compared as words: ASCII letters lower-cased, every run of digits,
letters and non-ASCII characters one word. A benchmark item gives one pattern
for each window of ``window`` consecutive words; an item with fewer words is
one shorter pattern. Patterns of one length share a searcher. It looks at the
last two words under its window: a shift table says how far the window can
move without missing a pattern, a bucket per closing word pair selects the
patterns that can end there, and comparing words confirms an occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from pitwall.llm.rows import add_columns, keep_rows

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_WORDS = 2
SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("benchmark_spans", ArrayType(SPAN)),
    StructField("benchmark_items", ArrayType(LongType())),
])


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes; ``bytes.lower`` changes ASCII letters only."""
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


class WindowSearch:
    """Wu-Manber search for patterns that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[int]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], set[int]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block:end]
                self.shifts[key] = min(self.shifts.get(key, self.furthest), length - end)
            self.buckets[pattern[-self.block:]].append((list(pattern), items))

    def occurrences(self, words: list[bytes]):
        """Yield (first word, items) for every place where a pattern occurs."""
        end, n, length, block = self.length, len(words), self.length, self.block
        shifts, furthest = self.shifts, self.furthest
        while end <= n:
            key = tuple(words[end - block:end])
            shift = shifts.get(key, furthest)
            if shift:
                end += shift
                continue
            window = words[end - length:end]
            for pattern, items in self.buckets[key]:
                if window == pattern:
                    yield end - length, items
            end += 1


def build_searchers(items: list[tuple[int, str | None]], window: int) -> list[WindowSearch]:
    """One searcher for each pattern length found in ``items`` (at most ``window`` of them)."""
    patterns: dict[int, dict[tuple[bytes, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[start:start + length])].add(item_id)
    return [WindowSearch(length, found) for length, found in sorted(patterns.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int):
    """The benchmark as lists of items with at most ``block_bytes`` of text each, or one larger item.

    The last list is empty only if the benchmark is.
    """
    block, size = [], 0
    rows = benchmark.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    for item_id, text in rows.toLocalIterator():
        grown = size + len(text or "")
        if block and grown > block_bytes:
            yield block
            block, grown = [], len(text or "")
        block.append((item_id, text))
        size = grown
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """Every document with its word count, the word spans that benchmark windows cover, and their items.

    Adds ``n_words``, ``benchmark_spans`` (merged, end exclusive, in words) and
    ``benchmark_items`` (ids in ascending order); columns of these names are
    replaced. Documents are scanned whole and in place, without a shuffle. The
    benchmark is sent to tasks in blocks of ``block_bytes`` of text; each
    further block is one more pass over rows in the same task, so a large
    benchmark takes longer but no more memory at once on the driver.

    A NULL or empty text has no words and no spans; items without words or
    without an id never occur; repeated items count as one; an empty benchmark
    leaves every document clean.
    """
    spark = docs.sparkSession
    for number, items in enumerate(item_blocks(benchmark, item_id, item_text, block_bytes)):
        sent = spark.sparkContext.broadcast(items)
        before = {c: f"{c}_before" for c in ("benchmark_spans", "benchmark_items")} if number else {}
        docs = docs.withColumnsRenamed(before)
        docs = add_columns(docs, [text_column, *before.values()], FOUND, _search(sent, window)).drop(*before.values())
    return docs


def _search(sent, window: int):
    def make():
        searchers = build_searchers(sent.value, window)

        def compute(texts, spans_before=None, items_before=None):
            out = []
            for i, text in enumerate(texts):
                words = split_words(text)
                spans = [(s["start"], s["end"]) for s in spans_before[i]] if spans_before else []
                items = set(items_before[i]) if items_before else set()
                for searcher in searchers:
                    for start, owners in searcher.occurrences(words):
                        spans.append((start, start + searcher.length))
                        items |= owners
                merged = [{"start": s, "end": e} for s, e in merge_spans(spans)]
                out.append((len(words), merged, sorted(items)))
            return out

        return compute

    return make


def covered_words(spans: Column | str = "benchmark_spans") -> Column:
    """Number of words inside the spans of a document."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: words, words inside benchmark windows, and a digest of the items found."""
    ids = F.sort_array(F.transform("benchmark_items", lambda i: i.cast("string")))
    found = find_passages(docs.select("doc_id", "text"), benchmark, window).withColumn("n_hit", covered_words())
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return keep_rows(docs, FOUND.names, lambda rows: find_passages(rows, benchmark, window),
                     F.size("benchmark_items") == 0)
