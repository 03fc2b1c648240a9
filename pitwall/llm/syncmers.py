"""Fingerprints of texts from closed syncmers.

A text is read as pieces that do not cross white space: words of up to eleven
characters, and the twelve characters from every position of longer ones, so
pieces do not depend on what stands before them. A run of six pieces is an anchor if, among its five inner pairs of
neighbours, the pair with the smallest hash lies at the start or the end of
the run. Whether a run is chosen depends on that run alone, so an edit changes
only the anchors that it touches, and equal passages have equal anchors
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 6
PIECE = r"(?=(\S{12}|(?<!\S)\S{1,11}(?!\S)))\S"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda x: use(x))[0]  # transform would fill a second parameter of `use` too


def anchors(text: Column) -> Column:
    """(position, hash) of each anchor; the position is the number of its last piece, from 0.

    The text is preceded by empty pieces, so even a single piece gives an
    anchor. NULL, empty and white texts have none.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1))

    def of(padded: Column) -> Column:
        pairs = F.transform(padded, lambda piece, i: F.xxhash64(piece, F.get(padded, i + 1)))

        def chosen(pairs: Column) -> Column:
            def at_edge(i: Column) -> Column:
                inner = [F.get(pairs, i + j) for j in range(RUN - 1)]
                return F.least(inner[0], inner[-1]) <= F.least(*inner[1:-1])
            starts = F.filter(F.sequence(F.lit(0), F.size(padded) - RUN), at_edge)
            return F.transform(starts, lambda i: F.struct(
                i.alias("position"), F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(pairs, i + 4)).alias("hash")))
        return let(pairs, chosen)

    padding = F.array_repeat(F.lit(""), RUN - 1)
    return let(pieces, lambda p: F.when(F.size(p) > 0, let(F.concat(padding, p), of)).otherwise(F.array()))


def matches(a: Column, b: Column) -> Column:
    """(position, other) for each anchor hash that two texts share: where it stands in each of them.

    A hash that repeats within a text gives one pair. Pairs are ordered by
    position; a shared passage shows as pairs at a constant distance.
    """
    def side(anchors, number):
        return F.transform(anchors, lambda x: F.struct(x["hash"].alias("hash"), F.lit(number).alias("side"), x["position"].alias("position")))

    def neighbours(both):
        def pair(x, i):
            after = F.get(both, i + 1)
            return F.when((x["hash"] == after["hash"]) & (x["side"] < after["side"]),
                          F.struct(x["position"].alias("position"), after["position"].alias("other")))
        return F.filter(F.transform(both, pair), lambda p: p.isNotNull())
    return F.sort_array(let(F.sort_array(F.concat(side(a, 0), side(b, 1))), neighbours))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchor hashes that two texts have in common (0 to 1; two texts without anchors: 1)."""
    def compare(x, y):
        return let(F.size(F.array_intersect(x, y)), lambda n: F.when(F.size(x) + F.size(y) == 0, 1.0).otherwise(n / (F.size(x) + F.size(y) - n)))
    return let(F.array_distinct(a["hash"]), lambda x: let(F.array_distinct(b["hash"]), lambda y: compare(x, y)))


def add_fingerprint(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row with all anchors of its text as ``fingerprint``; an existing column of that name is replaced."""
    return docs.withColumn("fingerprint", anchors(F.col(text_column)))


def written(fingerprint: Column) -> Column:
    """All anchors as text, ``position:hash`` each, by position; the hash is hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(x["position"].cast("string"), F.lit(":"), F.lower(F.hex(x["hash"])))), " ")


def edit_report(pairs: DataFrame) -> DataFrame:
    """How much of each text's fingerprint an edited version and another text share.

    ``pairs`` has ``doc_id``, ``n_chars``, the ``edited`` text, and as arrays the ``fingerprint`` of the
    text and ``next_fingerprint`` of the other. Fingerprints come back as text, and ``edited_matches`` says
    where text and edited text agree. Texts without anchors have an empty fingerprint.
    """
    own, other = F.col("fingerprint"), F.col("edited_anchors")
    pairs = pairs.select("*", anchors(F.col("edited")).alias("edited_anchors"))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        written(own).alias("fingerprint"), written(other).alias("edited_fingerprint"), matches(own, other).alias("edited_matches"),
                        likeness(own, other).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"))
