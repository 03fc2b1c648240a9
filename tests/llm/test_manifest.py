"""The manifest against plain recursive hashing, on small made-up rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pitwall.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, Root int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_digest(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The root of a list of digests, and for each of them its siblings on the way up as (left, right)."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, places):
            first = at // 3 * 3
            way.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], ways


def plain_report(rows, received):
    def place(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0])
    rows = sorted(rows, key=place)
    sources = [list(own) for _, own in groupby(rows, key=lambda r: r[1])]
    trees = [plain_tree([plain_digest(r[:5]) for r in own]) for own in sources]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    report = {}
    for own, (subroot, ways), above in zip(sources, trees, upper):
        for row, way in zip(own, ways):
            folded = plain_digest((*row[:4], received[row[0]]))
            for left, right in way + above:
                folded = sha(left, folded, right)
            report[row[0]] = (plain_digest(row[:5]), subroot, root, sha(*(s for step in way + above for s in step)), folded, folded == root)
    return report


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 730, None: 4, "é": 243, "Z": 1, "": 10}, {f"s{i}": 1 + i % 2 for i in range(250)}])
def test_manifest_equals_plain_hashing(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 37 % 5003, source, "de" if i % 2 else None, i, [None, "", f"tëxt\n{i}", "one line"][i % 4], 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    received = {r[0]: r[4] and r[4].replace("\n", "") for r in rows}
    got = {r["doc_id"]: tuple(r)[1:] for r in manifest.manifest_report(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()}
    assert got == plain_report(rows, received)
    assert {r[0] for r in rows if received[r[0]] != r[4]} == {i for i, r in got.items() if not r[-1]}


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a", None, 1, "x", 0), (5, "a", None, 1, "x", 0), (None, None, None, None, None, None)], SCHEMA)
    checked = manifest.manifest_report(docs, F.col("text"))
    assert [r["verified"] for r in checked.collect()] == [True] * 3
    assert manifest.manifest_report(docs.limit(0), F.col("text")).count() == 0
