"""Finding secrets in texts with a trigram index that says which texts a rule can match at all.

From each rule's regular expression follow the trigrams that every match must
contain, as alternatives of conjunctions. Each batch of texts is one segment
of an inverted index: for every trigram that a rule asks for, the set of texts
that contain it. Intersecting and uniting these postings gives a rule's
candidates, and only those are searched. A rule without mandatory trigrams
searches all texts. Segments are built, used and dropped where the texts are,
so nothing is shuffled and memory does not grow with the corpus.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pitwall.llm.rows import add_columns

_parser = re._parser  # the standard library's own view of a pattern
MOST_ALTERNATIVES = 64


class Rule:
    """A kind of secret: a pattern, and the least length of a match or of one of its groups."""

    def __init__(self, kind: str, pattern: str, shortest: int = 1, group: int = 0, any_case: bool = False):
        self.kind, self.shortest, self.group = kind, shortest, group
        self.find = re.compile(pattern, re.ASCII | (re.IGNORECASE if any_case else 0)).finditer
        self.needs = trigram_query(pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Leftmost non-overlapping matches that are long enough, in code points."""
        return [m.span() for m in self.find(text) if m.end(self.group) - m.start(self.group) >= self.shortest]


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams; every match contains all trigrams of at least one set.

    An empty list means that nothing is known and every text is a candidate.
    """
    runs = [[""]]  # alternatives of texts that follow each other without a gap
    for part in _literal_parts(_parser.parse(pattern)):
        joined = [a + b for a, b in product(runs[-1], part)] if part else []
        if part and len(joined) <= MOST_ALTERNATIVES:
            runs[-1] = joined
        else:
            runs.append(part or [""])
    best: list[set[str]] = []
    for run in runs:
        sets = [{t[i:i + 3].lower() for i in range(len(t) - 2)} for t in run]
        if all(sets) and (not best or min(map(len, sets)) > min(map(len, best))):
            best = sets
    return best


def _literal_parts(parsed) -> list[list[str] | None]:
    """For each element of a parsed pattern, all texts it can match, or None if they are too many."""
    parts: list[list[str] | None] = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            parts.append([chr(value)])
        elif name == "SUBPATTERN":
            parts += _literal_parts(value[-1])
        elif name == "BRANCH":
            options = [_all_texts(option) for option in value[1]]
            parts.append(sum(options, []) if all(options) else None)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            texts = _all_texts(value[2])
            parts.append(["", *texts] if texts else None)
        elif name != "AT":
            parts.append(None)
    return parts


def _all_texts(parsed) -> list[str] | None:
    texts = [""]
    for part in _literal_parts(parsed):
        if part is None or len(texts) * len(part) > MOST_ALTERNATIVES:
            return None
        texts = [a + b for a, b in product(texts, part)]
    return texts


# Kinds of secrets. The first three are always reported; the others add well-known key formats.
BASE_KINDS = ("assign", "access", "hex")


def default_rules() -> list[Rule]:
    """Assignments to secret-looking names, access keys, long hexadecimal runs, and common token formats."""
    return [
        Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, any_case=True),
        Rule("access", r"AKIA[A-Z0-9]+", 16),
        Rule("hex", r"[0-9a-f]{32,}", 32),
        Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
        Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
        Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
        Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
        Rule("url_login", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
    ]


def candidates(texts: list[str], rules: list[Rule]) -> list[list[int]]:
    """For each rule, the positions of the texts it may match, from this segment's postings.

    Postings are whole numbers with one bit for each text.
    """
    asked = {t for rule in rules for needed in rule.needs for t in needed}
    postings = dict.fromkeys(asked, 0)
    for i, text in enumerate(texts):
        folded = text.lower()
        for trigram in asked:
            if trigram in folded:
                postings[trigram] |= 1 << i
    everything = (1 << len(texts)) - 1
    found = []
    for rule in rules:
        hits = 0 if rule.needs else everything
        for needed in rule.needs:
            all_of = everything
            for trigram in needed:
                all_of &= postings[trigram]
            hits |= all_of
        found.append([i for i, bit in enumerate(reversed(bin(hits)[2:])) if bit == "1"])
    return found


SECRETS = StructType([StructField("secrets", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])))])
SEGMENT_TEXTS = 512


def find_secrets(docs: DataFrame, text_column: str = "text", rules=default_rules) -> DataFrame:
    """Every row with ``secrets``: kind, start and end (exclusive, in code points) of each match.

    Spans are ordered by start, then by the order of the rules. Spans of
    different kinds may overlap. NULL and empty texts have none; an existing
    column ``secrets`` is replaced.
    """
    def make():
        known = rules()

        def compute(texts):
            out = []
            for first in range(0, len(texts), SEGMENT_TEXTS):
                segment = [t or "" for t in texts[first:first + SEGMENT_TEXTS]]
                spans = [[] for _ in segment]
                for order, (rule, hits) in enumerate(zip(known, candidates(segment, known))):
                    for i in hits:
                        spans[i] += [(start, order, end) for start, end in rule.spans(segment[i])]
                out += [([{"kind": known[o].kind, "start": s, "end": e} for s, o, e in sorted(found)],) for found in spans]
            return out
        return compute

    return add_columns(docs, [text_column], SECRETS, make)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans, for every document."""
    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
