"""Aligning the tokens of two tokenizers on the same texts.

Each tokenizer cuts a text's bytes at its own places. Merging both lists of
ends shows which tokens overlap, and where both cut they close a group of
tokens that cover the same bytes. The merge is split into pieces of equal work: a
binary search along a diagonal of the merge finds how many ends of either list
come before a piece, so pieces need nothing of each other; a group that spans
pieces is closed when their flags are put together.

How often two token ids overlap in the whole corpus says which token of one
vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus_values import SENT_KEYS, add_key_sums, count_keys, slices
from pitwall.llm.rows import store

PIECE = 1 << 15  # ends that one piece merges
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how byte-level vocabularies cut words
WIDTH = 8  # characters for a written id and the mark after it


class ByteTokenizer:
    """A byte-level vocabulary from its JSON file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        # In such files each byte is written as one character: printable ones as themselves, the others from U+0100 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["id"] for t in model["added_tokens"]}
        self.tokens = {i: bytes(byte_of[c] for c in text) for text, i in model["model"]["vocab"].items() if i not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.tokens.items()}, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it."""
        return [self.coder.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) for t in texts]


class PieceTokenizer:
    """A vocabulary of text pieces with single bytes for the rest; it puts a space before each text itself."""

    def __init__(self, path: str):
        self.coder = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.tokens = {i: bytes([int(p[3:5], 16)]) if self.coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it."""
        return [np.array(ids, np.int64) for ids in self.coder.encode(texts, num_threads=1)]


def cut_merge(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` come before each piece of their merge, equal ones of ``a`` first.

    Searches all diagonals at once: on a diagonal the two numbers add up to the work before it.
    """
    work = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(work - len(b), 0), np.minimum(work, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(work - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, work - low


def align(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For two ascending lists of token ends with the same last end: what lies where, and where both end.

    Returns for each token of ``a`` the token of ``b`` that holds its last byte, the same for
    ``b``, and for each token whether one of the other list ends with it.
    """
    b_at, a_at = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    a_cuts, b_cuts = cut_merge(a, b, piece)
    for i, i_end, j, j_end in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:]):
        b_at[i:i_end] = j + np.searchsorted(b[j:j_end], a[i:i_end])
        a_at[j:j_end] = i + np.searchsorted(a[i:i_end], b[j:j_end])
    a_shared = b[b_at] == a  # the equal end of b may be the first of the next piece
    b_shared = np.zeros(len(b), bool)
    b_shared[b_at[a_shared]] = True
    a_at[b_at[a_shared]] = np.flatnonzero(a_shared)
    return b_at, a_at, a_shared, b_shared


def _written(ids: int, last: str) -> np.ndarray:
    """Decimal text of every id below ``ids``, first followed by a comma each, then by ``last``; NULs fill up."""
    return np.array([f"{i}{mark}" for mark in (",", last) for i in range(ids)], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)


def _byte_lengths(coder: ByteTokenizer | PieceTokenizer) -> np.ndarray:
    return np.array([len(coder.tokens.get(i, b"")) for i in range(max(coder.tokens) + 1)])


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, piece: int = PIECE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``links``.

    ``links`` packs one 64-bit number for each two tokens that overlap: the id in vocabulary b
    times 2^32, plus the id in vocabulary a. The digest is of all groups as ``a1,a2|b1;a3|b2,b3``.
    Texts that are NULL or empty, or that a tokenizer does not give back byte for byte, have
    no tokens. Only ``doc_id`` and ``text`` are read; repeated rows give repeated results.
    """
    def run(batches):
        coders = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        lengths = [_byte_lengths(c) for c in coders]
        written = [_written(len(size), mark) for size, mark in zip(lengths, "|;")]
        for batch in batches:
            for part in slices(batch, ["text"]):
                texts = part["text"].to_pylist()
                sides = [[np.empty(0, np.int64)] * len(texts) for _ in coders]
                given = [i for i, t in enumerate(texts) if t]
                for i, *ids in zip(given, *(c.encode([texts[i] for i in given]) for c in coders)):
                    whole = (" " + texts[i]).encode("utf-8", "replace")
                    if all(b"".join(map(c.tokens.__getitem__, own.tolist())) == whole for c, own in zip(coders, ids)):
                        sides[0][i], sides[1][i] = ids
                yield _aligned(part["doc_id"], sides, lengths, written, piece)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")


def _aligned(doc_ids: pa.Array, sides: list[list[np.ndarray]], lengths: list[np.ndarray], written: list[np.ndarray],
             piece: int) -> pa.RecordBatch:
    """One output row per text, from its ids by both tokenizers."""
    n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in sides)
    a, b = (np.concatenate(side) for side in sides)
    b_at, a_at, a_shared, b_shared = align(np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b]), piece)

    # A link for each end of a, and for each end of b where a has none; those of one text stand together.
    a_owner, b_owner = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
    links = np.concatenate([b[b_at] << 32 | a, (b << 32 | a[a_at])[~b_shared]])
    owner = np.concatenate([a_owner, b_owner[~b_shared]])
    links = links[np.argsort(owner, kind="stable")]
    n_links, n_groups = np.bincount(owner, minlength=len(n_a)), np.bincount(a_owner[a_shared], minlength=len(n_a))

    # Tokens in writing order: each group's tokens of a, then those of b.
    a_group, b_group = np.cumsum(a_shared) - a_shared, np.cumsum(b_shared) - b_shared
    a_before, b_before = np.append(0, np.flatnonzero(a_shared) + 1), np.append(0, np.flatnonzero(b_shared) + 1)
    text = np.empty((len(a) + len(b), WIDTH), np.uint8)
    text[np.arange(len(a)) + b_before[a_group]] = written[0][a + a_shared * len(lengths[0])]
    text[np.arange(len(b)) + a_before[b_group + 1]] = written[1][b + b_shared * len(lengths[1])]
    ends = np.append(0, np.cumsum(n_a + n_b))
    digests = [hashlib.sha256(text[i:end][text[i:end] > 0][:-1]).hexdigest() if i < end else "" for i, end in zip(ends, ends[1:])]

    offsets = (np.append(0, np.cumsum(n_links)) * links.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(n_a), [None, pa.py_buffer(offsets), pa.py_buffer(links)])
    return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, (n_a, n_b, n_groups, n_links, digests)), packed],
                                      names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(key, n, is_best) for each pair of ids that overlap: how often, and whether no other partner of the b id does so more often."""
    def run(batches):
        return count_keys((np.frombuffer(part, np.int64), 1) for batch in batches for part in batch["links"].to_pylist())
    counts = store(aligned.select("links").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "link-counts")
    b = F.shiftright("key", 32)
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))  # no more rows than the vocabulary has ids
    return counts.join(F.broadcast(most), b == F.col("b")).select("key", "n", (F.col("n") == F.col("most")).alias("is_best"))


def alignment_report(docs: DataFrame, byte_path: str, piece_path: str, most_sent: int = SENT_KEYS) -> DataFrame:
    """How both tokenizers cut each text, and how well its links agree with those of the whole corpus.

    ``n_best`` counts links to the a id that overlaps the b id most often in the corpus (ties
    included); ``count_sum`` adds up, over all links, how often the corpus has them. See ``align_texts``.
    """
    aligned = store(align_texts(docs, byte_path, piece_path), "token-links", "zstd")
    table = store(link_counts(aligned).select("key", "n", F.col("is_best").cast("double").alias("n_best"), F.col("n").cast("double").alias("count_sum")),
                  "link-values")

    def keys_of(links):
        return np.frombuffer(b"".join(links), np.int64), np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])

    summed = add_key_sums(aligned, ["links"], keys_of, table, most_sent)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("n_best").cast("long"), F.col("count_sum").cast("long"), "groups_sha256")
