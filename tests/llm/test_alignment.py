"""Token alignment against a plain version with all pairs of tokens, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from pitwall.llm import alignment

TEXTS = [None, "", "a", " ", "two  spaces\n\nand lines", "the same text", "the same text", "Größe 漢字 🙂 café", "<|endoftext|> and </s>",
         "has ▁ inside", "x" * 3000, "unbelievably tokenized words, 12345.678", "\ttab\0nul"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_tokens(text, paths):
    """(id, start, end) of both tokenizers, or two empty lists."""
    a_coder = tokenizers.Tokenizer.from_file(paths[0])
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    signs = alignment.ByteTokenizer(paths[0]).tokens
    a = [(i, signs[i]) for i in a_coder.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = []
    for i in b_coder.encode(text or ""):
        piece = b_coder.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_coder.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    placed = []
    for side in (a, b):
        at, out = 0, []
        for i, t in side:
            out.append((i, at, at + len(t)))
            at += len(t)
        placed.append(out)
    return placed


def plain_report(texts, paths):
    tokens = [plain_tokens(t, paths) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in tokens]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    report = []
    for (a, b), own in zip(tokens, links):
        cuts, groups, start = sorted({x[2] for x in a} & {y[2] for y in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (a, b)))
            start = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        report.append((len(a), len(b), len(groups), len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), digest))
    return report


@pytest.mark.parametrize("most_sent", [alignment.SENT_KEYS, 0])
def test_alignment_equals_all_pairs(spark, paths, most_sent):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, N_A int").repartition(2)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.alignment_report(docs, *paths, most_sent=most_sent).collect()}
    assert got == dict(enumerate(plain_report(TEXTS, paths)))


def test_no_texts(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(docs, *paths).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_give_the_same_alignment(piece):
    draw = np.random.default_rng(piece)
    a, b = (np.append(np.sort(draw.choice(199, n, replace=False)) + 1, 200) for n in (90, 60))
    b_at, a_at, a_shared, b_shared = alignment.align(a, b, piece)
    assert b_at.tolist() == np.searchsorted(b, a).tolist() and a_at.tolist() == np.searchsorted(a, b).tolist()
    assert a_shared.tolist() == np.isin(a, b).tolist() and b_shared.tolist() == np.isin(b, a).tolist()
    cuts = np.add(*alignment.cut_merge(a, b, piece))
    assert set(np.diff(cuts)[:-1]) <= {piece}
