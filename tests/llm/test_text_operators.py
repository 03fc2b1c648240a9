"""The text operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import datetime
import random
import re
import warnings
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm import chat, decontaminate, fuzzy_lines, mixture, ngram_join, pseudonyms, secrets, shards, syncmers, toxicity
from pitwall.llm.rows import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "one", "one two", "é ü 漢字", "same text here", "same text here", "long " * 5000]


def made_up_words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def table(spark, texts, **extra):
    df = spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}", None) for i, t in enumerate(texts)], SCHEMA)
    return df.withColumns({k: F.lit(v) for k, v in extra.items()})


def texts_by_id(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


# Benchmark passages

def brute_hits(text, items, window=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == w[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(own), len(hit), len(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_passages_equal_brute_force(spark, block_bytes):
    passage = made_up_words(1, 30)
    items = [(1, " ".join(passage)), (2, "Short ONE"), (3, None), (4, ""), (4, "a b a b a b a b a b a b"), (5, " ".join(passage[5:16]))]
    texts = [*ODD_TEXTS, "x " + "-".join(passage[3:20]).upper() + " y", "a b " * 9, "a short one! short one", " ".join(passage[:9])]
    found = decontaminate.find_passages(table(spark, texts, N_WORDS=7), spark.createDataFrame(items, "item_id long, text string"),
                                        block_bytes=block_bytes)
    got = {r["doc_id"]: (r["n_words"], r["hit"], len(r["benchmark_items"])) for r in found.withColumn("hit", decontaminate.covered_words()).collect()}
    assert got == {i: brute_hits(t, items) for i, t in enumerate(texts)}


def test_no_benchmark_leaves_all_and_clashing_columns_stay(spark):
    docs = table(spark, ODD_TEXTS, n_words=7)
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert left.columns == docs.columns and left.exceptAll(docs).isEmpty() and left.count() == len(ODD_TEXTS)


# Similar documents

def brute_groups(texts):
    def grams(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_groups_equal_brute_force(spark):
    draw, texts = random.Random(5), list(ODD_TEXTS)
    for seed in range(6):
        words = made_up_words(seed, 120)
        for _ in range(12):  # copies with up to seven changed words: some linked directly, some by chains, some not
            copy = list(words)
            for _ in range(draw.randint(0, 7)):
                copy[draw.randrange(len(copy))] = "changed" + str(draw.random())
            texts.append(" ".join(copy))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(table(spark, texts)).collect()}
    assert got == brute_groups(texts)
    kept = ngram_join.keep_one_per_group(table(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in got.values()}


def test_pieces_of_a_batch_are_small_and_keep_all_rows():
    texts = ["x" * 1000] * 50 + ["y" * 9000] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    found = list(pieces([batch, batch.slice(0, 0)], 10_000))
    assert [t for piece in found for t in piece["text"].to_pylist()] == texts
    assert max(piece.nbytes for piece in found) < 20_000


def test_similar_groups_of_an_empty_table(spark):
    assert ngram_join.similar_groups(table(spark, ["x"]).limit(0)).count() == 0


# Repeated lines

def test_repeated_lines(spark):
    line = " ".join(made_up_words(3, 60))
    near = line.replace(line.split()[30], "other", 1)
    docs = table(spark, [f"first\n{line}\n\nend", f"{near}\nsecond", None, "", "first\n\n\nthird\nthird", "漢"], n_dropped_lines=9)
    out = texts_by_id(fuzzy_lines.drop_repeated_lines(docs))
    assert out == {0: f"first\n{line}\n\nend", 1: "second", 2: None, 3: "", 4: "\n\nthird", 5: "漢"}


def test_short_lines_that_differ_in_a_character_or_number_repeat(spark):
    texts = ["Copyright (c) 2019 The Example Authors", "Copyright (c) 2021 The Example Authors", "Please read the manual first.",
             "Please read the manual first!", "Please write the report today.", "Copyright law is a broad field of study"]
    out = texts_by_id(fuzzy_lines.drop_repeated_lines(table(spark, texts)))
    assert out == {0: texts[0], 1: "", 2: texts[2], 3: "", 4: texts[4], 5: texts[5]}


def test_similar_lines_meet_within_a_family_of_less_similar_ones(spark):
    def letters(seed, n):
        return "".join(random.Random(str(seed)).choices("abcdefghijklmnopqrstuvwxyz", k=n))

    def shingles(line):
        return {line[i:i + fuzzy_lines.SHINGLE_CHARS] for i in range(len(line) - fuzzy_lines.SHINGLE_CHARS + 1)}

    def likeness(a, b):
        return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    stem, lines = letters("stem", 500), []
    for i in range(60):  # all share the stem; lines 2 i and 2 i + 1 also share a part of the rest
        rest = letters(i, 70)
        lines += [stem + rest, stem + rest[:24] + letters(-i - 1, 46)]
    assert likeness(lines[0], lines[1]) > 0.8 > likeness(lines[0], lines[2]) > 0.76
    docs = table(spark, lines)
    keys = {r["key"]: r["doc_id"] for r in fuzzy_lines.lines_of(docs).collect()}
    component = {keys[r["node"]]: r["component"] for r in fuzzy_lines.similar_lines(docs).collect()}
    linked = sum(2 * i in component and component[2 * i] == component.get(2 * i + 1) for i in range(60))
    assert linked >= 0.97 * 60 and len(set(component.values())) == linked


def test_documents_are_cut_into_lines_once(spark, monkeypatch):
    cut, lines_of = [], fuzzy_lines.lines_of
    monkeypatch.setattr(fuzzy_lines, "lines_of", lambda docs: cut.append(docs) or lines_of(docs))
    assert texts_by_id(fuzzy_lines.drop_repeated_lines(table(spark, ["a line", "a line", "another"]))) == {0: "a line", 1: "", 2: "another"}
    assert len(cut) == 1


def test_lines_of_too_different_length_are_not_compared(spark):
    rows = spark.createDataFrame([((1, 5, 5, 80), (2, 5, 5, 100)), ((1, 5, 5, 79), (2, 5, 5, 100)), ((1, 5, 5, 100), (2, 5, 5, 79))],
                                 "x struct<key:long,low_bits:long,high_bits:long,size:int>, y struct<key:long,low_bits:long,high_bits:long,size:int>")
    assert [r[0] for r in rows.select(fuzzy_lines.alike("x", "y")).collect()] == [True, False, False]


def test_lines_that_quote_a_passage_but_miss_the_similarity_are_not_compared_in_full(spark, monkeypatch):
    draw, compared, verified = random.Random(4), [], fuzzy_lines.verified
    passage, *own = ("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=k)) for k in [430] + [70] * 40)
    monkeypatch.setattr(fuzzy_lines, "verified", lambda pairs, lines: compared.append(pairs.distinct().count()) or verified(pairs, lines))
    assert fuzzy_lines.similar_lines(table(spark, [passage + rest for rest in own])).count() == 0
    assert compared[1] <= 40  # of 780 pairs


def test_lines_differ_in_at_most_as_many_parities_as_sequences():
    lines = [" ".join(made_up_words(seed, 20) + made_up_words(9, n)) for seed in range(6) for n in (0, 40, 400)] + ["a", "", "aaaaaa", "aaaaaaaa"]
    words = fuzzy_lines.parities(lines).view(np.uint64)
    for i, a in enumerate(lines):
        for j, b in enumerate(lines):
            x, y = (Counter(line.ljust(3, "\0")[k:k + 3] for k in range(max(len(line), 3) - 2)) for line in (a, b))
            assert np.bitwise_count(words[i] ^ words[j]).sum() <= ((x - y) + (y - x)).total()


def test_lines_of_families_equal_an_all_pairs_comparison(spark):
    draw, lines = random.Random(8), []
    for seed in range(5):  # copies with a few changed words of lines of 6 to 90 words: some are similar, some not quite
        words = made_up_words(seed, (6, 12, 25, 50, 90)[seed])
        for _ in range(25):
            copy = list(words)
            for _ in range(draw.randint(0, max(2, len(words) // 5))):
                copy[draw.randrange(len(copy))] = made_up_words(draw.randrange(10 ** 6), 1)[0]
            lines.append(" ".join(copy))
    lines = sorted(set(lines))
    group = list(range(len(lines)))
    for i, j in ((i, j) for i in range(len(lines)) for j in range(i)):
        if fuzzy_lines.likeness(lines[i], lines[j]) >= fuzzy_lines.SIMILARITY:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    kept = [i for i, t in texts_by_id(fuzzy_lines.drop_repeated_lines(table(spark, lines))).items() if t]
    expected = sorted(set(group))
    assert set(expected) <= set(kept) and len(kept) <= 1.03 * len(expected)


# Secrets

def test_secrets_equal_full_scan(spark):
    # Made-up credentials.
    texts = [*ODD_TEXTS, "PassWord = 'abcd1234' token: secret: abcdefgh", "AKIA" + "Z" * 12 + " AKIAX", "f" * 31, "é" + "0a" * 20,
             "api_key=short", "apikey:\"long-enough\"", "-----BEGIN RSA PRIVATE KEY-----", "https://me:pass@host"]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.find_secrets(table(spark, texts)).collect()}
    rules = secrets.default_rules()
    for i, text in enumerate(texts):
        spans = sorted((a, o, b, r.kind) for o, r in enumerate(rules) for a, b in r.spans(text or ""))
        assert got[i] == [(kind, a, b) for a, _, b, kind in spans]
    assert sum(map(len, got.values())) == 6


def test_long_tokens_in_addresses_are_found():
    # Made-up tokens.
    rule = next(r for r in secrets.default_rules() if r.kind == "url_login")
    assert all(rule.spans(f"https://{login}@host/x.git") for login in ("me:" + "t0" * 47, "t0" * 47 + ":none"))


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert {frozenset(s) for s in secrets.trigram_query("(abcd|xy?z)=")} == {
        frozenset({"abc", "bcd", "cd="}), frozenset({"xyz", "yz="}), frozenset({"xz="})}


# Chats

def test_chat_round_trip(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|user|>", "<\\/s> \\", "<|", "", None, "a<\n<<SYS>>", "plain"]
    turns = [(1, i, "assistant" if i % 2 else "us|er", t) for i, t in enumerate(texts)]
    done = chat.read_back(chat.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).first()
    assert [(t["role"], t["text"]) for t in done["turns"]] == [(r, t or "") for _, _, r, t in turns]
    learned = [done["formatted"][s["start"]:s["end"]] for s in done["loss_spans"]]
    assert len(learned) == 4 and "</s>" not in done["formatted"] and "[INST]" not in done["formatted"]


def test_events_fold_to_final_messages(spark):
    # Made-up event log.
    events = [(1, 0, 0, "user", "message", "Hi"), (1, 1, 1, "assistant", "delta", "lost"), (1, 2, 1, "assistant", "regenerate", None),
              (1, 3, 1, "assistant", "delta", "Hel"), (1, 4, 1, "assistant", "delta", "lo"), (1, 4, 1, "assistant", "delta", "lo"),
              (1, 5, 0, "user", "edit", "Hey"), (1, 6, 0, "user", "seen", "x")]
    out = chat.fold_events(spark.createDataFrame(events, "conv_id long, seq long, turn long, role string, kind string, piece string"))
    assert {(r["turn"], r["role"], r["text"]) for r in out.collect()} == {(0, "user", "Hey"), (1, "assistant", "Hello")}


# Pseudonyms

def test_permutations_are_one_to_one(spark):
    n = spark.range(35 * 20).select(pseudonyms.permute_number(F.col("id"), 35, 20, "key").alias("n"))
    assert {r["n"] for r in n.collect()} == set(range(700))
    t = spark.range(1000).select(pseudonyms.permute_text(F.format_string("%03d", "id"), "key").alias("t"))
    assert {r["t"] for r in t.collect()} == {f"{i:03d}" for i in range(1000)}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the second card number fails its check.
    texts = ["card 4111111111111111, born 1980-02-29", "again 4111 1111 1111 1111 and 4111111111111111", "4111111111111112 v1.2.3",
             "ann.b7@mail.example.com at 10.0.255.1, +1 (555) 555-0100", *ODD_TEXTS]
    out = texts_by_id(pseudonyms.pseudonymize(table(spark, texts, n_pseudonyms=5), "key"))
    card = re.search(r"card (\d{16}), born (\S+)", out[0])
    assert card[1] != "4111111111111111" and card[1] in out[1] and datetime.date.fromisoformat(card[2])
    digits = [int(d) for d in card[1]]
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    assert out[2] == texts[2]
    assert re.fullmatch(r"[a-z]{3}\.[a-z]\d@mail\.example\.com at \d+\.\d+\.\d+\.\d+, \+1 \(\d{3}\) \d{3}-\d{4}", out[3]) and out[3] != texts[3]
    assert [out[i + 4] for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Made-up card details around a well-known test number.
    texts = ["4111 1111 1111 1111 123", "4111 1111 1111 1111 12/25", "4111-1111-1111-1111", "77 4111 1111 1111 1111"]
    out = texts_by_id(pseudonyms.pseudonymize(table(spark, texts), "key"))
    cards = [re.fullmatch(p, out[i])[1] for i, p in enumerate([r"(.{19}) 123", r"(.{19}) 12/25", r"(.{19})", r"77 (.{19})"])]
    assert "1111 1111" not in " ".join(cards) and cards[0] == cards[1] == cards[3]


def test_dates_and_telephone_numbers_of_other_countries(spark):
    # Made-up birth dates and numbers.
    texts = ["31.12.1980", "12/31/1980", "1.2.1980", "+44 20 7946 0958", "01 23 45 67 89", "+49 (30) 1234567", "31.02.1980"]
    out = texts_by_id(pseudonyms.pseudonymize(table(spark, texts), "key"))
    assert all(out[i] != t for i, t in enumerate(texts[:6])) and out[6] == texts[6]
    german, american = (datetime.datetime.strptime(out[i], f) for i, f in enumerate(["%d.%m.%Y", "%m/%d/%Y"]))
    assert german == american and german.day > 12 and datetime.datetime.strptime(out[2], "%d.%m.%Y").day <= 12
    assert out[3].startswith("+44 ") and re.sub(r"\d", "0", out[5]) == "+00 (00) 0000000"


def test_one_value_in_several_spellings_stays_linked(spark):
    # Made-up details around a well-known test number.
    texts = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "order 20241231 4111 1111 1111 1111", "12 34 56 78 4111 1111 1111 1111",
             "4111 1111 1111 1111 5500 0000 0000 0004", "1980-02-29", "29.02.1980", "29/02/1980", "+44 20 7946 0958", "+44 2079460958"]
    out = [t for _, t in sorted(texts_by_id(pseudonyms.pseudonymize(table(spark, texts), "key")).items())]
    cards = {re.sub(r"\D", "", t)[-16:] for t in out[:5]} | {re.sub(r"\D", "", out[5])[:16]}
    assert len(cards) == 1 and cards != {"4" + "1" * 15} and out[3].startswith("order 20241231 ") and out[4].startswith("12 34 56 78 ")
    assert "5500" not in out[5] and [re.sub(r"\d", "0", t) for t in out] == [re.sub(r"\d", "0", t) for t in texts]
    dates = {tuple(sorted(re.findall(r"\d+", t))) for t in out[6:9]}
    assert len(dates) == 1 and dates != {("02", "1980", "29")}
    assert out[9].replace(" ", "") == out[10].replace(" ", "")


def test_pseudonyms_are_the_same_in_every_run(spark):
    values = spark.createDataFrame([("4111 1111 1111 1111",), ("ann.b7@mail.example.com",), ("10.0.255.1",), ("1980-02-29",)], "v string")  # made up
    first, second = ([r[0] for r in values.select(pseudonyms.pseudonym(F.col("v"), "key")).collect()] for _ in range(2))
    assert first == second


def test_pseudonyms_need_a_key(spark):
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(table(spark, ["x"]), "")


# Fingerprints

FINGERPRINTS = ", ".join(f"{c} array<struct<position: int, hash: bigint>>" for c in "ab")


def test_fingerprints(spark):
    words = made_up_words(9, 300)
    texts = [" ".join(words), " ".join(words), " ".join([*words[:200], *made_up_words(8, 100)]), " ".join(made_up_words(7, 300)), *ODD_TEXTS]
    prints = {r["doc_id"]: r["fingerprint"] for r in syncmers.add_fingerprint(table(spark, texts)).collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] == [] and prints[7]
    pairs = spark.createDataFrame([(prints[0], prints[i]) for i in (1, 2, 3)], FINGERPRINTS)
    same, edited, other = (r[0] for r in pairs.select(syncmers.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.3 < edited < 0.7 and other < 0.1


def test_a_short_passage_is_found_in_long_texts(spark):
    passage = made_up_words(1, 40)
    texts = [" ".join([*made_up_words(2, 3000), *passage, *made_up_words(3, 3000)]), " ".join([*made_up_words(4, 5000), *passage])]
    a, b = (r["fingerprint"] for r in syncmers.add_fingerprint(table(spark, texts)).orderBy("doc_id").collect())
    row = spark.createDataFrame([(a, b)], FINGERPRINTS).select(
        syncmers.matches(F.col("a"), F.col("b")).alias("found"), syncmers.likeness(F.col("a"), F.col("b")).alias("likeness")).first()
    shifts = Counter(m["other"] - m["position"] for m in row["found"])
    assert shifts.most_common(1)[0][1] >= 8 and row["likeness"] > 0


def test_an_insertion_changes_few_anchors_of_a_text_without_spaces(spark):
    text = "".join(random.Random(6).choices([chr(c) for c in range(0x4E00, 0x5200)], k=3000))
    a, b = (r["fingerprint"] for r in syncmers.add_fingerprint(table(spark, [text, text[:5] + "x" + text[5:]])).orderBy("doc_id").collect())
    assert spark.createDataFrame([(a, b)], FINGERPRINTS).select(syncmers.likeness(F.col("a"), F.col("b"))).first()[0] > 0.98


def test_written_fingerprints_are_equal_for_equal_texts(spark):
    texts = ["the same words stand in both of these texts", "the same words stand in both of these texts", "other words", None]
    docs = syncmers.add_fingerprint(table(spark, texts)).select(
        "doc_id", F.length("text").alias("n_chars"), F.coalesce("text", F.lit("")).alias("edited"), "fingerprint", F.col("fingerprint").alias("next_fingerprint"))
    report = syncmers.edit_report(docs)
    assert {c: t for c, t in report.dtypes if "fingerprint" in c} == {"fingerprint": "string", "edited_fingerprint": "string"}
    rows = {r["doc_id"]: r for r in report.collect()}
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] == rows[1]["edited_fingerprint"] != rows[2]["fingerprint"] and rows[3]["fingerprint"] == ""
    assert re.fullmatch(r"\d+:[0-9a-f]+( \d+:[0-9a-f]+)*", rows[0]["fingerprint"]) and rows[0]["near_edited"] == 1
    assert syncmers.edit_report(docs.limit(0)).count() == 0


# Shards

def test_shards_are_contiguous_and_balanced(spark):
    texts = [*ODD_TEXTS, *("x" * (i % 50) for i in range(400))]
    rows = shards.shard_report(table(spark, texts[8:] + texts[:8]), 4).orderBy("doc_id").collect()
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    rows = shards.shard_report(table(spark, texts[9:]), 4).orderBy("doc_id").collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * 51
    for s in range(4):
        assert [r["slot"] for r in rows if r["shard"] == s] == list(range(sum(r["shard"] == s for r in rows)))
    assert shards.add_shard(table(spark, texts[9:]), 4).orderBy("doc_id").select("shard").collect() == [(r["shard"],) for r in rows]
    assert shards.shard_report(table(spark, ["x"]).limit(0)).count() == shards.add_shard(table(spark, ["x"]).limit(0)).count() == 0


# Mixture

def test_mixture_reaches_its_targets(spark):
    texts = [f"word {'licence ' if i % 7 == 0 else ''}{i}" for i in range(600)]
    docs = table(spark, texts, probability=3)
    rows = mixture.mixture_report(docs, budget=0.5, exponent=0.0).collect()
    share = {}
    for r in rows:
        share[r["source"]] = share.get(r["source"], 0) + r["tokens"] * r["probability"] * r["repeat"]
    assert max(share.values()) / min(share.values()) < 1.01
    drawn = mixture.sample_mixture(docs, budget=0.5, exponent=0.0)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == {r["doc_id"] for r in rows if r["sampled"]}
    assert mixture.sample_mixture(docs.limit(0)).count() == 0


def test_all_margins_are_fitted_or_a_warning_tells(spark):
    columns = "cell_source string, cell_lang string, cell_topic string, tokens long"
    fitting = [("a", "en", "x", 90), ("a", "de", "y", 20), ("b", "en", "y", 30), ("b", "de", "x", 60), ("a", "en", "y", 5)]
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        fitted = mixture.fit_weights(mixture.tempered_targets(spark.createDataFrame(fitting, columns), 0.7))
    assert mixture.largest_gap(fitted) < 1e-3
    # "de" comes only from "b", and "b" has nothing else, but equal shares of three languages ask for a third of the tokens
    apart = [("a", "en", "x", 90), ("a", "fr", "x", 90), ("b", "de", "x", 10)]
    with pytest.warns(UserWarning, match="contradict"):
        missed = mixture.fit_weights(mixture.tempered_targets(spark.createDataFrame(apart, columns), 0.0))
    assert mixture.largest_gap(missed) > 0.1


def test_drawn_documents_have_the_target_shares(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(made_up_words(i, 10)), draw.choices(["en", "de", "fr"], [7, 2, 1])[0],
             "large" if i % 3 == 0 else f"s{i % 20}", None) for i in range(3000)]
    drawn = mixture.sample_mixture(spark.createDataFrame(rows, SCHEMA)).collect()
    assert abs(len(drawn) / len(rows) - 0.9) < 0.02
    for column in (2, 3):
        have, got = Counter(r[column] for r in rows), Counter(r[column] for r in drawn)  # all texts are equally long
        whole = sum(n ** 0.7 for n in have.values())
        assert all(abs(got[k] / len(drawn) - n ** 0.7 / whole) < 0.02 for k, n in have.items())


# Toxicity

def test_toxicity_learns_insults_and_not_groups(spark):
    # Made-up labelled sentences; toxic ones name one group more often than neutral ones do.
    draw, texts, labels = random.Random(2), [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = draw.choice(["muslims"] * 3 + ["christians"] if toxic else ["christians"] * 3 + ["muslims"])
        texts.append(" ".join([*made_up_words(i, 20), group, *(["vilething"] if toxic else [])]))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = table(spark, texts, toxicity="own")
    scored = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.97 * len(scored)
    gaps = []
    for penalty in (0.0, 50.0):
        weights = toxicity.train_toxicity(docs, labels, swap_penalty=penalty).weights
        gaps.append(abs(weights.get("muslims", 0) - weights.get("christians", 0)))
    assert gaps[1] < gaps[0] / 2
    model = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.remove_toxic(table(spark, ODD_TEXTS, toxicity="own"), model, 0.6).count() == len(ODD_TEXTS)
