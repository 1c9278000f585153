"""Corpus jobs against plain-Python versions on small rows, odd ones included.  All texts are made up."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from keystone.llm import (
    byte_bpe, chat, license_scan, merkle, ngram_join, packing, pii, repeated_windows, toxicity, vector_search,
)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "a", "It's  'twas\n\n we'll  see　it 123 ½ été 🙂!!", "x" * 3000, "the cat sat on the mat " * 40,
    "the cat sat on the mat " * 40, "<|endoftext|> \t\r\n", "one two three four five six seven eight nine ten " * 3,
]


@pytest.fixture()
def docs(spark):
    """Documents with a column that clashes with names the jobs use."""
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def vocabulary(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_a_reference_tokenizer_and_decodes(spark, docs):
    ranks = {p: i for i, p in enumerate(byte_bpe.read_ranks(vocabulary()))}
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(spark, vocabulary())
    rows = docs.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids"))).collect()
    for r in rows:
        assert r["ids"] == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")
    assert docs.limit(0).select(bpe.encode(F.col("text"))).collect() == []


def test_chat_examples_read_back(spark):
    control = "<|im_end|><|im_start|>assistant \\<|ok"
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, None, None), (2, 0, "assistant", "")]
    examples = chat.prefix_target_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 3
    read = examples.select("conv_id", "is_last", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss_text(examples).alias("loss"))
    whole = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in read.where("is_last").collect()}
    assert whole == {1: [("user", control), ("assistant", control), ("", "")], 2: [("assistant", "")]}
    assert sorted(r["loss"] for r in read.where("conv_id = 1").collect()) == ["", control]


def test_fingerprints_tell_equal_and_edited_texts(spark, docs):
    trees = docs.select("doc_id", "text", merkle.merkle_tree(F.col("text")).alias("a"))
    other = F.concat(F.lit("New start. "), F.coalesce("text", F.lit("")))
    rows = trees.withColumn("b", merkle.merkle_tree(other)).select(
        "text", merkle.fingerprint(F.col("a")).alias("print"), merkle.likeness(F.col("a"), F.col("a")).alias("same"),
        merkle.likeness(F.col("a"), F.col("b")).alias("edited"), merkle.changed_paragraphs(F.col("b"), F.col("a")).alias("changed"),
    ).collect()
    prints = {}
    for r in rows:
        assert prints.setdefault(r["text"] or "", r["print"]) == r["print"]
        assert r["same"] == 1 and 0 <= r["edited"] < 1 and 0 in r["changed"]
    assert len(set(prints.values())) == len(prints)


def test_packing_places_every_token_once(docs):
    placed = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), capacity=64)
    rows = placed.collect()
    for doc_id in range(len(TEXTS)):
        own = sorted((r["start"], r["length"], r["doc_tokens"]) for r in rows if r["doc_id"] == doc_id)
        assert [s for s, *_ in own] == list(np.cumsum([0, *(n for _, n, _ in own)])[:-1])
        assert sum(n for _, n, _ in own) == own[0][2]
    for s in packing.build_sequences(placed, 64).collect():
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == s["sequence_id"])
        assert [o for o, _ in inside] == list(np.cumsum([0, *(n for _, n in inside)])[:-1])
        assert len(s["ids"]) == 64 or s["n_tokens"] & (s["n_tokens"] - 1) == 0


def test_exact_personal_data_equals_plain_patterns():
    text = "a.b@c.de x@y +1 (212) 555-0100 4111 1111 1111 1111, 1.2.3.4 300.1.1.1 +1 (212) 555-0100 4111111111111111 é@b.c"
    spans = [(k, text[a:b]) for k, a, b in pii.exact_spans(text)]
    assert spans[:2] == [("email", "a.b@c.de"), ("ip", "1.2.3.4")]
    assert pii.exact_spans("") == [] and pii.exact_spans("1" * 50_000) == []
    assert [s[0] for s in pii.exact_spans("0" * 5_000 + ".1.1.1")] == ["ip"]


#: What counts as each kind, as plain patterns.
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(re.sub("[^0-9]", "", t)) <= 19 and luhn(re.sub("[^0-9]", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_exact_personal_data_equals_brute_force():
    random = np.random.default_rng(11)
    parts = ["a", "@", ".", "-", "+", " ", "(", ")", "1", "25", "255", "4111 1111 1111 1111", "4111111111111111", "b.c", "é", "\n", "1.2.3.4"]
    for _ in range(5_000):
        text = "".join(random.choice(parts, random.integers(1, 25)))
        plain = [(k, *m.span()) for k, (p, fits) in PERSONAL.items() for m in re.finditer(p, text) if fits(m[0])]
        assert pii.exact_spans(text) == plain, text


def test_votes_add_secrets_and_crowded_numbers(spark):
    rows = [(i, f"word password=ab12cd34ef56gh{i:02d} end +1 (212) 555-01{i:02d} 4111111111111111") for i in range(30)]
    docs = spark.createDataFrame([*rows, (98, ""), (99, None)], "doc_id long, text string")
    out = docs.select("text", pii.redact(F.col("text"), pii.fit(docs)).alias("clean")).collect()
    assert out[0]["clean"] == "word password=<secret> end <phone> <card>"
    assert out[-1]["clean"] is None and out[-2]["clean"] == ""


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 500, 300)]
    texts = list(TEXTS)
    for edits in (0, 1, 3, 5, 6, 7, 8, 12, 30) * 4:
        words = list(base)
        for i in random.integers(0, len(words), edits):
            words[i] = f"e{random.integers(0, 10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_repeated_windows_equal_brute_force(spark, docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        windows = [raw[j : j + 50] for j in range(len(raw) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen.update(windows)
        expected[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_windows.remove_repeats(docs).collect()}
    assert got == expected


@pytest.mark.parametrize("common", [0, 3, 1_000])
def test_a_passage_that_many_documents_quote(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_windows, "COMMON", common)
    random = np.random.default_rng(8)
    letters = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    passage = letters(90)
    texts = [letters(random.integers(0, 40)) + passage[: random.integers(45, 91)] + letters(random.integers(0, 40)) for _ in range(300)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        windows = [text[j : j + 50] for j in range(len(text) - 49)]
        expected[i] = len({k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)})
        seen.update(windows)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: r["n_removed"] for r in repeated_windows.remove_repeats(docs).collect()} == expected


def test_windows_of_common_digits_are_compared_without_a_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(repeated_windows, "COMMON", 1)
    passage = "".join(chr(97 + i * i % 23) for i in range(90))
    docs = spark.createDataFrame([(i, f"{i * 7919:08}" * 9 + passage + f"{i * 104729:09}" * 9) for i in range(9)], "doc_id long, text string")
    spans = repeated_windows.repeated_spans(docs)
    assert {r["doc_id"] for r in spans.collect()} == set(range(1, 9))
    spans.explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow [bucket" in plan and "Join" not in plan


def test_windows_of_common_digits_travel_packed(spark, monkeypatch):
    random = np.random.default_rng(3)
    letters = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    passage = letters(60)
    docs = spark.createDataFrame([(i, letters(40) + passage + letters(40)) for i in range(400)], "doc_id long, text string")
    slots = repeated_windows._copied_territories(docs, 1, 50)[1].select("slot")
    written, write = [], repeated_windows.write_through
    monkeypatch.setattr(repeated_windows, "write_through", lambda df: written.append(write(df)) or written[-1])
    spans = repeated_windows._common_edge_windows(docs, slots, 2, 50)
    assert {r["doc_id"] for r in spans.collect()} == set(range(1, 400))
    # Two buckets and the known repeats of each task's only chunk, not a row for each of thousands of windows.
    assert written[0].count() <= 3 * docs.rdd.getNumPartitions()


def test_repeats_after_empty_texts_are_found_from_their_first_byte(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(50))
    rows = [(0, None), (1, ""), (2, text), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["n_removed"] for r in repeated_windows.remove_repeats(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 50}


def test_vector_search_equals_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = [random.integers(-9, 9, 12).tolist() for _ in range(300)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, []), (1004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.top_k(df, F.col("vec_id") % 50 == 0, 5).collect()}
    expected = {}
    for q in range(0, 300, 50):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected


def test_queries_of_a_vector_search_are_not_broadcast(spark, capsys):
    rows = [(i, [float(i % 7), i / 3, 1e300 * (i % 2)]) for i in range(200)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0, 3)
    assert len(found.collect()) == 12
    found.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, f"plain words number {i} " + ("you clownish person" if i % 4 == 0 else "good day"), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = docs.withColumn("score", toxicity.score(F.col("text"), model)).where(toxicity.held_out(F.col("doc_id")) | F.col("toxic").isNull())
    assert all((r["score"] >= 0.7) == (r["toxic"] == 1) for r in scored.collect())
    assert toxicity.fit(docs.where("toxic = 0")).voters == []


def test_rare_toxic_terms_vote_beside_frequent_ones(spark):
    """A small language has its own insult in one of a hundred toxic rows; all rows are made up."""
    rows = [(i, f"plain words {i} " + ("clownish person" if i % 2 else "good day"), i % 2) for i in range(1200)]
    rows += [(2000 + i, f"otras palabras {i} " + ("payaso" if i % 2 else "bueno"), i % 2) for i in range(12)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = spark.createDataFrame([("palabras payaso",), ("palabras bueno",)], "text string")
    assert [r[0] >= 0.7 for r in texts.select(toxicity.score(F.col("text"), model)).collect()] == [True, False]


def test_license_notices_and_their_wording(spark, docs):
    notice = "Intro\nThis work is licensed under the GNU General Public License, version 3.\nEnd"
    found = license_scan.find_licenses(docs.union(spark.createDataFrame([(50, notice, "")], docs.schema))).collect()
    assert [(r["doc_id"], r["license"], notice[r["start"] : r["end"]]) for r in found] == [(50, "GPL-3.0", notice.split("\n")[1])]


def test_all_notices_inside_one_long_line_are_found():
    plain = " ".join(f"word{i} of other text" for i in range(200))
    notices = [license_scan.TEMPLATES["CC-BY-4.0"], "This work is licensed under the GNU General Public License, version 3."]
    text = f"{plain} {notices[0]} {plain} {notices[1]} {notices[0]} {plain}"
    found = [(name, text[a:b]) for a, b, name, *_ in license_scan.Scanner(license_scan.TEMPLATES).scan(text)]
    assert found == [("CC-BY-4.0", notices[0]), ("GPL-3.0", notices[1]), ("CC-BY-4.0", notices[0])]
