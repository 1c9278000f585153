"""Stages of the corpus pipeline on odd tables.  All texts are made up."""

from __future__ import annotations

import os

import corpus_pipeline
from keystone.llm import byte_bpe


def test_packed_sequences_hold_the_tokens_of_all_texts(spark):
    texts = ["one two three", "", "four five " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    pieces = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(len(r["ids"]) <= 1024 for r in rows)
    joined = b"".join(pieces[i] for r in rows for i in r["ids"][: r["n_tokens"]] if i)
    assert sorted(joined.decode()) == sorted("".join(texts))


def test_cut_passages_leave_whole_characters_and_other_columns(spark):
    # The first byte of "è" continues a passage of "é"s.
    shared = "é" * 30
    texts = ["x" + shared + "\ufffd", "\ufffdö" + shared + "è", None, ""]
    docs = spark.createDataFrame(
        [(i, t, 0, f"a{i}", "b", "c") for i, t in enumerate(texts)],
        "doc_id long, text string, n_chars long, spans string, cut string, kept string",
    )
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [
        (0, texts[0], 32, "a0", "b", "c"), (1, "\ufffdö", 2, "a1", "b", "c"), (2, None, None, "a2", "b", "c"), (3, "", 0, "a3", "b", "c"),
    ]


def test_redaction_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "mail a@b.cd now", "s", 0)], "doc_id long, text string, spans string, n_chars long")
    assert tuple(corpus_pipeline.redact_personal_data(spark, docs, "").first()) == (1, "mail <email> now", "s", 16)
