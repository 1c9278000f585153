"""Ranked search against a plain scorer over term counts.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keystone.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, items, k):
    counts = [(i, terms_of(t)) for i, t in docs if i is not None]
    sizes = [c.total() for _, c in counts]
    n, total, held = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counts for t in c)
    queries = {}
    for item, text in items:
        if item is not None:
            queries[item] = queries.get(item, Counter()) + terms_of(text)
    rows = []
    for item, query in queries.items():
        scores = []
        for (doc_id, c), size in zip(counts, sizes):
            score = 0
            for term in query.keys() & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                length = 100 - 75 + 75 * size * n // total
                score += query[term] * weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * length))
            scores.append((-score, doc_id))
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0])[:k])]
    return sorted(rows)


@pytest.mark.parametrize("bundle_terms", [500_000, 20])
def test_ranking_equals_a_plain_scorer(spark, monkeypatch, bundle_terms):
    monkeypatch.setattr(lexical_search, "BUNDLE_TERMS", bundle_terms)
    draw = random.Random(3)
    words = ["the", "The", "été", "ÉTÉ", "x1", "🙂", *[f"w{i}" for i in range(300)]]
    text = lambda n: " ,\n"[n % 3].join(draw.choices(words, [300 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(draw.randrange(60))) for i in range(2_500)]
    docs += [(9_000, None), (9_001, ""), (9_002, "w7 " * 20_000), (9_003, docs[5][1]), (9_004, docs[5][1]), (None, "w8")]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "w7 w7"), (52, "w9"), (None, "w1")]
    doc_rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block int")
    item_rows = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, term int")
    found = lexical_search.rank_documents(doc_rows, item_rows, 5)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
