"""Language predictions on made-up sentences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keystone.llm import language_id

SENTENCES = {
    "en": "the house with a green door and the thing that they think they saw there",
    "de": "das haus mit der grünen tür und die sache die sie nicht zwischen den bäumen sahen",
    "fr": "la maison avec une porte verte et la chose qu'ils pensaient avoir vue là où elle était",
}


def texts(lang: str, n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(SENTENCES[lang].split(), k=8)) for _ in range(n)]


def test_held_out_texts_and_odd_ones(spark):
    rows = [(i, t, lang) for lang in SENTENCES for i, t in enumerate(texts(lang, 60, 1))]
    rows += [(900, None, "en"), (901, "ohne", None), (902, "", "en")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 40)
    assert model.languages == ["de", "en", "fr"]
    held = [(lang, t) for lang in SENTENCES for t in texts(lang, 20, 2)]
    odd = [("und", None), ("und", ""), ("und", " 12 +-!\n"), ("de", "Zwischen 9 Bäumen " * 50_000), ("de", "TÜR")]
    docs = spark.createDataFrame([(*r, "clash") for r in held + odd], "want string, text string, lang string")
    found = docs.select("want", language_id.predict(F.col("text"), model).alias("f")).select("want", "f.*").collect()
    assert [r["lang"] for r in found] == [r["want"] for r in found]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert docs.select(language_id.predict(F.col("text"), model)).first()[0] == ("und", 0.0)
    assert docs.limit(0).select(language_id.predict(F.col("text"), model)).collect() == []


def test_ngrams_are_the_same_in_parts_and_alone(monkeypatch):
    words = ["Éa b", "x", "", "..", "one-two three"]
    count = lambda parts: sorted((int(o), int(b)) for buckets, owner in parts for b, o in zip(buckets, owner))
    whole = count(language_id.ngrams(words))
    assert whole == sorted((i, b) for i, w in enumerate(words) for _, b in count(language_id.ngrams([w])))
    monkeypatch.setattr(language_id, "CHUNK", 4)
    assert count(language_id.ngrams(words)) == whole
