"""Language of whole texts: multinomial naive Bayes over hashed character n-grams.

N-grams of two to four characters are taken within words, with a blank at either
end, from lower-cased text; everything but letters separates words.  They are
hashed into a fixed number of buckets.  Spark counts buckets for each language
and broadcasts the matrix of log-probabilities; numpy scores a batch of texts at
a time by adding up the entries that their n-grams hit.

The model is fitted on at most about ``rows_per_language`` labelled rows of each
language, chosen by a hash of their id, so a rare language keeps all its rows.
How common a language is counts too, over all labelled rows.  Rows with a null
text or language teach nothing.  A text that is null or has no letter gets
``und`` with score 0, and so does every text if no language was learned.
Languages that score alike go by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches, slices
from keystone.sources.tables import read_table

SIZES = (2, 3, 4)
BITS = 16
ROWS_PER_LANGUAGE = 5_000
#: Imagined occurrences of every n-gram in every language.
SMOOTHING = 0.1
UNKNOWN = "und"
#: Characters that are scored at a time.
CHUNK = 1_000_000
BLANK = 32


@dataclass
class Model:
    """Languages, how common each is, and the logarithm of each n-gram's share in it."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams and the place of the text that each comes from, a part of the texts at a time."""
    # Each text ends with a blank, so that no n-gram reaches into the next.
    codes = np.frombuffer((" " + "".join(t.lower() + " " for t in texts)).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.array([len(t.lower()) + 1 for t in texts], np.int64))
    letter = _is_letter()[codes]
    keep = letter | np.append(True, letter[:-1])
    keep[ends] = True
    owner = np.searchsorted(ends, np.flatnonzero(keep))
    codes, letter = np.where(letter, codes, BLANK)[keep].astype(np.uint64), letter[keep]
    for first in range(0, len(codes), CHUNK):
        part, inside = codes[first : first + CHUNK + SIZES[-1] - 1], letter[first : first + CHUNK + SIZES[-1] - 1]
        for size in SIZES:
            n = min(CHUNK, len(part) - size + 1)
            if n <= 0:
                continue
            # Blanks stand at the ends only, and never alone.
            hashes, whole = np.full(n, size, np.uint64), inside[:n] | inside[1 : 1 + n]
            for i in range(size):
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + part[i : i + n]
                if 0 < i < size - 1:
                    whole &= inside[i : i + n]
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            # The second character is never the blank of the text before.
            yield (hashes[whole] >> np.uint64(64 - BITS)).astype(np.int64), owner[first + 1 : first + 1 + n][whole]


def classify(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    known = [t or "" for t in texts]
    evidence = np.zeros((len(model.languages), len(texts)))
    hits = np.zeros(len(texts), np.int64)
    for buckets, owner in ngrams(known):
        hits += np.bincount(owner, minlength=len(texts))
        for row, weights in zip(evidence, model.weights):
            row += np.bincount(owner, weights[buckets], len(texts))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    # Every character stands in an n-gram of each size; it should count once.
    total = evidence / len(SIZES) + model.prior[:, None]
    best = total.argmax(axis=0)
    score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    return [model.languages[b] if h else UNKNOWN for b, h in zip(best, hits)], np.where(hits > 0, score, 0)


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Fit on rows of ``doc_id, text, lang``."""
    limit_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    # One row a language: far smaller than the model itself.
    sizes = F.broadcast(labelled.sparkSession.createDataFrame(list(rows.items()), "lang string, rows long"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("rows") < rows_per_language * 1_000_000
    sample = labelled.join(sizes, "lang").where(draw).repartition("doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            langs = np.array(batch["lang"].to_pylist(), object)
            texts = np.array(batch["text"].to_pylist(), object)
            for lang in set(langs):
                counts = totals.setdefault(lang, np.zeros(2**BITS, np.int64))
                for buckets, _ in ngrams(list(texts[langs == lang])):
                    counts += np.bincount(buckets, minlength=2**BITS)
        for lang, counts in totals.items():
            hit = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(hit), pa.string()), pa.array(hit), pa.array(counts[hit])], ["lang", "bucket", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((len(languages), 2**BITS), SMOOTHING)
    counts[[place[x] for x in table["lang"].to_pylist()], table["bucket"].to_numpy()] += table["n"].to_numpy()
    prior = np.array([rows[lang] for lang in languages], float)
    return Model(languages, np.log(prior / max(1, prior.sum())), np.log(counts / counts.sum(axis=1, keepdims=True)))


def predict(text: Column, model: Model) -> Column:
    """The language of a text as ``struct<lang, score>``."""
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        langs, scores = classify(texts.to_pylist(), shared.value)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return predicted(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, which no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents after learning from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
