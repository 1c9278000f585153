"""Toxicity scores by weak supervision.

Voters are single words and word beginnings that labelled toxic documents hold
and clean ones lack.  A generative label model estimates from their votes how
reliable each voter is and which voters say the same thing, without looking at
labels again.  Its posterior labels train a linear classifier, which then scores
every whole document.

The voters and both models are fitted on at most ``sample_rows`` labelled rows,
chosen by a hash of their id; everything else covers all documents.  Null and
empty texts get the score of a text without any vote.  With no labelled rows, or
none of one class, there are no voters and every score is 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches
from keystone.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that may vote; they catch inflected and compound forms.
STEM_LENGTHS = (4, 5, 6)
#: Labelled rows that voters and models are fitted on.
SAMPLE_ROWS = 12_000
#: Toxic rows that a term must stand in to vote.  A number, not a share, so that small languages get voters too.
MIN_HITS = 4
#: How often a voter is taken to be right before any votes are compared.
PRIOR_ACCURACY = 0.9


@dataclass
class Model:
    """Voters (a beginning ends with ``*``) and the weights of the linear classifier."""

    voters: list[str]
    weights: np.ndarray
    bias: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not self.voters:
            return np.zeros(len(counts))
        return 1 / (1 + np.exp(-np.clip(features(counts) @ self.weights + self.bias, -30, 30)))


def features(counts: np.ndarray) -> np.ndarray:
    """The classifier's inputs: votes of each voter and of all together, on a logarithmic scale."""
    return np.log1p(np.column_stack([counts, counts.sum(axis=1)]))


def count_votes(texts: list[str | None], voters: list[str]) -> np.ndarray:
    """How often each voter's term stands in each text."""
    counts = np.zeros((len(texts), len(voters)))
    place = {v: i for i, v in enumerate(voters)}
    shortest = min([len(v.rstrip("*")) for v in voters] + [*STEM_LENGTHS])
    openings = {v[:shortest] for v in voters}
    for row, text in enumerate(texts):
        for word in WORD.findall((text or "").lower()):
            if word[:shortest] in openings:
                for term in (word, *[word[:n] + "*" for n in STEM_LENGTHS]):
                    if term in place:
                        counts[row, place[term]] += 1
    return counts


def terms_of(text: Column) -> Column:
    """The distinct words of a text and their beginnings, as voters name them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), F.lit(0)))
    return F.array_distinct(F.concat(words, *[_beginnings(words, n) for n in STEM_LENGTHS]))


def _beginnings(words: Column, length: int) -> Column:
    return F.transform(words, lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))


def choose_voters(sample: DataFrame) -> list[str]:
    """Terms of ``text, toxic`` that stand in several toxic rows and hardly any clean row."""
    classes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return []
    terms = sample.select("toxic", F.explode(terms_of(F.col("text"))).alias("term"))
    rated = terms.groupBy("term").agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"))
    share = F.col("hits") / classes[1] / (F.col("hits") / classes[1] + F.col("misses") / classes[0])
    best = rated.where((F.col("hits") >= MIN_HITS) & (share >= 0.99)).orderBy(F.desc("hits"), F.length("term"), "term")
    voters: dict[str, None] = {}
    for (term,) in best.select("term").collect():
        # A word or a shorter beginning already speaks for the terms that start with it.
        word = term.rstrip("*")
        if not any(word[:n] in voters or word[:n] + "*" in voters for n in range(1, len(word) + 1)):
            voters[term] = None
    return list(voters)


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of class 1 for each row of 0/1 ``votes``.

    A voter can only speak for class 1; its silence says nothing, as most voters
    know one language or one word, and a row without votes counts as class 0.
    Expectation-maximisation estimates how often
    each fires in either class, starting from as many imagined votes of
    ``PRIOR_ACCURACY`` as it has real ones.  Voters that agree beyond what the classes explain share one weight:
    each counts by one over the votes that come along with one of its own.  Rare
    voters thus lean on a frequent one without taking weight from it.
    """
    any_vote = votes.any(axis=1)
    posterior = np.where(any_vote, 0.9, 0)
    weight, total = np.ones(votes.shape[1]), votes.sum(axis=0)
    for _ in range(rounds):
        fires = [
            (p @ votes + trust * total) / (2 * p.sum() + 1)
            for p, trust in ((posterior, PRIOR_ACCURACY), (1 - posterior, 1 - PRIOR_ACCURACY))
        ]
        evidence = votes @ (weight * np.log(fires[0] / fires[1]))
        new = np.where(any_vote, 1 / (1 + np.exp(-np.clip(evidence, -30, 30))), 0)
        rest = votes - new[:, None] * fires[0] - (1 - new)[:, None] * fires[1]
        common = rest.T @ rest
        along = common / (np.diag(common) + 1e-9)
        weight = 1 / np.maximum(1, np.where(along > 0.2, along, 0).sum(axis=0))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights, the bias last, of a logistic regression on soft labels by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (target - p) - ridge @ w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on rows of ``doc_id, text, toxic``; at most about ``sample_rows`` of them are read."""
    limit_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and toxic in (0, 1)")
    share = min(1.0, sample_rows / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = labelled.where(chosen).select("text", "toxic")
    voters = choose_voters(sample)
    if not voters:
        return Model([], np.zeros(0), 0.0)

    @F.arrow_udf("array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(list(count_votes(texts.to_pylist(), voters).astype(int)), pa.list_(pa.int32()))

    rows = sample.select(counted("text").alias("counts")).collect()
    counts = np.array([r["counts"] for r in rows], float)
    posterior = label_model((counts > 0).astype(float))
    *weights, bias = fit_linear(features(counts), posterior)
    return Model(voters, np.array(weights), bias)


def score(text: Column, model: Model) -> Column:
    """The toxicity of a text, from 0 to 1."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(count_votes(texts.to_pylist(), model.voters)))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) covers, without the held-out third."""
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return fit(docs.select("doc_id", "text").join(known, "doc_id"))


def run_toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score all documents; a score of at least ``threshold`` predicts a toxic one."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
