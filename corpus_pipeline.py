"""Clean a document corpus and pack it into training sequences.

Each stage reads what the one before it kept, as a written table, and all but
the last return the columns of ``documents``.  Documents with a null text pass
every filter and are packed as empty ones.  Of equal texts the one with the
smallest id stays.  Document ids must be unique; further columns, whatever their
names, are kept until the texts are packed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm import ngram_join, packing, pii, repeated_windows, toxicity
from keystone.session import write_through
from keystone.sources.tables import read_table

TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 1024


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text and its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeats = ngram_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte windows that an earlier document holds, with all characters that they touch."""
    cut = repeated_windows.cut_repeats(docs, whole_characters=True)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept").cast("string")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(docs, pii.redact(F.col("text"), pii.fit(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and join it to padded training sequences of up to 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.build_sequences(packing.pack_documents(docs, vocabulary, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs
