"""Spellings that differ in diacritics only."""

from __future__ import annotations

from pyspark.sql import functions as F

from keystone.functions.text import fingerprint


def test_diacritics_do_not_split_spellings(spark):
    pairs = [("Mộc", "Moc"), ("Bjørn", "Bjorn"), ("Łódź", "Lodz"), ("Đà Nẵng", "da nang")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert rows.where(fingerprint(F.col("a")) == fingerprint(F.col("b"))).count() == len(pairs)
