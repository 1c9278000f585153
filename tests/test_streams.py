"""Streams that are restarted as files arrive."""

from __future__ import annotations

import datetime as dt

from keystone.plans.qa import INTERACTION_SCHEMA
from keystone.plans.reviews import REVIEW_SCHEMA, merge_reviews
from keystone.streaming.jobs import monthly_counts_stream

JANUARY, FEBRUARY = 1_577_880_000, 1_580_558_400


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_late_rows_count_in_their_month_and_each_file_counts_once(spark, scratch):
    source = scratch + "/interactions"
    land(spark, source, [(1, 2, JANUARY), (2, 2, JANUARY), (1, 3, FEBRUARY)], INTERACTION_SCHEMA)
    land(spark, source, [(4, 2, FEBRUARY), (4, None, FEBRUARY), (4, 5, None)], INTERACTION_SCHEMA)
    assert sorted(map(tuple, monthly_counts_stream(spark, source).collect())) == [(2020, 1, 1), (2020, 2, 2)]
    land(spark, source, [(7, 8, JANUARY)], INTERACTION_SCHEMA)
    for _ in range(2):
        assert sorted(map(tuple, monthly_counts_stream(spark, source).collect())) == [(2020, 1, 2), (2020, 2, 2)]


def test_reviews_survive_later_deliveries(spark, scratch):
    def review(ident, body, date):
        return tuple({"review_id": ident, "review_body": body, "review_date": date}.get(f) for f in REVIEW_SCHEMA.fieldNames())

    def merge(*rows):
        merged = merge_reviews(spark, spark.createDataFrame(rows, REVIEW_SCHEMA), scratch + "/reviews")
        return sorted((r.review_id, r.review_body) for r in merged.collect())

    first = [review("r1", "new", "2020-02-01"), review("r2", "kept", None), review("r2", "kept", None)]
    assert merge(*first) == [("r1", "new"), ("r2", "kept")]
    assert merge(review("r1", "old", "2020-01-01"), review("r3", None, "2020-01-01")) == [("r1", "new"), ("r2", "kept"), ("r3", None)]
    assert merge(*first) == [("r1", "new"), ("r2", "kept"), ("r3", None)]
