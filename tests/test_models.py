"""Classifiers on small tables whose right answer is known."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from keystone.plans import learning


def observations(spark, label, n=600):
    """Made-up labelled rows; ``label`` tells a row's ``y``, and ``target`` is an exact linear function."""
    draw = np.random.default_rng(4)
    x = draw.random((n, 8))
    rows = [(i, *map(float, r), int(label(r)), float(3 * r[0] - 2 * r[4] + 7)) for i, r in enumerate(x)]
    columns = ", ".join(f"{f} double" for f in learning.FEATURES)
    return x, spark.createDataFrame(rows, f"row_id long, {columns}, y int, target double").coalesce(2)


def test_linear_classifier_equals_least_squares_in_numpy(spark):
    x, obs = observations(spark, lambda r: r[2] + r[3] / 2 > 0.8)
    y = np.array([r["y"] for r in obs.orderBy("row_id").collect()])
    train = np.zeros(len(x), bool)
    train[[r["row_id"] for r in learning.with_split(obs).where("split = 'train'").collect()]] = True
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.linalg.lstsq(design[train], y[train], rcond=None)[0]
    right = np.round(design @ weights) == y
    assert learning.linear_classifier(obs).first() == pytest.approx((right[train].mean(), right[~train].mean()))


def test_forest_finds_the_feature_that_decides(spark):
    _, obs = observations(spark, lambda r: r[5] > 0.5)
    ranking = learning.feature_ranking(obs).orderBy("rank").collect()
    assert ranking[0]["feature"] == 5 and sum(r["importance"] for r in ranking) == pytest.approx(1)
    assert min(learning.forest_classifier(obs).first()) > 0.95


def test_forest_grid_prefers_trees_deep_enough(spark, monkeypatch):
    monkeypatch.setattr(learning, "FOREST_GRID", [{"trees": 5, "depth": 1}, {"trees": 5, "depth": 5}])
    monkeypatch.setattr(learning, "CV_FOLDS", 3)
    _, obs = observations(spark, lambda r: (r[0] > 0.5) != (r[1] > 0.4), 300)
    report = learning.cv_report(obs).orderBy("rank").collect()
    assert [(r["max_depth"], r["rank"]) for r in report] == [(5, 1), (1, 2)]
    assert learning.forest_grid_search(obs).first()["max_depth"] == 5


def noisy_parts(spark):
    _, obs = observations(spark, lambda r: (r[0] > 0.5) != (r[1] * r[6] > 0.3))
    return obs.withColumn("part", F.col("row_id") % 2).withColumn("y", F.when(F.col("row_id") % 9 == 0, 1).otherwise(F.col("y")))


def test_kernel_svm_separates_directions(spark):
    draw = random.Random(3)
    points = [(i, 1.0, draw.random() / 2, 1) if i % 2 else (i, draw.random() / 2, 1.0, 0) for i in range(200)]
    rest = [F.lit(0.0).alias(f) for f in learning.FEATURES[2:]]
    obs = spark.createDataFrame(points, "row_id long, x1 double, x2 double, y int").select("*", *rest).coalesce(2)
    assert tuple(learning.svm_classifier(obs, "rbf").first()) == (1.0, 1.0)
    best = learning.svm_grid_search(obs, [{"kernel": "linear", "c": 1.0}]).first()
    assert (best["kernel"], best["mean_cv_accuracy"], best["test_accuracy"]) == ("linear", 1.0, 1.0)


def test_held_out_folds_of_an_exact_line_have_no_error(spark):
    _, obs = observations(spark, lambda r: True)
    folds = learning.cross_validate_regression(obs).collect()
    assert len(folds) == 5 and sum(r["n_rows"] for r in folds) == 600
    assert max(r["rmse"] for r in folds) < 1e-6 and min(r["r2"] for r in folds) > 1 - 1e-9
