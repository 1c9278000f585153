"""Tabular learning jobs over labelled observations: splits, trees, bagging, linear models,
forests, SVMs, grid search, PCA and regression scores.

Complete rows have no NULL among x1..x8 (features 0..7); the label is y.  Test
rows are those with ``H('100:' + row_id) < 0.3``; the rest are train.  Every
random choice derives from hashes of ids, so results never depend on row order
or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.hashing import seeded_hash
from keystone.operators import trees
from keystone.operators.linear import fit_least_squares, fit_least_squares_leave_one_group_out
from keystone.operators.metrics import accuracy_value, regression_metrics
from keystone.operators.forests import ENGINE_MAX_DEPTH, ForestVotes, forest_votes
from keystone.operators.models import normalized, summarize_cv
from keystone.operators.pca import pca_summary
from keystone.operators.relational import dense_index
from keystone.operators.svm import fit_svms
from keystone.session import cut_lineage, output_path, write_through
from keystone.sources.delimited import write_delimited
from keystone.sources.labeled import read_labeled
from keystone.sources.tables import read_table

FEATURES = [f"x{i}" for i in range(1, 9)]
LABEL = "y"
TEST_SHARE = 0.3
SPLIT_SEED = 100
CV_FOLDS = 10
FOREST_GRID = [{"trees": t, "depth": d} for t in (80, 100, 120) for d in (8, 10, 12)]
SVM_GRID = [{"kernel": k, "c": c} for k in ("linear", "rbf") for c in (0.001, 0.01, 0.1)]


def complete_rows(obs: DataFrame) -> DataFrame:
    cond = None
    for f in FEATURES:
        cond = F.col(f).isNotNull() if cond is None else cond & F.col(f).isNotNull()
    return obs.where(cond)


def with_split(rows: DataFrame) -> DataFrame:
    test = seeded_hash(SPLIT_SEED, F.col("row_id")) < F.lit(TEST_SHARE)
    return rows.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def train_test(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = with_split(complete_rows(obs))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def stratified_folds(rows: DataFrame, folds: int = CV_FOLDS, seed: str = "fold") -> DataFrame:
    """Assign folds 0..folds-1 round-robin within each label, in hashed order."""
    keyed = rows.withColumn("_h", seeded_hash(seed, F.col("row_id")))
    numbered = dense_index(keyed, ["_h", "row_id"], "_i", by=[LABEL])
    return numbered.withColumn("fold", (F.col("_i") % folds).cast("int")).drop("_h", "_i")


# trees and bagging


def weighted_rows(rows: DataFrame, tree_id: int = 0) -> DataFrame:
    return rows.select(F.lit(tree_id).alias("tree_id"), "row_id", F.lit(1).cast("long").alias("w"), LABEL, *FEATURES)


def fit_decision_tree(rows: DataFrame, max_depth: int = 15) -> DataFrame:
    return trees.grow_trees(weighted_rows(rows), FEATURES, LABEL, max_depth).drop("tree_id")


def decision_tree_holdout(obs: DataFrame, max_depth: int = 15) -> DataFrame:
    train, test = train_test(obs)
    nodes = trees.grow_trees(weighted_rows(train), FEATURES, LABEL, max_depth)
    rows = test.select("row_id", F.lit(0).alias("tree_id"), *FEATURES)
    return trees.predict_trees(nodes, rows, FEATURES).select("row_id", F.col("prediction").cast("int"))


def bagged_trees_oob(rows: DataFrame, num_trees: int = 10, max_depth: int = 15, seed: int = 0) -> DataFrame:
    """Grow ``num_trees`` trees on seeded bootstrap samples; score by out-of-bag majority vote.

    Rows drawn into every sample have no out-of-bag tree; they are counted
    and left out of the score.
    """
    rows = cut_lineage(rows.select("row_id", LABEL, *FEATURES))
    bags = cut_lineage(trees.bootstrap_counts(rows, num_trees, seed))
    sample = bags.join(rows, "row_id").select("tree_id", "row_id", F.col("times").alias("w"), LABEL, *FEATURES)
    nodes = cut_lineage(trees.grow_trees(sample, FEATURES, LABEL, max_depth))
    pairs = rows.select("row_id", *FEATURES, F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))).alias("tree_id"))
    out_of_bag = pairs.join(bags.select("tree_id", "row_id"), ["tree_id", "row_id"], "left_anti")
    votes = trees.majority_vote(trees.predict_trees(nodes, out_of_bag, FEATURES))
    scored = rows.select("row_id", LABEL).join(votes, "row_id", "left")
    summary = scored.agg(
        F.count("vote").alias("rows_scored"),
        F.count(F.when(F.col("vote").isNull(), 1)).alias("rows_in_every_bag"),
        F.avg(F.when(F.col("vote").isNotNull(), (F.col("vote") == F.col(LABEL)).cast("double"))).alias("oob_accuracy"),
    )
    return summary.select("rows_scored", "rows_in_every_bag", "oob_accuracy", (F.lit(1.0) - F.col("oob_accuracy")).alias("oob_error"))


def bagged_trees_oob_job(spark: SparkSession, path: str, label: str = LABEL, id_col: str = "row_id") -> DataFrame:
    """The whole bagged-trees job from headed CSV files of labelled rows."""
    labelled = read_labeled(spark, path, label, FEATURES, id_col, fmt="csv")
    return bagged_trees_oob(complete_rows(labelled))


# linear models, forests and SVMs


def linear_classifier(obs: DataFrame) -> DataFrame:
    train, test = train_test(obs)
    model = fit_least_squares(train, FEATURES, LABEL)
    cls = F.bround(model.predict(), 0).cast("int").alias("prediction")
    tr = accuracy_value(train.select(LABEL, cls))
    te = accuracy_value(test.select(LABEL, cls))
    return obs.sparkSession.createDataFrame([(tr, te)], "train_accuracy double, test_accuracy double")


def default_forest(obs: DataFrame) -> ForestVotes:
    """Ten trees of any depth, learnt from train rows (part 0) and scored on these and the test rows (part 1)."""
    rows = with_split(complete_rows(obs)).withColumn("part", (F.col("split") == "test").cast("int"))
    return forest_votes(rows, FEATURES, LABEL, "part", [((0,), (0, 1))], [{"trees": 10, "depth": ENGINE_MAX_DEPTH}])


def forest_table(spark: SparkSession, forest: ForestVotes) -> DataFrame:
    shares = forest.accuracies()
    row = tuple(shares.get((0, part), [None])[0] for part in (0, 1))
    return spark.createDataFrame([row], "train_accuracy double, test_accuracy double")


def forest_classifier(obs: DataFrame) -> DataFrame:
    return forest_table(obs.sparkSession, default_forest(obs))


def importance_table(spark: SparkSession, forest: ForestVotes) -> DataFrame:
    """Importance of each feature and its rank; equal importances rank by position."""
    imp = forest.importances()
    order = sorted(range(len(imp)), key=lambda j: (-imp[j], j))
    return spark.createDataFrame(
        [(j, float(imp[j]), order.index(j) + 1) for j in range(len(imp))], "feature int, importance double, rank int"
    )


def feature_ranking(obs: DataFrame) -> DataFrame:
    return importance_table(obs.sparkSession, default_forest(obs))


def normalize_rows(obs: DataFrame) -> DataFrame:
    rows = complete_rows(obs)
    return rows.select("row_id", F.array(*normalized(FEATURES)).alias("features"), LABEL)


def svm_with_objective(obs: DataFrame, kernel: str, c: float = 1.0) -> DataFrame:
    rows = with_split(complete_rows(obs)).withColumn("part", (F.col("split") == "test").cast("int"))
    fit = fit_svms(rows, FEATURES, LABEL, "part", [((0,), c)], kernel)[0]
    return obs.sparkSession.createDataFrame(
        [(fit.accuracy.get(0), fit.accuracy.get(1), fit.objective)], "train_accuracy double, test_accuracy double, objective double"
    )


def svm_classifier(obs: DataFrame, kernel: str, c: float = 1.0) -> DataFrame:
    return svm_with_objective(obs, kernel, c).drop("objective")


def _best_setting(summary: list[dict], tie_key) -> dict:
    return max(summary, key=lambda r: (round(r["mean_accuracy"], 12), tie_key(r["setting"])))


def svm_grid_search(obs: DataFrame, grid: list[dict] = SVM_GRID) -> DataFrame:
    """Choose kernel and penalty by cross-validation; ties go to linear, then the smaller C."""
    train, test = train_test(obs)
    folds = list(range(CV_FOLDS))
    rows = write_through(stratified_folds(train).unionByName(test.withColumn("fold", F.lit(CV_FOLDS))))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    results, refits = [], {}
    for kernel in sorted({s["kernel"] for s in grid}):
        settings = [s for s in grid if s["kernel"] == kernel]
        # Each setting leaves out every fold once, and then none: that last fit is the one to keep if it wins.
        jobs = [(s, k) for s in settings for k in [*folds, None]]
        fits = fit_svms(rows, FEATURES, LABEL, "fold", [([f for f in folds if f != k], s["c"]) for s, k in jobs], kernel)
        for (s, k), fit in zip(jobs, fits):
            if k is None:
                refits[kernel, s["c"]] = fit.accuracy
            else:
                results.append({"setting": s, "fold": k, "accuracy": fit.accuracy.get(k), "fit_seconds": 0.0})
    best = _best_setting(summarize_cv(results, grid), lambda s: (s["kernel"] == "linear", -s["c"]))
    s = best["setting"]
    shares = refits[s["kernel"], s["c"]]
    n_train = sum(sizes.get(k, 0) for k in folds)
    on_train = sum(shares[k] * sizes[k] for k in folds if k in sizes) / n_train if n_train else None
    return obs.sparkSession.createDataFrame(
        [(s["kernel"], float(s["c"]), best["mean_accuracy"], on_train, shares.get(CV_FOLDS))],
        "kernel string, c double, mean_cv_accuracy double, train_accuracy double, test_accuracy double",
    )


def score_forests(train: DataFrame, grid: list[dict]) -> list[dict]:
    """Mean held-out accuracy and fit time of every forest setting over the folds of ``train``."""
    folds = range(CV_FOLDS)
    fits = [([f for f in folds if f != k], [k]) for k in folds]
    votes = forest_votes(train, FEATURES, LABEL, "fold", fits, grid)
    shares, seconds = votes.accuracies(), votes.fit_seconds()
    results = [
        {"setting": s, "fold": k, "accuracy": shares[k, k][i] if (k, k) in shares else None, "fit_seconds": seconds[k][i] if k in seconds else 0.0}
        for i, s in enumerate(grid) for k in folds
    ]
    return summarize_cv(results, grid)


def forest_grid_table(train: DataFrame, test: DataFrame, summary: list[dict]) -> DataFrame:
    """The best forest setting, refitted; ties go to fewer trees, then the smaller depth."""
    best = _best_setting(summary, lambda s: (-s["trees"], -s["depth"]))
    s = best["setting"]
    columns = ["row_id", LABEL, *FEATURES]
    rows = train.select(*columns, F.lit(0).alias("part")).union(test.select(*columns, F.lit(1).alias("part")))
    shares = forest_votes(rows, FEATURES, LABEL, "part", [((0,), (1,))], [s]).accuracies()
    return train.sparkSession.createDataFrame(
        [(s["trees"], s["depth"], best["mean_accuracy"], shares.get((0, 1), [None])[0])],
        "num_trees int, max_depth int, mean_cv_accuracy double, test_accuracy double",
    )


def cv_report_table(spark: SparkSession, summary: list[dict]) -> DataFrame:
    """Score, fit time and rank of every forest setting."""
    scores = [r["mean_accuracy"] for r in summary]
    rows = [
        (r["setting"]["trees"], r["setting"]["depth"], r["mean_accuracy"], r["mean_fit_seconds"], 1 + sum(o > r["mean_accuracy"] for o in scores))
        for r in summary
    ]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_test_score double, mean_fit_seconds double, rank int")


def forest_grid_search(obs: DataFrame) -> DataFrame:
    train, test = train_test(obs)
    train = write_through(stratified_folds(train))
    return forest_grid_table(train, test, score_forests(train, FOREST_GRID))


def cv_report(obs: DataFrame) -> DataFrame:
    train = write_through(stratified_folds(train_test(obs)[0]))
    return cv_report_table(obs.sparkSession, score_forests(train, FOREST_GRID))


def model_selection_report(obs: DataFrame, forest_grid: list[dict] = FOREST_GRID, svm_grid: list[dict] = SVM_GRID) -> DataFrame:
    """The whole model selection as ``(section, name, value)`` rows.

    One default forest gives accuracies and importances, and one
    cross-validation gives the forest grid and its report.
    """
    spark = obs.sparkSession
    train, test = train_test(obs)
    train = write_through(stratified_folds(train))
    forest = default_forest(obs)
    summary = score_forests(train, forest_grid)
    sections = {
        "split": with_split(complete_rows(obs)).groupBy("split").agg(F.count(F.lit(1)).alias("rows")),
        "linear_classifier": linear_classifier(obs),
        "forest_classifier": forest_table(spark, forest),
        "feature_ranking": importance_table(spark, forest),
        "svm_grid_search": svm_grid_search(obs, svm_grid),
        "forest_grid_search": forest_grid_table(train, test, summary),
        "cv_report": cv_report_table(spark, summary),
        "pca_summary": pca_summary(complete_rows(obs), FEATURES),
    }
    keys = ("split", "component", "feature", "num_trees", "max_depth", "kernel", "c")
    out = []
    for section, table in sections.items():
        for row in table.collect():
            values = row.asDict()
            label = ",".join(f"{k}={values[k]}" for k in values if k in keys)
            out += [(section, f"{k}[{label}]" if label else k, float(v)) for k, v in values.items() if k not in keys and v is not None]
    return spark.createDataFrame(out, "section string, name string, value double")


# regression


def cross_validate_regression(obs: DataFrame, folds: int = 5) -> DataFrame:
    rows = complete_rows(obs).withColumn("fold", (F.lit(1) + F.floor(F.lit(folds) * seeded_hash(0, F.col("row_id")))).cast("int"))
    rows = cut_lineage(rows)
    models = fit_least_squares_leave_one_group_out(rows, FEATURES, "target", "fold")
    pred = None
    for k, m in models.items():
        pred = F.when(F.col("fold") == k, m.predict()) if pred is None else pred.when(F.col("fold") == k, m.predict())
    scored = rows.select("fold", F.col("target").alias("actual"), pred.alias("predicted"))
    return regression_metrics(scored, ["fold"]).select("fold", "n_rows", "rmse", "r2")


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def run_train_test_split(spark, data_dir):
    return with_split(complete_rows(_obs(spark, data_dir))).select("row_id", "split")


def run_label_entropy(spark, data_dir):
    return trees.label_entropy(_obs(spark, data_dir), LABEL)


def run_mean_split_gains(spark, data_dir):
    return trees.mean_split_gains(complete_rows(_obs(spark, data_dir)), FEATURES, LABEL)


def run_fit_decision_tree(spark, data_dir):
    return fit_decision_tree(complete_rows(_obs(spark, data_dir)))


def run_decision_tree_holdout(spark, data_dir):
    return decision_tree_holdout(_obs(spark, data_dir))


def run_bootstrap_counts(spark, data_dir):
    return trees.bootstrap_counts(complete_rows(_obs(spark, data_dir)), 10, 0)


def run_linear_classifier(spark, data_dir):
    return linear_classifier(_obs(spark, data_dir))


def run_forest_classifier(spark, data_dir):
    return forest_classifier(_obs(spark, data_dir))


def run_feature_ranking(spark, data_dir):
    return feature_ranking(_obs(spark, data_dir))


def run_normalize_rows(spark, data_dir):
    return normalize_rows(_obs(spark, data_dir))


def run_linear_svm(spark, data_dir):
    return svm_with_objective(_obs(spark, data_dir), "linear")


def run_rbf_svm(spark, data_dir):
    return svm_with_objective(_obs(spark, data_dir), "rbf")


def run_svm_grid_search(spark, data_dir):
    return svm_grid_search(_obs(spark, data_dir))


def run_forest_grid_search(spark, data_dir):
    return forest_grid_search(_obs(spark, data_dir))


def run_cv_report(spark, data_dir):
    return cv_report(_obs(spark, data_dir))


def run_model_selection_report(spark, data_dir):
    return model_selection_report(_obs(spark, data_dir))


def run_pca_summary(spark, data_dir):
    return pca_summary(complete_rows(_obs(spark, data_dir)), FEATURES)


def run_cross_validate_regression(spark, data_dir):
    return cross_validate_regression(_obs(spark, data_dir))


def run_regression_metrics(spark, data_dir):
    preds = read_table(spark, data_dir, "fold_predictions")
    return regression_metrics(preds, ["model"])


def run_regression_fold_scores(spark, data_dir):
    preds = read_table(spark, data_dir, "fold_predictions")
    scores = cut_lineage(regression_metrics(preds, ["model", "fold"]).select("model", "fold", "n_rows", "rmse", "r2"))
    write_delimited(scores.orderBy("model", "fold"), output_path(spark, "regression_fold_scores"), sep=",", header=True, single_file=True)
    return scores


# Reference SQL (DuckDB) over views named observations and fold_predictions.

COMPLETE_SQL = "(SELECT * FROM observations WHERE " + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES) + ")"
HASH100_SQL = "(('0x' || substr(md5('100:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"

TRAIN_TEST_SPLIT_SQL = f"SELECT row_id, CASE WHEN {HASH100_SQL} < 0.3 THEN 'test' ELSE 'train' END AS split FROM {COMPLETE_SQL}"

LABEL_ENTROPY_SQL = """
SELECT n AS n_rows, CASE WHEN n = 0 OR n0 = 0 OR n0 = n THEN 0.0
  ELSE -(n0 / n) * log2(n0 / n) - (1 - n0 / n) * log2(1 - n0 / n) END AS entropy
FROM (SELECT count(*) AS n, CAST(sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS n0 FROM observations)
"""

BOOTSTRAP_COUNTS_SQL = f"""
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS k FROM {COMPLETE_SQL}),
     n AS (SELECT count(*) AS n FROM r),
     d AS (SELECT CAST(i // n AS INTEGER) AS tree_id, i % n AS j, n FROM n, range(0, 10 * n) t(i)),
     k AS (SELECT tree_id, CAST(floor(n * (('0x' || substr(md5('0:' || tree_id || ':' || j), 1, 8))::BIGINT / 4294967296.0)) AS BIGINT) AS k FROM d)
SELECT tree_id, r.row_id, count(*) AS times FROM k JOIN r USING (k) GROUP BY tree_id, r.row_id
"""

NORMALIZE_ROWS_SQL = f"""
SELECT row_id, [CASE WHEN nrm > 0 THEN v / nrm ELSE 0.0 END FOR v IN [x1, x2, x3, x4, x5, x6, x7, x8]] AS features, y
FROM (SELECT *, sqrt(x1*x1 + x2*x2 + x3*x3 + x4*x4 + x5*x5 + x6*x6 + x7*x7 + x8*x8) AS nrm FROM {COMPLETE_SQL})
"""

_METRICS_SELECT = """count(*) AS n_rows, avg(abs(p.predicted - p.actual)) AS mae,
  sqrt(avg((p.predicted - p.actual) ^ 2)) AS rmse,
  CASE WHEN sum(abs(p.actual - m.m)) <> 0 THEN sum(abs(p.predicted - p.actual)) / sum(abs(p.actual - m.m)) END AS rae,
  CASE WHEN sum((p.actual - m.m) ^ 2) <> 0 THEN sum((p.predicted - p.actual) ^ 2) / sum((p.actual - m.m) ^ 2) END AS rse"""

REGRESSION_METRICS_SQL = f"""
SELECT model, n_rows, mae, rmse, rae, rse, 1 - rse AS r2 FROM (
  SELECT p.model, {_METRICS_SELECT}
  FROM fold_predictions p JOIN (SELECT model, avg(actual) AS m FROM fold_predictions WHERE predicted IS NOT NULL GROUP BY model) m
  USING (model) WHERE p.predicted IS NOT NULL GROUP BY p.model
)
"""

REGRESSION_FOLD_SCORES_SQL = f"""
SELECT model, fold, n_rows, rmse, 1 - rse AS r2 FROM (
  SELECT p.model, p.fold, {_METRICS_SELECT}
  FROM fold_predictions p JOIN (SELECT model, fold, avg(actual) AS m FROM fold_predictions WHERE predicted IS NOT NULL GROUP BY model, fold) m
  USING (model, fold) WHERE p.predicted IS NOT NULL GROUP BY p.model, p.fold
)
"""
