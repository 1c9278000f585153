"""Entropy decision trees grown level by level as Spark jobs, bootstrap samples and bagging.

Tree rule: a node with rows S is a leaf if its labels are all equal or its
depth reaches ``max_depth``; otherwise every feature j is tried at the mean of
x_j over S (``x_j <= mean`` goes left) and the greatest information gain wins
(class-0-versus-rest entropy, gains rounded to 12 decimals, ties to the lowest
j, zero gain allowed).  If the chosen split leaves a side empty the node is a
leaf.  Leaves predict the majority label, ties to the lower label.

Plan: all trees of a forest and all nodes of a level are handled by the same
two aggregations - node statistics (label weights and feature sums) and the
left-side counts of every candidate split - keyed by ``(tree_id, path)``;
rows carry a weight (bootstrap draw counts), so a sample is never
materialised row by row.  Feature sums are exact decimals, so thresholds do not
depend on how rows are partitioned.  Each level is written through to Parquet
in the checkpoint folder, which cuts its lineage and keeps planning statistics
honest.  Rows are routed to children by joining the level's split table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keystone.functions.hashing import unit_hash
from keystone.operators.relational import dense_index
from keystone.session import write_through

KEYS = ["tree_id", "path"]
SUM_TYPE = "decimal(28,14)"
GAIN_DIGITS = 12


def entropy(n0: Column, n: Column) -> Column:
    """Base-2 entropy of class 0 against the rest from weights; 0 when empty or pure."""
    p = F.try_divide(n0, n)
    h = -p * F.log2(p) - (F.lit(1.0) - p) * F.log2(F.lit(1.0) - p)
    return F.when((n <= 0) | (n0 <= 0) | (n0 >= n), F.lit(0.0)).otherwise(h)


def label_entropy(df: DataFrame, label: str = "y") -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_n0"))
    return agg.select("n_rows", entropy(F.col("_n0").cast("double"), F.col("n_rows").cast("double")).alias("entropy"))


def split_rows(df: DataFrame, column: str, value: object, side: str = "side") -> DataFrame:
    """Tag each row ``L`` or ``R``: numbers go left up to ``value``, text only where it equals ``value``."""
    left = F.col(column) == value if isinstance(df.schema[column].dataType, StringType) else F.col(column) <= value
    return df.withColumn(side, F.when(left, "L").otherwise("R"))


def information_gain(df: DataFrame, side: str, label: str) -> DataFrame:
    """One row, ``gain``: what splitting all rows by the values of ``side``, any number of them, tells about ``label``."""
    sides = df.groupBy(side).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 0).alias("n0"))
    return sides.agg((entropy(F.sum("n0"), F.sum("n")) - _mean_entropy()).alias("gain"))


def _mean_entropy() -> Column:
    """Mean entropy of groups with ``n`` rows, ``n0`` of class 0."""
    return F.sum(F.col("n") * entropy(F.col("n0"), F.col("n"))) / F.sum("n")


def text_split_gains(df: DataFrame, attributes: Sequence[str], label: str) -> DataFrame:
    """Per text attribute and value: its rows, the gain of telling it from the rest, and that of a group per value.

    Rows are counted per value first, so all splits of all attributes cost one
    pass.  A null is a value of its own.
    """
    values = df.select(label, *attributes).unpivot([label], list(attributes), "attribute", "value")
    counts = write_through(
        values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 0).alias("n0"))
    )
    whole = counts.groupBy("attribute").agg(F.sum("n").alias("total"), F.sum("n0").alias("total0"), _mean_entropy().alias("h"))
    # One row an attribute.
    joined = counts.join(F.broadcast(whole), "attribute")
    n, n0, total, total0 = (F.col(c) for c in ("n", "n0", "total", "total0"))
    parent, rest = entropy(total0, total), total - n
    value_gain = parent - n / total * entropy(n0, n) - rest / total * entropy(total0 - n0, rest)
    return joined.select(
        "attribute", "value", n.alias("num_rows"), F.round(value_gain, 9).alias("value_gain"),
        F.round(parent - F.col("h"), 9).alias("attribute_gain"),
    )


def node_stats(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per node: total weight n, class-0 weight n0, label count, majority label and feature means."""
    by_label = rows.groupBy(*KEYS, label).agg(
        F.sum("w").alias("_nw"),
        *[F.sum(F.col(f).cast(SUM_TYPE) * F.col("w").cast("decimal(9,0)")).alias(f"_s{j}") for j, f in enumerate(features)],
    )
    return by_label.groupBy(*KEYS).agg(
        F.sum("_nw").alias("n"),
        F.sum(F.when(F.col(label) == 0, F.col("_nw")).otherwise(0)).alias("n0"),
        F.count(F.lit(1)).alias("n_labels"),
        F.min_by(F.col(label), F.struct(-F.col("_nw"), F.col(label))).alias("majority"),
        *[(F.sum(f"_s{j}").cast("double") / F.sum("_nw")).alias(f"m{j}") for j in range(len(features))],
    )


def split_gains(rows: DataFrame, stats: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per node: the best mean split ``(feature, threshold, n_left, gain)`` and all gains."""
    d = len(features)
    means = stats.select(*KEYS, "n", "n0", *[f"m{j}" for j in range(d)])
    joined = rows.join(means.select(*KEYS, *[f"m{j}" for j in range(d)]), KEYS)
    is0 = F.col(label) == 0
    counts = joined.groupBy(*KEYS).agg(
        *[F.sum(F.when(F.col(f) <= F.col(f"m{j}"), F.col("w")).otherwise(0)).alias(f"l{j}") for j, f in enumerate(features)],
        *[F.sum(F.when((F.col(f) <= F.col(f"m{j}")) & is0, F.col("w")).otherwise(0)).alias(f"l0_{j}") for j, f in enumerate(features)],
    )
    c = counts.join(means, KEYS)
    n, n0 = F.col("n").cast("double"), F.col("n0").cast("double")
    parent = entropy(n0, n)
    gains = []
    for j in range(d):
        nl, nl0 = F.col(f"l{j}").cast("double"), F.col(f"l0_{j}").cast("double")
        nr, nr0 = n - nl, n0 - nl0
        g = parent - nl / n * entropy(nl0, nl) - nr / n * entropy(nr0, nr)
        gains.append(F.round(g, GAIN_DIGITS).alias(f"g{j}"))
    c = c.select("*", *gains)
    best = F.greatest(*[F.struct(F.col(f"g{j}").alias("gain"), F.lit(-j).alias("neg_j")) for j in range(d)])
    c = c.withColumn("_best", best).withColumn("feature", -F.col("_best.neg_j"))

    def pick(prefix: str) -> Column:
        return F.get(F.array(*[F.col(f"{prefix}{j}") for j in range(d)]), F.col("feature"))

    return c.select(
        *KEYS,
        "feature",
        pick("m").alias("threshold"),
        pick("l").cast("long").alias("n_left"),
        F.col("n").cast("long").alias("n"),
        pick("g").alias("gain"),
        *[f"g{j}" for j in range(d)],
        *[f"m{j}" for j in range(d)],
        *[f"l{j}" for j in range(d)],
    )


def grow_trees(rows: DataFrame, features: Sequence[str], label: str, max_depth: int = 15) -> DataFrame:
    """Grow one tree per ``tree_id`` over weighted rows ``(tree_id, w, label, features...)``.

    Returns one row per node: ``tree_id, path, depth, n_rows, feature,
    threshold, prediction`` (feature and threshold NULL for leaves, prediction
    NULL for inner nodes).  The root has path '' and children append L or R.
    """
    spark = rows.sparkSession
    cur = write_through(rows.where(F.col("w") > 0).withColumn("path", F.lit("")))
    levels = []
    # Every split sends rows both ways, so a level has nodes exactly when the
    # previous level split one; only the root level needs an emptiness check.
    for depth in range(max_depth + 1) if not cur.isEmpty() else ():
        stats = write_through(node_stats(cur, features, label))
        must_leaf = (F.col("n_labels") <= 1) | F.lit(depth >= max_depth)
        open_nodes = stats.where(~must_leaf)
        best = split_gains(cur, open_nodes, features, label).select(*KEYS, "feature", "threshold", "n_left")
        level = stats.join(best, KEYS, "left").select(
            *KEYS,
            F.lit(depth).alias("depth"),
            F.col("n").cast("long").alias("n_rows"),
            "feature",
            "threshold",
            "n_left",
            "majority",
        )
        split_ok = F.col("feature").isNotNull() & (F.col("n_left") > 0) & (F.col("n_left") < F.col("n_rows"))
        level = write_through(
            level.select(
                *KEYS, "depth", "n_rows",
                F.when(split_ok, F.col("feature")).cast("int").alias("feature"),
                F.when(split_ok, F.col("threshold")).alias("threshold"),
                F.when(~split_ok, F.col("majority")).cast("int").alias("prediction"),
            )
        )
        levels.append(level)
        splits = level.where(F.col("feature").isNotNull()).select(*KEYS, "feature", "threshold")
        if splits.isEmpty():
            break
        x = F.get(F.array(*[F.col(f) for f in features]), F.col("feature"))
        cur = write_through(
            cur.join(splits, KEYS)
            .withColumn("path", F.concat(F.col("path"), F.when(x <= F.col("threshold"), F.lit("L")).otherwise(F.lit("R"))))
            .drop("feature", "threshold")
        )
    if not levels:
        return spark.createDataFrame([], "tree_id int, path string, depth int, n_rows bigint, feature int, threshold double, prediction int")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


BROADCAST_MAX_NODES = 1_000_000


def predict_trees(nodes: DataFrame, rows: DataFrame, features: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """``(row_id, tree_id, prediction)`` by walking each row down its tree (``x <= threshold`` goes left).

    ``rows`` holds ``(row_id, tree_id, features...)``.  A tree of depth D has at
    most ``2^(D+1) - 1`` nodes; when the node table holds at most
    ``BROADCAST_MAX_NODES`` rows (counted, not assumed) it is broadcast and the
    walk is one chain of map-side joins in a single job.  Larger forests walk
    level by level with shuffled joins, one written table per level.
    """
    tree = nodes.select("tree_id", "path", "feature", "threshold", "prediction")
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth")).first()
    max_depth = stats["depth"] or 0
    if stats["n"] <= BROADCAST_MAX_NODES:
        return _walk_broadcast(tree, rows, features, id_col, max_depth)
    return _walk_levels(tree, rows, features, id_col, max_depth)


def _walk_broadcast(tree: DataFrame, rows: DataFrame, features: Sequence[str], id_col: str, max_depth: int) -> DataFrame:
    t = F.broadcast(tree.select(
        "tree_id", "path", F.col("feature").alias("_f"), F.col("threshold").alias("_t"), F.col("prediction").alias("_p")
    ))
    x = F.get(F.array(*[F.col(f) for f in features]), F.col("_f"))
    cur = rows.select(id_col, "tree_id", *features, F.lit("").alias("path"), F.lit(None).cast("int").alias("prediction"))
    for _ in range(max_depth + 1):
        step = cur.join(t, ["tree_id", "path"], "left")
        inner = F.col("prediction").isNull() & F.col("_p").isNull() & F.col("_f").isNotNull()
        cur = step.select(
            id_col, "tree_id", *features,
            F.when(inner, F.concat(F.col("path"), F.when(x <= F.col("_t"), F.lit("L")).otherwise(F.lit("R"))))
            .otherwise(F.col("path")).alias("path"),
            F.coalesce(F.col("prediction"), F.col("_p")).alias("prediction"),
        )
    return cur.where(F.col("prediction").isNotNull()).select(id_col, "tree_id", "prediction")


def _walk_levels(tree: DataFrame, rows: DataFrame, features: Sequence[str], id_col: str, max_depth: int) -> DataFrame:
    cur = write_through(rows.select(id_col, "tree_id", *features).withColumn("path", F.lit("")))
    done = []
    x = F.get(F.array(*[F.col(f) for f in features]), F.col("feature"))
    for _ in range(max_depth + 1):
        step = cur.join(tree, ["tree_id", "path"])
        done.append(step.where(F.col("prediction").isNotNull()).select(id_col, "tree_id", "prediction"))
        inner = step.where(F.col("prediction").isNull())
        cur = write_through(
            inner.withColumn("path", F.concat(F.col("path"), F.when(x <= F.col("threshold"), F.lit("L")).otherwise(F.lit("R"))))
            .select(id_col, "tree_id", *features, "path")
        )
        if cur.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def mean_split_gains(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Information gain of splitting all rows on each feature at its mean, marking the best."""
    rows = df.select(F.lit(0).alias("tree_id"), F.lit("").alias("path"), F.lit(1).cast("long").alias("w"), label, *features)
    stats = node_stats(rows, features, label)
    g = split_gains(rows, stats, features, label).first()
    d = len(features)
    n = g["n"]
    best = max(range(d), key=lambda j: (g[f"g{j}"], -j))
    data = [(j, float(g[f"m{j}"]), int(g[f"l{j}"]), int(n - g[f"l{j}"]), float(g[f"g{j}"]), j == best) for j in range(d)]
    return df.sparkSession.createDataFrame(
        data, "feature int, threshold double, n_left bigint, n_right bigint, gain double, is_best boolean"
    )


def bootstrap_counts(rows: DataFrame, trees: int = 10, seed: int = 0, id_col: str = "row_id") -> DataFrame:
    """Draw counts ``(tree_id, row_id, times)``: per tree, n draws with replacement.

    Rows are numbered 0..n-1 by ascending id; draw j of tree t picks number
    ``floor(n * H(seed:t:j))``.  The n*trees draws are generated by
    ``spark.range`` across the cluster and counted per (tree, number) before
    meeting the numbered rows.
    """
    spark = rows.sparkSession
    numbered = dense_index(rows.select(id_col), [id_col], "_k")
    n = numbered.count()
    if n == 0:
        return spark.createDataFrame([], "tree_id int, row_id bigint, times bigint")
    draws = spark.range(trees * n).select(
        (F.col("id") / F.lit(n)).cast("long").cast("int").alias("tree_id"),
        (F.col("id") % F.lit(n)).alias("j"),
    )
    key = F.concat(F.lit(f"{seed}:"), F.col("tree_id").cast("string"), F.lit(":"), F.col("j").cast("string"))
    drawn = draws.select("tree_id", F.floor(F.lit(float(n)) * unit_hash(key)).cast("long").alias("_k"))
    counts = drawn.groupBy("tree_id", "_k").agg(F.count(F.lit(1)).alias("times"))
    return counts.join(numbered, "_k").select("tree_id", F.col(id_col).alias("row_id"), "times")


def majority_vote(predictions: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Per row: the most frequent prediction, ties to the lower label."""
    votes = predictions.groupBy(id_col, "prediction").agg(F.count(F.lit(1)).alias("_v"))
    return votes.groupBy(id_col).agg(F.min_by("prediction", F.struct(-F.col("_v"), F.col("prediction"))).alias("vote"))
