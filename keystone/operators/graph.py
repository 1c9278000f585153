"""Graph analytics on edge DataFrames ``(src, dst[, weight])``.

Degree-style measures are one aggregation each, with map-side partial
aggregation so hub nodes are pre-counted in every task.  PageRank and
breadth-first search are driver-controlled loops of Spark jobs; each round
cuts its lineage with a reliable checkpoint, and the driver only ever holds
scalars (counts and sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.session import cut_lineage


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst", name: str = "node") -> DataFrame:
    """Distinct values seen at either end of an edge."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name)).distinct()


def degree_difference(edges: DataFrame) -> DataFrame:
    """Out-degree minus in-degree per node; a self-loop nets 0 and balanced nodes stay."""
    signed = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).cast("long").alias("d")),
                F.struct(F.col("dst").alias("node"), F.lit(-1).cast("long").alias("d")),
            )
        )
    )
    return signed.groupBy("node").agg(F.sum("d").cast("long").alias("diff"))


def degree_difference_histogram(edges: DataFrame) -> DataFrame:
    return degree_difference(edges).groupBy("diff").agg(F.count(F.lit(1)).alias("num_nodes"))


def incident_degree(edges: DataFrame) -> DataFrame:
    """Edges touching each node: parallel edges count each, a self-loop counts once."""
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def with_end_degrees(edges: DataFrame, hot_factor: int = 4) -> DataFrame:
    """``edges`` with ``src_degree`` and ``dst_degree``, the incident degrees of both ends.

    A hub's edges would all meet its one degree row in a single task.  So nodes
    with more than a ``1 / (hot_factor * partitions)`` share of the edges, of
    which there can be no more than twice that number, are broadcast, and only
    the edges of other nodes are shuffled to their degrees.
    """
    edges = cut_lineage(edges)
    degrees = cut_lineage(incident_degree(edges))
    limit = max(edges.count() // (hot_factor * _partitions(edges.sparkSession)), 1)
    for end in ("src", "dst"):
        named = degrees.select(F.col("node").alias(end), F.col("degree").alias(f"{end}_degree"))
        hubs = F.broadcast(named.where(F.col(f"{end}_degree") > limit))
        columns = [*edges.columns, f"{end}_degree"]
        edges = edges.join(hubs, end).unionByName(edges.join(hubs, end, "left_anti").join(named, end)).select(*columns)
    return edges


def clustering(edges: DataFrame, hot_factor: int = 4) -> DataFrame:
    """``node, neighbours, triangles, clustering`` of every node, directions and repeated edges ignored.

    ``clustering`` is the share of a node's pairs of neighbours that are
    neighbours themselves, 0 with fewer than two of them.

    Every link is kept at its end of lower degree, so even a hub keeps at most
    ``sqrt(2 * links)`` others.  A triangle is found once, where the lists of a
    link's two ends overlap; pairs of neighbours are never written out.  Lists of
    nodes that many links lead to are copied in proportion, and their links are
    dealt among the copies, so no hub's links meet in one task.
    """
    links = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    links = cut_lineage(with_end_degrees(links, hot_factor))
    limit = max(links.count() // (hot_factor * _partitions(edges.sparkSession)), 1)
    copies = lambda degree: F.ceil(degree / limit).cast("int")
    ends = [F.struct(F.col(f"{end}_degree").alias("degree"), F.col(end).alias("node")) for end in ("src", "dst")]
    upward = links.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    lists = cut_lineage(upward.groupBy("low").agg(F.collect_list("high").alias("higher")))

    near = lists.select("low.node", F.col("higher.node").alias("near"), F.explode("higher").alias("next")).select(
        "node", "near", F.col("next.node").alias("next"), F.pmod(F.hash("node"), copies(F.col("next.degree"))).alias("copy")
    )
    far = lists.select(
        F.col("low.node").alias("next"), F.col("higher.node").alias("far"),
        F.explode(F.sequence(F.lit(0), copies(F.col("low.degree")) - 1)).alias("copy"),
    )
    closed = near.join(far, ["next", "copy"]).select("node", "next", F.array_intersect("near", "far").alias("third"))
    corner = lambda node, n: F.struct(node.alias("node"), n.cast("long").alias("n"))
    found = F.size("third")
    corners = F.concat(
        F.array(corner(F.col("node"), found), corner(F.col("next"), found)), F.transform("third", lambda node: corner(node, F.lit(1)))
    )
    triangles = closed.where(found > 0).select(F.inline(corners)).groupBy("node").agg(F.sum("n").alias("triangles"))

    neighbours = incident_degree(links).withColumnRenamed("degree", "neighbours")
    n, zero = F.col("neighbours"), F.lit(0).cast("long")
    return (
        nodes_of(edges).join(neighbours, "node", "left").join(triangles, "node", "left")
        .select("node", F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("triangles", zero).alias("triangles"))
        .withColumn("clustering", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).otherwise(0.0))
    )


def out_degree(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def heaviest_out_edge(edges: DataFrame) -> DataFrame:
    """Per source, the edge of greatest weight; equal weights go to the smallest dst.

    One aggregation: the maximum of ``(weight, ~dst)`` picks the greatest weight
    and then the smallest dst (``~dst`` reverses the order without overflow).
    Negative and zero weights are real edges; NULL weights are ignored.
    """
    best = (
        edges.where(F.col("weight").isNotNull())
        .groupBy("src")
        .agg(F.max(F.struct(F.col("weight"), F.bitwise_not(F.col("dst")).alias("ndst"))).alias("best"))
    )
    return best.select("src", F.bitwise_not(F.col("best.ndst")).alias("dst"), F.col("best.weight").alias("weight"))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pagerank(
    edges: DataFrame,
    rounds: int = 10,
    damping: float = 0.85,
    teleport: DataFrame | None = None,
    hot_factor: int = 4,
) -> DataFrame:
    """PageRank scores ``(node, score)`` after a fixed number of rounds.

    Nodes are the distinct ends of ``edges(src, dst)`` (N of them) and every
    edge counts with its multiplicity.  Scores start at 1/N and each round is
    ``r'(v) = d * sum_{u->v} r(u)/out(u) + (1-d) * t(v)``; mass of nodes without
    out-edges is not redistributed.  ``teleport(node, t)`` gives t (default 1/N).

    Plan: repeated edges collapse to ``(src, dst, times)``, hash-partitioned by
    src and checkpointed once, so each round joins the rank table to the edges
    without moving the edges.  Out-degrees belong to the rank table, one row a
    node; no join ever gathers a node's edges.  Sources with more than
    ``E / (hot_factor * partitions)`` out-edges, which would fill one task, are
    known from their degrees before the first join.  Their edges are kept apart and
    joined to a broadcast of just their ranks - at most ``hot_factor * partitions``
    rows by construction.  Contributions are summed per dst with partial
    aggregation, which absorbs in-degree hubs.
    """
    spark = edges.sparkSession
    parts = _partitions(spark)
    e = cut_lineage(edges.select("src", "dst"))
    n_edges = e.count()
    degrees = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out"))
    nodes = nodes_of(e).join(degrees, "node", "left")
    if teleport is not None:
        nodes = nodes.join(teleport.select("node", "t"), "node", "left").withColumn("t", F.coalesce("t", F.lit(0.0)))
    nodes = cut_lineage(nodes.repartition(parts, "node"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    if teleport is None:
        nodes = nodes.withColumn("t", F.lit(1.0 / n))

    hubs = cut_lineage(nodes.where(F.col("out") > max(n_edges // (hot_factor * parts), 1)).select(F.col("node").alias("src")))
    pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    cold = cut_lineage(pairs.join(F.broadcast(hubs), "src", "left_anti").repartition(parts, "src"))
    hot = None if hubs.isEmpty() else cut_lineage(pairs.join(F.broadcast(hubs), "src", "left_semi"))

    share = (F.col("r") / F.col("out")).alias("share")
    ranks = nodes.select("node", "out", F.lit(1.0 / n).alias("r"))
    for _ in range(rounds):
        shares = ranks.where("out > 0").select(F.col("node").alias("src"), share)
        given = cold.join(shares, "src").select("dst", (F.col("share") * F.col("times")).alias("c"))
        if hot is not None:
            hot_shares = F.broadcast(shares.join(F.broadcast(hubs), "src", "left_semi"))
            given = given.unionByName(hot.join(hot_shares, "src").select("dst", (F.col("share") * F.col("times")).alias("c")))
        sums = given.groupBy(F.col("dst").alias("node")).agg(F.sum("c").alias("s"))
        ranks = cut_lineage(
            nodes.join(sums, "node", "left").select(
                "node", "out", (F.lit(damping) * F.coalesce("s", F.lit(0.0)) + F.lit(1.0 - damping) * F.col("t")).alias("r")
            )
        )
    return ranks.select("node", F.col("r").alias("score"))


def hashed_teleport(nodes: DataFrame, seed: int = 0) -> DataFrame:
    """Teleport weights ``t(v) = h(v) / sum h`` with ``h(v) = H(seed + ':' + v)``."""
    from keystone.functions.hashing import seeded_hash

    h = nodes.select("node", seeded_hash(seed, F.col("node")).alias("h"))
    total = h.agg(F.sum("h")).first()[0] or 1.0
    return h.select("node", (F.col("h") / F.lit(total)).alias("t"))


def undirected_adjacency(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Both directions of every edge, loops and repeats removed."""
    fwd = edges.select(F.col("src").alias(a), F.col("dst").alias(b))
    rev = edges.select(F.col("dst").alias(a), F.col("src").alias(b))
    return fwd.unionByName(rev).where(F.col(a) != F.col(b)).distinct()


def bfs_distance_histogram(edges: DataFrame, sources: DataFrame, batches: int = 1) -> list[tuple[int, int]]:
    """Number of (source, node) pairs at each shortest-path distance >= 1, undirected.

    Level-synchronous multi-source BFS: the next frontier is the neighbours of
    the current one, minus pairs seen at the two previous levels (in an
    undirected graph a neighbour of a level-d node lies at level d-1, d or
    d+1), so each level's work is proportional to the frontiers, never to all
    visited pairs.  Sources are processed in ``batches`` hash buckets to bound
    the state held at once.  Returns ``[(distance, pairs), ...]``.
    """
    adj = cut_lineage(undirected_adjacency(edges))
    src_all = sources.select(F.col("src")).distinct()
    totals: dict[int, int] = {}
    for b in range(batches):
        src_b = src_all.where((F.abs(F.hash("src")) % batches) == b) if batches > 1 else src_all
        frontier = cut_lineage(src_b.select("src", F.col("src").alias("node")))
        previous = None
        d = 0
        while True:
            d += 1
            step = frontier.join(adj, frontier["node"] == adj["a"]).select("src", F.col("b").alias("node")).distinct()
            step = step.join(frontier, ["src", "node"], "left_anti")
            if previous is not None:
                step = step.join(previous, ["src", "node"], "left_anti")
            step = cut_lineage(step)
            c = step.count()
            if c == 0:
                break
            totals[d] = totals.get(d, 0) + c
            previous, frontier = frontier, step
    return sorted(totals.items())


def path_summary(hist: list[tuple[int, int]]) -> dict:
    pairs = sum(c for _, c in hist)
    return {
        "num_pairs": pairs,
        "diameter": max((d for d, _ in hist), default=0),
        "avg_path": (sum(d * c for d, c in hist) / pairs) if pairs else None,
    }


def path_metrics(edges: DataFrame, sources: DataFrame, batches: int = 1) -> DataFrame:
    """One row: ``num_sources, num_pairs, diameter, avg_path`` from BFS over ``sources``."""
    spark = edges.sparkSession
    hist = bfs_distance_histogram(edges, sources, batches)
    s = path_summary(hist)
    n_src = sources.select("src").distinct().count()
    return spark.createDataFrame(
        [(n_src, s["num_pairs"], s["diameter"], s["avg_path"])],
        "num_sources bigint, num_pairs bigint, diameter bigint, avg_path double",
    )
