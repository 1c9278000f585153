"""Iterative jobs checked against plain-Python versions on small rows built here.

The rows include the awkward cases: repeated rows, equal feature values (a
mean split that leaves one side empty), pure nodes, a self-loop, parallel
edges, a node without out-edges and a disconnected pair.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, deque
from fractions import Fraction

import numpy as np
import pytest

from keystone.operators import graph, trees

FEATURES = ["a", "b", "c"]


def unit_hash(text: str) -> float:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 4294967296.0


def _entropy(n0, n):
    if n <= 0 or n0 <= 0 or n0 >= n:
        return 0.0
    p = n0 / n
    return -p * math.log2(p) - (1 - p) * math.log2(1 - p)


def python_tree(rows, max_depth, path="", depth=0, out=None):
    """rows: list of (weight, label, features); the rule of trees.grow_trees, node by node."""
    out = {} if out is None else out
    n = sum(w for w, _, _ in rows)
    by_label = Counter()
    for w, y, _ in rows:
        by_label[y] += w
    majority = min(by_label, key=lambda y: (-by_label[y], y))
    if len(by_label) <= 1 or depth >= max_depth:
        out[path] = (depth, n, None, None, majority)
        return out
    n0 = by_label.get(0, 0)
    parent = _entropy(n0, n)
    best = None
    for j in range(len(FEATURES)):
        mean = float(sum(Fraction(x[j]) * w for w, _, x in rows)) / n
        nl = sum(w for w, _, x in rows if x[j] <= mean)
        nl0 = sum(w for w, y, x in rows if x[j] <= mean and y == 0)
        nr, nr0 = n - nl, n0 - nl0
        g = round(parent - nl / n * _entropy(nl0, nl) - nr / n * _entropy(nr0, nr), 12)
        if best is None or g > best[0]:
            best = (g, j, mean, nl)
    _, j, mean, nl = best
    if nl == 0 or nl == n:
        out[path] = (depth, n, None, None, majority)
        return out
    out[path] = (depth, n, j, mean, None)
    python_tree([r for r in rows if r[2][j] <= mean], max_depth, path + "L", depth + 1, out)
    python_tree([r for r in rows if r[2][j] > mean], max_depth, path + "R", depth + 1, out)
    return out


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = round(rng.uniform(-1, 1), 3)
        b = round(rng.uniform(0, 10), 2)
        c = float(rng.choice([0, 1, 1, 2]))
        y = int(a + 0.2 * b - c + rng.gauss(0, 0.7) > 0.5)
        rows.append((i, y, a, b, c))
    rows += [rows[3], rows[3], rows[7]]  # repeated rows
    rows += [(n + k, k % 2, 0.5, 5.0, 1.0) for k in range(4)]  # same features, both labels
    return rows


def _tree_table(spark, rows, tree_id=0):
    return spark.createDataFrame(
        [(tree_id, i, 1, y, a, b, c) for i, y, a, b, c in rows],
        "tree_id int, row_id bigint, w bigint, y int, a double, b double, c double",
    )


@pytest.mark.parametrize("max_depth", [0, 3, 6])
def test_tree_matches_python(spark, max_depth):
    rows = _rows(1, 70)
    got = trees.grow_trees(_tree_table(spark, rows), FEATURES, "y", max_depth).collect()
    expected = python_tree([(1, y, (a, b, c)) for _, y, a, b, c in rows], max_depth)
    assert {r["path"] for r in got} == set(expected)
    for r in got:
        depth, n, j, thr, pred = expected[r["path"]]
        assert (r["depth"], r["n_rows"], r["feature"], r["prediction"]) == (depth, n, j, pred)
        assert (r["threshold"] is None) == (thr is None)
        if thr is not None:
            assert r["threshold"] == pytest.approx(thr, rel=1e-12, abs=1e-12)


def test_bootstrap_and_out_of_bag_match_python(spark):
    rows = _rows(2, 40)
    rows = list({r[0]: r for r in rows}.values())  # ids are unique in a labelled table
    ids = sorted(r[0] for r in rows)
    n, num_trees, depth = len(ids), 4, 3
    df = spark.createDataFrame(rows, "row_id bigint, y int, a double, b double, c double")

    counts = {(r["tree_id"], r["row_id"]): r["times"] for r in trees.bootstrap_counts(df, num_trees, 0).collect()}
    expected = Counter()
    for t in range(num_trees):
        for j in range(n):
            expected[(t, ids[math.floor(n * unit_hash(f"0:{t}:{j}"))])] += 1
    assert counts == dict(expected)

    by_id = {r[0]: r for r in rows}
    sample = spark.createDataFrame(
        [(t, i, times, by_id[i][1], *by_id[i][2:]) for (t, i), times in expected.items()],
        "tree_id int, row_id bigint, w bigint, y int, a double, b double, c double",
    )
    nodes = trees.grow_trees(sample, FEATURES, "y", depth)
    got_nodes = {(r["tree_id"], r["path"]): (r["feature"], r["prediction"]) for r in nodes.collect()}
    for t in range(num_trees):
        mine = python_tree([(w, by_id[i][1], by_id[i][2:]) for (tt, i), w in expected.items() if tt == t], depth)
        assert {p: (v[2], v[4]) for p, v in mine.items()} == {p: v for (tt, p), v in got_nodes.items() if tt == t}

    probe = spark.createDataFrame([(i, t, *by_id[i][2:]) for i in ids for t in range(num_trees)], "row_id bigint, tree_id int, a double, b double, c double")
    preds = trees.predict_trees(nodes, probe, FEATURES)
    votes = {r["row_id"]: r["vote"] for r in trees.majority_vote(preds).collect()}
    for i in ids:
        walk = []
        for t in range(num_trees):
            p = ""
            while got_nodes[(t, p)][1] is None:
                node = next(r for r in nodes.where(f"tree_id = {t} AND path = '{p}'").collect())
                p += "L" if by_id[i][2 + node["feature"]] <= node["threshold"] else "R"
            walk.append(got_nodes[(t, p)][1])
        c = Counter(walk)
        assert votes[i] == min(c, key=lambda y: (-c[y], y))


def python_pagerank(edges, rounds, damping, teleport=None):
    nodes = sorted({u for e in edges for u in e})
    idx = {u: k for k, u in enumerate(nodes)}
    n = len(nodes)
    out = Counter(s for s, _ in edges)
    t = np.full(n, 1.0 / n) if teleport is None else np.array([teleport[u] for u in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nxt = np.zeros(n)
        for s, d in edges:
            nxt[idx[d]] += r[idx[s]] / out[s]
        r = damping * nxt + (1 - damping) * t
    return dict(zip(nodes, r))


def _graph_edges():
    rng = random.Random(5)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(120)]
    edges += [(0, k) for k in range(1, 30)]  # an out-degree hub
    edges += [(3, 3), (4, 5), (4, 5), (40, 41), (50, 51)]  # self-loop, parallel edge, loose pairs
    return edges


@pytest.mark.parametrize("hot_factor", [4, 100000])
def test_pagerank_matches_power_iteration(spark, hot_factor):
    edges = _graph_edges()
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["score"] for r in graph.pagerank(df, rounds=7, damping=0.85, hot_factor=hot_factor).collect()}
    expected = python_pagerank(edges, 7, 0.85)
    assert got.keys() == expected.keys()
    for u, v in expected.items():
        assert got[u] == pytest.approx(v, rel=1e-9, abs=1e-15)


def test_personalized_pagerank_matches_power_iteration(spark):
    edges = _graph_edges()
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    teleport_rows = graph.hashed_teleport(graph.nodes_of(df), seed=0).collect()
    teleport = {r["node"]: r["t"] for r in teleport_rows}
    got = {r["node"]: r["score"] for r in graph.pagerank(df, rounds=5, teleport=spark.createDataFrame(teleport_rows)).collect()}
    expected = python_pagerank(edges, 5, 0.85, teleport)
    for u, v in expected.items():
        assert got[u] == pytest.approx(v, rel=1e-9, abs=1e-15)


def test_path_metrics_match_python_bfs(spark):
    edges = _graph_edges()
    adj: dict[int, set] = {}
    for s, d in edges:
        if s != d:
            adj.setdefault(s, set()).add(d)
            adj.setdefault(d, set()).add(s)
    hist = Counter()
    for s in adj:
        dist = {s: 0}
        queue = deque([s])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        hist.update(d for d in dist.values() if d > 0)
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    sources = graph.nodes_of(df).select("node").withColumnRenamed("node", "src")
    for batches in (1, 3):
        assert graph.bfs_distance_histogram(df, sources, batches) == sorted(hist.items())


def test_broadcast_and_level_walks_agree(spark, monkeypatch):
    rows = _rows(3, 50)
    nodes = trees.grow_trees(_tree_table(spark, rows), FEATURES, "y", 4)
    probe = spark.createDataFrame([(i, 0, a, b, c) for i, _, a, b, c in rows], "row_id bigint, tree_id int, a double, b double, c double")
    broadcast = sorted(tuple(r) for r in trees.predict_trees(nodes, probe, FEATURES).collect())
    monkeypatch.setattr(trees, "BROADCAST_MAX_NODES", 0)
    levels = sorted(tuple(r) for r in trees.predict_trees(nodes, probe, FEATURES).collect())
    assert broadcast == levels
    assert len(broadcast) == len(rows)


def test_clustering_of_a_graph_with_hubs(spark):
    """Two hubs touch nearly every link; links repeat, run both ways, and one node has only a self-loop."""
    draw = random.Random(5)
    names = [f"n{i}" for i in range(60)]
    edges = [(hub, n) for hub in ("hub", "n0") for n in names] + [tuple(draw.sample(names, 2)) for _ in range(80)]
    edges += [(b, a) for a, b in edges[::3]] + edges[::5] + [("alone", "alone"), ("", "n1")]
    around = {n: set() for e in edges for n in e}
    for a, b in edges:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    expected = {}
    for node, near in around.items():
        closed = sum(b in around[a] for a in near for b in near if a < b)
        pairs = len(near) * (len(near) - 1) / 2
        expected[node] = (len(near), closed, closed / pairs if pairs else 0.0)
    found = graph.clustering(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r["node"]: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)
    assert graph.clustering(spark.createDataFrame([], "src string, dst string")).count() == 0
