"""Sources, sinks and table operators on small tables.  All rows are made up."""

from __future__ import annotations

import glob
import json
import os
from xml.etree import ElementTree

from pyspark.sql import functions as F

from keystone.functions.cleaning import recode
from keystone.operators import graph, hierarchy
from keystone.operators.relational import lookup_enrich
from keystone.operators.trees import information_gain, split_rows
from keystone.plans.graphs import edge_lines_parse
from keystone.sources.delimited import read_csv, write_delimited
from keystone.sources.gexf import export_graph
from keystone.sources.labeled import coerce_columns


def test_delimited_text_reads_back(spark, scratch):
    texts = ["plain", "a,b", 'say "hi"', "two\nlines", " outer ", "tab\there", "back\\slash", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for name, sep in (("comma", ","), ("tab", "\t")):
        path = write_delimited(rows, f"{scratch}/{name}", sep=sep, header=True)
        back = read_csv(spark, path, rows.schema, header=True, sep=sep, multi_line=True)
        assert [r["text"] for r in back.orderBy("id").collect()] == [t or None for t in texts]


def test_broken_edge_lines_are_set_aside_with_a_reason(spark, scratch):
    lines = [(1, "weighted", "a\t2\t3"), (2, "weighted", "a\t2"), (3, "plain", "alone"), (4, "ranked", "% note"), (5, "ranked", "1 x")]
    edges = edge_lines_parse(spark, spark.createDataFrame(lines, "line_id long, graph string, line string"), f"{scratch}/bad")
    assert [r["line_id"] for r in edges.collect()] == [1]
    bad = {r["line_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert sorted(bad) == [2, 3, 5] and all(bad.values())


def test_exported_graph_is_well_formed(spark, scratch):
    nodes = [("s<1>", 'a "set" & more', 0, 0, 0, True, False), ("p", None, 255, 0, 16, False, True)]
    columns = "id string, label string, r int, g int, b int, is_set boolean, is_part boolean"
    edges = spark.createDataFrame([("e", "s<1>", "p", 4)], "id string, source string, target string, weight long")
    path = export_graph(spark.createDataFrame(nodes, columns), edges, f"{scratch}/graph")
    document = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))
    found = {(e.tag.rpartition("}")[2], e.get("id")): e.attrib for e in ElementTree.fromstring(document).iter()}
    assert found["node", "s<1>"]["label"] == 'a "set" & more'
    assert found["edge", "e"] == {"id": "e", "source": "s<1>", "target": "p", "weight": "4"}


def test_ancestors_follow_chains_and_cycles_once(spark):
    links = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5), (8, 5), *[(i, i - 1) for i in range(101, 140)], (100, None)]
    tree = spark.createDataFrame([(i, f"t{i}", p) for i, p in links], "id int, name string, parent_id int")
    parent, expected = dict(links), set()
    for i in parent:
        up, seen = i, set()
        while up in parent and up not in seen:
            seen.add(up)
            up = parent[up]
        expected |= {(a, i) for a in seen}
    found = list(map(tuple, hierarchy.ancestors(tree).collect()))
    assert len(found) == len(expected) and set(found) == expected
    items = spark.createDataFrame([(5,), (5,), (8,), (None,), (77,), (3,)], "theme_id int")
    counts = {r["id"]: (r["num_subthemes"], r["num_sets"]) for r in hierarchy.subtree_counts(items, tree).collect()}
    assert counts[1] == (2, 1) and counts[6] == (3, 3) and counts[8] == (0, 1) and counts[4] == (0, 0)
    assert hierarchy.ancestors(tree.limit(0)).collect() == []


def test_degrees_reach_both_ends_of_hub_edges(spark):
    rows = [(f"n{i}", "hub") for i in range(300)] + [("hub", "hub"), ("hub", "n1"), ("n1", "n2"), ("n1", "n2")]
    found = graph.with_end_degrees(spark.createDataFrame(rows, "src string, dst string")).collect()
    degree = {n: sum(n in r for r in rows) for n in {x for r in rows for x in r}}
    assert sorted(map(tuple, found)) == sorted((s, d, degree[s], degree[d]) for s, d in rows)


def test_lookups_keep_every_row(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "n int, key string")
    lookup = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), (None, 3, "nothing")], "key string, version int, value string")
    found = lookup_enrich(rows, lookup, "key", "version").orderBy("n").collect()
    assert [tuple(r) for r in found] == [(1, "a", 2, "new"), (1, "a", 2, "new"), (2, "b", None, None), (3, None, None, None)]


def test_splits_by_text_and_number(spark):
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 1), ("c", 3, 1), ("c", 4, 0)], "t string, n int, y int")
    assert [r["side"] for r in split_rows(rows, "t", "b").orderBy("n").collect()] == ["R", "L", "R", "R"]
    assert [r["side"] for r in split_rows(rows, "n", 2).orderBy("n").collect()] == ["L", "L", "R", "R"]
    # Two pure groups and one of both classes halve an entropy of 1.
    assert information_gain(rows, "t", "y").first()["gain"] == 0.5
    assert rows.select(recode(F.col("t"), {"a": 1, "b": 2}, 0).alias("c")).distinct().count() == 3


def test_text_columns_get_their_types(spark):
    rows = spark.createDataFrame([("7", "2014", "1.5"), ("x", "soon", None)], "a string, b string, c string")
    found = coerce_columns(rows, {"a": "int", "b": "year", "c": "double"}).collect()
    assert [(r["a"], str(r["b"]), r["c"]) for r in found] == [(7, "2014-01-01", 1.5), (None, "None", None)]
