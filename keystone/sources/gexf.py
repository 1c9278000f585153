"""Export a graph as one GEXF document written by many tasks.

Each node and edge becomes one escaped XML line; a sort key puts the header,
nodes, edges and footer in document order, and the ordered part files
concatenate to one document.  No task or driver holds the whole graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://gexf.net/1.3" xmlns:viz="http://gexf.net/1.3/viz" version="1.3">',
    '<graph defaultedgetype="undirected" mode="static">',
    '<attributes class="node" mode="static">',
    '<attribute id="is_set" title="is_set" type="boolean"/>',
    '<attribute id="is_part" title="is_part" type="boolean"/>',
    "</attributes>",
    "<nodes>",
]
MIDDLE = ["</nodes>", "<edges>"]
FOOTER = ["</edges>", "</graph>", "</gexf>"]


def xml_escape(text: Column) -> Column:
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, esc in [("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")]:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _fixed(spark: SparkSession, lines: list[str], section: int) -> DataFrame:
    return spark.createDataFrame([(section, f"{i:06d}", line) for i, line in enumerate(lines)], "section int, k string, value string")


def export_graph(nodes: DataFrame, edges: DataFrame, path: str) -> str:
    """Write ``nodes(id, label, r, g, b, is_set, is_part)`` and ``edges(id, source, target, weight)``."""
    spark = nodes.sparkSession
    node_lines = nodes.select(
        F.lit(1).alias("section"),
        F.col("id").alias("k"),
        F.format_string(
            '<node id="%s" label="%s"><attvalues><attvalue for="is_set" value="%s"/><attvalue for="is_part" value="%s"/>'
            '</attvalues><viz:color r="%d" g="%d" b="%d"/></node>',
            xml_escape(F.col("id")), xml_escape(F.coalesce(F.col("label"), F.lit(""))),
            F.lower(F.col("is_set").cast("string")), F.lower(F.col("is_part").cast("string")),
            F.col("r"), F.col("g"), F.col("b"),
        ).alias("value"),
    )
    edge_lines = edges.select(
        F.lit(3).alias("section"),
        F.col("id").alias("k"),
        F.format_string(
            '<edge id="%s" source="%s" target="%s" weight="%d"/>',
            xml_escape(F.col("id")), xml_escape(F.col("source")), xml_escape(F.col("target")), F.col("weight"),
        ).alias("value"),
    )
    doc = (
        _fixed(spark, HEADER, 0)
        .unionByName(node_lines)
        .unionByName(_fixed(spark, MIDDLE, 2))
        .unionByName(edge_lines)
        .unionByName(_fixed(spark, FOOTER, 4))
    )
    doc.orderBy("section", "k").select("value").write.mode("errorifexists").text(path)
    return path
