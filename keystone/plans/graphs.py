"""Jobs over the three raw edge files: parsing, degrees, heaviest edges and PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.cleaning import recode
from keystone.functions.color import hex_color
from keystone.operators import graph
from keystone.operators.relational import top_k
from keystone.session import output_path
from keystone.sources.delimited import write_delimited, write_lines
from keystone.sources.edges import (
    classify_edge_lines,
    parsed_edges,
    plain_edges,
    quarantined,
    ranked_edges,
    text_edges,
    weighted_edges,
)
from keystone.sources.tables import read_table
from keystone.session import cut_lineage


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def edge_lines_parse(spark: SparkSession, lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed edges of all three files; invalid lines go to ``quarantine_path`` with a reason.

    The classification is materialised once, so edges and quarantine come from
    the same single pass over the lines.
    """
    classified = cut_lineage(classify_edge_lines(lines))
    if quarantine_path:
        quarantined(classified).write.mode("errorifexists").parquet(quarantine_path)
    return parsed_edges(classified)


def pagerank_top(edges: DataFrame, rounds: int, k: int = 10, teleport: DataFrame | None = None) -> DataFrame:
    scores = graph.pagerank(edges, rounds=rounds, teleport=teleport)
    return top_k(scores, [F.desc("score"), F.asc("node")], k)


def top_lines(top: DataFrame) -> DataFrame:
    """``rank<TAB>node<TAB>score`` text lines of a ranked top-k table."""
    return top.select(F.concat_ws("\t", "rank", "node", F.format_string("%.8f", "score")).alias("value"))


def chart_links(lines: DataFrame) -> DataFrame:
    """Links of the weighted file as a chart draws them: style by weight, radius and fill of both ends by degree."""
    edges = parsed_edges(classify_edge_lines(lines.where(F.col("graph") == "weighted"))).drop("graph")
    links, weight = graph.with_end_degrees(edges), F.col("weight")
    radius = lambda end: (F.lit(5) + 2 * F.col(f"{end}_degree")).alias(f"{end}_radius")

    def fill(end: str) -> Column:
        # 255 * (1 - degree / 9) to the nearest integer; white at 0, blue from 9 on.
        paler = F.greatest(F.floor((F.lit(170) * (9 - F.col(f"{end}_degree")) + 3) / 6), F.lit(0))
        return hex_color(paler, paler, F.lit(255)).alias(f"{end}_fill")

    return links.select(
        "line_id", "src", "dst", "weight",
        recode(weight, {0: "black"}, "green").alias("stroke"), recode(weight, {0: "3 3"}, "2 0").alias("dash"),
        recode(weight, {0: 1.5}, 4.0).alias("width"), radius("src"), radius("dst"), fill("src"), fill("dst"),
    )


def run_edge_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_lines_parse(spark, _lines(spark, data_dir), output_path(spark, "edge_lines_quarantine"))


def run_heaviest_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    result = graph.heaviest_out_edge(weighted_edges(_lines(spark, data_dir)))
    result = cut_lineage(result)
    write_delimited(result, output_path(spark, "heaviest_out_edges"), sep="\t", header=False)
    return result


def run_degree_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_difference(plain_edges(_lines(spark, data_dir)))


def run_degree_difference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = cut_lineage(graph.degree_difference_histogram(plain_edges(_lines(spark, data_dir))))
    write_delimited(hist.orderBy("diff"), output_path(spark, "degree_difference_histogram"), sep="\t", single_file=True)
    return hist


def run_incident_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.incident_degree(plain_edges(_lines(spark, data_dir)))


def run_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.nodes_of(plain_edges(_lines(spark, data_dir)))


def run_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degree(ranked_edges(_lines(spark, data_dir)))


def run_pagerank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = graph.pagerank(ranked_edges(_lines(spark, data_dir)), rounds=10)
    scores.write.mode("errorifexists").parquet(output_path(spark, "pagerank_scores"))
    return scores


def run_pagerank_top10_25_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    top = cut_lineage(pagerank_top(ranked_edges(_lines(spark, data_dir)), rounds=25))
    write_lines(top_lines(top), output_path(spark, "pagerank_top10_25_rounds"), single_file=True)
    return top


def run_personalized_pagerank_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = ranked_edges(_lines(spark, data_dir))
    teleport = graph.hashed_teleport(graph.nodes_of(edges), seed=0)
    top = cut_lineage(pagerank_top(edges, rounds=10, teleport=teleport))
    write_lines(top_lines(top), output_path(spark, "personalized_pagerank_top10"), single_file=True)
    return top


def run_personalized_pagerank_top10_25_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = ranked_edges(_lines(spark, data_dir))
    teleport = graph.hashed_teleport(graph.nodes_of(edges), seed=0)
    top = cut_lineage(pagerank_top(edges, rounds=25, teleport=teleport))
    ranking = top.select(F.col("node").alias("node_id"), "score")
    write_delimited(ranking, output_path(spark, "personalized_pagerank_top10_25_rounds"), header=True, single_file=True)
    return top


def run_node_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly the neighbours of each node of the large edge file are linked to each other."""
    return graph.clustering(text_edges(read_table(spark, data_dir, "large_edge_lines")))


def run_degree_difference_histogram_large(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "large_edge_lines")
    hist = cut_lineage(graph.degree_difference_histogram(text_edges(lines)))
    write_delimited(hist.orderBy("diff"), output_path(spark, "degree_difference_histogram_large"), single_file=True)
    return hist


def run_graph_chart_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_links(_lines(spark, data_dir))


# Reference SQL (DuckDB) over views named edge_lines and large_edge_lines.

CLASSIFIED_SQL = r"""(
  WITH l AS (
    SELECT line_id, graph, line, regexp_replace(line, '\t+$', '') AS t FROM edge_lines
  ), s AS (
    SELECT line_id, graph, line, string_split(t, chr(9)) AS tabs,
           string_split_regex(regexp_replace(t, '^\s+|\s+$', '', 'g'), '\s+') AS words,
           regexp_replace(t, '^\s+|\s+$', '', 'g') AS stripped
    FROM l
  )
  SELECT line_id, graph,
    CASE
      WHEN graph = 'weighted' AND len(tabs) = 3 AND regexp_full_match(tabs[2], '-?[0-9]+') AND regexp_full_match(tabs[3], '-?[0-9]+')
           AND TRY_CAST(tabs[2] AS BIGINT) IS NOT NULL AND TRY_CAST(tabs[3] AS BIGINT) IS NOT NULL THEN 'edge'
      WHEN graph = 'plain' AND len(tabs) >= 2 THEN 'edge'
      WHEN graph = 'ranked' AND starts_with(line, '%') THEN 'comment'
      WHEN graph = 'ranked' AND stripped <> '' AND len(words) >= 2 AND regexp_full_match(words[1], '-?[0-9]+') AND regexp_full_match(words[2], '-?[0-9]+')
           AND TRY_CAST(words[1] AS BIGINT) IS NOT NULL AND TRY_CAST(words[2] AS BIGINT) IS NOT NULL THEN 'edge'
      ELSE 'invalid' END AS kind,
    CASE WHEN graph = 'ranked' THEN CAST(TRY_CAST(words[1] AS BIGINT) AS VARCHAR) ELSE tabs[1] END AS src,
    CASE WHEN graph = 'weighted' THEN CAST(TRY_CAST(tabs[2] AS BIGINT) AS VARCHAR)
         WHEN graph = 'ranked' THEN CAST(TRY_CAST(words[2] AS BIGINT) AS VARCHAR) ELSE tabs[2] END AS dst,
    CASE WHEN graph = 'weighted' THEN TRY_CAST(tabs[3] AS BIGINT) END AS weight
  FROM s
)"""

EDGE_LINES_PARSE_SQL = f"SELECT line_id, graph, src, dst, weight FROM {CLASSIFIED_SQL} WHERE kind = 'edge'"

PLAIN_SQL = f"(SELECT src, dst FROM {CLASSIFIED_SQL} WHERE kind = 'edge' AND graph = 'plain')"
RANKED_SQL = f"(SELECT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst FROM {CLASSIFIED_SQL} WHERE kind = 'edge' AND graph = 'ranked')"
WEIGHTED_SQL = f"(SELECT src, CAST(dst AS BIGINT) AS dst, weight FROM {CLASSIFIED_SQL} WHERE kind = 'edge' AND graph = 'weighted')"

HEAVIEST_OUT_EDGES_SQL = f"""
SELECT src, dst, weight FROM (
  SELECT src, dst, weight, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS rn FROM {WEIGHTED_SQL}
) WHERE rn = 1
"""

DEGREE_DIFFERENCES_SQL = f"""
SELECT node, CAST(sum(d) AS BIGINT) AS diff FROM (
  SELECT src AS node, 1 AS d FROM {PLAIN_SQL} UNION ALL SELECT dst, -1 FROM {PLAIN_SQL}
) GROUP BY node
"""

DEGREE_DIFFERENCE_HISTOGRAM_SQL = f"SELECT diff, count(*) AS num_nodes FROM ({DEGREE_DIFFERENCES_SQL}) GROUP BY diff"

INCIDENT_DEGREES_SQL = f"""
SELECT node, count(*) AS degree FROM (
  SELECT src AS node FROM {PLAIN_SQL} UNION ALL SELECT dst FROM {PLAIN_SQL} WHERE dst <> src
) GROUP BY node
"""

GRAPH_NODES_SQL = f"SELECT src AS node FROM {PLAIN_SQL} UNION SELECT dst FROM {PLAIN_SQL}"

OUT_DEGREES_SQL = f"SELECT src AS node, count(*) AS out_degree FROM {RANKED_SQL} GROUP BY src"


def pagerank_sql(rounds: int, personalized: bool = False, top: int | None = None) -> str:
    """PageRank unrolled to one CTE per round."""
    from keystone.functions.hashing import duckdb_unit_hash

    if personalized:
        h = duckdb_unit_hash("'0:' || CAST(node AS VARCHAR)")
        tele = f"(SELECT node, h / sum(h) OVER () AS t FROM (SELECT node, {h} AS h FROM nodes))"
    else:
        tele = "(SELECT node, 1.0 / (SELECT count(*) FROM nodes) AS t FROM nodes)"
    ctes = [
        f"e AS {RANKED_SQL}",
        "nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e)",
        "outd AS (SELECT src, count(*) AS out FROM e GROUP BY src)",
        f"tele AS {tele}",
        "r0 AS (SELECT node, 1.0 / (SELECT count(*) FROM nodes) AS r FROM nodes)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS (SELECT t.node, 0.85 * coalesce(s.s, 0) + 0.15 * t.t AS r FROM tele t LEFT JOIN "
            f"(SELECT e.dst, sum(p.r / o.out) AS s FROM e JOIN r{i - 1} p ON e.src = p.node JOIN outd o ON o.src = e.src GROUP BY e.dst) s "
            f"ON s.dst = t.node)"
        )
    body = f"SELECT node, r AS score FROM r{rounds}"
    if top:
        body = (
            f"SELECT CAST(row_number() OVER (ORDER BY score DESC, node) AS INTEGER) AS rank, node, score "
            f"FROM ({body}) ORDER BY rank LIMIT {top}"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + body


PAGERANK_SCORES_SQL = pagerank_sql(10)
PAGERANK_TOP10_25_ROUNDS_SQL = pagerank_sql(25, top=10)
PERSONALIZED_PAGERANK_TOP10_SQL = pagerank_sql(10, personalized=True, top=10)
PERSONALIZED_PAGERANK_TOP10_25_ROUNDS_SQL = pagerank_sql(25, personalized=True, top=10)

DEGREE_DIFFERENCE_HISTOGRAM_LARGE_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS t FROM large_edge_lines),
     e AS (SELECT t[1] AS src, t[2] AS dst FROM f WHERE len(t) >= 2)
SELECT diff, count(*) AS num_nodes FROM (
  SELECT CAST(sum(d) AS BIGINT) AS diff FROM (SELECT src AS node, 1 AS d FROM e UNION ALL SELECT dst, -1 FROM e) GROUP BY node
) GROUP BY diff
"""

NODE_CLUSTERING_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS t FROM large_edge_lines),
     e AS (SELECT t[1] AS a, t[2] AS b FROM f WHERE len(t) >= 2),
     both_ways AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
     p AS (SELECT a, b FROM both_ways WHERE a <> b),
     n AS (SELECT a AS node, count(*) AS neighbours FROM p GROUP BY a),
     t AS (SELECT x.a AS node, count(*) AS triangles
           FROM p x JOIN p z ON z.a = x.b AND z.a < z.b JOIN p y ON y.a = x.a AND y.b = z.b GROUP BY x.a)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) ELSE 0 END AS clustering
FROM (SELECT DISTINCT a AS node FROM both_ways) LEFT JOIN n USING (node) LEFT JOIN t USING (node)
"""

GRAPH_CHART_LINKS_SQL = f"""
WITH e AS (SELECT line_id, src, dst, weight FROM {CLASSIFIED_SQL} WHERE kind = 'edge' AND graph = 'weighted'),
     d AS (SELECT node, count(*) AS degree FROM (SELECT src AS node FROM e UNION ALL SELECT dst FROM e WHERE dst <> src) GROUP BY node),
     c AS (SELECT node, 5 + 2 * degree AS radius,
                  '#' || repeat(printf('%02X', CAST(greatest(round(255 * (9 - degree) / 9.0), 0) AS INTEGER)), 2) || 'FF' AS fill FROM d)
SELECT line_id, src, dst, weight,
  CASE WHEN weight = 0 THEN 'black' ELSE 'green' END AS stroke, CASE WHEN weight = 0 THEN '3 3' ELSE '2 0' END AS dash,
  CASE WHEN weight = 0 THEN 1.5 ELSE 4.0 END AS width,
  s.radius AS src_radius, t.radius AS dst_radius, s.fill AS src_fill, t.fill AS dst_fill
FROM e JOIN c s ON s.node = src JOIN c t ON t.node = dst
"""
