"""Parse raw edge files (one text line per row) into typed edges, quarantining bad lines.

Three line formats are supported, named by the ``graph`` column:

* ``weighted``: ``src<TAB>dst<TAB>weight``, exactly three fields; dst and
  weight are 64-bit integers, src stays text.
* ``plain``: ``src<TAB>dst`` with two or more fields; extra fields are ignored
  and both ends stay text.
* ``ranked``: two integers separated by runs of white space, outer blanks
  ignored, extra tokens ignored; lines starting with ``%`` are comments.

Trailing TABs are dropped first.  Every line is classified exactly once as an
edge, a comment or invalid (with a reason), in one narrow projection, so the
parse is a single map-only pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+$"


def _int64(text: Column) -> Column:
    """The 64-bit value of text made of an optional '-' and digits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, graph, kind, src, dst, weight, reason)`` for every line.

    ``kind`` is ``edge``, ``comment`` or ``invalid``; integer ends are written
    back in plain decimal form.
    """
    line = F.regexp_replace(F.col("line"), "\t+$", "")
    tabs = F.split(line, "\t", -1)
    n_tabs = F.size(tabs)
    words = F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s+", -1)
    stripped_empty = F.regexp_replace(line, r"^\s+|\s+$", "") == ""

    w_dst, w_weight = _int64(F.get(tabs, 1)), _int64(F.get(tabs, 2))
    r_src, r_dst = _int64(F.get(words, 0)), _int64(F.get(words, 1))

    graph = F.col("graph")
    is_weighted, is_plain, is_ranked = graph == "weighted", graph == "plain", graph == "ranked"
    comment = is_ranked & F.col("line").startswith("%")

    reason = (
        F.when(F.col("line").isNull(), F.lit("missing line"))
        .when(is_weighted & (n_tabs != 3), F.lit("weighted line needs exactly 3 tab-separated fields"))
        .when(is_weighted & (w_dst.isNull() | w_weight.isNull()), F.lit("weighted dst or weight is not a 64-bit integer"))
        .when(is_plain & (n_tabs < 2), F.lit("plain line needs at least 2 tab-separated fields"))
        .when(is_ranked & ~comment & (stripped_empty | (F.size(words) < 2)), F.lit("ranked line needs 2 tokens"))
        .when(is_ranked & ~comment & (r_src.isNull() | r_dst.isNull()), F.lit("ranked token is not a 64-bit integer"))
        .when(~(is_weighted | is_plain | is_ranked), F.lit("unknown graph"))
    )
    kind = F.when(comment, F.lit("comment")).when(reason.isNotNull(), F.lit("invalid")).otherwise(F.lit("edge"))

    src = (
        F.when(is_weighted, F.get(tabs, 0))
        .when(is_plain, F.get(tabs, 0))
        .when(is_ranked, r_src.cast("string"))
    )
    dst = (
        F.when(is_weighted, w_dst.cast("string"))
        .when(is_plain, F.get(tabs, 1))
        .when(is_ranked, r_dst.cast("string"))
    )
    weight = F.when(is_weighted, w_weight)
    return lines.select(
        "line_id",
        "graph",
        kind.alias("kind"),
        F.when(kind == "edge", src).alias("src"),
        F.when(kind == "edge", dst).alias("dst"),
        F.when(kind == "edge", weight).cast("long").alias("weight"),
        F.when(kind == "invalid", reason).alias("reason"),
    )


def parsed_edges(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "edge").select("line_id", "graph", "src", "dst", "weight")


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "invalid").select("line_id", "graph", "reason")


def weighted_edges(lines: DataFrame) -> DataFrame:
    """``(src string, dst bigint, weight bigint)`` of valid weighted lines."""
    e = parsed_edges(classify_edge_lines(lines.where(F.col("graph") == "weighted")))
    return e.select("src", F.col("dst").cast("long").alias("dst"), "weight")


def plain_edges(lines: DataFrame) -> DataFrame:
    """``(src string, dst string)`` of valid plain lines."""
    return parsed_edges(classify_edge_lines(lines.where(F.col("graph") == "plain"))).select("src", "dst")


def text_edges(lines: DataFrame) -> DataFrame:
    """``(src string, dst string)`` of the valid lines of one whole file in the plain format."""
    return plain_edges(lines.withColumn("graph", F.lit("plain")))


def ranked_edges(lines: DataFrame) -> DataFrame:
    """``(src bigint, dst bigint)`` of valid ranked lines."""
    e = parsed_edges(classify_edge_lines(lines.where(F.col("graph") == "ranked")))
    return e.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
