"""Removal of lines that repeat across many sites.

Every distinct line carries a HyperLogLog sketch of the sites it was seen on;
sketches merge by aggregation, so a line that stands in a third of all
documents leaves each task as one small row.  A line whose estimate is clearly
above the threshold is boilerplate; lines near the threshold get an exact
distinct count before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

SKETCH_LG = 10
#: Three standard errors of a sketch with 2**SKETCH_LG registers.
SLACK = 3 * 1.04 / 2 ** (SKETCH_LG / 2)


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines with their place, two hashes, and the row and site they come from."""
    return docs.select(
        "row_key", "site", F.posexplode(F.split("body", "\n")).alias("place", "line")
    ).where(F.trim("line") != "").select(
        "row_key", "site", "place", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")
    )


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``h1``, ``h2``) of the lines seen on at least ``min_sites`` distinct sites."""
    sketched = cut_lineage(
        lines.where(F.col("site").isNotNull()).groupBy("h1", "h2")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - SLACK))
    )
    clear = sketched.where(F.col("sites") > min_sites * (1 + SLACK)).select("h1", "h2")
    near = sketched.where(F.col("sites") <= min_sites * (1 + SLACK)).select("h1", "h2")
    counted = (
        lines.join(near, ["h1", "h2"]).groupBy("h1", "h2")
        .agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites)
    )
    return cut_lineage(clear.unionByName(counted.select("h1", "h2")))


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Every document without the lines that at least ``min_sites`` sites share.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text``.
    Blank lines stay; a missing text is empty and has no lines; rows without a
    site count for none but are cleaned like the others; repeated rows are
    cleaned alike.  Lines are equal when identical.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{site_col}`").cast("string").alias("site"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body"),
    ).withColumn("row_key", F.xxhash64("doc_id", "body"))
    lines = _lines(rows)
    hits = (
        lines.join(spread_lines(lines, min_sites), ["h1", "h2"])
        .groupBy("row_key").agg(F.collect_set("place").alias("gone"))
    )
    split = F.split("body", "\n")
    left = F.when(F.col("gone").isNull(), F.col("body")).otherwise(F.array_join(
        F.filter(split, lambda line, i: ~F.array_contains("gone", i)), "\n"))
    return rows.join(hits, "row_key", "left").select(
        "doc_id",
        F.when(F.col("body") == "", 0).otherwise(F.size(split)).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"),
        left.alias("text"),
    )
