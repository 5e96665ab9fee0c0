"""Exact copies by content sort.

Normalised texts are dealt into key ranges by sampled splitters and sorted, so
equal texts become neighbours; each is compared in full with the one before it
and the smallest identifier of a run stays.  The sort key leads with the first
characters and a hash of the text, which keeps the sampled splitters short
whatever the length of the texts.

A text with very many copies is counted first (one small row per task and
text leaves the tasks), and its rows are dealt over as many slots as its count
asks for.  The sizes and smallest identifiers of the slots' sorted runs are
then combined for each such text.  There can be at most ``SHARES`` of them for
each shuffle partition, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

#: A text is dealt over slots from this share of a partition's rows on.
SHARES = 4
LEAD_CHARS = 16


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """One row per input row, saying which row of its group of equal texts stays.

    Returns ``row`` (a struct of the ``carry`` columns, by default the id),
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  The smallest id
    stays; rows without an id give way to rows with one; of rows repeated with
    the same id and text exactly one is kept.  An empty input gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or [id_col]]).alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        normalised(F.col(f"`{text_col}`")).alias("norm"),
    ).withColumn("sha", F.sha2("norm", 256))
    share = max(1, docs.count() // (SHARES * parts))
    frequent = (
        rows.groupBy("sha").agg(F.count("*").alias("copies")).where(F.col("copies") > share)
    )
    slot = F.when(
        F.col("copies").isNotNull(), F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / share))
    ).otherwise(0)
    keyed = rows.join(F.broadcast(frequent), "sha", "left").select(
        "*", F.substring("norm", 1, LEAD_CHARS).alias("lead"),
        F.xxhash64("norm").alias("hash"), slot.alias("slot"),
    )
    by_text = Window.partitionBy("lead", "hash", "slot", "norm").orderBy(F.col("id").asc_nulls_last())
    whole = by_text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = cut_lineage(keyed.repartitionByRange(parts, "lead", "hash", "slot").select(
        "row", "id", "sha", F.col("copies").isNotNull().alias("dealt"),
        F.row_number().over(by_text).alias("place"),
        F.min("id").over(whole).alias("run_first"),
        F.count("*").over(whole).alias("run_size"),
    ))
    totals = runs.where("dealt AND place = 1").groupBy("sha").agg(
        F.min("run_first").alias("first_id"), F.sum("run_size").alias("total"))
    keep = F.when(F.col("dealt"), F.col("first_id")).otherwise(F.col("run_first"))
    return runs.join(F.broadcast(totals), "sha", "left").select(
        "row",
        keep.alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
