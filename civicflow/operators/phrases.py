"""Phrases that recur in many rows, of any length.

A phrase can only be frequent where all its parts are.  Each pass counts
phrases of up to twice the length of the pass before, and only inside the
stretches of text that are still frequent, so a few passes reach any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

SHORTEST = 3


def words_of(text: Column) -> Column:
    """The longest runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)


def recurring_phrases(rows: DataFrame, min_share: float, shortest: int = SHORTEST) -> DataFrame:
    """``phrase``, its number of ``words``, how many ``rows`` contain it, and their ``share`` of all rows.

    ``rows`` has one column ``words``.  Returned are phrases of at least
    ``shortest`` words in at least ``min_share`` of the rows, except those that
    only ever occur inside a phrase one word longer found in equally many.
    """
    texts = cut_lineage(rows.groupBy("words").agg(F.count(F.lit(1)).alias("n"))).withColumn("id", F.monotonically_increasing_id())
    total = texts.agg(F.sum("n")).first()[0] or 1
    stretches = texts.select("*", F.lit(1).alias("first"), F.size("words").alias("last"))
    counted = []
    while True:
        longest = 2 * shortest - 1
        starts = stretches.where(F.col("last") - F.col("first") >= shortest - 1).select(
            "*", F.explode(F.sequence("first", F.col("last") - shortest + 1)).alias("at"))
        lengths = F.sequence(F.lit(shortest), F.least(F.lit(longest), F.col("last") - F.col("at") + 1))
        phrases = starts.select("id", "n", "words", "at", F.explode(lengths).alias("length")).select(
            "id", "n", F.slice("words", F.col("at"), F.col("length")).alias("phrase"))
        counted.append(cut_lineage(phrases.distinct().groupBy("phrase").agg(F.sum("n").alias("rows")).where(F.col("rows") / total >= min_share)))
        whole = counted[-1].where(F.size("phrase") == longest)
        if whole.isEmpty():
            break
        # Neighbouring starts of frequent phrases make one stretch; longer phrases lie inside one.
        alive = starts.where(F.col("at") + longest - 1 <= F.col("last")).withColumn(
            "phrase", F.slice("words", F.col("at"), longest)).join(whole, "phrase", "left_semi")
        gap = F.col("at") - F.row_number().over(Window.partitionBy("id").orderBy("at"))
        stretches = cut_lineage(alive.select("id", "n", "at", gap.alias("stretch")).groupBy("id", "n", "stretch").agg(
            F.min("at").alias("first"), (F.max("at") + longest - 1).alias("last")).join(texts.select("id", "words"), "id").drop("stretch"))
        shortest = longest + 1
    found = reduce(DataFrame.unionByName, counted)
    size = F.size("phrase")
    inner = found.where(size > 1).select("rows", F.explode(F.array(
        F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    return found.join(inner, ["phrase", "rows"], "left_anti").select(
        F.array_join("phrase", " ").alias("phrase"), size.alias("words"), "rows", (F.col("rows") / total).alias("share"))
