"""Newest-copy selection and duplicate reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def latest_per_key(
    df: DataFrame, key: str | list[str], order: list[str], columns: list[str | Column] | None = None, where: Column | None = None,
) -> DataFrame:
    """One whole row per key: the row with the greatest ``order`` values.

    Runs as a grouped ``max_by`` so each map task pre-aggregates its copies
    before the shuffle; a key holding a large share of rows never lands in
    one task as raw rows.  Ties on ``order`` go to the row with the greatest
    content hash, so the choice is whole and repeatable.

    With ``columns`` (names or named expressions) only those of the chosen rows are returned, and with
    ``where`` only chosen rows for which it holds.  The choice stays the same:
    all copies and all their columns take part, but what is not returned is
    not moved between tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*(columns or df.columns))
    ranking = F.struct(*[F.col(c) for c in order], _row_hash(df))
    names = [f"__k{i}" for i in range(len(keys))]
    copies = df.select(
        *[F.col(k).alias(name) for k, name in zip(keys, names)], ranking.alias("__ranking"),
        (packed if where is None else F.when(where, packed)).alias("__row"))
    best = copies.groupBy(*names).agg(F.max_by("__row", "__ranking").alias("__row"))
    if where is not None:
        best = best.where(F.col("__row").isNotNull())
    # Keys come from the grouping, so that a join on them finds the rows in place.
    out = best.select("__row.*", *names)
    for k, name in zip(keys, names):
        if k in out.columns:
            out = out.withColumn(k, F.col(name))
    return out.drop(*names)


def duplicate_keys(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keys seen at least twice: copies, distinct versions and first/last times."""
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(whole_row).alias("versions"),
            F.min(time_col).alias("first_fetched"),
            F.max(time_col).alias("last_fetched"),
        )
        .where(F.col("copies") >= 2)
    )
