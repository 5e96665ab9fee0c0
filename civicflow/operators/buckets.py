"""Rare-value bucketing of category columns.

Every original value is counted exactly (case, blanks and Unicode form
matter) in one pass over all columns; frequent values become their upper-case
form, the rest become ``OTHER`` unless their upper-case form is a kept label.
Each original value maps once, so there are no cascades between values that
differ only by case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import stored_by


DEFAULT_THRESHOLD = 100
DEFAULT_KEEP = ("UNSPECIFIED",)
DEFAULT_OTHER = "OTHER"


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, count) for every non-NULL value of every listed column.

    One scan: the columns are unpivoted and counted with map-side partial
    aggregation, so a value held by a large share of rows costs one partial
    count per task.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                  for c in columns])
    )
    return (
        df.select(pairs.alias("cv"))
        .select("cv.column", "cv.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .count()
    )


def bucket_rare_categories(
    df: DataFrame,
    columns: list[str],
    threshold: int = DEFAULT_THRESHOLD,
    keep: tuple[str, ...] = DEFAULT_KEEP,
    other: str = DEFAULT_OTHER,
) -> DataFrame:
    """Replace each listed column's values by their bucket; NULL stays NULL."""
    frequent = stored_by(
        value_frequencies(df, columns).where(F.col("count") > threshold).select("column", "value"), "column")
    return label_values(df, columns, frequent, keep, other)


def label_values(
    df: DataFrame,
    columns: list[str],
    frequent: DataFrame,
    keep: tuple[str, ...] = DEFAULT_KEEP,
    other: str = DEFAULT_OTHER,
) -> DataFrame:
    """Replace each listed column's values by their bucket, given the ``frequent`` ones (column, value)."""
    out = df
    for i, c in enumerate(columns):
        flag = f"__frequent{i}"
        hits = frequent.where(F.col("column") == c).select(
            F.col("value").alias(f"__v{i}"), F.lit(True).alias(flag)
        )
        out = out.join(hits, out[c] == hits[f"__v{i}"], "left").drop(f"__v{i}")
        is_frequent = F.col(flag).isNotNull()
        out = out.withColumn(c, _bucket_by(F.col(c), is_frequent, keep, other)).drop(flag)
    return out


def _bucket_by(value, is_frequent, keep, other):
    upper = F.upper(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(is_frequent, upper)
        .when(upper.isin(list(keep)), upper)
        .otherwise(F.lit(other))
    )
