"""Data profiles: shapes, time ranges, summaries, NULL counts and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.operators.buckets import value_frequencies
from civicflow.functions.time import cursor_text, micros_to_ntz, ntz_to_micros
from civicflow.operators.stats import exact_quantiles
from civicflow.session import cut_lineage


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns, column_names) for each named table, one job per table."""
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
    ])
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.lit(len(df.columns)).alias("columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_range(df: DataFrame, column: str = "created_date") -> DataFrame:
    """Earliest and latest of a timestamp column, the earliest also as cursor text."""
    agg = df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))
    return agg.select("earliest", "latest", cursor_text(F.col("earliest")).alias("earliest_cursor"))


def describe_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, min, quartiles and max of timestamp columns, one row per column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), ntz_to_micros(F.col(c)).alias("m"))
                      for c in columns])
        ).alias("cm")
    ).select("cm.column_name", "cm.m")
    long = cut_lineage(long)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    moments = long.groupBy("column_name").agg(
        F.count("m").alias("count"),
        # Integer sums: a double can't hold the sum of many microsecond counts.
        F.expr("cast(round(sum(cast(m AS decimal(20,0))) / count(m)) AS long)").alias("mean_m"),
    )
    quant = exact_quantiles(long, ["column_name"], "m", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    out = names.join(moments, "column_name", "left").join(
        quant.drop("count"), "column_name", "left"
    )
    def to_ts(c: str):
        return micros_to_ntz(F.round(F.col(c)).cast("long"))

    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        to_ts("mean_m").alias("mean"),
        to_ts("min").alias("min"),
        to_ts("p25").alias("p25"),
        to_ts("p50").alias("p50"),
        to_ts("p75").alias("p75"),
        to_ts("max").alias("max"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count, null_share) for columns with at least one NULL."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = counts.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                      for c in df.columns])
        ).alias("x"),
    ).select("__rows", "x.column_name", "x.null_count")
    return long.where(F.col("null_count") > 0).select(
        "column_name", "null_count", (F.col("null_count") / F.col("__rows")).alias("null_share")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value, count, rank) of non-NULL values; ties share a rank."""
    counts = df.where(F.col(column).isNotNull()).groupBy(
        F.col(column).cast("string").alias("value")
    ).count()
    # rank = 1 + number of values with a larger count.  The histogram of counts
    # has at most sqrt(2 * rows) entries (distinct counts sum to at most the row
    # count), so its ordered running sum is small whatever the data size.
    hist = counts.groupBy("count").agg(F.count(F.lit(1)).alias("__values"))
    w = Window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "count", (F.lit(1) + F.coalesce(F.sum("__values").over(w), F.lit(0))).cast("int").alias("rank")
    )
    return counts.join(ranks, "count").select("value", "count", "rank")


def category_distribution(df: DataFrame, columns: list[str], max_values: int = 10) -> DataFrame:
    """Value counts and shares for columns with at most ``max_values`` distinct values."""
    freq = value_frequencies(df, columns)
    per_column = freq.groupBy("column").agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("count").alias("__total")
    ).where(F.col("__distinct") <= max_values)
    return freq.join(per_column, "column").select(
        F.col("column").alias("column_name"),
        "value",
        "count",
        (F.col("count") / F.col("__total")).alias("share"),
    )
