"""Grouped statistics: wait-time moments, exact and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.keys import number_rows
from civicflow.session import cut_lineage


def moment_aggs(value: str, prefix: str = "waittime_hours") -> list[Column]:
    """count, population standard deviation (0 for one row) and mean of ``value``."""
    return [
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.stddev_pop(value), F.lit(0.0)).alias(f"stdev_{prefix}"),
        F.avg(value).alias(f"mean_{prefix}"),
    ]


def grouped_moments(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """``count, stdev_…, mean_…`` followed by the group columns."""
    return df.groupBy(*group_cols).agg(*moment_aggs(value)).select(
        "count", "stdev_waittime_hours", "mean_waittime_hours", *group_cols
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Exact linear-interpolation quantiles per group, computed by a distributed sort.

    Rows are ranked globally by (group, value) through a range-partitioned
    sort, so a group holding a large share of rows is spread over many tasks.
    For probability q and n values the quantile sits at zero-based position
    q·(n-1) within its group: the two neighbouring order statistics are
    picked out by position and interpolated.  Returns the group columns,
    ``count``, ``min``, ``max`` and one column per named probability.
    """
    vals = cut_lineage(df.select(*group_cols, F.col(value).alias("__v")).where(F.col("__v").isNotNull()))
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col("__v").asc()]
    ranked = number_rows(vals, order, "__p")
    groups = ranked.groupBy(*group_cols).agg(
        F.min("__p").alias("__start"),
        F.count(F.lit(1)).alias("count"),
        F.min("__v").alias("min"),
        F.max("__v").alias("max"),
    )
    wanted = []
    for name, q in probabilities.items():
        pos = F.lit(q) * (F.col("count") - 1)
        lo = F.floor(pos).cast("long")
        wanted.append(F.struct(F.lit(name).alias("q"), lo.alias("lo"), (pos - lo).alias("frac")))
    targets = groups.select(
        *group_cols, "count", "min", "max", "__start", F.explode(F.array(*wanted)).alias("t")
    ).select(
        *group_cols, "count", "min", "max",
        F.col("t.q").alias("q"),
        F.col("t.frac").alias("frac"),
        (F.col("__start") + F.col("t.lo")).alias("__lo"),
    )
    # The picked positions are few (groups x probabilities x 2); fetch both neighbours.
    needed = targets.select(F.explode(F.array(F.col("__lo"), F.col("__lo") + 1)).alias("__p")).distinct()
    picked = ranked.join(needed, "__p", "left_semi").select("__p", "__v")
    lo_v = picked.select(F.col("__p").alias("__lo"), F.col("__v").alias("__vlo"))
    hi_v = picked.select((F.col("__p") - 1).alias("__lo"), F.col("__v").alias("__vhi"))
    valued = targets.join(lo_v, "__lo", "left").join(hi_v, "__lo", "left")
    interp = F.when(F.col("frac") == 0, F.col("__vlo")).otherwise(
        F.col("__vlo") + F.col("frac") * (F.col("__vhi") - F.col("__vlo"))
    )
    per_q = [
        F.max(F.when(F.col("q") == name, interp)).alias(name) for name in probabilities
    ]
    out = valued.groupBy(*group_cols, "count", "min", "max").agg(*per_q)
    return out.select(*group_cols, "count", "min", *list(probabilities), "max")


def approx_quantiles(
    df: DataFrame, group_cols: list[str], value: str, probabilities: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (relative rank error 1/accuracy)."""
    qs = list(probabilities.values())
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx(value, qs, accuracy).alias("__q"),
    )
    return agg.select(
        *group_cols, "count",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(probabilities)],
    )
