"""Work in order of time within a key, however many rows one key has.

A window over a key would put all its rows in one task.  Here time is cut into
ranges; rows are only ordered within their key and range, and what earlier
ranges hand on is one value per range.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.time import ntz_to_micros

RANGE_SECONDS = 3600
_EARLIER = (Window.unboundedPreceding, -1)


def _range_of(time: Column, seconds: int) -> Column:
    return F.floor(ntz_to_micros(time) / F.lit(seconds * 1_000_000))


def merge_periods(rows: DataFrame, keys: list[str], start: str, end: str, id_col: str,
                  range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Merge periods of equal keys that share a moment, directly or through others.

    A period runs from ``start`` to ``end``, both included, and never ends
    before it starts.  NULL keys equal each other.  Returns the keys, the least
    ``id_col``, ``periods`` (how many were merged), ``started`` and ``ended``.
    """
    part = Window.partitionBy(*keys, "__range")
    ranged = rows.withColumn("__range", _range_of(F.col(start), range_seconds))
    reached = F.max(F.col(end)).over(part.orderBy(start, id_col).rowsBetween(*_EARLIER))
    per_range = Window.partitionBy(*keys).orderBy("__range").rowsBetween(*_EARLIER)
    # How far the periods of earlier ranges reach, for each range that has rows.
    reach = ranged.groupBy(*keys, "__range").agg(F.max(end).alias("__end")).select(
        *keys, "__range", F.max("__end").over(per_range).alias("__reach"))
    marked = _joined(ranged.withColumn("__reached", reached), reach, ["__reach"]).withColumn(
        "__new", F.coalesce(F.col(start) > F.greatest("__reached", "__reach"), F.lit(True)).cast("long"))
    begun = marked.groupBy(*keys, "__range").agg(F.sum("__new").alias("__begun")).select(
        *keys, "__range", F.coalesce(F.sum("__begun").over(per_range), F.lit(0)).alias("__before"))
    here = F.sum("__new").over(part.orderBy(start, id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = _joined(marked.withColumn("__here", here), begun, ["__before"])
    return numbered.groupBy(*keys, (F.col("__before") + F.col("__here")).alias("__nth")).agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("periods"),
        F.min(start).alias("started"), F.max(end).alias("ended")).drop("__nth")


def _joined(rows: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` of the one row of ``values`` that agrees on all its other columns, NULLs included."""
    shared = [c for c in values.columns if c not in columns]
    named = values.select(*[F.col(c).alias(f"__v{c}") for c in shared], *columns)
    match = reduce(and_, [F.col(f"a.{c}").eqNullSafe(F.col(f"__v{c}")) for c in shared])
    return rows.alias("a").join(named, match).select("a.*", *columns)


def as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """``row`` (each of ``rows``, whole) and ``version``: the newest of ``versions`` with its key and ``since`` <= ``time``.

    A version that starts at the very moment of a row counts.  ``version`` is
    NULL for rows before the first one.  No two versions of a key may start at
    the same moment.  Rows without a key or time have no version.
    """
    moment = lambda df, kind, key_col, at: df.select(
        F.col(key_col).alias("__key"), F.col(at).alias("__at"), F.lit(kind == "row").alias("__late"),
        (F.struct(*rows.columns) if kind == "row" else F.lit(None)).alias("row"),
        (F.struct(*versions.columns) if kind == "version" else F.lit(None)).alias("version"))
    asked = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    moments = moment(asked, "row", key, time).unionByName(moment(versions.where(F.col(key).isNotNull()), "version", key, since))
    moments = moments.withColumn("__range", _range_of(F.col("__at"), range_seconds))
    last = moments.groupBy("__key", "__range").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("__at"))).alias("__last"))
    earlier = Window.partitionBy("__key").orderBy("__range").rowsBetween(*_EARLIER)
    handed_on = last.select("__key", "__range", F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    so_far = Window.partitionBy("__key", "__range").orderBy("__at", "__late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moments.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("__late").join(
        handed_on, ["__key", "__range"]).select("row", F.coalesce("version", "__before").alias("version"))
    rest = rows.where(F.col(key).isNull() | F.col(time).isNull()).select(
        F.struct(*rows.columns).alias("row"), F.lit(None).alias("version"))
    return found.unionByName(rest)
