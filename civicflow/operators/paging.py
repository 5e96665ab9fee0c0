"""Newest-first paging, top-n batches and a resumable backfill cursor.

The order is ``created_date`` descending, then ``unique_key`` descending: a
total order when keys are unique.  Small windows (a page of a few thousand
rows) use Spark's bounded top-k; large ones (tens of thousands of rows and
more) rank every row through a distributed sort and filter by position, so no
single task ever holds the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.keys import number_rows



def newest_first() -> list[Column]:
    """created_date descending, then unique_key descending."""
    return [F.col("created_date").desc(), F.col("unique_key").desc()]

TOP_K_ONE_TASK_LIMIT = 10_000


def _positioned(df: DataFrame, first: int, count: int, order: list[Column]) -> DataFrame:
    """Rows at 0-based positions [first, first + count) with their ``position``."""
    if first + count <= TOP_K_ONE_TASK_LIMIT:
        head = df.orderBy(*order).limit(first + count)
        return number_rows(head, order, "position").where(F.col("position") >= first)
    ranked = number_rows(df, order, "position")
    return ranked.where((F.col("position") >= first) & (F.col("position") < first + count))


def page(df: DataFrame, offset: int, limit: int = 2000) -> DataFrame:
    """One page: rows at positions offset..offset+limit-1 plus ``position``."""
    if offset < 0 or limit < 1:
        raise ValueError("offset must be >= 0 and limit >= 1")
    return _positioned(df, offset, limit, newest_first())


def newest(df: DataFrame, size: int) -> DataFrame:
    """The first ``size`` rows in newest-first order (all rows if fewer)."""
    return _positioned(df, 0, size, newest_first()).drop("position")


def batches(df: DataFrame, batch_count: int, batch_size: int, first_batch: int = 1) -> DataFrame:
    """First ``batch_count × batch_size`` rows, tagged ``batch`` from ``first_batch``."""
    picked = _positioned(df, 0, batch_count * batch_size, newest_first())
    batch = (F.lit(first_batch) + F.floor(F.col("position") / batch_size)).cast("int")
    return picked.withColumn("batch", batch).drop("position")


def after_cursor(df: DataFrame, cursor_created: Column, cursor_key: Column) -> Column:
    """Rows strictly after a (created_date, unique_key) cursor in newest-first order."""
    created, key = F.col("created_date"), F.col("unique_key")
    return (created < cursor_created) | ((created == cursor_created) & (key < cursor_key))
