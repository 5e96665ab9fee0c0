"""A table laid out by time and place, so that a filter on either reads few of its files.

Rows are cut into periods, each period into strips by x, and each strip into
files by y, always at positions in a sorted order: files hold equally many rows
however crowded a day or a place is.  The ranges of each file are kept beside
the table, and readers open only files whose ranges meet their filter.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.time import ntz_literal
from civicflow.operators.keys import number_rows
from civicflow.session import cut_lineage

TIME, X, Y = "created_date", "x_coordinate_state_plane", "y_coordinate_state_plane"


def file_numbers(rows: DataFrame, key: str, files: int) -> DataFrame:
    """(``key``, ``file``): the file of each row, from 0 to ``files`` - 1, for a unique ``key``.

    Rows that lack a coordinate are kept together.
    """
    known = lambda c: F.nanvl(c, F.lit(None).cast("double")).alias(c)
    placed = cut_lineage(rows.select(key, TIME, known(X), known(Y)))
    total, cuts = max(placed.count(), 1), max(1, round(files ** (1 / 3)))
    # Groups of a step lie in the groups of the step before, so each sort only moves rows within those.
    group: list[str] = []
    for by, parts in (([TIME], cuts), ([X, Y], cuts * cuts), ([Y, X], files)):
        ranked = number_rows(placed, [F.col(c).asc_nulls_first() for c in [*group, *by, key]], "position")
        file = F.floor(F.col("position") * files / total)
        placed = ranked.withColumn("group", F.floor(file * parts / files).cast("int")).drop("position")
        group = ["group"]
    return placed.select(key, F.col("group").alias("file"))


def write_clustered(rows: DataFrame, key: str, path: str, files: int = 64, mode: str = "error") -> None:
    """Write ``rows``, all columns unchanged, as ``files`` data files under ``path``, and the files' ranges."""
    spark = rows.sparkSession
    stored = cut_lineage(rows)
    placed = stored.join(file_numbers(stored, key, files), key).select(*rows.columns, "file")
    placed.limit(0).write.mode(mode).parquet(f"{path}/schema")  # an empty table has no other file that tells its columns
    placed.repartition(files, "file").write.mode(mode).partitionBy("file").parquet(f"{path}/rows")
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    spans = [f(v).alias(f"{name}_{c}") for c, v in ((TIME, F.col(TIME)), (X, known(X)), (Y, known(Y)))
             for name, f in (("least", F.min), ("greatest", F.max))]
    read_clustered(spark, path).groupBy("file").agg(*spans).coalesce(1).write.mode(mode).parquet(f"{path}/ranges")


def read_clustered(spark: SparkSession, path: str, created: tuple[str, str] | None = None,
                   x: tuple[float, float] | None = None, y: tuple[float, float] | None = None) -> DataFrame:
    """Rows whose creation time and coordinates lie in the given ranges, ends included, with their ``file``.

    Only the numbers of the files to open pass through the driver.
    """
    schema = spark.read.parquet(f"{path}/schema").schema
    asked = {TIME: created and tuple(map(ntz_literal, created)), X: x and tuple(map(F.lit, x)), Y: y and tuple(map(F.lit, y))}
    asked = {c: span for c, span in asked.items() if span}
    reader = spark.read.schema(schema).option("basePath", f"{path}/rows")
    if not asked:
        return reader.parquet(f"{path}/rows")
    meets = reduce(and_, [(F.col(f"least_{c}") <= hi) & (F.col(f"greatest_{c}") >= lo) for c, (lo, hi) in asked.items()])
    opened = [f"{path}/rows/file={r['file']}" for r in spark.read.parquet(f"{path}/ranges").where(meets).select("file").collect()]
    rows = reader.parquet(*opened) if opened else spark.createDataFrame([], schema)
    return rows.where(reduce(and_, [F.col(c).between(lo, hi) for c, (lo, hi) in asked.items()]))
