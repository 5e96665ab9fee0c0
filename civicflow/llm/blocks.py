"""Runs of rows that a task handles together, so that corpus-wide values are looked up once a run.

A row's text holds hundreds of keys (words, token pairs) whose values depend on
the whole corpus.  Joining every row's keys would shuffle many times the text;
a run's distinct keys are few.  A task therefore names the runs it reads, lists
each run's keys once, and meets the looked-up values again run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import RELEASE_SHUFFLES, work_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``stored`` wrote


def in_large_parts(rows: DataFrame, column: str, least: int) -> DataFrame:
    """``rows`` with neighbouring small partitions joined, so that each holds about ``least`` bytes of ``column``.

    Many small partitions would each list the same keys.
    """
    total = rows.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return rows.coalesce(total // least + 1)


def run_names() -> Iterator[int]:
    """Names for the runs of this task, unlike those of any other task of the stage."""
    name = TaskContext.get().partitionId() << 32
    while True:
        yield name
        name += 1


def by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """A batch in runs of whole rows with up to ``most`` bytes in ``column``; a longer row stands alone."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if row > start and size + length > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def batch_of(fields: pa.Schema, columns: dict) -> pa.RecordBatch:
    """Rows with the given columns, all of one length; the other ``fields`` are missing."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in fields], schema=fields)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in the shared work folder and return it as read from there.

    The shuffle files behind it are released at once.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    df.write.option("compression", "zstd").parquet(path)
    spark.conf.set(RELEASE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has returned, once nothing is left to be read from them."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
