"""A current-requests table kept by merging micro-batches.

The table is a short list of versions, each a folder of Parquet files written
once and never changed.  A micro-batch is reduced to its newest copy per key
and written as a new version, together with those stored versions that are not
much larger than it; so there are few versions, and a row is rewritten only as
often as the table doubles.  Readers merge the versions that are left: the
newest copy wins, ties going to the greatest row hash.

A version counts once its line in the ``versions`` log is written, which is
the last step of a merge.  A merge that stops half-way leaves the table as it
was, and its micro-batch is merged again after a restart; one whose line is
written is not applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.operators.dedup import latest_per_key
from civicflow.session import cut_lineage
from civicflow.sources.catalog import table_exists

VERSION_SCHEMA = "first_batch bigint, last_batch bigint, row_count bigint"


def _versions(spark: SparkSession, target: str, before: int | None = None) -> list[Row]:
    """The versions that make up the table, newest first; with ``before``, as they stood before that batch."""
    log = f"{target}/versions"
    if not table_exists(spark, log):
        return []
    live: list[Row] = []
    lines = [v for v in spark.read.schema(VERSION_SCHEMA).parquet(log).collect() if before is None or v.last_batch < before]
    for version in sorted(lines, key=lambda v: -v.last_batch):
        if not live or version.last_batch < live[-1].first_batch:
            live.append(version)
    return live


def _path(target: str, last_batch: int) -> str:
    return f"{target}/data/{last_batch}"


def _newest(stored: DataFrame, versions: int, key: str | list[str], order: tuple[str, ...]) -> DataFrame:
    """One row per key of so many versions; a single one was written that way."""
    return stored if versions == 1 else latest_per_key(stored, key, list(order))


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    batch_id: int,
    key: str | list[str] = "unique_key",
    order: tuple[str, ...] = ("fetched_at",),
) -> None:
    """Merge one micro-batch into the current table at ``target``.

    Batches come in the order of their ids; one that the table already holds
    changes nothing.
    """
    stored = _versions(spark, target)
    if stored and stored[0].last_batch >= batch_id:
        return
    batch = cut_lineage(batch)
    rows, first_batch, size = batch, batch_id, batch.count()
    for version in stored:
        if version.row_count > 2 * size:
            break
        rows = rows.unionByName(spark.read.schema(batch.schema).parquet(_path(target, version.last_batch)))
        first_batch, size = version.first_batch, size + version.row_count
    path = _path(target, batch_id)
    latest_per_key(rows, key, list(order)).write.mode("overwrite").parquet(path)
    line = (first_batch, batch_id, spark.read.schema(batch.schema).parquet(path).count())
    spark.createDataFrame([line], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/versions")


def read_current(
    spark: SparkSession,
    target: str,
    columns: list[str] | None = None,
    key: str = "unique_key",
    order: tuple[str, ...] = ("fetched_at",),
) -> DataFrame:
    """One row per key, the newest copy; with ``columns``, only those and what choosing copies needs are read."""
    versions = _versions(spark, target)
    stored = spark.read.parquet(*[_path(target, v.last_batch) for v in versions])
    if columns is not None:
        stored = stored.select(*dict.fromkeys([key, *order, *columns]))
    return _newest(stored, len(versions), key, order)


def read_before(
    spark: SparkSession, target: str, batch_id: int, schema: str | StructType, key: str | list[str], order: tuple[str, ...],
) -> DataFrame:
    """The table as it stood before a batch, whether or not that batch has been merged since; empty before the first."""
    paths = [_path(target, v.last_batch) for v in _versions(spark, target, batch_id)]
    if not paths:
        return spark.createDataFrame([], schema)
    return _newest(spark.read.schema(schema).parquet(*paths), len(paths), key, order)


def glob_of(path: str) -> str:
    """A glob matching exactly ``path`` (a file or a folder) for file stream sources."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is committed to ``checkpoint`` after each micro-batch; a later
    run continues after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
