"""Streams over landed request records and raw API pages.

Each job reads its source as a file stream in landing order (micro-batches of
any size), commits progress to a checkpoint folder and can be stopped and
restarted at any point: a restart continues after the last committed
micro-batch, and re-applying a micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.functions.time import ntz_to_micros, wait_hours
from civicflow.operators.scope import in_scope, valid_wait
from civicflow.operators.stats import grouped_moments
from civicflow.sources.catalog import table_exists
from civicflow.sources.pages import parse_pages, quarantined_pages
from civicflow.streaming.current import glob_of, merge_batch, read_current, run_available

LATE_AFTER_SECONDS = 7 * 86_400


def landed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed records as a stream, oldest files first."""
    reader = spark.readStream.schema(schemas.record_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob_of(landing))


def pages_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.API_PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob_of(landing))


# --- current table and its derived results -------------------------------

def upsert_records(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Stream landed records into ``output_dir/current`` (one row per request).

    Progress lives in ``output_dir/checkpoint``.
    """
    out = output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, f"{out}/current", batch_id)

    run_available(landed_stream(spark, landing, files_per_batch), handle, f"{out}/checkpoint")


def _current(spark: SparkSession, output_dir: str, columns: list[str]) -> DataFrame:
    return read_current(spark, f"{output_dir.rstrip('/')}/current", columns)


def current_records(spark: SparkSession, output_dir: str) -> DataFrame:
    columns = [*schemas.RECORD_COLUMNS, "fetched_at"]
    return _current(spark, output_dir, columns).select(*columns)


def channel_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count, spread and mean of wait hours per channel over the current requests that pass all checks."""
    rows = _current(spark, output_dir, [
        "agency", "status", "created_date", "closed_date", "resolution_description", "open_data_channel_type"])
    valid = rows.where(
        in_scope() & valid_wait("created_date", "closed_date") & F.col("resolution_description").isNotNull()
    ).select(
        F.col("open_data_channel_type").alias("channel"),
        wait_hours(F.col("created_date"), F.col("closed_date")).alias("hours"),
    )
    return grouped_moments(valid, ["channel"], "hours")


def daily_intake(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current requests per creation day and complaint type."""
    rows = _current(spark, output_dir, ["created_date", "complaint_type"])
    return rows.groupBy(F.to_date("created_date").alias("created_day"), "complaint_type").agg(
        F.count(F.lit(1)).alias("requests"))


# --- landing delay ---------------------------------------------------------

def late_records(
    spark: SparkSession, landing: str, output_dir: str, files_per_batch: int | None = None
) -> None:
    """Stream every landed copy into per-landing-day delay counts.

    A streaming aggregation keeps running totals per landing day in the state
    store.  Each micro-batch writes a full snapshot (one row per landing day,
    a set bounded by the time span) as ``snapshot=<batch id>``, built from the
    previous snapshot and the batch's updated days; a replayed batch rewrites
    its own snapshot, so nothing is lost or counted twice.
    """
    out = output_dir.rstrip("/")
    delay_micros = ntz_to_micros(F.col("fetched_at")) - ntz_to_micros(F.col("created_date"))
    counts = landed_stream(spark, landing, files_per_batch).select(
        F.to_date("fetched_at").alias("fetch_day"), delay_micros.alias("__delay")
    ).groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("__delay") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.max("__delay").alias("__max_delay"),
    )
    result = f"{out}/late_by_day"

    def handle(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(
            "fetch_day", "copies", "late", (F.col("__max_delay") / 3.6e9).alias("max_delay_hours"),
        )
        previous = _latest_snapshot(spark, result, before=batch_id)
        if previous is not None:
            updated = previous.join(updated.select("fetch_day"), "fetch_day", "left_anti").unionByName(updated)
        updated.write.mode("overwrite").parquet(f"{result}/snapshot={batch_id}")

    query = (
        counts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    snaps = spark.read.parquet(path)
    ids = [r[0] for r in snaps.select("snapshot").distinct().collect()]
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return None
    return snaps.where(F.col("snapshot") == max(ids)).drop("snapshot")


def late_by_day(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = _latest_snapshot(spark, f"{output_dir.rstrip('/')}/late_by_day")
    return rows.select(
        "fetch_day", "copies", "late", (F.col("late") / F.col("copies")).alias("late_share"), "max_delay_hours"
    )


# --- raw pages -------------------------------------------------------------

def ingest_pages(spark: SparkSession, landing: str, output_dir: str, files_per_batch: int | None = None) -> None:
    """Stream raw pages into typed records (``records``) and bad pages (``quarantine``).

    Each micro-batch writes its own folder (``batch=<id>``), replaced if the
    batch is replayed, so a restart never ingests a page twice.
    """
    out = output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parse_pages(batch).write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
        quarantined_pages(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    run_available(pages_stream(spark, landing, files_per_batch), handle, f"{out}/checkpoint")


def ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{output_dir.rstrip('/')}/records")
    return rows.drop("batch")
