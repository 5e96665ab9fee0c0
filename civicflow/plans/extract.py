"""Extract jobs: raw pages to an in-scope CSV extract, resumable backfills, full refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import paging
from civicflow.operators.keys import number_rows
from civicflow.operators.profiling import describe_timestamps, table_shape, time_range
from civicflow.operators.scope import DEFAULT_DATE_MAX
from civicflow.plans import cleaning, operational, records, reports, warehouse
from civicflow.session import cut_lineage
from civicflow.schemas import record_schema
from civicflow.sources.catalog import table_exists
from civicflow.sources.csv_io import write_csv
from civicflow.sources.pages import quarantined_pages
from civicflow.sources.tables import read_star


def extract_requests(
    spark: SparkSession,
    pages: DataFrame,
    output_dir: str,
    mode: str = "overwrite",
    date_max: str | _dt.datetime = DEFAULT_DATE_MAX,
    batch_size: int = records.BATCH_SIZE,
    batches: int = records.BATCHES,
) -> DataFrame:
    """Turn raw API pages into the newest in-scope extract, saved as a headed CSV.

    Writes under ``output_dir``: ``extract`` (CSV), ``quarantine`` (failed or
    unparseable pages with their reason) and ``profile_shape``,
    ``profile_time_range`` and ``profile_timestamps``.  Returns the extract.
    """
    out = output_dir.rstrip("/")
    quarantined_pages(pages).write.mode(mode).parquet(f"{out}/quarantine.parquet")
    extract = cut_lineage(records.pages_extract(pages, date_max, batch_size, batches))
    write_csv(extract, f"{out}/extract", mode)
    table_shape(spark, {"extract": extract}).write.mode(mode).parquet(f"{out}/profile_shape.parquet")
    time_range(extract).write.mode(mode).parquet(f"{out}/profile_time_range.parquet")
    describe_timestamps(extract, ["created_date", "closed_date"]).write.mode(mode).parquet(
        f"{out}/profile_timestamps.parquet"
    )
    return extract


CURSOR_SCHEMA = "batch int, created_date timestamp_ntz, unique_key bigint"


def write_backfill(
    spark: SparkSession,
    extract: DataFrame,
    output_dir: str,
    batches: int = records.BATCHES,
    size: int = records.BATCH_SIZE,
    stop_after: int | None = None,
) -> int:
    """Write newest-first batches to ``output_dir/batches``, resuming from the cursor.

    After each batch the cursor (batch number, created_date and unique_key of
    its last row) is appended to ``output_dir/cursor``.  A restart reads the
    last cursor and continues with the rows strictly after it, so no row is
    written twice or skipped, even when rows share the cursor's timestamp.
    ``stop_after`` ends the run after that many batches in total (to model a
    stop).  Returns the number of batches written so far.
    """
    out = output_dir.rstrip("/")
    cursor_path = f"{out}/cursor.parquet"
    done, cursor = 0, None
    if table_exists(spark, cursor_path):
        last = spark.read.parquet(cursor_path).orderBy(F.col("batch").desc()).first()
        if last is not None:
            done, cursor = last["batch"], (last["created_date"], last["unique_key"])
    rest = extract
    if cursor is not None:
        from civicflow.functions.time import ntz_literal

        rest = extract.where(paging.after_cursor(extract, ntz_literal(cursor[0]), F.lit(cursor[1])))
    limit = batches if stop_after is None else min(batches, stop_after)
    if done >= limit:
        return done
    ranked = number_rows(rest, paging.newest_first(), "__p").where(
        F.col("__p") < (limit - done) * size
    )
    ranked = cut_lineage(ranked.withColumn("batch", (F.lit(done + 1) + F.floor(F.col("__p") / size)).cast("int")))
    for batch in range(done + 1, limit + 1):
        rows = ranked.where(F.col("batch") == batch)
        last = rows.orderBy(F.col("__p").desc()).select("batch", "created_date", "unique_key").first()
        if last is None:
            break
        rows.drop("__p").write.mode("overwrite").parquet(f"{out}/batches/batch={batch}")
        spark.createDataFrame([tuple(last)], CURSOR_SCHEMA).write.mode("append").parquet(cursor_path)
        done = batch
    return done


def read_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every written batch with its ``batch`` number; no rows when none was written."""
    path = f"{output_dir.rstrip('/')}/batches"
    if not table_exists(spark, path):
        return spark.createDataFrame([], record_schema().add("batch", "int"))
    return spark.read.parquet(path)


def refresh_from_extract(
    spark: SparkSession, records_df: DataFrame, output_dir: str, mode: str = "overwrite"
) -> DataFrame:
    """Whole chain from landed records: extract CSV, fresh operational tables,
    cleaned CSV, star schema and the seven reports, each stage written under
    ``output_dir``.  Returns the report rows.
    """
    out = output_dir.rstrip("/")
    write_csv(records.scoped_extract(records_df), f"{out}/extract", mode, compressed=True)
    operational.normalize_requests(spark, f"{out}/extract", f"{out}/operational", mode)
    cleaning.clean_requests(spark, f"{out}/operational", f"{out}/cleaned", mode)
    warehouse.build_warehouse(spark, f"{out}/cleaned/cleaned_requests", f"{out}/star", mode)
    return report_job(spark, f"{out}/star", f"{out}/reports", mode)


def report_job(spark: SparkSession, star_dir: str, output_dir: str, mode: str = "overwrite") -> DataFrame:
    """Compute the seven standard reports from a stored star schema and write them."""
    result = reports.all_reports(read_star(spark, star_dir))
    path = f"{output_dir.rstrip('/')}/wait_time_reports.parquet"
    result.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


__all__ = ["extract_requests", "write_backfill", "read_backfill", "refresh_from_extract",
           "report_job"]
