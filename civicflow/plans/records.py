"""Landed request records: current versions, scope, quarantine and paging.

The landed table holds every copy of a record as it arrived.  The current
version of a request is its copy with the greatest ``fetched_at``; scope and
validity checks always apply to that current version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import paging
from civicflow.operators.dedup import duplicate_keys, latest_per_key
from civicflow.operators.scope import (
    DEFAULT_AGENCY, DEFAULT_DATE_MAX, DEFAULT_STATUS, filter_scope, in_scope, rejection_reason,
)
from civicflow.session import cut_lineage
from civicflow.sources.csv_io import csv_equivalent
from civicflow.sources.pages import parse_pages
from civicflow.streaming.current import merge_batch, read_current

PAGE_SIZE = 2_000
PAGES_PER_BATCH = 25
BATCH_SIZE = PAGE_SIZE * PAGES_PER_BATCH
BATCHES = 12
#: What choosing the current version of a request and its scope looks at.
SCOPING_COLUMNS = ["unique_key", "fetched_at", "agency", "status", "created_date"]
#: What the checks of a request look at besides.
REASON_COLUMNS = ["closed_date", "resolution_description"]


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per unique_key: the copy with the greatest fetched_at, whole."""
    return latest_per_key(records, "unique_key", ["fetched_at"])


def scoped_extract(
    records: DataFrame,
    agency: str = DEFAULT_AGENCY,
    status: str = DEFAULT_STATUS,
    date_max: str | _dt.datetime = DEFAULT_DATE_MAX,
    columns: list[str] | None = None,
) -> DataFrame:
    """Current versions of the requests in scope (one agency, one status, before a cut-off), whole or only ``columns``."""
    return latest_per_key(records, "unique_key", ["fetched_at"], columns, in_scope(agency, status, date_max))


def loader_input(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The in-scope extract as the loaders read it back from its CSV copy.

    Equivalent to writing the scoped extract as CSV and reading it back with
    missing-value tokens, without the I/O: ``location`` becomes JSON text and
    text equal to a token becomes NULL.  With ``columns`` only those are returned.
    """
    return csv_equivalent(scoped_extract(records, columns=columns))


def quarantine(records: DataFrame) -> DataFrame:
    """Every current record once with the first check it fails (NULL when valid)."""
    return latest_versions(records.select(*SCOPING_COLUMNS, *REASON_COLUMNS)).select(
        "unique_key", "created_date", rejection_reason().alias("reason")
    )


def write_quarantine(records: DataFrame, output_dir: str, mode: str = "error") -> DataFrame:
    """Write current records that pass all checks to ``valid`` and the others to ``quarantined``.

    Both keep the columns of ``records``; quarantined rows add their
    ``reason``.  Returns the rows per reason (NULL for valid ones).
    """
    out = output_dir.rstrip("/")
    checked = cut_lineage(latest_versions(records).withColumn("reason", rejection_reason()))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(f"{out}/valid")
    checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(f"{out}/quarantined")
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every request that ``write_quarantine`` stored, with its reason (NULL when valid)."""
    out, columns = output_dir.rstrip("/"), ["unique_key", "created_date"]
    valid = spark.read.parquet(f"{out}/valid").select(*columns, F.lit(None).cast("string").alias("reason"))
    return valid.unionByName(spark.read.parquet(f"{out}/quarantined").select(*columns, "reason"))


def duplicates(records: DataFrame) -> DataFrame:
    """Requests landed more than once: copies, versions, first and last landing."""
    return duplicate_keys(records, "unique_key", "fetched_at")


def page_of(extract: DataFrame, offset: int, limit: int = PAGE_SIZE) -> DataFrame:
    return paging.page(extract, offset, limit)


def latest_of(extract: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    return paging.newest(extract, size)


def backfill(extract: DataFrame, batches: int = BATCHES, size: int = BATCH_SIZE) -> DataFrame:
    """The first ``batches × size`` rows newest first, with their batch number."""
    return paging.batches(extract, batches, size)


def resume(
    extract: DataFrame,
    done: int,
    cursor_created: str | _dt.datetime,
    cursor_key: int,
    batches: int = BATCHES,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Remaining batches after a stop: rows strictly after the cursor, numbered from done+1."""
    from civicflow.functions.time import ntz_literal

    if not 0 <= done < batches:
        raise ValueError("done must be between 0 and batches - 1")
    rest = extract.where(paging.after_cursor(extract, ntz_literal(cursor_created), F.lit(cursor_key)))
    return paging.batches(rest, batches - done, size, first_batch=done + 1)


def preview(extract: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest unique_key."""
    return extract.orderBy(F.col("unique_key").asc()).limit(n)


def first_names(extract: DataFrame) -> DataFrame:
    """Each agency code with the agency_name of its first row newest first (even NULL)."""
    order = F.struct(F.col("created_date"), F.col("unique_key"))
    return extract.groupBy(F.col("agency").alias("agency_code")).agg(
        F.max_by("agency_name", order).alias("agency_name")
    )


def with_location_text(df: DataFrame) -> DataFrame:
    """``location`` as JSON text (records carry it as a struct)."""
    return df.withColumn("location", F.to_json("location"))


def union_with_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Every landed copy followed by every page record, tagged with its source."""
    from civicflow.schemas import RECORD_COLUMNS

    landed = with_location_text(records).select(*RECORD_COLUMNS).withColumn("source", F.lit("records"))
    fetched = parse_pages(pages).select(*RECORD_COLUMNS).withColumn("source", F.lit("pages"))
    return landed.unionByName(fetched)


def _merge_candidates(records: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current landed versions and page records, with what decides between copies of a request."""
    from civicflow.schemas import RECORD_COLUMNS

    landed = with_location_text(latest_versions(records)).select(
        *RECORD_COLUMNS, "fetched_at", F.lit("records").alias("source"), F.lit(0).alias("__rank")
    )
    fetched = parse_pages(pages, keep_fetched_at=True).select(
        *RECORD_COLUMNS, "fetched_at", F.lit("pages").alias("source"), F.lit(1).alias("__rank")
    )
    return landed, fetched


def merge_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Current table after upserting page records: the newest landed copy wins.

    Candidates are the current landed versions and every page record with
    its page's ``fetched_at``.  On equal ``fetched_at`` a page copy beats a
    landed one.  Re-running the merge on its own output changes nothing.
    """
    landed, fetched = _merge_candidates(records, pages)
    merged = latest_per_key(landed.unionByName(fetched), "unique_key", ["fetched_at", "__rank"])
    return merged.drop("__rank")


def upsert_pages(records: DataFrame, pages: DataFrame, target: str, fetch: int = 1) -> DataFrame:
    """Merge page records into the current table stored at ``target``, by the rules of ``merge_pages``.

    A new table starts with the current landed versions.  ``fetch`` numbers
    the merges from 1 on; one that the table already holds changes nothing.
    Returns the table as stored.
    """
    spark, order = records.sparkSession, ("fetched_at", "__rank")
    landed, fetched = _merge_candidates(records, pages)
    merge_batch(spark, landed, target, 0, order=order)
    merge_batch(spark, fetched, target, fetch, order=order)
    return read_current(spark, target, order=order).drop("__rank")


def pages_extract(
    pages: DataFrame,
    date_max: str | _dt.datetime = DEFAULT_DATE_MAX,
    batch_size: int = BATCH_SIZE,
    batches: int = BATCHES,
) -> DataFrame:
    """The newest in-scope requests from raw pages, one row per request.

    A request met on several pages keeps the copy from the greatest page_id.
    """
    records = parse_pages(pages)
    scoped = filter_scope(records, DEFAULT_AGENCY, DEFAULT_STATUS, date_max)
    newest_copy = latest_per_key(scoped, "unique_key", ["page_id"]).drop("page_id")
    return paging.newest(newest_copy, batch_size * batches)
