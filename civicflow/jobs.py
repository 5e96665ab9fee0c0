"""Entry points: each reads a folder of tables and returns a result DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds the landed
records (``request_records``), raw pages (``api_pages``) and the stored
operational tables (``op_*``) as Parquet.  Jobs that must write (CSV
extracts, loads, streams) write into a fresh folder under the session's
checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.functions.text import board_id as board_id_of
from civicflow.functions.text import classify_lowered
from civicflow.functions.time import calendar_columns, time_part_columns, wait_days
from civicflow.operators import profiling as profile
from civicflow.operators.buckets import bucket_rare_categories as bucket
from civicflow.operators.constraints import find_violations
from civicflow.operators.lookups import lookup
from civicflow.operators.nearest import nearest_points
from civicflow.operators.phrases import recurring_phrases, words_of
from civicflow.operators.scope import valid_wait
from civicflow.plans import cleaning, clustered, extract, lifecycle, operational, publishing, records, reports, revisions, wait_summaries, warehouse
from civicflow.session import cut_lineage, work_dir
from civicflow.sources import catalog, csv_io, pages as page_source, tables
from civicflow.streaming import facts as stream_facts
from civicflow.streaming import records as stream_jobs


def _records(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_records(spark, d)


def _extract(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """The in-scope extract; with ``columns``, only those and what choosing rows needs are read."""
    landed = _records(spark, d)
    if columns:
        landed = landed.select(*dict.fromkeys([*records.SCOPING_COLUMNS, *columns]))
    return records.scoped_extract(landed)


def _ops(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return tables.read_operational(spark, d)


def _cleaned(spark: SparkSession, d: str) -> DataFrame:
    return cut_lineage(cleaning.clean(_ops(spark, d)))


def _star(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return warehouse.build_star(_cleaned(spark, d))


# --- landed records -------------------------------------------------------

def latest_record_versions(spark: SparkSession, d: str) -> DataFrame:
    """Current version of every landed request (newest fetched_at wins)."""
    return records.latest_versions(_records(spark, d))


def filter_scope(spark: SparkSession, d: str) -> DataFrame:
    """Current requests of the default scope: NYPD, Closed, created before 2026."""
    return _extract(spark, d)


def quarantine_requests(spark: SparkSession, d: str) -> DataFrame:
    """Write valid and rejected requests apart, with counts per reason; every request with its first failing check."""
    out = work_dir(spark, "quarantine")
    records.write_quarantine(_records(spark, d), out).write.parquet(f"{out}/reasons")
    return records.read_quarantine(spark, out)


def duplicate_records(spark: SparkSession, d: str) -> DataFrame:
    """Requests landed more than once, with copies and distinct versions."""
    return records.duplicates(_records(spark, d))


def page_requests(spark: SparkSession, d: str, offset: int = 0, limit: int = records.PAGE_SIZE) -> DataFrame:
    """One newest-first page of in-scope requests with positions."""
    return records.page_of(_extract(spark, d), offset, limit)


def latest_requests(spark: SparkSession, d: str) -> DataFrame:
    """The newest 50,000 in-scope requests."""
    return records.latest_of(_extract(spark, d))


def backfill_requests(spark: SparkSession, d: str) -> DataFrame:
    """Twelve newest-first batches of 50,000 in-scope requests."""
    return records.backfill(_extract(spark, d))


def resume_backfill(spark: SparkSession, d: str) -> DataFrame:
    """Write one backfill batch, stop, restart from the recorded cursor; the resumed rows."""
    out = work_dir(spark, "backfill")
    scoped = _extract(spark, d)
    extract.write_backfill(spark, scoped, out, stop_after=1)
    extract.write_backfill(spark, scoped, out)
    return extract.read_backfill(spark, out).where(F.col("batch") > 1)


def reopened_requests(spark: SparkSession, d: str) -> DataFrame:
    """Requests whose landed copies go from Closed back to another status."""
    columns = ["unique_key", "status", "fetched_at"]
    updates = spark.read.parquet(tables.table_path(d, "request_updates"))
    return lifecycle.reopened(_records(spark, d).select(*columns).unionByName(updates.select(*columns)))


def request_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of each landed request with its period, as written to a table."""
    return lifecycle.write_history(_records(spark, d), work_dir(spark, "history"))


def daily_backlog(spark: SparkSession, d: str) -> DataFrame:
    """Requests opened, closed and open at the end of each day, per agency."""
    return lifecycle.daily_backlog(_records(spark, d))


def merge_repeat_requests(spark: SparkSession, d: str) -> DataFrame:
    """Incidents: in-scope requests about the same trouble at the same place while an earlier one was open."""
    columns = ["closed_date", "complaint_type", "borough", "incident_address", "intersection_street_1", "intersection_street_2"]
    return lifecycle.incidents(_extract(spark, d, *columns))


def updates_as_of(spark: SparkSession, d: str) -> DataFrame:
    """Every short later copy with the recorded version of its request at that moment."""
    updates = spark.read.parquet(tables.table_path(d, "request_updates"))
    return lifecycle.updates_as_of(updates, request_history(spark, d))


def clustered_requests(spark: SparkSession, d: str, files: int = 64) -> DataFrame:
    """Current requests written as a table laid out by time and place, with the file of each."""
    out = work_dir(spark, "clustered-requests")
    clustered.write_clustered(latest_record_versions(spark, d), "unique_key", out, files)
    return clustered.read_clustered(spark, out).select("unique_key", clustered.TIME, clustered.X, clustered.Y, "file")


def refresh_stored_requests(spark: SparkSession, d: str) -> DataFrame:
    """The stored requests after taking over everything landed since, as written."""
    updates = spark.read.parquet(tables.table_path(d, "request_updates"))
    return revisions.write_refreshed(_requests(spark, d), tables.read_table(spark, d, "op_complaint"), _records(spark, d),
                                     updates, work_dir(spark, "refreshed-requests"))


def wait_sla_breaches(spark: SparkSession, d: str, bound_hours: float = 24) -> DataFrame:
    """Share of requests per channel and complaint type closed later than a bound in hours."""
    return lifecycle.late_closings(warehouse.measures(_cleaned(spark, d), ["dim_channel", "dim_complaint"]), bound_hours)


def preview_rows(spark: SparkSession, d: str) -> DataFrame:
    """The five in-scope requests with the smallest keys."""
    return records.preview(_extract(spark, d))


def first_agency_name(spark: SparkSession, d: str) -> DataFrame:
    """Agency name of each code's first in-scope request, newest first."""
    return records.first_names(_extract(spark, d, "agency_name"))


def time_range(spark: SparkSession, d: str) -> DataFrame:
    """Earliest and latest creation time of the extract, plus a cursor text."""
    return profile.time_range(_extract(spark, d, "created_date"))


def describe_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Summary of creation and closing times of the extract."""
    return profile.describe_timestamps(_extract(spark, d, "closed_date"), ["created_date", "closed_date"])


def value_counts(spark: SparkSession, d: str, column: str = "complaint_type") -> DataFrame:
    """Frequency and rank of each value of one extract column."""
    return profile.value_counts(_extract(spark, d, column), column)


def table_shape(spark: SparkSession, d: str) -> DataFrame:
    """Rows, columns and column names of the landed and stored tables."""
    names = ["request_records", "api_pages"] + [f"op_{n}" for n in schemas.OPERATIONAL_TABLES]
    return profile.table_shape(spark, {n: tables.read_table(spark, d, n) for n in names})


def approx_distinct_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Requests and approximate distinct addresses per borough (HyperLogLog++)."""
    return _extract(spark, d, "borough", "incident_address").groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("incident_address", 0.01).alias("addresses"),
    )


def calendar_attributes(spark: SparkSession, d: str) -> DataFrame:
    """Calendar attributes of every creation date of the landed records."""
    dates = _records(spark, d).select(F.to_date("created_date").alias("date")).distinct()
    dates = dates.where(F.col("date").isNotNull())
    return dates.select("date", F.col("date").cast("string").alias("date_text"), *calendar_columns(F.col("date")))


def extract_board_id(spark: SparkSession, d: str) -> DataFrame:
    """Board id of every distinct community board text landed."""
    boards = _records(spark, d).select("community_board").distinct()
    return boards.select("community_board", board_id_of(F.col("community_board")).alias("board_id"))


# --- pages and CSV --------------------------------------------------------

def ingest_records(spark: SparkSession, d: str) -> DataFrame:
    """Typed request records from the good raw API pages."""
    return page_source.parse_pages(tables.read_pages(spark, d))


def union_extracts(spark: SparkSession, d: str) -> DataFrame:
    """Landed records followed by page records, every copy kept."""
    return records.union_with_pages(_records(spark, d), tables.read_pages(spark, d))


def merge_new_pages(spark: SparkSession, d: str) -> DataFrame:
    """The stored current request table after upserting page records, newest copy winning."""
    return records.upsert_pages(_records(spark, d), tables.read_pages(spark, d), work_dir(spark, "current-requests"))


def extract_requests(spark: SparkSession, d: str) -> DataFrame:
    """Newest in-scope extract from raw pages, written as CSV with profiles."""
    return extract.extract_requests(spark, tables.read_pages(spark, d), work_dir(spark, "extract"))


def write_request_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the extract as a headed CSV and read it back unchanged."""
    path = work_dir(spark, "extract-csv")
    csv_io.write_csv(_extract(spark, d), path)
    return csv_io.read_csv(spark, path, schemas.record_schema(location_as_text=True))


def read_request_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the extract as CSV and read it back with the missing-value tokens."""
    path = work_dir(spark, "extract-csv")
    csv_io.write_csv(_extract(spark, d), path)
    return csv_io.read_extract_csv(spark, path, schemas.record_schema(location_as_text=True))


# --- operational layer ----------------------------------------------------

def _loader_rows(spark: SparkSession, d: str) -> DataFrame:
    """The extract as loaders read it, without ``location``: it repeats the coordinates, and no table stores it."""
    landed = _records(spark, d)
    return cut_lineage(records.loader_input(landed, [c for c in landed.columns if c != "location"]))


def _member_rows(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """Loader rows with only ``columns`` and what choosing rows needs."""
    return csv_io.csv_equivalent(_extract(spark, d, *columns))


def _oltp(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return operational.build_operational(_loader_rows(spark, d))


def oltp_agency(spark: SparkSession, d: str) -> DataFrame:
    """Agency table of a fresh load."""
    return operational.agency_table(_member_rows(spark, d, "agency_name"))


def oltp_borough(spark: SparkSession, d: str) -> DataFrame:
    """Borough table of a fresh load."""
    return operational.borough_table(_member_rows(spark, d, "borough"))


def oltp_complaint(spark: SparkSession, d: str) -> DataFrame:
    """Complaint table of a fresh load."""
    return operational.complaint_table(_member_rows(spark, d, "complaint_type", "descriptor"))


def oltp_park(spark: SparkSession, d: str) -> DataFrame:
    """Park table of a fresh load."""
    return operational.park_table(_member_rows(spark, d, "park_facility_name", "park_borough"))


def oltp_location(spark: SparkSession, d: str) -> DataFrame:
    """Location table of a fresh load."""
    return _oltp(spark, d)["location"]


def oltp_service_request(spark: SparkSession, d: str) -> DataFrame:
    """Request table of a fresh load with its four foreign keys."""
    return _oltp(spark, d)["service_request"]


def normalize_requests(spark: SparkSession, d: str) -> DataFrame:
    """Fresh load of the extract CSV into six operational tables; row counts."""
    out = work_dir(spark, "normalize")
    csv_io.write_csv(_extract(spark, d), f"{out}/extract", compressed=True)
    return operational.normalize_requests(spark, f"{out}/extract", f"{out}/operational")


def append_operational(spark: SparkSession, d: str) -> DataFrame:
    """Append the extract to a copy of the stored operational tables; counts."""
    out = work_dir(spark, "append")
    for name, df in _ops(spark, d).items():
        df.write.parquet(tables.operational_path(out, name))
    return operational.append_operational(spark, _loader_rows(spark, d), out)


def check_schema(spark: SparkSession, d: str) -> DataFrame:
    """Presence of each expected operational table."""
    paths = {name: tables.operational_path(d, name) for name in schemas.OPERATIONAL_LOAD_ORDER}
    return catalog.check_tables(spark, paths)


def check_constraints(spark: SparkSession, d: str) -> DataFrame:
    """Primary-key, unique and foreign-key violations of the stored tables."""
    found = find_violations(spark, _ops(spark, d), operational.OPERATIONAL_RULES)
    return found.withColumn("table_name", F.concat(F.lit("op_"), F.col("table_name")))


def lookup_complaint(spark: SparkSession, d: str) -> DataFrame:
    """Stored complaint id of each in-scope request's type (highest id wins)."""
    rows = _extract(spark, d, "complaint_type").select("unique_key", "complaint_type")
    complaint = tables.read_table(spark, d, "op_complaint")
    return lookup(rows, complaint, {"complaint_type": "complaint_type"}, "complaint_id")


def lookup_park(spark: SparkSession, d: str) -> DataFrame:
    """Stored park id of each in-scope request's facility name (highest id wins)."""
    rows = _extract(spark, d, "park_facility_name").select("unique_key", "park_facility_name")
    park = tables.read_table(spark, d, "op_park")
    return lookup(rows, park, {"park_facility_name": "park_facility_name"}, "park_id")


def lookup_location(spark: SparkSession, d: str) -> DataFrame:
    """Stored location id of each in-scope request's place, null-safely."""
    ops = _ops(spark, d)
    matched = operational.lookup_location_id(_extract(spark, d), ops["location"], ops["borough"])
    return matched.select("unique_key", "location_id")


def unmatched_locations(spark: SparkSession, d: str) -> DataFrame:
    """In-scope requests whose place matches no stored location."""
    ops = _ops(spark, d)
    return operational.unmatched_locations(_extract(spark, d), ops["location"], ops["borough"])


def repair_location_links(spark: SparkSession, d: str, max_distance: float = 100) -> DataFrame:
    """For every in-scope request without a stored place, the nearest stored location by its coordinates."""
    ops = _ops(spark, d)
    x, y = (F.col(f"{c}_coordinate_state_plane").alias(c) for c in "xy")
    requests = cut_lineage(operational.unmatched_requests(_extract(spark, d), ops["location"], ops["borough"]).select("unique_key", x, y))
    found = nearest_points(requests, ops["location"].select(x, y, F.col("location_id").alias("id")), max_distance)
    return requests.join(found, ["x", "y"], "left").select("unique_key", F.col("id").alias("location_id"), "distance")


def publish_operational(spark: SparkSession, d: str) -> DataFrame:
    """Publish the stored operational tables as one load if no key rule is broken."""
    return publishing.publish_operational(spark, d, work_dir(spark, "published"))


def insert_or_ignore_requests(spark: SparkSession, d: str) -> DataFrame:
    """Extract requests an append would add: keys not yet stored, stored rows winning."""
    rows = _loader_rows(spark, d).where(F.col("created_date").isNotNull())
    stored = tables.read_table(spark, d, "op_service_request").select(F.col("request_id").alias("unique_key"))
    new = operational.first_copy_per_request(rows.join(stored, "unique_key", "left_anti"))
    return new.select(
        F.col("unique_key").alias("request_id"),
        F.col("created_date").alias("created_timestamp"),
        F.col("closed_date").alias("closed_timestamp"),
        F.col("resolution_action_updated_date").alias("resolution_action_updated_timestamp"),
        "status",
        F.col("open_data_channel_type").alias("channel"),
        "resolution_description",
    )


def hot_locations(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    """The k stored locations with the most requests and their share of all requests."""
    sr = tables.read_table(spark, d, "op_service_request")
    total = sr.count()
    counts = sr.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("requests")
    )
    order = [F.col("requests").desc(), F.col("location_id").asc()]
    # A top-k of k rows: the limit is the feature, and the window sees only k rows.
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "location_id", "requests", (F.col("requests") / F.lit(float(total))).alias("share")
    )


# --- stored requests ------------------------------------------------------

def _requests(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "op_service_request")


def filter_valid_wait(spark: SparkSession, d: str) -> DataFrame:
    """Stored requests closed at or after creation, with their wait in days."""
    sr = _requests(spark, d).where(valid_wait("created_timestamp", "closed_timestamp"))
    return sr.select(
        "request_id", "created_timestamp", "closed_timestamp",
        wait_days(F.col("created_timestamp"), F.col("closed_timestamp")).alias("waittime_days"),
    )


def drop_missing_resolution(spark: SparkSession, d: str) -> DataFrame:
    """Stored requests that have a resolution description."""
    return _requests(spark, d).where(F.col("resolution_description").isNotNull())


def wait_times(spark: SparkSession, d: str) -> DataFrame:
    """Wall-clock wait of every stored request in days and hours."""
    days = wait_days(F.col("created_timestamp"), F.col("closed_timestamp"))
    return _requests(spark, d).select(
        "request_id", days.alias("wait_time_days"), (days * 24).alias("wait_time_hours")
    )


def time_parts(spark: SparkSession, d: str) -> DataFrame:
    """Calendar parts of creation and closing times of every stored request."""
    return _requests(spark, d).select(
        "request_id",
        *time_part_columns(F.col("created_timestamp"), "created"),
        *time_part_columns(F.col("closed_timestamp"), "closed"),
    )


def classify_resolution(spark: SparkSession, d: str) -> DataFrame:
    """Outcome label of every stored resolution text."""
    sr = _requests(spark, d).where(F.col("resolution_description").isNotNull())
    lowered = sr.select("request_id", F.lower("resolution_description").alias("__lower"))
    return lowered.select("request_id", classify_lowered(F.col("__lower")).alias("resolution_type"))


def unlabelled_phrases(spark: SparkSession, d: str, min_share: float = 0.01) -> DataFrame:
    """Phrases that recur in the resolution texts which no rule recognises, as candidates for new rules."""
    texts = _requests(spark, d).select("resolution_description", F.lower("resolution_description").alias("lowered"))
    unlabelled = texts.where(classify_lowered(F.col("lowered"), default="") == "")
    return recurring_phrases(unlabelled.select(words_of(F.col("resolution_description")).alias("words")), min_share).withColumnRenamed("rows", "requests")


def denormalize_requests(spark: SparkSession, d: str) -> DataFrame:
    """30-column request rows rebuilt from the stored tables."""
    return cleaning.denormalize(_ops(spark, d))


def bucket_rare_categories(spark: SparkSession, d: str) -> DataFrame:
    """Bucketed category columns of the valid denormalised requests."""
    kept = cleaning.kept_requests(cleaning.denormalize(_ops(spark, d)))
    return bucket(kept, schemas.CATEGORY_COLUMNS).select("request_id", *schemas.CATEGORY_COLUMNS)


def clean_requests(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned requests, written as CSV with their profiles."""
    return cleaning.clean_requests(spark, d, work_dir(spark, "clean"))


def null_profile(spark: SparkSession, d: str) -> DataFrame:
    """Missing values per column of the valid denormalised requests."""
    return profile.null_profile(cleaning.kept_requests(cleaning.denormalize(_ops(spark, d))))


def category_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Value shares of the small bucketed category columns."""
    return profile.category_distribution(cleaning.clean(_ops(spark, d)), schemas.CATEGORY_COLUMNS)


def precise_location_share(spark: SparkSession, d: str) -> DataFrame:
    """Share of cleaned requests with a precise position, per borough."""
    cleaned = cleaning.clean(_ops(spark, d))
    return cleaned.groupBy("borough_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("has_precise_location")).alias("precise"),
    ).withColumn("share", F.col("precise") / F.col("requests"))


# --- star schema and reports ---------------------------------------------

def _dimension(name: str):
    def build(spark: SparkSession, d: str) -> DataFrame:
        return getattr(warehouse, name)(_cleaned(spark, d))

    build.__name__ = name
    build.__doc__ = f"The {name} table built from the stored operational tables."
    return build


dim_date = _dimension("dim_date")
dim_agency = _dimension("dim_agency")
dim_complaint = _dimension("dim_complaint")
dim_channel = _dimension("dim_channel")
dim_resolution = _dimension("dim_resolution")
dim_location = _dimension("dim_location")


def fact_service_request(spark: SparkSession, d: str) -> DataFrame:
    """The fact table built from the stored operational tables."""
    return _star(spark, d)["fact_service_request"]


def check_star_constraints(spark: SparkSession, d: str) -> DataFrame:
    """Key, NOT NULL and foreign-key violations of the star built from the stored tables."""
    return warehouse.star_violations(spark, _star(spark, d))


def build_warehouse(spark: SparkSession, d: str) -> DataFrame:
    """Clean the stored tables to CSV, then load the star schema; row counts."""
    out = work_dir(spark, "warehouse")
    cleaning.clean_requests(spark, d, f"{out}/cleaned")
    return warehouse.build_warehouse(spark, f"{out}/cleaned/cleaned_requests", f"{out}/star")


def _report(name: str):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return reports.report(warehouse.measures(_cleaned(spark, d), [reports.REPORTS[name].dimension]), name)

    run.__name__ = name
    run.__doc__ = f"Wait-time count, spread and mean of the {name} report."
    return run


channel_olap = _report("channel_olap")
location_type_olap = _report("location_type_olap")
borough_olap = _report("borough_olap")
city_olap = _report("city_olap")
weekday_olap = _report("weekday_olap")
month_olap = _report("month_olap")
complaint_olap = _report("complaint_olap")
resolution_olap = _report("resolution_olap")
agency_olap = _report("agency_olap")


def borough_month_olap(spark: SparkSession, d: str) -> DataFrame:
    """Wait statistics by borough and month together."""
    return reports.borough_month(warehouse.measures(_cleaned(spark, d), ["dim_location", "dim_date"]))


def wait_time_reports(spark: SparkSession, d: str) -> DataFrame:
    """The seven standard reports from one scan of the fact table."""
    return reports.all_reports(_star(spark, d))


def refresh_from_extract(spark: SparkSession, d: str) -> DataFrame:
    """Whole chain from the landed records, every stage written."""
    return extract.refresh_from_extract(spark, _records(spark, d), work_dir(spark, "refresh"))


def wait_quartiles_by_channel(spark: SparkSession, d: str) -> DataFrame:
    """Exact wait-hour quartiles per channel."""
    return reports.wait_quartiles_by_channel(warehouse.measures(_cleaned(spark, d), ["dim_channel"]))


def approx_wait_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate wait-hour percentiles per complaint type."""
    return reports.approx_wait_quantiles(warehouse.measures(_cleaned(spark, d), ["dim_complaint"]))


def wait_quantile_cube(spark: SparkSession, d: str, from_day: dt.date | None = None, to_day: dt.date | None = None) -> DataFrame:
    """Median and tail waits of a period by month, channel and type with all totals, from written daily summaries."""
    out = work_dir(spark, "wait-summaries")
    wait_summaries.write_summaries(warehouse.measures(_cleaned(spark, d), ["dim_date", "dim_channel", "dim_complaint"]), out)
    return wait_summaries.wait_quantiles(spark.read.parquet(out), from_day, to_day)


# --- streams ---------------------------------------------------------------

def _upserted(spark: SparkSession, d: str) -> str:
    out = work_dir(spark, "stream-upsert")
    stream_jobs.upsert_records(spark, tables.table_path(d, tables.LANDED_RECORDS), out)
    return out


def stream_upsert_requests(spark: SparkSession, d: str) -> DataFrame:
    """Current table kept by streaming the landed records, one row per request."""
    return stream_jobs.current_records(spark, _upserted(spark, d))


def stream_channel_stats(spark: SparkSession, d: str) -> DataFrame:
    """Wait statistics per channel maintained over the landed stream."""
    return stream_jobs.channel_stats(spark, _upserted(spark, d))


def stream_daily_intake(spark: SparkSession, d: str) -> DataFrame:
    """Requests per creation day and complaint type over the landed stream."""
    return stream_jobs.daily_intake(spark, _upserted(spark, d))


def stream_late_records(spark: SparkSession, d: str) -> DataFrame:
    """Landing delay per landing day over the landed stream."""
    out = work_dir(spark, "stream-late")
    stream_jobs.late_records(spark, tables.table_path(d, tables.LANDED_RECORDS), out)
    return stream_jobs.late_by_day(spark, out)


def stream_fact_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The fact table with its dimension members, kept current over the landed stream."""
    out = work_dir(spark, "stream-facts")
    stream_facts.refresh_facts(spark, tables.table_path(d, tables.LANDED_RECORDS), out)
    return stream_facts.current_facts(spark, out)


def stream_ingest_pages(spark: SparkSession, d: str) -> DataFrame:
    """Typed records ingested from the raw pages as a stream."""
    out = work_dir(spark, "stream-pages")
    stream_jobs.ingest_pages(spark, tables.table_path(d, tables.API_PAGES), out)
    return stream_jobs.ingested_records(spark, out)


# --- reference SQL -----------------------------------------------------------
# DuckDB statements over the tables registered as views under their names.
# They state independently what the queries above return.

LATEST_RECORD_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) AS rn
  FROM request_records
) WHERE rn = 1
"""

FILTER_SCOPE_SQL = f"""
SELECT * FROM ({LATEST_RECORD_VERSIONS_SQL})
WHERE agency = 'NYPD' AND status = 'Closed' AND created_date < TIMESTAMP '2026-01-01 00:00:00'
"""

QUARANTINE_REQUESTS_SQL = f"""
SELECT unique_key, created_date,
  CASE
    WHEN NOT coalesce(agency = 'NYPD' AND status = 'Closed'
                      AND created_date < TIMESTAMP '2026-01-01 00:00:00', false) THEN 'out_of_scope'
    WHEN closed_date IS NULL THEN 'missing_closed_date'
    WHEN closed_date < created_date THEN 'negative_wait'
    WHEN resolution_description IS NULL OR resolution_description IN (
      '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
      '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'missing_resolution'
  END AS reason
FROM ({LATEST_RECORD_VERSIONS_SQL})
"""

DUPLICATE_RECORDS_SQL = """
SELECT unique_key, count(*) AS copies, count(DISTINCT r) AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM (SELECT unique_key, fetched_at, request_records AS r FROM request_records)
GROUP BY unique_key HAVING count(*) >= 2
"""

PREVIEW_ROWS_SQL = f"SELECT * FROM ({FILTER_SCOPE_SQL}) ORDER BY unique_key LIMIT 5"

FIRST_AGENCY_NAME_SQL = f"""
SELECT agency AS agency_code, arg_max_null(agency_name, (created_date, unique_key)) AS agency_name
FROM ({FILTER_SCOPE_SQL}) GROUP BY agency
"""

TIME_RANGE_SQL = f"""
SELECT min(created_date) AS earliest, max(created_date) AS latest,
  strftime(min(created_date), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN epoch_us(min(created_date)) % 1000000 <> 0
          THEN '.' || lpad(CAST(epoch_us(min(created_date)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  AS earliest_cursor
FROM ({FILTER_SCOPE_SQL})
"""

VALUE_COUNTS_SQL = f"""
SELECT value, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM (
  SELECT complaint_type AS value, count(*) AS count FROM ({FILTER_SCOPE_SQL})
  WHERE complaint_type IS NOT NULL GROUP BY complaint_type)
"""

CALENDAR_ATTRIBUTES_SQL = """
SELECT d AS date, strftime(d, '%Y-%m-%d') AS date_text, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(isodow(d) - 1 AS INTEGER) AS weekday, CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT CAST(created_date AS DATE) AS d FROM request_records WHERE created_date IS NOT NULL)
"""

FILTER_VALID_WAIT_SQL = """
SELECT request_id, created_timestamp, closed_timestamp,
  trunc(date_diff('microsecond', created_timestamp, closed_timestamp) / 1000000) / 86400.0 AS waittime_days
FROM op_service_request
WHERE closed_timestamp IS NOT NULL AND closed_timestamp >= created_timestamp
"""

DROP_MISSING_RESOLUTION_SQL = "SELECT * FROM op_service_request WHERE resolution_description IS NOT NULL"

WAIT_TIMES_SQL = """
SELECT request_id, w AS wait_time_days, w * 24 AS wait_time_hours FROM (
  SELECT request_id,
    trunc(date_diff('microsecond', created_timestamp, closed_timestamp) / 1000000) / 86400.0 AS w
  FROM op_service_request)
"""

TIME_PARTS_SQL = """
SELECT request_id,
  CAST(year(created_timestamp) AS INTEGER) AS created_year, CAST(month(created_timestamp) AS INTEGER) AS created_month,
  CAST(day(created_timestamp) AS INTEGER) AS created_day, CAST(hour(created_timestamp) AS INTEGER) AS created_hour,
  CAST(isodow(created_timestamp) - 1 AS INTEGER) AS created_weekday,
  CAST(year(closed_timestamp) AS INTEGER) AS closed_year, CAST(month(closed_timestamp) AS INTEGER) AS closed_month,
  CAST(day(closed_timestamp) AS INTEGER) AS closed_day, CAST(hour(closed_timestamp) AS INTEGER) AS closed_hour,
  CAST(isodow(closed_timestamp) - 1 AS INTEGER) AS closed_weekday
FROM op_service_request
"""

# The outcome rules written out as one CASE over the lower-cased text t.
RESOLUTION_CASE_SQL = """CASE
  WHEN contains(t, 'issued a summons') OR contains(t, 'summons was issued')
    OR contains(t, 'police issued a summons') OR contains(t, 'made an arrest')
    OR contains(t, 'police made an arrest') THEN 'ENFORCEMENT_ACTION'
  WHEN contains(t, 'referred to the department of homeless services') OR contains(t, 'referred to dhs')
    OR contains(t, 'does not fall under the police department''s jurisdiction')
    OR contains(t, 'does not fall under the jurisdiction') OR contains(t, 'not under the jurisdiction')
    THEN 'REFERRED_TO_OTHER_AGENCY'
  WHEN contains(t, 'unable to gain entry') OR contains(t, 'insufficient contact information')
    OR contains(t, 'cannot be processed at this time') OR contains(t, 'can not be processed at this time')
    THEN 'UNABLE_TO_COMPLETE_INVESTIGATION'
  WHEN contains(t, 'has been received and assigned') OR contains(t, 'additional information will be available later')
    OR contains(t, 'complaint has been received') THEN 'PENDING_INCOMPLETE'
  WHEN contains(t, 'a report was prepared') OR contains(t, 'police department reviewed your complaint')
    OR contains(t, 'provided additional information') THEN 'ADMINISTRATIVE_INFORMATIONAL'
  WHEN contains(t, 'condition was corrected') OR contains(t, 'took action to fix the condition')
    OR contains(t, 'those responsible for the condition were gone') OR contains(t, 'requested a tow truck')
    OR contains(t, 'another specific tow is required') THEN 'CONDITION_RESOLVED_NO_ENFORCEMENT'
  WHEN contains(t, 'police action was not necessary') OR contains(t, 'tow request was not necessary')
    THEN 'POLICE_RESPONSE_NO_ACTION'
  ELSE 'NO_VIOLATION_FOUND'
END"""

CLASSIFY_RESOLUTION_SQL = f"""
SELECT request_id, {RESOLUTION_CASE_SQL} AS resolution_type
FROM (SELECT request_id, lower(resolution_description) AS t FROM op_service_request
      WHERE resolution_description IS NOT NULL)
"""

DENORMALIZE_REQUESTS_SQL = """
SELECT * EXCLUDE (agency_id, complaint_id, location_id, borough_id, park_id) RENAME (descriptor AS complaint_descriptor)
FROM op_service_request
LEFT JOIN op_agency USING (agency_id)
LEFT JOIN op_complaint USING (complaint_id)
LEFT JOIN (op_location LEFT JOIN op_borough USING (borough_id)) USING (location_id)
LEFT JOIN op_park USING (park_id)
"""

HOT_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, location_id) AS INTEGER) AS rank,
  location_id, requests, requests / (SELECT count(*) FROM op_service_request) AS share
FROM (SELECT location_id, count(*) AS requests FROM op_service_request
      WHERE location_id IS NOT NULL GROUP BY location_id)
ORDER BY requests DESC, location_id LIMIT 20
"""

LOOKUP_COMPLAINT_SQL = f"""
SELECT s.unique_key, s.complaint_type, m.complaint_id FROM ({FILTER_SCOPE_SQL}) s
LEFT JOIN (SELECT complaint_type, max(complaint_id) AS complaint_id FROM op_complaint GROUP BY 1) m
  ON s.complaint_type = m.complaint_type
"""

LOOKUP_PARK_SQL = f"""
SELECT s.unique_key, s.park_facility_name, m.park_id FROM ({FILTER_SCOPE_SQL}) s
LEFT JOIN (SELECT park_facility_name, max(park_id) AS park_id FROM op_park GROUP BY 1) m
  ON s.park_facility_name = m.park_facility_name
"""

# Cleaned requests with the report columns bucketed over the kept rows.
_KEPT_SQL = f"""
SELECT d.*, trunc(date_diff('microsecond', created_timestamp, closed_timestamp) / 1000000) / 3600.0 AS hours,
  lower(resolution_description) AS t
FROM ({DENORMALIZE_REQUESTS_SQL}) d
WHERE closed_timestamp >= created_timestamp AND resolution_description IS NOT NULL
"""


def _bucketed(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN NULL
  WHEN (SELECT count(*) FROM kept k2 WHERE k2.{column} = kept.{column}) > 100 THEN upper({column})
  WHEN upper({column}) = 'UNSPECIFIED' THEN 'UNSPECIFIED' ELSE 'OTHER' END"""


_CLEANED_SQL = f"""
WITH kept AS ({_KEPT_SQL})
SELECT request_id, hours, created_timestamp,
  {_bucketed('channel')} AS channel_name,
  {_bucketed('complaint_type')} AS complaint_type,
  {RESOLUTION_CASE_SQL} AS resolution_type
FROM kept
"""

CHANNEL_OLAP_SQL = f"""
SELECT count(*) AS count, stddev_pop(hours) AS stdev_waittime_hours, avg(hours) AS mean_waittime_hours,
  channel_name FROM ({_CLEANED_SQL}) GROUP BY channel_name
"""

COMPLAINT_OLAP_SQL = f"""
SELECT count(*) AS count, stddev_pop(hours) AS stdev_waittime_hours, avg(hours) AS mean_waittime_hours,
  complaint_type FROM ({_CLEANED_SQL}) WHERE complaint_type IS NOT NULL GROUP BY complaint_type
"""

RESOLUTION_OLAP_SQL = f"""
SELECT count(*) AS count, stddev_pop(hours) AS stdev_waittime_hours, avg(hours) AS mean_waittime_hours,
  resolution_type FROM ({_CLEANED_SQL}) GROUP BY resolution_type
"""

MONTH_OLAP_SQL = f"""
SELECT count(*) AS count, stddev_pop(hours) AS stdev_waittime_hours, avg(hours) AS mean_waittime_hours,
  CAST(month(created_timestamp) AS INTEGER) AS month FROM ({_CLEANED_SQL}) GROUP BY 4
"""

WEEKDAY_OLAP_SQL = f"""
SELECT count(*) AS count, stddev_pop(hours) AS stdev_waittime_hours, avg(hours) AS mean_waittime_hours,
  CAST(isodow(created_timestamp) - 1 AS INTEGER) AS weekday,
  CAST(CASE WHEN isodow(created_timestamp) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM ({_CLEANED_SQL}) GROUP BY 4, 5
"""

_TOKENS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

# First run of characters that are not white space (Unicode white space included).
_BOARD_SQL = (
    r"nullif(regexp_extract(community_board, '([^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)', 1), '')"
)

_TEXT_FIELDS = [
    "agency", "agency_name", "complaint_type", "descriptor", "location_type", "status",
    "community_board", "borough", "open_data_channel_type", "park_facility_name", "park_borough",
    "incident_zip", "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "city", "landmark", "bbl",
    "resolution_description",
]

# The in-scope extract as the loaders read it back from CSV (tokens become NULL).
_LOADER_SQL = (
    "SELECT unique_key, created_date, closed_date, resolution_action_updated_date, fetched_at, "
    "latitude, longitude, x_coordinate_state_plane, y_coordinate_state_plane, "
    + ", ".join(f"CASE WHEN {c} IN {_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}" for c in _TEXT_FIELDS)
    + f" FROM ({FILTER_SCOPE_SQL})"
)

_RAW_PLACE = (
    "borough, community_board, incident_zip, city, latitude, longitude, x_coordinate_state_plane, "
    "y_coordinate_state_plane, location_type, incident_address, street_name, cross_street_1, "
    "cross_street_2, intersection_street_1, intersection_street_2, landmark, bbl"
)

_OLTP_CTES = f"""
r AS ({_LOADER_SQL}),
ob AS (SELECT row_number() OVER (ORDER BY f DESC) - 1 AS borough_id, borough AS borough_name
       FROM (SELECT borough, max((created_date, unique_key)) AS f FROM r GROUP BY borough)),
oa AS (SELECT row_number() OVER (ORDER BY f DESC) - 1 AS agency_id, agency AS agency_code, agency_name
       FROM (SELECT agency, arg_max_null(agency_name, (created_date, unique_key)) AS agency_name,
                    max((created_date, unique_key)) AS f FROM r GROUP BY agency)),
oc AS (SELECT row_number() OVER (ORDER BY f DESC) - 1 AS complaint_id, complaint_type, descriptor
       FROM (SELECT complaint_type, descriptor, max((created_date, unique_key)) AS f FROM r GROUP BY ALL)),
op AS (SELECT row_number() OVER (ORDER BY f DESC) - 1 AS park_id, park_facility_name, park_borough
       FROM (SELECT park_facility_name, park_borough, max((created_date, unique_key)) AS f FROM r GROUP BY ALL)),
ol AS (SELECT row_number() OVER (ORDER BY m.f DESC) - 1 AS location_id, ob.borough_id, {_BOARD_SQL} AS board_id,
         incident_zip AS zip, city, latitude, longitude, x_coordinate_state_plane, y_coordinate_state_plane,
         location_type, incident_address, street_name, cross_street_1, cross_street_2,
         intersection_street_1, intersection_street_2, landmark, bbl, community_board, m.borough
       FROM (SELECT {_RAW_PLACE}, max((created_date, unique_key)) AS f FROM r GROUP BY ALL) m
       LEFT JOIN ob ON m.borough = ob.borough_name)
"""

OLTP_AGENCY_SQL = f"WITH {_OLTP_CTES} SELECT * FROM oa"
OLTP_BOROUGH_SQL = f"WITH {_OLTP_CTES} SELECT * FROM ob"
OLTP_COMPLAINT_SQL = f"WITH {_OLTP_CTES} SELECT * FROM oc"
OLTP_PARK_SQL = f"WITH {_OLTP_CTES} SELECT * FROM op"
OLTP_LOCATION_SQL = f"WITH {_OLTP_CTES} SELECT * FROM ol"

_MATCH_16 = [
    "borough_id", "board_id", "zip", "city", "latitude", "longitude", "x_coordinate_state_plane",
    "y_coordinate_state_plane", "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "landmark", "bbl",
]
_MATCH_ON = " AND ".join(f"q.{c} IS NOT DISTINCT FROM lm.{c}" for c in _MATCH_16)
_PLACED_COLUMNS = (
    "p_borough_id AS borough_id, " + _BOARD_SQL + " AS board_id, incident_zip AS zip, city, latitude, longitude, "
    "x_coordinate_state_plane, y_coordinate_state_plane, incident_address, street_name, cross_street_1, "
    "cross_street_2, intersection_street_1, intersection_street_2, landmark, bbl"
)

OLTP_SERVICE_REQUEST_SQL = f"""
WITH {_OLTP_CTES},
q AS (SELECT r.unique_key, r.created_date, r.closed_date, r.resolution_action_updated_date, r.status,
             r.open_data_channel_type, r.resolution_description, r.agency, r.complaint_type,
             r.park_facility_name, {_PLACED_COLUMNS.replace('p_borough_id', 'ob.borough_id')}
      FROM r LEFT JOIN ob ON r.borough = ob.borough_name),
lm AS (SELECT {', '.join(_MATCH_16)}, max(location_id) AS location_id FROM ol GROUP BY ALL)
SELECT q.unique_key AS request_id, q.created_date AS created_timestamp, q.closed_date AS closed_timestamp,
  q.resolution_action_updated_date AS resolution_action_updated_timestamp, q.status,
  q.open_data_channel_type AS channel, oa.agency_id, cm.complaint_id, lm.location_id, pm.park_id,
  q.resolution_description
FROM q
LEFT JOIN oa ON q.agency = oa.agency_code
LEFT JOIN (SELECT complaint_type, max(complaint_id) AS complaint_id FROM oc GROUP BY 1) cm
  ON q.complaint_type = cm.complaint_type
LEFT JOIN (SELECT park_facility_name, max(park_id) AS park_id FROM op GROUP BY 1) pm
  ON q.park_facility_name = pm.park_facility_name
LEFT JOIN lm ON {_MATCH_ON}
"""

_STORED_LOOKUP = f"""
q AS (SELECT s.*, {_PLACED_COLUMNS.replace('p_borough_id', 'b.borough_id')}
      FROM ({FILTER_SCOPE_SQL}) s
      LEFT JOIN (SELECT borough_name, max(borough_id) AS borough_id FROM op_borough GROUP BY 1) b
        ON s.borough = b.borough_name),
lm AS (SELECT {', '.join(_MATCH_16)}, max(location_id) AS location_id FROM op_location GROUP BY ALL)
"""

LOOKUP_LOCATION_SQL = f"WITH {_STORED_LOOKUP} SELECT q.unique_key, lm.location_id FROM q LEFT JOIN lm ON {_MATCH_ON}"

UNMATCHED_LOCATIONS_SQL = f"""
WITH {_STORED_LOOKUP}
SELECT q.unique_key, q.borough, q.community_board, q.incident_zip, q.incident_address,
  q.intersection_street_1, q.city
FROM q LEFT JOIN lm ON {_MATCH_ON} WHERE lm.location_id IS NULL
"""

INSERT_OR_IGNORE_REQUESTS_SQL = f"""
SELECT unique_key AS request_id, created_date AS created_timestamp, closed_date AS closed_timestamp,
  resolution_action_updated_date AS resolution_action_updated_timestamp, status,
  open_data_channel_type AS channel, resolution_description
FROM ({_LOADER_SQL}) r
WHERE created_date IS NOT NULL AND unique_key NOT IN (SELECT request_id FROM op_service_request)
"""

LATEST_REQUESTS_SQL = f"SELECT * FROM ({FILTER_SCOPE_SQL}) ORDER BY created_date DESC, unique_key DESC LIMIT 50000"

BACKFILL_REQUESTS_SQL = f"""
SELECT * EXCLUDE (p), CAST(1 + floor(p / 50000) AS INTEGER) AS batch FROM (
  SELECT *, row_number() OVER (ORDER BY created_date DESC, unique_key DESC) - 1 AS p FROM ({FILTER_SCOPE_SQL}))
WHERE p < 600000
"""

PAGE_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY created_date DESC, unique_key DESC) - 1 AS position
  FROM ({FILTER_SCOPE_SQL}))
WHERE position < 2000
"""

EXTRACT_BOARD_ID_SQL = f"SELECT community_board, {_BOARD_SQL} AS board_id FROM (SELECT DISTINCT community_board FROM request_records)"

_CATEGORY_NAMES = [
    "agency_code", "agency_name", "complaint_type", "complaint_descriptor", "location_type",
    "board_id", "borough_name", "channel", "park_facility_name", "park_borough", "city",
]

_KEPT_FULL_SQL = f"""
SELECT d.*, trunc(date_diff('microsecond', created_timestamp, closed_timestamp) / 1000000) / 86400.0 AS waittime
FROM ({DENORMALIZE_REQUESTS_SQL}) d
WHERE closed_timestamp >= created_timestamp AND resolution_description IS NOT NULL
"""

_CLEANED_FULL_SQL = f"""
WITH kept AS ({_KEPT_FULL_SQL})
SELECT request_id, created_timestamp, waittime, waittime * 24 AS hours, latitude IS NOT NULL AS has_precise_location, zip,
  {', '.join(_bucketed(c) + ' AS ' + c for c in _CATEGORY_NAMES)},
  (SELECT {RESOLUTION_CASE_SQL} FROM (SELECT lower(resolution_description) AS t)) AS resolution_type
FROM kept
"""

BUCKET_RARE_CATEGORIES_SQL = f"SELECT request_id, {', '.join(_CATEGORY_NAMES)} FROM ({_CLEANED_FULL_SQL})"

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM kept"
    for c in [
        "request_id", "created_timestamp", "closed_timestamp", "resolution_action_updated_timestamp",
        "status", "channel", "resolution_description", "agency_code", "agency_name", "complaint_type",
        "complaint_descriptor", "board_id", "zip", "city", "latitude", "longitude",
        "x_coordinate_state_plane", "y_coordinate_state_plane", "location_type", "incident_address",
        "street_name", "cross_street_1", "cross_street_2", "intersection_street_1",
        "intersection_street_2", "landmark", "bbl", "borough_name", "park_facility_name",
        "park_borough", "waittime",
    ]
) + ") WHERE null_count > 0"
NULL_PROFILE_SQL = f"WITH kept AS ({_KEPT_FULL_SQL}) {NULL_PROFILE_SQL}"

CATEGORY_DISTRIBUTION_SQL = f"""
WITH cl AS ({_CLEANED_FULL_SQL}),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM cl WHERE {c} IS NOT NULL" for c in _CATEGORY_NAMES)}),
c AS (SELECT column_name, value, count(*) AS count FROM v GROUP BY ALL),
t AS (SELECT column_name, count(*) AS n, sum(count) AS total FROM c GROUP BY 1)
SELECT c.column_name, c.value, c.count, c.count / t.total AS share
FROM c JOIN t ON c.column_name = t.column_name WHERE t.n <= 10
"""

PRECISE_LOCATION_SHARE_SQL = f"""
SELECT borough_name, count(*) AS requests, count(*) FILTER (WHERE has_precise_location) AS precise,
  count(*) FILTER (WHERE has_precise_location) / count(*) AS share
FROM ({_CLEANED_FULL_SQL}) GROUP BY borough_name
"""

_DIMS_CTES = f"""
cl AS ({_CLEANED_FULL_SQL}),
dd AS (SELECT row_number() OVER (ORDER BY f) - 1 AS date_key, d AS date
       FROM (SELECT CAST(created_timestamp AS DATE) AS d, min(request_id) AS f FROM cl GROUP BY 1)),
da AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY f) - 1 AS agency_key, agency_code, agency_name
       FROM (SELECT agency_code, arg_min_null(agency_name, request_id) AS agency_name, min(request_id) AS f
             FROM cl GROUP BY 1)) WHERE agency_code IS NOT NULL AND agency_name IS NOT NULL),
dc AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY f) - 1 AS complaint_key, complaint_type,
       complaint_descriptor AS descriptor
       FROM (SELECT complaint_type, complaint_descriptor, min(request_id) AS f FROM cl GROUP BY ALL))
       WHERE complaint_type IS NOT NULL),
dh AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY f) - 1 AS channel_key, channel AS channel_name
       FROM (SELECT channel, min(request_id) AS f FROM cl GROUP BY 1)) WHERE channel_name IS NOT NULL),
dr AS (SELECT row_number() OVER (ORDER BY f) - 1 AS resolution_key, resolution_type
       FROM (SELECT resolution_type, min(request_id) AS f FROM cl GROUP BY 1)),
dl AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY f) - 1 AS location_key, location_type, board_id,
       borough_name AS borough, zip, city
       FROM (SELECT location_type, board_id, borough_name, zip, city, min(request_id) AS f FROM cl GROUP BY ALL))
       WHERE location_type IS NOT NULL),
fact AS (
  SELECT cl.request_id AS fact_id, dd.date_key, da.agency_key, cm.complaint_key, dl.location_key,
    dh.channel_key, dr.resolution_key, cl.waittime * 24 AS wait_time_hours, cl.waittime AS wait_time_days
  FROM cl
  LEFT JOIN dd ON CAST(cl.created_timestamp AS DATE) = dd.date
  LEFT JOIN da ON cl.agency_code = da.agency_code
  LEFT JOIN (SELECT complaint_type, max(complaint_key) AS complaint_key FROM dc GROUP BY 1) cm
    ON cl.complaint_type = cm.complaint_type
  LEFT JOIN dl ON cl.location_type = dl.location_type AND cl.board_id = dl.board_id
    AND cl.borough_name = dl.borough AND cl.zip = dl.zip AND cl.city = dl.city
  LEFT JOIN dh ON cl.channel = dh.channel_name
  LEFT JOIN dr ON cl.resolution_type = dr.resolution_type)
"""

DIM_DATE_SQL = f"""WITH {_DIMS_CTES}
SELECT date_key, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend FROM dd"""
DIM_AGENCY_SQL = f"WITH {_DIMS_CTES} SELECT * FROM da"
DIM_COMPLAINT_SQL = f"WITH {_DIMS_CTES} SELECT * FROM dc"
DIM_CHANNEL_SQL = f"WITH {_DIMS_CTES} SELECT * FROM dh"
DIM_RESOLUTION_SQL = f"WITH {_DIMS_CTES} SELECT * FROM dr"
DIM_LOCATION_SQL = f"WITH {_DIMS_CTES} SELECT * FROM dl"
FACT_SERVICE_REQUEST_SQL = f"WITH {_DIMS_CTES} SELECT * FROM fact"

_STATS = "count(*) AS count, stddev_pop(wait_time_hours) AS stdev_waittime_hours, avg(wait_time_hours) AS mean_waittime_hours"

AGENCY_OLAP_SQL = f"""WITH {_DIMS_CTES}
SELECT {_STATS}, da.agency_code, da.agency_name FROM fact JOIN da USING (agency_key) GROUP BY ALL"""
LOCATION_TYPE_OLAP_SQL = f"""WITH {_DIMS_CTES}
SELECT {_STATS}, dl.location_type FROM fact JOIN dl USING (location_key) GROUP BY ALL"""
BOROUGH_OLAP_SQL = f"""WITH {_DIMS_CTES}
SELECT {_STATS}, dl.borough FROM fact JOIN dl USING (location_key) GROUP BY ALL"""
CITY_OLAP_SQL = f"""WITH {_DIMS_CTES}
SELECT {_STATS}, dl.city FROM fact JOIN dl USING (location_key) GROUP BY ALL"""
BOROUGH_MONTH_OLAP_SQL = f"""WITH {_DIMS_CTES}
SELECT {_STATS}, dl.borough, CAST(month(dd.date) AS INTEGER) AS month
FROM fact JOIN dl USING (location_key) JOIN dd USING (date_key) GROUP BY ALL"""

WAIT_QUARTILES_BY_CHANNEL_SQL = f"""WITH {_DIMS_CTES}
SELECT dh.channel_name, count(*) AS count, min(wait_time_hours) AS min,
  quantile_cont(wait_time_hours, 0.25) AS p25, quantile_cont(wait_time_hours, 0.5) AS p50,
  quantile_cont(wait_time_hours, 0.75) AS p75, max(wait_time_hours) AS max
FROM fact JOIN dh USING (channel_key) GROUP BY ALL"""

WAIT_TIME_REPORTS_SQL = f"""WITH {_DIMS_CTES}
SELECT 'channel_olap' AS report, channel_name AS group_value, CAST(NULL AS INTEGER) AS is_weekend, {_STATS}
  FROM fact JOIN dh USING (channel_key) GROUP BY ALL
UNION ALL SELECT 'location_type_olap', location_type, NULL, {_STATS} FROM fact JOIN dl USING (location_key) GROUP BY ALL
UNION ALL SELECT 'borough_olap', borough, NULL, {_STATS} FROM fact JOIN dl USING (location_key) GROUP BY ALL
UNION ALL SELECT 'city_olap', city, NULL, {_STATS} FROM fact JOIN dl USING (location_key) GROUP BY ALL
UNION ALL SELECT 'weekday_olap', CAST(isodow(date) - 1 AS VARCHAR),
  CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER), {_STATS}
  FROM fact JOIN dd USING (date_key) GROUP BY ALL
UNION ALL SELECT 'month_olap', CAST(month(date) AS VARCHAR), NULL, {_STATS} FROM fact JOIN dd USING (date_key) GROUP BY ALL
UNION ALL SELECT 'complaint_olap', complaint_type, NULL, {_STATS} FROM fact JOIN dc USING (complaint_key) GROUP BY ALL
"""

CHECK_CONSTRAINTS_SQL = """
SELECT * FROM (
  SELECT 'op_' || t AS table_name, 'primary_key' AS constraint_name, c AS column_name, v AS value FROM (
    SELECT 'agency' AS t, 'agency_id' AS c, CAST(agency_id AS VARCHAR) AS v FROM op_agency GROUP BY agency_id HAVING count(*) > 1 OR agency_id IS NULL
    UNION ALL SELECT 'borough', 'borough_id', CAST(borough_id AS VARCHAR) FROM op_borough GROUP BY borough_id HAVING count(*) > 1 OR borough_id IS NULL
    UNION ALL SELECT 'complaint', 'complaint_id', CAST(complaint_id AS VARCHAR) FROM op_complaint GROUP BY complaint_id HAVING count(*) > 1 OR complaint_id IS NULL
    UNION ALL SELECT 'park', 'park_id', CAST(park_id AS VARCHAR) FROM op_park GROUP BY park_id HAVING count(*) > 1 OR park_id IS NULL
    UNION ALL SELECT 'location', 'location_id', CAST(location_id AS VARCHAR) FROM op_location GROUP BY location_id HAVING count(*) > 1 OR location_id IS NULL
    UNION ALL SELECT 'service_request', 'request_id', CAST(request_id AS VARCHAR) FROM op_service_request GROUP BY request_id HAVING count(*) > 1 OR request_id IS NULL)
  UNION ALL SELECT 'op_agency', 'unique', 'agency_code', agency_code FROM op_agency WHERE agency_code IS NOT NULL GROUP BY agency_code HAVING count(*) > 1
  UNION ALL SELECT 'op_borough', 'unique', 'borough_name', borough_name FROM op_borough WHERE borough_name IS NOT NULL GROUP BY borough_name HAVING count(*) > 1
  UNION ALL SELECT DISTINCT 'op_location', 'foreign_key', 'borough_id', CAST(borough_id AS VARCHAR) FROM op_location
    WHERE borough_id IS NOT NULL AND borough_id NOT IN (SELECT borough_id FROM op_borough WHERE borough_id IS NOT NULL)
  UNION ALL SELECT DISTINCT 'op_service_request', 'foreign_key', 'agency_id', CAST(agency_id AS VARCHAR) FROM op_service_request
    WHERE agency_id IS NOT NULL AND agency_id NOT IN (SELECT agency_id FROM op_agency WHERE agency_id IS NOT NULL)
  UNION ALL SELECT DISTINCT 'op_service_request', 'foreign_key', 'complaint_id', CAST(complaint_id AS VARCHAR) FROM op_service_request
    WHERE complaint_id IS NOT NULL AND complaint_id NOT IN (SELECT complaint_id FROM op_complaint WHERE complaint_id IS NOT NULL)
  UNION ALL SELECT DISTINCT 'op_service_request', 'foreign_key', 'location_id', CAST(location_id AS VARCHAR) FROM op_service_request
    WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM op_location WHERE location_id IS NOT NULL)
  UNION ALL SELECT DISTINCT 'op_service_request', 'foreign_key', 'park_id', CAST(park_id AS VARCHAR) FROM op_service_request
    WHERE park_id IS NOT NULL AND park_id NOT IN (SELECT park_id FROM op_park WHERE park_id IS NOT NULL))
"""

_STAR_PK = {
    "dim_date": ("dd", "date_key"), "dim_agency": ("da", "agency_key"), "dim_complaint": ("dc", "complaint_key"),
    "dim_channel": ("dh", "channel_key"), "dim_resolution": ("dr", "resolution_key"),
    "dim_location": ("dl", "location_key"), "fact_service_request": ("fact", "fact_id"),
}
_STAR_NOT_NULL = {
    "dim_agency": ("da", ["agency_code", "agency_name"]), "dim_complaint": ("dc", ["complaint_type"]),
    "dim_channel": ("dh", ["channel_name"]), "dim_resolution": ("dr", ["resolution_type"]),
    "dim_location": ("dl", ["location_type"]),
    "fact_service_request": ("fact", ["date_key", "agency_key", "wait_time_hours", "wait_time_days"]),
}
_STAR_FK = {
    "date_key": "dd", "agency_key": "da", "complaint_key": "dc", "location_key": "dl",
    "channel_key": "dh", "resolution_key": "dr",
}

CHECK_STAR_CONSTRAINTS_SQL = f"""WITH {_DIMS_CTES},
dd_full AS (SELECT date_key, date, year(date) AS year, month(date) AS month, day(date) AS day,
  isodow(date) - 1 AS weekday, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend FROM dd)
SELECT * FROM (
""" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'primary_key' AS constraint_name, '{k}' AS column_name, "
     f"CAST({k} AS VARCHAR) AS value FROM {v} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
     for t, (v, k) in _STAR_PK.items()]
    + [f"SELECT 'dim_date', 'not_null', '{c}', NULL FROM dd_full HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
       for c in ["date", "year", "month", "day", "weekday", "is_weekend"]]
    + [f"SELECT '{t}', 'not_null', '{c}', NULL FROM {v} HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
       for t, (v, cols) in _STAR_NOT_NULL.items() for c in cols]
    + [f"SELECT DISTINCT 'fact_service_request', 'foreign_key', '{k}', CAST({k} AS VARCHAR) FROM fact "
       f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {v} WHERE {k} IS NOT NULL)"
       for k, v in _STAR_FK.items()]
) + "\n)"

MERGE_REPEAT_REQUESTS_SQL = f"""
WITH kept AS (
  SELECT unique_key, created_date, closed_date, lower(trim(complaint_type)) AS t, lower(trim(borough)) AS b,
    lower(trim(incident_address)) AS a, lower(trim(intersection_street_1)) AS i1, lower(trim(intersection_street_2)) AS i2
  FROM ({FILTER_SCOPE_SQL})
  WHERE closed_date >= created_date AND coalesce(incident_address, intersection_street_1, intersection_street_2) IS NOT NULL),
marked AS (
  SELECT *, coalesce(created_date > max(closed_date) OVER (PARTITION BY t, b, a, i1, i2 ORDER BY created_date, unique_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM kept),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY t, b, a, i1, i2 ORDER BY created_date, unique_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nth FROM marked)
SELECT min(unique_key) AS incident_key, count(*) AS requests, min(created_date) AS started, max(closed_date) AS ended
FROM numbered GROUP BY t, b, a, i1, i2, nth
"""

REPAIR_LOCATION_LINKS_SQL = f"""
WITH lost AS (
  SELECT u.unique_key, r.x_coordinate_state_plane AS x, r.y_coordinate_state_plane AS y
  FROM ({UNMATCHED_LOCATIONS_SQL}) u JOIN ({FILTER_SCOPE_SQL}) r USING (unique_key)),
near AS (
  SELECT l.unique_key, o.location_id, sqrt(pow(l.x - o.x_coordinate_state_plane, 2) + pow(l.y - o.y_coordinate_state_plane, 2)) AS distance
  FROM lost l JOIN op_location o
    ON abs(l.x - o.x_coordinate_state_plane) <= 100 AND abs(l.y - o.y_coordinate_state_plane) <= 100)
SELECT l.unique_key, n.location_id, n.distance FROM lost l LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY distance, location_id DESC) AS nth FROM near WHERE distance <= 100
) n ON n.unique_key = l.unique_key AND n.nth = 1
"""

UPDATES_AS_OF_SQL = """
WITH moments AS (
  SELECT unique_key, fetched_at, max(struct_pack(a := coalesce(closed_date, TIMESTAMP '0001-01-01'), b := coalesce(status, ''),
    c := coalesce(complaint_type, ''), d := coalesce(resolution_description, ''), e := closed_date)) AS state
  FROM request_records GROUP BY ALL),
starts AS (
  SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY unique_key ORDER BY fetched_at)),
history AS (
  SELECT unique_key, CAST(row_number() OVER w AS INTEGER) AS version, state.b AS status, state.e AS closed_date,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY unique_key ORDER BY fetched_at))
SELECT u.unique_key, u.fetched_at, u.status, u.closed_date, h.version, h.status AS recorded_status, h.closed_date AS recorded_closed_date,
  CASE WHEN h.version IS NOT NULL THEN u.status IS NOT DISTINCT FROM h.status END AS status_agrees,
  CASE WHEN h.version IS NOT NULL THEN u.closed_date IS NOT DISTINCT FROM h.closed_date END AS closed_date_agrees
FROM request_updates u LEFT JOIN history h
  ON h.unique_key = u.unique_key AND h.valid_from <= u.fetched_at AND (h.valid_to > u.fetched_at OR h.valid_to IS NULL)
"""

REFRESH_STORED_REQUESTS_SQL = """
WITH copies AS (
  SELECT unique_key, fetched_at, closed_date, status, complaint_type, resolution_action_updated_date AS acted, resolution_description AS text,
    true AS whole FROM request_records
  UNION ALL SELECT unique_key, fetched_at, closed_date, status, NULL, NULL, NULL, false FROM request_updates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC, closed_date DESC NULLS LAST, status DESC) AS nth,
    row_number() OVER (PARTITION BY unique_key, whole ORDER BY fetched_at DESC, closed_date DESC NULLS LAST, status DESC,
      complaint_type DESC, acted DESC NULLS LAST, text DESC NULLS LAST) AS nth_whole FROM copies),
fresh AS (
  SELECT s.* REPLACE (
    CASE WHEN a.unique_key IS NULL THEN s.status ELSE a.status END AS status,
    CASE WHEN a.unique_key IS NULL THEN s.closed_timestamp ELSE a.closed_date END AS closed_timestamp,
    CASE WHEN r.unique_key IS NULL THEN s.resolution_action_updated_timestamp ELSE r.acted END AS resolution_action_updated_timestamp,
    CASE WHEN r.unique_key IS NULL THEN s.resolution_description ELSE r.text END AS resolution_description,
    coalesce((SELECT max(c.complaint_id) FROM op_complaint c WHERE c.complaint_type = r.complaint_type), s.complaint_id) AS complaint_id)
  FROM op_service_request s
  LEFT JOIN ranked a ON a.unique_key = s.request_id AND a.nth = 1
  LEFT JOIN ranked r ON r.unique_key = s.request_id AND r.whole AND r.nth_whole = 1)
SELECT f.*, (f.status, f.closed_timestamp, f.resolution_action_updated_timestamp, f.resolution_description, f.complaint_id) IS DISTINCT FROM
  (s.status, s.closed_timestamp, s.resolution_action_updated_timestamp, s.resolution_description, s.complaint_id) AS revised
FROM fresh f JOIN op_service_request s USING (request_id)
"""
