"""Queries compared with independent DuckDB statements over the same tables."""

import os

import duckdb
import pytest

from civicflow import jobs
from tests.conftest import normalise

TABLES = [
    "request_records", "api_pages", "op_service_request", "op_agency", "op_complaint",
    "op_location", "op_borough", "op_park", "request_updates",
]

CHECKED = {
    "latest_record_versions": jobs.LATEST_RECORD_VERSIONS_SQL,
    "filter_scope": jobs.FILTER_SCOPE_SQL,
    "quarantine_requests": jobs.QUARANTINE_REQUESTS_SQL,
    "duplicate_records": jobs.DUPLICATE_RECORDS_SQL,
    "preview_rows": jobs.PREVIEW_ROWS_SQL,
    "first_agency_name": jobs.FIRST_AGENCY_NAME_SQL,
    "time_range": jobs.TIME_RANGE_SQL,
    "value_counts": jobs.VALUE_COUNTS_SQL,
    "calendar_attributes": jobs.CALENDAR_ATTRIBUTES_SQL,
    "filter_valid_wait": jobs.FILTER_VALID_WAIT_SQL,
    "drop_missing_resolution": jobs.DROP_MISSING_RESOLUTION_SQL,
    "wait_times": jobs.WAIT_TIMES_SQL,
    "time_parts": jobs.TIME_PARTS_SQL,
    "classify_resolution": jobs.CLASSIFY_RESOLUTION_SQL,
    "denormalize_requests": jobs.DENORMALIZE_REQUESTS_SQL,
    "hot_locations": jobs.HOT_LOCATIONS_SQL,
    "lookup_complaint": jobs.LOOKUP_COMPLAINT_SQL,
    "lookup_park": jobs.LOOKUP_PARK_SQL,
    "channel_olap": jobs.CHANNEL_OLAP_SQL,
    "complaint_olap": jobs.COMPLAINT_OLAP_SQL,
    "resolution_olap": jobs.RESOLUTION_OLAP_SQL,
    "month_olap": jobs.MONTH_OLAP_SQL,
    "weekday_olap": jobs.WEEKDAY_OLAP_SQL,
    "oltp_agency": jobs.OLTP_AGENCY_SQL,
    "oltp_borough": jobs.OLTP_BOROUGH_SQL,
    "oltp_complaint": jobs.OLTP_COMPLAINT_SQL,
    "oltp_park": jobs.OLTP_PARK_SQL,
    "oltp_location": jobs.OLTP_LOCATION_SQL,
    "oltp_service_request": jobs.OLTP_SERVICE_REQUEST_SQL,
    "lookup_location": jobs.LOOKUP_LOCATION_SQL,
    "unmatched_locations": jobs.UNMATCHED_LOCATIONS_SQL,
    "insert_or_ignore_requests": jobs.INSERT_OR_IGNORE_REQUESTS_SQL,
    "latest_requests": jobs.LATEST_REQUESTS_SQL,
    "backfill_requests": jobs.BACKFILL_REQUESTS_SQL,
    "page_requests": jobs.PAGE_REQUESTS_SQL,
    "extract_board_id": jobs.EXTRACT_BOARD_ID_SQL,
    "bucket_rare_categories": jobs.BUCKET_RARE_CATEGORIES_SQL,
    "null_profile": jobs.NULL_PROFILE_SQL,
    "category_distribution": jobs.CATEGORY_DISTRIBUTION_SQL,
    "precise_location_share": jobs.PRECISE_LOCATION_SHARE_SQL,
    "dim_date": jobs.DIM_DATE_SQL,
    "dim_agency": jobs.DIM_AGENCY_SQL,
    "dim_complaint": jobs.DIM_COMPLAINT_SQL,
    "dim_channel": jobs.DIM_CHANNEL_SQL,
    "dim_resolution": jobs.DIM_RESOLUTION_SQL,
    "dim_location": jobs.DIM_LOCATION_SQL,
    "fact_service_request": jobs.FACT_SERVICE_REQUEST_SQL,
    "agency_olap": jobs.AGENCY_OLAP_SQL,
    "location_type_olap": jobs.LOCATION_TYPE_OLAP_SQL,
    "borough_olap": jobs.BOROUGH_OLAP_SQL,
    "city_olap": jobs.CITY_OLAP_SQL,
    "borough_month_olap": jobs.BOROUGH_MONTH_OLAP_SQL,
    "wait_quartiles_by_channel": jobs.WAIT_QUARTILES_BY_CHANNEL_SQL,
    "wait_time_reports": jobs.WAIT_TIME_REPORTS_SQL,
    "check_constraints": jobs.CHECK_CONSTRAINTS_SQL,
    "check_star_constraints": jobs.CHECK_STAR_CONSTRAINTS_SQL,
    "merge_repeat_requests": jobs.MERGE_REPEAT_REQUESTS_SQL,
    "repair_location_links": jobs.REPAIR_LOCATION_LINKS_SQL,
    "updates_as_of": jobs.UPDATES_AS_OF_SQL,
    "refresh_stored_requests": jobs.REFRESH_STORED_REQUESTS_SQL,
}


def _plain(value):
    """Nested values as plain tuples on both sides (Spark rows and DuckDB dicts)."""
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(_plain(v) for v in value)
    return value


@pytest.fixture(scope="module")
def duck(medium_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(medium_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql(spark, duck, medium_dir, name):
    got = getattr(jobs, name)(spark, medium_dir)
    expected = duck.execute(CHECKED[name])
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert got.columns == exp_cols
    got_rows = [tuple(_plain(v) for v in r) for r in got.collect()]
    exp_rows = [tuple(_plain(v) for v in r) for r in exp_rows]
    assert len(got_rows) == len(exp_rows)
    assert normalise(got_rows) == normalise(exp_rows)
