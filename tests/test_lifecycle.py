"""Life of requests: hand-written copies with the rows they must give."""

import datetime as dt

from civicflow import jobs
from civicflow.plans import lifecycle

COPIES = ("unique_key long, fetched_at timestamp_ntz, agency string, status string, created_date timestamp_ntz, "
          "closed_date timestamp_ntz, complaint_type string, resolution_description string")


def at(day, hour=0):
    return dt.datetime(2025, 9, day, hour)


def copy(key, fetched, status, closed=None, created=1, agency="A", text=None):
    return key, at(fetched), agency, status, at(created, 8), closed, "Noise", text


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reopened_counts_closed_to_other_moments(spark):
    copies = spark.createDataFrame([
        copy(1, 2, "Closed"), copy(1, 3, "Open"), copy(1, 3, "Open"), copy(1, 4, "Closed"), copy(1, 5, "open"),
        copy(2, 2, "Open"), copy(2, 3, "Closed"),
        copy(3, 2, "Closed"), copy(3, 3, "Open"), copy(3, 3, "Closed"),
        copy(4, 2, "Closed"), copy(4, 3, "Open"), copy(4, 4, "Closed"),
    ], COPIES)
    assert rows(lifecycle.reopened(copies)) == [(1, 2, at(3), at(5), False), (4, 1, at(3), at(3), True)]


def test_history_has_a_version_per_change(spark, scratch):
    copies = spark.createDataFrame([
        copy(1, 2, "Open"), copy(1, 2, "Open"), copy(1, 3, "Open"), copy(1, 4, "Closed", at(4, 1)), copy(1, 5, "Open"),
        copy(2, 2, "Open", text=None), copy(2, 2, "Open", text="done"),
        copy(3, 2, None),
    ], COPIES)
    found = lifecycle.write_history(copies, f"{scratch}/history").collect()
    assert sorted((r.unique_key, r.version, r.status or "", r.resolution_description, r.valid_from, r.valid_to) for r in found) == [
        (1, 1, "Open", None, at(2), at(4)), (1, 2, "Closed", None, at(4), at(5)), (1, 3, "Open", None, at(5), None),
        (2, 1, "Open", "done", at(2), None), (3, 1, "", None, at(2), None)]


def test_backlog_fills_quiet_days(spark):
    copies = spark.createDataFrame([
        copy(1, 9, "Closed", at(3, 9)), copy(2, 9, "Open"), copy(3, 9, "Closed", at(9), created=4, agency="B"),
        copy(4, 9, "Closed"), copy(5, 9, "Closed", at(1, 7)),
    ], COPIES)
    day = lambda n: dt.date(2025, 9, n)
    assert rows(lifecycle.daily_backlog(copies)) == [
        (day(1), "A", 2, 0, 2), (day(1), "B", 0, 0, 0), (day(2), "A", 0, 0, 2), (day(2), "B", 0, 0, 0),
        (day(3), "A", 0, 1, 1), (day(3), "B", 0, 0, 0), (day(4), "A", 0, 0, 1), (day(4), "B", 1, 0, 1)]
    assert rows(lifecycle.daily_backlog(copies.limit(0))) == []


def test_missing_status_and_agency_count_as_values(spark):
    copies = spark.createDataFrame([copy(1, 2, "Closed"), copy(1, 3, None), copy(2, 2, None, agency=None)], COPIES)
    assert rows(lifecycle.reopened(copies)) == [(1, 1, at(3), at(3), False)]
    found = lifecycle.daily_backlog(copies).collect()
    assert {(r["agency"], r["opened"], r["open_at_end"]) for r in found} == {("A", 1, 1), (None, 1, 1)}


def test_late_closings_exclude_the_bound_itself(spark):
    star = {
        "fact_service_request": spark.createDataFrame(
            [(0, 0, 24.0), (0, 1, 24 + 1 / 3600), (0, 0, 1.0), (None, 0, 90.0)],
            "channel_key int, complaint_key int, wait_time_hours double"),
        "dim_channel": spark.createDataFrame([(0, "PHONE")], "channel_key int, channel_name string"),
        "dim_complaint": spark.createDataFrame([(0, "NOISE"), (1, "NOISE")], "complaint_key int, complaint_type string"),
    }
    assert rows(lifecycle.late_closings(star)) == [("PHONE", "NOISE", 3, 1, 1 / 3)]


def test_entry_points_over_tables(spark, small_dir):
    assert jobs.reopened_requests(spark, small_dir).columns == [
        "unique_key", "flips", "first_reopened", "last_reopened", "closed_again"]
    assert jobs.daily_backlog(spark, small_dir).where("open_at_end < 0").isEmpty()
    assert jobs.request_history(spark, small_dir).where("valid_to <= valid_from").isEmpty()
    assert jobs.wait_sla_breaches(spark, small_dir).where("breaches > requests").isEmpty()
