"""Streams stopped and restarted over a landing folder built from the sample records."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from civicflow.operators.dedup import latest_per_key
from civicflow.plans import records
from civicflow.sources.tables import read_records
from civicflow.streaming import current
from civicflow.streaming import records as streams


def _land(spark, small_dir, landing, days):
    """Land the sample's copies as one file per landing week, oldest first.

    Weeks already landed are left as they are: landed files never change.
    """
    rows = read_records(spark, small_dir).withColumn("__week", F.date_trunc("week", "fetched_at"))
    weeks = [r[0] for r in rows.select("__week").distinct().orderBy("__week").collect()]
    for i, week in enumerate(weeks[:days] if days else weeks):
        folder = f"{landing}/part-{i:04d}"
        if os.path.exists(folder):
            continue
        part = rows.where(F.col("__week") == week).drop("__week").coalesce(1)
        part.write.parquet(folder)
    return len(weeks)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_upsert_restarts_and_matches_batch_result(spark, small_dir, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    total = _land(spark, small_dir, landing, 3)
    streams.upsert_records(spark, f"{landing}/*", out, files_per_batch=1)
    _land(spark, small_dir, landing, None)
    streams.upsert_records(spark, f"{landing}/*", out, files_per_batch=2)
    assert total > 3
    expected = records.latest_versions(read_records(spark, small_dir))
    current = streams.current_records(spark, out)
    assert current.count() == expected.count()
    cols = ["unique_key", "fetched_at", "status", "closed_date"]
    assert _same(current.select(*cols), expected.select(*cols))


def test_a_merge_that_stops_half_way_loses_nothing(spark, small_dir, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, small_dir, landing, 3)
    streams.upsert_records(spark, f"{landing}/*", out, files_per_batch=1)
    before = streams.current_records(spark, out).collect()
    _land(spark, small_dir, landing, None)

    def stop(rows, *_):
        stopped = F.raise_error(F.lit("stopped")).cast("string")
        newest = latest_per_key(rows, "unique_key", ["fetched_at"])
        return newest.withColumn("status", F.when(F.col("unique_key") % 97 == 0, stopped).otherwise(F.col("status")))

    with monkeypatch.context() as patched:
        patched.setattr(current, "latest_per_key", stop)
        with pytest.raises(StreamingQueryException):
            streams.upsert_records(spark, f"{landing}/*", out)
    assert sorted(streams.current_records(spark, out).collect(), key=str) == sorted(before, key=str)

    streams.upsert_records(spark, f"{landing}/*", out)
    cols = ["unique_key", "fetched_at", "status", "closed_date"]
    expected = records.latest_versions(read_records(spark, small_dir)).select(*cols)
    assert _same(streams.current_records(spark, out).select(*cols), expected)


def test_a_batch_is_merged_once_and_small_versions_are_folded(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "unique_key long, fetched_at long, status string")

    target = f"{scratch}/table"
    current.merge_batch(spark, batch(*[(k, 0, "Open") for k in range(20)]), target, 0)
    current.merge_batch(spark, batch((1, 1, "Closed"), (1, 0, "Late")), target, 1)
    current.merge_batch(spark, batch((1, 9, "Again")), target, 1)
    current.merge_batch(spark, batch((2, 1, "Closed")), target, 2)
    assert [(v.first_batch, v.last_batch) for v in current._versions(spark, target)] == [(1, 2), (0, 0)]
    rows = {r.unique_key: r.status for r in current.read_current(spark, target).collect()}
    assert rows == {k: "Closed" if k in (1, 2) else "Open" for k in range(20)}


def test_channel_stats_follow_newest_copies(spark, small_dir, scratch):
    from civicflow.functions.time import wait_hours
    from civicflow.operators.scope import in_scope, valid_wait
    from civicflow.operators.stats import grouped_moments

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, small_dir, landing, None)
    streams.upsert_records(spark, f"{landing}/*", out, files_per_batch=3)
    got = {r.channel: r for r in streams.channel_stats(spark, out).collect()}
    latest = records.latest_versions(read_records(spark, small_dir))
    valid = latest.where(
        in_scope() & valid_wait("created_date", "closed_date") & F.col("resolution_description").isNotNull()
    ).withColumn("h", wait_hours(F.col("created_date"), F.col("closed_date")))
    want = {r.open_data_channel_type: r for r in grouped_moments(valid, ["open_data_channel_type"], "h").collect()}
    assert set(got) == set(want)
    for c, r in want.items():
        assert got[c]["count"] == r["count"]
        assert abs(got[c].mean_waittime_hours - r.mean_waittime_hours) < 1e-9
        assert abs(got[c].stdev_waittime_hours - r.stdev_waittime_hours) < 1e-7


def test_page_stream_ingests_each_page_once(spark, small_dir, scratch):
    from civicflow.sources.pages import parse_pages
    from civicflow.sources.tables import read_pages

    pages = read_pages(spark, small_dir)
    landing, out = f"{scratch}/pages", f"{scratch}/out"
    ids = [r[0] for r in pages.select("page_id").orderBy("page_id").collect()]
    half = ids[: max(1, len(ids) // 2)]
    pages.where(F.col("page_id").isin(half)).write.parquet(f"{landing}/a")
    streams.ingest_pages(spark, f"{landing}/*", out, files_per_batch=1)
    pages.where(~F.col("page_id").isin(half)).write.parquet(f"{landing}/b")
    streams.ingest_pages(spark, f"{landing}/*", out, files_per_batch=1)
    streams.ingest_pages(spark, f"{landing}/*", out, files_per_batch=1)
    assert _same(streams.ingested_records(spark, out), parse_pages(pages))


def test_daily_intake_and_late_records_match_batch(spark, small_dir, scratch):
    from civicflow.functions.time import ntz_to_micros

    landing, out, late_out = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/late"
    _land(spark, small_dir, landing, 2)
    streams.upsert_records(spark, f"{landing}/*", out, files_per_batch=1)
    streams.late_records(spark, f"{landing}/*", late_out, files_per_batch=1)
    _land(spark, small_dir, landing, None)
    streams.upsert_records(spark, f"{landing}/*", out, files_per_batch=2)
    streams.late_records(spark, f"{landing}/*", late_out, files_per_batch=2)

    latest = records.latest_versions(read_records(spark, small_dir))
    want_daily = latest.groupBy(F.to_date("created_date").alias("created_day"), "complaint_type").agg(
        F.count(F.lit(1)).alias("requests")
    )
    assert _same(streams.daily_intake(spark, out), want_daily)

    landed = read_records(spark, small_dir)
    delay = ntz_to_micros(F.col("fetched_at")) - ntz_to_micros(F.col("created_date"))
    want_late = landed.groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(delay > 7 * 86_400 * 1_000_000).alias("late"),
        (F.max(delay) / 3.6e9).alias("max_delay_hours"),
    )
    got = {r.fetch_day: r for r in streams.late_by_day(spark, late_out).collect()}
    want = {r.fetch_day: r for r in want_late.collect()}
    assert set(got) == set(want)
    for day, r in want.items():
        assert (got[day].copies, got[day].late) == (r.copies, r.late)
        assert abs(got[day].max_delay_hours - r.max_delay_hours) < 1e-9
        assert abs(got[day].late_share - r.late / r.copies) < 1e-12
