"""Queries without a SQL statement, checked against brute-force answers or exact round trips."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.plans import extract, records
from civicflow.sources import tables


def test_approx_distinct_addresses_within_bound(spark, medium_dir):
    got = {r.borough: r for r in jobs.approx_distinct_addresses(spark, medium_dir).collect()}
    scoped = jobs.filter_scope(spark, medium_dir)
    exact = {r.borough: r for r in scoped.groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("incident_address").alias("addresses")
    ).collect()}
    assert set(got) == set(exact)
    for b, r in exact.items():
        assert got[b].requests == r.requests
        if r.addresses == 0:
            assert got[b].addresses == 0
        else:
            assert abs(got[b].addresses - r.addresses) <= 0.05 * r.addresses


def test_approx_wait_quantiles_rank_error(spark, medium_dir):
    star = jobs._star(spark, medium_dir)
    joined = star["fact_service_request"].join(star["dim_complaint"], "complaint_key")
    values = {}
    for r in joined.select("complaint_type", "wait_time_hours").collect():
        values.setdefault(r.complaint_type, []).append(r.wait_time_hours)
    got = {r.complaint_type: r for r in jobs.approx_wait_quantiles(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[t]["count"] == n
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[t][name]]
            assert ranks, f"{t} {name} is not a value of the group"
            assert min(abs(rank - target) for rank in ranks) <= math.ceil(0.01 * n)


def test_resumed_backfill_equals_uninterrupted(spark, medium_dir, scratch):
    scoped = records.scoped_extract(tables.read_records(spark, medium_dir))
    size, batches = 700, 5
    full = {r.unique_key: r.batch for r in records.backfill(scoped, batches, size).collect()}
    extract.write_backfill(spark, scoped, scratch, batches, size, stop_after=2)
    extract.write_backfill(spark, scoped, scratch, batches, size)
    extract.write_backfill(spark, scoped, scratch, batches, size)
    written = extract.read_backfill(spark, scratch)
    assert {r.unique_key: r.batch for r in written.collect()} == full
    assert written.count() == len(full) == batches * size


def test_csv_round_trip_equals_extract(spark, medium_dir):
    back = jobs.write_request_csv(spark, medium_dir).drop("location")
    scoped = jobs.filter_scope(spark, medium_dir).drop("location")
    # An empty string may come back as NULL; compare with empty strings made NULL.
    text = [f.name for f in scoped.schema.fields if f.dataType.simpleString() == "string"]
    scoped = scoped.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in scoped.columns])
    back = back.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in back.columns])
    assert back.exceptAll(scoped).isEmpty() and scoped.exceptAll(back).isEmpty()


def test_describe_timestamps_matches_pandas(spark, medium_dir):
    got = {r.column_name: r for r in jobs.describe_timestamps(spark, medium_dir).collect()}
    pdf = jobs.filter_scope(spark, medium_dir).select("created_date", "closed_date").toPandas()
    for col in ["created_date", "closed_date"]:
        s = pd.to_datetime(pdf[col]).dropna().sort_values().reset_index(drop=True)
        r = got[col]
        assert r["count"] == len(s)
        assert r["min"] == s.iloc[0].to_pydatetime() and r["max"] == s.iloc[-1].to_pydatetime()
        micros = s.astype("int64").to_numpy() // 1000
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            want = pd.Timestamp(int(round(np.quantile(micros.astype(np.float64), q))), unit="us")
            assert abs(pd.Timestamp(r[name]) - want) <= pd.Timedelta(microseconds=1)
        want_mean = pd.Timestamp(int(round(micros.astype(np.float64).mean())), unit="us")
        assert abs(pd.Timestamp(r["mean"]) - want_mean) <= pd.Timedelta(microseconds=1)


def test_union_and_merge_with_pages(spark, medium_dir):
    union = jobs.union_extracts(spark, medium_dir)
    landed = tables.read_records(spark, medium_dir).count()
    paged = jobs.ingest_records(spark, medium_dir).count()
    assert union.count() == landed + paged
    assert dict(union.groupBy("source").count().collect()) == {"records": landed, "pages": paged}
    merged = jobs.merge_new_pages(spark, medium_dir)
    # Brute force: newest landing per key over both inputs, pages winning ties.
    cur = jobs.latest_record_versions(spark, medium_dir).select("unique_key", "fetched_at")
    pages = jobs.ingest_records(spark, medium_dir).join(
        tables.read_pages(spark, medium_dir).select("page_id", "fetched_at"), "page_id"
    ).select("unique_key", "fetched_at")
    cand = cur.withColumn("src", F.lit(0)).unionByName(pages.withColumn("src", F.lit(1))).toPandas()
    cand = cand.sort_values(["unique_key", "fetched_at", "src"]).groupby("unique_key").tail(1)
    want = {(int(k), "pages" if s else "records") for k, s in zip(cand.unique_key, cand.src)}
    got = {(r.unique_key, r.source) for r in merged.select("unique_key", "source").collect()}
    assert got == want
    rerun = records.merge_pages(
        merged.drop("source").withColumn("location", F.from_json("location", "latitude double, longitude double, human_address string")),
        tables.read_pages(spark, medium_dir),
    )
    assert rerun.count() == merged.count()
