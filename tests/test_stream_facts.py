"""Facts kept from the stream against the star built anew from all records."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from civicflow.operators.buckets import bucket_rare_categories
from civicflow.plans import cleaning, operational, records, warehouse
from civicflow.session import cut_lineage
from civicflow.sources.tables import read_records
from civicflow.streaming import facts
from tests.conftest import normalise


def rebuilt(rows, monkeypatch, threshold):
    """The same facts through operational tables, cleaning and the star schema."""
    monkeypatch.setattr(cleaning, "bucket_rare_categories", partial(bucket_rare_categories, threshold=threshold))
    cleaned = cut_lineage(cleaning.clean(operational.build_operational(cut_lineage(records.loader_input(rows)))))
    star = warehouse.build_star(cleaned)
    out = star["fact_service_request"]
    for name in facts.DIMENSIONS:
        key = name.replace("dim_", "") + "_key"
        wanted = {"dim_complaint": ["complaint_type"]}.get(name, [c for c in star[name].columns if c in facts.DIMENSIONS[name]])
        out = out.join(star[name].select(key, *wanted), key, "left")
    return out.select("fact_id", "date", "agency_code", "channel_name", "resolution_type", "complaint_type", *facts.LOCATION,
                      "wait_time_hours", "wait_time_days")


def land(rows, landing, parts):
    """One file per span of landing times, oldest first; files that exist stay."""
    moments = rows.approxQuantile("at", [k / parts for k in range(1, parts)], 0) if parts > 1 else []
    for k, (low, high) in enumerate(zip([float("-inf"), *moments], [*moments, float("inf")])):
        path = f"{landing}/part-{k}"
        if not os.path.exists(path):
            rows.where((F.col("at") > low) & (F.col("at") <= high)).drop("at").coalesce(1).write.parquet(path)
            yield k


@pytest.mark.parametrize("parts, files", [(1, None), (4, 1)])
def test_facts_equal_a_full_rebuild(spark, small_dir, scratch, monkeypatch, parts, files):
    rows = read_records(spark, small_dir)
    timed = rows.withColumn("at", F.unix_micros(F.col("fetched_at").cast("timestamp")).cast("double"))
    landing, out, threshold = f"{scratch}/landing", f"{scratch}/out", 12
    steps = land(timed, landing, parts)
    next(steps)
    if parts > 1:
        next(steps)
        facts.refresh_facts(spark, f"{landing}/*", out, files, threshold)
        seen = spark.read.schema(rows.schema).parquet(f"{landing}/*")
        assert normalise(facts.current_facts(spark, out).collect()) == normalise(rebuilt(seen, monkeypatch, threshold).collect())
    list(steps)
    real = facts.label_values
    if parts > 1:  # a batch that stops after its requests and counts are stored is applied again
        monkeypatch.setattr(facts, "label_values", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            facts.refresh_facts(spark, f"{landing}/*", out, files, threshold)
        monkeypatch.setattr(facts, "label_values", real)
    facts.refresh_facts(spark, f"{landing}/*", out, files, threshold)
    found = facts.current_facts(spark, out)
    expected = rebuilt(rows, monkeypatch, threshold)
    assert found.columns == expected.columns
    assert normalise(found.collect()) == normalise(expected.collect())
    assert spark.read.parquet(f"{out}/dim_channel").count() == expected.select("channel_name").distinct().count()
