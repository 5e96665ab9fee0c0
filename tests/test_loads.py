"""Loads and the star schema: invariants over the sample tables."""

import pytest
from pyspark.sql import functions as F

from civicflow import jobs, schemas
from civicflow.plans import cleaning, operational, records, reports, warehouse
from civicflow.plans.records import loader_input
from civicflow.session import cut_lineage
from civicflow.sources import tables
from civicflow.sources.catalog import MissingTables
from civicflow.sources.csv_io import write_csv


def test_fresh_load_counts_equal_distinct_members(spark, small_dir):
    rows = loader_input(tables.read_records(spark, small_dir))
    built = operational.build_operational(rows)
    assert built["agency"].count() == rows.select("agency").distinct().count()
    assert built["borough"].count() == rows.select("borough").distinct().count()
    assert built["location"].count() == rows.select(*operational.RAW_LOCATION_COLUMNS).distinct().count()
    sr = built["service_request"]
    assert sr.count() == rows.count() == sr.select("request_id").distinct().count()
    ids = [r[0] for r in built["location"].select("location_id").orderBy("location_id").collect()]
    assert ids == list(range(len(ids)))


def test_append_is_idempotent(spark, small_dir, scratch):
    for name, df in tables.read_operational(spark, small_dir).items():
        df.write.parquet(tables.operational_path(scratch, name))
    rows = loader_input(tables.read_records(spark, small_dir))
    first = {r.table_name: (r.rows_before, r.rows_added) for r in
             operational.append_operational(spark, rows, scratch).collect()}
    second = {r.table_name: (r.rows_before, r.rows_added) for r in
              operational.append_operational(spark, rows, scratch).collect()}
    assert all(added == 0 for _, added in second.values())
    for name, (before, added) in first.items():
        assert second[name][0] == before + added
    stored = tables.read_operational(spark, scratch)
    for name, id_col in operational.ID_COLUMNS.items():
        assert stored[name].select(id_col).distinct().count() == stored[name].count()
    violations = jobs.find_violations(spark, stored, operational.OPERATIONAL_RULES)
    assert violations.isEmpty()


def test_star_invariants(spark, small_dir):
    cleaned = cut_lineage(cleaning.clean(tables.read_operational(spark, small_dir)))
    star = warehouse.build_star(cleaned)
    fact = star["fact_service_request"]
    assert fact.count() == cleaned.count()
    assert warehouse.star_violations(spark, star).isEmpty()
    all_rows = reports.all_reports(star)
    for name in ["channel_olap", "weekday_olap", "month_olap"]:
        total = all_rows.where(F.col("report") == name).agg(F.sum("count")).first()[0]
        assert total == fact.count()
    for name in reports.STANDARD_REPORTS:
        one = {tuple(r)[3:] + (r["count"],) for r in reports.report(star, name).collect()}
        assert len(one) == all_rows.where(F.col("report") == name).count()


def test_missing_required_member_fails_naming_dimension(spark, small_dir):
    cleaned = cut_lineage(cleaning.clean(tables.read_operational(spark, small_dir)))
    broken = cleaned.withColumn(
        "channel", F.when(F.col("request_id") == cleaned.agg(F.min("request_id")).first()[0], None)
        .otherwise(F.col("channel"))
    )
    dims = warehouse.build_dimensions(broken)
    with pytest.raises(Exception, match="dim_channel"):
        warehouse.fact_service_request(broken, dims).collect()


def test_cleaned_columns_in_order(spark, small_dir):
    cleaned = cleaning.clean(tables.read_operational(spark, small_dir))
    assert cleaned.columns == [f.name for f in schemas.CLEANED_SCHEMA.fields]


def test_star_violations_are_reported(spark, small_dir):
    cleaned = cut_lineage(cleaning.clean(tables.read_operational(spark, small_dir)))
    star = dict(warehouse.build_star(cleaned))
    channel = star["dim_channel"]
    star["dim_channel"] = channel.unionByName(channel.limit(1))
    first_key = star["dim_resolution"].agg(F.min("resolution_key")).first()[0]
    star["dim_resolution"] = star["dim_resolution"].where(F.col("resolution_key") != first_key)
    found = {(r.table_name, r.constraint_name, r.column_name) for r in warehouse.star_violations(spark, star).collect()}
    assert ("dim_channel", "primary_key", "channel_key") in found
    assert ("fact_service_request", "foreign_key", "resolution_key") in found


def test_loaders_respect_their_write_mode(spark, small_dir, scratch):
    extract = f"{scratch}/extract"
    write_csv(records.scoped_extract(tables.read_records(spark, small_dir)), extract)
    with pytest.raises(MissingTables):
        operational.normalize_requests(spark, extract, f"{scratch}/ops", create=False)
    loaded = {r[0]: r[1] for r in operational.normalize_requests(spark, extract, f"{scratch}/ops", "error").collect()}
    assert loaded["service_request"] > 0
    with pytest.raises(RuntimeError, match="not empty"):
        operational.normalize_requests(spark, extract, f"{scratch}/ops", "error")

    cleaning.clean_requests(spark, f"{scratch}/ops", f"{scratch}/cleaned")
    cleaned = f"{scratch}/cleaned/cleaned_requests"
    warehouse.build_warehouse(spark, cleaned, f"{scratch}/star", "error")
    before = {n: df.collect() for n, df in tables.read_star(spark, f"{scratch}/star").items()}
    with pytest.raises(RuntimeError, match="not empty"):
        warehouse.build_warehouse(spark, cleaned, f"{scratch}/star", "error")
    assert before == {n: df.collect() for n, df in tables.read_star(spark, f"{scratch}/star").items()}


def test_quarantine_writes_valid_and_rejected_rows_apart(spark, scratch):
    rows = [
        (1, "NYPD", "Closed", "2025-10-01 08:00:00", "2025-10-01 09:00:00", "Done", 1),
        (2, "NYPD", "Open", "2025-10-01 08:00:00", None, "Done", 1),
        (3, "NYPD", "Closed", "2025-10-01 08:00:00", None, "Done", 1),
        (4, "NYPD", "Closed", "2025-10-01 08:00:00", "2025-10-01 07:00:00", "Done", 1),
        (5, "NYPD", "Closed", "2025-10-01 08:00:00", "2025-10-01 08:00:00", None, 1),
        (1, "DOT", "Closed", "2025-10-01 08:00:00", "2025-10-01 09:00:00", "Done", 0),
    ]
    landed = spark.createDataFrame(rows, "unique_key long, agency string, status string, created string, "
                                   "closed string, resolution_description string, fetched_at long").selectExpr(
        "*", "cast(created AS timestamp_ntz) AS created_date", "cast(closed AS timestamp_ntz) AS closed_date")
    counts = {r.reason: r.rows for r in records.write_quarantine(landed, scratch + "/out").collect()}
    assert counts == {None: 1, "out_of_scope": 1, "missing_closed_date": 1, "negative_wait": 1, "missing_resolution": 1}
    assert [r.unique_key for r in spark.read.parquet(f"{scratch}/out/valid").collect()] == [1]
    rejected = {r.unique_key: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantined").collect()}
    assert rejected == {2: "out_of_scope", 3: "missing_closed_date", 4: "negative_wait", 5: "missing_resolution"}


def test_quarantine_job_returns_what_it_stored(spark, small_dir):
    found = jobs.quarantine_requests(spark, small_dir)
    folders = {f.split("/")[-2] for f in found.inputFiles()}
    assert folders == {"valid", "quarantined"}
    out = found.inputFiles()[0].rsplit("/", 2)[0]
    reasons = {r.reason: r.rows for r in spark.read.parquet(f"{out}/reasons").collect()}
    assert reasons == dict(found.groupBy("reason").count().collect())
    assert set(found.collect()) == set(records.quarantine(tables.read_records(spark, small_dir)).collect())


def test_pages_are_merged_into_a_stored_table(spark, small_dir, scratch):
    landed, pages = tables.read_records(spark, small_dir), tables.read_pages(spark, small_dir)
    assert all("/current-requests-" in f for f in jobs.merge_new_pages(spark, small_dir).inputFiles())
    assert jobs.merge_new_pages(spark, small_dir).inputFiles()
    columns = ["unique_key", "fetched_at", "source"]
    first = records.upsert_pages(landed, pages, f"{scratch}/current")
    again = records.upsert_pages(landed, pages, f"{scratch}/current")
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    want = set(records.merge_pages(landed, pages).select(*columns).collect())
    assert set(again.select(*columns).collect()) == want and again.count() == len(want)
