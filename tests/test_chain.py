"""The extract, the whole chain and the checks around them, against the same results by other ways."""

import os

import pytest
from pyspark.sql import functions as F

from civicflow import jobs, schemas
from civicflow.plans import cleaning, extract, operational, records, reports, warehouse
from civicflow.session import cut_lineage
from civicflow.sources import catalog
from civicflow.sources.csv_io import read_extract_csv
from civicflow.sources.pages import parse_pages, quarantined_pages
from civicflow.sources.tables import operational_path, read_operational, read_pages, read_records
from tests.conftest import normalise


def test_extract_holds_the_newest_requests_in_scope(spark, small_dir, scratch):
    pages = read_pages(spark, small_dir)
    found = extract.extract_requests(spark, pages, f"{scratch}/out", batch_size=40, batches=2)
    newest = {}
    for r in parse_pages(pages).collect():
        if r["unique_key"] not in newest or r["page_id"] > newest[r["unique_key"]]["page_id"]:
            newest[r["unique_key"]] = r
    scoped = [(r["created_date"], k) for k, r in newest.items()
              if r["agency"] == "NYPD" and r["status"] == "Closed" and r["created_date"].year < 2026]
    wanted = [k for _, k in sorted(scoped, reverse=True)[:80]]
    assert sorted(r["unique_key"] for r in found.collect()) == sorted(wanted) and wanted
    stored = read_extract_csv(spark, f"{scratch}/out/extract", schemas.record_schema(location_as_text=True))
    assert sorted(r["unique_key"] for r in stored.collect()) == sorted(wanted)
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine.parquet")
    assert quarantine.count() == quarantined_pages(pages).count() > 0
    shape = spark.read.parquet(f"{scratch}/out/profile_shape.parquet").first()
    assert shape["rows"] == len(wanted)


def test_chain_reports_equal_those_built_in_memory(spark, small_dir, scratch):
    rows = read_records(spark, small_dir)
    found = extract.refresh_from_extract(spark, rows, f"{scratch}/out")
    cleaned = cut_lineage(cleaning.clean(operational.build_operational(cut_lineage(records.loader_input(rows)))))
    expected = reports.all_reports(warehouse.build_star(cleaned))
    assert normalise(found.collect()) == normalise(expected.collect()) and found.count() > 7


def test_missing_tables_are_reported(spark, small_dir, scratch):
    folder = f"{scratch}/tables"
    for name in schemas.OPERATIONAL_LOAD_ORDER[:-2]:
        spark.createDataFrame([], schemas.OPERATIONAL_TABLES[name]).write.parquet(operational_path(folder, name))
    found = {r["table_name"]: (r["present"], r["all_present"]) for r in jobs.check_schema(spark, folder).collect()}
    assert found == {n: (n in schemas.OPERATIONAL_LOAD_ORDER[:-2], False) for n in schemas.OPERATIONAL_LOAD_ORDER}
    assert {(r["present"], r["all_present"]) for r in jobs.check_schema(spark, small_dir).collect()} == {(True, True)}


def test_table_shapes(spark, small_dir):
    found = {r["table_name"]: r for r in jobs.table_shape(spark, small_dir).collect()}
    for name, row in found.items():
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        assert row["rows"] == len(table.collect()) and row["columns"] == len(table.columns)


def test_cleared_tables_keep_their_columns(spark, scratch):
    schema = schemas.OPERATIONAL_TABLES["agency"]
    paths = {"agency": f"{scratch}/agency.parquet"}
    spark.createDataFrame([(1, "A", "Agency")], schema).write.parquet(paths["agency"])
    catalog.truncate_tables(spark, paths, schemas.OPERATIONAL_TABLES)
    left = spark.read.parquet(paths["agency"])
    assert left.count() == 0 and left.columns == schema.names


@pytest.mark.parametrize("column, dimension", [("channel", "dim_channel"), ("resolution_type", "dim_resolution"), ("agency_code", "dim_agency")])
def test_reports_fail_on_a_missing_required_member(spark, small_dir, column, dimension):
    cleaned = cleaning.clean(read_operational(spark, small_dir))
    lost = cut_lineage(cleaned.withColumn(column, F.when(F.col("request_id") % 50 > 0, F.col(column))))
    with pytest.raises(Exception, match=dimension):
        reports.report(warehouse.measures(lost, ["dim_location"]), "borough_olap").collect()
