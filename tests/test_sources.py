"""Raw pages and CSV extracts."""

import datetime as dt
import json

from civicflow import schemas
from civicflow.sources import csv_io
from civicflow.sources.pages import parse_pages, quarantined_pages


def _page(page_id, status, body):
    return (page_id, dt.datetime(2026, 1, 2, 3, 4, 5), "/resource?$limit=2", status, body)


def test_pages_parse_and_quarantine(spark):
    # Made-up records for the test.
    good = json.dumps([
        {"unique_key": "1", "created_date": "2025-12-30T10:11:12.000", "agency": "NYPD",
         "location": {"latitude": "41.1", "human_address": "{\"city\": \"X\"}"}, "extra_field": "drop me",
         "latitude": "41.100000", "incident_zip": "00083"},
        {"unique_key": "2", "created_date": "2025-12-30T10:11:13.000", "landmark": None,
         "cross_street_1": "NGUYỄN AVENUE"},
    ])
    pages = spark.createDataFrame([
        _page(1, 200, good),
        _page(2, 500, good),
        _page(3, 200, None),
        _page(4, 200, good[: len(good) // 2]),
        _page(5, 200, json.dumps({"error": "rate limited"})),
        _page(6, 200, good + " trailing"),
        _page(7, 200, "[null]"),
    ], schemas.API_PAGE_SCHEMA)
    rows = parse_pages(pages).orderBy("unique_key").collect()
    assert [r.page_id for r in rows] == [1, 1]
    first, second = rows
    assert first.unique_key == 1 and first.created_date == dt.datetime(2025, 12, 30, 10, 11, 12)
    assert first.latitude == 41.1 and first.incident_zip == "00083" and first.landmark is None
    assert json.loads(first.location) == {"latitude": "41.1", "human_address": "{\"city\": \"X\"}"}
    assert second.landmark is None and second.cross_street_1 == "NGUYỄN AVENUE"
    reasons = {r.page_id: r.reason for r in quarantined_pages(pages).collect()}
    assert reasons == {2: "http_status", 3: "missing_body", 4: "unparseable_body",
                       5: "unparseable_body", 6: "unparseable_body", 7: "unparseable_body"}


def test_csv_round_trip_keeps_values(spark, scratch):
    schema = "k long, zip string, note string, t timestamp_ntz, x double"
    rows = [
        (1, "00083", 'comma, "quote"\nnew line', dt.datetime(2025, 9, 1, 1, 2, 3, 4), 1119331.0),
        (2, None, "  leading and trailing  ", dt.datetime(2025, 9, 1), None),
        (3, "N/A", "Café — ü", None, -72.5),
    ]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/csv"
    csv_io.write_csv(df, path)
    back = sorted(csv_io.read_csv(spark, path, df.schema).collect())
    assert [tuple(r) for r in back] == rows
    tokens = {r.k: r.zip for r in csv_io.read_extract_csv(spark, path, df.schema).collect()}
    assert tokens == {1: "00083", 2: None, 3: None}


def test_csv_equivalent_matches_round_trip(spark, small_dir, scratch):
    from civicflow.plans import records
    from civicflow.sources.tables import read_records

    scoped = records.scoped_extract(read_records(spark, small_dir))
    path = f"{scratch}/extract"
    csv_io.write_csv(scoped, path)
    schema = schemas.record_schema(location_as_text=True)
    via_file = csv_io.read_extract_csv(spark, path, schema).drop("location")
    in_memory = csv_io.csv_equivalent(scoped).drop("location")
    assert via_file.exceptAll(in_memory).isEmpty() and in_memory.exceptAll(via_file).isEmpty()


def test_text_after_the_array_sends_a_page_to_quarantine(spark):
    # The bodies are made up for the test.
    good = '[{"unique_key": "1", "extra": [1, {"a": "]"}]}]'
    bodies = [good, "[]", " \n" + good + " \n", good + " junk]", good + good, good[:-1], '{"error": true}', "[null]", good + ', "x": [1]', good + "] junk", good + "} junk", good + "," + good]
    pages = spark.createDataFrame(
        [(i, None, 200, b) for i, b in enumerate(bodies)], "page_id long, fetched_at timestamp_ntz, http_status int, body string")
    assert sorted(r["page_id"] for r in parse_pages(pages).collect()) == [0, 2]
    assert sorted(r["page_id"] for r in quarantined_pages(pages).collect()) == list(range(3, 12))
