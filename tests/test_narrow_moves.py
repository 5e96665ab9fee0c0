"""Steps move only what their results need, and give the same results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.operators import spelling
from civicflow.operators.dedup import latest_per_key
from civicflow.plans import cleaning, operational, warehouse
from civicflow.sources import csv_io
from civicflow.streaming.current import merge_batch, read_current


def test_chosen_rows_can_be_cut_to_columns_and_a_condition(spark):
    rows = spark.createDataFrame(
        [(1, 1, "in", "a"), (1, 2, "out", "b"), (2, 1, "out", "c"), (2, 2, "in", "d"), (2, 2, "in", "e"), (None, 1, "in", None)],
        "k long, t long, state string, v string")
    whole = latest_per_key(rows, "k", ["t"]).where("state = 'in'").select("k", "v")
    cut = latest_per_key(rows, "k", ["t"], columns=["k", "v"], where=F.col("state") == "in")
    assert cut.columns == ["k", "v"]
    assert sorted(cut.collect(), key=str) == sorted(whole.collect(), key=str) and cut.count() == 2


def test_a_typed_text_has_few_keys(spark):
    asked = spelling._with_digits(spark.createDataFrame([("120 maple tree street",)], "folded string"))
    assert asked.select(F.size(spelling._typed_keys())).first()[0] < 80


def test_a_single_version_is_read_without_merging(spark, scratch, capsys):
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "a"), (1, dt.datetime(2025, 1, 2), "b")],
                                 "unique_key long, fetched_at timestamp_ntz, v string")
    merge_batch(spark, rows, f"{scratch}/t", 0)
    found = read_current(spark, f"{scratch}/t")
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [r["v"] for r in found.collect()] == ["b"]


def test_places_match_only_where_the_same_attributes_are_missing(spark, capsys):
    columns = operational.LOCATION_MATCH_COLUMNS
    kinds = {c: "double" if "itude" in c or "coordinate" in c else "string" for c in columns} | {"borough_id": "long"}
    place = lambda **known: tuple(known.get(c) for c in columns)
    location = spark.createDataFrame(
        [(1, *place(cross_street_1="A")), (2, *place(cross_street_2="A")), (3, *place(cross_street_2="A", latitude=0.0)), (4, *place())],
        "location_id long, " + ", ".join(f"{c} {kinds[c]}" for c in columns))
    borough = spark.createDataFrame([(0, "B")], "borough_id long, borough_name string")
    raw = [c for c in operational.RAW_LOCATION_COLUMNS if c != "location_type"]
    rows = spark.createDataFrame(
        [(k, *(known.get(c) for c in raw)) for k, known in enumerate(
            [{"cross_street_1": "A"}, {"cross_street_2": "A"}, {"cross_street_2": "A", "latitude": -0.0}, {}, {"city": "A"}])],
        "unique_key long, " + ", ".join(f"{c} {kinds.get(c, 'string')}" for c in raw))
    found = operational.lookup_location_id(rows, location, borough)
    assert found.columns == [*rows.columns, "location_id"]
    assert {r["unique_key"]: r["location_id"] for r in found.collect()} == {0: 1, 1: 2, 2: 3, 3: 4, 4: None}
    found.select("unique_key", "location_id").explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("cross_street_1" in line for line in joins)


def test_new_requests_move_once_and_without_their_places(spark, monkeypatch):
    schema = schemas.record_schema(location_as_text=True)
    base = {"agency": "N", "created_date": dt.datetime(2025, 1, 1), "borough": "B", "community_board": "01 B"}
    known = [{"unique_key": k, "incident_zip": z, "street_name": "S"} for k, z in [(1, "1"), (2, "1"), (3, "2"), (3, "2"), (None, None)]]
    rows = spark.createDataFrame([tuple((base | r).get(c) for c in schema.names) for r in known], schema).cache()
    built, chosen = operational.build_operational(rows), []
    first = operational.first_copy_per_request
    monkeypatch.setattr(operational, "first_copy_per_request", lambda *a: chosen.append(first(*a)) or chosen[-1])
    ids = lambda *stored: {r["request_id"]: r["location_id"] for r in operational.service_request_table(
        rows, built, spark.createDataFrame([(k,) for k in stored], "request_id long")).collect()}
    whole = {r["request_id"]: r["location_id"] for r in built["service_request"].collect()}
    assert set(whole) == {1, 2, 3, None} and whole[1] == whole[2] != whole[3] and None not in whole.values()
    assert ids(2) == {k: v for k, v in whole.items() if k != 2}
    assert ids(1, None) == {k: v for k, v in whole.items() if k in (2, 3)}
    assert not {"street_name", "incident_zip", "community_board"} & set(chosen[0].columns)


def test_requests_of_a_frequent_location_are_dealt_out(spark, monkeypatch, capsys):
    monkeypatch.setattr(cleaning, "REQUESTS_TOGETHER", 2)
    places = [1] * 7 + [2, 3, None, None, None]
    requests = spark.createDataFrame(list(enumerate(places)), "request_id long, location_id long")
    location = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "location_id long, city string")
    found = cleaning.with_location(requests, location)
    assert sorted(found.select("request_id", "city").collect(), key=str) == sorted(
        requests.join(location, "location_id", "left").select("request_id", "city").collect(), key=str)
    found.explain()
    assert any("Join" in line and "__share" in line for line in capsys.readouterr().out.splitlines())


def test_agencies_have_a_known_size(spark, capsys):
    cleaned = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "N", "Police", None, None, "PHONE", "Other", None, None, None, None, None)],
        "request_id long, created_timestamp timestamp_ntz, agency_code string, agency_name string, complaint_type string, "
        "complaint_descriptor string, channel string, resolution_type string, location_type string, board_id string, "
        "borough_name string, zip string, city string")
    agencies = warehouse.dim_agency(cleaned)
    agencies.explain()
    assert "Join" not in capsys.readouterr().out
    assert [tuple(r) for r in agencies.collect()] == [(0, "N", "Police")]


def test_compressed_csv_comes_in_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(35).select("id", F.lit('a "b",\nc').alias("text")).coalesce(1)
    csv_io.write_csv(rows, f"{scratch}/rows", compressed=True)
    assert sum(name.endswith(".csv.gz") for name in os.listdir(f"{scratch}/rows")) == 4
    back = csv_io.read_csv(spark, f"{scratch}/rows", rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
