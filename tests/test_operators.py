"""Generic operators checked against brute-force answers on small built inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from civicflow.operators import keys, paging
from civicflow.operators.buckets import bucket_rare_categories
from civicflow.operators.constraints import TableRules, find_violations
from civicflow.operators.dedup import duplicate_keys, latest_per_key
from civicflow.operators.lookups import lookup
from civicflow.operators.stats import exact_quantiles, grouped_moments


def test_bucketing_counts_exact_values_without_cascades(spark):
    values = ["a"] * 101 + ["b"] * 100 + ["Unspecified", None] + ["Bronx"] * 60 + ["BRONX"] * 60
    values += ["Queens"] * 500 + ["QUEENS"] * 50
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, c string")
    out = dict(bucket_rare_categories(df, ["c"]).groupBy("c").count().collect())
    assert out == {"A": 101, "OTHER": 100 + 120 + 50, "UNSPECIFIED": 1, None: 1, "QUEENS": 500}


def test_number_rows_follows_the_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g long").repartition(5)
    order = [F.col("g").desc(), F.col("id").asc()]
    distributed = {r.id: r.p for r in keys.number_rows(df, order, "p").collect()}
    expected = {row[0]: pos for pos, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert distributed == expected


def test_number_groups_starts_each_group_at_zero(spark):
    df = spark.createDataFrame([("a", 3), ("b", 9), ("a", 1), ("b", 2), ("a", 2)], "g string, v long")
    out = keys.number_groups(df, "g", ["a", "b", "none"], [F.col("v").desc()], "n")
    got = {g: sorted((r.v, r.n) for r in rows.collect()) for g, rows in out.items()}
    assert got == {"a": [(1, 2), (2, 1), (3, 0)], "b": [(2, 1), (9, 0)], "none": []}


def test_number_members_by_first_appearance(spark):
    rows = [(5, "x"), (1, "y"), (3, "x"), (2, None), (4, None)]
    df = spark.createDataFrame(rows, "k long, m string")
    got = {r.m: r.key for r in keys.number_members(df, ["m"], F.col("k"), "key").collect()}
    assert got == {"y": 0, None: 1, "x": 2}


def test_latest_per_key_returns_whole_rows(spark):
    rows = [(1, 10, "a", "p"), (1, 10, "b", "q"), (1, 5, "c", "r"), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "k long, t long, x string, y string")
    got = {r.k: (r.x, r.y) for r in latest_per_key(df, "k", ["t"]).collect()}
    assert got[1] in {("a", "p"), ("b", "q")}
    assert got[2] == (None, None)


def test_duplicate_versions_treat_null_as_equal(spark):
    rows = [(1, None, 1), (1, None, 2), (2, "a", 1)]
    df = spark.createDataFrame(rows, "k long, v string, f long")
    got = [tuple(r) for r in duplicate_keys(df.drop("f").withColumn("f", F.lit(1)), "k", "f").collect()]
    assert got == [(1, 2, 1, 1, 1)]


def test_population_stddev(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", 0.1), ("c", 0.1), ("c", 0.1)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.stdev_waittime_hours for r in grouped_moments(df, ["g"], "x").collect()}
    assert got["a"] == 1.0 and got["b"] == 0.0 and abs(got["c"]) < 1e-12


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.exponential(5, 2500)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 4.0)]
    rows += [(None, float(v)) for v in rng.normal(0, 1, 40)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", qs).collect()}
    for g in ["hot", "one", "two", None]:
        vals = np.array([x for k, x in rows if k == g])
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            assert abs(got[g][name] - np.quantile(vals, q)) < 1e-9
        assert got[g]["count"] == len(vals)
        assert got[g]["min"] == vals.min() and got[g]["max"] == vals.max()


def test_lookup_policies(spark):
    dim = spark.createDataFrame([(0, "Noise", "Party"), (1, "Noise", "Talking"), (2, None, "x")],
                                "id long, t string, d string")
    rows = spark.createDataFrame([(10, "Noise"), (11, None), (12, "Other")], "k long, t string")
    exact = {r.k: r.id for r in lookup(rows, dim, {"t": "t"}, "id").collect()}
    assert exact == {10: 1, 11: None, 12: None}
    safe = {r.k: r.id for r in lookup(rows, dim, {"t": "t"}, "id", null_safe=True).collect()}
    assert safe == {10: 1, 11: 2, 12: None}


def test_constraint_violations(spark):
    parent = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id long, code string")
    child = spark.createDataFrame([(10, 1), (11, 99), (12, None)], "id long, parent_id long")
    rules = {
        "parent": TableRules("id"),
        "child": TableRules("id", foreign_keys={"parent_id": ("parent", "id")}),
    }
    found = find_violations(spark, {"parent": parent, "child": child}, rules).collect()
    got = sorted((tuple(r) for r in found), key=repr)
    assert got == sorted([
        ("parent", "primary_key", "id", None),
        ("parent", "primary_key", "id", "1"),
        ("child", "foreign_key", "parent_id", "99"),
    ], key=repr)


def test_pages_cover_rows_once_with_tied_timestamps(spark):
    rows = [(k, "2025-09-01 10:00:00") for k in range(5)]
    df = spark.createDataFrame(rows, "unique_key long, created_date string").withColumn(
        "created_date", F.col("created_date").cast("timestamp_ntz")
    )
    seen = []
    for offset in range(0, 6, 2):
        seen += [r.unique_key for r in paging.page(df, offset, 2).collect()]
    assert sorted(seen) == [0, 1, 2, 3, 4] and seen == [4, 3, 2, 1, 0]


def test_batches_resume_after_cursor(spark):
    rows = [(k, "2025-09-01 10:00:00" if k < 6 else "2025-09-02 10:00:00") for k in range(10)]
    df = spark.createDataFrame(rows, "unique_key long, created_date string").withColumn(
        "created_date", F.col("created_date").cast("timestamp_ntz")
    )
    full = {r.unique_key: r.batch for r in paging.batches(df, 4, 3).collect()}
    # Cursor: last row of batch 1 is key 7 (the newest day holds keys 9, 8, 7).
    cursor = paging.after_cursor(df, F.lit("2025-09-02 10:00:00").cast("timestamp_ntz"), F.lit(7))
    rest = {r.unique_key: r.batch for r in paging.batches(df.where(cursor), 3, 3, first_batch=2).collect()}
    assert rest == {k: b for k, b in full.items() if b > 1}


def test_time_key_order_matches_pair_order(spark):
    rows = [
        ("2025-09-01 10:00:00", 5), ("2025-09-01 10:00:00", -3), ("2025-09-01 10:00:00.000001", -2**63),
        ("1969-12-31 23:59:59.999999", 2**63 - 1), ("2025-09-01 09:59:59", 2**63 - 1), ("0001-01-01 00:00:00", 0),
        ("9999-12-31 23:59:59.999999", 7),
    ]
    df = spark.createDataFrame(rows, "t string, k long").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = [(r.t, r.k) for r in df.orderBy(keys.time_key_order(F.col("t"), F.col("k"))).collect()]
    assert got == sorted((r.t, r.k) for r in df.collect())
