"""Nearest points, merged periods and as-of versions against plain loops over random rows."""

import datetime as dt
import math
import random

import pytest

from civicflow.operators.nearest import nearest_points
from civicflow.operators.time_ranges import as_of, merge_periods

DAY = dt.datetime(2025, 9, 1)


def test_nearest_points_match_a_full_search(spark):
    rng = random.Random(3)
    place = lambda: (float(rng.randrange(0, 300)), float(rng.randrange(0, 300)))
    crowd = [(500 + k % 40 / 8, 500 + k // 40 / 8) for k in range(1500)]
    stored = [(*p, k) for k, p in enumerate([*(place() for _ in range(60)), *crowd, (100.0, 1000.0), (100.0, 1000.0), (100.0, 1060.0)])]
    stored += [(None, 5.0, 9000), (math.nan, 5.0, 9001)]
    points = [*(place() for _ in range(200)), (501.03, 502.01), (590.0, 503.0), (100.0, 1030.0), (100.0, 900.0), (100.0, 1160.0),
              (100.0, 1160.001), (None, 1.0), (math.nan, 5.0), (100.0, 1000.0), (100.0, 1000.0)]
    found = nearest_points(spark.createDataFrame(points, "x double, y double"),
                           spark.createDataFrame(stored, "x double, y double, id long"), 100).collect()
    expected = {}
    for x, y in points:
        near = [(math.hypot(x - px, y - py), -i) for px, py, i in stored if None not in (x, px) and math.hypot(x - px, y - py) <= 100]
        if near:
            expected[x, y] = (-min(near)[1], pytest.approx(min(near)[0]))
    assert {(r["x"], r["y"]): (r["id"], r["distance"]) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("seconds", [60, 3600, 10**7])
def test_merged_periods_match_a_plain_sweep(spark, seconds):
    rng, rows = random.Random(seconds), []
    for k in range(600):
        start = DAY + dt.timedelta(minutes=rng.randrange(0, 3000))
        rows.append((k, rng.choice(["a", "a", "a", "b", None]), start, start + dt.timedelta(minutes=rng.choice([0, 0, 1, 5, 60 if k % 50 == 0 else 2]))))
    found = merge_periods(spark.createDataFrame(rows, "id long, place string, s timestamp_ntz, e timestamp_ntz"), ["place"], "s", "e", "id", seconds)
    expected = []
    for place in ("a", "b", None):
        own = sorted((s, e, k) for k, p, s, e in rows if p == place)
        merged = []
        for s, e, k in own:
            if merged and s <= merged[-1][4]:
                merged[-1] = (place, min(k, merged[-1][1]), merged[-1][2] + 1, merged[-1][3], max(e, merged[-1][4]))
            else:
                merged.append((place, k, 1, s, e))
        expected += merged
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("seconds", [60, 10**7])
def test_versions_as_of_match_a_nested_loop(spark, seconds):
    rng = random.Random(seconds)
    at = lambda: DAY + dt.timedelta(minutes=rng.randrange(0, 500))
    versions = [(k, t, f"v{n}") for n, (k, t) in enumerate({(rng.choice([1, 1, 1, 2]), at()) for _ in range(80)})]
    rows = [(rng.choice([1, 1, 2, 3, None]), at(), n) for n in range(200)] + [(1, None, 200), (1, DAY, 201), (1, DAY, 201)]
    found = as_of(spark.createDataFrame(rows, "k long, t timestamp_ntz, n int"),
                  spark.createDataFrame(versions, "k long, since timestamp_ntz, name string"), "k", "t", "since", seconds).collect()
    expected = []
    for k, t, n in rows:
        before = [(since, name) for key, since, name in versions if key == k and t and since <= t]
        expected.append((n, max(before)[1] if before else None))
    assert sorted((r["row"]["n"], r["version"] and r["version"]["name"]) for r in found) == sorted(expected)
