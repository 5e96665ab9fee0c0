"""The table laid out by time and place: complete, even, and read in part."""

import datetime as dt
import math
import random

import pytest

from civicflow.plans.clustered import TIME, X, Y, read_clustered, write_clustered

SCHEMA = f"unique_key long, {TIME} timestamp_ntz, {X} double, {Y} double, note string"


@pytest.mark.parametrize("files", [1, 7, 64])
def test_filters_read_few_even_files(spark, scratch, files):
    rng = random.Random(files)
    rows = []
    for key in range(3000):
        place = (500.0, 500.0) if key % 9 == 0 else (rng.uniform(0, 1000), rng.uniform(0, 1000))
        place = {1: (None, None), 2: (math.nan, 5.0)}.get(key % 50, place)
        rows.append((key, dt.datetime(2025, 9, 1) + dt.timedelta(minutes=rng.randrange(0, 150000)), *place, None if key % 7 else "n"))
    write_clustered(spark.createDataFrame(rows, SCHEMA), "unique_key", f"{scratch}/t", files)
    table = read_clustered(spark, f"{scratch}/t")
    found = table.collect()
    assert sorted(map(repr, (tuple(r[:5]) for r in found))) == sorted(map(repr, rows))
    held = [sum(r["file"] == n for r in found) for n in range(files)]
    assert max(held) - min(held) <= 1 and len(table.inputFiles()) == files

    day = read_clustered(spark, f"{scratch}/t", created=("2025-10-01T00:00:00", "2025-10-01T23:59:59"))
    assert {r[0] for r in day.collect()} == {r[0] for r in rows if r[1].date() == dt.date(2025, 10, 1)}
    near = read_clustered(spark, f"{scratch}/t", x=(200.0, 210.0), y=(700.0, 720.0))
    assert {r[0] for r in near.collect()} == {r[0] for r in rows if r[2] and 200 <= r[2] <= 210 and 700 <= r[3] <= 720}
    if files == 64:
        assert len(day.inputFiles()) <= 0.35 * files and len(near.inputFiles()) <= 0.25 * files


def test_an_empty_table(spark, scratch):
    write_clustered(spark.createDataFrame([], SCHEMA), "unique_key", f"{scratch}/t")
    assert read_clustered(spark, f"{scratch}/t").collect() == read_clustered(spark, f"{scratch}/t", x=(0.0, 1.0)).collect() == []
