"""Quantiles from merged daily summaries against all waits; refreshed requests settle after one run."""

import datetime as dt
import math
import random
from collections import defaultdict

from civicflow.plans.revisions import refreshed_requests
from civicflow.plans.wait_summaries import QUANTILES, wait_quantiles, write_summaries


def test_quantiles_of_any_period_are_within_the_error(spark, scratch):
    rng = random.Random(9)
    days = [dt.date(2025, 9, 1) + dt.timedelta(n) for n in range(60)]
    facts = [(rng.choice([*range(60), None]), rng.choice([0, 0, 0, 1]), rng.choice([0, 1, 2, None]),
              rng.choice([0.0, 5.0, rng.expovariate(0.1), rng.expovariate(0.1)])) for _ in range(30000)]
    star = {
        "fact_service_request": spark.createDataFrame(facts, "date_key long, channel_key long, complaint_key long, wait_time_hours double"),
        "dim_date": spark.createDataFrame(list(enumerate(days)), "date_key long, date date"),
        "dim_channel": spark.createDataFrame([(0, "PHONE"), (1, "ONLINE")], "channel_key long, channel_name string"),
        "dim_complaint": spark.createDataFrame([(0, "NOISE"), (1, "NOISE"), (2, "TREE")], "complaint_key long, complaint_type string"),
    }
    write_summaries(star, f"{scratch}/summaries")
    summaries = spark.read.parquet(f"{scratch}/summaries")
    for first, last in [(None, None), (days[10], days[40]), (days[59], None), (None, dt.date(2025, 8, 1))]:
        groups = defaultdict(list)
        for day, channel, complaint, wait in facts:
            if day is None or complaint is None or (first and days[day] < first) or (last and days[day] > last):
                continue
            for month in (days[day].replace(day=1), None):
                for name in (("PHONE", "ONLINE")[channel], None):
                    for kind in (("NOISE", "NOISE", "TREE")[complaint], None):
                        groups[month, name, kind].append(wait)
        found = wait_quantiles(summaries, first, last).collect()
        assert {tuple(r[:3]): r["count"] for r in found} == {k: len(v) for k, v in groups.items()} and len(found) == len(groups)
        for r in found:
            waits = groups[tuple(r[:3])]
            for name, q in QUANTILES.items():
                assert min(waits) <= r[name] <= max(waits)
                assert sum(w < r[name] for w in waits) <= math.ceil((q + 0.01) * len(waits))
                assert sum(w <= r[name] for w in waits) >= math.floor((q - 0.01) * len(waits))


def test_a_second_refresh_revises_nothing(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    landed = read("op_complaint"), read("request_records"), read("request_updates")
    once = refreshed_requests(read("op_service_request"), *landed)
    assert once.where("revised").count() > 0
    assert refreshed_requests(once.drop("revised"), *landed).where("revised").count() == 0
