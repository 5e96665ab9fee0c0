"""Daily wait-time summaries that answer quantiles of any period without the facts.

A summary holds the number of requests and a quantile sketch of their waits per
day, channel and complaint type.  Sketches merge, so every total comes from the
parts that it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch.  A quantile is off by 0.2 % of the ranks in 99 of 100 cases,
#: far inside the 1 % that readers may rely on; up to this many waits are kept exactly.
SKETCH_SIZE = 1600
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_summaries(star: dict[str, DataFrame], path: str, mode: str = "error") -> None:
    """Write the summaries of a star schema's facts, in order of days so that a period reads only its files.

    Facts without a date, channel or complaint type are left out.
    """
    facts = (
        star["fact_service_request"].select("date_key", "channel_key", "complaint_key", "wait_time_hours")
        .join(star["dim_date"].select("date_key", F.col("date").alias("day")), "date_key")
        .join(star["dim_channel"].select("channel_key", "channel_name"), "channel_key")
        .join(star["dim_complaint"].select("complaint_key", "complaint_type"), "complaint_key"))
    summaries = facts.groupBy("day", "channel_name", "complaint_type").agg(
        F.count("wait_time_hours").alias("count"),
        F.kll_sketch_agg_double("wait_time_hours", SKETCH_SIZE).alias("waits"))
    summaries.repartitionByRange("day").write.mode(mode).parquet(path)


def wait_quantiles(summaries: DataFrame, from_day: dt.date | None = None, to_day: dt.date | None = None) -> DataFrame:
    """Count, median and tail waits per month, channel and complaint type, and all their totals.

    NULL stands for all months, channels or types together.  Both days are
    included; without them the period is open on that side.
    """
    if from_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(from_day))
    if to_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(to_day))
    monthly = summaries.withColumn("month_start", F.trunc("day", "month"))
    totals = monthly.cube("month_start", "channel_name", "complaint_type").agg(
        F.sum("count").alias("count"), F.kll_merge_agg_double("waits", SKETCH_SIZE).alias("waits"))
    return totals.select("month_start", "channel_name", "complaint_type", "count", *[
        F.kll_sketch_get_quantile_double("waits", F.lit(float(q))).alias(name) for name, q in QUANTILES.items()])
