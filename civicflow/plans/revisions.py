"""Bring stored requests up to date with the copies landed since."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.lookups import lookup

#: Which of a request's copies is the newest: the greatest by these, NULL lowest.
NEWEST = ["fetched_at", "closed_date", "status", "complaint_type", "resolution_action_updated_date", "resolution_description"]
REVISED = ["status", "closed_timestamp", "resolution_description", "resolution_action_updated_timestamp", "complaint_id"]


def refreshed_requests(stored: DataFrame, complaints: DataFrame, records: DataFrame, updates: DataFrame) -> DataFrame:
    """Every stored request with what its newest copies say, and whether that ``revised`` anything.

    Status and closing time follow the newest copy of either feed; complaint
    and resolution the newest whole record, as short ``updates`` lack them.  A
    complaint type that is not stored leaves the stored complaint.
    """
    short = updates.select("unique_key", *[F.col(c) if c in updates.columns else F.lit(None).alias(c) for c in NEWEST], F.lit(False).alias("whole"))
    copies = records.select("unique_key", *NEWEST, F.lit(True).alias("whole")).unionByName(short)
    newest = copies.groupBy("unique_key").agg(
        F.max(F.struct(*NEWEST)).alias("any"), F.max(F.when(F.col("whole"), F.struct(*NEWEST))).alias("record"))
    newest = lookup(newest.withColumn("type", F.col("record.complaint_type")), complaints, {"type": "complaint_type"}, "complaint_id", out="new_id")
    new = {
        "status": F.when(F.col("any").isNotNull(), F.col("any.status")).otherwise(F.col("status")),
        "closed_timestamp": F.when(F.col("any").isNotNull(), F.col("any.closed_date")).otherwise(F.col("closed_timestamp")),
        "resolution_description": F.when(F.col("record").isNotNull(), F.col("record.resolution_description")).otherwise(F.col("resolution_description")),
        "resolution_action_updated_timestamp": F.when(F.col("record").isNotNull(), F.col("record.resolution_action_updated_date")).otherwise(
            F.col("resolution_action_updated_timestamp")),
        "complaint_id": F.coalesce("new_id", "complaint_id"),
    }
    joined = stored.join(newest, stored["request_id"] == newest["unique_key"], "left")
    revised = reduce(or_, [~new[c].eqNullSafe(F.col(c)) for c in REVISED])
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in stored.columns if c != "revised"], revised.alias("revised"))


def write_refreshed(stored: DataFrame, complaints: DataFrame, records: DataFrame, updates: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the refreshed request table to a new place and return it as stored."""
    refreshed_requests(stored, complaints, records, updates).write.mode(mode).parquet(path)
    return stored.sparkSession.read.parquet(path)
