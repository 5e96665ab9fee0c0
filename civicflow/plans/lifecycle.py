"""How requests move over time: change history, reopenings, daily backlog and late closings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.dedup import latest_per_key
from civicflow.operators.scope import valid_wait
from civicflow.operators.time_ranges import as_of, merge_periods
from civicflow.session import cut_lineage

TRACKED = ["status", "closed_date", "complaint_type", "resolution_description"]
#: Which of differing copies landed at the same moment counts: the greatest by these, NULL lowest.
TIE_ORDER = ["closed_date", "status", "complaint_type", "resolution_description"]


def change_history(copies: DataFrame) -> DataFrame:
    """One row per version of a request, with the period in which it was the current one.

    A version starts at a request's first copy and wherever a tracked field
    differs from the copy before; the last one has no end.
    """
    moments = copies.groupBy("unique_key", "fetched_at").agg(F.max(F.struct(*TIE_ORDER)).alias("state"))
    in_time = Window.partitionBy("unique_key").orderBy("fetched_at")
    starts = moments.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "unique_key", F.row_number().over(in_time).alias("version"), *[f"state.{c}" for c in TRACKED],
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"))


def write_history(copies: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the change history as a table and return it as stored."""
    change_history(copies).write.mode(mode).parquet(path)
    return copies.sparkSession.read.parquet(path)


def reopened(copies: DataFrame) -> DataFrame:
    """Requests that were closed at one landing moment and not at the next, with how often.

    A request is closed at a moment when any of its copies landed then is.
    """
    moments = copies.groupBy("unique_key", "fetched_at").agg(F.max(F.col("status").eqNullSafe("Closed")).alias("closed"))
    in_time = Window.partitionBy("unique_key").orderBy("fetched_at")
    flip = F.when(~F.col("closed") & F.col("was_closed"), F.col("fetched_at"))
    return moments.withColumn("was_closed", F.lag("closed").over(in_time)).groupBy("unique_key").agg(
        F.count(flip).alias("flips"), F.min(flip).alias("first_reopened"), F.max(flip).alias("last_reopened"),
        F.max_by("closed", "fetched_at").alias("closed_again"),
    ).where(F.col("flips") > 0)


def daily_backlog(copies: DataFrame) -> DataFrame:
    """Requests opened, closed and still open at the end of every day, per agency.

    Left out are requests closed before they were created, and closed ones
    without a closing time.  Quiet days have rows too; days end with the last
    creation.
    """
    current = latest_per_key(
        copies.select("unique_key", "fetched_at", "agency", "status", "created_date", "closed_date"),
        "unique_key", ["fetched_at"])
    counted = current.where(F.when(F.col("closed_date").isNull(), ~F.col("status").eqNullSafe("Closed"))
                            .otherwise(F.col("closed_date") >= F.col("created_date")))
    moves = counted.select("agency", F.explode(F.array(
        F.struct(F.to_date("created_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("closed_date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("move")).where("move.day IS NOT NULL")
    per_day = cut_lineage(moves.groupBy("agency", "move.day").agg(
        F.sum("move.opened").alias("opened"), F.sum("move.closed").alias("closed")))
    opening = F.when(F.col("opened") > 0, F.col("day"))
    first, last = per_day.agg(F.min(opening), F.max(opening)).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    so_far = Window.partitionBy("agency").orderBy("day")
    quiet = per_day.select("agency").distinct().select("agency", every_day, F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    filled = quiet.unionByName(per_day.where(F.col("day") <= F.lit(last))).groupBy("agency", "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    return filled.select("day", "agency", "opened", "closed",
                         F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))


def incidents(requests: DataFrame) -> DataFrame:
    """Requests about the same trouble at the same place whose open periods meet, merged into one row each.

    Type and place compare in lower case without outer blanks, a missing part
    equal to a missing part.  Left out are requests without a valid closing
    time and those without an address or intersection.
    """
    parts = ["complaint_type", "borough", "incident_address", "intersection_street_1", "intersection_street_2"]
    placed = requests.where(valid_wait("created_date", "closed_date") & F.coalesce(*parts[2:]).isNotNull())
    folded = placed.select("unique_key", "created_date", "closed_date", *[F.lower(F.trim(F.col(c))).alias(c) for c in parts])
    merged = merge_periods(cut_lineage(folded), parts, "created_date", "closed_date", "unique_key")
    return merged.select(F.col("unique_key").alias("incident_key"), F.col("periods").alias("requests"), "started", "ended")


def updates_as_of(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Each short later copy beside the version of its request in force when it was landed, and whether they agree."""
    found = as_of(updates.select("unique_key", "fetched_at", "status", "closed_date"),
                  history.select("unique_key", "version", "status", "closed_date", "valid_from"),
                  "unique_key", "fetched_at", "valid_from")
    agrees = lambda c: F.when(F.col("version").isNotNull(), F.col(f"row.{c}").eqNullSafe(F.col(f"version.{c}"))).alias(f"{c}_agrees")
    return found.select(
        "row.*", "version.version", F.col("version.status").alias("recorded_status"),
        F.col("version.closed_date").alias("recorded_closed_date"), agrees("status"), agrees("closed_date"))


def late_closings(star: dict[str, DataFrame], bound_hours: float = 24) -> DataFrame:
    """Per channel and complaint type, the requests that waited longer than ``bound_hours``, and their share."""
    late = F.round(F.col("wait_time_hours") * 3600) > bound_hours * 3600
    return (
        star["fact_service_request"].select("channel_key", "complaint_key", "wait_time_hours")
        .join(star["dim_channel"].select("channel_key", "channel_name"), "channel_key")
        .join(star["dim_complaint"].select("complaint_key", "complaint_type"), "complaint_key")
        .groupBy("channel_name", "complaint_type")
        .agg(F.count("*").alias("requests"), F.count_if(late).alias("breaches"))
        .withColumn("breach_share", F.col("breaches") / F.col("requests"))
    )
