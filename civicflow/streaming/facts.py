"""The fact table, kept current from the landed stream without rebuilding it.

A fact's categories depend on all other requests: a value is kept while more
than a hundred valid requests have it, and a place passes on the location type
of its earliest-seen description.  Each micro-batch therefore works out which
requests changed, which places pass on another type now, and which values
crossed the threshold either way, and rewrites only the facts concerned.

Requests, value counts and facts are tables of immutable versions (see
:mod:`civicflow.streaming.current`).  A micro-batch reads all of them as they
stood before it, so one that stopped half-way is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import board_id, classify_resolution
from civicflow.functions.time import wait_days
from civicflow.operators.buckets import DEFAULT_THRESHOLD, label_values
from civicflow.operators.dedup import latest_per_key
from civicflow.operators.scope import in_scope, valid_wait
from civicflow.session import cut_lineage, run_together
from civicflow.sources.csv_io import as_missing
from civicflow.streaming.current import merge_batch, read_before, read_current, run_available
from civicflow.streaming.records import landed_stream

#: Fact columns whose values are counted and labelled.
CATEGORIES = ["agency_code", "complaint_type", "location_type", "board_id", "borough", "channel_name", "city"]
LOCATION = ["location_type", "board_id", "borough", "zip", "city"]
PLACE = [
    "borough", "board_id", "incident_zip", "city", "latitude", "longitude", "x_coordinate_state_plane",
    "y_coordinate_state_plane", "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "landmark", "bbl",
]
DIMENSIONS = {
    "dim_date": ["date"], "dim_agency": ["agency_code"], "dim_channel": ["channel_name"],
    "dim_resolution": ["resolution_type"], "dim_complaint": ["complaint_type"], "dim_location": LOCATION,
}
REQUIRED = {"date": "dim_date", "agency_code": "dim_agency", "channel_name": "dim_channel", "resolution_type": "dim_resolution"}

NEWEST = ("fetched_at", "content")
REQUESTS = (
    "fact_id bigint, fetched_at timestamp_ntz, content bigint, scoped boolean, kept boolean, created_date timestamp_ntz, "
    "place string, community_board string, agency_code string, complaint_type string, location_type string, board_id string, "
    "borough string, channel_name string, city string, zip string, resolution_type string, wait_time_days double")
COUNTS = "column string, value string, count bigint, batch bigint"
_VALUES = ", ".join(f"{c} string" for c in CATEGORIES)
FACTS = (
    f"fact_id bigint, batch bigint, removed boolean, date date, {_VALUES}, zip string, resolution_type string, "
    f"wait_time_days double, own struct<{_VALUES.replace(' string', ': string')}>")
COUNT_KEY = ["column", "value"]


def _requests(landed: DataFrame) -> DataFrame:
    """What facts need of each landed copy."""
    rows = landed.select("*", F.xxhash64(*landed.columns).alias("content"), in_scope().alias("scoped"))
    rows = as_missing(rows).withColumn("board_id", board_id(F.col("community_board")))
    place = F.concat(*[F.hex(F.xxhash64(F.lit(side), *PLACE)) for side in (1, 2)])
    kept = F.col("scoped") & valid_wait("created_date", "closed_date") & F.col("resolution_description").isNotNull()
    return rows.select(
        F.col("unique_key").alias("fact_id"), "fetched_at", "content", "scoped", kept.alias("kept"), "created_date",
        place.alias("place"), "community_board", F.col("agency").alias("agency_code"), "complaint_type", "location_type",
        "board_id", "borough", F.col("open_data_channel_type").alias("channel_name"), "city", F.col("incident_zip").alias("zip"),
        classify_resolution(F.col("resolution_description")).alias("resolution_type"),
        wait_days(F.col("created_date"), F.col("closed_date")).alias("wait_time_days"))


def _passed_on_types(requests: DataFrame, places: DataFrame) -> DataFrame:
    """(``place``, ``passed_on``) for ``places``: the location type of the description whose newest request is the oldest."""
    descriptions = requests.where("scoped").join(places, "place", "left_semi").groupBy(
        "place", "community_board", "location_type").agg(F.max(F.struct("created_date", "fact_id")).alias("newest"))
    return descriptions.groupBy("place").agg(F.min_by("location_type", "newest").alias("passed_on"))


def _values(rows: DataFrame, source: str, sign: int) -> DataFrame:
    """(``column``, ``value``, ``change``) for every category value of ``rows``."""
    entry = lambda c: F.struct(F.lit(c).alias("column"), F.col(f"{source}{c}").alias("value"))
    return rows.select(F.explode(F.array(*map(entry, CATEGORIES))).alias("v")).where("v.value IS NOT NULL").select(
        "v.column", "v.value", F.lit(sign).alias("change"))


def apply_batch(spark: SparkSession, landed: DataFrame, out: str, batch_id: int, threshold: int = DEFAULT_THRESHOLD) -> None:
    """Bring requests, counts and facts under ``out`` up to date with one micro-batch of landed copies."""
    read = lambda name, schema, key, order: read_before(spark, f"{out}/{name}", batch_id, schema, key, order)
    before = read("requests", REQUESTS, "fact_id", NEWEST)
    counted = read("counts", COUNTS, COUNT_KEY, ("batch",))
    facts = read("facts", FACTS, "fact_id", ("batch",)).where("NOT removed")

    landed = cut_lineage(latest_per_key(_requests(landed), "fact_id", list(NEWEST)))
    were = cut_lineage(before.join(landed.select("fact_id"), "fact_id", "left_semi"))
    merge_batch(spark, landed, f"{out}/requests", batch_id, "fact_id", NEWEST)
    after = read_before(spark, f"{out}/requests", batch_id + 1, REQUESTS, "fact_id", NEWEST)

    # Requests to look at again: those with new copies, and all at places that pass on another type now.
    places = cut_lineage(were.unionByName(landed).where("scoped").select("place").distinct())
    types = cut_lineage(_passed_on_types(after, places))
    old_types = _passed_on_types(before, places).withColumnRenamed("passed_on", "old")
    moved = types.join(old_types, "place").where(~F.col("passed_on").eqNullSafe(F.col("old"))).select("place")
    changed = after.join(landed.select("fact_id"), "fact_id", "left_semi")
    nearby = after.where("kept").join(moved, "place", "left_semi").join(landed.select("fact_id"), "fact_id", "left_anti")
    looked_at = cut_lineage(changed.unionByName(nearby).join(types, "place", "left").withColumn("location_type", F.col("passed_on")))
    valid = looked_at.where("kept").select(
        "fact_id", F.to_date("created_date").alias("date"), F.struct(*CATEGORIES).alias("own"), "zip", "resolution_type", "wait_time_days")
    replaced = cut_lineage(facts.join(looked_at.select("fact_id"), "fact_id", "left_semi"))

    change = _values(valid, "own.", 1).unionByName(_values(replaced, "own.", -1)).groupBy(*COUNT_KEY).agg(
        F.sum("change").alias("change")).where("change <> 0")
    counts = cut_lineage(change.join(counted.select(*COUNT_KEY, "count"), COUNT_KEY, "left").select(
        *COUNT_KEY, F.coalesce("count", F.lit(0)).alias("old"), (F.coalesce("count", F.lit(0)) + F.col("change")).alias("count")))
    merge_batch(spark, counts.select(*COUNT_KEY, "count", F.lit(batch_id).cast("long").alias("batch")),
                f"{out}/counts", batch_id, COUNT_KEY, ("batch",))

    crossed = counts.where((F.col("old") > threshold) != (F.col("count") > threshold)).select(*COUNT_KEY)
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"own.{c}").alias("value")) for c in CATEGORIES]))
    relabelled = facts.select("fact_id", entries.alias("v")).select("fact_id", "v.*").join(crossed, COUNT_KEY, "left_semi").select("fact_id").distinct()
    stale = facts.join(relabelled, "fact_id", "left_semi").join(looked_at.select("fact_id"), "fact_id", "left_anti").select(*valid.columns)

    frequent = cut_lineage(read_before(spark, f"{out}/counts", batch_id + 1, COUNTS, COUNT_KEY, ("batch",)).where(
        F.col("count") > threshold).select(*COUNT_KEY))
    labelled = label_values(valid.unionByName(stale).select("*", "own.*"), CATEGORIES, frequent)
    gone = replaced.join(valid.select("fact_id"), "fact_id", "left_anti").withColumn("removed", F.lit(True))
    columns = [c for c in facts.columns if c != "batch"]
    written = labelled.withColumn("removed", F.lit(False)).select(*columns).unionByName(gone.select(*columns))
    merge_batch(spark, written.withColumn("batch", F.lit(batch_id).cast("long")).select(*facts.columns),
                f"{out}/facts", batch_id, "fact_id", ("batch",))


def refresh_facts(
    spark: SparkSession, landing: str, output_dir: str, files_per_batch: int | None = None, threshold: int = DEFAULT_THRESHOLD,
) -> None:
    """Stream landed records into the facts under ``output_dir`` and store the dimensions' members beside them.

    Progress lives in ``output_dir/checkpoint``; a run continues after the last
    finished micro-batch.
    """
    out = output_dir.rstrip("/")
    run_available(
        landed_stream(spark, landing, files_per_batch),
        lambda batch, batch_id: apply_batch(spark, batch, out, batch_id, threshold), f"{out}/checkpoint")
    facts = cut_lineage(current_facts(spark, out))
    run_together(*[
        (lambda name, members: lambda: facts.select(*members).where(F.col(members[0]).isNotNull()).distinct()
         .write.mode("overwrite").parquet(f"{out}/{name}"))(name, members)
        for name, members in DIMENSIONS.items()])


def _required(column: str) -> Column:
    missing = F.raise_error(F.lit(f"missing required member in {REQUIRED[column]}"))
    return F.coalesce(F.col(column), missing).alias(column)


def current_facts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per valid current request with its dimension members; a missing required one fails, naming the dimension.

    A fact has a location only if all five of its attributes are known.
    """
    facts = read_current(spark, f"{output_dir.rstrip('/')}/facts", key="fact_id", order=("batch",)).where("NOT removed")
    located = F.greatest(*[F.col(c).isNull() for c in LOCATION])
    return facts.select(
        "fact_id", *[_required(c) for c in REQUIRED], "complaint_type",
        *[F.when(~located, F.col(c)).alias(c) for c in LOCATION],
        (F.col("wait_time_days") * 24).alias("wait_time_hours"), "wait_time_days",
    ).select("fact_id", "date", "agency_code", "channel_name", "resolution_type", "complaint_type", *LOCATION,
             "wait_time_hours", "wait_time_days")
