"""Cleaned requests: denormalise the operational tables, validate and enrich.

Per kept request (closing present and not before creation, resolution text
present): the 30 denormalised columns with the 11 category columns bucketed
by frequency over the kept rows, the wait in days, calendar parts of
creation and closure, a precise-location flag and a resolution label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.functions.text import classify_lowered
from civicflow.functions.time import time_part_columns, wait_days
from civicflow.operators.buckets import bucket_rare_categories
from civicflow.operators.profiling import category_distribution, null_profile
from civicflow.operators.scope import valid_wait
from civicflow.session import cut_lineage, run_together, stored
from civicflow.sources.csv_io import write_csv
from civicflow.sources.tables import read_operational


#: Requests of one location that a task joins at most, about.
REQUESTS_TOGETHER = 20_000


def with_location(requests: DataFrame, location: DataFrame) -> DataFrame:
    """Left join on ``location_id`` that deals the requests of a frequent location, or of none, over several tasks."""
    frequent = stored(
        requests.groupBy("location_id").count().where(F.col("location_id").isNotNull() & (F.col("count") > REQUESTS_TOGETHER))
        .select("location_id", F.ceil(F.col("count") / REQUESTS_TOGETHER).alias("__shares")), "frequent-locations")
    spread = F.xxhash64("request_id")
    dealt = requests.join(frequent, "location_id", "left").withColumn(
        "__share", F.when(F.col("location_id").isNull(), spread).otherwise(F.coalesce(F.pmod(spread, "__shares"), F.lit(0)))
    ).drop("__shares")
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__shares", F.lit(1)) - 1))
    places = location.join(frequent, "location_id", "left").withColumn("__share", shares).drop("__shares")
    return dealt.join(places, ["location_id", "__share"], "left").drop("__share")


def denormalize(tables: dict[str, DataFrame]) -> DataFrame:
    """One 30-column row per stored request, by left lookups on the stored keys.

    A NULL or unmatched key gives NULL attributes; the keys are the parents'
    primary keys, so a lookup never repeats a row.
    """
    sr = tables["service_request"]
    agency = tables["agency"].select("agency_id", "agency_code", "agency_name")
    complaint = tables["complaint"].select(
        "complaint_id", "complaint_type", F.col("descriptor").alias("complaint_descriptor")
    )
    location = tables["location"].select(
        "location_id", F.col("borough_id").alias("__borough_id"), "board_id", "zip", "city",
        "latitude", "longitude", "x_coordinate_state_plane", "y_coordinate_state_plane",
        "location_type", "incident_address", "street_name", "cross_street_1", "cross_street_2",
        "intersection_street_1", "intersection_street_2", "landmark", "bbl",
    )
    borough = tables["borough"].select(F.col("borough_id").alias("__borough_id"), "borough_name")
    park = tables["park"].select("park_id", "park_facility_name", "park_borough")
    joined = (
        with_location(sr, location)
        .join(agency, "agency_id", "left")
        .join(complaint, "complaint_id", "left")
        .join(borough, "__borough_id", "left")
        .join(park, "park_id", "left")
    )
    return joined.select(*schemas.DENORMALIZED_COLUMNS)


def kept_requests(denormalized: DataFrame) -> DataFrame:
    """Requests with a valid wait and a resolution text, plus their wait in days."""
    kept = denormalized.where(
        valid_wait("created_timestamp", "closed_timestamp")
        & F.col("resolution_description").isNotNull()
    )
    return kept.withColumn(
        "waittime", wait_days(F.col("created_timestamp"), F.col("closed_timestamp"))
    )


def enrich(kept: DataFrame) -> DataFrame:
    """Bucket categories and add calendar parts, the location flag and the label."""
    bucketed = bucket_rare_categories(kept, schemas.CATEGORY_COLUMNS)
    lowered = bucketed.withColumn("__lower", F.lower("resolution_description"))
    return lowered.select(
        *schemas.DENORMALIZED_COLUMNS,
        "waittime",
        *time_part_columns(F.col("created_timestamp"), "created"),
        *time_part_columns(F.col("closed_timestamp"), "closed"),
        F.col("latitude").isNotNull().alias("has_precise_location"),
        classify_lowered(F.col("__lower")).alias("resolution_type"),
    )


def clean(tables: dict[str, DataFrame]) -> DataFrame:
    """Cleaned requests (43 columns) from the six operational tables.

    The kept rows are materialised once: the frequency counts of the
    bucketing and the enriched rows both read them.
    """
    return enrich(cut_lineage(kept_requests(denormalize(tables))))


def clean_requests(
    spark: SparkSession, tables_dir: str, output_dir: str, mode: str = "overwrite"
) -> DataFrame:
    """Clean the operational tables of ``tables_dir`` into a headed CSV folder.

    Writes ``cleaned_requests`` (CSV), ``null_profile`` and
    ``category_distribution`` (Parquet) under ``output_dir`` and returns the
    cleaned rows.  Rare-value counts depend on the whole input, so the
    cleaned layer is always rebuilt, never appended.
    """
    if mode not in ("overwrite", "error", "errorifexists"):
        raise ValueError("cleaned requests are rebuilt whole: use overwrite or error")
    out = output_dir.rstrip("/")
    kept = cut_lineage(kept_requests(denormalize(read_operational(spark, tables_dir))))
    cleaned = cut_lineage(enrich(kept))
    run_together(
        lambda: null_profile(kept).write.mode(mode).parquet(f"{out}/null_profile.parquet"),
        lambda: category_distribution(cleaned, schemas.CATEGORY_COLUMNS).write.mode(mode).parquet(
            f"{out}/category_distribution.parquet"
        ),
        lambda: write_csv(cleaned, f"{out}/cleaned_requests", mode, compressed=True),
    )
    return cleaned
