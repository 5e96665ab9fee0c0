"""Raw API pages → typed request records, with a quarantine for bad pages.

A page contributes only when its HTTP status is 200 and its whole body is a
JSON array of objects.  Each element becomes one record with the 31 declared
fields: absent fields and JSON nulls are NULL, unknown fields are dropped,
keys, timestamps and coordinates are typed and everything else stays text
exactly as decoded.  The nested ``location`` object is kept as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.schemas import DOUBLE_FIELDS, PAGE_RECORD_SCHEMA, RECORD_COLUMNS, TIMESTAMP_FIELDS

_ARRAY_START = r"^\s*\["
OK_STATUS = 200


def page_rejection(status: Column, body: Column, records: Column) -> Column:
    """Why a page gives no rows, or NULL for a good page."""
    return (
        F.when(F.coalesce(status != OK_STATUS, F.lit(True)), F.lit("http_status"))
        .when(body.isNull(), F.lit("missing_body"))
        .when(
            ~body.rlike(_ARRAY_START)
            | records.isNull()
            | F.exists(records, lambda r: r.isNull()),
            F.lit("unparseable_body"),
        )
    )


def _typed(field: str) -> Column:
    raw = F.col(f"rec.{field}")
    if field == "unique_key":
        return raw.try_cast("long").alias(field)
    if field in TIMESTAMP_FIELDS:
        return raw.try_cast("timestamp_ntz").alias(field)
    if field in DOUBLE_FIELDS:
        return raw.try_cast("double").alias(field)
    return raw.alias(field)


def _parsed(pages: DataFrame) -> DataFrame:
    # Parsed as the first of exactly two elements, a body with text after its array is not accepted.
    both = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(",[]]")), T.ArrayType(T.ArrayType(PAGE_RECORD_SCHEMA)))
    records = F.when(F.size(both) == 2, both[0])
    return pages.select(
        "page_id", "fetched_at", "http_status", "body", records.alias("records")
    ).withColumn("reason", page_rejection(F.col("http_status"), F.col("body"), F.col("records")))


def parse_pages(pages: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One row per record of every good page: ``page_id`` then the 31 fields."""
    good = _parsed(pages).where(F.col("reason").isNull())
    exploded = good.select("page_id", "fetched_at", F.explode("records").alias("rec"))
    cols = [F.col("page_id")] + [_typed(f) for f in RECORD_COLUMNS]
    if keep_fetched_at:
        cols.append(F.col("fetched_at"))
    return exploded.select(*cols)


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages that give no rows: page_id, fetched_at, http_status and reason."""
    return _parsed(pages).where(F.col("reason").isNotNull()).select(
        "page_id", "fetched_at", "http_status", "reason"
    )
