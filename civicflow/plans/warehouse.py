"""Star schema: six dimensions and one fact table from cleaned requests.

Dimension keys run 0, 1, 2, ... over members in order of first appearance,
reading cleaned requests by ascending request_id.  Members whose required
column is NULL are numbered first and then dropped, so their keys stay unused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.functions.time import calendar_columns
from civicflow.operators.constraints import TableRules, assert_no_violations, find_violations
from civicflow.operators.keys import number_groups
from civicflow.operators.lookups import lookup, require
from civicflow.session import cut_lineage, run_together, stored
from civicflow.sources import catalog
from civicflow.sources.csv_io import read_csv
from civicflow.sources.tables import read_table, table_path


LOCATION_DIM_COLUMNS = ["location_type", "board_id", "borough_name", "zip", "city"]

# Member columns of each dimension, as named in the cleaned requests.
DIMENSION_MEMBERS: dict[str, list[str]] = {
    "dim_date": ["date"],
    "dim_agency": ["agency_code"],
    "dim_complaint": ["complaint_type", "complaint_descriptor"],
    "dim_channel": ["channel"],
    "dim_resolution": ["resolution_type"],
    "dim_location": LOCATION_DIM_COLUMNS,
}
_MEMBER_COLUMNS = ["date"] + sorted(
    {c for cols in DIMENSION_MEMBERS.values() for c in cols if c != "date"}
)


def dimension_members(cleaned: DataFrame, names: list[str]) -> DataFrame:
    """Members of the named dimensions from one scan of the cleaned requests.

    Each request contributes one entry per dimension; entries are reduced
    with map-side partial aggregation to (dim, member, first request id).  The result is written once to the checkpoint folder.
    """
    src = cleaned.select(
        "request_id", F.to_date("created_timestamp").alias("date"),
        *[c for c in _MEMBER_COLUMNS if c != "date"],
    )
    types = dict(src.dtypes)
    entries = F.array(*[
        F.struct(
            F.lit(dim).alias("dim"),
            *[(F.col(c) if c in cols else F.lit(None).cast(types[c])).alias(c) for c in _MEMBER_COLUMNS],
        )
        for dim, cols in DIMENSION_MEMBERS.items() if dim in names
    ])
    exploded = src.select("request_id", F.explode(entries).alias("m")).select("request_id", "m.*")
    members = exploded.groupBy("dim", *_MEMBER_COLUMNS).agg(F.min("request_id").alias("__first"))
    return cut_lineage(members)


def numbered_members(cleaned: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """Members of each dimension keyed 0.. by first appearance (smallest request_id).

    A member's first request id is unique within its dimension, so it alone
    fixes the order.
    """
    out = number_groups(dimension_members(cleaned, names), "dim", names, [F.col("__first").asc()], "__key")
    if "dim_agency" not in names:
        return out
    first_names = cleaned.groupBy(F.col("agency_code").alias("__code")).agg(
        F.min_by("agency_name", "request_id").alias("agency_name"))
    # Known to be small, agencies are sent to the facts; dealt out by agency, most facts would meet in one task.
    out["dim_agency"] = stored(out["dim_agency"].join(
        first_names, F.col("agency_code").eqNullSafe(F.col("__code")), "left").drop("__code"), "agencies")
    return out


def _shape(name: str, m: DataFrame) -> DataFrame:
    """Project numbered members to the dimension's columns, dropping incomplete members."""
    if name == "dim_date":
        return m.select(F.col("__key").alias("date_key"), "date", *calendar_columns(F.col("date")))
    if name == "dim_agency":
        return m.where(F.col("agency_code").isNotNull() & F.col("agency_name").isNotNull()).select(
            F.col("__key").alias("agency_key"), "agency_code", "agency_name"
        )
    if name == "dim_complaint":
        return m.where(F.col("complaint_type").isNotNull()).select(
            F.col("__key").alias("complaint_key"), "complaint_type",
            F.col("complaint_descriptor").alias("descriptor"),
        )
    if name == "dim_channel":
        return m.where(F.col("channel").isNotNull()).select(
            F.col("__key").alias("channel_key"), F.col("channel").alias("channel_name")
        )
    if name == "dim_resolution":
        return m.select(F.col("__key").alias("resolution_key"), "resolution_type")
    return m.where(F.col("location_type").isNotNull()).select(
        F.col("__key").alias("location_key"), "location_type", "board_id",
        F.col("borough_name").alias("borough"), "zip", "city",
    )


def build_dimensions(cleaned: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The named dimension tables of the star schema; all six by default."""
    return {name: _shape(name, members) for name, members in numbered_members(cleaned, names or list(DIMENSION_MEMBERS)).items()}


def dim_date(cleaned: DataFrame) -> DataFrame:
    """One row per observed creation date with calendar attributes."""
    return build_dimensions(cleaned, ["dim_date"])["dim_date"]


def dim_agency(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned agency code with its first name; code and name required."""
    return build_dimensions(cleaned, ["dim_agency"])["dim_agency"]


def dim_complaint(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned (type, descriptor); type required."""
    return build_dimensions(cleaned, ["dim_complaint"])["dim_complaint"]


def dim_channel(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned channel."""
    return build_dimensions(cleaned, ["dim_channel"])["dim_channel"]


def dim_resolution(cleaned: DataFrame) -> DataFrame:
    """One row per observed resolution label."""
    return build_dimensions(cleaned, ["dim_resolution"])["dim_resolution"]


def dim_location(cleaned: DataFrame) -> DataFrame:
    """One row per (location_type, board_id, borough, zip, city); location_type required."""
    return build_dimensions(cleaned, ["dim_location"])["dim_location"]


#: By dimension: its key in the fact, and which columns of cleaned requests (the date as ``__date``) find its members.
_KEYS = {
    "dim_date": ("date_key", {"__date": "date"}),
    "dim_agency": ("agency_key", {"agency_code": "agency_code"}),
    "dim_channel": ("channel_key", {"channel": "channel_name"}),
    "dim_resolution": ("resolution_key", {"resolution_type": "resolution_type"}),
    "dim_complaint": ("complaint_key", {"complaint_type": "complaint_type"}),
    "dim_location": ("location_key", {"location_type": "location_type", "board_id": "board_id",
                                      "borough_name": "borough", "zip": "zip", "city": "city"}),
}


def fact_service_request(cleaned: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per cleaned request with six dimension keys and its wait.

    Date, agency, channel and resolution members are required: a miss fails
    the job with an error naming the dimension.  The complaint key is the
    greatest key of the request's type (descriptor ignored); the location key
    needs all five coarse attributes, so a NULL part gives a NULL key.
    """
    facts = cleaned.select(
        "request_id", F.to_date("created_timestamp").alias("__date"), "agency_code",
        "complaint_type", "channel", "resolution_type", *LOCATION_DIM_COLUMNS, "waittime",
    )
    for name, (key, on) in _KEYS.items():
        facts = lookup(facts, dims[name], on, key, unique=name != "dim_complaint")
        if name not in ("dim_complaint", "dim_location"):
            facts = require(facts, key, name)
    return facts.select(
        F.col("request_id").alias("fact_id"), "date_key", "agency_key", "complaint_key",
        "location_key", "channel_key", "resolution_key",
        (F.col("waittime") * 24).alias("wait_time_hours"),
        F.col("waittime").alias("wait_time_days"),
    )


def measures(cleaned: DataFrame, dimensions: list[str]) -> dict[str, DataFrame]:
    """The named dimensions and a fact table with only their keys and the wait.

    Enough for a report, at the cost of the dimensions that it shows.  As in
    the whole star, a missing required member fails the job and names its
    dimension: agencies are always looked up, as they need a name; the date,
    channel and resolution label only have to be there.
    """
    dims = build_dimensions(cleaned, sorted({"dim_agency", *dimensions}))
    checked = cleaned.withColumn("__date", F.to_date("created_timestamp"))
    for column, dimension in {"__date": "dim_date", "channel": "dim_channel", "resolution_type": "dim_resolution"}.items():
        missing = F.raise_error(F.lit(f"missing required member in {dimension}"))
        checked = checked.withColumn(column, F.coalesce(column, missing))
    facts = checked
    for name in dims:
        key, on = _KEYS[name]
        facts = lookup(facts, dims[name], on, key, unique=name != "dim_complaint")
    facts = require(facts, "agency_key", "dim_agency")
    # The checked columns are part of the condition, so that no plan drops them.
    present = F.col("__date").isNotNull() & F.col("channel").isNotNull() & F.col("resolution_type").isNotNull() & F.col("agency_key").isNotNull()
    keys = [_KEYS[name][0] for name in dims]
    return {**dims, "fact_service_request": facts.where(present).select(
        *keys, (F.col("waittime") * 24).alias("wait_time_hours"))}


def build_star(cleaned: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables as DataFrames.

    ``cleaned`` is read by the member scan and by the fact, so pass a
    materialised frame (see :func:`civicflow.session.cut_lineage`).
    """
    dims = build_dimensions(cleaned)
    return {**dims, "fact_service_request": fact_service_request(cleaned, dims)}


STAR_RULES = {
    "dim_date": TableRules("date_key", not_null=["date", "year", "month", "day", "weekday", "is_weekend"]),
    "dim_agency": TableRules("agency_key", not_null=["agency_code", "agency_name"]),
    "dim_complaint": TableRules("complaint_key", not_null=["complaint_type"]),
    "dim_channel": TableRules("channel_key", not_null=["channel_name"]),
    "dim_resolution": TableRules("resolution_key", not_null=["resolution_type"]),
    "dim_location": TableRules("location_key", not_null=["location_type"]),
    "fact_service_request": TableRules(
        "fact_id",
        not_null=["date_key", "agency_key", "wait_time_hours", "wait_time_days"],
        foreign_keys={
            "date_key": ("dim_date", "date_key"),
            "agency_key": ("dim_agency", "agency_key"),
            "complaint_key": ("dim_complaint", "complaint_key"),
            "location_key": ("dim_location", "location_key"),
            "channel_key": ("dim_channel", "channel_key"),
            "resolution_key": ("dim_resolution", "resolution_key"),
        },
    ),
}


def star_violations(spark: SparkSession, star: dict[str, DataFrame]) -> DataFrame:
    """Key, NOT NULL and foreign-key violations of the star tables."""
    return find_violations(spark, star, STAR_RULES)


def build_warehouse(
    spark: SparkSession, cleaned_path: str, output_dir: str, mode: str = "overwrite"
) -> DataFrame:
    """Load a cleaned-requests CSV into the star schema under ``output_dir``.

    With ``mode="error"`` a star that holds rows is left as it is and the load
    fails.  Creates the seven tables when absent, checks keys, NOT NULL and foreign
    keys before publishing, then overwrites dimensions first and the fact
    last.  A missing required member fails the job, naming the dimension,
    before anything is published.  Returns (table_name, rows).
    """
    if mode not in ("overwrite", "error", "errorifexists"):
        raise ValueError("the star schema is rebuilt whole: use overwrite or error")
    paths = {name: table_path(output_dir, name) for name in schemas.STAR_LOAD_ORDER}
    catalog.create_tables(spark, paths, schemas.STAR_TABLES)
    if mode != "overwrite":
        loaded = [n for n in paths if not read_table(spark, output_dir, n).isEmpty()]
        if loaded:
            raise RuntimeError(f"star tables are not empty: {', '.join(loaded)}; use overwrite")
    cleaned = cut_lineage(read_csv(spark, cleaned_path, schemas.CLEANED_SCHEMA))
    star = build_star(cleaned)
    star["fact_service_request"] = cut_lineage(star["fact_service_request"])
    assert_no_violations(star_violations(spark, star))
    def write(name: str):
        def action():
            catalog.conform(star[name], schemas.STAR_TABLES[name]).write.mode("overwrite").parquet(paths[name])
            return name, read_table(spark, output_dir, name).count()

        return action

    dims = [n for n in schemas.STAR_LOAD_ORDER if n != "fact_service_request"]
    counts = run_together(*[write(n) for n in dims])
    counts += run_together(write("fact_service_request"))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
