"""Operational (normalised) tables built from a request extract.

Six tables: agency, borough, complaint, park, location and service_request.
Surrogate ids run 0, 1, 2, ... over members in order of first appearance,
where the extract is read newest first (``created_date`` descending, then
``unique_key`` descending).  Foreign keys follow the stored-table lookups:

* agency by code;
* complaint by type only, the highest id winning, so every request of a type
  points at that type's last member;
* park by facility name only, the highest id winning;
* location null-safely on all place attributes except ``location_type``, the
  highest id winning, so an address seen with two types resolves to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.functions.text import board_id
from civicflow.operators.constraints import TableRules, assert_no_violations, find_violations
from civicflow.operators.dedup import latest_per_key
from civicflow.operators.keys import number_groups, number_members, time_key_order
from civicflow.operators.lookups import lookup
from civicflow.operators.spelling import closest_texts
from civicflow.session import cut_lineage, run_together
from civicflow.sources import catalog
from civicflow.sources.csv_io import read_extract_csv
from civicflow.sources.tables import operational_path, read_operational

# Raw place attributes that make a location member, in stored order.
RAW_LOCATION_COLUMNS = [
    "borough", "community_board", "incident_zip", "city", "latitude", "longitude",
    "x_coordinate_state_plane", "y_coordinate_state_plane", "location_type",
    "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "landmark", "bbl",
]
# What a stored request is made from, besides the key of its place.
REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "resolution_action_updated_date", "status", "open_data_channel_type",
    "resolution_description", "agency", "complaint_type", "park_facility_name", "borough",
]
# Stored place attributes a request is matched on (location_type excluded).
LOCATION_MATCH_COLUMNS = [
    "borough_id", "board_id", "zip", "city", "latitude", "longitude",
    "x_coordinate_state_plane", "y_coordinate_state_plane", "incident_address", "street_name",
    "cross_street_1", "cross_street_2", "intersection_street_1", "intersection_street_2",
    "landmark", "bbl",
]
# Natural key of a stored location: every stored attribute.
LOCATION_NATURAL_KEY = LOCATION_MATCH_COLUMNS[:8] + ["location_type"] + LOCATION_MATCH_COLUMNS[8:]

NATURAL_KEYS = {
    "agency": ["agency_code"],
    "borough": ["borough_name"],
    "complaint": ["complaint_type", "descriptor"],
    "park": ["park_facility_name", "park_borough"],
    "location": LOCATION_NATURAL_KEY,
    "service_request": ["request_id"],
}
ID_COLUMNS = {
    "agency": "agency_id",
    "borough": "borough_id",
    "complaint": "complaint_id",
    "park": "park_id",
    "location": "location_id",
    "service_request": "request_id",
}


def newest_first() -> Column:
    """Ordering value of extract rows; the greatest value is the first row."""
    return F.struct(F.col("created_date"), F.col("unique_key"))


def _numbered(rows: DataFrame, members: list[str], key: str, base: int = 0, extra=None) -> DataFrame:
    out = number_members(rows, members, newest_first(), key, ascending=False, extra_aggs=extra)
    if base:
        out = out.withColumn(key, F.col(key) + F.lit(base))
    return out


def agency_table(rows: DataFrame, base: int = 0) -> DataFrame:
    """One row per agency code with the name of the code's first row (even NULL)."""
    first_name = F.max_by(F.col("agency_name"), newest_first()).alias("agency_name")
    out = _numbered(rows, ["agency"], "agency_id", base, [first_name])
    return out.select("agency_id", F.col("agency").alias("agency_code"), "agency_name")


def borough_table(rows: DataFrame, base: int = 0) -> DataFrame:
    """One row per borough value, a NULL borough included."""
    out = _numbered(rows, ["borough"], "borough_id", base)
    return out.select("borough_id", F.col("borough").alias("borough_name"))


def complaint_table(rows: DataFrame, base: int = 0) -> DataFrame:
    """One row per (complaint_type, descriptor) pair."""
    out = _numbered(rows, ["complaint_type", "descriptor"], "complaint_id", base)
    return out.select("complaint_id", "complaint_type", "descriptor")


def park_table(rows: DataFrame, base: int = 0) -> DataFrame:
    """One row per (park_facility_name, park_borough) pair."""
    out = _numbered(rows, ["park_facility_name", "park_borough"], "park_id", base)
    return out.select("park_id", "park_facility_name", "park_borough")


def with_place_attributes(rows: DataFrame, borough: DataFrame, unique_borough: bool = False) -> DataFrame:
    """Add the stored-form place attributes of each row: borough_id, board_id, zip.

    ``borough_id`` is the id whose name equals the row's borough exactly
    (NULL for a NULL borough or a miss); ``board_id`` is the first token of
    the community board text.
    """
    with_borough = lookup(rows, borough, {"borough": "borough_name"}, "borough_id", unique=unique_borough)
    return with_borough.withColumn("board_id", board_id(F.col("community_board"))).withColumn(
        "zip", F.col("incident_zip")
    )


def location_table(rows: DataFrame, borough: DataFrame, base: int = 0) -> DataFrame:
    """One row per distinct raw place description, with borough_id and board_id."""
    members = _numbered(rows, RAW_LOCATION_COLUMNS, "location_id", base)
    placed = with_place_attributes(members, borough)
    return placed.select(
        "location_id", "borough_id", "board_id", "zip", "city", "latitude", "longitude",
        "x_coordinate_state_plane", "y_coordinate_state_plane", "location_type",
        "incident_address", "street_name", "cross_street_1", "cross_street_2",
        "intersection_street_1", "intersection_street_2", "landmark", "bbl",
        "community_board", "borough",
    )


def _place_keys(types: dict[str, str], raw: bool = False) -> list[Column]:
    """128 bits that name a place within its borough: the other match attributes and which of them are missing.

    Matching on them spares the attributes themselves the way between tasks.
    ``raw`` takes the attributes from the columns of an extract.
    """
    named = {"board_id": board_id(F.col("community_board")), "zip": F.col("incident_zip")} if raw else {}
    parts = [named.get(c, F.col(c)).cast(types[c]) for c in LOCATION_MATCH_COLUMNS if c != "borough_id"]
    missing = F.concat(*[F.when(p.isNull(), "1").otherwise("0") for p in parts])
    return [F.xxhash64(F.lit(side), missing, *parts).alias(f"__place{side}") for side in (1, 2)]


def _lookup_place(rows: DataFrame, location: DataFrame, borough: DataFrame) -> DataFrame:
    """Replace the place keys of extract rows by ``location_id``."""
    # A missing borough leaves a hash as it is without one, so it only meets a missing one.
    within = [F.xxhash64(f"__place{side}", "borough_id").alias(f"__within{side}") for side in (1, 2)]
    placed = lookup(rows, borough, {"borough": "borough_name"}, "borough_id").select("*", *within).drop("borough_id")
    stored = location.select("location_id", "borough_id", *_place_keys(dict(location.dtypes))).select("location_id", *within)
    matched = lookup(placed, stored, {k: k for k in ("__within1", "__within2")}, "location_id")
    return matched.drop("__place1", "__place2", "__within1", "__within2")


def lookup_location_id(rows: DataFrame, location: DataFrame, borough: DataFrame) -> DataFrame:
    """Add ``location_id``: the greatest stored id equal on all 16 match attributes.

    NULL equals NULL, text is exact and ``location_type`` is ignored.
    """
    return _lookup_place(rows.select("*", *_place_keys(dict(location.dtypes), raw=True)), location, borough)


def with_foreign_keys(
    rows: DataFrame,
    agency: DataFrame,
    borough: DataFrame,
    complaint: DataFrame,
    park: DataFrame,
    location: DataFrame,
) -> DataFrame:
    """Add agency_id, complaint_id, park_id and location_id to extract rows with place keys."""
    out = lookup(rows, agency, {"agency": "agency_code"}, "agency_id")
    out = lookup(out, complaint, {"complaint_type": "complaint_type"}, "complaint_id")
    out = lookup(out, park, {"park_facility_name": "park_facility_name"}, "park_id")
    return _lookup_place(out, location, borough)


def first_copy_per_request(rows: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """One row per unique_key: its first copy in newest-first order, whole or only ``columns``."""
    return latest_per_key(rows, "unique_key", ["created_date"], columns)


def service_request_table(rows: DataFrame, tables: dict[str, DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """One row per request with its four foreign keys and stored column names; none for ``stored`` requests."""
    place = _place_keys(dict(tables["location"].dtypes), raw=True)
    requests = first_copy_per_request(rows, [*REQUEST_COLUMNS, *place])
    if stored is not None:
        # Plain equality finds the requests where the grouping left them; a missing id is compared apart.
        requests = requests.join(stored.select(F.col("request_id").alias("unique_key")), "unique_key", "left_anti")
        if not stored.where(F.col("request_id").isNull()).isEmpty():
            requests = requests.where(F.col("unique_key").isNotNull())
    keyed = with_foreign_keys(
        requests, tables["agency"], tables["borough"], tables["complaint"], tables["park"], tables["location"],
    )
    return keyed.select(
        F.col("unique_key").alias("request_id"),
        F.col("created_date").alias("created_timestamp"),
        F.col("closed_date").alias("closed_timestamp"),
        F.col("resolution_action_updated_date").alias("resolution_action_updated_timestamp"),
        "status",
        F.col("open_data_channel_type").alias("channel"),
        "agency_id", "complaint_id", "location_id", "park_id", "resolution_description",
    )


# Member columns of each operational table, as named in the extract rows.
TABLE_MEMBERS: dict[str, list[str]] = {
    "agency": ["agency"],
    "borough": ["borough"],
    "complaint": ["complaint_type", "descriptor"],
    "park": ["park_facility_name", "park_borough"],
    "location": RAW_LOCATION_COLUMNS,
}
_ALL_MEMBER_COLUMNS = sorted({c for cols in TABLE_MEMBERS.values() for c in cols})


def operational_members(rows: DataFrame) -> dict[str, DataFrame]:
    """Members of the five lookup tables, numbered by first appearance, from one scan.

    Each extract row contributes one entry per table; entries are reduced
    with map-side partial aggregation to (table, member, first appearance),
    written once and numbered by one distributed sort.
    """
    types = dict(rows.dtypes)
    entries = F.array(*[
        F.struct(
            F.lit(table).alias("__table"),
            *[(F.col(c) if c in cols else F.lit(None).cast(types[c])).alias(c) for c in _ALL_MEMBER_COLUMNS],
        )
        for table, cols in TABLE_MEMBERS.items()
    ])
    order = time_key_order(F.col("created_date"), F.col("unique_key"))
    exploded = rows.select(order.alias("__order"), F.explode(entries).alias("m")).select("__order", "m.*")
    members = cut_lineage(
        exploded.groupBy("__table", *_ALL_MEMBER_COLUMNS).agg(F.max("__order").alias("__first"))
    )
    out = number_groups(members, "__table", list(TABLE_MEMBERS), [F.col("__first").desc()], "__id")
    names = rows.groupBy(F.col("agency").alias("__agency")).agg(
        F.max_by("agency_name", newest_first()).alias("agency_name"))
    out["agency"] = out["agency"].join(names, F.col("agency").eqNullSafe(F.col("__agency")), "left").drop("__agency")
    return out


def build_operational(rows: DataFrame) -> dict[str, DataFrame]:
    """All six operational tables of a fresh load, from one member scan.

    ``rows`` is read several times (members, requests), so pass a
    materialised frame.
    """
    m = operational_members(rows)
    tables = {
        "agency": m["agency"].select(
            F.col("__id").alias("agency_id"), F.col("agency").alias("agency_code"), "agency_name"
        ),
        "borough": m["borough"].select(F.col("__id").alias("borough_id"), F.col("borough").alias("borough_name")),
        "complaint": m["complaint"].select(F.col("__id").alias("complaint_id"), "complaint_type", "descriptor"),
        "park": m["park"].select(F.col("__id").alias("park_id"), "park_facility_name", "park_borough"),
    }
    located = with_place_attributes(
        m["location"].withColumnRenamed("__id", "location_id"), tables["borough"], unique_borough=True
    )
    tables["location"] = located.select(
        "location_id", "borough_id", "board_id", "zip", "city", "latitude", "longitude",
        "x_coordinate_state_plane", "y_coordinate_state_plane", "location_type",
        "incident_address", "street_name", "cross_street_1", "cross_street_2",
        "intersection_street_1", "intersection_street_2", "landmark", "bbl",
        "community_board", "borough",
    )
    tables["service_request"] = service_request_table(rows, tables)
    return tables


def unmatched_requests(rows: DataFrame, location: DataFrame, borough: DataFrame) -> DataFrame:
    """The whole rows whose place matches no stored location."""
    return lookup_location_id(rows, location, borough).where(F.col("location_id").isNull()).drop("location_id")


def unmatched_locations(rows: DataFrame, location: DataFrame, borough: DataFrame) -> DataFrame:
    """The place of every request that matches no stored location."""
    return unmatched_requests(rows, location, borough).select(
        "unique_key", "borough", "community_board", "incident_zip", "incident_address",
        "intersection_street_1", "city",
    )


def match_misspelt_addresses(rows: DataFrame, location: DataFrame) -> DataFrame:
    """Add ``stored_address`` and ``errors``: the stored address meant by each ``typed_address``, NULL if none is near."""
    found = closest_texts(rows.select(F.col("typed_address").alias("typed")),
                          location.select(F.col("incident_address").alias("stored")))
    named = found.select(F.col("typed").alias("typed_address"), F.col("stored").alias("stored_address"), "errors")
    return rows.join(named, "typed_address", "left").select(*rows.columns, "stored_address", "errors")


OPERATIONAL_RULES = {
    "agency": TableRules("agency_id", unique=["agency_code"]),
    "borough": TableRules("borough_id", unique=["borough_name"]),
    "complaint": TableRules("complaint_id"),
    "park": TableRules("park_id"),
    "location": TableRules("location_id", foreign_keys={"borough_id": ("borough", "borough_id")}),
    "service_request": TableRules(
        "request_id",
        foreign_keys={
            "agency_id": ("agency", "agency_id"),
            "complaint_id": ("complaint", "complaint_id"),
            "location_id": ("location", "location_id"),
            "park_id": ("park", "park_id"),
        },
    ),
}


def _check(spark: SparkSession, tables: dict[str, DataFrame], names: list[str]) -> None:
    """Raise when the named tables break a key rule; the others serve as parents."""
    assert_no_violations(find_violations(spark, tables, {n: OPERATIONAL_RULES[n] for n in names}))


def _paths(output_dir: str) -> dict[str, str]:
    return {name: operational_path(output_dir, name) for name in schemas.OPERATIONAL_LOAD_ORDER}


def normalize_requests(
    spark: SparkSession, extract_path: str, output_dir: str, mode: str = "overwrite", create: bool = True
) -> DataFrame:
    """Load an extract CSV into six operational tables under ``output_dir``.

    With ``create`` absent tables are made first; without it the load stops,
    naming them.  Keys are checked before anything is written: of the five
    parent tables first, then of the requests.

    ``mode`` is ``overwrite`` (clear all six, then load), ``append`` (add new
    members after the stored ones, see :func:`append_operational`) or
    ``error`` (refuse to load into non-empty tables).  Parent tables are
    written before service_request, and requests whose location lookup missed
    are written to ``unmatched_locations``.  Returns (table_name, rows).
    """
    paths = _paths(output_dir)
    if mode not in ("overwrite", "append", "error"):
        raise ValueError(f"unknown write mode {mode!r}")
    if create:
        catalog.create_tables(spark, paths, schemas.OPERATIONAL_TABLES)
    catalog.require_tables(spark, paths, schemas.OPERATIONAL_TABLES)
    rows = read_extract_csv(spark, extract_path, schemas.record_schema(location_as_text=True))
    if mode == "append":
        return append_operational(spark, rows, output_dir)
    if mode == "error":
        stored = read_operational(spark, output_dir)
        if any(not df.isEmpty() for df in stored.values()):
            raise RuntimeError("operational tables are not empty; use overwrite or append")
    rows = cut_lineage(rows)
    built = build_operational(rows)
    _check(spark, built, [n for n in schemas.OPERATIONAL_LOAD_ORDER if n != "service_request"])
    # A load that stops half-way then leaves no old requests beside new members.
    catalog.truncate_tables(spark, {"service_request": paths["service_request"]}, schemas.OPERATIONAL_TABLES)
    written: dict[str, DataFrame] = {}

    def write(name: str):
        def action():
            catalog.conform(built[name], schemas.OPERATIONAL_TABLES[name]).write.mode("overwrite").parquet(paths[name])
            written[name] = spark.read.schema(schemas.OPERATIONAL_TABLES[name]).parquet(paths[name])

        return action

    # Parents first: the four lookup tables together, then locations (which
    # point at boroughs), then requests (which point at all five).
    run_together(*[write(n) for n in ("agency", "borough", "complaint", "park")])
    run_together(write("location"))
    built["service_request"] = cut_lineage(service_request_table(rows, written))
    _check(spark, {**written, "service_request": built["service_request"]}, ["service_request"])
    run_together(write("service_request"))
    unmatched_locations(rows, written["location"], written["borough"]).write.mode(
        "overwrite"
    ).parquet(f"{output_dir.rstrip('/')}/unmatched_locations.parquet")
    counts = run_together(*[
        (lambda n: lambda: (n, written[n].count()))(name) for name in schemas.OPERATIONAL_LOAD_ORDER
    ])
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _new_members(candidates: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    cond = None
    for c in key:
        part = candidates[c].eqNullSafe(stored[c])
        cond = part if cond is None else cond & part
    return candidates.join(stored.select(*key), cond, "left_anti")


def _max_id(df: DataFrame, id_col: str) -> int:
    top = df.agg(F.max(id_col)).first()[0]
    return -1 if top is None else int(top)


def append_operational(spark: SparkSession, rows: DataFrame, tables_dir: str) -> DataFrame:
    """Append an extract's new members and requests to stored operational tables.

    A member is new when its natural key (NULL equal to NULL, text exact) is
    absent from the stored table; new members are numbered consecutively
    after the highest stored id in first-appearance order.  Stored rows are
    never rewritten, so a re-run, or a restart after a stop, adds nothing
    twice.  Returns (table_name, rows_before, rows_added).
    """
    paths = _paths(tables_dir)
    rows = cut_lineage(rows)
    report = []
    current: dict[str, DataFrame] = {}
    for name in schemas.OPERATIONAL_LOAD_ORDER:
        stored = spark.read.schema(schemas.OPERATIONAL_TABLES[name]).parquet(paths[name])
        before = stored.count()
        id_col = ID_COLUMNS[name]
        base = _max_id(stored, id_col) + 1
        if name == "agency":
            candidates = rows.withColumnRenamed("agency", "agency_code")
            new = _new_members(candidates, stored, ["agency_code"])
            table = agency_table(new.withColumnRenamed("agency_code", "agency"), base)
        elif name == "borough":
            candidates = rows.withColumnRenamed("borough", "borough_name")
            new = _new_members(candidates, stored, ["borough_name"])
            table = borough_table(new.withColumnRenamed("borough_name", "borough"), base)
        elif name in ("complaint", "park"):
            new = _new_members(rows, stored, NATURAL_KEYS[name])
            table = complaint_table(new, base) if name == "complaint" else park_table(new, base)
        elif name == "location":
            placed = with_place_attributes(rows, current["borough"])
            new = _new_members(placed, stored, LOCATION_NATURAL_KEY)
            members = _numbered(new, LOCATION_NATURAL_KEY, "location_id", base)
            table = members
        else:
            table = service_request_table(rows.where(F.col("created_date").isNotNull()), current, stored)
        table = cut_lineage(catalog.conform(table, schemas.OPERATIONAL_TABLES[name]))
        added = table.count()
        if added:
            _check(spark, {**current, name: table}, [name])
            table.write.mode("append").parquet(paths[name])
        current[name] = spark.read.schema(schemas.OPERATIONAL_TABLES[name]).parquet(paths[name])
        report.append((name, before, added))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint")
