"""Column lists and Spark schemas of every stored table.

Timestamps are wall-clock values without a zone (``TIMESTAMP_NTZ``); codes
such as zip, bbl and board stay text so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
INT = T.IntegerType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()

LOCATION_STRUCT = T.StructType(
    [
        T.StructField("latitude", DOUBLE),
        T.StructField("longitude", DOUBLE),
        T.StructField("human_address", STRING),
    ]
)

# The 31 fields of a published request record, in the publisher's order.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("unique_key", LONG),
    ("created_date", NTZ),
    ("closed_date", NTZ),
    ("agency", STRING),
    ("agency_name", STRING),
    ("complaint_type", STRING),
    ("descriptor", STRING),
    ("location_type", STRING),
    ("status", STRING),
    ("community_board", STRING),
    ("borough", STRING),
    ("open_data_channel_type", STRING),
    ("park_facility_name", STRING),
    ("park_borough", STRING),
    ("incident_zip", STRING),
    ("incident_address", STRING),
    ("street_name", STRING),
    ("cross_street_1", STRING),
    ("cross_street_2", STRING),
    ("intersection_street_1", STRING),
    ("intersection_street_2", STRING),
    ("city", STRING),
    ("landmark", STRING),
    ("bbl", STRING),
    ("x_coordinate_state_plane", DOUBLE),
    ("y_coordinate_state_plane", DOUBLE),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("location", LOCATION_STRUCT),
    ("resolution_description", STRING),
    ("resolution_action_updated_date", NTZ),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
TIMESTAMP_FIELDS = ["created_date", "closed_date", "resolution_action_updated_date"]
DOUBLE_FIELDS = [n for n, t in RECORD_FIELDS if t == DOUBLE]


def record_schema(location_as_text: bool = False, with_fetched_at: bool = True) -> T.StructType:
    """Schema of a request record; ``location`` as its struct or as JSON text."""
    fields = [
        T.StructField(n, STRING if (n == "location" and location_as_text) else t)
        for n, t in RECORD_FIELDS
    ]
    if with_fetched_at:
        fields.append(T.StructField("fetched_at", NTZ))
    return T.StructType(fields)


# Every field of an API page record arrives as JSON text; location is an object.
PAGE_RECORD_SCHEMA = T.StructType([T.StructField(n, STRING) for n in RECORD_COLUMNS])

API_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", LONG),
        T.StructField("fetched_at", NTZ),
        T.StructField("request_url", STRING),
        T.StructField("http_status", INT),
        T.StructField("body", STRING),
    ]
)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


# Operational (normalised) tables.
AGENCY = _struct([("agency_id", LONG), ("agency_code", STRING), ("agency_name", STRING)])
BOROUGH = _struct([("borough_id", LONG), ("borough_name", STRING)])
COMPLAINT = _struct([("complaint_id", LONG), ("complaint_type", STRING), ("descriptor", STRING)])
PARK = _struct([("park_id", LONG), ("park_facility_name", STRING), ("park_borough", STRING)])
LOCATION = _struct(
    [
        ("location_id", LONG),
        ("borough_id", LONG),
        ("board_id", STRING),
        ("zip", STRING),
        ("city", STRING),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
        ("x_coordinate_state_plane", DOUBLE),
        ("y_coordinate_state_plane", DOUBLE),
        ("location_type", STRING),
        ("incident_address", STRING),
        ("street_name", STRING),
        ("cross_street_1", STRING),
        ("cross_street_2", STRING),
        ("intersection_street_1", STRING),
        ("intersection_street_2", STRING),
        ("landmark", STRING),
        ("bbl", STRING),
    ]
)
SERVICE_REQUEST = _struct(
    [
        ("request_id", LONG),
        ("created_timestamp", NTZ),
        ("closed_timestamp", NTZ),
        ("resolution_action_updated_timestamp", NTZ),
        ("status", STRING),
        ("channel", STRING),
        ("agency_id", LONG),
        ("complaint_id", LONG),
        ("location_id", LONG),
        ("park_id", LONG),
        ("resolution_description", STRING),
    ]
)

OPERATIONAL_TABLES: dict[str, T.StructType] = {
    "agency": AGENCY,
    "borough": BOROUGH,
    "complaint": COMPLAINT,
    "park": PARK,
    "location": LOCATION,
    "service_request": SERVICE_REQUEST,
}
# Parents first, so foreign keys always point at written rows.
OPERATIONAL_LOAD_ORDER = ["agency", "borough", "complaint", "park", "location", "service_request"]

# Star schema.
DIM_DATE = _struct(
    [("date_key", LONG), ("date", DATE), ("year", INT), ("month", INT), ("day", INT),
     ("weekday", INT), ("is_weekend", INT)]
)
DIM_AGENCY = _struct([("agency_key", LONG), ("agency_code", STRING), ("agency_name", STRING)])
DIM_COMPLAINT = _struct([("complaint_key", LONG), ("complaint_type", STRING), ("descriptor", STRING)])
DIM_CHANNEL = _struct([("channel_key", LONG), ("channel_name", STRING)])
DIM_RESOLUTION = _struct([("resolution_key", LONG), ("resolution_type", STRING)])
DIM_LOCATION = _struct(
    [("location_key", LONG), ("location_type", STRING), ("board_id", STRING), ("borough", STRING),
     ("zip", STRING), ("city", STRING)]
)
FACT_SERVICE_REQUEST = _struct(
    [("fact_id", LONG), ("date_key", LONG), ("agency_key", LONG), ("complaint_key", LONG),
     ("location_key", LONG), ("channel_key", LONG), ("resolution_key", LONG),
     ("wait_time_hours", DOUBLE), ("wait_time_days", DOUBLE)]
)
STAR_TABLES: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_agency": DIM_AGENCY,
    "dim_complaint": DIM_COMPLAINT,
    "dim_channel": DIM_CHANNEL,
    "dim_resolution": DIM_RESOLUTION,
    "dim_location": DIM_LOCATION,
    "fact_service_request": FACT_SERVICE_REQUEST,
}
STAR_LOAD_ORDER = list(STAR_TABLES)

# The 30 denormalised request columns, in order.
DENORMALIZED_COLUMNS = [
    "request_id", "created_timestamp", "closed_timestamp", "resolution_action_updated_timestamp",
    "status", "channel", "resolution_description",
    "agency_code", "agency_name", "complaint_type", "complaint_descriptor",
    "board_id", "zip", "city", "latitude", "longitude", "x_coordinate_state_plane",
    "y_coordinate_state_plane", "location_type", "incident_address", "street_name",
    "cross_street_1", "cross_street_2", "intersection_street_1", "intersection_street_2",
    "landmark", "bbl", "borough_name", "park_facility_name", "park_borough",
]

# Cleaned requests: the 30 columns, then derived ones.
CLEANED_SCHEMA = _struct(
    [
        ("request_id", LONG), ("created_timestamp", NTZ), ("closed_timestamp", NTZ),
        ("resolution_action_updated_timestamp", NTZ), ("status", STRING), ("channel", STRING),
        ("resolution_description", STRING), ("agency_code", STRING), ("agency_name", STRING),
        ("complaint_type", STRING), ("complaint_descriptor", STRING), ("board_id", STRING),
        ("zip", STRING), ("city", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
        ("x_coordinate_state_plane", DOUBLE), ("y_coordinate_state_plane", DOUBLE),
        ("location_type", STRING), ("incident_address", STRING), ("street_name", STRING),
        ("cross_street_1", STRING), ("cross_street_2", STRING),
        ("intersection_street_1", STRING), ("intersection_street_2", STRING),
        ("landmark", STRING), ("bbl", STRING), ("borough_name", STRING),
        ("park_facility_name", STRING), ("park_borough", STRING), ("waittime", DOUBLE),
        ("created_year", INT), ("created_month", INT), ("created_day", INT),
        ("created_hour", INT), ("created_weekday", INT), ("closed_year", INT),
        ("closed_month", INT), ("closed_day", INT), ("closed_hour", INT),
        ("closed_weekday", INT), ("has_precise_location", BOOL), ("resolution_type", STRING),
    ]
)

# Category columns that rare-value bucketing rewrites.
CATEGORY_COLUMNS = [
    "agency_code", "agency_name", "complaint_type", "complaint_descriptor", "location_type",
    "board_id", "borough_name", "channel", "park_facility_name", "park_borough", "city",
]
