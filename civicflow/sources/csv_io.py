"""Headed CSV extracts that round-trip exactly.

Values keep leading and trailing blanks, commas, quotes, line breaks and
non-ASCII text; timestamps keep microseconds; codes stay text.  ``location``
is written as JSON text of its struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.text import MISSING_VALUE_TOKENS, missing_to_null

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


#: Rows of one compressed file at most.  A quoted line break may stand anywhere, so one task reads a whole file.
ROWS_PER_FILE = 500_000


def _flatten(df: DataFrame) -> DataFrame:
    """Struct, array and map columns become JSON text; others are unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compressed: bool = False) -> None:
    """Write ``df`` as a headed CSV folder; the first line of each file holds the names.

    ``compressed`` files (gzip) suit a folder that the next load reads.
    """
    packing = {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_FILE} if compressed else {}
    _flatten(df).write.mode(mode).options(**CSV_OPTIONS, **packing).csv(path)


def csv_schema(schema: T.StructType) -> T.StructType:
    """The schema a CSV copy of ``schema`` reads back with (nested values as text)."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else f.dataType)
        for f in schema.fields
    ])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: list[str] | None = None,
) -> DataFrame:
    """Read a headed CSV folder with explicit types.

    With ``missing_tokens`` (the default list when ``None`` is given through
    :func:`read_extract_csv`) a text value equal to a token becomes NULL.
    """
    df = spark.read.schema(csv_schema(schema)).options(**CSV_OPTIONS).csv(path)
    if missing_tokens is None:
        return df
    return as_missing(df, missing_tokens)


def as_missing(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Text values equal to a missing-value token become NULL; other columns unchanged."""
    tokens = MISSING_VALUE_TOKENS if tokens is None else tokens
    cols = [
        missing_to_null(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_extract_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract CSV the way the loaders expect: typed, with missing-value tokens."""
    return read_csv(spark, path, schema, MISSING_VALUE_TOKENS)


def csv_equivalent(df: DataFrame) -> DataFrame:
    """The rows a CSV round trip of ``df`` reads back, computed without the I/O."""
    return as_missing(_flatten(df))
