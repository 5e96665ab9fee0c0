"""Where tables live: one Parquet folder per table under a base folder.

Operational tables are stored as ``op_<name>.parquet`` and star tables as
``<name>.parquet``, so a folder written by the loaders reads back with the
same functions as a published one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPERATIONAL_PREFIX = "op_"
LANDED_RECORDS = "request_records"
API_PAGES = "api_pages"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def operational_path(base_dir: str, name: str) -> str:
    return table_path(base_dir, OPERATIONAL_PREFIX + name)


def declared_schema(name: str):
    """The declared schema of a stored table, or None for an unknown name.

    Reading with it skips Parquet footer inference (one Spark job per table).
    """
    from civicflow import schemas

    if name == LANDED_RECORDS:
        return schemas.record_schema()
    if name == API_PAGES:
        return schemas.API_PAGE_SCHEMA
    if name.startswith(OPERATIONAL_PREFIX):
        return schemas.OPERATIONAL_TABLES.get(name[len(OPERATIONAL_PREFIX):])
    return schemas.STAR_TABLES.get(name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    schema = declared_schema(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_operational(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The six operational tables keyed by their unprefixed names."""
    from civicflow.schemas import OPERATIONAL_TABLES

    return {name: read_table(spark, base_dir, OPERATIONAL_PREFIX + name) for name in OPERATIONAL_TABLES}


def read_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    from civicflow.schemas import STAR_TABLES

    return {name: read_table(spark, base_dir, name) for name in STAR_TABLES}


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed request records (every landed copy)."""
    return read_table(spark, base_dir, LANDED_RECORDS)


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw API pages with their declared schema."""
    return read_table(spark, base_dir, API_PAGES)
