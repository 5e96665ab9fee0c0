"""Creating, checking and clearing the tables of a schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    """True when a Parquet table is stored at ``path``.

    Without ``schema`` the footer is read, proving the table is readable;
    with it only the path is resolved, which needs no Spark job.
    """
    try:
        if schema is None:
            spark.read.parquet(path).schema
        else:
            spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def check_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, present, all_present) for each expected table."""
    present = {name: table_exists(spark, p) for name, p in paths.items()}
    everything = all(present.values())
    rows = [(name, ok, everything) for name, ok in present.items()]
    return spark.createDataFrame(rows, "table_name string, present boolean, all_present boolean")


class MissingTables(RuntimeError):
    """Raised when a load finds expected tables absent."""


def require_tables(
    spark: SparkSession, paths: dict[str, str], schemas: dict[str, T.StructType] | None = None
) -> None:
    """Raise :class:`MissingTables` naming every expected table that is absent."""
    schemas = schemas or {}
    missing = [name for name, p in paths.items() if not table_exists(spark, p, schemas.get(name))]
    if missing:
        raise MissingTables(f"missing tables: {', '.join(missing)}")


def create_tables(spark: SparkSession, paths: dict[str, str], schemas: dict[str, T.StructType]) -> None:
    """Create every absent table as an empty Parquet table with its schema."""
    from civicflow.session import run_together

    absent = [name for name, path in paths.items() if not table_exists(spark, path, schemas[name])]
    run_together(*[
        (lambda n: lambda: spark.createDataFrame([], schemas[n]).write.mode("ignore").parquet(paths[n]))(name)
        for name in absent
    ])


def truncate_tables(spark: SparkSession, paths: dict[str, str], schemas: dict[str, T.StructType]) -> None:
    """Empty every table, keeping its schema."""
    for name, path in paths.items():
        spark.createDataFrame([], schemas[name]).write.mode("overwrite").parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to exactly the columns and types of ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
