"""Integrity checks as queries: primary keys, unique columns, NOT NULL and foreign keys.

Parquet tables do not enforce constraints, so every load runs these checks
before publishing.  Each check returns violation rows
``(table_name, constraint_name, column_name, value)``; no rows means clean.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("constraint_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
])


def _tag(df: DataFrame, table: str, constraint: str, column: str, value) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(constraint).alias("constraint_name"),
        F.lit(column).alias("column_name"),
        value.cast("string").alias("value"),
    )


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """A NULL key (one row) and every key value held by more than one row."""
    nulls = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    return _tag(nulls, table, "primary_key", key, F.lit(None)).unionByName(
        _tag(repeated, table, "primary_key", key, F.col(key))
    )


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Every non-NULL value held by more than one row."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return _tag(repeated, table, "unique", column, F.col(column))


def not_null_violations(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per listed column that holds at least one NULL."""
    if not columns:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in columns])).alias("x")
    ).where("x.n > 0")
    return long.select(
        F.lit(table).alias("table_name"),
        F.lit("not_null").alias("constraint_name"),
        F.col("x.c").alias("column_name"),
        F.lit(None).cast("string").alias("value"),
    )


def foreign_key_violations(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Distinct non-NULL child values with no parent row; NULL keys are allowed."""
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("__v")).distinct()
    orphans = values.join(parent.select(F.col(parent_key).alias("__v")), "__v", "left_anti")
    return _tag(orphans, table, "foreign_key", column, F.col("__v"))


@dataclass
class TableRules:
    """Constraints declared for one table."""

    primary_key: str | None = None
    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    # column -> (parent table, parent key)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)


def find_violations(
    spark: SparkSession, tables: dict[str, DataFrame], rules: dict[str, TableRules]
) -> DataFrame:
    """All violations of ``rules`` over ``tables`` as one DataFrame."""
    parts: list[DataFrame] = []
    for name, rule in rules.items():
        df = tables[name]
        if rule.primary_key:
            parts.append(primary_key_violations(df, name, rule.primary_key))
        for col in rule.unique:
            parts.append(unique_violations(df, name, col))
        if rule.not_null:
            parts.append(not_null_violations(df, name, rule.not_null))
        for col, (parent, key) in rule.foreign_keys.items():
            parts.append(foreign_key_violations(df, name, col, tables[parent], key))
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


class ConstraintViolation(RuntimeError):
    """Raised when a load would publish tables that break their constraints."""


def assert_no_violations(violations: DataFrame, sample: int = 20) -> None:
    """Raise :class:`ConstraintViolation` with a bounded sample when any row exists."""
    found = violations.limit(sample).collect()
    if found:
        lines = ", ".join(
            f"{r.table_name}.{r.column_name} {r.constraint_name}={r.value}" for r in found
        )
        raise ConstraintViolation(f"constraint violations: {lines}")
