"""Scope and validity filters for request records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.text import MISSING_VALUE_TOKENS
from civicflow.functions.time import ntz_literal

DEFAULT_AGENCY = "NYPD"
DEFAULT_STATUS = "Closed"
DEFAULT_DATE_MAX = "2026-01-01T00:00:00"


def in_scope(
    agency: str = DEFAULT_AGENCY,
    status: str = DEFAULT_STATUS,
    date_max: str | _dt.datetime = DEFAULT_DATE_MAX,
    created: str = "created_date",
) -> Column:
    """Exact agency and status, created strictly before ``date_max``; NULLs fail."""
    cond = (
        (F.col("agency") == F.lit(agency))
        & (F.col("status") == F.lit(status))
        & (F.col(created) < ntz_literal(date_max))
    )
    return F.coalesce(cond, F.lit(False))


def filter_scope(
    df: DataFrame,
    agency: str = DEFAULT_AGENCY,
    status: str = DEFAULT_STATUS,
    date_max: str | _dt.datetime = DEFAULT_DATE_MAX,
) -> DataFrame:
    """Rows of one agency and status created before a cut-off; columns unchanged."""
    return df.where(in_scope(agency, status, date_max))


def valid_wait(created: str, closed: str) -> Column:
    """Closing present and not before creation (a zero wait is valid)."""
    return F.coalesce(F.col(closed) >= F.col(created), F.lit(False))


def rejection_reason(
    agency: str = DEFAULT_AGENCY,
    status: str = DEFAULT_STATUS,
    date_max: str | _dt.datetime = DEFAULT_DATE_MAX,
) -> Column:
    """The first failing check of a record, or NULL when it passes all of them."""
    resolution = F.col("resolution_description")
    return (
        F.when(~in_scope(agency, status, date_max), F.lit("out_of_scope"))
        .when(F.col("closed_date").isNull(), F.lit("missing_closed_date"))
        .when(F.col("closed_date") < F.col("created_date"), F.lit("negative_wait"))
        .when(resolution.isNull() | resolution.isin(MISSING_VALUE_TOKENS), F.lit("missing_resolution"))
    )
