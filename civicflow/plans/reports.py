"""Wait-time reports over the star schema.

Each report inner-joins the fact to one dimension (facts whose key is NULL
drop out) and returns count, population standard deviation and mean of
``wait_time_hours`` per group.  The combined job computes seven reports from a
single scan of the fact with grouping sets instead of seven scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.stats import approx_quantiles, exact_quantiles, grouped_moments, moment_aggs

MEASURE = "wait_time_hours"


@dataclass(frozen=True)
class Report:
    dimension: str
    key: str
    groups: tuple[str, ...]


REPORTS: dict[str, Report] = {
    "channel_olap": Report("dim_channel", "channel_key", ("channel_name",)),
    "location_type_olap": Report("dim_location", "location_key", ("location_type",)),
    "borough_olap": Report("dim_location", "location_key", ("borough",)),
    "city_olap": Report("dim_location", "location_key", ("city",)),
    "weekday_olap": Report("dim_date", "date_key", ("weekday", "is_weekend")),
    "month_olap": Report("dim_date", "date_key", ("month",)),
    "complaint_olap": Report("dim_complaint", "complaint_key", ("complaint_type",)),
    "resolution_olap": Report("dim_resolution", "resolution_key", ("resolution_type",)),
    "agency_olap": Report("dim_agency", "agency_key", ("agency_code", "agency_name")),
}
STANDARD_REPORTS = [
    "channel_olap", "location_type_olap", "borough_olap", "city_olap",
    "weekday_olap", "month_olap", "complaint_olap",
]


def _facts_with(star: dict[str, DataFrame], report: Report) -> DataFrame:
    fact = star["fact_service_request"].select(report.key, MEASURE)
    dim = star[report.dimension].select(report.key, *report.groups)
    return fact.join(dim, report.key, "inner")


def report(star: dict[str, DataFrame], name: str) -> DataFrame:
    """One report: count, stdev and mean of wait hours, then its group columns."""
    spec = REPORTS[name]
    return grouped_moments(_facts_with(star, spec), list(spec.groups), MEASURE)


def borough_month(star: dict[str, DataFrame]) -> DataFrame:
    """Wait statistics by borough and month of creation together."""
    fact = star["fact_service_request"].select("location_key", "date_key", MEASURE)
    loc = star["dim_location"].select("location_key", "borough")
    date = star["dim_date"].select("date_key", "month")
    joined = fact.join(loc, "location_key").join(date, "date_key")
    return grouped_moments(joined, ["borough", "month"], MEASURE)


def all_reports(star: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """The listed reports (default: the seven standard ones) from one fact scan.

    The fact is left-joined to every needed dimension once, then aggregated
    with one grouping set per report.  A group value is NULL only when the
    fact's key found no member (every grouped dimension column is required or
    only reachable through a complete key), so NULL groups are dropped, which
    gives each report its inner-join semantics.
    """
    names = names or STANDARD_REPORTS
    specs = {n: REPORTS[n] for n in names}
    fact = star["fact_service_request"]
    needed: dict[str, set[str]] = {}
    for spec in specs.values():
        needed.setdefault(spec.dimension, set()).update(spec.groups)
    joined = fact.select(*{s.key for s in specs.values()}, MEASURE)
    for dim_name, cols in needed.items():
        key = next(s.key for s in specs.values() if s.dimension == dim_name)
        dim = star[dim_name].select(key, *sorted(cols))
        joined = joined.join(dim, key, "left")
    group_cols = sorted({c for s in specs.values() for c in s.groups})
    aggregated = joined.groupingSets(
        [[F.col(c) for c in s.groups] for s in specs.values()], *[F.col(c) for c in group_cols]
    ).agg(F.grouping_id(*group_cols).alias("__gid"), *moment_aggs(MEASURE))
    report_name = None
    group_value = None
    for name, spec in specs.items():
        hit = F.col("__gid") == _grouping_id(group_cols, spec.groups)
        value = F.col(spec.groups[0]).cast("string")
        report_name = F.when(hit, F.lit(name)) if report_name is None else report_name.when(hit, F.lit(name))
        group_value = F.when(hit, value) if group_value is None else group_value.when(hit, value)
    weekend = F.lit(None).cast("int")
    if "weekday_olap" in specs:
        weekend_gid = _grouping_id(group_cols, specs["weekday_olap"].groups)
        weekend = F.when(F.col("__gid") == weekend_gid, F.col("is_weekend")).cast("int")
    tagged = aggregated.select(
        report_name.alias("report"),
        group_value.alias("group_value"),
        weekend.alias("is_weekend"),
        "count", "stdev_waittime_hours", "mean_waittime_hours",
    )
    return tagged.where(F.col("group_value").isNotNull())


def _grouping_id(all_cols: list[str], present: tuple[str, ...]) -> int:
    """grouping_id bit pattern: a 1 bit for each column not grouped, first column highest."""
    gid = 0
    for col in all_cols:
        gid = (gid << 1) | (0 if col in present else 1)
    return gid


def wait_quartiles_by_channel(star: dict[str, DataFrame]) -> DataFrame:
    """Exact min, quartiles and max of wait hours per channel."""
    joined = _facts_with(star, REPORTS["channel_olap"])
    return exact_quantiles(joined, ["channel_name"], MEASURE, {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_wait_quantiles(star: dict[str, DataFrame]) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wait hours per complaint type."""
    joined = _facts_with(star, REPORTS["complaint_olap"])
    return approx_quantiles(joined, ["complaint_type"], MEASURE, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


__all__ = ["REPORTS", "report", "all_reports", "borough_month", "moment_aggs"]
