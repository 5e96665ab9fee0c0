"""Publish a staged load of the operational tables: all six together, or none.

Each load is copied to a folder of its own and checked there.  Readers follow
the newest line of the ``releases`` log, which is written last, so a load that
stops at any point leaves the published tables as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas
from civicflow.operators.constraints import find_violations
from civicflow.plans.operational import OPERATIONAL_RULES
from civicflow.session import run_together
from civicflow.sources import catalog
from civicflow.sources.tables import operational_path, read_operational

TABLES = ["agency", "complaint", "borough", "park", "location", "service_request"]
RELEASES = "release bigint, folder string, content string"


def _current_release(spark: SparkSession, published_dir: str):
    log = f"{published_dir.rstrip('/')}/releases"
    if not catalog.table_exists(spark, log):
        return None
    return spark.read.schema(RELEASES).parquet(log).orderBy(F.col("release").desc(), "folder").first()


def read_published(spark: SparkSession, published_dir: str) -> dict[str, DataFrame] | None:
    """The six tables in force, all of one load; None before the first."""
    release = _current_release(spark, published_dir)
    return release and read_operational(spark, f"{published_dir.rstrip('/')}/loads/{release.folder}")


def publish_operational(spark: SparkSession, staged_dir: str, published_dir: str) -> DataFrame:
    """Put a staged load in force if all six tables exist and no key rule is broken.

    A missing table stops the job, naming it, before anything is written.  The
    violations found are written beside the load.  A load equal to the one in
    force is not published again.  Returns ``table_name``, ``rows``,
    ``violations`` and ``published`` (the same on every row).
    """
    catalog.require_tables(spark, {n: operational_path(staged_dir, n) for n in TABLES}, schemas.OPERATIONAL_TABLES)
    folder = uuid.uuid4().hex
    load = f"{published_dir.rstrip('/')}/loads/{folder}"
    staged = read_operational(spark, staged_dir)
    run_together(*[(lambda n: lambda: staged[n].write.parquet(operational_path(load, n)))(n) for n in TABLES])

    copied = read_operational(spark, load)
    find_violations(spark, copied, {n: OPERATIONAL_RULES[n] for n in TABLES}).write.parquet(f"{load}/violations")
    violations = {r["table_name"]: r["count"] for r in spark.read.parquet(f"{load}/violations").groupBy("table_name").count().collect()}

    def summary(name: str):
        hashed = F.xxhash64(*copied[name].columns)
        return lambda: copied[name].agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first()

    sums = run_together(*map(summary, TABLES))
    clean, content = not violations, repr([tuple(s) for s in sums])
    now = _current_release(spark, published_dir)
    if clean and (now is None or now.content != content):
        line = ((now.release if now else 0) + 1, folder, content)
        spark.createDataFrame([line], RELEASES).coalesce(1).write.mode("append").parquet(f"{published_dir.rstrip('/')}/releases")
    return spark.createDataFrame(
        [(n, s[0], violations.get(n, 0), clean) for n, s in zip(TABLES, sums)],
        "table_name string, rows bigint, violations bigint, published boolean")
