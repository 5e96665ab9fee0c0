"""Publishing a staged load: refused, repeated and stopped at every write."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from civicflow.plans.publishing import TABLES, publish_operational, read_published
from civicflow.sources.catalog import MissingTables
from civicflow.sources.tables import operational_path, read_operational


@pytest.fixture()
def staged(spark, small_dir, scratch):
    """Stage a load with only ``n`` of the requests, and optionally one that points nowhere."""
    def stage(n, broken=False):
        folder = f"{scratch}/staged-{n}-{broken}"
        for name, df in read_operational(spark, small_dir).items():
            if name == "service_request":
                df = df.orderBy("request_id").limit(n)
                df = df.withColumn("park_id", F.lit(10**9).cast("long")) if broken else df
            df.write.parquet(operational_path(folder, name))
        return folder
    return stage


def requests(spark, published):
    tables = read_published(spark, published)
    return tables and tables["service_request"].count()


def test_only_clean_complete_loads_are_published(spark, staged, scratch):
    published = f"{scratch}/published"
    assert read_published(spark, published) is None
    first = publish_operational(spark, staged(40), published).collect()
    assert [r["table_name"] for r in first] == TABLES
    assert {r["published"] for r in first} == {True} and first[-1]["rows"] == 40
    broken = publish_operational(spark, staged(30, True), published).collect()
    assert {r["published"] for r in broken} == {False} and [r["violations"] for r in broken] == [0, 0, 0, 0, 0, 1]
    assert requests(spark, published) == 40
    last = staged(20)
    publish_operational(spark, last, published)
    publish_operational(spark, last, published)
    assert requests(spark, published) == 20
    assert spark.read.parquet(f"{published}/releases").count() == 2
    os.rename(operational_path(last, "park"), f"{scratch}/elsewhere")
    with pytest.raises(MissingTables, match="park"):
        publish_operational(spark, last, published)


def test_a_stop_at_any_write_leaves_the_old_tables(spark, staged, scratch, monkeypatch):
    published, new = f"{scratch}/published", staged(25)
    publish_operational(spark, staged(50), published)
    real, left = DataFrameWriter.parquet, [0]

    def write(self, *args, **kwargs):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("stopped")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    for writes in range(8):  # six tables, the violations, the line that puts the load in force
        left[0] = writes
        with pytest.raises(RuntimeError, match="stopped"):
            publish_operational(spark, new, published)
        assert requests(spark, published) == 50
    left[0] = 8
    publish_operational(spark, new, published)
    assert requests(spark, published) == 25
