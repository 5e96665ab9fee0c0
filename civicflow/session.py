"""Session helpers: shared work folders and lineage cuts.

Jobs that must write intermediate tables or cut a long lineage use a folder
under the cluster's checkpoint directory (``spark.checkpoint.dir``), which on
a cluster is shared storage every executor can reach.  The setting is read
from the session; only a local-mode session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Makes Spark delete the shuffle files of a query as soon as it has ended.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_planning = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicflow-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder for one run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/civicflow-work/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint directory and return it.

    The result survives the loss of any executor and has a short plan, so
    several consumers can read it without recomputing its inputs.  Shuffle
    files behind it are of no more use then, so the disks get them back at once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _planning:  # the plan keeps the setting it was made under
        before = spark.conf.get(RELEASE_SHUFFLES)
        spark.conf.set(RELEASE_SHUFFLES, "true")
        planned = df.select("*")
        spark.conf.set(RELEASE_SHUFFLES, before)
    return planned.checkpoint(eager=True)


def stored_by(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to a fresh folder, split by ``column``, and return it as read from there.

    A filter on ``column`` reads only its part, and Spark knows that part's
    size in bytes when it chooses how to join.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "stored")
    df.write.partitionBy(column).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it as read from there, so that Spark knows its size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(*actions):
    """Run independent Spark actions (writes, counts) as concurrent jobs.

    Spark schedules jobs submitted from several threads side by side, so
    small independent writes share the cluster instead of queueing.  Returns
    the results in order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
