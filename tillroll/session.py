"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock times, ANSI arithmetic (overflow raises
# instead of wrapping) and adaptive execution for runtime join and skew handling.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session.

    Python code that runs inside tasks (Arrow-batched operators, the paged source) is
    shipped by value, so executors need no installed copy of this package.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    import tillroll
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tillroll)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut and intermediate tables are written only under this folder, which on a
    cluster must be shared storage that survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session without a checkpoint folder gets a scratch one of its own.
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root for one run's lake and tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not depend on each other at the same time, and return their results in order.

    While one plans a query or waits for its last tasks, the others use the free cores. All steps are over when
    this returns; if some failed, the first of them in the order given is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame once under the checkpoint root and return the stored table.

    Cuts lineage as ``checkpoint()`` does, but keeps column statistics and column pruning for
    the plans built on top.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
