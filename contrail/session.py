"""Session settings the jobs rely on, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Small jobs, such as writing one report each, that run beside each other.
JOBS_AT_ONCE = 8


# Settings for large runs: adaptive execution re-plans joins and partition counts from measured
# sizes, splits skewed join partitions, and keeps shuffle partitions near the advisory size.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply :data:`CLUSTER_SETTINGS`; ``shuffle_partitions`` is the starting count that adaptive
    execution coalesces (a few times the cluster's cores is a good start)."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))


def use_utc(spark: SparkSession) -> None:
    """All times of the study are UTC; calendar fields follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local session without one gets a
    fresh temporary folder, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for intermediate tables")
    root = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/contrail-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back: later steps neither repeat
    its work nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(job: Callable[[Any], Any], items: Iterable) -> list:
    """``job`` of each item, in order; Spark runs several of these small jobs at the same time."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return list(pool.map(job, items))
