"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the context). When the
    session has none, a folder under the session's warehouse directory is set, which is a
    shared location on a cluster, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_lakeaudit_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new shared work folder and read it back.

    What is used several times is then computed once, and joins start from a plain scan, which
    adaptive execution can split when a key is hot.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(label: str) -> str:
    """A table name that does not clash with other runs."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are returned unchanged, so the
    join falls back to a shuffled join (and adaptive execution may still pick a broadcast from
    runtime statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    Used before CPU-heavy per-row work (SQL text analysis) on inputs that are small on disk
    but expensive per row; inputs that already have enough partitions are left as they are.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
