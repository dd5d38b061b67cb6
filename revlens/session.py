"""Session helpers: a configured SparkSession, the shared work folder and
size-checked broadcasts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (games, lexicon) are broadcast only when they have at most
# this many rows; above it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive
    execution (partition coalescing and skew-join splitting), UTC session
    time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName("revlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  A single-machine
    (``local``) session that has none gets a fresh folder of its own; any
    other session without the setting is an error, because a machine-local
    folder would lose data when an executor is lost."""
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    path = tempfile.mkdtemp(prefix="revlens-")
    sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its row count is within
    ``max_rows``; otherwise return it unchanged so Spark plans a shuffle join."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def store_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back: its lineage
    is cut, later readers take only the columns and rows they need, and the loss of
    an executor costs nothing that was written."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
