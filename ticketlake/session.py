"""Session helpers: recommended settings and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC clock, no UI)."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and cut lineage only below this folder, so
    they survive the loss of an executor. Raises when the session names none.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a fresh local folder; a cluster must name a shared one.
        directory = tempfile.mkdtemp(prefix="ticketlake-checkpoint-")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ticketlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, purpose: str):
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts lineage (and planning cost) at a durable location that survives the
    loss of executors; used between the stages of multi-step jobs.
    """
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
