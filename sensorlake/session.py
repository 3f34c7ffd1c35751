"""Session helpers: a local session for tests and notebooks, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sensorlake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Output tables of ingest runs and lineage cuts go there, never to a
    machine-local temporary folder.  When the session names none, a folder
    under the session's warehouse directory (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used and set as the checkpoint folder, so
    ``DataFrame.checkpoint()`` agrees with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{base}/_sensorlake_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_run_id() -> str:
    """A unique id for one ingest run."""
    return "run-" + uuid.uuid4().hex[:12]


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> str:
    """A new, empty folder under the shared folder for one run's output tables."""
    return f"{shared_dir(spark)}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"
