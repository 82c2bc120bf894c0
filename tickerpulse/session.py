"""Spark session helpers.

Jobs never read the wall clock and never pick a machine-local scratch folder on
their own: anything they persist (stream checkpoints, staged tables) goes under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tickerpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC session zone, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               # checkpoint files of materialised tables are removed once unreferenced
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_work_root(spark: SparkSession) -> str:
    """The shared work folder, creating a fresh one only for a local-mode session.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a
    local-mode session (one machine, where a local folder is the shared
    folder) without one gets a new temporary folder as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        return shared_work_root(spark)
    import tempfile
    root = tempfile.mkdtemp(prefix="tickerpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df):
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used for small aggregated tables that a job reads several times, so the
    expensive scan and rule matching behind them run once, and so that a lost
    executor does not force recomputation from the raw input.
    """
    ensure_work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).
    Raises when neither is set, so a job never silently falls back to a local
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that checkpoint or stage tables")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared work root."""
    return f"{ensure_work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
