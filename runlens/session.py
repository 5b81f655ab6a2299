"""Session helpers: building a session for scripts and tests, and finding the
shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "runlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create or return a session with the settings every job assumes.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; UTC keeps day and hour boundaries fixed. The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder the session names in ``spark.checkpoint.dir``. When the
    setting is missing and the session runs in local mode (tests, a laptop),
    a fresh local folder is made and set; on a cluster a missing setting is
    an error, because a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder before running jobs that write"
        )
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    local = tempfile.mkdtemp(prefix="runlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/runlens/{job}-{uuid.uuid4().hex[:12]}"
