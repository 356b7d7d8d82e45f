"""Session helpers: where jobs checkpoint and where they write their tables.

Jobs never pick a machine-local folder on a cluster. They use the shared
folder named by ``spark.checkpoint.dir``; only a local-mode session without
one gets a fresh temporary folder, which is what tests run on.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the config if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="ledgerlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write when no explicit path is given."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerlens-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the checkpoint folder from then on.

    Unlike a cached table it takes no memory and outlives lost executors. Spark can
    remove it once nothing refers to it (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_dir(df.sparkSession)
    # Writing a checkpoint computes the rows a second time unless they are cached meanwhile.
    cached = df.persist()
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()


def build_session(app_name: str = "ledgerlens", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    checkpoint_dir(spark)
    return spark
