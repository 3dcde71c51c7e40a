"""Session settings and the shared folder that jobs write their tables under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew
# splitting, and dynamic partition overwrite for partition-level rewrites.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# How much of a table one task reads. The shop's rows are short and its keys compress
# to a tenth, so Spark's usual sizes would have a task sort and sum up gigabytes.
TASK_SIZES: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Tables by date have thousands of small files. Spark counts each as 4 MB by default, which would put four in a task.
    "spark.sql.files.openCostInBytes": "256k",
    # Shuffled rows are dealt finely and then joined up to the size above, so that what one
    # task holds doesn't grow with the tables (up to 16 GB a shuffle; set more beyond that).
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    # Tables by date have thousands of folders. Listing each in a task of its own takes longer than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "48",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above; ``conf`` wins over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the settings whose values change results (time zone, overwrite mode).

    Task sizes are set too, unless the session has its own.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"


def run_schema_name(prefix: str = "lake") -> str:
    """A unique catalog schema name for one job run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
