"""Spark session helpers: UTC time, adaptive execution and a shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in the package relies on. Time is computed in UTC; AQE
# coalesces small shuffle partitions, splits skewed join partitions and turns
# sort-merge joins into broadcast joins once a side is measured to be small.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}

# What one task takes at most from an exchange and from files while a batch is stored. The
# second is larger as it also counts the opening of each file. Stored rows are dealt out by
# month or bucket, and a task that reads much of one month hands all of it on to one other.
STORING_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 ** 2,
    "spark.sql.files.maxPartitionBytes": 32 * 1024 ** 2,
}


def build_session(app_name: str = "deskpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All day, week and month boundaries in the package are UTC boundaries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def storing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let larger batches take more tasks and not larger ones. Settings that ask for
    still smaller tasks stay, and all are as before at the end."""
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    before = {key: spark.conf.get(key) for key in STORING_TASKS}
    try:
        for key, most in STORING_TASKS.items():
            spark.conf.set(key, str(min(most, size(before[key]))))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    one set on the SparkContext). Only a local-mode session without one gets
    a fresh folder of its own, so that tests and notebooks work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskpulse-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored_folder(spark: SparkSession, name: str, source: str) -> str:
    """The same folder in every run for one job over one data folder.

    It lies directly in the configured ``spark.checkpoint.dir``, as the
    context's own checkpoint folder is a new one for every application."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or work_root(spark)
    return f"{base.rstrip('/')}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
