"""Session helpers: a tuned local session for tests and command-line runs, and the shared
work folder that jobs use to cut lineage and stage written tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, app: str = "marketlens") -> SparkSession:
    """A local session with AQE on, the UI off and UTC as the session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is read from ``spark.checkpoint.dir``. Only a local session may fall back to a folder
    under the system temporary directory; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile
    path = tempfile.mkdtemp(prefix="marketlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "marketlens", purpose, uuid.uuid4().hex)


@contextmanager
def kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Checkpoints written and tables cached herein tell later joins by which column they are dealt.

    Adaptive plans don't tell, so that such a join would move all rows again."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
