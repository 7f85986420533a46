"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "payrisk") -> SparkSession:
    """Return a session with the settings the jobs expect.

    Times are interpreted in UTC, adaptive execution re-plans joins and
    coalesces small shuffle partitions, and skewed join partitions are split.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All dates and hours in this library are UTC dates and hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for outputs, checkpoints and saved models.

    It is the folder the cluster names in ``spark.checkpoint.dir``, which
    stays the same across applications (Spark's own checkpoint folder adds
    a per-application suffix).  Without that setting, the checkpoint folder
    set on the context is used; only when neither exists (local runs and
    tests) a fresh temporary folder is created and set.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payrisk-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base}/payrisk-out/{name}-{uuid.uuid4().hex[:12]}"
