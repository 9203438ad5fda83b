"""Session helpers: a configured SparkSession and the shared folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "fraudlens", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on (runtime re-planning, partition coalescing, skew joins)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, the same for every application with the setting.

    Tables, ledgers and stream checkpoints live here, so a restarted application finds them again.
    (Spark's own checkpoint folder is a new random folder inside it per application.) On a cluster
    the setting must name shared storage. Only a local-mode session without the setting gets a
    fresh folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="fraudlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder for ``DataFrame.checkpoint`` and return this application's part of it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables that jobs write and read back."""
    return "/".join([shared_dir(spark), "tables", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never-used path under the shared folder for one run's output."""
    return work_path(spark, name, f"run-{uuid.uuid4().hex}")
