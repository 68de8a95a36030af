"""Session settings the analyses are written for, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the results depend on (zone-free timestamps read as local time) or that keep large
# plans healthy: adaptive execution coalesces shuffles to the advisory partition size (not to many
# tiny tasks), splits skewed join partitions and turns joins whose side proves small at run time
# into broadcast joins.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "innsight", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_folder(spark: SparkSession) -> str:
    """The shared folder for written intermediate and output tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh temporary folder of its own, which is then registered as its checkpoint folder.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="innsight-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, name: str, *parts: object) -> str:
    """A folder below the work folder for the outputs of one job over one source and request.

    The same job finds the same folder again and replaces its outputs; other sources and requests
    have folders of their own.
    """
    key = hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
    return f"{work_folder(spark)}/{name}-{key}"
