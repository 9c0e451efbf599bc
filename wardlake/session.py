"""Session construction and the folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Setting that names where jobs write their result tables.
OUTPUT_DIR_KEY = "spark.wardlake.output.dir"

#: Session settings the library is tuned for (AQE on, UTC wall clock).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wardlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error if none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
    return found


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables: the output setting, else the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/wardlake"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of a job (results are never written over inputs)."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str) -> str:
    """The fixed folder of a job whose reruns overwrite their previous result."""
    return f"{output_root(spark)}/{job}"
