"""Spark session defaults and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never loses a written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages can be large; smaller Arrow batches bound the memory of
    # the HTML step in each Python worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rosterlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Read from ``spark.checkpoint.dir``; raise when the session names none,
    since a machine-local fallback would not survive executor loss.
    """
    named, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if not (named or current):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not current:
        spark.sparkContext.setCheckpointDir(named)
    return (named or current).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table written below the shared work folder and read back, so that steps that share it don't compute it again."""
    path = fresh_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
