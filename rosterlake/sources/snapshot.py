"""Scrape snapshots: extracted datasets saved as Parquet so extraction and
loading run separately. Fact-like datasets are partitioned by season, and
reads use the declared schema, so no inference runs and types stay fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import SPECS

PARTITIONS = {"roster_rows": ["year"], "stat_cells": [], "site_pages": []}


def write_snapshot(tables: dict[str, DataFrame], folder: str,
                   partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each dataset to ``<folder>/<name>``; refuses to replace an existing one."""
    partition_by = PARTITIONS if partition_by is None else partition_by
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        writer = df.write.mode("errorifexists")
        cols = partition_by.get(name) or []
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        paths[name] = path
    return paths


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one dataset with its declared schema, columns in declared order."""
    spec = SPECS[name]
    df = spark.read.schema(spec.schema).parquet(f"{folder.rstrip('/')}/{name}")
    return df.select([F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def read_snapshot(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_snapshot_table(spark, folder, n) for n in names}
