"""Parquet table folders: the scrape snapshot and the warehouse.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
A warehouse ``wh`` is a dict of table name -> DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..schema import SPECS, WAREHOUSE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def read_table_if_any(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """As ``read_table``, or None where the folder has no such table."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven warehouse tables of a folder."""
    return read_tables(spark, folder, [spec.name for spec in WAREHOUSE])


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write one table as Parquet; by default refuse to replace an existing one."""
    path = table_path(folder, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], folder: str, mode: str = "errorifexists",
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write several tables into a new folder; returns name -> path."""
    partition_by = partition_by or {}
    return {name: write_table(df, folder, name, mode, partition_by.get(name))
            for name, df in tables.items()}


def conform_to_schema(df: DataFrame, name: str, renames: dict[str, str] | None = None,
                      constants: dict[str, object] | None = None) -> DataFrame:
    """Rename columns, add constants, keep only the table's columns.

    Raises when a natural-key column of the table is missing after renaming,
    since such rows could never be matched on load.
    """
    from pyspark.sql import functions as F

    spec = SPECS[name]
    if renames:
        df = df.withColumnsRenamed(renames)
    for col, value in (constants or {}).items():
        df = df.withColumn(col, F.lit(value))
    missing = [k for k in spec.natural_key if k not in df.columns and k != spec.surrogate_key]
    if missing:
        raise ValueError(f"{name}: key columns missing: {missing}")
    return conform(df, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns in declared order, cast to declared types.

    A declared column missing from ``df`` becomes a typed NULL, so a batch
    that lacks optional columns can still be appended.
    """
    from pyspark.sql import functions as F

    spec = SPECS[name]
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ])
