"""Warehouse access beyond Parquet folders: catalog tables, JDBC and SQL.

A warehouse kept in a relational database is read with Spark's JDBC source,
split on a numeric column so the scan runs in parallel; results can be
written back with ``write_jdbc``. SQL runs over the tables registered as
temporary views.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog."""
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Bulk-write rows to a database table in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def run_query(spark: SparkSession, tables: dict[str, DataFrame], sql_or_path: str,
              args: dict[str, object] | None = None) -> DataFrame:
    """Run a SQL string, or the text of a ``.sql`` file, over the given tables.

    Each table is registered as a temporary view under its name; ``args``
    binds named parameters (``:name``) without pasting values into the text.
    """
    text = sql_or_path
    if sql_or_path.endswith(".sql") and os.path.exists(sql_or_path):
        with open(sql_or_path, encoding="utf-8") as handle:
            text = handle.read()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args)
