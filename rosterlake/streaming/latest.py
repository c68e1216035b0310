"""Keep the latest row per key of a file stream.

Each micro-batch is reduced to its latest row per key, the maximum of a struct
led by the ordering columns, and written under ``batch_id=N`` with overwrite,
so a retried batch replaces its own output instead of doubling it. The final
table is the latest row per key over all batches, so an older row arriving
late never replaces a newer one. The checkpoint folder holds the offsets; a
restarted query resumes where it stopped. No row is held as streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order``."""
    best = F.max(F.struct(*order, *payload)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]])


def run_latest(spark: SparkSession, source: str, schema: T.StructType, keys: Sequence[str],
               order: Sequence[str], payload: Sequence[str], out_dir: str,
               max_files_per_trigger: int | None = None, row_filter=None) -> DataFrame:
    """Run the stream over all files now available in ``source`` and return the
    final latest-row table. ``source`` is a folder of Parquet files or a pattern
    that names such folders or files. Re-running with the same ``out_dir``
    resumes from its checkpoint and picks up only new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if row_filter is not None:
        stream = stream.filter(row_filter)
    updates = f"{out_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, keys, order, payload).write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    query = (stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_per_key(spark.read.schema(schema).parquet(updates), keys, order, payload)
