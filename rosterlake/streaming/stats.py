"""Stream of scraped statistic cells -> the latest raw value per page, caption and header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import STAT_CELLS
from ..session import fresh_dir
from .latest import run_latest


def latest_stat_values_stream(spark: SparkSession, source: str, out_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (page_url, caption, header), the cell with the latest scraped_at,
    ties to the highest cell_id; captionless cells are dropped."""
    out = run_latest(spark, source, STAT_CELLS.schema, ["page_url", "caption", "header"],
                     ["scraped_at", "cell_id"], ["value"], out_dir, max_files_per_trigger,
                     row_filter=F.col("caption").isNotNull())
    return out.select("page_url", "caption", "header", "value", "scraped_at", "cell_id")


def stream_latest_stat_values(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the folder's ``stat_cells`` files as a stream and keep the latest value per cell name."""
    out_dir = out_dir or fresh_dir(spark, "latest-stat-values")
    return latest_stat_values_stream(spark, f"{folder}/stat_cells*.parquet", out_dir)


LATEST_STAT_VALUES_SQL = """
SELECT page_url, caption, header, value, scraped_at, cell_id FROM (
  SELECT *, row_number() OVER (PARTITION BY page_url, caption, header
                               ORDER BY scraped_at DESC, cell_id DESC) AS rn
  FROM stat_cells WHERE caption IS NOT NULL)
WHERE rn = 1"""
