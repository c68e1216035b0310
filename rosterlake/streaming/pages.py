"""Stream of stored pages -> the current copy of every url."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import SITE_PAGES
from ..session import fresh_dir
from .latest import run_latest


def current_pages_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per url, the row with the latest fetched_at, ties to the highest page_id,
    whatever its status or body."""
    out = run_latest(spark, source, SITE_PAGES.schema, ["url"], ["fetched_at", "page_id"],
                     ["http_status", "html"], out_dir, max_files_per_trigger)
    return out.select("url", "page_id", "fetched_at", "http_status", "html")


def stream_current_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the folder's ``site_pages`` files as a stream and keep each url's current copy."""
    out_dir = out_dir or fresh_dir(spark, "current-pages")
    return current_pages_stream(spark, f"{folder}/site_pages*.parquet", out_dir)


CURRENT_PAGES_SQL = """
SELECT url, page_id, fetched_at, http_status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM site_pages)
WHERE rn = 1"""
