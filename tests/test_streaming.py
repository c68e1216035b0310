import os

from pyspark.sql import functions as F

from rosterlake.streaming import pages, stats

from .oracle import assert_matches_sql


def _split_into_files(spark, folder, table, target, parts, seed):
    """Write a table as several files in shuffled order, made for the stream to read."""
    df = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("_r", F.rand(seed))
    df.repartitionByRange(parts, "_r").drop("_r").write.parquet(target)
    return sorted(f for f in os.listdir(target) if f.endswith(".parquet"))


def test_current_pages_restart_matches_batch(spark, data_dir, scratch):
    src = os.path.join(scratch, "all")
    files = _split_into_files(spark, data_dir, "site_pages", src, 4, 7)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(src, f), os.path.join(feed, f))
    pages.current_pages_stream(spark, feed, out, max_files_per_trigger=1)
    for f in files[half:]:
        os.link(os.path.join(src, f), os.path.join(feed, f))
    result = pages.current_pages_stream(spark, feed, out, max_files_per_trigger=1)
    assert_matches_sql(result, data_dir, pages.CURRENT_PAGES_SQL)


def test_latest_stat_values_restart_matches_batch(spark, data_dir, scratch):
    src = os.path.join(scratch, "all")
    files = _split_into_files(spark, data_dir, "stat_cells", src, 3, 11)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")
    os.link(os.path.join(src, files[0]), os.path.join(feed, files[0]))
    stats.latest_stat_values_stream(spark, feed, out)
    for f in files[1:]:
        os.link(os.path.join(src, f), os.path.join(feed, f))
    result = stats.latest_stat_values_stream(spark, feed, out)
    assert_matches_sql(result, data_dir, stats.LATEST_STAT_VALUES_SQL)


def test_stream_jobs_match_sql(spark, data_dir):
    assert_matches_sql(pages.stream_current_pages(spark, data_dir), data_dir, pages.CURRENT_PAGES_SQL)
    assert_matches_sql(stats.stream_latest_stat_values(spark, data_dir), data_dir, stats.LATEST_STAT_VALUES_SQL)


def test_stream_job_reads_a_table_of_several_files(spark, data_dir, scratch):
    _split_into_files(spark, data_dir, "site_pages", os.path.join(scratch, "site_pages.parquet"), 3, 5)
    assert_matches_sql(pages.stream_current_pages(spark, scratch), data_dir, pages.CURRENT_PAGES_SQL)
