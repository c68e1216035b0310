"""Page extraction jobs over a folder holding ``site_pages`` and ``roster_rows``.

Each job takes (spark, folder) and returns a DataFrame. Jobs with an output
step write under a new folder in the session's shared work folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, extract
from ..schema import STAT_MEASURES
from ..session import fresh_dir
from ..sources import metadata
from ..sources.tables import read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_pages")


def extract_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_seasons(_pages(spark, folder))


def extract_conferences(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_conferences(_pages(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_links(_pages(spark, folder))


def extract_teams(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_teams(_pages(spark, folder))


def extract_team_records(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_team_records(_pages(spark, folder))


def extract_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_rosters(_pages(spark, folder))


def extract_stat_cells(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_stat_cells(_pages(spark, folder))


def extract_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_image_urls(_pages(spark, folder))


def resolve_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Status of every wanted player link; writes the re-fetch list of urls not ok."""
    out_dir = out_dir or fresh_dir(spark, "resolve-pages")
    resolved = extract.resolve_pages(read_table(spark, folder, "roster_rows"), _pages(spark, folder))
    resolved.write.parquet(f"{out_dir}/resolved.parquet")
    resolved = spark.read.parquet(f"{out_dir}/resolved.parquet")
    resolved.filter(F.col("status") != "ok").select("url", "status").write.parquet(f"{out_dir}/refetch.parquet")
    return resolved


def extract_team_seasons(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Memberships per season, conference and team with links and record.

    Writes the memberships into a snapshot folder partitioned by season, and
    the list of team pages that are missing or unusable; returns the
    memberships read back.
    """
    out_dir = out_dir or fresh_dir(spark, "team-seasons")
    pages = _pages(spark, folder)
    seasons = extract.team_seasons(pages)
    path = f"{out_dir}/memberships"
    seasons.write.partitionBy("year").parquet(path)
    written = spark.read.schema(seasons.schema).parquet(path).select(
        "year", "conference_name", "team_name", "index_url", "roster_url", "games_won", "games_lost")
    extract.team_season_pages(written, pages).write.parquet(f"{out_dir}/missing_team_pages.parquet")
    return written


def write_team_metadata(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per season, written as one text line each; returns (year, doc).

    Memberships without a conference or team name are listed in ``<out_dir>/unnamed.parquet``.
    """
    out_dir = out_dir or fresh_dir(spark, "team-metadata")
    extract.team_seasons(_pages(spark, folder)).write.parquet(f"{out_dir}/team_seasons.parquet")  # parsed once
    memberships = read_table(spark, out_dir, "team_seasons")
    metadata.unnamed(memberships).write.parquet(f"{out_dir}/unnamed.parquet")
    path = metadata.write_team_metadata(memberships, f"{out_dir}/docs")
    return metadata.doc_years(spark.read.text(path))


def in_page_order(cells: DataFrame) -> DataFrame:
    """Cells of extracted pages in the columns of ``stat_cells``, in the order in which they stand."""
    return cells.select(
        "page_url", "caption", "header", "value",
        F.lit(None).cast("timestamp").alias("scraped_at"),
        (F.shiftleft(F.col("table_ordinal").cast("bigint"), 32) + F.col("cell_ordinal")).alias("cell_pos"),
        F.lit(0).cast("bigint").alias("cell_id"))


def assemble_player_seasons(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per roster entry: roster cells, season, team, player link and
    all statistics of the linked player page (NULL without a link or page). The
    last cell of a name counts; other_stats holds numbers without a column, sorted by name.

    What the pages hold is written under ``out_dir`` first, so each is parsed once.
    """
    crawl = extract.save_crawl(_pages(spark, folder), f"{out_dir or fresh_dir(spark, 'player-seasons')}/crawl")
    rosters = extract.crawled_rosters(crawl["rosters"], crawl["teams"])
    stats = clean.pivot_stats(in_page_order(crawl["stat_cells"]), STAT_MEASURES, others="other_stats").withColumnRenamed("page_url", "player_url")
    rows = rosters.withColumn(
        "year", F.coalesce(F.col("year"), F.regexp_extract("page_url", r"^/([0-9]+)/", 1).try_cast("int")))
    return (rows.join(stats, "player_url", "left")
            .select("year", "team_name", "ordinal", "number", "player_name", "position_name", "year_in_school",
                    "height", "weight", "player_hometown", "last_school", F.col("player_url").alias("url"),
                    *STAT_MEASURES, "other_stats"))


def statistic_field_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Which statistics the stored player pages carry per season, and which of them the warehouse has no column for."""
    known = read_table(spark, folder, "stat_fact").columns
    return extract.statistic_fields(extract.extract_stat_cells(_pages(spark, folder)), known)


def stat_coverage_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and position: roster entries, how many link a player page,
    how many of those pages are usable now, and how many have statistic cells.

    Sizes the re-fetch work of a scrape: entries whose page is linked but not
    usable, or usable but without statistics, are the ones to fetch again.
    Positions are compared trimmed and upper-cased.
    """
    rows = read_table(spark, folder, "roster_rows").distinct()
    status = extract.resolve_pages(rows, _pages(spark, folder)).select("url", "status")
    with_cells = read_table(spark, folder, "stat_cells").select(F.col("page_url").alias("url")).distinct() \
        .withColumn("has_cells", F.lit(True))
    joined = (rows.select("year", F.upper(F.trim("position_name")).alias("position_name"), "url")
              .join(status, "url", "left").join(with_cells, "url", "left"))
    return (joined.groupBy("year", "position_name")
            .agg(F.count(F.lit(1)).alias("entries"), F.count("url").alias("linked"),
                 F.count_if(F.col("status") == "ok").alias("usable"),
                 F.count_if(F.col("has_cells")).alias("with_stats"))
            .select("year", "position_name", *[F.col(c).cast("bigint") for c in
                                                ("entries", "linked", "usable", "with_stats")]))


STAT_COVERAGE_BY_SEASON_SQL = """
WITH rows AS (SELECT DISTINCT * FROM roster_rows),
cur AS (SELECT url, CASE WHEN http_status = 200 AND html IS NOT NULL AND length(html) > 0 THEN 'ok' ELSE 'empty' END AS status
        FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM site_pages)
        WHERE rn = 1),
cells AS (SELECT DISTINCT page_url AS url FROM stat_cells)
SELECT r.year, upper(trim(r.position_name)) AS position_name, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(r.url) AS BIGINT) AS linked,
       CAST(count(*) FILTER (WHERE c.status = 'ok') AS BIGINT) AS usable,
       CAST(count(*) FILTER (WHERE s.url IS NOT NULL) AS BIGINT) AS with_stats
FROM rows r LEFT JOIN cur c ON c.url = r.url LEFT JOIN cells s ON s.url = r.url
GROUP BY r.year, upper(trim(r.position_name))"""


RESOLVE_PAGES_SQL = """
WITH wanted AS (SELECT DISTINCT url FROM roster_rows WHERE url IS NOT NULL),
cur AS (SELECT url, page_id, http_status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM site_pages WHERE url IN (SELECT url FROM wanted)) WHERE rn = 1)
SELECT w.url, c.page_id, c.http_status,
  CASE WHEN c.page_id IS NULL THEN 'missing'
       WHEN c.http_status = 200 AND c.html IS NOT NULL AND length(c.html) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM wanted w LEFT JOIN cur c ON c.url = w.url"""
