"""Bring loaded season statistics up to date with later scrapes.

A load only adds rows, so the statistics of a running season stay as they were
first loaded. The refresh replaces them by what the stored cells say now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, maintain
from ..schema import STAT_MEASURES
from ..session import fresh_dir
from ..sources.tables import read_table
from .cleaning import _sql_double, _sql_stat_name

SEASON = ["player_id", "year"]


def matched_rows(roster_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Roster rows with the lowest id and the number of the players of their name and hometown."""
    known = (players.groupBy(F.col("player_name").alias("_name"), F.col("player_hometown").alias("_town"))
             .agg(F.min("player_id").alias("player_id"), F.count(F.lit(1)).alias("n_players")))
    same = F.col("player_name").eqNullSafe(F.col("_name")) & F.col("player_hometown").eqNullSafe(F.col("_town"))
    return roster_rows.join(known, same).drop("_name", "_town")


def season_statistics(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per player and season with the last value of each measure over all pages of that season.

    ``pages`` has page_url, player_id and year. Seasons without any number are
    left out. Each page is reduced to its last values before the join.
    """
    latest = (clean.named_cells(cells).filter(F.col("stat_name").isNotNull()).groupBy("page_url", "stat_name")
              .agg(F.max_by("value_double", "ord").alias("value_double"), F.max("ord").alias("ord")))
    last = latest.join(pages, "page_url").groupBy(*SEASON, "stat_name").agg(F.max_by("value_double", "ord").alias("value"))
    measures = [F.max(F.when(F.col("stat_name") == m, F.col("value"))).alias(m) for m in STAT_MEASURES]
    return (last.groupBy(*SEASON).agg(*measures, F.max(F.col("value").isNotNull()).alias("_any"))
            .filter("_any").drop("_any"))


def refresh_season_statistics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the next stat_fact, with new values for every season that the stored cells cover.

    Rows of other seasons stay. Roster rows that match several players change
    nothing and are reported in ``<out_dir>/ambiguous_rows.parquet``.
    """
    out_dir = out_dir or fresh_dir(spark, "refresh-statistics")
    matched = matched_rows(read_table(spark, folder, "roster_rows"), read_table(spark, folder, "player_dim"))
    matched.filter("n_players > 1").drop("player_id").write.parquet(f"{out_dir}/ambiguous_rows.parquet")
    pages = matched.filter("n_players = 1").select(F.col("url").alias("page_url"), *SEASON).distinct()
    season_statistics(read_table(spark, folder, "stat_cells"), pages).write.parquet(f"{out_dir}/seasons.parquet")
    seasons = spark.read.parquet(f"{out_dir}/seasons.parquet")
    updated = maintain.update_by_key(read_table(spark, folder, "stat_fact"), seasons, SEASON, STAT_MEASURES)
    refreshed, _ = maintain.insert_if_absent(updated, seasons, SEASON, one_row_per_key=True)
    refreshed.write.parquet(f"{out_dir}/stat_fact.parquet")
    return read_table(spark, out_dir, "stat_fact")


REFRESH_SEASON_STATISTICS_SQL = f"""
WITH known AS (SELECT player_name, player_hometown, min(player_id) AS player_id FROM player_dim
               GROUP BY player_name, player_hometown HAVING count(*) = 1),
pages AS (SELECT DISTINCT r.url AS page_url, r.year, k.player_id FROM roster_rows r JOIN known k
          ON r.player_name = k.player_name AND r.player_hometown IS NOT DISTINCT FROM k.player_hometown),
named AS (SELECT player_id, year, {_sql_stat_name('caption', 'header')} AS stat_name, {_sql_double('value')} AS v,
                 scraped_at, cell_pos, cell_id
          FROM stat_cells JOIN pages USING (page_url) WHERE caption IS NOT NULL),
last AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY player_id, year, stat_name
                                                        ORDER BY scraped_at DESC, cell_pos DESC, cell_id DESC) = 1),
fresh AS (SELECT player_id, year, {', '.join(f"max(v) FILTER (WHERE stat_name = '{m}') AS {m}" for m in STAT_MEASURES)}
          FROM last WHERE stat_name IN ({', '.join(f"'{m}'" for m in STAT_MEASURES)})
          GROUP BY player_id, year HAVING count(v) > 0)
SELECT s.player_id, s.year, {', '.join(f"CASE WHEN f.player_id IS NULL THEN s.{m} ELSE f.{m} END AS {m}" for m in STAT_MEASURES)}
FROM stat_fact s LEFT JOIN fresh f ON s.player_id = f.player_id AND s.year = f.year
UNION ALL
SELECT f.* FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM stat_fact s WHERE s.player_id = f.player_id AND s.year = f.year)"""
