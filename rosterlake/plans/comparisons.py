"""Comparisons: scrapes with each other and with the warehouse, labels before and after, conferences with chance.

Each job takes (spark, folder) and returns a DataFrame; the ``*_SQL`` constants
state the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohort, dedup, extract, history, inference
from ..session import fresh_dir
from ..sources.tables import read_table, read_tables
from .loading import apply_labels
from .reports import COHORT_SQL, COHORT_TABLES


def link_renamed_players(spark: SparkSession, folder: str) -> DataFrame:
    """The roster entries of each person, also where names or hometowns are spelt differently."""
    return dedup.link_renamed_players(read_table(spark, folder, "roster_rows"))


def season_progress(spark: SparkSession, folder: str) -> DataFrame:
    """What each page's statistics gained between scrapes."""
    return history.season_progress(read_table(spark, folder, "roster_rows"), read_table(spark, folder, "stat_cells"))


def statistics_as_of_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Every statistic with the team, position and class that its player had when it was scraped."""
    return history.statistics_as_of_scrape(read_table(spark, folder, "roster_rows"), read_table(spark, folder, "stat_cells"))


def page_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How the layout of newly crawled pages differs from that of the stored ones."""
    return extract.layout_drift(read_table(spark, folder, "site_pages"), read_table(spark, folder, "new_pages"))


def load_reconciliation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every scraped roster beside what the warehouse holds of it; scraped players that aren't loaded are listed in
    ``<out_dir>/not_loaded.parquet``."""
    out_dir = out_dir or fresh_dir(spark, "load-reconciliation")
    wh = read_tables(spark, folder, ["roster_fact", "player_dim", "team_dim"])
    history.compared_rosters(read_table(spark, folder, "roster_rows"), wh).write.parquet(f"{out_dir}/compared.parquet")
    compared = read_table(spark, out_dir, "compared")
    compared.filter("scraped and not loaded").drop("scraped", "loaded").write.parquet(f"{out_dir}/not_loaded.parquet")
    return history.load_reconciliation(compared, wh)


def team_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the folder's label sheet would change in each team's share; nothing is written."""
    wh = read_tables(spark, folder, COHORT_TABLES)
    return cohort.team_rate_changes(wh, apply_labels(wh, read_table(spark, folder, "label_sheet")))


def quarterback_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How often players who start out as quarterbacks are later listed elsewhere, by flag and first season."""
    return cohort.position_moves(read_tables(spark, folder, ["roster_fact", "position_dim", "player_dim"]))


def adjusted_conference_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each conference's share, and what it would be if its players' seasons and home states were those of all."""
    return inference.adjusted_rates(inference.labelled_players(read_tables(spark, folder, COHORT_TABLES)))


def conference_gap_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the conferences' shares lie further apart than chance would make them."""
    return inference.gap_test(inference.labelled_players(read_tables(spark, folder, COHORT_TABLES)))


SEASON_PROGRESS_SQL = r"""
WITH runs AS (SELECT scrape_run, min(scraped_at) AS began FROM roster_rows GROUP BY scrape_run),
names AS (SELECT DISTINCT caption, header,
  regexp_replace(regexp_replace(lower(caption), '[\s/\\%-]', '_', 'g'), '\.', '', 'g') AS c,
  regexp_replace(regexp_replace(lower(header), '[\s/\\%-]', '_', 'g'), '\.', '', 'g') AS h FROM stat_cells WHERE caption IS NOT NULL),
aliases AS (SELECT * FROM (VALUES ('g', 'games'), ('tfl', 'tackles_for_loss'), ('tfl_yards', 'tackles_for_loss_yards'), ('att', 'attempts'),
  ('yards_att', 'yards_attempted'), ('fg', 'field_goals'), ('int', 'interceptions'), ('int_ret', 'interceptions_returned'), ('1xp', 'one_xp'),
  ('2xp', 'two_xp'), ('rating', 'passer_rating'), ('comp', 'completion'), ('td', 'touchdown')) a(h, alias)),
numbers AS (SELECT s.*, n.c || '_' || coalesce(a.alias, n.h) AS stat_name, CAST(trim(s.value) AS DOUBLE) AS number,
    coalesce((SELECT max((r.began, r.scrape_run)) FROM runs r WHERE r.began <= s.scraped_at), (SELECT min((r.began, r.scrape_run)) FROM runs r)) AS run
  FROM stat_cells s JOIN names n ON n.caption = s.caption AND n.header = s.header LEFT JOIN aliases a ON a.h = n.h
  WHERE regexp_full_match(trim(s.value), '[+-]?[0-9]+(\.[0-9]+)?')),
last AS (SELECT page_url, stat_name, run, max_by(number, (scraped_at, cell_pos, cell_id)) AS value FROM numbers GROUP BY page_url, stat_name, run)
SELECT page_url, stat_name, run[2] AS scrape_run, value, value - lag(value) OVER (PARTITION BY page_url, stat_name ORDER BY run) AS gain FROM last"""

STATISTICS_AS_OF_SCRAPE_SQL = r"""
WITH names AS (SELECT DISTINCT caption, header,
  regexp_replace(regexp_replace(lower(caption), '[\s/\\%-]', '_', 'g'), '\.', '', 'g') AS c,
  regexp_replace(regexp_replace(lower(header), '[\s/\\%-]', '_', 'g'), '\.', '', 'g') AS h FROM stat_cells),
aliases AS (SELECT * FROM (VALUES ('g', 'games'), ('tfl', 'tackles_for_loss'), ('tfl_yards', 'tackles_for_loss_yards'), ('att', 'attempts'),
  ('yards_att', 'yards_attempted'), ('fg', 'field_goals'), ('int', 'interceptions'), ('int_ret', 'interceptions_returned'), ('1xp', 'one_xp'),
  ('2xp', 'two_xp'), ('rating', 'passer_rating'), ('comp', 'completion'), ('td', 'touchdown')) a(h, alias)),
entries AS (SELECT url, scraped_at AS listed_at, year, team_name, player_name, position_name, year_in_school,
    row_number() OVER (PARTITION BY url, scraped_at ORDER BY ordinal NULLS FIRST, year NULLS FIRST, team_name NULLS FIRST, player_name NULLS FIRST,
      position_name NULLS FIRST, year_in_school NULLS FIRST) AS place
  FROM roster_rows WHERE scraped_at IS NOT NULL),
times AS (SELECT p.page_url, p.scraped_at, max(e.listed_at) AS listed_at FROM (SELECT DISTINCT page_url, scraped_at FROM stat_cells) p
  JOIN entries e ON e.url = p.page_url AND e.listed_at <= p.scraped_at GROUP BY p.page_url, p.scraped_at)
SELECT s.cell_id, s.page_url, s.scraped_at, n.c || '_' || coalesce(a.alias, n.h) AS stat_name, s.value,
  e.listed_at, e.year, e.team_name, e.player_name, e.position_name, e.year_in_school
FROM stat_cells s LEFT JOIN names n ON n.caption IS NOT DISTINCT FROM s.caption AND n.header IS NOT DISTINCT FROM s.header
LEFT JOIN aliases a ON a.h = n.h LEFT JOIN times t ON t.page_url = s.page_url AND t.scraped_at = s.scraped_at
LEFT JOIN entries e ON e.url = s.page_url AND e.listed_at = t.listed_at AND e.place = 1
WHERE regexp_matches(s.page_url, '^/[0-9]+/player/[^/]+/[^/]+/index\.html$')"""

LOAD_RECONCILIATION_SQL = r"""
WITH scraped AS (SELECT DISTINCT year, team_name, lower(trim(player_name)) AS name, lower(trim(player_hometown)) AS town FROM roster_rows
  WHERE url IS NULL OR regexp_matches(url, '^/[0-9]+/player/[^/]+/[^/]+/index\.html$')),
facts AS (SELECT f.year, t.team_name, f.player_id FROM roster_fact f JOIN team_dim t ON t.team_id = f.team_id),
loaded AS (SELECT DISTINCT year, team_name, lower(trim(p.player_name)) AS name, lower(trim(p.player_hometown)) AS town
  FROM facts f JOIN player_dim p ON p.player_id = f.player_id),
missing AS (SELECT * FROM scraped EXCEPT SELECT * FROM loaded),
extra AS (SELECT * FROM loaded EXCEPT SELECT * FROM scraped),
rosters AS (SELECT year, team_name FROM scraped UNION SELECT year, team_name FROM facts)
SELECT r.year, r.team_name,
  (SELECT count(*) FROM scraped s WHERE s.year = r.year AND s.team_name = r.team_name) AS scraped,
  (SELECT count(*) FROM loaded s WHERE s.year = r.year AND s.team_name = r.team_name) AS loaded,
  (SELECT count(*) FROM (SELECT * FROM scraped INTERSECT SELECT * FROM loaded) s WHERE s.year = r.year AND s.team_name = r.team_name) AS matched,
  (SELECT count(*) FROM missing m WHERE m.year = r.year AND m.team_name = r.team_name
     AND m.name IN (SELECT e.name FROM extra e WHERE e.year = r.year AND e.team_name = r.team_name)) AS same_name,
  (SELECT count(DISTINCT f.player_id) FROM facts f WHERE f.year = r.year AND f.team_name = r.team_name
     AND f.player_id NOT IN (SELECT player_id FROM player_dim)) AS orphans
FROM rosters r"""

TEAM_RATE_CHANGES_SQL = COHORT_SQL + r""",
sheet AS (SELECT player_id, regexp_replace(flag, '^\s+|\s+$', '', 'g') AS f FROM label_sheet),
gone AS (SELECT DISTINCT player_id FROM sheet WHERE f = 'duplicate'),
labels AS (SELECT player_id, min(f) = '1' AS flag FROM sheet WHERE f IN ('1', '0') GROUP BY player_id HAVING min(f) = max(f)),
players AS (SELECT team_id, c.player_id, c.flag, g.player_id IS NOT NULL AS gone, coalesce(l.flag, c.flag) AS new_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY year, team_id) AS rn FROM cohort) c
  LEFT JOIN gone g ON g.player_id = c.player_id LEFT JOIN labels l ON l.player_id = c.player_id WHERE rn = 1),
teams AS (SELECT team_id, sum(CAST(flag AS INT)) / count(*) AS old_rate, count(*) AS old_n,
    sum(CAST(new_flag AS INT)) FILTER (WHERE NOT gone) / count(*) FILTER (WHERE NOT gone) AS new_rate, count(*) FILTER (WHERE NOT gone) AS new_n,
    count(*) FILTER (WHERE NOT gone AND new_flag IS DISTINCT FROM flag) AS relabelled, count(*) FILTER (WHERE gone) AS removed
  FROM players GROUP BY team_id)
SELECT team_id, team_name, old_rate, old_n, new_rate, new_n, relabelled, removed FROM teams JOIN team_dim USING (team_id) WHERE relabelled + removed > 0"""

QUARTERBACK_MOVES_SQL = """
WITH seasons AS (SELECT f.player_id, f.year, bool_or(d.position_name = 'QB') AS qb FROM roster_fact f JOIN position_dim d ON d.position_id = f.position_id
  GROUP BY f.player_id, f.year),
entries AS (SELECT player_id, min(year) AS entry_year FROM seasons GROUP BY player_id),
flags AS (SELECT player_id, flag FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY player_name, player_hometown NULLS FIRST, flag NULLS FIRST) AS rn
  FROM player_dim) WHERE rn = 1),
recruits AS (SELECT e.player_id, e.entry_year, p.flag,
    EXISTS (SELECT 1 FROM seasons s WHERE s.player_id = e.player_id AND s.year > e.entry_year) AS returned,
    EXISTS (SELECT 1 FROM seasons s WHERE s.player_id = e.player_id AND s.year > e.entry_year AND NOT s.qb) AS moved
  FROM entries e JOIN seasons s ON s.player_id = e.player_id AND s.year = e.entry_year AND s.qb JOIN flags p ON p.player_id = e.player_id)
SELECT entry_year, flag, count(*) AS recruits, count(*) FILTER (WHERE returned) AS returned, count(*) FILTER (WHERE moved) AS moved,
  count(*) FILTER (WHERE moved) / nullif(count(*) FILTER (WHERE returned), 0) AS rate
FROM recruits GROUP BY entry_year, flag"""
