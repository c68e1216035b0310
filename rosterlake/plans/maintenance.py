"""Key resolution and warehouse maintenance jobs over a table folder.

Each job takes (spark, folder) and returns a DataFrame. Jobs that produce a
next table version write it under a new folder in the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..operators import dedup, maintain
from ..operators.dependencies import dependencies
from ..session import fresh_dir
from ..sources.tables import read_table, read_tables, write_table

WAREHOUSE_TABLES = ["conference_dim", "team_dim", "position_dim", "player_dim", "membership",
                    "roster_fact", "stat_fact"]


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "roster_rows")
    out = maintain.resolve_keys(rows, read_table(spark, folder, "team_dim"),
                                read_table(spark, folder, "position_dim"))
    return out.select("scrape_run", "year", "team_name", "ordinal", "player_name", "team_id", "position_id")


def resolve_player_keys(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "roster_rows").select(
        "scrape_run", "year", "team_name", "ordinal", "player_name", "player_hometown")
    out = maintain.resolve_player_keys(rows, read_table(spark, folder, "player_dim"))
    return out.select("scrape_run", "year", "team_name", "ordinal", "player_id")


def existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.existing_keys(read_table(spark, folder, "label_sheet"),
                                  read_table(spark, folder, "player_dim"), "player_id")


def scraped_players(rows: DataFrame) -> DataFrame:
    """Distinct (player_name, player_hometown) with a name."""
    return rows.filter(F.col("player_name").isNotNull()).select("player_name", "player_hometown").distinct()


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    batch = scraped_players(read_table(spark, folder, "roster_rows"))
    return maintain.new_rows(batch, read_table(spark, folder, "player_dim"), ["player_name", "player_hometown"])


def insert_if_absent(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append new scraped players with fresh ids; write the next player table
    and the inserted rows under a new folder; return the next player table."""
    out_dir = out_dir or fresh_dir(spark, "insert-players")
    players = read_table(spark, folder, "player_dim")
    batch = scraped_players(read_table(spark, folder, "roster_rows"))
    nxt, inserted = maintain.insert_if_absent(
        players, batch, ["player_name", "player_hometown"], "player_id",
        [F.col("player_name").asc_nulls_first(), F.col("player_hometown").asc_nulls_first()])
    write_table(inserted, out_dir, "inserted_players")
    inserted = read_table(spark, out_dir, "inserted_players")
    write_table(players.unionByName(inserted), out_dir, "player_dim")
    return read_table(spark, out_dir, "player_dim")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New team names of the snapshot with ids after the largest team id."""
    teams = read_table(spark, folder, "team_dim")
    names = (read_table(spark, folder, "roster_rows").select("team_name")
             .filter(F.col("team_name").isNotNull()).distinct())
    fresh = maintain.new_rows(names, teams, ["team_name"])
    return maintain.assign_surrogate_keys(fresh, teams, "team_id", [F.col("team_name").asc()]) \
        .select("team_id", "team_name")


def update_by_key(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite player labels from the sheet by id, NULL included; conflicting
    repeats are rejected (written as a report) and left unchanged."""
    out_dir = out_dir or fresh_dir(spark, "update-labels")
    players = read_table(spark, folder, "player_dim")
    changes = maintain.sheet_changes(read_table(spark, folder, "label_sheet"), blank_is_null=True)
    agreed, rejected = maintain.consistent_changes(changes, "player_id")
    write_table(rejected, out_dir, "rejected_keys")
    nxt = maintain.update_by_key(players, agreed.withColumnRenamed("value", "flag"), ["player_id"], ["flag"])
    write_table(nxt, out_dir, "player_dim")
    return read_table(spark, out_dir, "player_dim")


def deleted_ids(sheet: DataFrame) -> DataFrame:
    """Ids whose trimmed sheet flag is 'duplicate'."""
    return sheet.filter(trim_ws("flag") == "duplicate").select("player_id").distinct()


def delete_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete players marked duplicate with their roster and statistics rows.

    Writes the three next tables under a new folder and returns, per table,
    rows_before, rows_deleted and rows_after.
    """
    out_dir = out_dir or fresh_dir(spark, "delete-players")
    tables = ["player_dim", "roster_fact", "stat_fact"]
    wh = read_tables(spark, folder, tables)
    gone = deleted_ids(read_table(spark, folder, "label_sheet"))
    nxt = maintain.delete_cascade(wh, gone, "player_id", tables)
    counts = None
    for t in tables:
        write_table(nxt[t], out_dir, t)
        marked = wh[t].join(gone.withColumn("_gone", F.lit(1)), "player_id", "left")
        row = marked.agg(F.count(F.lit(1)).alias("rows_before"),
                         F.count("_gone").alias("rows_deleted")).select(
            F.lit(t).alias("table_name"), "rows_before", "rows_deleted")
        counts = row if counts is None else counts.unionByName(row)
    written = None
    for t in tables:
        after = read_table(spark, out_dir, t).agg(F.count(F.lit(1)).alias("rows_after")) \
            .select(F.lit(t).alias("table_name"), "rows_after")
        written = after if written is None else written.unionByName(after)
    return counts.join(written, "table_name").select(
        "table_name", F.col("rows_before").cast("bigint"), F.col("rows_deleted").cast("bigint"),
        F.col("rows_after").cast("bigint"))


def rekey_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Point roster facts of dropped duplicate records at the kept record."""
    id_map = dedup.fuzzy_dedup(read_table(spark, folder, "player_dim"))
    return maintain.rekey_cascade(read_table(spark, folder, "roster_fact"), id_map)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return maintain.check_constraints(read_tables(spark, folder, WAREHOUSE_TABLES))


def discover_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, determinants, dependent): rules that the warehouse tables keep without a declaration.

    They are proposals for the declared rules that ``check_constraints`` counts violations of.
    """
    found = [dependencies(table).select(F.lit(name).alias("table_name"), "determinants", "dependent")
             for name, table in read_tables(spark, folder, WAREHOUSE_TABLES).items()]
    return reduce(DataFrame.unionByName, found)


# SQL statements of the same results, over views named after the tables.

RESOLVE_KEYS_SQL = """
SELECT r.scrape_run, r.year, r.team_name, r.ordinal, r.player_name, t.team_id, p.position_id
FROM roster_rows r JOIN team_dim t ON t.team_name = r.team_name
JOIN position_dim p ON p.position_name = r.position_name"""

RESOLVE_PLAYER_KEYS_SQL = """
SELECT r.scrape_run, r.year, r.team_name, r.ordinal, p.player_id
FROM roster_rows r JOIN player_dim p ON p.player_name = r.player_name
 AND p.player_hometown IS NOT DISTINCT FROM r.player_hometown"""

EXISTING_KEYS_SQL = """
SELECT DISTINCT player_id FROM label_sheet WHERE player_id IN (SELECT player_id FROM player_dim)"""

NEW_ROWS_SQL = """
SELECT DISTINCT player_name, player_hometown FROM roster_rows r
WHERE player_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM player_dim p WHERE p.player_name = r.player_name
   AND p.player_hometown IS NOT DISTINCT FROM r.player_hometown)"""

INSERT_IF_ABSENT_SQL = f"""
WITH fresh AS ({NEW_ROWS_SQL}),
m AS (SELECT coalesce(max(player_id), 0) AS m FROM player_dim)
SELECT player_id, player_name, player_hometown, flag FROM player_dim
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY player_name NULLS FIRST, player_hometown NULLS FIRST),
       player_name, player_hometown, CAST(NULL AS BOOLEAN)
FROM fresh, m"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH fresh AS (SELECT DISTINCT team_name FROM roster_rows
               WHERE team_name IS NOT NULL AND team_name NOT IN (SELECT team_name FROM team_dim)),
m AS (SELECT coalesce(max(team_id), 0) AS m FROM team_dim)
SELECT CAST(m.m + row_number() OVER (ORDER BY team_name COLLATE "C") AS BIGINT) AS team_id, team_name
FROM fresh, m"""

_TRIMMED_FLAG = "regexp_replace(flag, '^\\s+|\\s+$', '', 'g')"

UPDATE_BY_KEY_SQL = f"""
WITH ch AS (SELECT player_id, CASE WHEN {_TRIMMED_FLAG} = '1' THEN 1 WHEN {_TRIMMED_FLAG} = '0' THEN 0 ELSE -1 END AS code
            FROM label_sheet WHERE flag IS NULL OR {_TRIMMED_FLAG} IN ('1', '0', '')),
agreed AS (SELECT player_id, min(code) AS code FROM ch GROUP BY player_id HAVING min(code) = max(code))
SELECT p.player_id, p.player_name, p.player_hometown,
  CASE WHEN a.player_id IS NULL THEN p.flag WHEN a.code = -1 THEN NULL ELSE a.code = 1 END AS flag
FROM player_dim p LEFT JOIN agreed a ON a.player_id = p.player_id"""

DELETE_CASCADE_SQL = f"""
WITH gone AS (SELECT DISTINCT player_id FROM label_sheet WHERE {_TRIMMED_FLAG} = 'duplicate'),
t AS (
  SELECT 'player_dim' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE player_id IN (SELECT player_id FROM gone)) AS rows_deleted FROM player_dim
  UNION ALL
  SELECT 'roster_fact', count(*), count(*) FILTER (WHERE player_id IN (SELECT player_id FROM gone)) FROM roster_fact
  UNION ALL
  SELECT 'stat_fact', count(*), count(*) FILTER (WHERE player_id IN (SELECT player_id FROM gone)) FROM stat_fact)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_deleted AS BIGINT) AS rows_deleted,
       CAST(rows_before - rows_deleted AS BIGINT) AS rows_after FROM t"""

CHECK_CONSTRAINTS_SQL = """
WITH r AS (
  SELECT 'conference_dim' AS table_name, 'not_null:conference_id' AS rule, count(*) FILTER (WHERE conference_id IS NULL) AS v FROM conference_dim
  UNION ALL SELECT 'conference_dim', 'not_null:conference_name', count(*) FILTER (WHERE conference_name IS NULL) FROM conference_dim
  UNION ALL SELECT 'conference_dim', 'length:conference_name', count(*) FILTER (WHERE length(conference_name) > 64) FROM conference_dim
  UNION ALL SELECT 'conference_dim', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM conference_dim WHERE conference_id IS NOT NULL GROUP BY conference_id HAVING count(*) > 1)
  UNION ALL SELECT 'conference_dim', 'unique:conference_name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM conference_dim WHERE conference_name IS NOT NULL GROUP BY conference_name HAVING count(*) > 1)
  UNION ALL SELECT 'team_dim', 'not_null:team_id', count(*) FILTER (WHERE team_id IS NULL) FROM team_dim
  UNION ALL SELECT 'team_dim', 'not_null:team_name', count(*) FILTER (WHERE team_name IS NULL) FROM team_dim
  UNION ALL SELECT 'team_dim', 'length:team_name', count(*) FILTER (WHERE length(team_name) > 128) FROM team_dim
  UNION ALL SELECT 'team_dim', 'length:team_city', count(*) FILTER (WHERE length(team_city) > 128) FROM team_dim
  UNION ALL SELECT 'team_dim', 'length:team_state', count(*) FILTER (WHERE length(team_state) > 4) FROM team_dim
  UNION ALL SELECT 'team_dim', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM team_dim WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1)
  UNION ALL SELECT 'team_dim', 'unique:team_name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM team_dim WHERE team_name IS NOT NULL GROUP BY team_name HAVING count(*) > 1)
  UNION ALL SELECT 'position_dim', 'not_null:position_id', count(*) FILTER (WHERE position_id IS NULL) FROM position_dim
  UNION ALL SELECT 'position_dim', 'not_null:position_name', count(*) FILTER (WHERE position_name IS NULL) FROM position_dim
  UNION ALL SELECT 'position_dim', 'length:position_name', count(*) FILTER (WHERE length(position_name) > 4) FROM position_dim
  UNION ALL SELECT 'position_dim', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM position_dim WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1)
  UNION ALL SELECT 'position_dim', 'unique:position_name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM position_dim WHERE position_name IS NOT NULL GROUP BY position_name HAVING count(*) > 1)
  UNION ALL SELECT 'player_dim', 'not_null:player_id', count(*) FILTER (WHERE player_id IS NULL) FROM player_dim
  UNION ALL SELECT 'player_dim', 'not_null:player_name', count(*) FILTER (WHERE player_name IS NULL) FROM player_dim
  UNION ALL SELECT 'player_dim', 'length:player_name', count(*) FILTER (WHERE length(player_name) > 256) FROM player_dim
  UNION ALL SELECT 'player_dim', 'length:player_hometown', count(*) FILTER (WHERE length(player_hometown) > 256) FROM player_dim
  UNION ALL SELECT 'player_dim', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM player_dim WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1)
  UNION ALL SELECT 'membership', 'not_null:team_id', count(*) FILTER (WHERE team_id IS NULL) FROM membership
  UNION ALL SELECT 'membership', 'not_null:conference_id', count(*) FILTER (WHERE conference_id IS NULL) FROM membership
  UNION ALL SELECT 'membership', 'unique:team_id,conference_id,year', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM membership WHERE team_id IS NOT NULL AND conference_id IS NOT NULL AND year IS NOT NULL GROUP BY team_id, conference_id, year HAVING count(*) > 1)
  UNION ALL SELECT 'membership', 'foreign_key:team_id', count(*) FILTER (WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM team_dim WHERE team_id IS NOT NULL)) FROM membership
  UNION ALL SELECT 'membership', 'foreign_key:conference_id', count(*) FILTER (WHERE conference_id IS NOT NULL AND conference_id NOT IN (SELECT conference_id FROM conference_dim WHERE conference_id IS NOT NULL)) FROM membership
  UNION ALL SELECT 'roster_fact', 'not_null:player_id', count(*) FILTER (WHERE player_id IS NULL) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'not_null:team_id', count(*) FILTER (WHERE team_id IS NULL) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'not_null:position_id', count(*) FILTER (WHERE position_id IS NULL) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'not_null:year', count(*) FILTER (WHERE year IS NULL) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'not_null:year_in_school', count(*) FILTER (WHERE year_in_school IS NULL) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'length:year_in_school', count(*) FILTER (WHERE length(year_in_school) > 4) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'length:height', count(*) FILTER (WHERE length(height) > 8) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'foreign_key:player_id', count(*) FILTER (WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM player_dim WHERE player_id IS NOT NULL)) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'foreign_key:team_id', count(*) FILTER (WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM team_dim WHERE team_id IS NOT NULL)) FROM roster_fact
  UNION ALL SELECT 'roster_fact', 'foreign_key:position_id', count(*) FILTER (WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM position_dim WHERE position_id IS NOT NULL)) FROM roster_fact
  UNION ALL SELECT 'stat_fact', 'not_null:player_id', count(*) FILTER (WHERE player_id IS NULL) FROM stat_fact
  UNION ALL SELECT 'stat_fact', 'not_null:year', count(*) FILTER (WHERE year IS NULL) FROM stat_fact
  UNION ALL SELECT 'stat_fact', 'foreign_key:player_id', count(*) FILTER (WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM player_dim WHERE player_id IS NOT NULL)) FROM stat_fact)
SELECT table_name, rule, CAST(v AS BIGINT) AS violations FROM r"""

REKEY_CASCADE_SQL_TEMPLATE = """
WITH pairs AS ({pairs}),
m AS (SELECT id_b AS player_id, id_a AS kept_id FROM pairs WHERE is_match AND id_a <> id_b)
SELECT coalesce(m.kept_id, r.player_id) AS player_id, r.team_id, r.position_id, r.year, r.year_in_school,
       r.height, r.weight
FROM roster_fact r LEFT JOIN m ON m.player_id = r.player_id"""


def _rekey_sql() -> str:
    from .cleaning import SCORE_DUPLICATE_PAIRS_SQL
    return REKEY_CASCADE_SQL_TEMPLATE.format(pairs=SCORE_DUPLICATE_PAIRS_SQL)


REKEY_CASCADE_SQL = _rekey_sql()


def team_locations_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Give teams the city and state of ``team_location``, matched by exact name.

    Locations of a name that disagree are rejected, and its teams stay as they
    are. Writes the next team table, and in ``unused_locations`` the rejected
    names and the locations without a team; returns the next team table.
    """
    out_dir = out_dir or fresh_dir(spark, "team-locations")
    teams, places = read_table(spark, folder, "team_dim"), read_table(spark, folder, "team_location")
    by_name = (places.select("team_name", F.struct("city", "state").alias("place")).distinct().groupBy("team_name")
               .agg(F.count(F.lit(1)).alias("places"), F.first("place").alias("place")))
    agreed = by_name.filter("places = 1").select("team_name", "place")
    found = F.col("place").isNotNull()
    nxt = teams.join(agreed, "team_name", "left").select(
        "team_id", "team_name", F.when(found, F.col("place.city")).otherwise(F.col("team_city")).alias("team_city"),
        F.when(found, F.col("place.state")).otherwise(F.col("team_state")).alias("team_state"))
    without_team = agreed.join(teams, "team_name", "left_anti").select("team_name", F.lit("no such team").alias("reason"))
    (by_name.filter("places > 1").select("team_name", F.lit("locations disagree").alias("reason")).unionByName(without_team)
     .write.parquet(f"{out_dir}/unused_locations.parquet"))
    write_table(nxt, out_dir, "team_dim")
    return read_table(spark, out_dir, "team_dim")


TEAM_LOCATIONS_UPDATE_SQL = """
WITH d AS (SELECT DISTINCT team_name, city, state FROM team_location),
one AS (SELECT * FROM d WHERE team_name IN (SELECT team_name FROM d GROUP BY team_name HAVING count(*) = 1))
SELECT t.team_id, t.team_name, CASE WHEN o.team_name IS NULL THEN t.team_city ELSE o.city END AS team_city,
       CASE WHEN o.team_name IS NULL THEN t.team_state ELSE o.state END AS team_state
FROM team_dim t LEFT JOIN one o ON o.team_name = t.team_name"""
