"""Cohort share reports over a warehouse folder.

Each job takes (spark, folder) and returns a DataFrame; the folder holds one
Parquet dataset per warehouse table. The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables; the tests run them on
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort, history, sketches
from ..session import fresh_dir
from ..sources.tables import read_table, read_tables

COHORT_TABLES = ["roster_fact", "position_dim", "player_dim", "stat_fact", "membership",
                 "team_dim", "conference_dim"]


def _wh(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    return read_tables(spark, folder, COHORT_TABLES + list(extra))


def position_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterback roster seasons with statistics, conference and flag."""
    return cohort.position_cohort(_wh(spark, folder))


def team_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each team's quarterbacks carrying the flag (the flagship report)."""
    return cohort.team_rate(_wh(spark, folder)).orderBy(F.desc_nulls_last("rate"), "team_id")


def state_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.state_rate(cohort.team_rate(_wh(spark, folder)))


def overall_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.overall_rate(cohort.team_rate(_wh(spark, folder)))


def conference_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.conference_rate(cohort.team_rate(_wh(spark, folder)))


def conference_year_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.conference_year_rate(_wh(spark, folder)).orderBy("conference_name", "year")


def starter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of starting quarterbacks carrying the flag, beside that of all listed ones."""
    return cohort.starter_rate(_wh(spark, folder))


def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who joined and who left each roster between scrapes, one row per unbroken stay."""
    return history.roster_history(read_table(spark, folder, "roster_rows"))


def yearly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.yearly_rate(cohort.conference_year_rate(_wh(spark, folder)))


def extreme_states(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.extreme_states(cohort.state_rate(cohort.team_rate(_wh(spark, folder))))


def complete_with_lookup(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, ("state_codes",))
    return cohort.complete_with_lookup(cohort.state_rate(cohort.team_rate(wh)), wh["state_codes"])


def rank_conferences(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.rank_conferences(cohort.conference_rate(cohort.team_rate(_wh(spark, folder))))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.top_states(_wh(spark, folder))


def trend_with_benchmark(spark: SparkSession, folder: str, outside: DataFrame | None = None) -> DataFrame:
    wh = _wh(spark, folder)
    cyr = cohort.conference_year_rate(wh)
    return cohort.trend_with_benchmark(cyr, cohort.yearly_rate(cyr), outside)


def unlabeled_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.unlabeled_worklist(_wh(spark, folder))


def weight_trend(spark: SparkSession, folder: str, out_dir: str | None = None, seasons: int = 3) -> DataFrame:
    """Median and 90th-percentile weight per position over every three seasons.

    One sketch per position and season is written to ``<out_dir>/weight_sketches.parquet``; other spans can be read from these.
    """
    out_dir = out_dir or fresh_dir(spark, "weight-trend")
    sketches.weight_sketches(read_table(spark, folder, "roster_fact"), read_table(spark, folder, "position_dim")) \
        .write.parquet(f"{out_dir}/weight_sketches.parquet")
    return sketches.span_quantiles(spark.read.parquet(f"{out_dir}/weight_sketches.parquet"), seasons)


def qb_share_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every report table under a new folder and return them stacked.

    The cohort is computed once and written first, so the seven reports read
    a materialised table instead of re-running the seven-table join.
    Returned columns: section, name, year, rate, n (players), rank (of conferences), caption.
    """
    out_dir = out_dir or fresh_dir(spark, "share-report")
    wh = _wh(spark, folder, ("state_codes",))
    base_path = f"{out_dir}/cohort.parquet"
    cohort.position_cohort(wh).write.parquet(base_path)
    base = spark.read.parquet(base_path)
    teams = cohort.team_rate(wh, cohort=base)
    teams_path = f"{out_dir}/team_rate.parquet"
    teams.write.parquet(teams_path)
    teams = spark.read.parquet(teams_path)
    states = cohort.state_rate(teams)
    cyr = cohort.conference_year_rate(wh, cohort=base)
    sections = {
        "state_map": cohort.complete_with_lookup(states, wh["state_codes"]).select(
            F.col("state").alias("name"), F.lit(None).cast("int").alias("year"), "rate",
            F.lit(None).cast("bigint").alias("n"), F.col("fips").alias("caption")),
        "extreme_states": cohort.extreme_states(states).select(
            F.col("team_state").alias("name"), F.lit(None).cast("int").alias("year"), "rate",
            F.lit(None).cast("bigint").alias("n"),
            F.concat_ws(": ", "which", F.col("rate_rounded").cast("string")).alias("caption")),
        "overall_rate": cohort.overall_rate(teams).select(
            F.lit("Overall").alias("name"), F.lit(None).cast("int").alias("year"), "rate",
            F.lit(None).cast("bigint").alias("n"), F.col("rate_rounded").cast("string").alias("caption")),
        "rank_conferences": cohort.rank_conferences(cohort.conference_rate(teams)).select(
            F.col("conference_name").alias("name"), F.lit(None).cast("int").alias("year"), "rate",
            F.lit(None).cast("bigint").alias("n"),
            F.format_string("%.3f-%.3f", "min_rate", "max_rate").alias("caption"), F.col("rank").cast("int").alias("rank")),
        "top_states": cohort.top_states(wh, cohort=base).select(
            F.col("team_state").alias("name"), F.lit(None).cast("int").alias("year"), "rate",
            "n", F.col("label").alias("caption")),
        "trend": cohort.trend_with_benchmark(cyr, cohort.yearly_rate(cyr)).select(
            F.col("series").alias("name"), "year", "rate", "n", F.lit(None).cast("string").alias("caption")),
    }
    out = teams.select(F.lit("team_rate").alias("section"), F.col("team_name").alias("name"),
                       F.lit(None).cast("int").alias("year"), "rate", "n",
                       F.lit(None).cast("int").alias("rank"), F.col("conference_name").alias("caption"))
    for name, df in sections.items():
        out = out.unionByName(df.select(F.lit(name).alias("section"), "*"), allowMissingColumns=True)
    report_path = f"{out_dir}/report.parquet"
    out.write.parquet(report_path)
    return spark.read.parquet(report_path)


# SQL statements of the same results, over views named after the tables.

COHORT_SQL = """
WITH qb AS (SELECT DISTINCT position_id FROM position_dim WHERE position_name = 'QB'),
roster AS (SELECT DISTINCT player_id, team_id, year FROM roster_fact
           WHERE position_id IN (SELECT position_id FROM qb)),
flags AS (SELECT player_id, flag FROM (
            SELECT player_id, flag, row_number() OVER (PARTITION BY player_id
              ORDER BY player_name NULLS FIRST, player_hometown NULLS FIRST, flag NULLS FIRST) AS rn
            FROM player_dim) WHERE rn = 1),
by_year AS (SELECT team_id, year, min(conference_id) AS conference_id FROM membership GROUP BY team_id, year),
first_conf AS (SELECT team_id, conference_id FROM (
            SELECT team_id, conference_id, row_number() OVER (PARTITION BY team_id
              ORDER BY year NULLS FIRST, conference_id NULLS FIRST) AS rn FROM membership) WHERE rn = 1),
cohort AS (
  SELECT r.player_id, r.team_id, r.year, coalesce(b.conference_id, f.conference_id) AS conference_id, fl.flag
  FROM roster r
  JOIN flags fl ON fl.player_id = r.player_id
  JOIN first_conf f ON f.team_id = r.team_id
  LEFT JOIN by_year b ON b.team_id = r.team_id AND b.year = r.year
  WHERE r.player_id IN (SELECT player_id FROM stat_fact)
    AND r.team_id IN (SELECT team_id FROM team_dim))
"""

POSITION_COHORT_SQL = COHORT_SQL + "SELECT * FROM cohort"

_TEAM_RATE_CTE = COHORT_SQL + """,
once AS (SELECT player_id, team_id, flag FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY year, team_id) AS rn FROM cohort) WHERE rn = 1),
latest AS (SELECT team_id, conference_id FROM (
  SELECT team_id, conference_id, row_number() OVER (PARTITION BY team_id
    ORDER BY year DESC NULLS LAST, conference_id) AS rn FROM membership) WHERE rn = 1),
team_rate AS (
  SELECT t.team_id, t.team_name, t.team_city, t.team_state, c.conference_name,
         CAST(sum(CAST(o.flag AS INT)) AS DOUBLE) / count(*) AS rate, CAST(count(*) AS BIGINT) AS n
  FROM once o JOIN team_dim t ON t.team_id = o.team_id
  LEFT JOIN latest l ON l.team_id = o.team_id
  LEFT JOIN conference_dim c ON c.conference_id = l.conference_id
  GROUP BY t.team_id, t.team_name, t.team_city, t.team_state, c.conference_name)
"""

TEAM_RATE_SQL = _TEAM_RATE_CTE + "SELECT * FROM team_rate ORDER BY rate DESC NULLS LAST, team_id"

STATE_RATE_SQL = _TEAM_RATE_CTE + """,
state_rate AS (SELECT team_state,
  CASE WHEN count(rate) = count(*) THEN avg(rate) END AS rate, CAST(count(*) AS BIGINT) AS teams
  FROM team_rate GROUP BY team_state)
SELECT * FROM state_rate"""

OVERALL_RATE_SQL = _TEAM_RATE_CTE + """,
o AS (SELECT sum(rate * n) / sum(CASE WHEN rate IS NOT NULL THEN n END) AS rate FROM team_rate)
SELECT rate, round(rate, 3) AS rate_rounded FROM o"""

_CONFERENCE_RATE_CTE = _TEAM_RATE_CTE + """,
conference_rate AS (SELECT conference_name,
  CASE WHEN count(rate) = count(*) THEN sum(rate * n) / sum(n) END AS rate,
  CAST(sum(n) AS BIGINT) AS n
  FROM team_rate GROUP BY conference_name)
"""

CONFERENCE_RATE_SQL = _CONFERENCE_RATE_CTE + "SELECT * FROM conference_rate"

_CONFERENCE_YEAR_RATE_CTE = COHORT_SQL + """,
per_season AS (SELECT year, conference_id, flag FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, year ORDER BY team_id) AS rn FROM cohort) WHERE rn = 1),
conference_year_rate AS (
  SELECT c.conference_name, p.year,
         CAST(sum(CAST(p.flag AS INT)) AS DOUBLE) / count(*) AS rate, CAST(count(*) AS BIGINT) AS n
  FROM per_season p LEFT JOIN conference_dim c ON c.conference_id = p.conference_id
  GROUP BY c.conference_name, p.year)
"""

CONFERENCE_YEAR_RATE_SQL = _CONFERENCE_YEAR_RATE_CTE + \
    "SELECT * FROM conference_year_rate ORDER BY conference_name, year"

STARTER_RATE_SQL = _CONFERENCE_YEAR_RATE_CTE + """,
attempts AS (SELECT player_id, year, max(CASE WHEN NOT isnan(passing_attempts) THEN passing_attempts END) AS attempts
  FROM stat_fact GROUP BY player_id, year),
starters AS (SELECT * FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.team_id, c.year ORDER BY a.attempts DESC, c.player_id) AS rn
  FROM cohort c JOIN attempts a ON a.player_id = c.player_id AND a.year = c.year WHERE a.attempts > 0) WHERE rn = 1),
rates AS (
  SELECT d.conference_name, s.year, CAST(sum(CAST(s.flag AS INT)) AS DOUBLE) / count(*) AS rate, CAST(count(*) AS BIGINT) AS n
  FROM starters s LEFT JOIN conference_dim d ON d.conference_id = s.conference_id GROUP BY d.conference_name, s.year)
SELECT r.*, l.rate AS listed_rate FROM rates r LEFT JOIN conference_year_rate l
  ON l.conference_name IS NOT DISTINCT FROM r.conference_name AND l.year IS NOT DISTINCT FROM r.year"""

ROSTER_HISTORY_SQL = r"""
WITH scrapes AS (
  SELECT *, row_number() OVER w AS place, lead(scrape_run) OVER w AS next_run
  FROM (SELECT DISTINCT year, team_name, scrape_run FROM roster_rows WHERE scrape_run IS NOT NULL)
  WINDOW w AS (PARTITION BY year, team_name ORDER BY scrape_run)),
listed AS (
  SELECT DISTINCT year, team_name, lower(regexp_replace(player_name, '^\s+|\s+$', '', 'g')) AS player_name, url, scrape_run
  FROM roster_rows
  WHERE url IS NULL OR regexp_full_match(url, '/[0-9]+/player/[^/]+/[^/]+/index\.html')),
stays AS (
  SELECT l.*, s.next_run,
         s.place - row_number() OVER (PARTITION BY l.year, l.team_name, l.player_name, l.url ORDER BY l.scrape_run) AS stay
  FROM listed l JOIN scrapes s ON s.scrape_run = l.scrape_run AND s.year IS NOT DISTINCT FROM l.year
                              AND s.team_name IS NOT DISTINCT FROM l.team_name)
SELECT year, team_name, player_name, url, min(scrape_run) AS first_run, max(scrape_run) AS last_run,
       CASE WHEN count(next_run) = count(*) THEN max(next_run) END AS gone_run
FROM stays GROUP BY year, team_name, player_name, url, stay"""

_YEARLY_RATE_CTE = _CONFERENCE_YEAR_RATE_CTE + """,
yearly_rate AS (SELECT year,
  CASE WHEN count(rate) = count(*) THEN sum(rate * n) / sum(n) END AS rate,
  CAST(sum(n) AS BIGINT) AS n
  FROM conference_year_rate GROUP BY year)
"""

YEARLY_RATE_SQL = _YEARLY_RATE_CTE + "SELECT * FROM yearly_rate"

EXTREME_STATES_SQL = STATE_RATE_SQL.replace("SELECT * FROM state_rate", "") + """,
rated AS (SELECT * FROM state_rate WHERE team_state IS NOT NULL AND rate IS NOT NULL),
lo AS (SELECT 'lowest' AS which, team_state, rate FROM rated ORDER BY rate, team_state LIMIT 1),
hi AS (SELECT 'highest' AS which, team_state, rate FROM rated ORDER BY rate DESC, team_state LIMIT 1)
SELECT which, team_state, rate, round(rate, 3) AS rate_rounded FROM (SELECT * FROM lo UNION ALL SELECT * FROM hi)"""

COMPLETE_WITH_LOOKUP_SQL = STATE_RATE_SQL.replace("SELECT * FROM state_rate", "") + """
SELECT s.state, s.fips, r.rate FROM state_codes s LEFT JOIN state_rate r ON r.team_state = s.state"""

RANK_CONFERENCES_SQL = _CONFERENCE_RATE_CTE + """
SELECT conference_name, rate,
  CASE WHEN rate IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM conference_rate c2
       WHERE c2.rate < c1.rate) AS INT) END AS rank,
  (SELECT min(rate) FROM conference_rate) AS min_rate,
  (SELECT max(rate) FROM conference_rate) AS max_rate
FROM conference_rate c1"""

TOP_STATES_SQL = _TEAM_RATE_CTE + """,
pooled AS (SELECT t.team_state, CAST(count(*) FILTER (WHERE o.flag) AS BIGINT) AS flagged,
  CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(o.flag) > 0 THEN CAST(count(*) FILTER (WHERE o.flag) AS DOUBLE) / count(*) END AS rate
  FROM once o JOIN team_dim t ON t.team_id = o.team_id
  WHERE t.team_state IS NOT NULL GROUP BY t.team_state)
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, team_state) AS INT) AS rank,
  team_state, flagged, n, rate, CAST(flagged AS VARCHAR) || '/' || CAST(n AS VARCHAR) AS label
FROM pooled ORDER BY rate DESC NULLS LAST, team_state LIMIT 5"""

TREND_WITH_BENCHMARK_SQL = _YEARLY_RATE_CTE + """
SELECT conference_name AS series, year, rate, n FROM conference_year_rate WHERE rate IS NOT NULL
UNION ALL
SELECT 'Overall' AS series, year, rate, CAST(NULL AS BIGINT) AS n FROM yearly_rate WHERE rate IS NOT NULL"""

UNLABELED_WORKLIST_SQL = """
WITH qb AS (SELECT DISTINCT position_id FROM position_dim WHERE position_name = 'QB'),
roster AS (SELECT player_id, team_id FROM (
  SELECT player_id, team_id, row_number() OVER (PARTITION BY player_id ORDER BY year, team_id) AS rn
  FROM roster_fact
  WHERE position_id IN (SELECT position_id FROM qb)
    AND team_id IN (SELECT team_id FROM team_dim)
    AND player_id IN (SELECT player_id FROM stat_fact)) WHERE rn = 1),
players AS (SELECT player_id, player_name, player_hometown, flag FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id
    ORDER BY player_name NULLS FIRST, player_hometown NULLS FIRST, flag NULLS FIRST) AS rn
  FROM player_dim) WHERE rn = 1),
teams AS (SELECT team_id, min(team_name) AS team_name FROM team_dim GROUP BY team_id)
SELECT p.player_id, p.player_name, p.player_hometown, t.team_name, 'QB' AS position_name,
       CAST(NULL AS BOOLEAN) AS flag
FROM players p JOIN roster r ON r.player_id = p.player_id JOIN teams t ON t.team_id = r.team_id
WHERE p.flag IS NULL
ORDER BY p.player_name, p.player_id"""
