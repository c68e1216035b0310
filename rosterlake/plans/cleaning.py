"""Cleaning and de-duplication jobs over a table folder.

Each job takes (spark, folder) and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over views named after the
tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean, cohort, dedup
from ..schema import HEADER_ALIASES, STAT_MEASURES
from ..sources.tables import read_table, read_tables
from .reports import UNLABELED_WORKLIST_SQL


def normalize_stat_headers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_stat_headers(read_table(spark, folder, "stat_cells"))


def expand_stat_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean.expand_stat_names(read_table(spark, folder, "stat_cells"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return clean.coerce_numeric(read_table(spark, folder, "stat_cells"))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_empty_columns(read_table(spark, folder, "stat_fact"))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_empty_rows(read_table(spark, folder, "stat_fact"))


def split_labels(spark: SparkSession, folder: str) -> DataFrame:
    return clean.split_labels(read_table(spark, folder, "label_sheet"))


def pivot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return clean.pivot_stats(read_table(spark, folder, "stat_cells"))


def build_image_manifest(spark: SparkSession, folder: str) -> DataFrame:
    wh = read_tables(spark, folder, ["player_dim", "roster_fact", "stat_fact", "position_dim", "team_dim"])
    return clean.build_image_manifest(cohort.unlabeled_worklist(wh))


def split_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "roster_rows")
    return rows.select("year", "team_name", "player_name", "player_hometown", "position_name",
                       "year_in_school", "height", "weight").distinct()


def distinct_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_dimension(read_table(spark, folder, "roster_rows"))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_rows(read_table(spark, folder, "roster_rows"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    kept = dedup.dedup_keep_first(read_table(spark, folder, "roster_rows"))
    return kept.select("player_name", "player_hometown", "team_name", "position_name", "year", "ordinal")


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    players = read_table(spark, folder, "player_dim")
    return dedup.repeated_keys(players, "player_name", 2).select("player_id", "player_name", "player_hometown")


def score_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.score_duplicate_pairs(read_table(spark, folder, "player_dim"))


def fuzzy_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.fuzzy_dedup(read_table(spark, folder, "player_dim"))


def player_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.player_identity_clusters(read_table(spark, folder, "player_dim"))


def approx_distinct_players_by_team(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "roster_rows")
    return dedup.approx_distinct_per_group(rows, "team_name", ["player_name", "player_hometown"])


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dataset_counts(read_table(spark, folder, "roster_rows"))


def weight_quantiles_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.weight_quantiles(read_table(spark, folder, "roster_fact"),
                                  read_table(spark, folder, "position_dim"))


# SQL statements of the same results, over views named after the tables.

def _sql_normalize(expr: str) -> str:
    return f"replace(regexp_replace(lower({expr}), '[\\s/\\\\%-]', '_', 'g'), '.', '')"


def _sql_alias(expr: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in HEADER_ALIASES.items())
    return f"(CASE {expr} {whens} ELSE {expr} END)"


def _sql_stat_name(caption: str, header: str) -> str:
    return f"({_sql_normalize(caption)} || '_' || {_sql_alias(_sql_normalize(header))})"


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _sql_double(expr: str) -> str:
    t = _sql_trim(expr)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({t} AS DOUBLE) END)"


def _sql_int(expr: str) -> str:
    t = _sql_trim(expr)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END)"


NORMALIZE_STAT_HEADERS_SQL = f"""
WITH raw AS (SELECT caption AS raw FROM stat_cells WHERE caption IS NOT NULL
             UNION SELECT header FROM stat_cells WHERE header IS NOT NULL)
SELECT raw, {_sql_normalize('raw')} AS normalized FROM raw"""

EXPAND_STAT_NAMES_SQL = f"""
SELECT caption, header, {_sql_stat_name('caption', 'header')} AS stat_name
FROM (SELECT DISTINCT caption, header FROM stat_cells WHERE caption IS NOT NULL AND header IS NOT NULL)"""

COERCE_NUMERIC_SQL = f"""
SELECT cell_id, {_sql_int('value')} AS value_int, {_sql_double('value')} AS value_double FROM stat_cells"""

DROP_EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS column_name, count(*) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m})) > 0 AS has_value "
    f"FROM stat_fact" for m in STAT_MEASURES)

DROP_EMPTY_ROWS_SQL = "SELECT * FROM stat_fact WHERE " + " OR ".join(
    f"({m} IS NOT NULL AND NOT isnan({m}))" for m in STAT_MEASURES)

SPLIT_LABELS_SQL = f"""
SELECT player_id, flag,
  CASE WHEN flag IS NULL OR {_sql_trim('flag')} = '' THEN 'ignore'
       WHEN {_sql_trim('flag')} = 'duplicate' THEN 'delete'
       WHEN {_sql_trim('flag')} IN ('1', '0') THEN 'update' ELSE 'reject' END AS action,
  CASE WHEN {_sql_trim('flag')} = '1' THEN true WHEN {_sql_trim('flag')} = '0' THEN false END AS new_flag
FROM label_sheet"""

PIVOT_STATS_SQL = f"""
WITH named AS (SELECT page_url, {_sql_stat_name('caption', 'header')} AS stat_name,
                      {_sql_double('value')} AS v, scraped_at, cell_pos, cell_id
               FROM stat_cells WHERE caption IS NOT NULL),
last AS (SELECT page_url, stat_name, v FROM (
  SELECT *, row_number() OVER (PARTITION BY page_url, stat_name
                               ORDER BY scraped_at DESC, cell_pos DESC, cell_id DESC) AS rn FROM named)
  WHERE rn = 1)
SELECT page_url, {', '.join(f"max(v) FILTER (WHERE stat_name = '{m}') AS {m}" for m in STAT_MEASURES)}
FROM last GROUP BY page_url"""

BUILD_IMAGE_MANIFEST_SQL = f"""
WITH w AS ({UNLABELED_WORKLIST_SQL}),
parts AS (SELECT player_id, team_name,
  CASE WHEN position(', ' IN player_name) > 0 THEN substr(player_name, 1, position(', ' IN player_name) - 1)
       ELSE player_name END AS last,
  CASE WHEN position(', ' IN player_name) > 0 THEN substr(player_name, position(', ' IN player_name) + 2) END AS first
  FROM w)
SELECT player_id, CAST(r.i AS INTEGER) AS i, concat_ws(' ', first, last, 'football', team_name) AS query,
       concat_ws('_', last, first, team_name, CAST(r.i AS VARCHAR)) || '.jpeg' AS file_name
FROM parts CROSS JOIN range(0, 3) AS r(i)"""

SPLIT_FACT_TABLES_SQL = """
SELECT DISTINCT year, team_name, player_name, player_hometown, position_name, year_in_school, height, weight
FROM roster_rows"""

DISTINCT_DIMENSION_SQL = """
SELECT DISTINCT 'team' AS kind, team_name AS name FROM roster_rows WHERE team_name IS NOT NULL
UNION
SELECT DISTINCT 'position', position_name FROM roster_rows WHERE position_name IS NOT NULL"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM roster_rows"

DEDUP_KEEP_FIRST_SQL = """
WITH p1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, player_hometown
    ORDER BY year, team_name, ordinal, scrape_run, scraped_at, number NULLS FIRST, position_name NULLS FIRST,
             year_in_school NULLS FIRST, height NULLS FIRST, weight NULLS FIRST, last_school NULLS FIRST,
             url NULLS FIRST) AS rn FROM roster_rows) WHERE rn = 1),
p2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_name, team_name, position_name
    ORDER BY year, ordinal, scrape_run, scraped_at, number NULLS FIRST, year_in_school NULLS FIRST,
             height NULLS FIRST, weight NULLS FIRST, player_hometown NULLS FIRST, last_school NULLS FIRST,
             url NULLS FIRST) AS rn2 FROM p1) WHERE rn2 = 1)
SELECT player_name, player_hometown, team_name, position_name, year, ordinal FROM p2"""

REPEATED_KEYS_SQL = """
SELECT player_id, player_name, player_hometown FROM player_dim
WHERE player_name IN (SELECT player_name FROM player_dim GROUP BY player_name HAVING count(*) = 2)"""

_HOMETOWN_PARTS = """
  CASE WHEN position(',' IN lower({h})) > 0
       THEN trim(substr(lower({h}), 1, length(lower({h})) - position(',' IN reverse(lower({h})))))
       ELSE trim(lower({h})) END AS town_{s},
  CASE WHEN position(',' IN lower({h})) > 0
       THEN trim(substr(lower({h}), length(lower({h})) - position(',' IN reverse(lower({h}))) + 2)) END AS state_{s}"""

_SCORES = """
  CASE WHEN ok THEN 1.0 - levenshtein(town_a, town_b) / greatest(length(town_a), length(town_b)) END AS char_score,
  CASE WHEN ok THEN len(list_intersect(ta, tb)) / least(len(ta), len(tb)) END AS token_score"""

SCORE_DUPLICATE_PAIRS_SQL = f"""
WITH two AS (SELECT player_name, min(player_id) AS id_a, max(player_id) AS id_b FROM player_dim
             GROUP BY player_name HAVING count(*) = 2),
h AS (SELECT t.id_a, t.id_b, a.player_hometown AS ha, b.player_hometown AS hb
      FROM two t JOIN player_dim a ON a.player_id = t.id_a AND a.player_name = t.player_name
                 JOIN player_dim b ON b.player_id = t.id_b AND b.player_name = t.player_name),
parts AS (SELECT id_a, id_b, {_HOMETOWN_PARTS.format(h='ha', s='a')}, {_HOMETOWN_PARTS.format(h='hb', s='b')}
          FROM h),
toks AS (SELECT *, state_a IS NOT DISTINCT FROM state_b AND coalesce(town_a, '') <> '' AND coalesce(town_b, '') <> '' AS ok,
                list_distinct(list_filter(string_split_regex(town_a, '\\s+'), lambda x: x <> '')) AS ta,
                list_distinct(list_filter(string_split_regex(town_b, '\\s+'), lambda x: x <> '')) AS tb
         FROM parts),
scored AS (SELECT id_a, id_b, {_SCORES} FROM toks)
SELECT id_a, id_b, char_score, token_score, coalesce(char_score > 0.8 OR token_score > 0.8, false) AS is_match
FROM scored"""

FUZZY_DEDUP_SQL = f"""
WITH pairs AS ({SCORE_DUPLICATE_PAIRS_SQL}),
losers AS (SELECT id_b AS player_id, id_a AS kept_id FROM pairs WHERE is_match AND id_a <> id_b)
SELECT p.player_id, coalesce(l.kept_id, p.player_id) AS kept_id, coalesce(l.kept_id, p.player_id) = p.player_id AS survives
FROM (SELECT DISTINCT player_id FROM player_dim) p LEFT JOIN losers l ON l.player_id = p.player_id"""

PLAYER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE recs AS (
  SELECT player_id, lower(trim(player_name)) AS name_key, {_HOMETOWN_PARTS.format(h='player_hometown', s='x')}
  FROM player_dim),
pairs AS (
  SELECT a.player_id AS id_a, b.player_id AS id_b, a.town_x AS town_a, b.town_x AS town_b,
         list_distinct(list_filter(string_split_regex(a.town_x, '\\s+'), lambda x: x <> '')) AS ta,
         list_distinct(list_filter(string_split_regex(b.town_x, '\\s+'), lambda x: x <> '')) AS tb,
         true AS ok
  FROM recs a JOIN recs b ON a.name_key = b.name_key AND a.state_x IS NOT DISTINCT FROM b.state_x
   AND a.player_id < b.player_id
  WHERE coalesce(a.town_x, '') <> '' AND coalesce(b.town_x, '') <> ''),
links AS (SELECT id_a, id_b FROM (SELECT id_a, id_b, {_SCORES} FROM pairs)
          WHERE char_score > 0.8 OR token_score > 0.8),
edges AS (SELECT id_a AS s, id_b AS d FROM links UNION SELECT id_b, id_a FROM links),
reach(s, d) AS (
  SELECT player_id, player_id FROM recs
  UNION
  SELECT r.s, e.d FROM reach r JOIN edges e ON e.s = r.d)
SELECT s AS player_id, min(d) AS cluster_id FROM reach GROUP BY s"""

DATASET_COUNTS_SQL = """
SELECT CAST(count(DISTINCT year) AS BIGINT) AS seasons, CAST(count(DISTINCT team_name) AS BIGINT) AS teams,
       CAST(count(DISTINCT position_name) AS BIGINT) AS positions,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT player_name, player_hometown FROM roster_rows
                                             WHERE player_name IS NOT NULL)) AS players
FROM roster_rows"""

# Exact counterparts of the approximate jobs, for tolerance checks.
EXACT_DISTINCT_PLAYERS_BY_TEAM_SQL = """
SELECT team_name, CAST(count(*) AS BIGINT) AS players
FROM (SELECT DISTINCT team_name, player_name, player_hometown FROM roster_rows) GROUP BY team_name"""

EXACT_WEIGHTS_BY_POSITION_SQL = """
SELECT p.position_name, r.weight FROM roster_fact r JOIN position_dim p ON p.position_id = r.position_id
WHERE r.weight IS NOT NULL"""
