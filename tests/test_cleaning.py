from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterlake.functions.similarity import char_score, token_score
from rosterlake.operators import clean, dedup
from rosterlake.plans import cleaning

from .oracle import assert_matches_sql, run_sql

CASES = [
    ("normalize_stat_headers", cleaning.NORMALIZE_STAT_HEADERS_SQL),
    ("expand_stat_names", cleaning.EXPAND_STAT_NAMES_SQL),
    ("coerce_numeric", cleaning.COERCE_NUMERIC_SQL),
    ("drop_empty_columns", cleaning.DROP_EMPTY_COLUMNS_SQL),
    ("drop_empty_rows", cleaning.DROP_EMPTY_ROWS_SQL),
    ("split_labels", cleaning.SPLIT_LABELS_SQL),
    ("pivot_stats", cleaning.PIVOT_STATS_SQL),
    ("build_image_manifest", cleaning.BUILD_IMAGE_MANIFEST_SQL),
    ("split_fact_tables", cleaning.SPLIT_FACT_TABLES_SQL),
    ("distinct_dimension", cleaning.DISTINCT_DIMENSION_SQL),
    ("distinct_rows", cleaning.DISTINCT_ROWS_SQL),
    ("dedup_keep_first", cleaning.DEDUP_KEEP_FIRST_SQL),
    ("repeated_keys", cleaning.REPEATED_KEYS_SQL),
    ("score_duplicate_pairs", cleaning.SCORE_DUPLICATE_PAIRS_SQL),
    ("fuzzy_dedup", cleaning.FUZZY_DEDUP_SQL),
    ("player_identity_clusters", cleaning.PLAYER_IDENTITY_CLUSTERS_SQL),
    ("dataset_counts", cleaning.DATASET_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_cleaning_matches_sql(spark, data_dir, name, sql):
    assert_matches_sql(getattr(cleaning, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_cleaning_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(cleaning, name)(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_players_within_five_percent(spark, data_dir):
    got = {r.team_name: r.players for r in cleaning.approx_distinct_players_by_team(spark, data_dir).collect()}
    _, exact = run_sql(data_dir, cleaning.EXACT_DISTINCT_PLAYERS_BY_TEAM_SQL)
    assert set(got) == {t for t, _ in exact}
    for team, n in exact:
        assert abs(got[team] - n) <= 0.05 * n


def test_weight_quantiles_within_one_percent_of_rank(spark, data_dir):
    got = {r.position_name: r for r in cleaning.weight_quantiles_by_position(spark, data_dir).collect()}
    _, rows = run_sql(data_dir, cleaning.EXACT_WEIGHTS_BY_POSITION_SQL)
    by_pos = defaultdict(list)
    for pos, w in rows:
        by_pos[pos].append(w)
    assert set(got) == set(by_pos)
    for pos, ws in by_pos.items():
        ws.sort()
        n = len(ws)
        assert got[pos].n == n
        for q, v in ((0.5, got[pos].p50), (0.9, got[pos].p90)):
            lo = ws.index(v) + 1
            hi = n - ws[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_normalize_examples(spark):
    df = spark.createDataFrame([(t,) for t in ["Yards/Att", "Int. Ret.", "1XP", "TB %", "All-Purpose Running"]],
                               "raw string")
    got = dict(df.select("raw", clean.normalize_name("raw").alias("n")).collect())
    assert got == {"Yards/Att": "yards_att", "Int. Ret.": "int_ret", "1XP": "1xp", "TB %": "tb__",
                   "All-Purpose Running": "all_purpose_running"}


def test_stat_name_example(spark):
    df = spark.createDataFrame([("Passing", "Yards/Att"), ("Scoring", "2XP"), ("Rushing", "TD")],
                               "caption string, header string")
    got = {r.stat_name for r in clean.expand_stat_names(df).collect()}
    assert got == {"passing_yards_attempted", "scoring_two_xp", "rushing_touchdown"}


def test_coerce_numeric_examples(spark):
    vals = [" 12 ", "-7", "12.5", "-", "1,234", "NaN", "1d", "1e5", None, "+3", "99999999999"]
    df = spark.createDataFrame(list(enumerate(vals)), "cell_id long, value string")
    got = {r.cell_id: (r.value_int, r.value_double) for r in clean.coerce_numeric(df).collect()}
    assert got == {0: (12, 12.0), 1: (-7, -7.0), 2: (None, 12.5), 3: (None, None), 4: (None, None),
                   5: (None, None), 6: (None, None), 7: (None, None), 8: (None, None), 9: (3, 3.0),
                   10: (None, 99999999999.0)}


def test_drop_empty_rows_keeps_zero(spark):
    df = spark.createDataFrame([(1, None, None), (2, 0.0, None), (3, float("nan"), None)],
                               "player_id long, a double, b double")
    assert [r.player_id for r in clean.drop_empty_rows(df, ["a", "b"]).collect()] == [2]


def test_hometown_pairs(spark):
    # Made-up players and hometown spellings.
    rows = [(1, "A", "Maple Ridge, OH"), (2, "A", "Mapleridge, OH"),
            (3, "B", "Cedarsville, TX"), (4, "B", "Cedarville, TX"),
            (5, "C", "Lake Elm, MN"), (6, "C", "Elm Lake, MN"),
            (7, "D", "Austin, TX"), (8, "D", "Dallas, TX"),
            (9, "E", "Portland, OR"), (10, "E", "Portland, ME"),
            (11, "F", "Springfield, IL"), (12, "F", None),
            (13, "G", "x, TX"), (14, "G", "x, TX"), (15, "G", "x, TX")]
    df = spark.createDataFrame(rows, "player_id long, player_name string, player_hometown string")
    got = {r.id_a: r.is_match for r in dedup.score_duplicate_pairs(df).collect()}
    assert got == {1: True, 3: True, 5: True, 7: False, 9: False, 11: False}
    kept = {r.player_id: r.kept_id for r in dedup.fuzzy_dedup(df).collect()}
    assert kept[2] == 1 and kept[8] == 8 and kept[14] == 14


def test_matching_towns_are_found_once_an_area(spark):
    towns = ["cedar falls", "cedar fals", "ceder falls", "falls cedar", "pine creek", "pine creeks", "creek", "st. paul", "st paul", "rome", "roma",
             "north pine creek", "aaaaaaaaaaaa", "aaaaaaaaaaa", "aaaabaaaaaaa"]
    rows = spark.createDataFrame([(area, town) for area in ("=tx", "") for town in towns], "area string, town string")
    got = [tuple(r) for r in dedup.matching_towns(rows).collect()]
    scores = rows.selectExpr("area", "town as town_a").join(rows.selectExpr("area", "town as town_b"), "area").filter("town_a < town_b")
    a, b = F.col("town_a"), F.col("town_b")
    want = [tuple(r) for r in scores.filter((char_score(a, b) > 0.8) | (token_score(a, b) > 0.8)).collect()]
    assert sorted(got) == sorted(want) and len(got) > 10


def test_identity_clusters_follow_chains(spark):
    # Made-up hometown spellings: each neighbour pair differs by one letter.
    rows = [(1, "Vale, Sam", "Abcdefghij, OH"), (2, " vale, sam", "Abcdefghiz, OH"),
            (3, "Vale, Sam", "Abcdefghzz, OH"), (4, "Vale, Sam", "Abcdefghzz, TX"),
            (5, "Vale, Sam", None), (6, "Oakes, Lee", "Abcdefghij, OH")]
    df = spark.createDataFrame(rows, "player_id long, player_name string, player_hometown string")
    got = {r.player_id: r.cluster_id for r in dedup.player_identity_clusters(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_few_towns_of_a_name_are_compared_without_the_states_other_towns(spark, monkeypatch):
    # Made-up players: 12 towns of one state, two of them at most with the same name.
    towns = ["cedar falls", "cedar fals", "pine creek", "pine creeks", "st. paul", "st paul", "north pine", "pine north", "rome", "roma",
             "aaaaaaaaaaaa", "aaaabaaaaaaa"]
    rows = [(i, f"Vale, {i // 2}", f"{town}, TX") for i, town in enumerate(towns)] + [(i + 20, "Oakes, Lee", f"{town}, TX") for i, town in enumerate(towns)]
    df = spark.createDataFrame(rows, "player_id long, player_name string, player_hometown string")

    def clusters(**options):
        nodes, edges = dedup.identity_links(df, **options)
        return sorted(map(tuple, dedup.connected_components(nodes.withColumnRenamed("player_id", "id"), edges).collect()))

    through_the_state = clusters(crowded=2)
    monkeypatch.setattr(dedup, "matching_towns", None)
    assert clusters() == through_the_state
    assert dict(through_the_state)[1] == 0 and dict(through_the_state)[7] == 6 and dict(through_the_state)[9] == 9


def test_build_image_manifest_without_comma(spark):
    # Made-up worklist rows.
    df = spark.createDataFrame([(1, "Madonna", "Alder"), (2, "Vale, Sam", "Birch")],
                               "player_id long, player_name string, team_name string")
    got = {(r.player_id, r.i): (r.query, r.file_name) for r in clean.build_image_manifest(df).collect()}
    assert got[(1, 0)] == ("Madonna football Alder", "Madonna_Alder_0.jpeg")
    assert got[(2, 2)] == ("Sam Vale football Birch", "Vale_Sam_Birch_2.jpeg")
    assert len(got) == 6


def _cells(spark, rows):
    # Made-up statistic cells: (cell_id, page_url, caption, header, value, cell_pos).
    return spark.createDataFrame(
        [(i, url, cap, head, val, pos, None) for i, (url, cap, head, val, pos) in enumerate(rows)],
        "cell_id long, page_url string, caption string, header string, value string, cell_pos int, "
        "scraped_at timestamp")


def test_pivot_drop_empty_matches_row_filter(spark):
    rows = [("/a", "Passing", "Yards", "12", 1), ("/a", "Passing", "Yards", "n/a", 2),  # last cell unparsable
            ("/b", "Kicking", "Longest Kick Ever", "40", 1),                        # only an unlisted measure
            ("/c", "Passing", "Yards", "0", 1), ("/c", "Rushing", "Touchdown", "3", 2),
            ("/d", None, "Yards", "7", 1)]                                             # no caption
    cells = _cells(spark, rows)
    plain = clean.pivot_stats(cells)
    assert sorted(r.page_url for r in plain.collect()) == ["/a", "/b", "/c"]
    kept = clean.pivot_stats(cells, drop_empty=True)
    by_filter = clean.drop_empty_rows(plain, list(clean.STAT_MEASURES))
    assert sorted(kept.collect()) == sorted(by_filter.collect())
    assert [(r.page_url, r.passing_yards, r.rushing_touchdown) for r in kept.collect()] == [("/c", 0.0, 3.0)]


def test_pivot_drop_empty_filters_one_column(spark):
    cells = _cells(spark, [("/a", "Passing", "Yards", "12", 1)])
    kept = clean.pivot_stats(cells, drop_empty=True)
    wide = kept.select("page_url", *[kept[m].cast("double").alias(m) for m in clean.STAT_MEASURES])
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert any("_any" in line for line in filters)
    assert not [line for line in filters if any(m in line for m in clean.STAT_MEASURES)]


def test_components_of_paths_have_short_plans(spark):
    """Long paths need more rounds, which the plan doesn't show."""
    def components(length):
        edges = spark.range(length).selectExpr("id AS src", "id + 1 AS dst").union(spark.createDataFrame([(900, 901), (905, 905)], "src long, dst long"))
        return dedup.connected_components(spark.range(length + 2).union(spark.range(900, 906)), edges)

    short, long = components(2), components(60)
    assert {r.id: r.label for r in long.collect()} == {**{i: 0 for i in range(61)}, 61: 61, 900: 900, 901: 900, **{i: i for i in range(902, 906)}}
    plans = [len(df._jdf.queryExecution().optimizedPlan().toString()) for df in (short, long)]
    assert abs(plans[0] - plans[1]) < 20
