import datetime
import itertools
import re

import numpy as np
import pytest

from rosterlake.functions import html as H
from rosterlake.operators import extract, history, inference
from rosterlake.plans import comparisons

from .oracle import assert_matches_sql
from .pages_fixture import PAGES, SCHEMA
from .test_plans import plan_text

CASES = [("season_progress", comparisons.SEASON_PROGRESS_SQL), ("statistics_as_of_scrape", comparisons.STATISTICS_AS_OF_SCRAPE_SQL),
         ("load_reconciliation", comparisons.LOAD_RECONCILIATION_SQL),
         ("team_rate_changes", comparisons.TEAM_RATE_CHANGES_SQL), ("quarterback_moves", comparisons.QUARTERBACK_MOVES_SQL)]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_comparison_matches_sql(spark, request, tables, name, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(getattr(comparisons, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_renamed_players_equal_a_search(spark, request, tables):
    """Persons found by going from entry to entry until no more belong to them."""
    folder = request.getfixturevalue(tables)
    entries = set()
    for r in spark.read.parquet(f"{folder}/roster_rows.parquet").collect():
        page = re.fullmatch(r"/[0-9]+/player/[^/]+/([0-9]+)/index\.html", r.url) if r.url else None
        if r.url is None or page:
            entries.add((r.player_name.strip().lower(), (r.player_hometown or "").strip().lower() or None, int(page[1]) if page else None))
    shared = {}
    for entry in entries:
        name, town, number = entry
        for key in [("number", number)] * (number is not None) + [(name, town)] * (town is not None):
            shared.setdefault(key, set()).add(entry)
    expected, left = set(), set(entries)
    while left:
        person, tried = set(), [left.pop()]
        while tried:
            entry = tried.pop()
            person.add(entry)
            name, town, number = entry
            tried.extend((shared.get(("number", number), set()) | shared.get((name, town), set())) - person)
        left -= person
        first = min((number for *_, number in person if number is not None), default=None)
        expected |= {(*entry, first, len({entry[:2] for entry in person})) for entry in person}
    got = [tuple(r) for r in comparisons.link_renamed_players(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(spellings > 1 for *_, spellings in got)


def test_a_page_gives_one_row_of_layout_marks():
    root = H.parse('<table class="a b"><tr><td>1</td><th>G</th></tr></table><table class="a"></table>')
    assert list(extract._layout_marks("/p", root)) == [("/p", ["table", "table.a", "table.b", "td", "th", "th:1:G", "tr"])]


def test_layout_drift(spark):
    """A made-up new crawl in which rosters swap two columns and lose their container's class."""
    old = spark.createDataFrame(PAGES, SCHEMA)
    new = spark.createDataFrame([(i, url.replace("2016", "2018"), t, status, html and html.replace("<th>No</th><th>Name</th>", "<th>Name</th><th>No</th>")
                                  .replace("team-roster", "players")) for i, url, t, status, html in PAGES if "/conference/" not in url], SCHEMA)
    got = {(r.kind, r.mark): (r.old_share, r.new_share, r.drifted) for r in extract.layout_drift(old, new).collect()}
    assert {key for key, (*_, drifted) in got.items() if drifted} == {
        ("roster", mark) for mark in ("th:0:No", "th:1:Name", "th:0:Name", "th:1:No", "div.team-roster", "div.players")}
    assert got["roster", "th:2:Pos"] == (1, 1, False) and got["index", "div.conference"] == (1, 1, False)
    assert ("player", "table.gamelog") in got and {kind for kind, _ in got} == {"index", "team", "roster", "player"}
    assert extract.layout_drift(old, new.limit(0)).count() == 0


def test_progress_exchanges_the_cells_once(spark):
    """Made-up scrapes of two runs: a repeated cell, a corrected one, one older than both runs and cells without a page."""
    at = lambda day: datetime.datetime(2017, 9, day)
    rows = spark.createDataFrame([(1, at(5)), (1, at(6)), (2, at(12)), (None, at(1))], "scrape_run int, scraped_at timestamp")
    cells = spark.createDataFrame(
        [(1, "/p", at(1), "Passing", "TD", "1", 0), (2, "/p", at(7), "Passing", "TD", "3", 0), (2, "/p", at(7), "Passing", "TD", "3", 0),
         (3, "/p", at(12), "Passing", "TD", "5", 0), (4, "/p", at(12), "Passing", "TD", "4", 1), (5, "/p", at(12), None, "TD", "9", 0),
         (6, None, at(6), "Passing", "TD", "2", 0), (7, None, at(13), "Passing", "TD", "2.5", 0), (8, None, at(13), "Passing", None, "8", 0),
         (9, None, None, "Rushing", "TD", "6", 0), (10, "/p", at(13), "Rushing", "TD", "-", 0)],
        "cell_id bigint, page_url string, scraped_at timestamp, caption string, header string, value string, cell_pos int")
    got = history.season_progress(rows, cells)
    assert plan_text(got).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("/p", "passing_touchdown", 1, 3.0, None), ("/p", "passing_touchdown", 2, 4.0, 1.0),
        (None, "passing_touchdown", 1, 2.0, None), (None, "passing_touchdown", 2, 2.5, 0.5),
        (None, None, 2, 8.0, None), (None, "rushing_touchdown", 1, 6.0, None)], key=str)


def test_statistics_take_the_latest_earlier_entry(spark):
    """Made-up scrapes of one player: before, between and at the moment of roster entries, two of them scraped together."""
    page = "/2017/player/1/7/index.html"
    at = lambda day: datetime.datetime(2017, 9, day)
    rows = spark.createDataFrame(
        [(at(day), 2017, team, ordinal, "Doe, J", position, "FR", url) for day, team, ordinal, position, url in [
            (3, "A", 9, "QB", page), (5, "A", 4, "WR", page), (5, "A", 2, "TE", page), (5, "A", 2, "TE", page), (4, "A", 1, "Totals", "/stats/totals.html"),
            (1, "A", 1, "K", None)]],
        "scraped_at timestamp, year int, team_name string, ordinal int, player_name string, position_name string, year_in_school string, url string")
    cells = spark.createDataFrame(
        [(i, page, day and at(day), "Passing", "G", str(i)) for i, day in enumerate([2, 3, 4, 5, 9, None])] + [(6, "/stats/totals.html", at(9), "Passing", "G", "1")],
        "cell_id long, page_url string, scraped_at timestamp, caption string, header string, value string")
    got = {r.cell_id: (r.listed_at and r.listed_at.day, r.position_name) for r in history.statistics_as_of_scrape(rows, cells).collect()}
    assert got == {0: (None, None), 1: (3, "QB"), 2: (3, "QB"), 3: (5, "TE"), 4: (5, "TE"), 5: (None, None)}
    assert history.statistics_as_of_scrape(rows.limit(0), cells).count() == 6


PLAYERS = "conference_name string, year int, state string, flag boolean"


def test_gap_test_equals_all_deals(spark):
    """Made-up conferences so small that all ways to deal the flags can be counted."""
    rows = [("North", 2016, None, flag) for flag in (True, True, True, False)] + [("South", 2016, None, flag) for flag in (False, False, True)] + \
           [(None, 2016, None, False)] * 3
    sizes, flags = (4, 3, 3), 4
    gaps = []
    for chosen in itertools.combinations(range(10), flags):
        counts = [sum(first <= i < first + n for i in chosen) / n for first, n in zip((0, 4, 7), sizes)]
        gaps.append(max(counts) - min(counts))
    got = inference.gap_test(spark.createDataFrame(rows, PLAYERS)).first()
    assert (got.conferences, got.players, got.gap) == (3, 10, 0.75)
    assert abs(got.chance - np.mean(np.array(gaps) >= 0.75 - 1e-9)) < 0.005
    same = spark.createDataFrame([("North", 2016, None, True), ("South", 2016, None, True)], PLAYERS)
    assert tuple(inference.gap_test(same).first()) == (2, 2, 0.0, 1.0)
    assert tuple(inference.gap_test(same.limit(0)).first()) == (0, 0, None, None)


def test_adjusted_rates(spark):
    """Made-up players whose flags depend on their state alone: the conferences' rates differ, the adjusted ones hardly do."""
    rows = [(conference, 2016, state, i < 100 * share) for conference, states in (("North", "AAAB"), ("South", "ABBB"))
            for place, state in enumerate(states) for i, share in ((i, {"A": 0.8, "B": 0.2}[state]) for i in range(100))]
    got = {r.conference_name: r for r in inference.adjusted_rates(spark.createDataFrame(rows, PLAYERS)).collect()}
    assert (got["North"].n, got["North"].rate, got["South"].rate) == (400, 0.65, 0.35)
    assert abs(got["North"].adjusted_rate - got["South"].adjusted_rate) < 0.01
    equal = inference.adjusted_rates(spark.createDataFrame([("North", 2016, None, True), (None, 2016, "A", True)], PLAYERS)).collect()
    assert {tuple(r) for r in equal} == {("North", 1, 1.0, 1.0), (None, 1, 1.0, 1.0)}
    assert inference.adjusted_rates(spark.createDataFrame([], PLAYERS)).count() == 0


def test_effects_have_the_least_loss():
    draw = np.random.default_rng(4)
    codes, n = draw.integers(0, 4, (60, 3)), draw.integers(1, 9, 60).astype(float)
    flagged = np.floor(draw.random(60) * (n + 1))

    def loss(constant, effects):
        score = constant + sum(effect[codes[:, i]] for i, effect in enumerate(effects))
        return (n * np.logaddexp(0, score) - flagged * score).sum() + sum((effect**2).sum() for effect in effects) / 2

    constant, effects = inference.fit_effects(codes, n, flagged)
    for _ in range(200):
        assert loss(constant, effects) <= loss(constant + draw.normal(0, 1e-3), [effect + draw.normal(0, 1e-3, 4) for effect in effects])


def test_reports_of_the_tables(spark, data_dir):
    drift = comparisons.page_layout_drift(spark, data_dir)
    assert drift.columns == ["kind", "mark", "old_share", "new_share", "drifted"] and drift.count() > 0
    rates, gap = comparisons.adjusted_conference_rate(spark, data_dir).collect(), comparisons.conference_gap_test(spark, data_dir).first()
    assert gap.players == sum(r.n for r in rates) and gap.conferences == len(rates)
    assert abs(gap.gap - (max(r.rate for r in rates) - min(r.rate for r in rates))) < 1e-12
