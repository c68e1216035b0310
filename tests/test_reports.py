import pytest

from rosterlake.operators import history
from rosterlake.operators.clean import union_ragged
from rosterlake.operators.cohort import select_series
from rosterlake.plans import reports
from rosterlake.schema import SPECS, STAT_MEASURES
from rosterlake.sources.tables import write_tables

from .oracle import assert_matches_sql

CASES = [
    ("position_cohort", reports.POSITION_COHORT_SQL),
    ("team_rate", reports.TEAM_RATE_SQL),
    ("state_rate", reports.STATE_RATE_SQL),
    ("overall_rate", reports.OVERALL_RATE_SQL),
    ("conference_rate", reports.CONFERENCE_RATE_SQL),
    ("conference_year_rate", reports.CONFERENCE_YEAR_RATE_SQL),
    ("starter_rate", reports.STARTER_RATE_SQL),
    ("roster_history", reports.ROSTER_HISTORY_SQL),
    ("yearly_rate", reports.YEARLY_RATE_SQL),
    ("extreme_states", reports.EXTREME_STATES_SQL),
    ("complete_with_lookup", reports.COMPLETE_WITH_LOOKUP_SQL),
    ("rank_conferences", reports.RANK_CONFERENCES_SQL),
    ("top_states", reports.TOP_STATES_SQL),
    ("trend_with_benchmark", reports.TREND_WITH_BENCHMARK_SQL),
    ("unlabeled_worklist", reports.UNLABELED_WORKLIST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, name, sql):
    assert_matches_sql(getattr(reports, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(reports, name)(spark, odd_dir), odd_dir, sql)


@pytest.fixture()
def small_warehouse(spark, scratch):
    """Three made-up quarterbacks on two teams of two conferences."""
    def table(name, rows):
        return spark.createDataFrame(rows, SPECS[name].schema)

    measures = len(STAT_MEASURES)
    write_tables({
        "conference_dim": table("conference_dim", [(1, "North"), (2, "South")]),
        "team_dim": table("team_dim", [(1, "Alder", "A", "OH"), (2, "Birch", "B", "TX")]),
        "position_dim": table("position_dim", [(1, "QB")]),
        "player_dim": table("player_dim", [(1, "One", None, True), (2, "Two", None, False), (3, "Three", None, False)]),
        "membership": table("membership", [(1, 1, 2016, 9, 3), (2, 2, 2016, 3, 9)]),
        "roster_fact": table("roster_fact", [(p, t, 1, 2016, "FR", None, None) for p, t in ((1, 1), (2, 1), (3, 2))]),
        "stat_fact": table("stat_fact", [(p, 2016, *[float(p)] * measures) for p in (1, 2, 3)]),
        "state_codes": table("state_codes", [("OH", "39"), ("TX", "48"), ("UT", "49")]),
    }, scratch)
    return scratch


def test_share_report_holds_every_section(spark, small_warehouse):
    report = {}
    for row in reports.qb_share_report(spark, small_warehouse).collect():
        report.setdefault(row.section, set()).add((row.name, row.year, row.rate, row.n, row.rank))
    assert report["team_rate"] == {("Alder", None, 0.5, 2, None), ("Birch", None, 0.0, 1, None)}
    assert report["state_map"] == {("OH", None, 0.5, None, None), ("TX", None, 0.0, None, None), ("UT", None, None, None, None)}
    assert report["extreme_states"] == {("TX", None, 0.0, None, None), ("OH", None, 0.5, None, None)}
    assert report["rank_conferences"] == {("South", None, 0.0, None, 1), ("North", None, 0.5, None, 2)}
    assert {row[:4] for row in report["trend"]} == {("North", 2016, 0.5, 2), ("South", 2016, 0.0, 1), ("Overall", 2016, 1 / 3, None)}
    assert {row[2] for row in report["overall_rate"]} == {1 / 3}


def test_trend_takes_an_outside_series(spark, small_warehouse):
    outside = spark.createDataFrame([("Made-up census", 2016, 0.25), ("Made-up census", 2017, None)], "series string, year int, rate double")
    rows = reports.trend_with_benchmark(spark, small_warehouse, outside).filter("series = 'Made-up census'").collect()
    assert [tuple(row) for row in rows] == [("Made-up census", 2016, 0.25, None)]


def test_roster_history_splits_stays(spark):
    def row(run, team, name, url=None):
        return run, 2016, team, name, url

    # Made-up scrapes: Ann is missing from run 2 and comes back; run 3 did not scrape the team at all.
    rows = spark.createDataFrame(
        [row(1, "Alder", " Ann"), row(1, "Alder", "Bo"), row(1, "Alder", "bo "), row(2, "Alder", "Bo"), row(3, "Birch", "Cy"),
         row(4, "Alder", "Ann"), row(4, "Alder", "Bo"), row(5, "Alder", "Totals", "/totals")],
        "scrape_run int, year int, team_name string, player_name string, url string")
    got = {(r.player_name, r.first_run, r.last_run, r.gone_run) for r in history.roster_history(rows).collect()}
    assert got == {("ann", 1, 1, 2), ("ann", 4, 4, 5), ("bo", 1, 4, 5), ("cy", 3, 3, None)}


def test_series_of_a_trend(spark):
    """Stacked series may lack columns; rows without a rate and series that aren't asked for go."""
    wide = spark.createDataFrame([("a", 0.5, 3), ("b", None, 2)], "series string, rate double, n long")
    narrow = spark.createDataFrame([("c", 0.1), ("a", 0.2)], "series string, rate double")
    stacked = union_ragged([wide, narrow])
    assert {tuple(r) for r in select_series(stacked, "series", ["a", "b"], "rate").collect()} == {("a", 0.5, 3), ("a", 0.2, None)}
