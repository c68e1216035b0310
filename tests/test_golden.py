"""An eight-player warehouse that separates weighted from unweighted means.

Teams, players and labels are made up for the test. Teams: Alder (MI; North
in 2015 and 2016), Birch (MI; North in 2015, South in 2016), Cedar (TX; South
in both), Dogwood (WY; West in 2016). Player 5 transfers from Cedar to
Alder; player 6 has no statistics; player 7 plays another position; players
3 and 8 are unlabelled.
"""

import pytest

from rosterlake.operators import cohort


@pytest.fixture(scope="module")
def wh(spark):
    teams = [(1, "Alder", "A", "MI"), (2, "Birch", "B", "MI"), (3, "Cedar", "C", "TX"), (4, "Dogwood", "D", "WY")]
    conferences = [(1, "North"), (2, "South"), (3, "West")]
    membership = [(1, 1, 2015), (1, 1, 2016), (2, 1, 2015), (2, 2, 2016), (3, 2, 2015), (3, 2, 2016), (4, 3, 2016)]
    players = [(1, "P1", None, True), (2, "P2", None, False), (3, "P3", None, None), (4, "P4", None, True),
               (5, "P5", None, False), (6, "P6", None, True), (7, "P7", None, True), (8, "P8", None, None)]
    roster = [(1, 1, 1, 2015), (1, 1, 1, 2016), (2, 1, 1, 2016), (3, 1, 1, 2015), (4, 2, 1, 2015), (4, 2, 1, 2016),
              (5, 3, 1, 2015), (5, 1, 1, 2016), (6, 3, 1, 2016), (7, 3, 2, 2016), (8, 4, 1, 2016)]
    stats = [(1, 2015), (1, 2016), (2, 2016), (3, 2015), (4, 2015), (5, 2016), (7, 2016), (8, 2016)]
    return {
        "team_dim": spark.createDataFrame(teams, "team_id long, team_name string, team_city string, team_state string"),
        "conference_dim": spark.createDataFrame(conferences, "conference_id long, conference_name string"),
        "position_dim": spark.createDataFrame([(1, "QB"), (2, "RB")], "position_id long, position_name string"),
        "membership": spark.createDataFrame(membership, "team_id long, conference_id long, year int"),
        "player_dim": spark.createDataFrame(players, "player_id long, player_name string, player_hometown string, flag boolean"),
        "roster_fact": spark.createDataFrame(roster, "player_id long, team_id long, position_id long, year int"),
        "stat_fact": spark.createDataFrame(stats, "player_id long, year int"),
        "state_codes": spark.createDataFrame([("MI", "26"), ("TX", "48"), ("WY", "56"), ("AK", "02")],
                                             "state string, fips string"),
    }


def approx(x):
    return None if x is None else pytest.approx(x)


def test_team_rate(wh):
    got = {r.team_name: (r.rate, r.n, r.conference_name) for r in cohort.team_rate(wh).collect()}
    assert got == {"Birch": (1.0, 1, "South"), "Alder": (approx(1 / 3), 3, "North"),
                   "Cedar": (0.0, 1, "South"), "Dogwood": (None, 1, "West")}


def test_state_and_overall(wh):
    teams = cohort.team_rate(wh)
    states = {r.team_state: r.rate for r in cohort.state_rate(teams).collect()}
    assert states == {"MI": approx(2 / 3), "TX": 0.0, "WY": None}
    overall = cohort.overall_rate(teams).first()
    assert overall.rate == pytest.approx(0.4) and overall.rate_rounded == 0.4
    extremes = {r.which: r.team_state for r in cohort.extreme_states(cohort.state_rate(teams)).collect()}
    assert extremes == {"lowest": "TX", "highest": "MI"}
    full = {r.state: r.rate for r in cohort.complete_with_lookup(cohort.state_rate(teams), wh["state_codes"]).collect()}
    assert full == {"MI": approx(2 / 3), "TX": 0.0, "WY": None, "AK": None}


def test_conference_rates(wh):
    conf = {r.conference_name: r.rate for r in cohort.conference_rate(cohort.team_rate(wh)).collect()}
    assert conf == {"North": approx(1 / 3), "South": 0.5, "West": None}
    ranked = {r.conference_name: r.rank for r in cohort.rank_conferences(cohort.conference_rate(cohort.team_rate(wh))).collect()}
    assert ranked == {"North": 1, "South": 2, "West": None}


def test_season_rates(wh):
    cyr = cohort.conference_year_rate(wh)
    got = {(r.conference_name, r.year): (r.rate, r.n) for r in cyr.collect()}
    assert got == {("North", 2015): (approx(2 / 3), 3), ("North", 2016): (approx(1 / 3), 3),
                   ("South", 2015): (0.0, 1), ("South", 2016): (1.0, 1), ("West", 2016): (None, 1)}
    yearly = {r.year: r.rate for r in cohort.yearly_rate(cyr).collect()}
    assert yearly == {2015: 0.5, 2016: None}
    trend = cohort.trend_with_benchmark(cyr, cohort.yearly_rate(cyr))
    assert ("Overall", 2015) in {(r.series, r.year) for r in trend.collect()}
    assert trend.filter("rate IS NULL").count() == 0


def test_top_states_pool_players(wh):
    got = [(r.rank, r.team_state, r.label) for r in cohort.top_states(wh).orderBy("rank").collect()]
    assert got == [(1, "MI", "2/4"), (2, "TX", "0/1"), (3, "WY", "0/1")]


def test_worklist(wh):
    assert [r.player_id for r in cohort.unlabeled_worklist(wh).collect()] == [3, 8]
