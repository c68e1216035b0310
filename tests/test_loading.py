import os
import re
from datetime import datetime
from html import escape

import pytest
from pyspark.sql import functions as F

from rosterlake.functions.text import stat_name
from rosterlake.operators import extract, maintain
from rosterlake.plans import loading
from rosterlake.session import fresh_dir, work_dir
from rosterlake.sources import snapshot
from rosterlake.sources.tables import read_tables, write_tables

from .oracle import assert_matches_sql
from .pages_fixture import SCHEMA


def test_apply_labels_matches_sql(spark, data_dir):
    assert_matches_sql(loading.apply_labels_job(spark, data_dir), data_dir, loading.APPLY_LABELS_SQL)


def test_apply_labels_matches_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(loading.apply_labels_job(spark, odd_dir), odd_dir, loading.APPLY_LABELS_SQL)


def test_apply_labels_golden(spark):
    players = spark.createDataFrame([(1, "A", None, None), (2, "B", None, True), (3, "C", None, None),
                                     (4, "D", None, True), (5, "E", None, False)],
                                    "player_id long, player_name string, player_hometown string, flag boolean")
    roster = spark.createDataFrame([(4, 1, 1, 2016, "FR", None, None), (1, 1, 1, 2016, "FR", None, None)],
                                   "player_id long, team_id long, position_id long, year int, year_in_school string, "
                                   "height string, weight int")
    stats = spark.createDataFrame([(4, 2016), (5, 2016)], "player_id long, year int")
    empty = lambda schema: spark.createDataFrame([], schema)
    wh = {"player_dim": players, "roster_fact": roster, "stat_fact": stats,
          "position_dim": spark.createDataFrame([(1, "QB")], "position_id long, position_name string"),
          "team_dim": spark.createDataFrame([(1, "T", None, None)], "team_id long, team_name string, team_city string, team_state string"),
          "membership": empty("team_id long, conference_id long, year int"),
          "conference_dim": empty("conference_id long, conference_name string")}
    # A made-up label sheet: true, false, blank, duplicate, stray text, and a conflict.
    sheet = spark.createDataFrame([(1, " 1"), (2, "0"), (3, ""), (4, "duplicate"), (5, "y"),
                                   (3, "1"), (3, "0"), (99, "1")], "player_id long, flag string")
    out = loading.apply_labels(wh, sheet)
    assert {r.player_id: r.flag for r in out["player_dim"].collect()} == {1: True, 2: False, 3: None, 5: False}
    assert [r.player_id for r in out["roster_fact"].collect()] == [1]
    assert [r.player_id for r in out["stat_fact"].collect()] == [5]
    assert sorted(r.player_id for r in out["rejected"].collect()) == [3, 3, 5]


def test_snapshot_round_trip_matches_sql(spark, data_dir):
    assert_matches_sql(loading.snapshot_round_trip(spark, data_dir), data_dir, loading.SNAPSHOT_ROUND_TRIP_SQL)


def test_snapshot_is_partitioned_by_season(spark, data_dir, scratch):
    rows = spark.read.parquet(f"{data_dir}/roster_rows.parquet")
    snapshot.write_snapshot({"roster_rows": rows}, scratch)
    assert any(name.startswith("year=") for name in os.listdir(os.path.join(scratch, "roster_rows")))


def test_worklist_tsv_reads_back_unchanged(spark, data_dir):
    back = loading.write_worklist_tsv(spark, data_dir)
    wh = read_tables(spark, data_dir, ["player_dim", "roster_fact", "stat_fact", "position_dim", "team_dim"])
    from rosterlake.operators import cohort
    src = cohort.unlabeled_worklist(wh).select([F.col(c).cast("string") for c in loading.WORKLIST_COLUMNS])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_load_twice_changes_nothing(spark, data_dir):
    wh = read_tables(spark, data_dir, loading.WAREHOUSE_TABLES)
    rows = spark.read.parquet(f"{data_dir}/roster_rows.parquet")
    stats = loading.page_statistics(spark.read.parquet(f"{data_dir}/stat_cells.parquet"))
    once = loading.load_into(spark, wh, rows, stats, fresh_dir(spark, "load-once"))
    twice = loading.load_into(spark, once, rows, stats, fresh_dir(spark, "load-twice"))
    for t in loading.WAREHOUSE_TABLES:
        assert once[t].exceptAll(twice[t]).count() == 0 and twice[t].exceptAll(once[t]).count() == 0, t
    # Existing players keep their ids and rows, but for those that break a rule.
    valid, aside = maintain.split_violations(wh)
    assert valid["player_dim"].exceptAll(once["player_dim"]).count() == 0
    assert wh["player_dim"].count() == valid["player_dim"].count() + aside.filter("table_name = 'player_dim'").count()
    assert maintain.check_constraints(once).filter("violations > 0").count() == 0
    assert once["player_dim"].filter("player_name LIKE 'TEAM,%'").count() == 0


def test_each_table_is_checked_once(spark, data_dir, capsys):
    valid, aside = maintain.split_violations(read_tables(spark, data_dir, loading.WAREHOUSE_TABLES))
    capsys.readouterr()
    for table in (*valid.values(), aside):
        table.explain()
    plans = capsys.readouterr().out
    assert "Scan parquet" in plans and "Join" not in plans and "Window" not in plans


def test_load_sets_rows_aside_and_matches_players_without_hometown(spark, data_dir, scratch):
    wh = read_tables(spark, data_dir, loading.WAREHOUSE_TABLES)
    schema = spark.read.parquet(f"{data_dir}/roster_rows.parquet").schema
    # Made-up roster rows: a known player in other letters, a totals row, no position, no class.
    wh["player_dim"] = wh["player_dim"].unionByName(spark.createDataFrame(
        [(900001, " Madeup, Marcus", None, None)], wh["player_dim"].schema))
    base = dict(scrape_run=1, scraped_at=None, year=2017, team_name="Made-up Tech", ordinal=0, number=1, position_name="QB",
                year_in_school="FR", height="6-2", weight=200, player_hometown=None, last_school=None, url=None)
    people = [dict(player_name="MADEUP, Marcus"), dict(player_name="TEAM, Totals", url="/stats/team-totals/index.html"),
              dict(player_name="New, Ann", position_name=None), dict(player_name="New, Bo", year_in_school=None)]
    rows = spark.createDataFrame([tuple((base | p)[f.name] for f in schema) for p in people], _nullable(schema))
    stats = loading.page_statistics(spark.read.parquet(f"{data_dir}/stat_cells.parquet").limit(0))
    out = fresh_dir(spark, "load-faults")
    after = loading.load_into(spark, wh, rows, stats, out)
    team = after["team_dim"].filter("team_name = 'Made-up Tech'").first().team_id
    assert [r.player_id for r in after["roster_fact"].filter(F.col("team_id") == team).collect()] == [900001]
    aside = spark.read.parquet(f"{out}/set_aside.parquet").filter("table_name = 'roster_rows'").collect()
    assert sorted(r.reason for r in aside) == ["links to no player page", "no class or one too long", "no position or one too long"]


def _nullable(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def test_crawled_memberships_load_with_their_players(spark, data_dir, scratch):
    """Made-up pages: a season with one known and one new team, a new conference and a conference without a name."""
    wh = read_tables(spark, data_dir, loading.WAREHOUSE_TABLES)
    known = wh["team_dim"].agg(F.min_by("team_name", "team_id")).first()[0]
    index = (f"<div class='conference'><h1>Made-up League</h1><a href='/2031/team/1/index.html'>{escape(known)}</a>"
             "<a href='/2031/team/2/index.html'>Made-up Tech</a></div>"
             "<div class='conference'><h1></h1><a href='/2031/team/3/index.html'>Nowhere</a></div>")
    record = "<div class='team-record'><table><tr><td>All</td><td>7-5</td></tr></table></div>"
    roster = ("<div class='team-roster'><table><tr><th>No</th></tr><tr><td>1</td><td><a href='/2031/player/2/9/index.html'>"
              "Madeup, Kim</a></td><td>QB</td><td>FR</td></tr></table></div>")
    pages = [(1, "/2031/team/index-1.html", index), (2, "/2031/team/2/index.html", record), (3, "/2031/team/2/roster.html", roster)]
    new_pages = spark.createDataFrame([(i, url, datetime(2031, 9, 1), 200, html) for i, url, html in pages], SCHEMA)
    folder, out = os.path.join(scratch, "in"), fresh_dir(spark, "memberships")
    write_tables({**wh, "new_pages": new_pages}, folder)
    after = loading.membership_load(spark, folder, out)
    assert wh["membership"].exceptAll(after).count() == 0
    staged = read_tables(spark, f"{out}/staged", loading.WAREHOUSE_TABLES)
    named = after.filter("year = 2031").join(staged["team_dim"], "team_id").join(staged["conference_dim"], "conference_id")
    assert sorted((r.conference_name, r.team_name, r.games_won, r.games_lost) for r in named.collect()) == sorted(
        [("Made-up League", known, None, None), ("Made-up League", "Made-up Tech", 7, 5)])
    player = staged["player_dim"].filter("player_name = 'Madeup, Kim'").first().player_id
    assert staged["roster_fact"].filter(F.col("player_id") == player).first().year == 2031
    aside = spark.read.parquet(f"{out}/set_aside.parquet").filter("table_name = 'membership' and row like '%Nowhere%'")
    assert [r.reason for r in aside.collect()] == ["no conference name or one too long"]
    again = loading.load_memberships({**staged, "membership": after}, spark.read.parquet(f"{out}/crawl/team_seasons.parquet"))
    assert again["membership"].count() == after.count() and again["team_dim"].count() == staged["team_dim"].count()


def test_refused_version_is_not_published(spark, data_dir, monkeypatch):
    wh = read_tables(spark, data_dir, loading.WAREHOUSE_TABLES)
    wh["team_dim"] = wh["team_dim"].unionByName(wh["team_dim"].limit(1))
    monkeypatch.setattr(maintain, "split_violations", lambda tables: (tables, maintain.set_aside(
        tables["team_dim"].limit(0), "team_dim", F.lit(""), ["team_id"])))
    out = fresh_dir(spark, "refused")
    with pytest.raises(ValueError, match="constraint violations"):
        loading.publish(spark, wh, out)
    assert not os.path.exists(f"{out.removeprefix('file:')}/published")


def test_stopped_run_by_run_load_resumes(spark, data_dir, monkeypatch):
    loads = []

    def load(spark, wh, rows, page_stats, out_dir):
        """Stands in for a load: adds one player a run, and stops before the third load."""
        run = rows.first().scrape_run
        if len(loads) == 2:
            loads.append(None)
            raise KeyboardInterrupt
        loads.append(run)
        player = spark.createDataFrame([(900000 + run, f"Run {run}", None, None)], wh["player_dim"].schema)
        write_tables({**wh, "player_dim": wh["player_dim"].unionByName(player)}, f"{out_dir}/staged")
        return read_tables(spark, f"{out_dir}/staged", loading.WAREHOUSE_TABLES)

    monkeypatch.setattr(loading, "load_into", load)
    out = fresh_dir(spark, "runs")
    with pytest.raises(KeyboardInterrupt):
        loading.load_snapshot_runs(spark, data_dir, out)
    ledger = loading.load_snapshot_runs(spark, data_dir, out).orderBy("scrape_run").collect()
    runs = [r.scrape_run for r in ledger]
    assert [run for run in loads if run is not None] == runs == sorted(set(runs)) and len(runs) > 2
    before = spark.read.parquet(f"{data_dir}/player_dim.parquet").count()
    assert [r.players for r in ledger] == [before + i + 1 for i in range(len(runs))]


def test_work_folder_stays_the_same(spark):
    assert work_dir(spark) == work_dir(spark)


def test_stored_pages_are_loaded_once(spark, data_dir, scratch):
    """All statistics of all entries, compared with the page extraction; loading them again changes nothing."""
    wh = read_tables(spark, data_dir, loading.WAREHOUSE_TABLES)
    got = loading.load_stored_pages(spark, data_dir, f"{scratch}/first")
    rows = [r.asDict() for r in got.collect()]
    pages = spark.read.parquet(f"{data_dir}/site_pages.parquet")
    rosters = {}
    for t in extract.team_seasons(pages).collect():
        rosters.setdefault(t.roster_url, []).append((t.year, t.team_name))
    cells = {}
    for c in extract.extract_stat_cells(pages).withColumn("stat_name", stat_name("caption", "header")).orderBy("table_ordinal", "cell_ordinal").collect():
        text = c.value.strip()
        cells.setdefault(c.page_url, {})[c.stat_name] = float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None
    expected = {}
    for e in extract.extract_rosters(pages).collect():
        if e.page_url in rosters and e.player_name and len(e.player_name) <= 256 and len(e.player_hometown or "") <= 256:
            for name, value in cells.get(e.player_url, {}).items():
                if value is not None:
                    expected[e.page_url, e.ordinal, name] = (value, *min(rosters[e.page_url]), e.player_name, e.player_hometown)
    assert len(rows) == len(expected) > 0
    known, ids = {}, {}
    for p in wh["player_dim"].collect():
        known.setdefault((p.player_name, p.player_hometown), []).append(p.player_id)
    for r in rows:
        person = r["player_name"], r["player_hometown"]
        assert expected[r["roster_url"], r["ordinal"], r["stat_name"]] == (r["value"], r["year"], r["team_name"], *person)
        assert ids.setdefault(person, r["player_id"]) == r["player_id"]
        if len(known.get(person, [])) == 1:
            assert known[person] == [r["player_id"]]
    assert len(set(ids.values())) == len(ids)

    first = f"{scratch}/first/staged"
    write_tables({"site_pages": pages}, first)
    again = loading.load_stored_pages(spark, first, f"{scratch}/second")
    assert again.exceptAll(got).isEmpty() and again.count() == got.count()
    for table in loading.WAREHOUSE_TABLES:
        before, after = (spark.read.parquet(f"{scratch}/{load}/staged/{table}.parquet") for load in ("first", "second"))
        assert before.count() == after.count() and after.exceptAll(before).isEmpty(), table
    added = spark.read.parquet(f"{first}/membership.parquet").count() - wh["membership"].distinct().count()
    assert added >= 0 and spark.read.parquet(f"{scratch}/first/set_aside.parquet").columns == ["table_name", "reason", "row"]
