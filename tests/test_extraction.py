import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlake.functions import html as H
from rosterlake.operators import extract
from rosterlake.plans import extraction
from rosterlake.sources.tables import write_tables

from . import pages_fixture as P
from .oracle import assert_matches_sql


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(P.PAGES, P.SCHEMA)


def test_html_tree_survives_malformed_markup():
    root = H.parse("<div id=x><p>a<p>b<br>c</div><script>'<a href=1>'</script><table><tr><td>1<td>2<tr><td>3</table>")
    assert [p.text() for p in root.iter("p")] == ["a", "bc"]
    assert list(root.iter("a")) == []
    rows = [[td.text() for td in tr.iter("td")] for tr in root.iter("tr")]
    assert rows == [["1", "2"], ["3"]]


@pytest.mark.parametrize("page", [
    "<!DOCTYPE html><html><head><title>A &amp; B</title></head><body class='x'>1 < 2",
    '<!-- a --><table class="a b"><tr><th>G<th>TD<tr><td>1&nbsp;<td>A&amp;M</table><p>x<p>y<br>z',
    '<script>if (a && b) "<a href=1>"</script><a href="/x?a=1&amp;b=2">l</a></p>',
    '<style>a { b: c }</style><IMG SRC="a>b"><title><b>t</b></title>'])
def test_quick_reading_gives_the_parsers_tree(page):
    def flat(element):
        return element.tag, element.attrs, [flat(c) if isinstance(c, H.Element) else c for c in element.children]

    builder = H._TreeBuilder()
    builder.feed(page)
    builder.close()
    assert flat(H.parse(page)) == flat(builder.root)


def test_rows_of_many_pages_are_handed_on_in_parts():
    page = '<div class="team-roster"><table><tr><th>No</th></tr>' + "<tr><td>1</td><td>Made, Up</td></tr>" * 1000 + "</table></div>"
    n = 3 * extract.STEP // len(page)
    batch = pa.RecordBatch.from_pydict({"page_id": range(n), "url": ["/2016/team/1/roster.html"] * n, "html": [page] * n})
    row = pa.schema([("page_id", pa.int64()), ("page_url", pa.string()), ("ordinal", pa.int32()), ("cells", pa.list_(pa.string())),
                     ("player_url", pa.string())])
    sizes = [rows.num_rows for rows in extract._page_rows(iter([batch]), extract._roster_rows, row)]
    assert sum(sizes) == 1000 * n and max(sizes) <= 1000 * (extract.STEP // len(page) + 1)


def test_seasons(pages):
    got = [tuple(r) for r in extract.extract_seasons(pages).orderBy("ordinal").collect()]
    assert got == [("/2016/conference/index.html", 0, 2015), ("/2016/conference/index.html", 1, 2016)]


def test_conferences(pages):
    got = [tuple(r) for r in extract.extract_conferences(pages).orderBy("ordinal").collect()]
    assert got == [(2016, 0, "North"), (2016, 1, "South & East")]


def test_teams_and_records(pages):
    teams = [tuple(r) for r in extract.extract_teams(pages).orderBy("ordinal").collect()]
    assert teams == [
        ("/2016/team/index-1.html", 0, 2016, "North", "Alder A&M", "/2016/team/1/index.html", "/2016/team/1/roster.html"),
        ("/2016/team/index-1.html", 1, 2016, "North", "Birch", "/2016/team/2/index.html", "/2016/team/2/roster.html"),
        ("/2016/team/index-1.html", 2, 2016, "South", "Cedar", "/2016/team/3/index.html", "/2016/team/3/roster.html"),
    ]
    records = {r.page_url: (r.games_won, r.games_lost) for r in extract.extract_team_records(pages).collect()}
    assert records == {"/2016/team/1/index.html": (9, 4), "/2016/team/2/index.html": (None, None)}
    seasons = {r.team_name: (r.games_won, r.games_lost) for r in extract.team_seasons(pages).collect()}
    assert seasons == {"Alder A&M": (9, 4), "Birch": (None, None), "Cedar": (None, None)}
    missing = [r.url for r in extract.team_season_pages(extract.team_seasons(pages), pages).collect()]
    assert missing == ["/2016/team/3/index.html"]


def test_rosters_read_by_position(pages):
    got = [r.asDict() for r in extract.extract_rosters(pages).orderBy("ordinal").collect()]
    assert [g["player_name"] for g in got] == ["Vale, Sam", "Oakes,\xa0Lee", "Vale, Sam", "José, Ana"]
    assert got[0]["number"] == 7 and got[0]["weight"] == 210 and got[0]["height"] == "6-2"
    assert got[1]["number"] is None and got[1]["height"] is None and got[1]["weight"] is None
    assert got[1]["player_hometown"] == "Cedarville, TX" and got[1]["player_url"] is None
    assert got[2]["player_url"] == "http://other.example/p/9" and got[2]["height"] == "5-11"
    assert got[2]["weight"] is None and got[2]["last_school"] is None
    assert got[3]["number"] == 3 and got[3]["year_in_school"] is None
    assert got[0]["player_url"] == "/2016/player/1/11/index.html"


def test_links_skip_scripts(pages):
    got = [(r.ordinal, r.link_text, r.link_url) for r in extract.extract_links(pages).orderBy("ordinal").collect()]
    assert got == [(0, "Vale, Sam", "http://stats.example/2016/player/1/11/index.html"),
                   (1, "Vale, Sam", "http://other.example/p/9"),
                   (2, "José, Ana", "http://stats.example/2016/player/1/13/index.html")]


def test_stat_cells_pair_headers_and_values(pages):
    got = [tuple(r)[1:] for r in extract.extract_stat_cells(pages).orderBy("table_ordinal", "cell_ordinal").collect()]
    assert got == [(0, 0, "Passing", "G", "12"), (0, 1, "Passing", "Att", "300"),
                   (0, 2, "Passing", "Yards/Att", "7.5"), (0, 3, "Passing", "Int.", "-"),
                   (1, 0, "Rushing", "G", "11"), (1, 1, "Rushing", "Yards", "1,234")]


def test_image_urls_never_last(pages):
    got = [(r.page_url, r.ordinal, r.image_url) for r in extract.extract_image_urls(pages).orderBy("page_url", "ordinal").collect()]
    assert got == [("/images/search?q=a", 0, "a.jpg"), ("/images/search?q=a", 1, "b.jpg"),
                   ("/images/search?q=a", 2, "c.jpg")]


def test_resolve_pages_statuses(spark, pages):
    links = spark.createDataFrame([("/2016/player/1/11/index.html",), ("/2016/player/1/12/index.html",),
                                   ("/2016/player/1/13/index.html",), ("/2016/player/9/9/index.html",), (None,)],
                                  "url string")
    got = {r.url: r.status for r in extract.resolve_pages(links, pages).collect()}
    assert got == {"/2016/player/1/11/index.html": "ok", "/2016/player/1/12/index.html": "empty",
                   "/2016/player/1/13/index.html": "empty", "/2016/player/9/9/index.html": "missing"}


def _rendered_roster_pages(spark, folder):
    """Roster pages rendered from roster rows with Spark expressions."""
    rows = spark.read.parquet(f"{folder}/roster_rows.parquet").filter("scrape_run = 1")
    esc = lambda c: F.coalesce(F.regexp_replace(F.regexp_replace(F.col(c).cast("string"), "&", "&amp;"), "<", "&lt;"), F.lit(""))
    name = F.when(F.col("url").isNotNull(), F.concat(F.lit('<a href="'), F.col("url"), F.lit('">'), esc("player_name"), F.lit("</a>"))).otherwise(esc("player_name"))
    tr = F.concat(F.lit("<tr><td>"), esc("number"), F.lit("</td><td>"), name, *[
        x for c in ["position_name", "year_in_school", "height", "weight", "player_hometown", "last_school"]
        for x in (F.lit("</td><td>"), esc(c))], F.lit("</td></tr>"))
    pages = (rows.groupBy("year", "team_name")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("ordinal", tr.alias("tr")))), lambda s: s["tr"]), "\n").alias("body"))
             .select(F.concat(F.lit("/"), F.col("year").cast("string"), F.lit("/team/"), F.xxhash64("team_name").cast("string"), F.lit("/roster.html")).alias("url"),
                     F.lit(1).cast("long").alias("page_id"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                     F.lit(200).alias("http_status"),
                     F.concat(F.lit('<div class="team-roster"><table><tr><th>No</th></tr>'), F.col("body"), F.lit("</table></div>")).alias("html"),
                     "year", "team_name"))
    return rows, pages


def test_roster_round_trip(spark, data_dir):
    rows, pages = _rendered_roster_pages(spark, data_dir)
    got = extract.extract_rosters(pages.drop("year", "team_name"))
    keyed = pages.select(F.col("url").alias("page_url"), "year", "team_name")
    back = got.join(keyed, "page_url").select("year", "team_name", "player_name", "number", "position_name", "height",
                                               "weight", "player_hometown", "player_url")
    trim = lambda c: F.when(F.trim(F.col(c)) != "", F.trim(F.col(c)))
    src = rows.select("year", "team_name", trim("player_name").alias("player_name"), "number", trim("position_name").alias("position_name"),
                      trim("height").alias("height"), "weight", trim("player_hometown").alias("player_hometown"),
                      F.col("url").alias("player_url"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_resolve_pages_matches_sql(spark, data_dir):
    assert_matches_sql(extraction.resolve_pages(spark, data_dir), data_dir, extraction.RESOLVE_PAGES_SQL)


def test_extraction_jobs_run_on_stored_pages(spark, data_dir):
    rosters = extraction.extract_rosters(spark, data_dir)
    assert rosters.count() > 0
    assert rosters.filter(F.col("player_name").isNull()).count() == 0
    cells = extraction.extract_stat_cells(spark, data_dir)
    assert cells.filter(F.col("caption").isNull() | (F.col("caption") == "")).count() == 0
    seasons = extraction.extract_team_seasons(spark, data_dir)
    assert seasons.groupBy("year", "conference_name", "team_name").count().filter("count > 1").count() == 0


def test_stat_coverage_matches_sql(spark, data_dir):
    assert_matches_sql(extraction.stat_coverage_by_season(spark, data_dir), data_dir,
                       extraction.STAT_COVERAGE_BY_SEASON_SQL)


def test_stat_coverage_matches_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(extraction.stat_coverage_by_season(spark, odd_dir), odd_dir,
                       extraction.STAT_COVERAGE_BY_SEASON_SQL)


def test_player_seasons_keep_all_statistics(spark, pages, scratch):
    write_tables({"site_pages": pages}, scratch)
    rows = {(r.player_name, r.url): r for r in extraction.assemble_player_seasons(spark, scratch).collect()}
    assert len(rows) == 4
    sam = rows["Vale, Sam", "/2016/player/1/11/index.html"]
    assert (sam.year, sam.team_name, sam.passing_games, sam.passing_attempts, sam.rushing_games) == (2016, "Alder A&M", 12, 300, 11)
    assert [tuple(pair) for pair in sam.other_stats] == [("passing_yards_attempted", 7.5)]
    assert rows["Vale, Sam", "http://other.example/p/9"].passing_games is None


def test_statistic_fields_of_pages(pages):
    cells = extract.extract_stat_cells(pages)
    got = {r.stat_name: tuple(r) for r in extract.statistic_fields(cells, ["passing_games", "passing_interceptions"]).collect()}
    assert got["passing_games"] == (2016, "passing_games", 1, 1, 1, True)
    assert got["passing_interceptions"] == (2016, "passing_interceptions", 1, 1, 0, True)
    assert got["passing_yards_attempted"] == (2016, "passing_yards_attempted", 1, 1, 1, False)
    assert sum(row[3] for row in got.values()) == cells.count()


def test_one_pass_reads_all_kinds_of_pages(pages, scratch):
    crawl = extract.save_crawl(pages, f"{scratch}/crawl")
    for name, single in (("teams", extract.extract_teams), ("records", extract.extract_team_records), ("rosters", extract.extract_rosters),
                         ("stat_cells", extract.extract_stat_cells), ("team_seasons", extract.team_seasons)):
        expected = single(pages)
        assert crawl[name].columns == expected.columns
        assert sorted(map(str, crawl[name].collect())) == sorted(map(str, expected.collect())), name


def test_one_pass_scans_page_bodies_once(spark, data_dir):
    plan = extract.read_crawl(spark.read.parquet(f"{data_dir}/site_pages.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("html:string") == 1
