"""Page extraction: stored web pages -> typed rows.

Each job takes a table of stored pages ``(page_id, url, fetched_at,
http_status, html)``. A small Python step parses the usable pages of one kind
straight after the scan, inside Arrow batches (``mapInArrow``), and emits raw
strings with document-order ordinals. Which copy of a url is current is found
from the narrow columns; the rows of older copies are dropped afterwards, so
page bodies never enter a shuffle. Splitting, typing, joining and
de-duplication are Spark expressions.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import html as H
from ..functions.text import parse_double, parse_int, stat_name
from ..schema import ROSTER_FIELDS
from ..session import fresh_dir

# The HTML step runs in Python workers. Its code travels with the tasks
# (pickled by value), so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

BASE_URL = "http://stats.example"

# Url shapes of the stored page kinds.
CONFERENCE_INDEX = r"^/([0-9]+)/conference/index\.html$"
TEAM_INDEX = r"^/([0-9]+)/team/index.*\.html$"
TEAM_PAGE = r"^/([0-9]+)/team/([^/]+)/index\.html$"
ROSTER_PAGE = r"/roster\.html$"
PLAYER_PAGE = r"^/([0-9]+)/player/([^/]+)/([^/]+)/index\.html$"
IMAGE_SEARCH = r"^/images/search"


def current_page_ids(pages: DataFrame) -> DataFrame:
    """(page_id) of each url's current copy: latest fetched_at, ties to the highest page_id.

    ``max`` over a struct is combined map-side, so a url fetched many times
    never gathers in one task.
    """
    return (pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c"))
            .select("c.page_id"))


def usable(pages: DataFrame) -> DataFrame:
    """Pages with status 200 and a non-empty body."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0))


#: Characters of page bodies whose rows are handed on together.
STEP = 2_000_000

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "array<string>": pa.list_(pa.string())}


def _page_rows(batches: Iterator[pa.RecordBatch], emit: Callable[[str, H.Element], Iterable[tuple]], row: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of (page_id, url, html) batches, handed on whenever about ``STEP`` characters of pages are read."""
    rows: list[tuple] = []
    size = 0

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), row)], schema=row)

    for batch in batches:
        for page_id, url, body in zip(*batch.columns):
            page_id, url, body = page_id.as_py(), url.as_py(), body.as_py()
            rows.extend((page_id, *values) for values in emit(url, H.parse(body)))
            size += len(body)
            if size > STEP and rows:
                yield found()
                rows, size = [], 0
    if rows:
        yield found()


def _parse_pages(pages: DataFrame, url_pattern: str, emit: Callable[[str, H.Element], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that ``emit(page_url, tree)`` gives for the current, usable pages of one kind."""
    schema = f"page_id bigint, {schema}"
    row = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (part.split() for part in _split_schema(schema))])
    kind = pages.filter(F.col("url").rlike(url_pattern))
    parsed = usable(kind).select("page_id", "url", "html").mapInArrow(lambda batches: _page_rows(batches, emit, row), schema)
    return parsed.join(current_page_ids(kind), "page_id", "left_semi").drop("page_id")


def _split_schema(schema: str) -> list[str]:
    depth, part, parts = 0, "", []
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(part)
            part = ""
        else:
            part += ch
    parts.append(part)
    return parts


# --- per-page emitters (plain Python over one parsed page) -----------------

def _element_lines(element_id: str):
    def emit(url: str, root: H.Element):
        el = H.by_id(root, element_id)
        if el is None:
            return
        for i, line in enumerate(el.text().split("\n")):
            yield url, i, line, unicodedata.normalize("NFKD", line).strip()
    return emit


def _roster_links(url: str, root: H.Element):
    n = 0
    for div in H.by_class(root, "div", "team-roster"):
        for a in div.iter("a"):
            href = a.attrs.get("href")
            if href is not None:
                yield url, n, a.text().strip(), href
                n += 1


def _conference_teams(url: str, root: H.Element):
    n = 0
    for div in H.by_class(root, "div", "conference"):
        conference = H.clean_text(div.first("h1"))
        for a in div.iter("a"):
            yield url, n, conference, a.text().strip(), a.attrs.get("href")
            n += 1


def _team_record(url: str, root: H.Element):
    record = None
    div = next(H.by_class(root, "div", "team-record"), None)
    row = div.first("tr") if div is not None else None
    if row is not None:
        cells = list(row.iter("td"))
        if len(cells) > 1:
            record = cells[1].text().strip()
    yield url, record


def _roster_rows(url: str, root: H.Element):
    n = 0
    for div in H.by_class(root, "div", "team-roster"):
        for i, tr in enumerate(div.iter("tr")):
            if i == 0:
                continue
            cells = list(tr.iter("td"))
            texts = [c.text().strip() for c in cells]
            link = None
            if len(cells) > 1:
                link = next((a.attrs.get("href") for a in cells[1].iter("a")
                             if a.attrs.get("href") is not None), None)
            yield url, n, texts, link
            n += 1


def _stat_tables(url: str, root: H.Element):
    n = 0
    for table in root.iter("table"):
        caption = H.clean_text(table.first("caption"))
        if not caption:
            continue
        headers = [th.text().strip() for th in table.iter("th")]
        values: list[str] = []
        for tr in table.iter("tr"):
            cells = list(tr.iter("td"))
            if cells:
                values = [td.text().strip() for td in cells]
                break
        yield url, n, caption, headers, values
        n += 1


def _crawl_rows(url: str, root: H.Element):
    """What a team index, team, roster or player page holds, in rows of one shape."""
    if re.search(TEAM_INDEX, url):
        for _, n, conference, team, link in _conference_teams(url, root):
            yield "teams", url, n, conference, [team], None, link
    elif re.search(TEAM_PAGE, url):
        for _, record in _team_record(url, root):
            yield "records", url, 0, record, None, None, None
    elif re.search(ROSTER_PAGE, url):
        for _, n, cells, link in _roster_rows(url, root):
            yield "rosters", url, n, None, cells, None, link
    else:
        for _, n, caption, headers, values in _stat_tables(url, root):
            yield "statistics", url, n, caption, headers, values, None


def _layout_marks(url: str, root: H.Element):
    """The page's different tags, tags with a class, and table headers with their place in the row, sorted."""
    marks, tags = set(), set()
    for element in (root, *root.iter()):
        if element is not root:
            tags.add((element.tag, element.attrs.get("class")))
        place = 0
        for child in element.children:
            if isinstance(child, H.Element) and child.tag in ("td", "th"):
                if child.tag == "th":
                    marks.add(f"th:{place}:{child.text().strip()}")
                place += 1
    for tag, classes in tags:
        marks.update((tag, *(f"{tag}.{name}" for name in (classes or "").split())))
    yield url, sorted(marks)


def _image_sources(url: str, root: H.Element):
    srcs = [img.attrs["src"] for img in root.iter("img") if img.attrs.get("src") is not None]
    yield url, srcs


# --- Spark jobs --------------------------------------------------------------

def element_lines(pages: DataFrame, url_pattern: str, element_id: str) -> DataFrame:
    """(page_url, line_no, line, norm): text lines of an element by id, with
    the NFKD-normalised trimmed form of each line."""
    return _parse_pages(pages, url_pattern, _element_lines(element_id),
                        "page_url string, line_no int, line string, norm string")


def _kept_ordinal(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("page_url").orderBy("line_no")
    return df.withColumn("ordinal", (F.row_number().over(w) - 1).cast("int"))


def extract_seasons(pages: DataFrame) -> DataFrame:
    """(page_url, ordinal, season) from the 'seasons' element of conference index pages."""
    lines = element_lines(pages, CONFERENCE_INDEX, "seasons").filter(F.col("norm") != "")
    return (_kept_ordinal(lines)
            .select("page_url", "ordinal", parse_int("line").alias("season"))
            .filter(F.col("season").isNotNull()))


def extract_conferences(pages: DataFrame, heading: str = "Conferences") -> DataFrame:
    """(year, ordinal, conference_name): lines of the 'conferences' element."""
    lines = (element_lines(pages, CONFERENCE_INDEX, "conferences")
             .filter((F.col("norm") != "") & (F.col("norm") != heading)))
    return _kept_ordinal(lines).select(
        F.regexp_extract("page_url", CONFERENCE_INDEX, 1).cast("int").alias("year"),
        "ordinal", F.col("line").alias("conference_name"))


def absolute_url(href: Column, base: str = BASE_URL) -> Column:
    """The base joined to the href with exactly one slash, unless the href is absolute."""
    base = base.rstrip("/")
    return F.when(href.startswith("http"), href).otherwise(
        F.concat(F.lit(base + "/"), F.regexp_replace(href, "^/+", "")))


def extract_links(pages: DataFrame, base: str = BASE_URL) -> DataFrame:
    """(page_url, ordinal, link_text, link_url) for anchors in roster containers."""
    links = _parse_pages(pages, ROSTER_PAGE, _roster_links,
                         "page_url string, ordinal int, link_text string, href string")
    return links.select("page_url", "ordinal", "link_text", absolute_url(F.col("href"), base).alias("link_url"))


def extract_teams(pages: DataFrame) -> DataFrame:
    """(page_url, ordinal, year, conference_name, team_name, index_url, roster_url)."""
    return _typed_teams(_parse_pages(pages, TEAM_INDEX, _conference_teams,
                                     "page_url string, ordinal int, conference_name string, team_name string, index_url string"))


def _typed_teams(teams: DataFrame) -> DataFrame:
    return teams.select(
        "page_url", "ordinal", F.regexp_extract("page_url", TEAM_INDEX, 1).cast("int").alias("year"),
        "conference_name", "team_name", "index_url",
        F.replace("index_url", F.lit("index"), F.lit("roster")).alias("roster_url"))


def split_record(record: Column) -> tuple[Column, Column]:
    """(won, lost) of a 'W-L' record; both NULL unless two integers joined by '-'."""
    ok = record.rlike(r"^[0-9]+-[0-9]+$")
    won = F.when(ok, F.regexp_extract(record, r"^([0-9]+)-", 1).try_cast("int"))
    lost = F.when(ok, F.regexp_extract(record, r"-([0-9]+)$", 1).try_cast("int"))
    return won, lost


def extract_team_records(pages: DataFrame) -> DataFrame:
    """(page_url, games_won, games_lost) from each team page's record table."""
    return _typed_records(_parse_pages(pages, TEAM_PAGE, _team_record, "page_url string, record string"))


def _typed_records(records: DataFrame) -> DataFrame:
    won, lost = split_record(F.col("record"))
    return records.select("page_url", won.alias("games_won"), lost.alias("games_lost"))


def extract_rosters(pages: DataFrame) -> DataFrame:
    """One row per roster entry, cells read by position, with the row's own link."""
    return _typed_rosters(_parse_pages(pages, ROSTER_PAGE, _roster_rows,
                                       "page_url string, ordinal int, cells array<string>, player_url string"))


def _typed_rosters(rows: DataFrame) -> DataFrame:
    fields = []
    for i, name in enumerate(ROSTER_FIELDS):
        raw = F.get(F.col("cells"), i)
        text = F.when(raw != "", raw)
        fields.append((parse_int(text) if name in ("number", "weight") else text).alias(name))
    return rows.select("page_url", "ordinal", *fields, "player_url")


def extract_stat_cells(pages: DataFrame) -> DataFrame:
    """(page_url, table_ordinal, cell_ordinal, caption, header, value) of captioned tables."""
    return _paired_cells(_parse_pages(pages, PLAYER_PAGE, _stat_tables,
                                      "page_url string, table_ordinal int, caption string, headers array<string>, values array<string>"))


def _paired_cells(tables: DataFrame) -> DataFrame:
    pairs = tables.select("page_url", "table_ordinal", "caption",
                          F.posexplode(F.arrays_zip("headers", "values")).alias("cell_ordinal", "p"))
    return pairs.filter(F.col("p.headers").isNotNull() & F.col("p.values").isNotNull()).select(
        "page_url", "table_ordinal", F.col("cell_ordinal").cast("int"), "caption",
        F.col("p.headers").alias("header"), F.col("p.values").alias("value"))


def extract_image_urls(pages: DataFrame, n: int = 3) -> DataFrame:
    """(page_url, ordinal, image_url): the first min(n, count - 1) image sources."""
    srcs = _parse_pages(pages, IMAGE_SEARCH, _image_sources, "page_url string, srcs array<string>")
    keep = F.greatest(F.lit(0), F.least(F.lit(n), F.size("srcs") - 1))
    return srcs.select("page_url", F.posexplode(F.slice("srcs", 1, keep)).alias("ordinal", "image_url")) \
        .select("page_url", F.col("ordinal").cast("int"), "image_url")


#: Kinds of pages whose layout is watched.
LAYOUTS = {"index": TEAM_INDEX, "team": TEAM_PAGE, "roster": r"^/([0-9]+)/team/([^/]+)/roster\.html$", "player": PLAYER_PAGE}


def layout_drift(old: DataFrame, new: DataFrame, limit: float = 0.5) -> DataFrame:
    """(kind, mark, old_share, new_share, drifted): how many of the old and new pages of a kind have each layout mark.

    Marks are an element's tag, its tag with each class, and a table header's
    place and text. A mark has drifted if the shares differ by more than
    ``limit``. Kinds without pages on both sides are left out.

    Pages of one layout have the same marks, so pages are counted by their
    whole set of marks before the sets are taken apart. These counts are
    written below the session's checkpoint folder, so pages are parsed once.
    """
    kind = F.lit(None).cast("string")
    for name, pattern in LAYOUTS.items():
        kind = F.when(F.col("page_url").rlike(pattern) & kind.isNull(), name).otherwise(kind)

    def marks(pages: DataFrame, side: str) -> DataFrame:
        return _parse_pages(pages, "|".join(LAYOUTS.values()), _layout_marks, "page_url string, marks array<string>").withColumn("side", F.lit(side))

    path = fresh_dir(old.sparkSession, "layouts")
    (marks(old, "old").unionByName(marks(new, "new")).withColumn("kind", kind).groupBy("kind", "marks")
     .agg(F.count_if(F.col("side") == "old").alias("old"), F.count_if(F.col("side") == "new").alias("new")).write.parquet(path))
    layouts = old.sparkSession.read.schema("kind string, marks array<string>, old bigint, new bigint").parquet(path)
    both = [F.sum("old").alias("old"), F.sum("new").alias("new")]
    pages = (layouts.groupBy("kind").agg(*both).filter((F.col("old") > 0) & (F.col("new") > 0))
             .select("kind", F.col("old").alias("old_pages"), F.col("new").alias("new_pages")))
    shares = (layouts.select("kind", F.explode("marks").alias("mark"), "old", "new").groupBy("kind", "mark").agg(*both).join(pages, "kind")
              .select("kind", "mark", (F.col("old") / F.col("old_pages")).alias("old_share"), (F.col("new") / F.col("new_pages")).alias("new_share")))
    return shares.withColumn("drifted", F.abs(F.col("old_share") - F.col("new_share")) > limit)


def resolve_pages(links: DataFrame, pages: DataFrame, url_col: str = "url") -> DataFrame:
    """(url, page_id, http_status, status) for wanted urls: 'ok', 'missing' or 'empty'.

    Only the current copy's id, status and a non-empty flag travel through
    the shuffle; page bodies are reduced to that flag before it.
    """
    wanted = links.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    narrow = pages.select("url", "page_id", "fetched_at", "http_status",
                          (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_body"))
    cur = (narrow.join(wanted, "url", "left_semi").groupBy("url")
           .agg(F.max(F.struct("fetched_at", "page_id", "http_status", "has_body")).alias("c"))
           .select("url", "c.page_id", "c.http_status", "c.has_body"))
    status = (F.when(F.col("page_id").isNull(), "missing")
              .when((F.col("http_status") == 200) & F.col("has_body"), "ok").otherwise("empty"))
    return wanted.join(cur, "url", "left").select("url", "page_id", "http_status", status.alias("status"))


def team_seasons(pages: DataFrame) -> DataFrame:
    """One membership row per (year, conference_name, team_name) with links and record.

    Repeats keep their first occurrence, by index page number then position.
    """
    return memberships_of(extract_teams(pages), extract_team_records(pages))


def memberships_of(teams: DataFrame, records: DataFrame) -> DataFrame:
    """The memberships of extracted teams, with the records of their pages."""
    teams = teams.withColumn(
        "_page_no", F.coalesce(F.regexp_extract("page_url", r"index-([0-9]+)\.html$", 1).try_cast("int"),
                               F.lit(0)))
    first = (teams.groupBy("year", "conference_name", "team_name")
             .agg(F.min(F.struct("_page_no", "page_url", "ordinal", "index_url", "roster_url")).alias("f"))
             .select("year", "conference_name", "team_name", "f.index_url", "f.roster_url"))
    records = records.withColumnRenamed("page_url", "index_url")
    return first.join(records, "index_url", "left").select(
        "year", "conference_name", "team_name", "index_url", "roster_url", "games_won", "games_lost")


def read_crawl(pages: DataFrame) -> DataFrame:
    """What all pages that loads need hold, read in one pass; ``kind`` says what a row is."""
    return _parse_pages(
        pages, f"{TEAM_INDEX}|{TEAM_PAGE}|{ROSTER_PAGE}|{PLAYER_PAGE}", _crawl_rows,
        "kind string, page_url string, ordinal int, name string, texts array<string>, more array<string>, link string")


def save_crawl(pages: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write what the pages hold under ``path``, by kind.

    Returns teams, records, rosters and stat_cells, as the functions for one
    kind of page give them, and the memberships (team_seasons).
    """
    read_crawl(pages).write.partitionBy("kind").parquet(path)
    rows = pages.sparkSession.read.schema(
        "page_url string, ordinal int, name string, texts array<string>, more array<string>, link string, kind string").parquet(path)

    def of(kind: str, *columns: Column) -> DataFrame:
        return rows.filter(F.col("kind") == kind).select("page_url", *columns)

    ordinal, name, texts, link = F.col("ordinal"), F.col("name"), F.col("texts"), F.col("link")
    teams = _typed_teams(of("teams", ordinal, name.alias("conference_name"), F.get(texts, 0).alias("team_name"), link.alias("index_url")))
    records = _typed_records(of("records", name.alias("record")))
    return {
        "teams": teams, "records": records, "team_seasons": memberships_of(teams, records),
        "rosters": _typed_rosters(of("rosters", ordinal, texts.alias("cells"), link.alias("player_url"))),
        "stat_cells": _paired_cells(of("statistics", ordinal.alias("table_ordinal"), name.alias("caption"), texts.alias("headers"),
                                       F.col("more").alias("values"))),
    }


def crawled_rosters(rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Roster entries with the season and team whose roster page they stand on.

    ``teams`` has year, team_name and roster_url. A team that stands under
    several conferences in one season has one roster.
    """
    owners = (teams.groupBy(F.col("roster_url").alias("page_url"))
              .agg(F.min(F.struct("year", "team_name")).alias("t")).select("page_url", "t.year", "t.team_name"))
    return rosters.join(owners, "page_url", "left")


def statistic_fields(cells: DataFrame, known: Sequence[str]) -> DataFrame:
    """Per season and statistic: pages and cells that carry it, how many cells are numbers, whether it is ``known``."""
    named = cells.select(F.regexp_extract("page_url", PLAYER_PAGE, 1).cast("int").alias("year"),
                         stat_name("caption", "header").alias("stat_name"), "page_url", parse_double("value").alias("number"))
    return (named.groupBy("year", "stat_name")
            .agg(F.count_distinct("page_url").alias("pages"), F.count(F.lit(1)).alias("cells"),
                 F.count("number").alias("numeric_cells"))
            .withColumn("in_warehouse", F.col("stat_name").isin(list(known))))


def team_season_pages(memberships: DataFrame, pages: DataFrame) -> DataFrame:
    """Team pages named by memberships that are missing or unusable."""
    return resolve_pages(memberships, pages, "index_url").filter(F.col("status") != "ok")
