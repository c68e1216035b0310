"""Warehouse loading, label application, snapshots and worklist export.

``load_snapshot`` turns a warehouse plus a scrape snapshot into the next
warehouse: new teams and positions get ids, new players are matched against
existing ones (same-person clusters) and get ids only when they are new
people, and roster and statistics facts are resolved to ids and appended
when their key is new. Loading the same snapshot again changes nothing.
Rows that break a rule of the warehouse, or can't be loaded, are set aside with
the reason; a version is published only when no rule is violated.

Each (spark, folder) job writes its output under a new folder in the
session's shared work folder (``spark.checkpoint.dir``) and returns what it
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_double, stat_name, trim_ws
from ..operators import clean, cohort, dedup, extract, maintain
from ..operators.extract import PLAYER_PAGE
from ..schema import ROSTER_ROWS, SPECS, STAT_MEASURES
from ..session import fresh_dir, stored, work_dir
from ..sources import delimited, snapshot
from ..sources.tables import conform, read_table, read_table_if_any, read_tables, table_path, write_tables
from . import extraction

WAREHOUSE_TABLES = ["conference_dim", "team_dim", "position_dim", "player_dim", "membership",
                    "roster_fact", "stat_fact"]
PLAYER_KEY = ["player_name", "player_hometown"]
ROSTER_KEY = ["player_id", "team_id", "position_id", "year"]


# --- labels --------------------------------------------------------------------

def apply_labels(wh: dict[str, DataFrame], sheet: DataFrame) -> dict[str, DataFrame]:
    """Delete players marked 'duplicate' with their facts and set the other labels.

    Returns the next warehouse tables under their names, plus ``rejected``
    (sheet rows whose flag is outside the allowed set, and rows of ids whose
    labels disagree) and the regenerated ``worklist``.
    """
    routed = clean.split_labels(sheet)
    gone = routed.filter(F.col("action") == "delete").select("player_id").distinct()
    updates = routed.filter(F.col("action") == "update").join(gone, "player_id", "left_anti")
    per_id = updates.groupBy("player_id").agg(F.min(F.col("new_flag").cast("int")).alias("lo"),
                                              F.max(F.col("new_flag").cast("int")).alias("hi"))
    agreed = per_id.filter(F.col("lo") == F.col("hi")).select("player_id", (F.col("lo") == 1).alias("flag"))
    conflicting = per_id.filter(F.col("lo") != F.col("hi")).select("player_id")
    rejected = (routed.filter(F.col("action") == "reject")
                .unionByName(updates.join(conflicting, "player_id", "left_semi")))
    nxt = dict(wh)
    nxt.update(maintain.delete_cascade(wh, gone, "player_id", ["player_dim", "roster_fact", "stat_fact"]))
    nxt["player_dim"] = maintain.update_by_key(nxt["player_dim"], agreed, ["player_id"], ["flag"])
    return {**nxt, "rejected": rejected, "worklist": cohort.unlabeled_worklist(nxt)}


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
            more_aside: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the next warehouse under ``<out_dir>/staged`` and return it read back.

    Rows that break a rule go to ``<out_dir>/set_aside.parquet`` instead, along
    with ``more_aside``. Raises when a rule is still violated; then the marker
    ``<out_dir>/published`` isn't written and the version doesn't count.
    """
    kept, aside = maintain.split_violations(tables)
    write_tables({t: kept[t] for t in WAREHOUSE_TABLES}, f"{out_dir}/staged")
    (aside if more_aside is None else aside.unionByName(more_aside)).write.parquet(f"{out_dir}/set_aside.parquet")
    written = read_tables(spark, f"{out_dir}/staged", WAREHOUSE_TABLES)
    violations = maintain.check_constraints(written)
    maintain.assert_constraints(violations)
    spark.createDataFrame([(f"{out_dir}/staged",)], "warehouse string").write.parquet(f"{out_dir}/published")
    return written


def apply_labels_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the folder's label sheet; write the next warehouse, the rejected
    sheet rows and the new worklist.

    Returns all players with their labels, also those whose rows break a rule
    and are set aside from the published version.
    """
    out_dir = out_dir or fresh_dir(spark, "apply-labels")
    wh = read_tables(spark, folder, WAREHOUSE_TABLES)
    result = apply_labels(wh, read_table(spark, folder, "label_sheet"))
    result["player_dim"].write.parquet(f"{out_dir}/labelled_players.parquet")
    result["player_dim"] = read_table(spark, out_dir, "labelled_players")
    nxt = publish(spark, {t: result[t] for t in WAREHOUSE_TABLES}, out_dir)
    result["rejected"].write.parquet(f"{out_dir}/rejected.parquet")
    cohort.unlabeled_worklist(nxt).write.parquet(f"{out_dir}/worklist.parquet")
    return result["player_dim"]


# --- loading a snapshot ------------------------------------------------------------

def player_targets(players: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match a batch of (name, hometown) pairs to players.

    Returns (new players with ids, map of every batch pair to its player id).
    A pair equal to an existing player maps to it. Other pairs are clustered
    with the existing players by the same-person rule; a cluster holding an
    existing player absorbs them (the smallest existing id), and each cluster
    of only new pairs becomes one new player whose id follows the largest
    existing id, in (name, hometown) order of the cluster's first pair.
    A pair without a hometown matches an existing player without one whose name
    is equal but for case and outer blanks. Existing players never change or merge.
    """
    pairs = batch.select(*PLAYER_KEY).filter(F.col("player_name").isNotNull()).distinct()
    exact = maintain.resolve_player_keys(pairs, players.select("player_id", *PLAYER_KEY), PLAYER_KEY)
    exact = exact.groupBy(*PLAYER_KEY).agg(F.min("player_id").alias("player_id"))
    work_dir(players.sparkSession)
    name_key = F.lower(F.trim(F.col("player_name")))
    townless = (players.filter(F.col("player_hometown").isNull()).groupBy(name_key.alias("_name"))
                .agg(F.min("player_id").alias("target")))
    unknown = maintain.new_rows(pairs, players, PLAYER_KEY)
    tried = unknown.join(townless, F.col("player_hometown").isNull() & (name_key == F.col("_name")), "left").checkpoint()
    known = (exact.select(*PLAYER_KEY, F.col("player_id").alias("target"))
             .unionByName(tried.filter(F.col("target").isNotNull()).select(*PLAYER_KEY, "target")))
    fresh = tried.filter(F.col("target").isNull()).select(*PLAYER_KEY)
    if fresh.isEmpty():
        return players.limit(0), known
    top = maintain.max_id(players, "player_id")
    order = [F.col("player_name").asc_nulls_first(), F.col("player_hometown").asc_nulls_first()]
    provisional = maintain.sequence_ids(fresh, order, top, "player_id")
    # Clusters never cross names or states, so only players sharing both with a
    # new pair take part; a repeated load clusters nothing.
    area = dedup.home_area("player_hometown")
    new_names = provisional.select(name_key.alias("_name"), area.alias("_area")).distinct()
    related = players.join(new_names, (name_key == F.col("_name")) & (area == F.col("_area")), "left_semi")
    graph_input = related.select("player_id", *PLAYER_KEY).unionByName(provisional.select("player_id", *PLAYER_KEY))
    clusters = dedup.player_identity_clusters(graph_input).checkpoint()
    tagged = provisional.join(clusters, "player_id")
    absorbed = tagged.filter(F.col("cluster_id") <= top).select(*PLAYER_KEY, F.col("cluster_id").alias("target"))
    own = tagged.filter(F.col("cluster_id") > top)
    reps = own.filter(F.col("cluster_id") == F.col("player_id")).select("cluster_id", *PLAYER_KEY)
    new_players = maintain.sequence_ids(reps, order, top, "new_id")
    rep_ids = new_players.select("cluster_id", "new_id")
    grouped = own.join(rep_ids, "cluster_id").select(*PLAYER_KEY, F.col("new_id").alias("target"))
    mapping = known.unionByName(absorbed).unionByName(grouped)
    inserted = new_players.select(F.col("new_id").alias("player_id"), *PLAYER_KEY,
                                  F.lit(None).cast("boolean").alias("flag"))
    return inserted, mapping


def equal_players(players: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``player_targets``, but only an equal name and hometown make two records one player."""
    pairs = batch.select(*PLAYER_KEY).filter(F.col("player_name").isNotNull()).distinct()
    every, inserted = maintain.insert_if_absent(players, pairs, PLAYER_KEY, "player_id")
    return inserted, every.groupBy(*PLAYER_KEY).agg(F.min("player_id").alias("target"))


def _with_player_ids(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    m = mapping.select(*PLAYER_KEY, F.col("target").alias("player_id"))
    return maintain.resolve_player_keys(rows, m, PLAYER_KEY)


def page_statistics(cells: DataFrame, fields=STAT_MEASURES) -> DataFrame:
    """One row per player page with its measures; rows with no measure dropped.

    Loads join these rows instead of cells: a page with a tenth of all cells is
    reduced in every task first and never reaches one task whole.
    """
    return clean.pivot_stats(cells, fields, drop_empty=True)


def tidy_roster_rows(rows: DataFrame) -> DataFrame:
    """Trim names and team names and upper-case positions before loading.

    Scraped rows carry leading blanks and lower-case position codes; without
    this a load would add 'qb' next to 'QB'.
    """
    return (rows.withColumn("player_name", trim_ws("player_name"))
            .withColumn("team_name", trim_ws("team_name"))
            .withColumn("position_name", F.upper(trim_ws("position_name"))))


def roster_faults(rows: DataFrame) -> tuple[Column, Column]:
    """Why a roster row is no player, and why a player's row is no roster fact; NULL where nothing is wrong.

    The totals row of a team links to a page that isn't a player's.
    """
    def too_long(column: str, table: str) -> Column:
        return F.length(column) > SPECS[table].max_length[column]

    person = (F.when(F.col("url").isNotNull() & ~F.col("url").rlike(PLAYER_PAGE), "links to no player page")
              .when(F.col("player_name").isNull(), "no player name")
              .when(too_long("player_name", "player_dim") | too_long("player_hometown", "player_dim"), "name or hometown too long"))
    fact = (F.when(F.col("team_name").isNull() | too_long("team_name", "team_dim"), "no team name or one too long")
            .when(F.col("position_name").isNull() | too_long("position_name", "position_dim"), "no position or one too long")
            .when(F.col("year").isNull(), "no season")
            .when(F.col("year_in_school").isNull() | too_long("year_in_school", "roster_fact"), "no class or one too long")
            .when(too_long("height", "roster_fact"), "height too long"))
    return person, fact


def load_memberships(wh: dict[str, DataFrame], memberships: DataFrame) -> dict[str, DataFrame]:
    """Next conference_dim, team_dim and membership; ``set_aside`` holds rows without usable names.

    ``memberships`` has year, conference_name, team_name, games_won and
    games_lost. Names match exactly, a repeated name by its lowest id; unknown
    names get new ids in their order. Memberships that exist never change.
    """
    columns = memberships.columns

    def unusable(name: str, table: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "") | (F.length(name) > SPECS[table].max_length[name])

    reason = (F.when(unusable("conference_name", "conference_dim"), "no conference name or one too long")
              .when(unusable("team_name", "team_dim"), "no team name or one too long"))
    marked = memberships.withColumn("_reason", reason)
    nxt = {"set_aside": maintain.set_aside(marked.filter(F.col("_reason").isNotNull()), "membership", F.col("_reason"), columns)}
    rows = marked.filter(F.col("_reason").isNull())
    for table, name, key in (("conference_dim", "conference_name", "conference_id"), ("team_dim", "team_name", "team_id")):
        nxt[table], _ = maintain.insert_if_absent(wh[table], rows.select(name).distinct(), [name], key)
        rows = rows.join(nxt[table].groupBy(name).agg(F.min(key).alias(key)), name)
    nxt["membership"], _ = maintain.insert_if_absent(
        wh["membership"], conform(rows, "membership"), ["team_id", "conference_id", "year"])
    return nxt


def load_snapshot(wh: dict[str, DataFrame], roster_rows: DataFrame, page_stats: DataFrame | None = None,
                  memberships: DataFrame | None = None, match=player_targets) -> dict[str, DataFrame]:
    """The next warehouse after loading a snapshot; also ``inserted_players``,
    ``player_ids`` (the target id of each name and hometown) and ``set_aside``,
    the rows that can't be loaded with the reason.

    ``page_stats`` comes from ``page_statistics``, ``memberships`` is as in
    ``load_memberships``; without them statistics or memberships stay as they are.
    ``match`` finds the players that rows are about.
    """
    columns = roster_rows.columns
    tidy = tidy_roster_rows(roster_rows).distinct()
    person, fact = roster_faults(tidy)
    tidy = stored(tidy.withColumn("_person", person).withColumn("_fact", fact), "tidy-rows")
    rows = tidy.filter(F.col("_person").isNull())
    nxt = dict(wh)
    reason = F.coalesce("_person", "_fact")
    aside = maintain.set_aside(tidy.filter(reason.isNotNull()), "roster_rows", reason, columns)
    if memberships is not None:
        nxt.update(load_memberships(wh, memberships))
        aside = aside.unionByName(nxt["set_aside"])
    nxt["set_aside"] = aside
    teams = rows.select("team_name").filter(F.col("team_name").isNotNull()).distinct()
    teams, _ = maintain.valid_rows(teams, SPECS["team_dim"])
    nxt["team_dim"], _ = maintain.insert_if_absent(nxt["team_dim"], teams, ["team_name"], "team_id",
                                                   [F.col("team_name").asc()])
    positions = rows.select("position_name").filter(F.col("position_name").isNotNull()).distinct()
    positions, _ = maintain.valid_rows(positions, SPECS["position_dim"])
    nxt["position_dim"], _ = maintain.insert_if_absent(wh["position_dim"], positions, ["position_name"],
                                                       "position_id", [F.col("position_name").asc()])

    inserted, mapping = match(wh["player_dim"], rows)
    inserted, mapping = stored(inserted, "new-players"), stored(mapping, "player-ids")
    nxt["player_dim"] = wh["player_dim"].unionByName(inserted)
    nxt["inserted_players"], nxt["player_ids"] = inserted, mapping

    facts = rows.filter(F.col("_fact").isNull()).select(
        "year", "team_name", "position_name", "year_in_school", "height", "weight", *PLAYER_KEY)
    facts = maintain.resolve_keys(facts, nxt["team_dim"], nxt["position_dim"])
    facts = _with_player_ids(facts, mapping)
    # One row per key is kept by a fixed order, so every load picks the same.
    roster = dedup.first_per_key(conform(facts, "roster_fact"), ROSTER_KEY, ["year_in_school", "height", "weight"])
    _, inserted = maintain.insert_if_absent(wh["roster_fact"], roster, ROSTER_KEY, one_row_per_key=True)
    nxt["roster_fact"] = wh["roster_fact"].unionByName(stored(inserted, "new-roster-facts"))
    if page_stats is None:
        return nxt

    pages = rows.filter(F.col("url").isNotNull()).select(
        F.col("url").alias("page_url"), "year", *PLAYER_KEY).distinct()
    # Which page tells a player's season is settled before its many measures are read.
    stats = _with_player_ids(page_stats.select("page_url").join(pages, "page_url"), mapping)
    known = wh["stat_fact"].select("player_id", "year", F.lit(None).cast("string").alias("page_url"))
    _, chosen = maintain.insert_if_absent(known, stats, ["player_id", "year"])
    inserted = conform(page_stats.join(stored(chosen, "new-seasons"), "page_url"), "stat_fact")
    nxt["stat_fact"] = wh["stat_fact"].unionByName(stored(inserted, "new-statistics"))
    return nxt


def load_into(spark: SparkSession, wh: dict[str, DataFrame], roster_rows: DataFrame, page_stats: DataFrame,
              out_dir: str, memberships: DataFrame | None = None) -> dict[str, DataFrame]:
    """Load a snapshot and publish the next warehouse under ``out_dir``; returns it read back."""
    nxt = load_snapshot(wh, roster_rows, page_stats, memberships)
    written = publish(spark, {t: nxt[t] for t in WAREHOUSE_TABLES}, out_dir, nxt["set_aside"])
    nxt["inserted_players"].write.parquet(f"{out_dir}/inserted_players.parquet")
    return written


def load_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after, rows_added) per table that both have."""
    counts = None
    for t in [t for t in after if t in before]:
        for kind, tables in (("before", before), ("after", after)):
            row = tables[t].agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(t).alias("table_name"), F.lit(kind).alias("kind"), "n")
            counts = row if counts is None else counts.unionByName(row)
    totals = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "before", F.col("n"))).alias("rows_before"),
        F.sum(F.when(F.col("kind") == "after", F.col("n"))).alias("rows_after"))
    return totals.select("table_name", F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                         (F.col("rows_after") - F.col("rows_before")).cast("bigint").alias("rows_added"))


def load_warehouse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the folder's snapshot (roster_rows, stat_cells) into its warehouse.

    Returns per table the rows before, after and added, and under ``set_aside``
    the number of rows that were left out; the next warehouse is written under
    ``<out_dir>/staged``, the rows left out in ``<out_dir>/set_aside.parquet``.
    """
    out_dir = out_dir or fresh_dir(spark, "load-warehouse")
    wh = read_tables(spark, folder, WAREHOUSE_TABLES)
    written = load_into(spark, wh, read_table(spark, folder, "roster_rows"),
                        page_statistics(read_table(spark, folder, "stat_cells")), out_dir)
    aside = read_table(spark, out_dir, "set_aside")
    return load_summary({**wh, "set_aside": aside.limit(0)}, {**written, "set_aside": aside})


def membership_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the memberships, players and roster facts of newly crawled pages (new_pages).

    Returns all memberships, also those whose rows break a rule and are set
    aside from the published version.
    """
    out_dir = out_dir or fresh_dir(spark, "load-memberships")
    wh = read_tables(spark, folder, WAREHOUSE_TABLES)
    pages = read_table(spark, folder, "new_pages")
    # Parsed once; the many steps of a load read the extracted rows.
    write_tables({"team_seasons": extract.team_seasons(pages), "rosters": extract.extract_rosters(pages)}, f"{out_dir}/crawl")
    crawl = read_tables(spark, f"{out_dir}/crawl", ["team_seasons", "rosters"])
    rosters = extract.crawled_rosters(crawl["rosters"], crawl["team_seasons"]).withColumnRenamed("player_url", "url")
    nxt = load_snapshot(wh, conform(rosters, "roster_rows"), memberships=crawl["team_seasons"])
    nxt["membership"].write.parquet(f"{out_dir}/memberships.parquet")
    nxt["membership"] = read_table(spark, out_dir, "memberships")
    publish(spark, {t: nxt[t] for t in WAREHOUSE_TABLES}, out_dir, nxt["set_aside"])
    return nxt["membership"]


#: An entry stands at one place of a roster page; each of its statistics is loaded once.
ENTRY_STATISTIC = ["roster_url", "ordinal", "stat_name"]


def entry_statistics(entries: DataFrame, cells: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Every statistic of each roster entry, also those that no warehouse column holds, with the player's id.

    ``entries`` are rows of ``crawled_rosters`` with the player's link as url, ``cells`` those of
    ``extract_stat_cells``. If a page repeats a statistic its last cell counts; one without a number gives no row.
    """
    values = (cells.groupBy(F.col("page_url").alias("url"), stat_name("caption", "header").alias("stat_name"))
              .agg(F.max_by(parse_double("value"), F.struct("table_ordinal", "cell_ordinal")).alias("value"))
              .filter(F.col("value").isNotNull()))
    people = _with_player_ids(entries.select(F.col("page_url").alias("roster_url"), "ordinal", "url", "year", "team_name", *PLAYER_KEY), player_ids)
    return people.join(values, "url").select(*ENTRY_STATISTIC, "value", "year", "team_name", *PLAYER_KEY, "player_id")


def load_stored_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Carry stored pages into the warehouse; returns every statistic of each roster entry, as loaded.

    All pages are parsed once and what they hold is saved under ``<out_dir>/crawl``.
    Besides the seven tables the next warehouse has ``entry_statistics``, one row
    per entry and statistic, as players' pages carry many that ``stat_fact`` has no
    column for. Loading the same pages into the result again changes nothing.
    """
    out_dir = out_dir or fresh_dir(spark, "load-pages")
    wh = read_tables(spark, folder, WAREHOUSE_TABLES)
    crawl = extract.save_crawl(read_table(spark, folder, "site_pages"), f"{out_dir}/crawl")
    entries = (extract.crawled_rosters(crawl["rosters"], crawl["team_seasons"]).filter(F.col("year").isNotNull())
               .withColumnRenamed("player_url", "url"))
    nxt = load_snapshot(wh, conform(entries, "roster_rows"), page_statistics(extraction.in_page_order(crawl["stat_cells"])),
                        crawl["team_seasons"], equal_players)
    publish(spark, {t: nxt[t] for t in WAREHOUSE_TABLES}, out_dir, nxt["set_aside"])
    no_person, _ = roster_faults(entries)
    found = entry_statistics(entries.filter(no_person.isNull()), crawl["stat_cells"], nxt["player_ids"])
    loaded = read_table_if_any(spark, folder, "entry_statistics")
    if loaded is not None:
        found, _ = maintain.insert_if_absent(loaded, found, ENTRY_STATISTIC, one_row_per_key=True)
    found.write.parquet(table_path(f"{out_dir}/staged", "entry_statistics"))
    return read_table(spark, f"{out_dir}/staged", "entry_statistics")


LEDGER = "scrape_run int, warehouse string, players long, roster_facts long, stat_facts long"


def load_snapshot_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the snapshot run by run in scrape_run order, resuming after a stop.

    Each run's warehouse is written to its own new folder; only after that
    write succeeds is the run recorded in the ledger (``<out_dir>/ledger``),
    so a stopped load resumes from the last recorded run and never loads a
    run twice. Returns the ledger: scrape_run, warehouse path and row counts.
    """
    out_dir = out_dir or fresh_dir(spark, "load-runs")
    ledger = f"{out_dir}/ledger"
    rows = read_table(spark, folder, "roster_rows")
    runs = sorted(r[0] for r in rows.select("scrape_run").distinct().collect() if r[0] is not None)
    # A stop during the first write leaves a ledger folder without rows.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    done = {r["scrape_run"]: r["warehouse"] for r in spark.read.schema(LEDGER).parquet(ledger).collect()}
    current = done[max(done)] if done else folder
    if set(runs) - set(done):  # every run joins the same statistics
        pivoted = f"{out_dir}/page-statistics-{uuid.uuid4().hex}"
        page_statistics(read_table(spark, folder, "stat_cells")).write.parquet(pivoted)
        page_stats = spark.read.parquet(pivoted)
    for run in runs:
        if run in done:
            continue
        wh = read_tables(spark, current, WAREHOUSE_TABLES)
        target = f"{out_dir}/run-{run}-{uuid.uuid4().hex}"
        written = load_into(spark, wh, rows.filter(F.col("scrape_run") == run), page_stats, target)
        staged = f"{target}/staged"
        counts = {t: written[t].count() for t in ("player_dim", "roster_fact", "stat_fact")}
        spark.createDataFrame(
            [(run, staged, counts["player_dim"], counts["roster_fact"], counts["stat_fact"])],
            LEDGER).write.mode("append").parquet(ledger)
        current = staged
    return spark.read.schema(LEDGER).parquet(ledger)


# --- snapshots and exports ----------------------------------------------------------

def snapshot_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save roster rows as a season-partitioned snapshot and reopen it with its schema."""
    out_dir = out_dir or fresh_dir(spark, "snapshot")
    snapshot.write_snapshot({"roster_rows": read_table(spark, folder, "roster_rows")}, out_dir)
    return snapshot.read_snapshot_table(spark, out_dir, "roster_rows")


#: Stands for NULL in exported worklists, so that empty texts stay apart from it.
NULL_FIELD = r"\N"

WORKLIST_COLUMNS = ["player_id", "player_name", "player_hometown", "team_name", "position_name", "flag"]


def write_worklist_tsv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the unlabeled worklist as tab-separated text with a header; read it back as text."""
    out_dir = out_dir or fresh_dir(spark, "worklist")
    wh = read_tables(spark, folder, ["player_dim", "roster_fact", "stat_fact", "position_dim", "team_dim"])
    worklist = cohort.unlabeled_worklist(wh).select([F.col(c).cast("string").alias(c) for c in WORKLIST_COLUMNS])
    path = delimited.write_tsv(worklist, f"{out_dir}/worklist.tsv", null=NULL_FIELD)
    return delimited.read_tsv(spark, path, ", ".join(f"{c} string" for c in WORKLIST_COLUMNS), null=NULL_FIELD)


SNAPSHOT_ROUND_TRIP_SQL = "SELECT " + ", ".join(f.name for f in ROSTER_ROWS.schema.fields) + " FROM roster_rows"

APPLY_LABELS_SQL = """
WITH s AS (SELECT player_id, regexp_replace(flag, '^\\s+|\\s+$', '', 'g') AS f FROM label_sheet),
gone AS (SELECT DISTINCT player_id FROM s WHERE f = 'duplicate'),
upd AS (SELECT player_id, min(CASE f WHEN '1' THEN 1 ELSE 0 END) AS lo, max(CASE f WHEN '1' THEN 1 ELSE 0 END) AS hi
        FROM s WHERE f IN ('1', '0') AND player_id NOT IN (SELECT player_id FROM gone) GROUP BY player_id)
SELECT p.player_id, p.player_name, p.player_hometown,
       CASE WHEN u.lo IS NOT NULL AND u.lo = u.hi THEN u.lo = 1 ELSE p.flag END AS flag
FROM player_dim p LEFT JOIN upd u ON u.player_id = p.player_id
WHERE p.player_id NOT IN (SELECT player_id FROM gone)"""
