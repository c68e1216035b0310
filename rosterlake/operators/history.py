"""Changes of rosters and statistics between repeated scrapes, and against what was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import parse_double, stat_name, trim_ws
from .extract import PLAYER_PAGE

ROSTER = ["year", "team_name"]


def roster_history(rows: DataFrame) -> DataFrame:
    """(year, team_name, player_name, url, first_run, last_run, gone_run), one row per unbroken stay.

    A stay is a longest series of a roster's successive scrapes that all list
    the player, known by trimmed, lower-cased name and url. ``gone_run`` is the
    first scrape without them, NULL while they are listed. Runs that did not
    scrape the roster don't break a stay; rows that link to no player page,
    such as totals, only show that the roster was scraped.
    """
    by_run = Window.partitionBy(*ROSTER).orderBy("scrape_run")
    scrapes = (rows.filter(F.col("scrape_run").isNotNull()).select(*ROSTER, "scrape_run").distinct()
               .select(*[F.col(c).alias(f"_{c}") for c in (*ROSTER, "scrape_run")],
                       F.row_number().over(by_run).alias("place"), F.lead("scrape_run").over(by_run).alias("next_run")))
    listed = (rows.filter(F.col("url").isNull() | F.col("url").rlike(PLAYER_PAGE))
              .select(*ROSTER, F.lower(trim_ws("player_name")).alias("player_name"), "url", "scrape_run").distinct())
    same = F.col("scrape_run") == F.col("_scrape_run")
    for column in ROSTER:
        same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
    player = [*ROSTER, "player_name", "url"]
    nth = F.row_number().over(Window.partitionBy(*player).orderBy("scrape_run"))
    return (listed.join(scrapes, same).withColumn("stay", F.col("place") - nth).groupBy(*player, "stay")
            .agg(F.min("scrape_run").alias("first_run"), F.max(F.struct("scrape_run", "next_run")).alias("last"))
            .select(*player, "first_run", F.col("last.scrape_run").alias("last_run"), F.col("last.next_run").alias("gone_run")))


def season_progress(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """(page_url, stat_name, scrape_run, value, gain): each run's last number, and what it gained on the run before that has one.

    A run begins with its earliest roster row. A cell belongs to the run that
    began last before it was scraped, or to the first one if it is older. Only
    the runs' beginnings reach the driver, one for each scrape of the site.
    """
    begins = rows.filter("scrape_run is not null and scraped_at is not null").groupBy("scrape_run").agg(F.min("scraped_at").cast("string").alias("began")).collect()
    runs = F.array(*[F.struct(F.lit(row["began"]).alias("began"), F.lit(row["scrape_run"]).alias("scrape_run"), F.lit(place).alias("place"))
                     for place, row in enumerate(sorted(begins, key=lambda row: (row["began"], row["scrape_run"])))])
    number = parse_double("value")
    if not begins:
        return cells.select("page_url", "header", F.lit(0), number, number).toDF("page_url", "stat_name", "scrape_run", "value", "gain").limit(0)
    begun = F.filter(runs, lambda run: run["began"] <= F.col("scraped_at").cast("string"))
    # A run scrapes a page about once, so combining cells before an exchange hardly saves rows. One exchange serves both steps.
    last = (cells.filter(F.col("caption").isNotNull() & number.isNotNull())
            .select("page_url", stat_name("caption", "header").alias("stat_name"),
                    F.coalesce(F.try_element_at(begun, F.lit(-1)), runs[0])["place"].alias("run"), number.alias("number"), "scraped_at", "cell_pos", "cell_id")
            .repartition("page_url", "stat_name")
            .groupBy("page_url", "stat_name", "run").agg(F.max_by("number", F.struct("scraped_at", "cell_pos", "cell_id")).alias("value")))
    before = F.lag("value").over(Window.partitionBy("page_url", "stat_name").orderBy("run"))
    return last.select("page_url", "stat_name", runs[F.col("run")]["scrape_run"].alias("scrape_run"), "value", (F.col("value") - before).alias("gain"))


def statistics_as_of_scrape(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Every statistic of the player pages with the roster entry that was the latest one when it was scraped.

    Returns (cell_id, page_url, scraped_at, stat_name, value, listed_at, year, team_name, player_name, position_name,
    year_in_school). An entry scraped at the same moment counts; of entries scraped together the first of the roster is
    taken. Statistics from before a player's first roster entry have NULL in its place.

    All cells of one scrape of a page have the same answer, so only pages' scrape times are put in order with the entries.
    """
    fields = ["year", "team_name", "player_name", "position_name", "year_in_school"]
    timed = F.col("scraped_at").isNotNull()
    entries = (rows.filter(F.col("url").rlike(PLAYER_PAGE) & timed).groupBy(F.col("url").alias("page_url"), "scraped_at")
               .agg(F.min(F.struct("ordinal", *fields)).alias("first"))
               .select("page_url", "scraped_at", F.struct(F.col("scraped_at").alias("listed_at"), *[f"first.{f}" for f in fields]).alias("entry")))
    cells = cells.filter(F.col("page_url").rlike(PLAYER_PAGE))
    scrapes = cells.filter(timed).select("page_url", "scraped_at").distinct()
    # Entries come before the scrapes of the same moment.
    order = Window.partitionBy("page_url").orderBy("scraped_at", F.col("scrape")).rowsBetween(Window.unboundedPreceding, 0)
    latest = (entries.withColumn("scrape", F.lit(False)).unionByName(scrapes.withColumn("scrape", F.lit(True)), allowMissingColumns=True)
              .withColumn("entry", F.last("entry", ignorenulls=True).over(order)).filter("scrape").select("page_url", "scraped_at", "entry"))
    return (cells.select("cell_id", "page_url", "scraped_at", stat_name("caption", "header").alias("stat_name"), "value")
            .join(latest, ["page_url", "scraped_at"], "left")
            .select("cell_id", "page_url", "scraped_at", "stat_name", "value", "entry.*"))


def _person(columns: DataFrame) -> DataFrame:
    return columns.select(*ROSTER, F.lower(trim_ws("player_name")).alias("player_name"), F.lower(trim_ws("player_hometown")).alias("player_hometown"))


def compared_rosters(rows: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """(year, team_name, player_name, player_hometown, scraped, loaded): each player of a roster, and where they are known.

    Names and hometowns are trimmed and lower-cased. Rows that link to no player page name no player.
    """
    listed = wh["roster_fact"].join(wh["team_dim"].select("team_id", "team_name"), "team_id")
    scraped = _person(rows.filter(F.col("url").isNull() | F.col("url").rlike(PLAYER_PAGE))).distinct().withColumn("side", F.lit("scraped"))
    loaded = _person(listed.join(wh["player_dim"], "player_id")).distinct().withColumn("side", F.lit("loaded"))
    return (scraped.unionByName(loaded).groupBy(*ROSTER, "player_name", "player_hometown")
            .agg(F.max(F.col("side") == "scraped").alias("scraped"), F.max(F.col("side") == "loaded").alias("loaded")))


def load_reconciliation(compared: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Per roster: players scraped, loaded, on both sides, unmatched though a loaded one has their name, and facts without a player.

    ``compared`` comes from ``compared_rosters``.
    """
    scraped, loaded = F.col("scraped"), F.col("loaded")
    names = compared.groupBy(*ROSTER, "player_name").agg(
        F.count_if(scraped).alias("scraped"), F.count_if(loaded).alias("loaded"), F.count_if(scraped & loaded).alias("matched"),
        F.when(F.count_if(loaded & ~scraped) > 0, F.count_if(scraped & ~loaded)).otherwise(0).alias("same_name"))
    facts = (wh["roster_fact"].select("year", "team_id", "player_id").join(wh["team_dim"].select("team_id", "team_name"), "team_id")
             .join(wh["player_dim"].select("player_id", F.lit(True).alias("known")).distinct(), "player_id", "left"))
    orphans = facts.groupBy(*ROSTER).agg(F.count_distinct(F.when(F.col("known").isNull(), F.col("player_id"))).alias("orphans"))
    counts = ["scraped", "loaded", "matched", "same_name", "orphans"]
    return (names.drop("player_name").unionByName(orphans, allowMissingColumns=True).groupBy(*ROSTER)
            .agg(*[F.coalesce(F.sum(count), F.lit(0)).alias(count) for count in counts]))
