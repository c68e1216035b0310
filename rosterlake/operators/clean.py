"""Cleaning: statistic names, numeric parsing, empty rows and columns,
label routing, the statistics pivot and the image manifest.

All steps are native column expressions or algebraic aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_name, parse_double, parse_int, stat_name, trim_ws
from ..schema import STAT_MEASURES


def normalize_stat_headers(cells: DataFrame) -> DataFrame:
    """(raw, normalized) for each distinct caption or header text."""
    raw = (cells.select(F.explode(F.array("caption", "header")).alias("raw"))
           .filter(F.col("raw").isNotNull())
           .distinct())
    return raw.select("raw", normalize_name("raw").alias("normalized"))


def expand_stat_names(cells: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """(caption, header, stat_name) for each distinct captioned header."""
    pairs = (cells.filter(F.col("caption").isNotNull() & F.col("header").isNotNull())
             .select("caption", "header").distinct())
    return pairs.select("caption", "header", stat_name("caption", "header", aliases).alias("stat_name"))


def coerce_numeric(cells: DataFrame, value: str = "value", key: str = "cell_id") -> DataFrame:
    """(key, value_int, value_double): numbers parsed from raw text, else NULL."""
    return cells.select(key, parse_int(value).alias("value_int"), parse_double(value).alias("value_double"))


def _has_value(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def measure_columns(df: DataFrame, keys: Sequence[str] = ("player_id", "year")) -> list[str]:
    return [c for c in df.columns if c not in keys]


def drop_empty_columns(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """(column_name, has_value) for each measure, in one scan.

    A value is anything neither NULL nor NaN; zero counts.
    """
    measures = list(measures or measure_columns(df))
    counts = df.agg(*[F.count_if(_has_value(c)).alias(c) for c in measures])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) > 0).alias("has_value"))
                      for c in measures])
    return counts.select(F.inline(pairs))


def drop_empty_rows(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Rows where some measure is neither NULL nor NaN; keys never count."""
    measures = list(measures or measure_columns(df))
    keep = F.lit(False)
    for c in measures:
        keep = keep | _has_value(c)
    return df.filter(keep)


def split_labels(sheet: DataFrame) -> DataFrame:
    """Route each sheet row: 'delete', 'update' (new_flag), 'ignore' or 'reject'.

    The flag is trimmed; '1' and '0' update, 'duplicate' deletes, NULL and
    blank are ignored and any other text is rejected. Case matters.
    """
    f = trim_ws("flag")
    action = (F.when(F.col("flag").isNull() | (f == ""), "ignore")
              .when(f == "duplicate", "delete")
              .when(f.isin("1", "0"), "update")
              .otherwise("reject"))
    new_flag = F.when(f == "1", F.lit(True)).when(f == "0", F.lit(False))
    return sheet.select("player_id", "flag", action.alias("action"), new_flag.alias("new_flag"))


def named_cells(cells: DataFrame, fields: Sequence[str] | None = STAT_MEASURES,
                aliases: dict[str, str] | None = None) -> DataFrame:
    """(page_url, stat_name, value_double, ord) per captioned cell; name and value are NULL for unlisted measures.

    Without ``fields`` every measure is listed. ``ord`` is (scraped_at, cell_pos, cell_id).
    """
    name = stat_name("caption", "header", aliases)
    listed = F.lit(True) if fields is None else name.isin(list(fields))
    return (cells.filter(F.col("caption").isNotNull())
            .select("page_url",
                    F.when(listed, name).alias("stat_name"),
                    F.when(listed, parse_double("value")).alias("value_double"),
                    F.struct("scraped_at", "cell_pos", "cell_id").alias("ord")))


def last_stat_values(cells: DataFrame, fields: Sequence[str] | None = STAT_MEASURES,
                     aliases: dict[str, str] | None = None) -> DataFrame:
    """(page_url, stat_name, value): each page's last cell per listed measure; unparsable text gives NULL.

    Cells of unlisted measures fold into one row per page with a NULL name
    and value, so every page with a captioned cell keeps a row. ``max_by`` is
    combined map-side, so a page scraped over and over does not land whole
    in one task.
    """
    return (named_cells(cells, fields, aliases).groupBy("page_url", "stat_name")
            .agg(F.max_by("value_double", "ord").alias("value")))


def pivot_stats(cells: DataFrame, fields: Sequence[str] = STAT_MEASURES,
                aliases: dict[str, str] | None = None, drop_empty: bool = False,
                others: str | None = None) -> DataFrame:
    """One row per page with one column per listed measure.

    Each column holds the number of the page's last cell of that name (see
    ``last_stat_values``). With ``drop_empty`` pages without any number are
    left out. Whether a page has a number is an aggregate of the same
    group-by, so the filter tests one column: a filter over every measure
    would be pushed below the measure aliases, where the optimizer's
    constraint inference grows exponentially with the number of measures. ``others``
    names a column for the numbers of all other measures, as (name, value)
    sorted by name.
    """
    fields = list(fields)
    last = last_stat_values(cells, None if others else fields, aliases)
    measures = [F.max(F.when(F.col("stat_name") == f, F.col("value"))).alias(f) for f in fields]
    if others:
        more = ~F.col("stat_name").isin(fields) & F.col("value").isNotNull()
        measures.append(F.array_sort(F.collect_list(F.when(
            more, F.struct(F.col("stat_name").alias("name"), "value")))).alias(others))
    wide = last.groupBy("page_url").agg(*measures, F.max(F.col("value").isNotNull()).alias("_any"))
    if drop_empty:
        wide = wide.filter(F.col("_any"))
    return wide.drop("_any")

def build_image_manifest(worklist: DataFrame, keyword: str = "football", n: int = 3) -> DataFrame:
    """(player_id, i, query, file_name) for the images of each worklist player.

    'Last, First' splits at the first ', '; with no comma the first name is
    NULL and the last name the whole text.
    """
    name = F.col("player_name")
    pos = F.instr(name, ", ")
    last = F.when(pos > 0, F.substr(name, F.lit(1), pos - 1)).otherwise(name)
    first = F.when(pos > 0, F.substr(name, pos + 2, F.length(name)))
    parts = worklist.select("player_id", "team_name", last.alias("last"), first.alias("first"))
    return parts.select(
        "player_id",
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"),
        F.concat_ws(" ", "first", "last", F.lit(keyword), "team_name").alias("query"),
        "last", "first", "team_name",
    ).select(
        "player_id", F.col("i").cast("int").alias("i"), "query",
        F.concat(F.concat_ws("_", "last", "first", "team_name", F.col("i").cast("string")),
                 F.lit(".jpeg")).alias("file_name"),
    )


def union_ragged(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with different columns by name, filling gaps with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def normalize_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace text columns by their column-name form (see ``normalize_name``)."""
    return df.select([normalize_name(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_columns(df: DataFrame, cols: Sequence[str], kind: str = "double") -> DataFrame:
    """Parse text columns as numbers ('int', 'bigint' or 'double'); unparsable text is NULL."""
    from ..functions.text import parse_number
    return df.select([parse_number(c, kind).alias(c) if c in cols else F.col(c) for c in df.columns])


ROSTER_FACT_COLUMNS = ["year", "team_name", "player_name", "player_hometown", "position_name",
                       "year_in_school", "height", "weight"]


def split_fact_tables(player_seasons: DataFrame, measures: Sequence[str] = STAT_MEASURES
                      ) -> tuple[DataFrame, DataFrame]:
    """Split wide player-season rows into (roster facts, statistics facts), both
    keyed by names and de-duplicated; statistics rows without any measure are dropped."""
    roster = player_seasons.select(*ROSTER_FACT_COLUMNS).distinct()
    present = [m for m in measures if m in player_seasons.columns]
    stats = drop_empty_rows(player_seasons.select("year", "player_name", "player_hometown", *present), present)
    return roster, stats.distinct()
