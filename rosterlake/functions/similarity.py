"""Hometown similarity: decides whether two spellings name one town.

A hometown "Town, ST" is lower-cased and split at its last comma into a
trimmed town and state (no comma: the whole is the town, state NULL). Two
hometowns are comparable when their states are equal (NULL equal to NULL)
and both towns are non-empty. They match when either

* char score  = 1 - levenshtein(towns) / longer town length, or
* token score = shared distinct white-space tokens / smaller token set size

exceeds the threshold (0.8 by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, trim_ws

MATCH_THRESHOLD = 0.8


def split_hometown(c: str | Column) -> tuple[Column, Column]:
    """(town, state) of a hometown, lower-cased and trimmed."""
    low = F.lower(col_(c))
    has_comma = F.instr(low, ",") > 0
    # substring_index with a count of -1 keeps the text after the last comma.
    state = F.when(has_comma, trim_ws(F.substring_index(low, ",", -1)))
    head_len = F.length(low) - F.length(F.substring_index(low, ",", -1)) - 1
    town = F.when(has_comma, trim_ws(F.substr(low, F.lit(1), head_len))) \
        .otherwise(trim_ws(low))
    return town, state


def hometown_parts(c: str | Column) -> Column:
    """struct(town, state) of a hometown."""
    town, state = split_hometown(c)
    return F.struct(town.alias("town"), state.alias("state"))


def comparable(town_a: Column, state_a: Column, town_b: Column, state_b: Column) -> Column:
    return (state_a.eqNullSafe(state_b)
            & town_a.isNotNull() & town_b.isNotNull()
            & (F.length(town_a) > 0) & (F.length(town_b) > 0))


def char_score(town_a: Column, town_b: Column) -> Column:
    longer = F.greatest(F.length(town_a), F.length(town_b))
    return F.lit(1.0) - F.levenshtein(town_a, town_b) / longer


def tokens(town: Column) -> Column:
    """Distinct white-space tokens of a town."""
    return F.array_distinct(F.filter(F.split(town, r"(?U)\s+"), lambda t: F.length(t) > 0))


def token_score(town_a: Column, town_b: Column) -> Column:
    ta, tb = tokens(town_a), tokens(town_b)
    shared = F.size(F.array_intersect(ta, tb))
    return shared / F.least(F.size(ta), F.size(tb))


def hometown_scores(hometown_a: Column, hometown_b: Column,
                    threshold: float = MATCH_THRESHOLD) -> Column:
    """struct(char_score, token_score, is_match) for two hometowns.

    Scores are NULL when the towns are not comparable; then is_match is false.
    """
    town_a, state_a = split_hometown(hometown_a)
    town_b, state_b = split_hometown(hometown_b)
    ok = comparable(town_a, state_a, town_b, state_b)
    cs = F.when(ok, char_score(town_a, town_b))
    ts = F.when(ok, token_score(town_a, town_b))
    is_match = F.coalesce((cs > threshold) | (ts > threshold), F.lit(False))
    return F.struct(cs.alias("char_score"), ts.alias("token_score"), is_match.alias("is_match"))
