"""Text expressions: trimming, name normalisation and numeric parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import HEADER_ALIASES

# Unicode white space: \s under UNICODE_CHARACTER_CLASS, the separator
# categories (no-break spaces) and the four information separators.
_WS = r"(?U)[\s\p{Z}\x1c-\x1f]"
_TRIM = rf"^{_WS}+|{_WS}+$"

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim all Unicode white space, no-break space included, from both ends."""
    return F.regexp_replace(col_(c), _TRIM, "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string as NULL."""
    t = trim_ws(c)
    return F.when(t != "", t)


def normalize_name(c: str | Column) -> Column:
    """Column-name form of a caption or header.

    Lower-cases; turns each white-space character, '/', '\\', '%' and '-'
    into '_'; deletes dots. Runs of '_' are kept and digits stay.
    """
    lowered = F.lower(col_(c))
    underscored = F.regexp_replace(lowered, r"(?U)[\s/\\%\-]", "_")
    return F.regexp_replace(underscored, r"\.", "")


def alias_header(normalized: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Replace a whole normalised header by its alias; unknown ones pass."""
    aliases = HEADER_ALIASES if aliases is None else aliases
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    h = col_(normalized)
    return F.coalesce(F.try_element_at(mapping, h), h)


def stat_name(caption: str | Column, header: str | Column,
              aliases: dict[str, str] | None = None) -> Column:
    """Measure name: normalised caption, '_', aliased normalised header."""
    return F.concat(normalize_name(caption), F.lit("_"),
                    alias_header(normalize_name(header), aliases))


def parse_int(c: str | Column) -> Column:
    """Trimmed text as int when it is an optionally signed whole number in range."""
    t = trim_ws(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_long(c: str | Column) -> Column:
    t = trim_ws(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Trimmed text as double when it is an optionally signed plain decimal.

    '-', '1,234', 'NaN', '1d' and exponents are NULL.
    """
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_number(c: str | Column, kind: str = "double") -> Column:
    return {"int": parse_int, "bigint": parse_long, "double": parse_double}[kind](c)
