"""Text cleaning and normalisation expressions.

All functions return plain ``Column`` expressions built from Spark built-ins, so they stay inside
whole-stage code generation and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Country spellings that do not title-case into the canonical name (keys are upper case).
COUNTRY_ALIASES = {
    "US": "United States",
    "USA": "United States",
    "U.S.A.": "United States",
    "UK": "United Kingdom",
}

# Sales region of each canonical country; any other country has no region.
REGIONS = {
    "United States": "North America",
    "Canada": "North America",
    "Japan": "Asia",
    "Australia": "Oceania",
    "Netherlands": "Europe",
    "Germany": "Europe",
    "Sweden": "Europe",
    "Italy": "Europe",
    "France": "Europe",
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Text with spaces (only U+0020) trimmed at both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c).cast("string")), F.lit(""))


def normalize_case(c: ColumnOrName, mode: str) -> Column:
    """``clean_text`` followed by ``upper``, ``lower`` or ``title`` case.

    Title case capitalises each space-separated word and lower-cases the rest, so ``jean-luc``
    becomes ``Jean-luc``.
    """
    cleaned = clean_text(c)
    if mode == "upper":
        return F.upper(cleaned)
    if mode == "lower":
        return F.lower(cleaned)
    if mode == "title":
        return F.initcap(cleaned)
    raise ValueError(f"unknown case mode {mode!r}")


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A ``map<string,string>`` literal; Catalyst folds it into a constant."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def canonicalize(c: ColumnOrName, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Canonical spelling: a case-insensitive alias lookup, else the cleaned text in title case."""
    cleaned = clean_text(c)
    return F.coalesce(F.try_element_at(map_literal(aliases), F.upper(cleaned)), F.initcap(cleaned))


def lookup_value(c: ColumnOrName, mapping: Mapping[str, str] = REGIONS) -> Column:
    """Exact-match lookup of a value in a fixed mapping; NULL when absent."""
    return F.try_element_at(map_literal(mapping), _col(c))


def mask_keep_last(c: ColumnOrName, n: int = 4) -> Column:
    """The last ``n`` characters of the text as given (no trimming); NULL stays NULL."""
    return F.right(_col(c).cast("string"), F.lit(n))
