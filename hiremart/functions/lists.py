"""Parsing list-shaped text columns into arrays of tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bracket_list_tokens(col: Column | str) -> Column:
    """Tokens of a ``['a', 'b']`` list text.

    Every ``[``, ``]`` and single quote is deleted, the rest is split on
    commas, tokens are trimmed of spaces and empty ones dropped.  Other
    characters, double quotes included, are kept; case is kept.  A NULL list
    gives NULL (which ``explode`` turns into no rows).
    """
    stripped = _c(col)
    for ch in ("[", "]", "'"):
        stripped = F.replace(stripped, F.lit(ch), F.lit(""))
    parts = F.split(stripped, ",", -1)
    trimmed = F.transform(parts, lambda t: F.trim(t))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def quoted_list_tokens(col: Column | str) -> Column:
    """Quote-aware reading of ``['a', "b's"]`` list text as a JSON array.

    Keeps commas and apostrophes that sit inside quotes; gives NULL for text
    that is not a well-formed list.
    """
    return F.from_json(_c(col), "array<string>", {"allowSingleQuotes": "true"})


def comma_items(col: Column | str, lower: bool = True) -> Column:
    """Distinct items of a ``'Python, sql,'`` comma list: trimmed, lower-cased, non-empty."""
    parts = F.split(_c(col), ",", -1)
    cleaned = F.transform(parts, lambda t: F.lower(F.trim(t)) if lower else F.trim(t))
    return F.array_distinct(F.filter(cleaned, lambda t: t != F.lit("")))


def split_literal(col: Column | str, sep: str) -> Column:
    """Split on a literal separator (``F.split`` alone reads it as a regex)."""
    import re

    return F.split(_c(col), re.escape(sep), -1)
