"""Scalar helpers: flags, bands, recoding, safe arithmetic and rounding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_true(col: Column | str) -> Column:
    """A nullable flag read as a plain boolean: NULL counts as false."""
    return F.coalesce(_c(col), F.lit(False))


def flag_int(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL included)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    For ``digits > 0`` the value is scaled, rounded to an integer and scaled
    back, which follows the double's binary value rather than its shortest
    decimal spelling (``1.005`` rounds to ``1.0``).
    """
    c = _c(col)
    if digits <= 0:
        return F.round(c, digits)
    scale = float(10**digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def safe_ln(col: Column | str) -> Column:
    """Natural log, NULL for zero or negative input instead of an error."""
    c = _c(col)
    return F.when(c > 0, F.ln(c))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that gives NULL for a zero or NULL divisor (ANSI-safe)."""
    return F.try_divide(_c(num), _c(den))


def pct_change(new: Column | str, old: Column | str, digits: int = 2) -> Column:
    """100 * (new - old) / old, rounded; NULL when ``old`` is NULL or 0."""
    n, o = _c(new), _c(old)
    return round_half_away(F.try_divide((n - o).cast("double") * F.lit(100.0), o.cast("double")), digits)


def is_distinct_from(a: Column | str, b: Column | str) -> Column:
    """NULL-safe inequality: NULL vs NULL is equal, NULL vs value differs."""
    return ~_c(a).eqNullSafe(_c(b))


def band(col: Column | str, bands: Sequence[tuple[float, str]], below: str, null_label: str | None = None) -> Column:
    """Searched CASE over descending lower bounds; the first match wins.

    ``bands`` is ``[(lower_bound, label), ...]``; a value under every bound gets
    ``below``; a NULL value gets ``null_label`` (NULL when not given).
    """
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(null_label))
    for lower, label in bands:
        expr = expr.when(c >= F.lit(lower), F.lit(label))
    return expr.otherwise(F.lit(below))


def recode(col: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Simple CASE: exact matches of ``mapping`` keys, anything else (NULL too) ``default``."""
    c = _c(col)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(c == F.lit(key), F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def coalesce_fallback(*cols: Column | str) -> Column:
    """First non-NULL of the given expressions."""
    return F.coalesce(*[_c(c) for c in cols])


def concat_skip_null(*cols: Column | str, sep: str = "") -> Column:
    """CONCAT that skips NULL arguments (``||`` would propagate them)."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def bankers_to_int(col: Column | str) -> Column:
    """Double to integer rounding half to even, as a SQL cast from double does."""
    return F.bround(_c(col), 0).cast("long")
