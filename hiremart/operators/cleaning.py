"""Generic table cleaning."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tidy_name(name: str) -> str:
    """Trim, lower-case and replace spaces by underscores."""
    return re.sub(r" +", "_", name.strip().lower())


def clean_table(df: DataFrame) -> DataFrame:
    """Drop rows whose columns are all NULL and exact duplicate rows; tidy the
    column names.  Values are not altered."""
    out = df.na.drop(how="all").distinct()
    return out.toDF(*[tidy_name(c) for c in out.columns])


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim spaces at both ends of the given string columns."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given SQL types.

    By default a value that does not convert becomes NULL (``try_cast``), so a
    stray 'N/A' in a numeric text column does not fail the whole job; with
    ``strict`` the cast raises instead.
    """
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )
