"""Joins for keys that a large share of the rows has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_heavy(left: DataFrame, right: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """LEFT JOIN on ``key``, which is unique in ``right``, without crowding a task.

    Keys with more than ``share`` of the left rows (``1 / share`` at most) are
    counted first.  Their rows stay where they are and meet a broadcast of as
    many right rows; so do rows with a NULL key.  All others are shuffled.
    """
    counts = left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = left.count()
    heavy = [r[0] for r in counts.filter(F.col("n") > share * total).select(key).collect()]
    matches = right.filter(F.col(key).isin(heavy)).dropDuplicates([key])
    stay = F.col(key).isNull() | F.col(key).isin(heavy)
    return left.filter(stay).join(F.broadcast(matches), key, "left").unionByName(left.filter(~stay).join(right, key, "left"))
