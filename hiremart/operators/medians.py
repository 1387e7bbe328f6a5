"""Exact medians of large groups.

An exact percentile keeps every distinct value of a group in one place.  Here a
bounded sketch first says between which two values the middle lies for sure;
all values below are only counted, and the few between are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", accuracy: int = 1000) -> DataFrame:
    """The median of the non-NULL values of each group: ``keys`` and ``out``.

    An even number of values gives the mean of the two middle ones; a group
    without values has no row.  ``df`` is read twice, so pass stored rows.  About
    ``6 / accuracy`` of a group's values are compared in one task; NULL keys form
    a group.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col(value).alias("_v"))
    group = [f"_k{i}" for i in range(len(keys))]
    # The sketch is wrong by one part in `accuracy` of the ranks at most, so twice that is safe.
    around = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    bounds = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", around, accuracy).alias("_b"))
    bounds = bounds.select(*(F.col(k).alias(f"{k}_") for k in group), "_n", F.col("_b")[0].alias("_low"), F.col("_b")[1].alias("_high"))
    same = F.lit(True)
    for k in group:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_"))
    placed = rows.join(bounds, same).filter(F.col("_v") <= F.col("_high"))
    # All lower values count as one entry.
    entry = F.when(F.col("_v") >= F.col("_low"), F.col("_v"))
    counts = placed.groupBy(*group, "_n", entry.alias("_entry")).agg(F.count(F.lit(1)).alias("_times"))
    upto = F.sum("_times").over(Window.partitionBy(*group).orderBy(F.col("_entry").asc_nulls_first()))
    ranked = counts.withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("_entry")))

    middle = (at(F.floor((F.col("_n") + 1) / 2)) * 0.5 + at(F.floor(F.col("_n") / 2) + 1) * 0.5).alias(out)
    return ranked.groupBy(*group).agg(middle).withColumnsRenamed(dict(zip(group, keys)))
