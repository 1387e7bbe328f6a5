"""Window-based operators, planned so hot groups do not land on one task.

Top-n filters stay next to their window so Spark plans a ``WindowGroupLimit``
that trims each group on the map side before the shuffle; "latest row per
key" uses an aggregate (``max_by``) that combines partially before the
shuffle instead of sorting whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
    ranker: str = "row_number",
) -> DataFrame:
    """Best ``n`` rows of each group by ``order`` (give a unique tie-breaker)."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    name = rank_col or "_hm_rank"
    out = df.withColumn(name, _RANKERS[ranker]().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def qualify(df: DataFrame, window_value: Column, cond) -> DataFrame:
    """Filter on a window result without returning it (SQL QUALIFY)."""
    tmp = "_hm_qualify"
    return df.withColumn(tmp, window_value).filter(cond(F.col(tmp))).drop(tmp)


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``recency`` tuple.

    Implemented as ``max_by`` over a struct of the row.  Such an aggregate
    sorts its input, also in its partial phase, so rows are first dealt by key
    and recency to partitions of bounded size; a task never sorts a whole input
    file.  The versions of a frequent key are spread and reduced there, before
    the key's few remaining rows meet.  Rows tied on ``recency`` must be
    identical or the choice among them is arbitrary.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in recency])
    return (
        df.repartition(*keys, *recency)
        .groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_hm_row"))
        .select(*keys, *[F.col(f"_hm_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def group_baseline(df: DataFrame, keys: Sequence[str], value: str, stats: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row by aggregating then joining back.

    Compared with a window over the group, the aggregate combines map-side,
    and the join lets adaptive execution broadcast the small aggregate or split
    a skewed key.  NULL keys form their own group (null-safe join).
    """
    agg = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in stats.items()])
    renamed = agg.select(*[F.col(k).alias(f"_hm_k_{k}") for k in keys], *stats.keys())
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_hm_k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_hm_k_{k}" for k in keys])


def partition_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Group count, mean, min and max beside each row, with the difference from
    the mean and the percent of it."""
    out = group_baseline(
        df,
        keys,
        value,
        {
            "group_count": F.count(F.lit(1)),
            "group_avg": F.avg(value),
            "group_min": F.min(value),
            "group_max": F.max(value),
        },
    )
    return out.withColumn("diff_from_avg", F.col(value) - F.col("group_avg")).withColumn(
        "pct_of_avg", F.try_divide(F.col(value) * F.lit(100.0), F.col("group_avg"))
    )


def previous_observed(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Value of ``value`` at the latest earlier ``order`` of the same key (NULL if none)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn(out, F.lag(value).over(w))


def distinct_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value: str, descending: bool = False
) -> DataFrame:
    """Per group and distinct non-NULL ``value``: ``_rank`` (1 + rows ordered
    before it), ``_dense`` (position among distinct values), ``_count`` (rows
    holding the value) and ``_size`` (rows in the group).

    Rows are first reduced to distinct (group, value) pairs, so the window
    runs over one row per distinct value: a group holding a third of all rows
    costs as much as its number of distinct values, not its rows.
    """
    values = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*group_cols).orderBy(order)
    before = F.coalesce(F.sum("_count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return values.select(
        *group_cols, value, "_count",
        (before + 1).alias("_rank"),
        F.row_number().over(w).alias("_dense"),
        F.sum("_count").over(Window.partitionBy(*group_cols)).alias("_size"),
    )


def value_ranks(
    df: DataFrame, group_cols: Sequence[str], value: str, tiebreak: str, descending: bool = False
) -> DataFrame:
    """Row number (ties by ``tiebreak`` ascending), rank, dense rank, percent
    rank and group size of ``value`` within each group, for rows with a value.

    Equivalent to the ranking window functions over ``partitionBy(group)``,
    with no window over raw rows: every row gets a global position in
    (group, value, tiebreak) order from the distributed numbering (range
    partitions split even a single hot group or tie), and the per-value first
    positions, reduced to one row per distinct value, give the group start,
    rank and dense rank.  NULL group keys form their own group.
    """
    from hiremart.operators.numbering import number_rows

    rows = df.filter(F.col(value).isNotNull())
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [vorder, F.col(tiebreak).asc()]
    numbered = number_rows(rows, order, "_gid")
    per_value = numbered.groupBy(*group_cols, value).agg(
        F.min("_gid").alias("_vfirst"), F.count(F.lit(1)).alias("_count")
    )
    in_group = Window.partitionBy(*group_cols)
    values = per_value.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols],
        F.col(value).alias("_v"),
        "_vfirst",
        F.min("_vfirst").over(in_group).alias("_start"),
        F.sum("_count").over(in_group).alias("_size"),
        F.row_number().over(in_group.orderBy(vorder)).alias("_dense"),
    )
    cond = F.col(value) == F.col("_v")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = numbered.join(values, cond)
    rank = F.col("_vfirst") - F.col("_start") + 1
    pct = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise((rank - 1).cast("double") / (F.col("_size") - 1).cast("double"))
    return joined.withColumns(
        {
            "row_num": (F.col("_gid") - F.col("_start") + 1).cast("int"),
            "rnk": rank.cast("int"),
            "dense_rnk": F.col("_dense").cast("int"),
            "pct_rank": pct,
            "group_size": F.col("_size"),
        }
    ).drop("_gid", "_v", "_vfirst", "_start", "_size", "_dense", *[f"_g_{g}" for g in group_cols])


def ntile_of(row_num: Column, size: Column, n: int) -> Column:
    """NTILE(n) bucket of a 1-based row number in a group of ``size`` rows:
    the first ``size % n`` buckets hold one row more than the others."""
    q = F.floor(size / F.lit(n))
    rem = size - q * F.lit(n)
    big = rem * (q + 1)
    return (
        F.when(row_num <= big, F.floor((row_num - 1) / (q + 1)) + 1)
        .otherwise(rem + F.floor((row_num - 1 - big) / q) + 1)
        .cast("int")
    )


def percentile_threshold(df: DataFrame, keys: Sequence[str], value: str, p: float, out: str = "threshold") -> DataFrame:
    """Smallest value whose percent rank (ascending) within its group is at least ``p``.

    A one-row group has percent rank 0 and drops out for ``p > 0``.  Computed
    on the distinct-value table, never on a window over all rows of a group.
    """
    ranked = distinct_value_ranks(df, keys, value)
    pct = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_size") - 1).cast("double")
    )
    return ranked.filter(pct >= F.lit(p)).groupBy(*keys).agg(F.min(value).alias(out))


def top_category(df: DataFrame, keys: Sequence[str], category: str, out: str = "top_value") -> DataFrame:
    """Most frequent ``category`` per group; among equal counts the smallest
    value, non-NULL before NULL.

    Counts per (group, category) first, so only one row per pair is shuffled,
    then picks with ``min_by`` (another partially combined aggregate).
    """
    counted = df.groupBy(*keys, category).agg(F.count(F.lit(1)).alias("_hm_n"))
    pick = F.struct(-F.col("_hm_n"), F.col(category).isNull(), F.col(category))
    return counted.groupBy(*keys).agg(F.min_by(F.col(category), pick).alias(out))
