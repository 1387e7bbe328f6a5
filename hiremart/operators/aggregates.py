"""Aggregate helpers: shares, summaries, distinct string lists, crosstabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.scalars import is_true


def share(flag: Column | str) -> Column:
    """Fraction of rows whose flag is true, NULL counting as false (a double)."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.avg(F.when(is_true(f), F.lit(1.0)).otherwise(F.lit(0.0)))


def count_true(flag: Column | str) -> Column:
    """Number of rows whose flag is true (NULL counts as false), as BIGINT."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.count_if(is_true(f))


def summarize_by(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """``<value>_count``, ``<value>_avg`` and ``<value>_total`` per group.

    NULL groups drop out and an all-NULL total is 0, as a data-frame
    ``groupby().agg(['count', 'mean', 'sum'])`` would report.
    """
    v = F.col(value_col)
    return (
        df.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.count(v).alias(f"{value_col}_count"),
            F.avg(v).alias(f"{value_col}_avg"),
            F.coalesce(F.sum(v), F.lit(0)).alias(f"{value_col}_total"),
        )
    )


def distinct_string_list(col: str, sep: str = ", ") -> Column:
    """Distinct non-NULL values joined in ascending order; NULL when there are none."""
    joined = F.array_join(F.array_sort(F.collect_set(F.col(col))), sep)
    return F.when(F.count(F.col(col)) > 0, joined)


def sorted_struct_list(*fields: str) -> Column:
    """Array of structs of ``fields`` per group, sorted ascending field by field
    with NULLs last.  Fields that are NULL stay in their struct."""
    items = F.collect_list(F.struct(*[F.col(f) for f in fields]))
    return F.array_sort(items, lambda a, b: _struct_compare_nulls_last(a, b, list(fields)))


def _struct_compare_nulls_last(a: Column, b: Column, fields: list[str]) -> Column:
    expr = F.lit(0)
    for f in reversed(fields):
        x, y = a[f], b[f]
        cmp = (
            F.when(x.isNull() & y.isNull(), F.lit(0))
            .when(x.isNull(), F.lit(1))
            .when(y.isNull(), F.lit(-1))
            .when(x < y, F.lit(-1))
            .when(x > y, F.lit(1))
            .otherwise(F.lit(0))
        )
        expr = F.when(cmp != 0, cmp).otherwise(expr)
    return expr


def counts_by_value(df: DataFrame, group_cols: Sequence[str], pivot_col: str, values: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Crosstab: one count column per listed value of ``pivot_col``, 0 where none,
    plus ``total`` over all rows of the group.

    Written as conditional counts so every listed column exists even when a
    value never occurs, and no distinct-value pass is needed.
    """
    aggs = [F.count_if(F.col(pivot_col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*group_cols).agg(*aggs, F.count(F.lit(1)).alias("total"))


def complete_grid(df: DataFrame, row_col: str, col_col: str, out: str = "count") -> DataFrame:
    """Counts for every (row value, column value) pair of non-NULL values, 0 where none.

    The distinct row values travel as one array, which is exploded beside each
    distinct column value; the counts are joined to that grid.
    """
    known = df.filter(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    counts = known.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(out))
    values = df.filter(F.col(row_col).isNotNull()).agg(F.collect_set(row_col)).scalar()
    columns = df.filter(F.col(col_col).isNotNull()).select(col_col).distinct()
    grid = columns.withColumn("_values", values).select(F.explode("_values").alias(row_col), col_col)
    joined = grid.join(counts, [row_col, col_col], "left")
    return joined.select(row_col, col_col, F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out))
