"""Dense, ordered row numbers without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task.  Here rows are range-partitioned on the sort key, sorted within each
partition and given their position there; the partition sizes (one row per
partition) give running offsets, which are broadcast back.  The ranged data
is written once (Parquet, in the shared folder) so positions cannot change
between the count and the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.operators.storage import stage
from hiremart.session import new_run_dir, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order(cols: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def _placed(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """``df`` sorted over its partitions and written: ``_hm_part`` and ``_hm_row`` give the place of a row."""
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    keys = _order(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_hm_mid", F.monotonically_increasing_id())
    )
    # Materialize once as Parquet in the shared folder: the stored positions
    # cannot change between the size count and the numbering, and lineage is
    # cut.  (Row-wise RDD checkpoints are much slower for wide string rows.)
    ranged = stage(ranged, new_run_dir(spark, "numbering"))
    return ranged.withColumn("_hm_part", F.shiftright("_hm_mid", _ROW_BITS)).withColumn(
        "_hm_row", F.col("_hm_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )


def _with_offsets(placed: DataFrame, size: Column) -> DataFrame:
    """Add ``_hm_off``, the sum of ``size`` over all earlier partitions."""
    # One row per non-empty partition: bounded by the partition count, so the
    # running sum over it and its broadcast are both small by construction.
    sizes = placed.groupBy("_hm_part").agg(size.alias("_hm_n"))
    earlier = F.sum("_hm_n").over(Window.orderBy("_hm_part").rowsBetween(Window.unboundedPreceding, -1))
    return placed.join(F.broadcast(sizes.select("_hm_part", F.coalesce(earlier, F.lit(0)).alias("_hm_off"))), "_hm_part")


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (ascending, NULLs last by default).

    Rows that compare equal under ``order`` get consecutive ids in an
    unspecified order.  Extend ``order`` with a tie-breaker to spread a hot
    key over several partitions.
    """
    placed = _with_offsets(_placed(df, order, partitions), F.count(F.lit(1)))
    return placed.withColumn(id_col, F.col("_hm_off") + F.col("_hm_row") + F.lit(1)).drop("_hm_mid", "_hm_part", "_hm_row", "_hm_off")


def running_count(df: DataFrame, order: Sequence[Column | str], counted: Column, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: how many rows up to this one, in ``order``, are ``counted``."""
    placed = _with_offsets(_placed(df, order, partitions), F.count_if(counted))
    here = F.count_if(counted).over(Window.partitionBy("_hm_part").orderBy("_hm_row"))
    return placed.withColumn(out, F.col("_hm_off") + here).drop("_hm_mid", "_hm_part", "_hm_row", "_hm_off")


def build_dimension(
    df: DataFrame,
    natural_keys: Sequence[str],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct non-NULL natural keys numbered 1..n in ascending key order.

    Strings compare by code point (exact: case, padding and Unicode form
    matter).  Output columns: ``id_col`` then the natural keys.
    """
    keys = df.select(*natural_keys).dropna(how="any").distinct()
    numbered = number_rows(keys, list(natural_keys), id_col=id_col, partitions=partitions)
    return numbered.select(id_col, *natural_keys)


def unseen_members(
    existing: DataFrame,
    incoming: DataFrame,
    natural_keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Natural keys that ``existing`` lacks, numbered after its greatest id."""
    new_keys = (
        incoming.select(*natural_keys)
        .dropna(how="any")
        .distinct()
        .join(existing.select(*natural_keys), list(natural_keys), "left_anti")
    )
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = number_rows(new_keys, list(natural_keys), id_col="_hm_local")
    return numbered.select((start + F.col("_hm_local")).alias(id_col), *natural_keys)


def extend_dimension(
    existing: DataFrame,
    incoming: DataFrame,
    natural_keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Keep existing ids and number unseen keys after the current maximum."""
    added = unseen_members(existing, incoming, natural_keys, id_col)
    return existing.select(id_col, *natural_keys).unionByName(added)
