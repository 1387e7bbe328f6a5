"""Contiguous shards of near-equal byte size, from global prefix sums.

Rows are put in one global order that keeps equal texts together.  Each
range partition of that order reports its total bytes; running sums over
those totals give every partition its start, and a running sum inside the
partition gives every row its place in the whole corpus.  Cutting that line
at equal targets, between texts, yields the shards.  The few texts with very
many copies are dealt out first, and the cuts leave room for them.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.operators.storage import stage
from hiremart.session import new_run_dir, shuffle_partitions
from hiremart.sources.tables import read_table

_SEGMENT_BITS = 33  # monotonically_increasing_id keeps the row index in the low bits
_SEGMENT_ROWS = 4096  # rows summed by one window group


def prefix_sums(rows: DataFrame, order: list[Column], size: str) -> DataFrame:
    """Add ``before`` (sizes of all earlier rows) and ``place`` (their number).

    ``order`` should end in a spread-out tie-breaker, so that a key held by
    many rows still falls into several partitions.  The ordered rows are
    written once to the shared folder: places can't change between the totals
    and the final sums, whatever executor is lost.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    ordered = stage(ordered.withColumn("_at", F.monotonically_increasing_id()), new_run_dir(spark, "prefix-sums"))
    ordered = ordered.withColumn("_part", F.shiftright("_at", _SEGMENT_BITS)).withColumn(
        "_segment", F.floor(F.col("_at").bitwiseAND(F.lit((1 << _SEGMENT_BITS) - 1)) / _SEGMENT_ROWS)
    )
    totals = ordered.groupBy("_part", "_segment").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    # Two levels: segments within their partition, then the few partitions.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = earlier.partitionBy("_part").orderBy("_segment")
    segments = totals.select(
        "_part", "_segment", *(F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_in") for c in ("_size", "_rows"))
    )
    parts = totals.groupBy("_part").agg(F.sum("_size").alias("_size"), F.sum("_rows").alias("_rows"))
    across = earlier.orderBy("_part")
    parts = parts.select("_part", *(F.coalesce(F.sum(c).over(across), F.lit(0)).alias(f"{c}_to") for c in ("_size", "_rows")))
    starts = segments.join(F.broadcast(parts), "_part")  # one row per partition
    row = earlier.partitionBy("_part", "_segment").orderBy("_at")
    return (
        ordered.withColumn("_own", F.coalesce(F.sum(size).over(row), F.lit(0)))
        .withColumn("_nth", F.row_number().over(Window.partitionBy("_part", "_segment").orderBy("_at")) - 1)
        .join(starts, ["_part", "_segment"])
        .withColumn("before", F.col("_own") + F.col("_size_in") + F.col("_size_to"))
        .withColumn("place", F.col("_nth") + F.col("_rows_in") + F.col("_rows_to"))
        .drop("_at", "_part", "_segment", "_own", "_nth", "_size_in", "_rows_in", "_size_to", "_rows_to")
    )


def deal_groups(groups: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """Give each (name, size), largest first, to the emptiest shard; return homes and loads."""
    homes, loads = {}, [0] * shards
    for name, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        homes[name] = min(range(shards), key=lambda i: loads[i])
        loads[homes[name]] += size
    return homes, loads


def shard_by_bytes(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Assign every row to a shard; return ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the UTF-8 length of the text plus one; a null text counts as
    empty.  Equal texts share a shard, unless they fill more than one: such a
    group is spread over all shards row by row.  Shards differ by about a
    hundredth of their size, or by a document if that is larger.  ``slot`` runs
    from 0 within the shard.  Repeated rows each keep a place, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("_text"),
    )
    rows = stage(rows, new_run_dir(spark, "text-sizes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Groups above a hundredth of a shard: at most 100 for each shard.
    large = rows.groupBy("_text").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    large = large.filter((F.col("n") > 1) & (F.col("bytes") * 100 * shards > total)).select("_text", "bytes").collect()
    homes, loads = deal_groups([(r[0], r[1]) for r in large if r[1] * shards <= total], shards)
    spread = [r[0] for r in large if r[1] * shards > total]  # fewer than there are shards
    dealt = F.broadcast(spark.createDataFrame(list(homes.items()), "_text long, _home int"))
    rows = rows.join(dealt, "_text", "left").withColumn("_spread", F.xxhash64("_key", "_text"))
    rows = rows.withColumn("_place", F.when(F.col("_text").isin(spread), F.col("_spread")).otherwise(F.col("_text")))

    room = [max(0.0, total / shards - load) for load in loads]
    ends = [sum(room[: i + 1]) / max(sum(room), 1) for i in range(shards - 1)]
    placed = prefix_sums(rows.filter("_home IS NULL").select("_place", "_spread", "size"), [F.col("_place").asc(), F.col("_spread").asc()], "size")
    middle, left = F.col("before") + F.col("size") / 2, total - sum(loads)
    cuts = placed.agg(*(F.max(F.when(middle < left * end, F.col("_place"))) for end in ends)).first() if ends else []
    past = sum(((F.col("_place") > cut).cast("int") for cut in cuts if cut is not None), F.lit(0))
    rows = rows.withColumn("shard", F.coalesce("_home", past + sum(cut is None for cut in cuts)).cast("int"))

    ordered = prefix_sums(rows.drop("_home", "_text"), [F.col("shard").asc(), F.col("_spread").asc(), F.col("_key").asc_nulls_last()], "size")
    firsts = ordered.groupBy("shard").agg(F.min("place").alias("_first"))
    return ordered.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("_key").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("_first")).alias("slot")
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of near-equal size."""
    return shard_by_bytes(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
