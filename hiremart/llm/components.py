"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.storage import stage
from hiremart.session import new_run_dir


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Tie the neighbours of each ``u`` that satisfy ``keep`` to its smallest one."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    tied = edges.filter(keep).join(least, "u")
    return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (u, v) with the smallest node it is connected to.

    Every round ties neighbours to the smallest node in sight, first the larger
    ones and then the smaller ones; the number of rounds grows with the
    logarithm of the longest chain.  Returns ``u`` and ``component``.
    """
    spark = edges.sparkSession
    edges = stage(edges.filter("u <> v").select("u", "v"), new_run_dir(spark, "edges"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both, "v > u").filter("u > v")
        tied = _to_smallest(larger, "v < u").filter("u > v").distinct()
        edges = stage(tied, new_run_dir(spark, "stars"))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return edges.select("u", F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("u"), F.col("v").alias("component")).distinct()
    )
