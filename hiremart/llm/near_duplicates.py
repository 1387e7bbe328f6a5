"""Near-duplicate documents: an exact Jaccard join over word shingles.

The Jaccard distance is a metric, so pivots split documents into regions and
the triangle inequality bounds who can link across them.  Unrelated texts,
however, are all at distance 1 from each other and from every pivot: only
shingles that two documents share tell them apart.  The join therefore
narrows down in steps that lose no link:

1. Documents with equal shingle sets become one.
2. Of each set the first shingles in hash order are kept: so many that any two
   linked sets have some in common.  Documents that share fewer with all others
   have no link and drop out.
3. Shingles are put in order of frequency, rarest first.  Two sets within the
   distance share one of the first few of each; those shingles are the regions
   a document has to be copied to.
4. In each region the most typical document is the pivot.  Exact
   distances to it link the documents around it.  The others meet those
   members of the region that the triangle inequality leaves, again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.components import connected_components
from hiremart.llm.words import mix, shingle_sets
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table


#: A linked set shares one in so many of its shingles, and one more, among those kept.
#: More of them let fewer documents through that only have a passage in common, but more have to be kept.
SHARE = 8
#: Marks in a filter of keys: a broadcast of at most 2**20 rows, however many keys there are.
FILTER_BITS = 1 << 26


def kept_shingles(n: int, percent: int) -> int:
    """How many of ``n`` shingles in a common order hold ``1 + n // SHARE`` that a linked set keeps too.

    All but ``n - ceil(n * percent / 100)`` of a set's shingles are in every set it
    links with.  So that many more than needed are enough, and the other set
    keeps the same ones: the first that both have.
    """
    return n + n * -percent // 100 + 1 + n // SHARE


def _list(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def hashed_sets(docs: DataFrame, size: int, percent: int | None = None) -> DataFrame:
    """``doc_id``, ``n`` (shingles), ``node`` (hash of the set) and the shingles, with ``percent`` only ``kept_shingles``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sets = list(shingle_sets(batch.column(1).slice(at, 1000), size))
                n = np.array([len(s) for s in sets], np.int64)
                kept = sets if percent is None else [s[: kept_shingles(len(s), percent)] for s in sets]
                whole = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
                node = pa.array(mix(whole + n.astype(np.uint64)).view(np.int64), mask=n == 0)
                yield pa.record_batch(
                    [batch.column(0).slice(at, 1000), pa.array(n), node, _list(kept)], ["doc_id", "n", "node", "shingles"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        hashed, f"doc_id {kind}, n long, node long, shingles array<long>"
    )


def _marked(rows: DataFrame, column: str, keys: DataFrame, key: str, listed: bool) -> DataFrame:
    """The ``rows`` whose ``column`` has a mark in a filter of ``keys``, or else those without."""
    at, place = f"pmod(xxhash64({{}}), {FILTER_BITS})", "shiftright({}, 6)"
    bit = "shiftleft(1L, int({} & 63))"
    word, marks = (c + "_" * max(map(len, rows.columns)) for c in ("word", "marks"))  # no column of ``rows`` is as long
    own = at.format(column)
    found = keys.select(F.expr(at.format(key)).alias("at")).groupBy(F.expr(place.format("at")).alias(word))
    found = found.agg(F.expr(f"bit_or({bit.format('at')})").alias(marks))
    joined = rows.join(F.broadcast(found), F.expr(f"{word} = {place.format(own)}"), "inner" if listed else "left")
    return joined.filter(F.expr(f"coalesce({marks} & {bit.format(own)}, 0) {'<>' if listed else '='} 0")).drop(word, marks)


def probable(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``column`` is in ``keys``, and by chance a few others.

    Put before an exact join, it spares most other rows the way there.  With
    very many keys it lets more rows pass; the join's result stays the same.
    """
    return _marked(rows, column, keys, key, True)


def improbable(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that ``probable`` leaves out: none has its ``column`` in ``keys``."""
    return _marked(rows, column, keys, key, False)


def _alike(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact intersections of candidate pairs (u, v), a written table: adds ``common``, ``linked``."""
    first = probable(sets, "node", pairs, "u").select(F.col("node").alias("u"), F.col("n").alias("n_u"), F.col("shingles").alias("s_u"))
    second = probable(sets, "node", pairs, "v").select(F.col("node").alias("v"), F.col("n").alias("n_v"), F.col("shingles").alias("s_v"))
    common = F.size(F.array_intersect("s_u", "s_v")).cast("long")
    return (
        pairs.join(first, "u")
        .join(second, "v")
        .select("u", "v", "n_u", "n_v", common.alias("common"))
        .withColumn("linked", _alike(F.col("common"), F.col("n_u"), F.col("n_v"), percent))
    )


def candidate_sets(docs: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """Whole sets of the documents that share enough of their kept shingles with others.

    ``known`` has the kept shingles.  One document stands for all with its set.
    """
    rows = known.filter("node IS NOT NULL").select("node", F.explode("shingles").alias("h")).filter("h IS NOT NULL")
    rows = rows.repartition("h")  # moved once for both uses below
    shared = rows.groupBy("h").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high").select("h")
    hits = rows.join(shared.hint("merge"), "h").groupBy("node").agg(F.count(F.lit(1)).alias("hits"))
    nodes = known.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n")
    )
    enough = F.col("hits") >= F.col("copies") * F.floor(1 + F.col("n") / SHARE)
    chosen = stage(nodes.join(hits, "node").filter(enough).select("doc_id").distinct(), new_run_dir(docs.sparkSession, "candidates"))
    # Ids are distinct here; a semi-join would be moved before the filter.
    texts = probable(docs, "doc_id", chosen, "doc_id").join(chosen.hint("merge"), "doc_id")
    return hashed_sets(texts, size).filter("node IS NOT NULL").drop("doc_id").dropDuplicates(["node"])  # an id may stand for several texts


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """The regions (``h``) of each ``node``, with ``n``, ``alone`` and ``weight``.

    ``alone`` counts shingles that no other set has; they come first in the
    order, so a document with many of them needs no region at all.  ``weight``
    is the mean frequency of the shingles: the centre of a group of copies has
    those that most of the group has.
    """
    rows = sets.select("node", F.explode("shingles").alias("h")).filter("node IS NOT NULL AND h IS NOT NULL")
    rows = rows.repartition("h")  # moved once for both uses below
    used = rows.groupBy("h").agg(F.count(F.lit(1)).alias("df"), F.min("node").alias("low"), F.max("node").alias("high"))
    used = used.filter("low <> high").select("h", "df")
    ranked = rows.join(used.hint("merge"), "h").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("df", "h"))).alias("ranked"), F.sum("df").alias("total")
    )
    ranked = ranked.join(sets.select("node", "n").hint("merge"), "node").withColumn("weight", F.col("total") / F.col("n"))
    alone = F.col("n") - F.size("ranked")
    # Sets this alike share all but a quarter (rounded down) of each.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    return (
        ranked.withColumn("alone", alone)
        .withColumn("prefix", prefix.cast("int"))
        .filter("prefix > 0")
        .select("node", "n", "alone", "weight", F.explode(F.slice("ranked", F.lit(1), F.col("prefix"))).alias("r"))
        .select("node", "n", "alone", "weight", F.col("r.h").alias("h"))
    )


def _possible(percent: int) -> Column:
    """Whether u and v can be alike, given sizes and shingles that no other set has."""
    most = F.least(F.col("n_u") - F.col("alone_u"), F.col("n_v") - F.col("alone_v"))
    return _alike(most, F.col("n_u"), F.col("n_v"), percent)


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect exactly the sets that are connected by all links."""
    spark = sets.sparkSession
    where = stage(regions(sets, percent), new_run_dir(spark, "regions"))
    pivots = where.groupBy("h").agg(F.max(F.struct("weight", "node", "n", "alone")).alias("p"), F.count(F.lit(1)).alias("size"))
    pivots = pivots.filter("size > 1").select(
        "h", F.col("p.node").alias("v"), F.col("p.n").alias("n_v"), F.col("p.alone").alias("alone_v"), F.col("p.weight").alias("weight_v")
    )
    member = where.select("h", F.col("node").alias("u"), F.col("n").alias("n_u"), F.col("alone").alias("alone_u"))
    # Regions with the same pivot are one cell.
    cells = member.join(pivots, "h").drop("h").filter("u <> v").distinct().withColumn("possible", _possible(percent))
    cells = stage(cells, new_run_dir(spark, "cells"))
    around = stage(_verified(cells.filter("possible").select("u", "v"), sets, percent), new_run_dir(spark, "pivot-links"))
    found = around.filter("linked").select("u", "v")

    # Documents outside a pivot's ball meet the rest of its cell, unless both
    # are linked to the same pivot elsewhere and so connected already.
    distance = 1 - F.col("common") / (F.col("n_u") + F.col("n_v") - F.col("common"))
    measured = cells.join(around.select("u", "v", distance.alias("d"), "common", "linked"), ["u", "v"], "left")
    itself = cells.select(F.col("v").alias("u"), "weight_v", "v").distinct()
    homes = measured.filter("linked").select("u", "weight_v", "v").unionByName(itself)
    homes = homes.groupBy("u").agg(F.max(F.struct("weight_v", "v")).alias("home")).select("u", F.col("home.v").alias("home"))
    placed = measured.join(homes, "u", "left").select("u", F.col("v").alias("pivot"), "n_u", "alone_u", "d", F.col("common").alias("common_u"), "linked", "home")
    placed = stage(placed, new_run_dir(spark, "placed"))
    names = {"u": "v", "n_u": "n_v", "alone_u": "alone_v", "d": "d_v", "common_u": "common_v", "home": "home_v"}
    other = placed.select("pivot", *names).withColumnsRenamed(names)
    near = F.abs(F.col("d") - F.col("d_v")) <= 1 - percent / 100 + 1e-9
    # What u and v share lies in the pivot or is known to others outside of it.
    outside = [F.col(f"n_{x}") - F.col(f"common_{x}") - F.col(f"alone_{x}") for x in "uv"]
    enough = _alike(F.least("common_u", "common_v") + F.least(*outside), F.col("n_u"), F.col("n_v"), percent)
    near = F.coalesce(near & enough, F.lit(True))
    apart = (F.col("u") != F.col("v")) & ~F.coalesce(F.col("home") == F.col("home_v"), F.lit(False))
    rest = placed.filter("NOT coalesce(linked, false)").join(other, "pivot").filter(apart & near & _possible(percent))
    rest = rest.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    rest = stage(rest, new_run_dir(spark, "cell-pairs"))
    return found.unionByName(_verified(rest, sets, percent).filter("linked").select("u", "v"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link when their sets of ``size``-word shingles are at least
    ``percent`` alike; a component holds all that links connect and is named by
    its smallest ``doc_id``.  A text of fewer words has one shingle; one without
    words (or null) links with nothing.  Rows with a null ``doc_id`` get a null
    component.  Repeated rows are equal documents.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    known = stage(hashed_sets(docs, size, percent), new_run_dir(spark, "kept-shingles"))
    named = known.filter("doc_id IS NOT NULL")
    sets = stage(candidate_sets(docs.filter("doc_id IS NOT NULL"), named, size), new_run_dir(spark, "sets"))
    linked = connected_components(links(sets, percent)).withColumnRenamed("u", "node")
    first = named.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    joined = first.join(linked, "node", "left").filter("copies > 1 OR component IS NOT NULL")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stage(joined.join(smallest, "component").select("node", "component_id"), new_run_dir(spark, "groups"))
    return known.drop("shingles").join(groups, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
