"""Mixing overlapping sources to target weights by a min-cost flow.

Documents are summed up by the set of sources they belong to.  Each set can
send its tokens to any of its sources; sending them a first time is free, each
repetition costs more than the one before.  The cheapest flow that fills the
sources' quotas says how many tokens each set contributes, and documents are
then drawn in a seeded order until that number is reached.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.sharding import prefix_sums
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: list[int], weights: list[float], share: float = 1.5, repeats: int = 2) -> list[float]:
    """Split ``share`` of all sizes by weight; none above ``repeats`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > repeats * sizes[i]} if weight else set()
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight if weight else 0.0
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route_tokens(supply: list[int], members: list[set[int]], quotas: list[int], repeats: int) -> list[int]:
    """Tokens that each membership pattern contributes in the cheapest flow.

    ``supply[p]`` tokens may be sent up to ``repeats`` times, each time at a
    higher cost.  As only a pattern's own edges cost anything, filling the
    quotas from one repetition level after the other is optimal.
    """
    n = len(supply)
    flow: list[dict[int, int]] = [{} for _ in range(n)]  # pattern -> source -> tokens
    filled = [0] * len(quotas)
    for level in range(1, repeats + 1):
        for p in range(n):
            while (free := level * supply[p] - sum(flow[p].values())) > 0:
                # Shortest path from the pattern to an unfilled source, over
                # sources whose tokens another pattern could send elsewhere.
                came: dict[int, tuple[int, int] | None] = {}
                queue: deque[tuple[int, int | None]] = deque([(p, None)])
                end = None
                while queue and end is None:
                    q, via = queue.popleft()
                    for s in members[q]:
                        if s in came:
                            continue
                        came[s] = (q, -1 if via is None else via)
                        if filled[s] < quotas[s]:
                            end = s
                            break
                        queue.extend((r, s) for r in range(n) if flow[r].get(s, 0) > 0)
                if end is None:
                    break
                path, s = [], end
                while s != -1:
                    q, before = came[s]
                    path.append((q, s, before))
                    s = before
                amount = min([free, quotas[end] - filled[end], *(flow[q][b] for q, _, b in path if b != -1)])
                for q, s, before in path:
                    flow[q][s] = flow[q].get(s, 0) + amount
                    if before != -1:
                        flow[q][before] -= amount
                filled[end] += amount
    return [sum(f.values()) for f in flow]


def draw(docs: DataFrame, wanted: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``times`` and ``taken`` to ``docs`` (key, pattern, size): whole documents near ``wanted``.

    ``wanted`` has a ``pattern``, its total ``supply`` and the tokens ``asked``.
    All documents are taken ``asked // supply`` times, and some once more: a
    prefix of the seeded order, then single documents that fit the rest best.
    """
    rows = docs.withColumn("_luck", F.xxhash64(F.lit(seed), "key", "size"))
    placed = prefix_sums(rows, [F.col("pattern"), F.col("_luck"), F.col("key").asc_nulls_last()], "size")
    start = placed.groupBy("pattern").agg(F.min("before").alias("_start"))
    placed = placed.join(F.broadcast(wanted.join(start, "pattern")), "pattern")  # one row per pattern
    rest = F.col("asked") % F.greatest("supply", F.lit(1))
    placed = placed.select(
        "key", "pattern", "size", "place", rest.alias("_rest"),
        F.floor(F.col("asked") / F.greatest("supply", F.lit(1))).alias("_times"),
        (F.col("before") - F.col("_start") + F.col("size") <= rest).alias("_extra"),
    )
    placed = stage(placed, new_run_dir(docs.sparkSession, "drawn"))
    for _ in range(2):
        used = F.coalesce(F.sum(F.when(F.col("_extra"), F.col("size"))), F.lit(0))
        gaps = placed.groupBy("pattern").agg((F.max("_rest") - used).alias("_gap"))
        left = placed.filter(~F.col("_extra")).join(F.broadcast(gaps), "pattern")
        miss = F.abs(F.col("size") - F.col("_gap"))
        best = left.filter(miss < F.col("_gap")).groupBy("pattern").agg(F.min(F.struct(miss, "place")).alias("_best"))
        best = best.select("pattern", F.col("_best.place").alias("_fill"))
        placed = placed.join(F.broadcast(best), "pattern", "left").withColumn(
            "_extra", F.col("_extra") | F.coalesce(F.col("place") == F.col("_fill"), F.lit(False))
        ).drop("_fill")
    times = (F.col("_times") + F.col("_extra").cast("int")).alias("times")
    return placed.select("key", "pattern", "size", times).withColumn("taken", F.col("size") * F.col("times"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0
) -> DataFrame:
    """Draw documents so that sources approach their targets.

    ``docs`` has ``key``, ``size`` and ``sources`` (an array; a document may
    belong to several).  Sources in ascending order, null last, take the given
    weights in turn.  Returns ``key``, ``size``, ``pattern``, ``times``, ``taken``
    and ``targets``: a (source, source_size, target) for each source of the row.
    The flow is solved on one row per distinct set of sources.  An empty table
    gives an empty result; repeated rows are drawn one by one.
    """
    spark = docs.sparkSession
    docs = docs.select("key", "size", F.array_sort(F.array_distinct("sources")).alias("pattern"))
    docs = stage(docs, new_run_dir(spark, "sizes"))  # texts are measured once
    totals = docs.groupBy("pattern").agg(F.sum("size").alias("supply")).collect()  # one row per set of sources
    names = sorted({s for r in totals for s in r.pattern}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    members = [{number[s] for s in r.pattern} for r in totals]
    sizes = [sum(r.supply for r, m in zip(totals, members) if i in m) for i in range(len(names))]
    # Overlaps count once: the share is of the documents' own size.
    scale = sum(r.supply for r in totals) / max(1, sum(sizes))
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * scale, repeats)
    asked = route_tokens([r.supply for r in totals], members, [round(t) for t in targets], repeats)
    plan = [
        (list(r.pattern), r.supply, a, [(names[i], sizes[i], targets[i]) for i in sorted(m)])
        for r, a, m in zip(totals, asked, members)
    ]
    wanted = spark.createDataFrame(
        plan, "pattern array<string>, supply long, asked long, targets array<struct<source:string,source_size:long,target:double>>"
    )
    drawn = draw(docs.select("key", "pattern", "size"), wanted.drop("targets"), seed)
    return drawn.join(F.broadcast(wanted.select("pattern", "targets")), "pattern")


def sized_documents(docs: DataFrame, key: str | Column = "doc_id") -> DataFrame:
    """``key``, ``size`` in words and ``sources`` of every document."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), words.alias("size"), F.array("source").alias("sources"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    mix = mix_sources(sized_documents(read_table(spark, base, "documents")))
    own = F.col("targets")[0]
    return mix.select(F.col("key").alias("doc_id"), "size", own["source_size"].alias("source_size"), own["target"].alias("target"), "taken")
