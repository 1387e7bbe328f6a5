"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before has left and
the folder of the warehouse tables.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.llm.mixture import mix_sources, sized_documents
from hiremart.llm.near_duplicates import improbable, near_duplicate_groups, probable
from hiremart.llm.packing import pack_documents
from hiremart.llm.quality import keep_good_documents
from hiremart.llm.tokens import tokenizer_spec
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality rules reject.

    A null or empty text has too few words and goes; repeated rows are judged
    alike, and an empty table stays empty.
    """
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def _spare_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id (null first).

    A row is known by its id and text, so different texts under one id, or
    under none, are documents of their own.  Of repeated rows one stays.  Rows
    without words have no near duplicates and all stay.
    """
    key = _spare_name(docs, "row_key")
    named = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicate_groups(named.select(F.col(key).alias("doc_id"), "text")).filter("n_shingles > 0").groupBy("doc_id")
    groups = groups.agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    extra = stage(groups.filter("component_id < doc_id OR n > 1"), new_run_dir(spark, "copies"))
    # Only texts that may have to go are moved; an anti-join would be put before the filter and move all.
    first = _spare_name(docs, "first")
    listed = probable(named, key, extra, "doc_id").join(
        extra.select(F.col("doc_id").alias(key), (F.col("component_id") == F.col("doc_id")).alias(first)), key, "left"
    )
    others = improbable(named, key, extra, "doc_id").select(*docs.columns)
    others = others.unionByName(listed.filter(F.col(first).isNull()).select(*docs.columns))
    return others.unionByName(listed.filter(first).dropDuplicates([key]).select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their targets.

    Equal rows share the copies drawn for all of them.  A null source is a
    source of its own, and a text without words is never drawn.
    """
    key, copies, nth = (_spare_name(docs, c) for c in ("row_key", "copies", "nth"))
    whole_row = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    drawn = mix_sources(sized_documents(docs, whole_row)).groupBy(F.col("key").alias(key))
    drawn = drawn.agg(F.sum("times").alias(copies), F.count(F.lit(1)).alias(nth))
    drawn = stage(drawn.filter(F.col(copies) > 0), new_run_dir(spark, "times"))
    rows = docs.withColumn(key, whole_row).join(drawn, key)
    place = F.when(F.col(nth) > 1, F.row_number().over(Window.partitionBy(key).orderBy(key))).otherwise(1)
    times = F.floor(F.col(copies) / F.col(nth)) + (place <= F.col(copies) % F.col(nth)).cast("int")
    rows = rows.withColumn(copies, times.cast("int")).filter(F.col(copies) > 0)
    return rows.withColumn(nth, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens.

    A null text is a document of one end token; each of several equal rows
    gets places of its own.
    """
    return pack_documents(docs, tokenizer_spec())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs
