"""Reading the warehouse tables.

A warehouse folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet``.  Every reader applies the declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremart.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a warehouse folder with its declared schema."""
    declared = schema if schema is not None else TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view, optionally database-qualified (``db.table``)."""
    return spark.table(name)


@dataclass(frozen=True)
class Star:
    """The job-postings star: fact, company and skill dimensions, skill bridge."""

    fact: DataFrame
    company: DataFrame
    skills: DataFrame
    bridge: DataFrame


def load_star(spark: SparkSession, base: str) -> Star:
    return Star(
        fact=read_table(spark, base, "job_postings_fact"),
        company=read_table(spark, base, "company_dim"),
        skills=read_table(spark, base, "skills_dim"),
        bridge=read_table(spark, base, "skills_job_dim"),
    )


def inline_values(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """Literal rows for configuration and seed tables."""
    return spark.createDataFrame(rows, schema)


def month_series(spark: SparkSession, start: str, stop: str, months: int = 1) -> DataFrame:
    """Every month start from ``start`` to ``stop`` inclusive, as column ``month``.

    The series is generated on the executors from a one-row frame, so it never
    passes through the driver however long it is.
    """
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(start)),
                F.to_date(F.lit(stop)),
                F.make_ym_interval(F.lit(0), F.lit(months)),
            )
        ).alias("month")
    )


def date_series(spark: SparkSession, start: str, stop: str, step: Column | None = None) -> DataFrame:
    """Inclusive series of dates from ``start`` to ``stop`` as column ``day``."""
    step = step if step is not None else F.make_dt_interval(F.lit(1))
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(stop)), step)).alias("day")
    )


def read_many(spark: SparkSession, folder: str, pattern: str, fmt: str = "text", recursive: bool = True) -> DataFrame:
    """Read every file under ``folder`` matching ``pattern`` as one table.

    The source file name is kept in column ``source`` (from the hidden
    ``_metadata`` column, so no per-file driver loop is needed).
    """
    df = (
        spark.read.format(fmt)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
    )
    return df.withColumn("source", F.col("_metadata.file_name"))


def rows_per_file(df: DataFrame) -> DataFrame:
    """Row count per source file of a ``read_many`` result."""
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))
