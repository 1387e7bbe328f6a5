"""Streaming readers for warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiremart.fs import is_directory
from hiremart.sources.schemas import TABLES
from hiremart.sources.tables import table_path


def stream_table(
    spark: SparkSession, base: str, name: str, schema: T.StructType | None = None, max_files: int | None = None
) -> DataFrame:
    """A table of a warehouse folder as a file stream with its declared schema.

    A dataset folder is streamed directly (each new part file is new input);
    a single-file table is streamed from its parent folder through a file-name
    filter, so only that file is read.
    """
    declared = schema if schema is not None else TABLES[name]
    path = table_path(base, name)
    reader = spark.readStream.schema(declared)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base)
