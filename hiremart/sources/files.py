"""File and database connectors with explicit, lossless options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make CSV round trips lossless: quotes inside quoted fields are
# doubled (not backslash-escaped), white space is kept, NULL is an unquoted
# empty field while an empty string is a quoted one, and timestamps keep
# their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field becomes this marker and then NULL, while a
# quoted empty field ("") stays an empty string.  With the default marker ""
# both would read as NULL.
READ_NULL_MARKER = "\u0001\u0002null"


def write_csv(df: DataFrame, path: str, sep: str = ",", compression: str | None = None, mode: str = "errorifexists") -> None:
    """Export as CSV with a header; ``compression`` e.g. 'gzip'."""
    writer = df.write.mode(mode).options(**{**CSV_OPTIONS, "sep": sep})
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read CSV into a declared schema; a malformed line fails the read."""
    return (
        spark.read.schema(schema)
        .options(**{**CSV_OPTIONS, "sep": sep, "nullValue": READ_NULL_MARKER})
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header and detected types (an extra pass over the data)."""
    return (
        spark.read.options(**{**CSV_OPTIONS, "sep": sep, "nullValue": READ_NULL_MARKER})
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .csv(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON records (one object per line) into a declared schema."""
    return spark.read.schema(schema).json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    query_or_table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Extract a table or query from a database, split into parallel range reads
    when a numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url)
    if query_or_table.lstrip().lower().startswith("select"):
        reader = reader.option("query", query_or_table)
    else:
        reader = reader.option("dbtable", query_or_table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Replace (``mode='overwrite'``) or append to a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
