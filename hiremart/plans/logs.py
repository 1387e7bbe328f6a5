"""Analyses of the loading jobs' own log lines.

Two formats are read: bracket lines ``[yyyy-MM-dd HH:mm:ss] [LEVEL] message``
(one or more spaces between parts, one trailing carriage return tolerated)
and JSON objects in ``.jsonl`` files.  Levels are upper-cased and 'WARNING'
is read as 'WARN'.  Other lines (blank lines, stack traces) do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators import lines as L
from hiremart.sources.tables import read_table

BRACKET_LINE = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$"
JSON_FIELDS = "timestamp string, level string, message string, module string, function string"
LOAD_MESSAGE = r"^Loaded (\d+) rows to (\S+)$"
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pipeline_logs")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts`` (TIMESTAMP_NTZ), ``level`` and ``message``; NULL where a line does not parse.

    Each line is matched once: a bracket line's three parts come from one
    regex replacement joined by a separator and split on it, and JSON is
    parsed only for lines of ``.jsonl`` files, once, into a struct.
    """
    sep = "\u0001"
    raw = F.col("line")
    cleaned = lines.withColumn(
        "_hm_line", F.when(raw.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw)
    )
    bracket = F.col("_hm_line").rlike(BRACKET_LINE)
    staged = cleaned.withColumns(
        {
            "_hm_parts": F.when(
                bracket, F.split(F.regexp_replace("_hm_line", BRACKET_LINE, f"$1{sep}$2{sep}$3"), sep, 3)
            ),
            "_hm_json": F.when(
                ~bracket & F.col("log_file").endswith(".jsonl"), F.from_json(F.col("_hm_line"), JSON_FIELDS)
            ),
        }
    )
    parts, js = F.col("_hm_parts"), F.col("_hm_json")
    stamp = F.coalesce(parts.getItem(0), js["timestamp"])
    level = F.upper(F.coalesce(parts.getItem(1), js["level"]))
    level = F.when(level == F.lit("WARNING"), F.lit("WARN")).otherwise(level)
    message = F.when(parts.isNotNull(), parts.getItem(2)).otherwise(js["message"])
    ts = F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)).cast("timestamp_ntz")
    return staged.withColumns({"ts": ts, "level": level, "message": message}).drop("_hm_line", "_hm_parts", "_hm_json")


# The reports below count only parsed rows per group and drop groups whose
# count is zero.  A filter on a parsed field (even on a grouping key) would be
# pushed below the parsing projection and parse every line twice; a filter on
# an aggregate result stays above the aggregate.

def level_counts(lines: DataFrame) -> DataFrame:
    parsed = parse_log_lines(lines)
    return (
        parsed.groupBy("level")
        .agg(F.count(F.col("level")).alias("line_count"))
        .filter(F.col("line_count") > 0)
        .orderBy(F.col("line_count").desc(), F.col("level").asc())
    )


def errors_per_day(lines: DataFrame) -> DataFrame:
    days = parse_log_lines(lines).select(F.when(F.col("level") == F.lit("ERROR"), F.to_date("ts")).alias("day"))
    return (
        days.groupBy("day")
        .agg(F.count(F.col("day")).alias("error_count"))
        .filter(F.col("error_count") > 0)
    )


def rows_loaded(lines: DataFrame) -> DataFrame:
    loads = parse_log_lines(lines).select(
        F.when(F.col("message").rlike(LOAD_MESSAGE), F.regexp_extract("message", LOAD_MESSAGE, 2)).alias("table_name"),
        F.when(F.col("message").rlike(LOAD_MESSAGE), F.regexp_extract("message", LOAD_MESSAGE, 1).cast("long")).alias("n"),
    )
    return (
        loads.groupBy("table_name")
        .agg(F.count(F.col("table_name")).alias("load_count"), F.sum("n").alias("rows_loaded"))
        .filter(F.col("load_count") > 0)
    )


# ------------------------------------------------------------------ jobs

def log_head_tail(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """First and last n lines of each log file."""
    return L.head_tail(_logs(spark, base), "log_file", n).select("log_file", "line_no", "part", "line")


def log_error_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines containing 'error' in any case."""
    return L.search(_logs(spark, base), "error", ignore_case=True).select("log_file", "line_no", "line")


def log_match_counts(spark: SparkSession, base: str, pattern: str = "ERROR") -> DataFrame:
    """Matching lines per log file, including files with none."""
    return L.match_counts(_logs(spark, base), "log_file", pattern)


def log_match_context(spark: SparkSession, base: str, pattern: str = "ERROR", before: int = 2, after: int = 2) -> DataFrame:
    """Matching lines with their neighbouring lines of the same file."""
    out = L.match_context(_logs(spark, base), "log_file", pattern, before, after)
    return out.select("log_file", "line_no", "line", "is_match")


def log_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of log levels across all files, most frequent first."""
    return level_counts(_logs(spark, base))


def log_clean_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines without carriage returns and surrounding white space; blank lines dropped."""
    return L.clean_lines(_logs(spark, base)).select("log_file", "line_no", "line")


def log_text_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines, words and bytes per log file."""
    return L.text_counts(_logs(spark, base), "log_file")


def log_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """ERROR lines per calendar day across bracket and JSON logs."""
    return errors_per_day(_logs(spark, base))


def log_rows_loaded(spark: SparkSession, base: str) -> DataFrame:
    """Rows reported by 'Loaded N rows to T' messages, per target table."""
    return rows_loaded(_logs(spark, base))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

_PARSED = r"""
WITH l AS (
  SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS line FROM pipeline_logs
), p AS (
  SELECT log_file, line_no, line,
    CASE WHEN regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$')
         THEN regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$', 1)
         WHEN log_file LIKE '%.jsonl' AND json_valid(line) THEN json_extract_string(line, '$.timestamp') END AS stamp,
    CASE WHEN regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$')
         THEN regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$', 2)
         WHEN log_file LIKE '%.jsonl' AND json_valid(line) THEN json_extract_string(line, '$.level') END AS raw_level,
    CASE WHEN regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$')
         THEN regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$', 3)
         WHEN log_file LIKE '%.jsonl' AND json_valid(line) THEN json_extract_string(line, '$.message') END AS message
  FROM l
), parsed AS (
  SELECT *, CASE WHEN upper(raw_level) = 'WARNING' THEN 'WARN' ELSE upper(raw_level) END AS level,
         try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM p
)
"""

LOG_HEAD_TAIL_SQL = """
SELECT log_file, line_no, 'head' AS part, line FROM pipeline_logs WHERE line_no <= 10
UNION ALL
SELECT log_file, line_no, 'tail' AS part, line FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY log_file ORDER BY line_no DESC) AS r FROM pipeline_logs
) WHERE r <= 10
"""

LOG_ERROR_LINES_SQL = """
SELECT log_file, line_no, line FROM pipeline_logs WHERE contains(lower(line), 'error')
"""

LOG_MATCH_COUNTS_SQL = """
SELECT log_file, COUNT(*) FILTER (WHERE contains(line, 'ERROR')) AS match_count FROM pipeline_logs GROUP BY log_file
"""

LOG_MATCH_CONTEXT_SQL = """
SELECT l.log_file, l.line_no, l.line, contains(l.line, 'ERROR') AS is_match
FROM pipeline_logs l
WHERE EXISTS (SELECT 1 FROM pipeline_logs m
              WHERE m.log_file = l.log_file AND contains(m.line, 'ERROR')
                AND l.line_no BETWEEN m.line_no - 2 AND m.line_no + 2)
"""

LOG_LEVEL_COUNTS_SQL = _PARSED + """
SELECT level, COUNT(*) AS line_count FROM parsed WHERE level IS NOT NULL GROUP BY level
"""

LOG_CLEAN_LINES_SQL = r"""
SELECT log_file, line_no, line FROM (
  SELECT log_file, line_no, regexp_replace(replace(line, chr(13), ''), '^\s+|\s+$', '', 'g') AS line FROM pipeline_logs
) WHERE line <> ''
"""

LOG_TEXT_COUNTS_SQL = r"""
SELECT log_file, COUNT(*) AS line_count,
       CAST(SUM(len(regexp_extract_all(line, '\S+'))) AS BIGINT) AS word_count,
       CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS byte_count
FROM pipeline_logs GROUP BY log_file
"""

LOG_ERROR_SUMMARY_SQL = _PARSED + """
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS error_count FROM parsed
WHERE level = 'ERROR' AND ts IS NOT NULL GROUP BY 1
"""

LOG_ROWS_LOADED_SQL = _PARSED + r"""
SELECT regexp_extract(message, '^Loaded (\d+) rows to (\S+)$', 2) AS table_name, COUNT(*) AS load_count,
       CAST(SUM(CAST(regexp_extract(message, '^Loaded (\d+) rows to (\S+)$', 1) AS BIGINT)) AS BIGINT) AS rows_loaded
FROM parsed WHERE regexp_matches(message, '^Loaded (\d+) rows to (\S+)$') GROUP BY 1
"""
