"""Operators over numbered text lines ``(source, line_no, line)``.

These are the table forms of everyday line tools: head and tail, search,
match counts, context around matches, field extraction, frequency tables,
cleaning and word counts.  Patterns are Java regular expressions or plain
substrings; nothing interprets shell syntax.  Per-source work is written as
aggregates or equi-joins on ``(source, line_no)`` rather than windows over a
whole source, so one huge file does not become one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space as a regex's \s matches it: space, tab, newline, vertical tab,
# form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def number_lines(docs: DataFrame, source: str, text: str, out_source: str = "source") -> DataFrame:
    """Split each document's text on newlines into ``(source, line_no, line)``.

    Suited to many documents that each fit in a task; a single huge file
    should arrive already numbered.
    """
    return docs.select(
        F.col(source).alias(out_source),
        F.posexplode(F.split(F.col(text), "\n", -1)).alias("pos", "line"),
    ).select(out_source, (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def line_slice(lines: DataFrame, source: str, first: int | None = None, last: int | None = None, skip: int = 0) -> DataFrame:
    """Lines ``first``..``last`` (1-based, inclusive) of each source, after skipping ``skip``."""
    cond = F.col("line_no") > F.lit(skip)
    if first is not None:
        cond = cond & (F.col("line_no") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("line_no") <= F.lit(last))
    return lines.filter(cond)


def head_tail(lines: DataFrame, source: str, n: int) -> DataFrame:
    """First and last ``n`` lines of each source, tagged ``part`` = 'head' / 'tail'.

    The tail keeps the ``n`` highest line numbers per source with a ranked
    window filter, which Spark plans as a group limit applied before the
    shuffle, so at most ``n`` rows per source and task are moved.
    """
    head = lines.filter(F.col("line_no") <= F.lit(n)).withColumn("part", F.lit("head"))
    w = Window.partitionBy(source).orderBy(F.col("line_no").desc())
    tail = (
        lines.withColumn("_hm_r", F.row_number().over(w))
        .filter(F.col("_hm_r") <= F.lit(n))
        .drop("_hm_r")
        .withColumn("part", F.lit("tail"))
    )
    return head.unionByName(tail)


def _matcher(col: Column, pattern: str, regex: bool, ignore_case: bool) -> Column:
    if regex:
        return col.rlike(("(?i)" if ignore_case else "") + pattern)
    if ignore_case:
        return F.contains(F.lower(col), F.lower(F.lit(pattern)))
    return F.contains(col, F.lit(pattern))


def search(lines: DataFrame, pattern: str, regex: bool = False, ignore_case: bool = False, invert: bool = False) -> DataFrame:
    """Lines that match (or, with ``invert``, do not match) ``pattern``."""
    hit = _matcher(F.col("line"), pattern, regex, ignore_case)
    return lines.filter(~hit if invert else hit)


def match_counts(lines: DataFrame, source: str, pattern: str, regex: bool = False, ignore_case: bool = False) -> DataFrame:
    """Matching lines per source, 0 for sources without a match."""
    hit = _matcher(F.col("line"), pattern, regex, ignore_case)
    return lines.groupBy(source).agg(F.count_if(hit).alias("match_count"))


def match_context(
    lines: DataFrame, source: str, pattern: str, before: int, after: int, regex: bool = False, ignore_case: bool = False
) -> DataFrame:
    """Every line within ``before`` lines before or ``after`` lines after a match
    of the same source, once, with ``is_match``.

    Each match expands to the line numbers it covers; their distinct
    ``(source, line_no)`` keys are joined back to the lines.  Both sides are
    hashed on the full line key, so a source holding a third of all lines is
    spread over every task.
    """
    hit = _matcher(F.col("line"), pattern, regex, ignore_case)
    wanted = (
        lines.filter(hit)
        .select(
            source,
            F.explode(
                F.sequence(F.col("line_no") - F.lit(before), F.col("line_no") + F.lit(after))
            ).alias("line_no"),
        )
        .distinct()
    )
    return lines.join(wanted, [source, "line_no"], "left_semi").withColumn("is_match", hit)


def clean_lines(lines: DataFrame, drop_blank: bool = True, strip_cr: bool = True, strip_space: bool = True) -> DataFrame:
    """Remove carriage returns and surrounding white space; drop blank lines."""
    c = F.col("line")
    if strip_cr:
        c = F.replace(c, F.lit("\r"), F.lit(""))
    if strip_space:
        c = F.btrim(c, F.lit(WHITESPACE))
    out = lines.withColumn("line", c)
    return out.filter(F.col("line") != F.lit("")) if drop_blank else out


def replace_matches(lines: DataFrame, pattern: str, replacement: str, first_only: bool = False) -> DataFrame:
    """Replace every match of ``pattern`` (or only the first) in each line."""
    c = F.col("line")
    if not first_only:
        return lines.withColumn("line", F.regexp_replace(c, pattern, replacement))
    pos = F.regexp_instr(c, F.lit(pattern))
    matched = F.regexp_extract(c, pattern, 0)
    replaced = F.overlay(c, F.lit(replacement), pos, F.length(matched))
    return lines.withColumn("line", F.when(pos > 0, replaced).otherwise(c))


def text_counts(lines: DataFrame, source: str) -> DataFrame:
    """Lines, words (runs of non-white-space) and UTF-8 bytes (plus one newline
    per line) per source, as a word-count tool reports them."""
    return lines.groupBy(source).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.regexp_count(F.col("line"), F.lit(r"\S+"))), F.lit(0)).cast("long").alias("word_count"),
        F.coalesce(F.sum(F.octet_length("line") + 1), F.lit(0)).cast("long").alias("byte_count"),
    )


def line_fields(lines: DataFrame, sep: str, fields: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick fields by 1-based position (negative counts from the end) after
    splitting on the literal ``sep``; missing fields are NULL."""
    import re

    parts = F.split(F.col("line"), re.escape(sep), -1)
    return lines.withColumns({n: F.try_element_at(parts, F.lit(i)) for i, n in zip(fields, names)})


def frequency_table(df: DataFrame, cols: Sequence[str], duplicates_only: bool = False, out: str = "count") -> DataFrame:
    """Value counts of ``cols``, most frequent first; optionally only repeated values."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
    if duplicates_only:
        counts = counts.filter(F.col(out) > 1)
    return counts.orderBy(F.col(out).desc(), *[F.col(c).asc_nulls_last() for c in cols])
