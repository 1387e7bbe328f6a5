"""Data-quality operators: counts, orphans, rule violations, profiles, diffs.

Reports are built as unions of lazy one-row aggregates, so a whole report
runs as a handful of scans and never collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _report(rows: Sequence[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def row_count_report(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One (name, row_count) row per table."""
    return _report(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in tables.items()]
    )


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, as a one-row frame."""
    parents = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull()).distinct()
    orphans = child.select(child_key).filter(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_count"))


def orphan_report(relations: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """``relation -> (child, child_key, parent, parent_key)``; one row per relation."""
    return _report(
        [orphan_count(*spec).select(F.lit(name).alias("relation"), "orphan_count") for name, spec in relations.items()]
    )


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (counted per row), as a one-row frame."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
    )


def row_rule_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each row rule (``rule -> condition that marks a violation``),
    computed in one aggregate pass and unpivoted to (rule, violations)."""
    names = list(rules)
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, cond in enumerate(rules.values())])
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations")) for i, n in enumerate(names)])
        ).alias("x")
    ).select("x.rule", "x.violations")


def constraint_report(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    checks: Mapping[str, Column] | None = None,
    foreign_keys: Mapping[str, tuple[str, DataFrame, str]] | None = None,
) -> DataFrame:
    """Violations of not-null, unique, check and foreign-key rules in one report.

    Rule names: ``<col>_not_null``, ``<col>_unique``, the keys of ``checks``
    (whose values mark violating rows) and the keys of ``foreign_keys``.
    """
    row_rules = {f"{c}_not_null": F.col(c).isNull() for c in not_null}
    row_rules.update(checks or {})
    parts = [row_rule_report(df, row_rules)] if row_rules else []
    for c in unique:
        parts.append(duplicate_key_rows(df, [c]).select(F.lit(f"{c}_unique").alias("rule"), "violations"))
    for name, (col, parent, pkey) in (foreign_keys or {}).items():
        parts.append(orphan_count(df, col, parent, pkey).select(F.lit(name).alias("rule"), F.col("orphan_count").alias("violations")))
    return _report(parts)


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, NULL count, empty-string count (strings only)
    and exact distinct count of non-NULL values, from one aggregate."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        empty = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            empty.alias(f"e{i}"),
            F.count_distinct(c).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("null_count"),
            F.col(f"e{i}").alias("empty_count"),
            F.col(f"d{i}").alias("distinct_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*items)).alias("x")).select("x.*")


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A hash of the ``columns`` of a row of ``df``, whichever of them are null.

    Spark's hash passes over nulls, so a value that moves to the next column
    would go unseen; the places of the nulls are hashed as well.
    """
    nested = {f.name for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))}
    nulls = F.concat(F.lit(""), *(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.xxhash64(nulls, *(F.col(c).cast("string") if c in nested else F.col(c) for c in columns))


def changed_rows(a: DataFrame, b: DataFrame, keys: Sequence[str] | None = None, buckets: int = 1 << 14) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables whose bucket of ``keys`` (default: all columns) differs.

    Each table is summed up to a digest per bucket; only rows of buckets with
    different digests are left, so equal parts never meet each other.  The
    columns of ``b`` are brought into the order of ``a``.
    """
    keys = list(keys or a.columns)
    b = b.select(*a.columns)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    row = row_digest(a, a.columns)

    def digests(df: DataFrame, side: str) -> DataFrame:
        # Halves of the hash, so that sums can't overflow.
        halves = F.struct(F.count(F.lit(1)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftright(row, 32)))
        return df.groupBy(bucket.alias("_bucket")).agg(halves.alias(side))

    both = digests(a, "a").join(digests(b, "b"), "_bucket", "full")
    differ = F.broadcast(both.filter(~F.col("a").eqNullSafe(F.col("b"))).select("_bucket"))  # `buckets` rows at most
    left, right = (df.withColumn("_bucket", bucket).join(differ, "_bucket", "left_semi").select(*a.columns) for df in (a, b))
    return left, right


def table_diff(a: DataFrame, b: DataFrame, side_col: str = "side", names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Rows of ``a`` not matched in ``b`` and vice versa, as multisets
    (each copy matches once, NULL equals NULL), tagged by side.

    Only rows of buckets whose digests differ are compared one by one."""
    a, b = changed_rows(a, b)
    left = a.exceptAll(b).withColumn(side_col, F.lit(names[0]))
    right = b.exceptAll(a).withColumn(side_col, F.lit(names[1]))
    return left.unionByName(right).select(side_col, *a.columns)


def completeness(df: DataFrame, cols: Sequence[str], threshold: float) -> DataFrame:
    """Share of non-NULL values per column and whether it meets ``threshold``."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col("_n") > 0, F.col(f"c{i}").cast("double") / F.col("_n").cast("double")).alias("completeness"),
        )
        for i, c in enumerate(cols)
    ]
    out = wide.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    return out.withColumn("passed", F.coalesce(F.col("completeness") >= F.lit(threshold), F.lit(False)))


def pass_fail(checks: DataFrame) -> DataFrame:
    """Add ``passed`` = no failing rows to a (check_name, failing) table."""
    return checks.withColumn("passed", F.col("failing") == F.lit(0))


def join_audit(steps: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts after each join step, to show loss or fan-out."""
    return row_count_report(steps, name_col="step")
