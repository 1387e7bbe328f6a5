"""Row-level table changes expressed as transforms that return the next state.

Parquet files are immutable, so UPDATE, DELETE, UPSERT and MERGE are written
as one pass over a join of the current table (target) with the changes
(source); the result is written as a new version (see ``storage``).  Presence
on each side is marked with literal columns, never inferred from NULL data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.operators.windows import latest_per_key

_T, _S = "_hm_in_target", "_hm_in_source"


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise when a key column is NULL or a key occurs twice, in one aggregate pass."""
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hm_n"))
    stats = per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_hm_n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(~any_null & (F.col("_hm_n") > 1), F.col("_hm_n") - 1)), F.lit(0)).alias("repeats"),
    ).first()
    if stats["nulls"]:
        raise ValueError(f"{what}: {stats['nulls']} rows with a NULL key {list(keys)}")
    if stats["repeats"]:
        raise ValueError(f"{what}: {stats['repeats']} rows repeat a key {list(keys)}")


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET col = expr WHERE cond: rows where cond is NULL stay unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """DELETE WHERE cond: a row goes only when cond is true (NULL keeps it)."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    t = target.withColumn(_T, F.lit(True)).alias("t")
    s = source.withColumn(_S, F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    return t.join(s, cond, how)


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """UPDATE target FROM source: ``columns`` maps target column -> source column.

    Rows without a source match keep their values unless ``defaults`` gives an
    expression for them (for example 0 for an unmatched count).
    """
    defaults = defaults or {}
    j = _joined(target, source.select(*keys, *set(columns.values())), keys, "left")
    matched = F.col(_S).isNotNull()
    out = []
    for c in target.columns:
        if c in columns:
            other = defaults.get(c, F.col(f"t.{c}"))
            out.append(F.when(matched, F.col(f"s.{columns[c]}")).otherwise(other).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def insert_ignore(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """INSERT OR IGNORE: add source rows whose key the target lacks; target wins."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_replace(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """INSERT OR REPLACE: the source row wins on the columns it supplies.

    Target columns the source does not have keep their old value for matched
    keys and are NULL for inserted ones.
    """
    supplied = [c for c in target.columns if c in source.columns and c not in keys]
    j = _joined(target, source, keys, "full")
    from_source = F.col(_S).isNotNull()
    out = [F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in supplied:
            out.append(F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out).select(*target.columns)


def merge_sync(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    update_cols: Sequence[str],
    delete_missing: bool,
    insert_new: bool = True,
) -> DataFrame:
    """Three-way MERGE in a single full outer join.

    * matched and some ``tracked`` column differs (NULL-safe): take the source
      values of ``update_cols``; other columns keep the target's values;
    * matched and nothing tracked differs: the target row is kept as it is;
    * source only: inserted (when ``insert_new``);
    * target only: deleted when ``delete_missing``, else kept.

    Running it twice with the same source equals running it once.
    """
    j = _joined(target, source, keys, "full")
    in_t, in_s = F.col(_T).isNotNull(), F.col(_S).isNotNull()
    changed = None
    for c in tracked:
        d = ~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
        changed = d if changed is None else changed | d
    changed = changed if changed is not None else F.lit(False)
    keep = in_t & in_s
    keep = keep | (in_t & ~in_s) if not delete_missing else keep
    keep = keep | (~in_t & in_s) if insert_new else keep
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_cols:
            out.append(
                F.when(~in_t, F.col(f"s.{c}"))
                .when(in_s & changed, F.col(f"s.{c}"))
                .otherwise(F.col(f"t.{c}"))
                .alias(c)
            )
        else:
            src = F.col(f"s.{c}") if c in source.columns else F.lit(None)
            out.append(F.when(~in_t, src).otherwise(F.col(f"t.{c}")).alias(c))
    return j.filter(keep).select(*out)


def upsert_changed(
    target: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """UPDATE rows whose tracked columns differ, INSERT new keys, keep the rest."""
    return merge_sync(target, source, keys, tracked, update_cols, delete_missing=False)


def apply_latest_versions(
    target: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    version_col: str,
    insert_new: bool = True,
    replace_existing: bool = True,
) -> DataFrame:
    """Apply a feed of full-row versions to a table keyed by ``keys``.

    The newest version per key (greatest ``version_col``) is chosen with a
    partially combined aggregate, so arrival order, late rows and repeats do
    not matter.  Where a version exists (and ``replace_existing``), every
    column comes from it; otherwise the target row stays.  Keys only in the
    feed are inserted when ``insert_new``.  Keys of ``target`` are unique.
    """
    latest = latest_per_key(versions, keys, [version_col]).select(*target.columns)
    known = target.select(*keys)
    if not replace_existing:
        return target.unionByName(latest.join(known, list(keys), "left_anti")) if insert_new else target
    # Only keys travel for the rows that stay; a feed is small beside its table.
    kept = target.join(latest.select(*keys), list(keys), "left_anti").select(*target.columns)
    fresh = latest if insert_new else latest.join(known, list(keys), "left_semi")
    return kept.unionByName(fresh)
