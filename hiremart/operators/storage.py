"""Writing tables: full refresh, versioned publishing, staging, snapshots.

A ``TableStore`` keeps each table as immutable Parquet versions under one
root folder and exposes the current version as a catalog view.  A rewrite
goes to a new, time-ordered version folder; only after the write (and any
validation) succeeded is the version marked published (an empty
``_PUBLISHED`` file) and the view repointed.  Readers never see a
half-written table, a failed load leaves the previous version readable, and
a new session finds the newest published version from the markers alone.
Old versions stay in place; nothing is deleted.

A table that grows by appended rows is a single Parquet dataset partitioned by
load instead.  Spark's dynamic partition overwrite adds a load as a partition
of its own, so sessions can append side by side and a load can be repeated.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.fs import child_names, exists, touch
from hiremart.fs import rename as rename_path

PUBLISHED = "_PUBLISHED"
#: Partition column of tables that grow, and the folder that holds them.
LOAD, LOADS = "_load", "loads"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """Versioned Parquet tables under ``root``, grouped in namespaces."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Catalog databases live for the whole session, so each store scopes
        # its namespaces with a prefix derived from its root: two stores never
        # see each other's tables, while the same root maps to the same names.
        self._shown: dict[tuple[str, str], str] = {}
        self.prefix = catalog_prefix or "hm_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]

    def database(self, namespace: str) -> str:
        """Catalog database holding ``namespace`` of this store."""
        return f"{self.prefix}_{namespace}"

    def qualified(self, namespace: str, table: str) -> str:
        return f"{_ident(self.database(namespace))}.{_ident(table)}"

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_ident(self.database(namespace))} LOCATION '{self.root}/{namespace}'"
        )

    def write_version(self, namespace: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version; return its path."""
        path = f"{self.root}/{namespace}/{table}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def point(self, namespace: str, table: str, path: str) -> DataFrame:
        """Publish ``path`` and make it the visible version of ``namespace.table``."""
        touch(self.spark, f"{path}/{PUBLISHED}")
        return self._view(namespace, table, path)

    def _view(self, namespace: str, table: str, path: str) -> DataFrame:
        self.ensure_namespace(namespace)
        columns = f"* EXCEPT ({LOAD})" if path.endswith(f"/{LOADS}") else "*"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(namespace, table)} AS SELECT {columns} FROM parquet.`{path}`")
        self._shown[namespace, table] = path
        return self.spark.table(self.qualified(namespace, table))

    def replace(
        self, namespace: str, table: str, df: DataFrame, partition_by: list[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Full refresh: write a new version and switch readers to it.

        ``check`` gets the written rows first; if it raises an error, readers
        keep the previous version.
        """
        path = self.write_version(namespace, table, df, partition_by)
        if check:
            check(self.spark.read.parquet(path))
        return self.point(namespace, table, path)

    def replace_all(
        self, tables: Mapping[tuple[str, str], DataFrame], parallel: int = 4,
        check: Callable[[str, DataFrame], None] | None = None,
    ) -> dict[tuple[str, str], DataFrame]:
        """Full refresh of several independent tables.

        The writes are submitted as concurrent Spark jobs (small tables leave
        most executors idle when written one by one); each table's view is
        switched only after every write has finished, in order, from this
        thread.  ``check`` gets each table's name and written rows before that;
        if it raises an error, no view is switched.
        """
        items = list(tables.items())

        def write(item: tuple[tuple[str, str], DataFrame]) -> str:
            (namespace, table), df = item
            path = self.write_version(namespace, table, df)
            if check:
                check(table, self.spark.read.parquet(path))
            return path

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            paths = list(pool.map(write, items))
        return {key: self.point(key[0], key[1], path) for (key, _), path in zip(items, paths)}

    def latest_published(self, namespace: str, table: str) -> str | None:
        """Path of the newest published version, or of all loads of a table that grows, if any."""
        folder = f"{self.root}/{namespace}/{table}"
        names = child_names(self.spark, folder)
        if LOADS in names:
            return f"{folder}/{LOADS}"
        versions = (f"{folder}/{n}" for n in sorted(names, reverse=True) if n.startswith("v-"))
        return next((v for v in versions if exists(self.spark, f"{v}/{PUBLISHED}")), None)

    def read(self, namespace: str, table: str) -> DataFrame:
        """The newest published version, whichever session published it."""
        path = self.latest_published(namespace, table)
        if path is None:
            raise ValueError(f"no published version of {namespace}.{table} under {self.root}")
        if self._shown.get((namespace, table)) != path:
            return self._view(namespace, table, path)
        return self.spark.table(self.qualified(namespace, table))

    def exists(self, namespace: str, table: str) -> bool:
        return self.latest_published(namespace, table) is not None

    def append(self, namespace: str, table: str, df: DataFrame, load: str | None = None) -> DataFrame:
        """INSERT: add the rows of ``df`` as one load.

        A load of the same name is replaced, other loads stay.  A table that
        grows this way is never replaced as a whole.
        """
        path = f"{self.root}/{namespace}/{table}/{LOADS}"
        if self.exists(namespace, table):
            df = df.select(*(F.col(_ident(f.name)).cast(f.dataType).alias(f.name) for f in self.read(namespace, table).schema))
        else:  # a load without rows leaves no file, so the columns are put down first
            self.spark.createDataFrame([], df.schema).write.parquet(f"{path}/{LOAD}=columns-{uuid.uuid4().hex}")
        write_partitions(df.withColumn(LOAD, F.lit(load or uuid.uuid4().hex)), path, LOAD)
        return self.read(namespace, table)

    def rename(self, namespace: str, old: str, new: str) -> DataFrame:
        """ALTER TABLE ... RENAME TO: no data is copied, and the old name is gone.

        Where the new name exists already, the old table's versions follow its own.
        """
        source, target = (f"{self.root}/{namespace}/{table}" for table in (old, new))
        if exists(self.spark, target):
            for version in sorted(child_names(self.spark, source)):
                rename_path(self.spark, f"{source}/{version}", f"{target}/{version}")
        else:
            rename_path(self.spark, source, target)
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(namespace, old)}")
        path = self.latest_published(namespace, new)
        if path is None:
            raise ValueError(f"{namespace}.{old} had no published version")
        return self._view(namespace, new, path)

    def publish_if_valid(
        self,
        namespace: str,
        table: str,
        candidate: DataFrame,
        validate: Callable[[DataFrame], bool],
    ) -> tuple[bool, DataFrame]:
        """Write ``candidate`` to a new location, validate what was written, and
        switch readers only on success.  Returns (published, visible table)."""
        path = self.write_version(namespace, table, candidate)
        written = self.spark.read.parquet(path)
        ok = bool(validate(written))
        if ok:
            return True, self.point(namespace, table, path)
        visible = self.read(namespace, table) if self.exists(namespace, table) else None
        return False, visible


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` at ``path`` and read it back: a stable source for the
    steps that follow (a temporary view would be re-evaluated)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stamp_load_time(df: DataFrame, as_of: str | None = None, col: str = "loaded_at") -> DataFrame:
    """Add a load-time column: the given ``as_of`` or the current timestamp."""
    value = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    return df.withColumn(col, value)


def append_rows(target: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """INSERT rows into a declared table: omitted columns take their defaults
    (or NULL) and every column is cast to the target type."""
    defaults = defaults or {}
    cols = []
    for f in target.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return target.unionByName(rows.select(*cols))


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``; only partitions that it has rows for are replaced."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def keep_snapshot(snapshot: DataFrame, path: str, snapshot_date: str) -> DataFrame:
    """Add a dated snapshot to the history at ``path`` and return the whole history.

    It replaces an earlier snapshot of the same date; all other dates stay.
    """
    dated = snapshot.withColumn("snapshot_date", F.to_date(F.lit(snapshot_date)))
    write_partitions(dated, path, "snapshot_date")
    return snapshot.sparkSession.read.schema(dated.schema).parquet(path)


def evolve_schema(
    df: DataFrame,
    add: Mapping[str, Column] | None = None,
    drop: list[str] | None = None,
    rename: Mapping[str, str] | None = None,
    retype: Mapping[str, str] | None = None,
) -> DataFrame:
    """ALTER TABLE as a transform: add (with backfill), drop, rename, retype."""
    out = df
    if add:
        out = out.withColumns(dict(add))
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if retype:
        out = out.withColumns({c: F.col(c).cast(t) for c, t in retype.items()})
    return out
