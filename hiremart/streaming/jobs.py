"""Streaming jobs: ingest the update feed, upsert it into the postings, and
count error lines of the pipeline logs.

All three use a checkpoint folder, so a stop and restart resumes where the
last committed micro-batch ended, and an available-now trigger, so a run
processes whatever input is present and then stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.windows import latest_per_key
from hiremart.session import new_run_dir, shuffle_partitions
from hiremart.sources.schemas import FACT_COLUMNS, POSTING_UPDATES, POSTING_WITHDRAWALS
from hiremart.sources.tables import read_table
from hiremart.fs import child_names, touch
from hiremart.operators.storage import PUBLISHED, TableStore
from hiremart.streaming.sources import stream_table

#: Marks changes that the base table already holds.
FOLDED = "_FOLDED"


def ingest(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every input row once to a Parquet folder (exactly-once file sink)."""
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()


def apply_newer(target: DataFrame, batch: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Apply one batch of posting versions to a state carrying ``extracted_at``.

    Per job_id the newest version in the batch wins; it replaces the state
    row only when the state row is older (a fact row without a version counts
    as oldest), so late and repeated rows never undo a newer state and
    replaying a batch changes nothing.  Of the postings' columns only
    ``columns`` are carried along (``job_id`` is one of them).
    """
    cols = [*columns, "extracted_at"]
    # Ids and versions alone decide; rows of the state stay where they are.  Ids
    # take little room when moved and much when sorted, so all partitions get some.
    newest = batch.groupBy("job_id").agg(F.max("extracted_at").alias("extracted_at"))
    ids = target.select("job_id", "extracted_at").repartition(shuffle_partitions(target.sparkSession), "job_id")
    held = ids.join(newest.select("job_id"), "job_id", "left_semi")
    held = held.groupBy("job_id").agg(F.max("extracted_at").alias("held_at"))
    newer = F.coalesce(F.col("held_at").isNull() | (F.col("extracted_at") > F.col("held_at")), F.lit(False))
    met = newest.join(held, "job_id", "left").select("job_id", newer.alias("newer"))
    latest = latest_per_key(batch.select(*cols), ["job_id"], ["extracted_at"])
    winners = latest.join(met.filter("NOT newer").select("job_id"), "job_id", "left_anti")
    return target.join(met.filter("newer").select("job_id"), "job_id", "left_anti").select(*cols).unionByName(winners.select(*cols))


class SnapshotUpserter:
    """``foreachBatch`` handler keeping the postings current by merge-on-read.

    Each micro-batch appends its newest version per job_id to a change log
    (``changes/batch-<id>-<attempt>``); nothing is ever overwritten or
    deleted.  The current state is the newest version per job_id over the
    base table and all changes (base rows count as oldest), computed with a
    partially combined aggregate when read.  Because that is idempotent, a
    batch replayed after a failure (which writes a second copy of the same
    rows) changes nothing.  A micro-batch costs in proportion to its own
    size; ``compact()`` folds the log into a new base version, after which
    reads skip the folded folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")

    def start(self, fact: DataFrame) -> None:
        if not self.store.exists("upsert", "base"):
            base = fact.select(*FACT_COLUMNS).withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
            self.store.replace("upsert", "base", base)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.select(*FACT_COLUMNS, "extracted_at"), ["job_id"], ["extracted_at"])
        folder = f"{self.root}/changes/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        newest.write.mode("errorifexists").parquet(folder)
        touch(self.spark, f"{folder}/{PUBLISHED}")

    def change_folders(self) -> list[str]:
        """Complete change folders that the base table does not hold yet."""
        root = f"{self.root}/changes"
        found = []
        for name in sorted(n for n in child_names(self.spark, root) if n.startswith("batch-")):
            files = child_names(self.spark, f"{root}/{name}")
            if PUBLISHED in files and FOLDED not in files:
                found.append(f"{root}/{name}")
        return found

    def _state(self, folders: list[str]) -> DataFrame:
        state = self.store.read("upsert", "base")
        if folders:
            state = apply_newer(state, self.spark.read.schema(state.schema).parquet(*folders))
        return state

    def current(self) -> DataFrame:
        # Folders are listed before the base is read: one folded in between is in the base.
        return self._state(self.change_folders())

    def compact(self) -> DataFrame:
        """Publish the current state as the new base and mark its changes as folded.

        Nothing is deleted; a change applied again after a failure is harmless.
        """
        folders = self.change_folders()
        base = self.store.replace("upsert", "base", self._state(folders))
        for folder in folders:
            touch(self.spark, f"{folder}/{FOLDED}")
        return base


def upsert_stream(spark: SparkSession, fact: DataFrame, stream: DataFrame, root: str) -> DataFrame:
    """Apply the stream to the state under ``root`` (created from ``fact`` on the first run)."""
    upserter = SnapshotUpserter(spark, root)
    upserter.start(fact)
    q = (
        stream.writeStream.foreachBatch(upserter)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return upserter.current().select(*FACT_COLUMNS)


def marked_open(postings: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Add ``is_open``: false if withdrawn at or after the extraction of the version.

    A version without ``extracted_at`` is older than any withdrawal.
    """
    last = withdrawals.groupBy("job_id").agg(F.max("withdrawn_at").alias("withdrawn_at"))
    reopened = F.coalesce(F.col("extracted_at") > F.col("withdrawn_at"), F.lit(False))
    return postings.join(last, "job_id", "left").select(*postings.columns, (F.col("withdrawn_at").isNull() | reopened).alias("is_open"))


def without_withdrawn(postings: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Keep the postings that are open."""
    return marked_open(postings, withdrawals).filter("is_open").drop("is_open")


def error_counts_stream(stream: DataFrame, root: str, pattern: str = "ERROR") -> DataFrame:
    """Running count of lines containing ``pattern`` per file.  The aggregate
    state lives in the checkpoint; each batch publishes the full result as a
    new table version (nothing is overwritten)."""
    spark = stream.sparkSession
    store = TableStore(spark, f"{root}/tables")
    counts = (
        stream.filter(F.contains(F.col("line"), F.lit(pattern)))
        .groupBy("log_file")
        .agg(F.count(F.lit(1)).alias("error_lines"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace("monitor", "error_lines", batch)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not store.exists("monitor", "error_lines"):
        return spark.createDataFrame([], "log_file string, error_lines bigint")
    return store.read("monitor", "error_lines")


def alert_stream(stream: DataFrame, fact: DataFrame, roles: DataFrame, root: str) -> DataFrame:
    """One alert for each streamed posting of a priority role that ``fact`` lacks.

    The ids already alerted are kept as the stream's state, and each alert is
    written once, so repeats, later versions and restarts give no second one.
    """
    levels = roles.groupBy("role_name").agg(F.min("priority_lvl").alias("priority_lvl"))
    new = stream.filter("job_id IS NOT NULL").join(fact.select("job_id"), "job_id", "left_anti")
    alerts = new.withColumnRenamed("job_title_short", "role_name").join(levels, "role_name")
    alerts = alerts.select("job_id", "role_name", "priority_lvl", "extracted_at").dropDuplicates(["job_id"])
    ingest(alerts, f"{root}/alerts", f"{root}/alerts-checkpoint")
    return fact.sparkSession.read.schema(alerts.schema).parquet(f"{root}/alerts")


# ------------------------------------------------------------------ jobs

def stream_posting_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest the update feed as a file stream into a Parquet folder; a restart
    on the same folder resumes without loss or duplicates."""
    root = out or new_run_dir(spark, "stream_posting_ingest")
    ingest(stream_table(spark, base, "posting_updates"), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema(POSTING_UPDATES).parquet(f"{root}/sink")


def stream_snapshot_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep the postings current from the update stream, newest version per posting."""
    root = out or new_run_dir(spark, "stream_snapshot_upsert")
    fact = read_table(spark, base, "job_postings_fact")
    return upsert_stream(spark, fact, stream_table(spark, base, "posting_updates"), root)


def stream_snapshot_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep the postings current from the update and withdrawal streams.

    Both streams only add to what was received, each row once, and the table follows
    from that, so order, batches, repeats and restarts don't matter.
    """
    root = out or new_run_dir(spark, "stream_snapshot_sync")
    fact = read_table(spark, base, "job_postings_fact")
    upsert_stream(spark, fact, stream_table(spark, base, "posting_updates"), root)
    ingest(stream_table(spark, base, "posting_withdrawals"), f"{root}/withdrawals", f"{root}/withdrawals-checkpoint")
    withdrawals = spark.read.schema(POSTING_WITHDRAWALS).parquet(f"{root}/withdrawals")
    return without_withdrawn(SnapshotUpserter(spark, root).current(), withdrawals).select(*FACT_COLUMNS)


def stream_priority_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Alert once for every new posting of a priority role in the update stream."""
    fact, roles = read_table(spark, base, "job_postings_fact"), read_table(spark, base, "priority_roles")
    return alert_stream(stream_table(spark, base, "posting_updates"), fact, roles, out or new_run_dir(spark, "stream_priority_alerts"))


def stream_log_monitor(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Running count of ERROR lines per log file from the log stream."""
    root = out or new_run_dir(spark, "stream_log_monitor")
    return error_counts_stream(stream_table(spark, base, "pipeline_logs"), root)


# --------------------------- SQL definitions (DuckDB dialect), used in tests

STREAM_POSTING_INGEST_SQL = "SELECT * FROM posting_updates"

STREAM_LOG_MONITOR_SQL = """
SELECT log_file, COUNT(*) AS error_lines FROM pipeline_logs WHERE contains(line, 'ERROR') GROUP BY log_file
"""

STREAM_SNAPSHOT_SYNC_SQL = f"""
WITH v AS (
  SELECT {", ".join(FACT_COLUMNS)}, extracted_at FROM posting_updates
  UNION ALL SELECT {", ".join(FACT_COLUMNS)}, TIMESTAMP '0001-01-01' FROM job_postings_fact
), newest AS (
  SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY extracted_at DESC) = 1
)
SELECT {", ".join(FACT_COLUMNS)} FROM newest n
WHERE NOT EXISTS (SELECT 1 FROM posting_withdrawals w WHERE w.job_id = n.job_id AND w.withdrawn_at >= n.extracted_at)
"""
