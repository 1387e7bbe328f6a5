import os

import pytest

from hiremart.plans import upkeep as u
from hiremart.sources.tables import read_table
from hiremart.streaming import jobs as s
from tests.conftest import assert_matches_sql, data_dir, spark_rows


@pytest.mark.parametrize(
    "job,sql",
    [(s.stream_posting_ingest, s.STREAM_POSTING_INGEST_SQL), (s.stream_log_monitor, s.STREAM_LOG_MONITOR_SQL),
     (s.stream_snapshot_upsert, u.POSTING_UPSERT_LATEST_SQL)],
    ids=["ingest", "monitor", "upsert"],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def _split_feed(spark, base, folder, parts):
    """Write the update feed as several files in arrival order, newest first in
    the last file, to drive several micro-batches."""
    from pyspark.sql import functions as F

    from hiremart.sources.tables import read_table

    feed = read_table(spark, base, "posting_updates").withColumn("_p", F.abs(F.xxhash64("job_id", "extracted_at")) % parts)
    for i in range(parts):
        feed.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_upsert_restart_resumes(spark, sf001, tmp_path):
    """Stop after some files, restart with more: the result equals the batch upsert."""
    import shutil

    from hiremart.sources.schemas import POSTING_UPDATES
    from hiremart.sources.tables import read_table

    parts = _split_feed(spark, sf001, str(tmp_path / "parts"), 4)
    landing = tmp_path / "landing" / "posting_updates.parquet"
    landing.mkdir(parents=True)
    fact = read_table(spark, sf001, "job_postings_fact")
    root = str(tmp_path / "state")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(part, f), landing / f"{i}-{f}")
        stream = spark.readStream.schema(POSTING_UPDATES).option("maxFilesPerTrigger", 1).parquet(str(landing))
        result = s.upsert_stream(spark, fact, stream, root)
    # a final restart with nothing new changes nothing
    stream = spark.readStream.schema(POSTING_UPDATES).parquet(str(landing))
    again = s.upsert_stream(spark, fact, stream, root)
    expected = u.latest_postings(fact, read_table(spark, sf001, "posting_updates"))
    assert spark_rows(result) == spark_rows(expected) == spark_rows(again)


def test_ingest_restart_adds_no_duplicates(spark, sf001, tmp_path):
    first = spark_rows(s.stream_posting_ingest(spark, sf001, out=str(tmp_path)))
    second = spark_rows(s.stream_posting_ingest(spark, sf001, out=str(tmp_path)))
    assert first == second


def test_monitor_restart_does_not_double_count(spark, sf001, tmp_path):
    first = spark_rows(s.stream_log_monitor(spark, sf001, out=str(tmp_path)))
    second = spark_rows(s.stream_log_monitor(spark, sf001, out=str(tmp_path)))
    assert first == second and first


def test_compaction_keeps_the_state(spark, sf001, tmp_path):
    from hiremart.sources.schemas import POSTING_UPDATES
    from hiremart.sources.tables import read_table

    fact = read_table(spark, sf001, "job_postings_fact")
    root = str(tmp_path / "state")
    stream = spark.readStream.schema(POSTING_UPDATES).option("pathGlobFilter", "posting_updates.parquet").parquet(sf001)
    before = spark_rows(s.upsert_stream(spark, fact, stream, root))
    upserter = s.SnapshotUpserter(spark, root)
    upserter.compact()
    assert spark_rows(upserter.current().select(*fact.columns)) == before
    assert upserter.change_folders() == []


def test_a_late_version_never_wins(spark):
    from pyspark.sql import functions as F

    from hiremart.sources.schemas import FACT_COLUMNS

    def versions(rows):
        df = spark.createDataFrame(rows, "job_id long, job_title string, extracted_at string")
        df = df.withColumn("extracted_at", F.col("extracted_at").cast("timestamp_ntz"))
        rest = [F.lit(None).cast("string").alias(c) for c in FACT_COLUMNS if c not in ("job_id", "job_title")]
        return df.select("*", *rest)

    state = versions([(1, "new", "2024-02-01"), (2, "undated", None), (3, "kept", "2024-01-01")])
    batch = versions([(1, "late", "2024-01-01"), (2, "dated", "2024-01-01"), (4, "first", "2024-01-01"), (4, "second", "2024-01-02")])
    after = s.apply_newer(state, batch)
    assert {r.job_id: r.job_title for r in after.collect()} == {1: "new", 2: "dated", 3: "kept", 4: "second"}
    assert "FullOuter" not in after._jdf.queryExecution().optimizedPlan().toString()


def test_state_ids_are_spread_over_all_partitions(spark, sf0001):
    from pyspark.sql import functions as F

    fact = read_table(spark, sf0001, "job_postings_fact").withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    after = s.apply_newer(fact, read_table(spark, sf0001, "posting_updates"))
    assert "REPARTITION_BY_NUM" in after._jdf.queryExecution().executedPlan().toString()


def test_versions_are_dealt_out_before_they_are_sorted(spark):
    from hiremart.operators.windows import latest_per_key

    rows = spark.range(100).selectExpr("id % 7 AS k", "id AS at", "string(id) AS v")
    newest = latest_per_key(rows, ["k"], ["at"])
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("SortAggregate")  # the lowest step that sorts comes after a shuffle
    assert sorted(tuple(r) for r in newest.collect()) == [(i % 7, i, str(i)) for i in sorted(range(93, 100), key=lambda i: i % 7)]
