"""Property tests on small generated frames: merges are idempotent, the
latest-version upsert ignores arrival order, incremental equals full loads,
and numbering does not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hiremart.operators.merge import apply_latest_versions, merge_sync
from hiremart.operators.numbering import number_rows
from tests.conftest import spark_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.integers(min_value=1, max_value=12)
levels = st.one_of(st.none(), st.integers(min_value=1, max_value=3))
rows = st.lists(st.tuples(keys, levels, st.sampled_from(["a", "b"])), max_size=12, unique_by=lambda r: r[0])


@SETTINGS
@given(target=rows, source=rows, delete=st.booleans())
def test_merge_twice_equals_once(spark, target, source, delete):
    schema = "k int, lvl int, other string"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    once = merge_sync(t, s, ["k"], ["lvl"], ["lvl"], delete)
    twice = merge_sync(once, s, ["k"], ["lvl"], ["lvl"], delete)
    assert spark_rows(once) == spark_rows(twice)
    if delete:
        assert sorted(r[0] for r in once.collect()) == sorted(r[0] for r in source)


versions = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=5), st.integers(0, 99)), max_size=15)


@SETTINGS
@given(feed=versions, seed=st.integers(0, 1000))
def test_latest_version_ignores_arrival_order(spark, feed, seed):
    import random

    # one value per (key, version), as the feed promises
    by_kv = {}
    for k, v, x in feed:
        by_kv.setdefault((k, v), x)
    rows_ = [(k, v, x) for (k, v), x in by_kv.items()]
    shuffled = rows_[:]
    random.Random(seed).shuffle(shuffled)
    schema = "k int, v int, x int"
    target = spark.createDataFrame([(1, -1, 0), (50, -1, 7)], schema)
    a = apply_latest_versions(target, spark.createDataFrame(rows_, schema), ["k"], "v")
    b = apply_latest_versions(target, spark.createDataFrame(shuffled + shuffled, schema).repartition(3), ["k"], "v")
    assert spark_rows(a) == spark_rows(b)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=40), parts=st.integers(1, 6))
def test_numbering_is_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int").repartition(parts)
    out = number_rows(df, ["v", "i"], "id", partitions=parts).orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(1, len(values) + 1))
    got = [(r["v"], r["i"]) for r in out]
    assert got == sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (t[0] is None, t[0] or 0, t[1]))


def test_incremental_daily_counts_equal_full_load(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from hiremart.plans.upkeep import daily_counts, daily_job_counts_refresh
    from hiremart.sources.tables import read_table

    incremental = daily_job_counts_refresh(spark, sf001, out=str(tmp_path)).drop("loaded_at")
    full = daily_counts(read_table(spark, sf001, "job_postings_fact"), "2025-07-01 00:00:00").drop("loaded_at")
    assert spark_rows(incremental) == spark_rows(full)
    again = daily_job_counts_refresh(spark, sf001, out=str(tmp_path)).drop("loaded_at")
    assert spark_rows(again) == spark_rows(full)
    assert incremental.filter(F.col("report_date").isNull()).count() == 0
