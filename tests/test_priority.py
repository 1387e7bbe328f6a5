import pytest

from hiremart.plans import priority as pr
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [
    (pr.priority_snapshot_load, pr.PRIORITY_SNAPSHOT_LOAD_SQL),
    (pr.priority_incremental_refresh, pr.PRIORITY_INCREMENTAL_REFRESH_SQL),
    (pr.priority_config_refresh, pr.PRIORITY_CONFIG_REFRESH_SQL),
    (pr.priority_jobs_refresh_run, pr.PRIORITY_JOBS_REFRESH_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_merge_twice_equals_once(spark, sf001, tmp_path):
    p = pr.PriorityPipeline(spark, sf001, str(tmp_path))
    p.seed_config()
    p.initial_load("2025-07-01 00:00:00")
    p.apply_config_change()
    once = spark_rows(p.refresh("2025-07-02 00:00:00", delete_missing=True))
    twice = spark_rows(p.refresh("2025-07-03 00:00:00", delete_missing=True))
    assert once == twice


def test_rerun_from_start_gives_same_rows(spark, sf001, tmp_path):
    a = spark_rows(pr.priority_jobs_refresh_run(spark, sf001, out=str(tmp_path / "a")))
    b = spark_rows(pr.priority_jobs_refresh_run(spark, sf001, out=str(tmp_path / "a")))
    assert a == b


def test_merge_edge_cases(spark):
    from hiremart.operators.merge import merge_sync

    schema = "job_id bigint, lvl int, other string, updated_at string"
    target = spark.createDataFrame(
        [(1, 1, "a", "t0"), (2, 1, "b", "t0"), (3, None, "c", "t0"), (4, 2, "d", "t0"), (5, 3, "e", "t0")], schema
    )
    source = spark.createDataFrame(
        [(1, 1, "a", "t1"), (2, 2, "b", "t1"), (3, 7, "c", "t1"), (4, None, "d", "t1"), (6, 1, "f", "t1"), (5, 3, "CHANGED", "t1")],
        schema,
    )
    out = {r["job_id"]: tuple(r) for r in merge_sync(target, source, ["job_id"], ["lvl"], ["lvl", "updated_at"], True).collect()}
    assert out[1] == (1, 1, "a", "t0")  # unchanged keeps its time
    assert out[2] == (2, 2, "b", "t1")  # changed
    assert out[3] == (3, 7, "c", "t1")  # NULL to value
    assert out[4] == (4, None, "d", "t1")  # value to NULL
    assert out[5] == (5, 3, "e", "t0")  # untracked change ignored
    assert out[6] == (6, 1, "f", "t1")  # inserted
    empty = spark.createDataFrame([], schema)
    assert merge_sync(target, empty, ["job_id"], ["lvl"], ["lvl"], True).count() == 0
    assert merge_sync(target, empty, ["job_id"], ["lvl"], ["lvl"], False).count() == 5


def test_duplicate_snapshot_keys_rejected(spark):
    from hiremart.operators.merge import require_unique_keys

    df = spark.createDataFrame([(1,), (1,)], "job_id bigint")
    with pytest.raises(ValueError):
        require_unique_keys(df, ["job_id"])


def test_refresh_run_creates_target_and_staging(spark, sf0001, tmp_path):
    from hiremart.operators.storage import TableStore
    from hiremart.plans import priority

    priority.priority_jobs_refresh_run(spark, sf0001, out=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for namespace in ("priority", "staging"):
        assert spark.catalog.databaseExists(store.database(namespace))
    assert store.exists("staging", "priority_jobs_source")
