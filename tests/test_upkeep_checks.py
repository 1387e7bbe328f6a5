import pytest

from hiremart.plans import checks as c
from hiremart.plans import listings as li
from hiremart.plans import upkeep as u
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [
    (c.orphan_report, c.ORPHAN_REPORT_SQL),
    (c.constraint_report, c.CONSTRAINT_REPORT_SQL),
    (c.star_join_audit, c.STAR_JOIN_AUDIT_SQL),
    (c.flat_profile, c.FLAT_PROFILE_SQL),
    (c.update_diff, c.UPDATE_DIFF_SQL),
    (c.load_reconciliation, c.LOAD_RECONCILIATION_SQL),
    (c.completeness_gate, c.COMPLETENESS_GATE_SQL),
    (c.flat_duplicate_lines, c.FLAT_DUPLICATE_LINES_SQL),
    (li.clean_listing_rows, li.CLEAN_LISTING_ROWS_SQL),
    (li.salary_listings_etl, li.SALARY_LISTINGS_ETL_SQL),
    (li.listing_skills_summary, li.LISTING_SKILLS_SUMMARY_SQL),
    (u.posting_upsert_latest, u.POSTING_UPSERT_LATEST_SQL),
    (u.posting_insert_new_only, u.POSTING_INSERT_NEW_ONLY_SQL),
    (u.stale_posting_delete, u.STALE_POSTING_DELETE_SQL),
    (u.daily_job_counts_refresh, u.DAILY_JOB_COUNTS_REFRESH_SQL),
    (u.order_incremental_append, u.ORDER_INCREMENTAL_APPEND_SQL),
    (u.role_config_evolution, u.ROLE_CONFIG_EVOLUTION_SQL),
    (u.publish_postings_if_valid, u.PUBLISH_POSTINGS_IF_VALID_SQL),
    (u.postings_csv_export, u.POSTINGS_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, job, sql):
    base = data_dir("sf0.01")
    assert_matches_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    base = data_dir("odd")
    assert_matches_sql(job(spark, base), base, sql)


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    from hiremart.sources.tables import read_table

    fact = read_table(spark, sf001, "job_postings_fact")
    upd = read_table(spark, sf001, "posting_updates")
    once = u.latest_postings(fact, upd)
    twice = u.latest_postings(once, upd)
    shuffled = u.latest_postings(fact, upd.orderBy("extracted_at", ascending=False).repartition(7))
    assert spark_rows(once) == spark_rows(twice) == spark_rows(shuffled)


def test_order_append_rerun_adds_nothing(spark, sf001, tmp_path):
    first = spark_rows(u.order_incremental_append(spark, sf001, out=str(tmp_path)))
    second = spark_rows(u.order_incremental_append(spark, sf001, out=str(tmp_path)))
    assert first == second and len(first) > 0


def test_failed_validation_keeps_previous_version(spark, tmp_path):
    from hiremart.operators.storage import TableStore

    store = TableStore(spark, str(tmp_path))
    good = spark.createDataFrame([(1,), (2,)], "job_id bigint")
    store.replace("w", "t", good)
    bad = spark.createDataFrame([(1,), (1,)], "job_id bigint")
    ok, visible = store.publish_if_valid("w", "t", bad, lambda df: df.select("job_id").distinct().count() == df.count())
    assert not ok
    assert sorted(r[0] for r in visible.collect()) == [1, 2]


def test_upsert_rejects_null_source_key(spark):
    df = spark.createDataFrame([(None,)], "job_id bigint")
    with pytest.raises(ValueError):
        u.reject_null_keys(df, "job_id", "feed")
