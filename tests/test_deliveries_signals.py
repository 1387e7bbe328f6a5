from datetime import datetime

import pytest

from hiremart.plans import deliveries as d
from hiremart.plans import signals as s
from hiremart.plans import refresh
from hiremart.plans.logs import log_rows_loaded
from hiremart.plans.upkeep import posting_upsert_latest
from hiremart.sources.schemas import FACT_COLUMNS, JOB_POSTINGS_FACT, POSTING_UPDATES
from hiremart.sources.tables import read_table
from hiremart.streaming import jobs
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [
    (d.company_consolidation, d.COMPANY_CONSOLIDATION_SQL),
    (d.company_mart_rebuild_incremental, d.COMPANY_MART_REBUILD_INCREMENTAL_SQL),
    (d.job_board_union, d.JOB_BOARD_UNION_SQL),
    (d.listing_json_intake, d.LISTING_JSON_INTAKE_SQL),
    (d.flat_star_incremental_load, d.FLAT_STAR_INCREMENTAL_LOAD_SQL),
    (jobs.stream_snapshot_sync, jobs.STREAM_SNAPSHOT_SYNC_SQL),
    (s.other_roles_trend, s.OTHER_ROLES_TREND_SQL),
    (s.posting_headlines, s.POSTING_HEADLINES_SQL),
    (s.priority_role_spikes, s.PRIORITY_ROLE_SPIKES_SQL),
    (s.salary_beside_role_stats, s.SALARY_BESIDE_ROLE_STATS_SQL),
    (s.skill_pair_affinity, s.SKILL_PAIR_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_a_second_delivery_applied_again_adds_nothing(spark, odd, tmp_path):
    first = spark_rows(d.company_mart_rebuild_incremental(spark, odd, out=str(tmp_path)))
    assert spark_rows(d.company_mart_rebuild_incremental(spark, odd, out=str(tmp_path))) == first


def test_csv_files_lose_nothing(spark, odd, tmp_path):
    report = {(r["table_name"], r["column_name"]): r for r in d.star_csv_load(spark, odd, out=str(tmp_path)).collect()}
    assert len(report) == 5 + 3 + len(FACT_COLUMNS) + 2
    for table in ["company_dim", "job_postings_fact", "skills_job_dim"]:
        given = spark.read.parquet(f"{odd}/{table}.parquet")
        for column in given.columns:
            got, values = report[table, column], given.select(column)
            assert got["row_count"] == given.count()
            assert got["null_count"] == values.filter(values[0].isNull()).count()
            assert got["distinct_count"] == values.dropna().distinct().count()


def test_run_report_of_made_up_lines(spark):
    lines = [  # made up for the test
        ("a.log", 1, "[2024-01-01 00:01:00] [warning]  slow"),
        ("a.log", 2, "[2024-01-01 00:00:00] [INFO] Loaded 7 rows to t\r"),
        ("a.log", 3, ""),
        ("b.log", 1, "  at line 3"),
    ]
    rows = {r[0]: tuple(r)[1:] for r in s.run_report(spark.createDataFrame(lines, "log_file string, line_no bigint, line string")).collect()}
    assert rows["a.log"] == (3, 1, datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 1), 60, 7, 1, 0)
    assert rows["b.log"] == (1, 1, None, None, None, 0, 0, 0)


def test_run_report_adds_up(spark, sf001):
    loaded = sum(r["rows_loaded"] for r in s.pipeline_run_report(spark, sf001).collect())
    assert loaded == sum(r["rows_loaded"] for r in log_rows_loaded(spark, sf001).collect()) > 0


def test_states_that_return_are_new_versions(spark):
    def row(role, *time):
        return (1, 5, role, *[None] * 13, *time)

    t = [datetime(2024, 1, n) for n in range(1, 5)]
    fact = spark.createDataFrame([row("a")], JOB_POSTINGS_FACT)
    feed = spark.createDataFrame([row("a", t[3]), row("b", t[1]), row("a", t[0]), row("b", t[2]), row("b", t[1])], POSTING_UPDATES)
    got = s.version_history(fact, feed).orderBy("version_no").select("job_title_short", "valid_from", "valid_to", "is_current")
    assert [tuple(r) for r in got.collect()] == [("a", None, t[1], False), ("b", t[1], t[3], False), ("a", t[3], None, True)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_versions_are_the_upserted_table(spark, scale):
    base = data_dir(scale)
    current = s.posting_version_history(spark, base).filter("is_current").select(*FACT_COLUMNS)
    assert spark_rows(current) == spark_rows(posting_upsert_latest(spark, base).select(*FACT_COLUMNS))


def test_a_loaded_delivery_is_recognized(spark, odd, tmp_path):
    first = spark_rows(d.flat_star_incremental_load(spark, odd, out=str(tmp_path)))
    assert spark_rows(d.flat_star_incremental_load(spark, odd, out=str(tmp_path))) == first


def test_daily_refresh_counts_changes_once(spark, sf001, tmp_path):
    old, new = read_table(spark, sf001, "job_postings_fact"), posting_upsert_latest(spark, sf001)
    inserted = new.join(old, "job_id", "left_anti").count()
    report = {r[0]: tuple(r)[1:] for r in refresh.warehouse_daily_refresh(spark, sf001, out=str(tmp_path)).collect()}
    assert report["job_postings_fact"] == (new.count(), inserted, old.exceptAll(new).count(), 0)
    assert report["flat_posting_mart"][:2] == (new.count(), inserted)
    again = {r[0]: tuple(r)[1:] for r in refresh.warehouse_daily_refresh(spark, sf001, out=str(tmp_path)).collect()}
    assert again == {name: (row[0], 0, 0, 0) for name, row in report.items()}


def test_changes_see_a_value_that_moves_beside_a_null(spark):
    schema = "id long, a long, b long"
    old = spark.createDataFrame([(1, 5, None), (2, 1, 1), (3, 1, 1)], schema)
    new = spark.createDataFrame([(1, None, 5), (2, 1, 1), (4, 1, 1)], schema)
    assert [tuple(r) for r in refresh.table_changes("t", old, new, ["id"]).collect()] == [("t", 3, 1, 1, 1)]


def test_changes_move_digests_instead_of_rows(spark):
    rows = spark.range(9).selectExpr("id", "string(id) AS wide")
    plan = refresh.table_changes("t", rows, rows, ["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(wide" not in plan and "named_struct(wide" not in plan
