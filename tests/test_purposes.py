"""Results worked out by hand for small tables, one purpose at a time."""

import datetime

import pytest

from hiremart.operators.aggregates import complete_grid
from hiremart.operators.storage import TableStore
from hiremart.plans import explore, postings, skills, upkeep
from hiremart.sources.tables import read_table

POSTING = (
    "job_id long, company_id long, job_title_short string, job_title string, job_location string, job_work_from_home boolean,"
    " job_country string, job_posted_date timestamp_ntz, salary_year_avg double, salary_hour_avg double"
)
DAY = datetime.datetime(2024, 1, 5)


def _postings(spark, rows):
    return spark.createDataFrame(rows, POSTING)


def test_titles_mention_senior_or_not(spark):
    titles = ["Senior Engineer", "SENIOR engineer", "junior", None]
    rows = [(i, 1, "r", t, None, None, None, DAY, None, None) for i, t in enumerate(titles)]
    assert tuple(explore.senior_titles(_postings(spark, rows)).first()) == ("r", 1, 2, 1)


def test_share_of_a_best_salary_of_zero(spark):
    rows = [(1, 1, "unpaid", "t", None, None, None, DAY, 0.0, None), (2, 1, "paid", "t", None, None, None, DAY, 50.0, None)]
    rows += [(3, 1, "paid", "t", None, None, None, DAY, 200.0, None)]
    got = {r.job_id: tuple(r)[2:] for r in explore.share_of_role_top(_postings(spark, rows)).collect()}
    assert got == {1: (1, 0.0, None), 2: (3, 150.0, 0.25), 3: (3, 0.0, 1.0)}


def test_grid_tells_roles_apart_by_case(spark):
    rows = spark.createDataFrame([("Data", "A"), ("data", "A"), ("data", "B"), (None, "C"), ("Data", None)], "r string, c string")
    got = {(x.r, x.c): x["count"] for x in complete_grid(rows, "r", "c").collect()}
    assert got == {("Data", "A"): 1, ("data", "A"): 1, ("Data", "B"): 0, ("data", "B"): 1, ("Data", "C"): 0, ("data", "C"): 0}


def test_recursive_months_over_two_hundred_months(spark):
    months = postings.recursive_months(_postings(spark, [(1, 1, "r", "t", None, None, None, DAY, None, None)]), "2010-01-01", "2026-12-01")
    rows = months.collect()
    assert len(rows) == 204 and sum(r.posting_count for r in rows) == 1


def test_two_sessions_append_to_one_table(spark, tmp_path):
    one, two = (TableStore(s, str(tmp_path), catalog_prefix=f"s{i}") for i, s in enumerate((spark, spark.newSession())))
    for store, n in ((one, 1), (two, 2), (one, 3)):
        store.append("n", "t", store.spark.createDataFrame([(n,)], "x long"))
    assert sorted(r.x for r in two.read("n", "t").collect()) == [1, 2, 3]


def test_role_config_can_be_published_again(spark, sf0001, tmp_path):
    for _ in range(2):
        assert upkeep.role_config_evolution(spark, sf0001, str(tmp_path / "out")).count() > 0


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """100 remote engineers with sql at 100k to 199k, and 99 with rust at 500k."""
    base = str(tmp_path_factory.mktemp("star"))
    pay = [(i, 100_000.0 + 1000 * i) for i in range(100)] + [(100 + i, 500_000.0) for i in range(99)]
    rows = [(i, 1, "Data Engineer", "t", "Anywhere", True, "X", DAY, p, None) for i, p in pay]
    _postings(spark, rows).write.parquet(f"{base}/job_postings_fact.parquet")
    spark.createDataFrame([(1, "sql", "programming"), (2, "rust", "programming")], "skill_id long, skills string, type string").write.parquet(
        f"{base}/skills_dim.parquet"
    )
    spark.createDataFrame([(1 if i < 100 else 2, i) for i, _ in pay], "skill_id long, job_id long").write.parquet(f"{base}/skills_job_dim.parquet")
    spark.createDataFrame([(1, "Firm")], "company_id long, name string").write.parquet(f"{base}/company_dim.parquet")
    return base


def test_pay_rankings_count_only_skills_above_their_floor(spark, star):
    assert [tuple(r) for r in skills.highest_paying_skills(spark, star).collect()] == [("sql", 149_500.0, 100)]
    # ln(100) = 4.605, so the score is 149500 * 4.605 / 1000000 = 0.69.
    got = [r.asDict() for r in skills.optimal_skills(spark, star).collect()]
    assert [(r["skills"], r["median_salary"], r["demand_count"], r["optimal_score"]) for r in got] == [("sql", 149_500.0, 100, 0.69)]


def test_companies_hiring_above_the_threshold(spark):
    rows = spark.range(6002).selectExpr("id AS job_id", "IF(id < 3001, 1, 2) + IF(id = 6001, 1, 0) AS company_id", "'X' AS job_country")
    companies = spark.createDataFrame([(1, "Large"), (2, "At the threshold"), (3, "Small")], "company_id long, name string")
    assert [tuple(r) for r in postings.hiring_companies(rows, companies, "X", 3000).collect()] == [("Large", 3001)]


def test_updates_move_only_keys_of_the_rows_that_stay(spark, sf0001):
    fact, updates = (read_table(spark, sf0001, t) for t in ("job_postings_fact", "posting_updates"))
    plan = upkeep.latest_postings(fact, updates)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan and "LeftAnti" in plan
