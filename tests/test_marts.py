import pytest

from hiremart.plans import marts as m
from tests.conftest import assert_matches_sql, data_dir, duck, spark_rows

CASES = [
    (m.flat_posting_mart, m.FLAT_POSTING_MART_SQL),
    (m.month_dimension, m.MONTH_DIMENSION_SQL),
    (m.skill_demand_monthly, m.SKILL_DEMAND_MONTHLY_SQL),
    (m.skill_demand_quarterly, m.SKILL_DEMAND_QUARTERLY_SQL),
    (m.title_dimensions, m.TITLE_DIMENSIONS_SQL),
    (m.location_dimension, m.LOCATION_DIMENSION_SQL),
    (m.company_location_bridge, m.COMPANY_LOCATION_BRIDGE_SQL),
    (m.job_title_bridge, m.JOB_TITLE_BRIDGE_SQL),
    (m.company_hiring_monthly, m.COMPANY_HIRING_MONTHLY_SQL),
    (m.work_type_mart, m.WORK_TYPE_MART_SQL),
    (m.monthly_trends_mart, m.MONTHLY_TRENDS_MART_SQL),
    (m.company_profile_mart, m.COMPANY_PROFILE_MART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_profile(spark, scale):
    base = data_dir(scale)
    got = {r["company_name"]: r for r in m.company_profile_mart(spark, base).collect()}
    con = duck(base)
    expected = con.execute(
        """SELECT c.name, COUNT(f.salary_year_avg), ROUND(AVG(f.salary_year_avg), 2),
                  CAST(MAX(f.job_posted_date) FILTER (WHERE f.salary_year_avg IS NOT NULL) AS DATE)
           FROM job_postings_fact f JOIN company_dim c ON c.company_id = f.company_id
           GROUP BY c.name HAVING COUNT(f.salary_year_avg) >= 5"""
    ).fetchall()
    roles = con.execute(
        """SELECT c.name, f.job_title_short, COUNT(*) FROM job_postings_fact f
           JOIN company_dim c ON c.company_id = f.company_id GROUP BY 1, 2"""
    ).fetchall()
    best: dict = {}
    for name, role, n in roles:
        top = best.get(name, (0, set()))
        if n > top[0]:
            best[name] = (n, {role})
        elif n == top[0]:
            top[1].add(role)
    assert len(got) == len(expected)
    for name, n, avg, last in expected:
        r = got[name]
        assert r["total_postings"] == n
        assert abs(float(r["avg_salary"]) - avg) <= 0.011
        assert r["last_posting"] == last
        assert r["top_role"] in best[name][1]


def test_mart_is_unique_at_grain(spark, sf001):
    df = m.company_hiring_monthly(spark, sf001)
    keys = ["company_id", "job_title_short_id", "job_country", "month_start_date"]
    assert df.count() == df.select(*keys).distinct().count()


def test_quarters_add_up_to_months(spark, sf001):
    from pyspark.sql import functions as F

    monthly = m.skill_demand_monthly(spark, sf001).agg(F.sum("postings_count")).first()[0]
    quarterly = m.skill_demand_quarterly(spark, sf001).agg(F.sum("postings_count")).first()[0]
    assert monthly == quarterly


def test_dense_ids_do_not_depend_on_partitioning(spark, sf001):
    from hiremart.operators.numbering import build_dimension
    from hiremart.sources.tables import read_table

    fact = read_table(spark, sf001, "job_postings_fact")
    a = build_dimension(fact, ["job_title"], "id", partitions=3)
    b = build_dimension(fact.repartition(17), ["job_title"], "id", partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_work_type_mart_rerun_replaces(spark, sf001, tmp_path):
    first = spark_rows(m.work_type_mart(spark, sf001, out=str(tmp_path)))
    second = spark_rows(m.work_type_mart(spark, sf001, out=str(tmp_path)))
    assert first == second and first
