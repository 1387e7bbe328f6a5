import pytest

from hiremart.plans import skills
from tests.conftest import assert_matches_sql

CASES = [
    (skills.top_demanded_skills, skills.TOP_DEMANDED_SKILLS_SQL),
    (skills.highest_paying_skills, skills.HIGHEST_PAYING_SKILLS_SQL),
    (skills.optimal_skills, skills.OPTIMAL_SKILLS_SQL),
    (skills.skill_demand_vs_pay, skills.SKILL_DEMAND_VS_PAY_SQL),
    (skills.skill_trends, skills.SKILL_TRENDS_SQL),
    (skills.skill_summary_mart, skills.SKILL_SUMMARY_MART_SQL),
    (skills.skill_demand_count_update, skills.SKILL_DEMAND_COUNT_UPDATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_top_demanded_has_rows(spark, sf001):
    assert skills.top_demanded_skills(spark, sf001).count() > 0


def test_small_thresholds_give_rows(spark, sf001):
    df = skills.optimal_skills(spark, sf001, remote=False, min_count=5)
    assert df.count() > 0
    from tests.conftest import spark_rows

    rows = spark_rows(df)
    for r in rows:
        assert r[2] >= 5


def test_approx_median_rank_error(spark, sf001):
    """The approximate median sits within 1% of the group size of the middle rank."""
    from tests.conftest import duck

    got = {r["skills"]: (r["posting_count"], r["approx_median"]) for r in skills.approx_skill_median_pay(spark, sf001).collect()}
    con = duck(sf001)
    vals = con.execute(
        """SELECT s.skills, list(f.salary_year_avg ORDER BY f.salary_year_avg)
           FROM skills_job_dim b JOIN job_postings_fact f USING (job_id) JOIN skills_dim s USING (skill_id)
           WHERE f.salary_year_avg IS NOT NULL AND s.skills IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(vals) == len(got)
    for name, sal in vals:
        n, m = got[name]
        assert n == len(sal)
        lo = sum(1 for v in sal if v < m)
        hi = sum(1 for v in sal if v <= m)
        mid = (n - 1) / 2
        assert m in sal
        assert lo - 0.01 * n - 1 <= mid <= hi + 0.01 * n, (name, m)
