import pytest

from hiremart.plans import postings as p
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (p.top_hiring_companies, p.TOP_HIRING_COMPANIES_SQL),
    (p.monthly_posting_change, p.MONTHLY_POSTING_CHANGE_SQL),
    (p.monthly_gap_fill, p.MONTHLY_GAP_FILL_SQL),
    (p.weekday_profile, p.WEEKDAY_PROFILE_SQL),
    (p.benefit_flag_score, p.BENEFIT_FLAG_SCORE_SQL),
    (p.role_country_grid, p.ROLE_COUNTRY_GRID_SQL),
    (p.salary_vs_role_average, p.SALARY_VS_ROLE_AVERAGE_SQL),
    (p.salary_rank_within_role, p.SALARY_RANK_WITHIN_ROLE_SQL),
    (p.monthly_running_totals, p.MONTHLY_RUNNING_TOTALS_SQL),
    (p.latest_posting_per_company, p.LATEST_POSTING_PER_COMPANY_SQL),
    (p.role_year_month_rollup, p.ROLE_YEAR_MONTH_ROLLUP_SQL),
    (p.month_role_pivot, p.MONTH_ROLE_PIVOT_SQL),
    (p.company_role_list, p.COMPANY_ROLE_LIST_SQL),
    (p.top_company_postings, p.TOP_COMPANY_POSTINGS_SQL),
    (p.unknown_company_postings, p.UNKNOWN_COMPANY_POSTINGS_SQL),
    (p.recursive_month_series, p.RECURSIVE_MONTH_SERIES_SQL),
    (p.salary_tier_histogram, p.SALARY_TIER_HISTOGRAM_SQL),
    (p.role_department_counts, p.ROLE_DEPARTMENT_COUNTS_SQL),
    (p.hourly_rate_fallback, p.HOURLY_RATE_FALLBACK_SQL),
    (p.company_role_overlap, p.COMPANY_ROLE_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_top_hiring_companies_small_threshold(spark, sf001):
    df = p.top_hiring_companies(spark, sf001, country="India", min_count=10)
    assert df.count() > 0


def test_not_in_with_null_in_list_returns_nothing(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "job_id bigint, company_id bigint")
    comp = spark.createDataFrame([(10,), (None,)], "company_id bigint")
    assert p.not_in_companies(fact, comp).count() == 0
    comp2 = spark.createDataFrame([(10,)], "company_id bigint")
    assert [tuple(r) for r in p.not_in_companies(fact, comp2).collect()] == [(3, 30)]
