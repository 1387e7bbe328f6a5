"""Physical-plan checks: filters and column lists reach the Parquet scan, and
no plan contains a cartesian product, a nested-loop join or Python evaluation."""

import pytest

from hiremart.plans import checks, explore, listings, logs, marts, postings, skills
from hiremart.sources.tables import load_star

JOBS = [
    skills.top_demanded_skills, skills.highest_paying_skills, skills.optimal_skills, skills.skill_demand_vs_pay,
    skills.skill_trends, skills.approx_skill_median_pay, skills.skill_summary_mart, skills.skill_demand_count_update,
    postings.top_hiring_companies, postings.monthly_posting_change, postings.monthly_gap_fill, postings.weekday_profile,
    postings.benefit_flag_score, postings.role_country_grid, postings.salary_vs_role_average,
    postings.salary_rank_within_role, postings.monthly_running_totals, postings.latest_posting_per_company,
    postings.role_year_month_rollup, postings.month_role_pivot, postings.company_role_list,
    postings.top_company_postings, postings.unknown_company_postings, postings.recursive_month_series,
    postings.salary_tier_histogram, postings.role_department_counts, postings.hourly_rate_fallback,
    postings.company_role_overlap, marts.flat_posting_mart, marts.month_dimension, marts.skill_demand_monthly,
    marts.skill_demand_quarterly, marts.company_hiring_monthly, marts.company_profile_mart,
    logs.log_head_tail, logs.log_match_context, logs.log_level_counts, logs.log_text_counts,
    checks.orphan_report, checks.constraint_report, checks.star_join_audit, checks.flat_profile, checks.update_diff,
    checks.load_reconciliation, checks.flat_duplicate_lines, listings.listing_skills_summary,
    explore.role_top_paid_postings, explore.role_salary_quartiles, explore.role_p90_salary,
    explore.role_location_grouping_sets, explore.role_remote_cube, explore.salaried_postings_page,
    explore.company_posting_counts, explore.senior_title_counts,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Show pushed filters and read schemas untruncated in plan strings."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_forbidden_operators(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_role_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(skills.skill_rows(load_star(spark, sf001), "Data Engineer", remote=True, salaried=True))
    assert "EqualTo(job_title_short,Data Engineer)" in plan
    assert "EqualTo(job_work_from_home,true)" in plan
    assert "IsNotNull(salary_year_avg)" in plan
    fact_scan = [line for line in plan.splitlines() if "job_postings_fact" in line and "ReadSchema" in line][0]
    schema = fact_scan.split("ReadSchema: ")[1]
    assert "job_title" not in schema.replace("job_title_short", "")
    assert "job_location" not in schema


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(postings.monthly_gap_fill(spark, sf001))
    assert "GreaterThanOrEqual(job_posted_date" in plan and "LessThan(job_posted_date" in plan


def test_top_n_is_trimmed_before_the_shuffle(spark, sf001):
    plan = plan_text(logs.log_head_tail(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    lateral = plan_text(explore.role_top_paid_postings(spark, sf001))
    assert "WindowGroupLimit" in lateral


def test_ranks_do_not_window_raw_rows_by_role(spark, sf001):
    """The rank job's windows run over the distinct (role, salary) table; no
    window is partitioned by the role alone directly over the fact scan."""
    plan = plan_text(postings.salary_rank_within_role(spark, sf001))
    assert "Window" in plan
    assert "row_number() windowspecdefinition(job_title_short, salary_year_avg DESC NULLS LAST, job_id" not in plan
