import pytest

from hiremart.plans import explore as x
from tests.conftest import assert_matches_sql, data_dir

NAMES = [
    "clean_postings", "above_average_salary_postings", "role_top_paid_postings", "role_salary_quartiles",
    "salary_share_of_role_top", "role_p90_salary", "role_location_grouping_sets", "role_remote_cube",
    "salaried_postings_page", "engineer_or_analyst_locations", "company_posting_counts", "posting_age",
    "title_text_fields", "salary_rounding", "senior_title_counts", "mid_salary_q1_postings",
    "monthly_lag_lead_counts", "role_salary_summary", "pipeline_durations", "log_lines_range",
    "priority_snapshot_history",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    base = data_dir(scale)
    assert_matches_sql(getattr(x, name)(spark, base), base, getattr(x, name.upper() + "_SQL"))


def test_ntile_formula_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from hiremart.operators.windows import ntile_of

    rows = [(g, i) for g in range(1, 12) for i in range(g)]
    df = spark.createDataFrame(rows, "g int, i int")
    w = Window.partitionBy("g").orderBy("i")
    out = df.select(
        F.ntile(4).over(w).alias("a"),
        ntile_of(F.row_number().over(w), F.count(F.lit(1)).over(Window.partitionBy("g")), 4).alias("b"),
    )
    assert out.filter(F.col("a") != F.col("b")).count() == 0
