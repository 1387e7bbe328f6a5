from datetime import date

import pytest

from hiremart.operators.storage import TableStore
from hiremart.plans import second_board as b
from tests.conftest import assert_matches_sql, data_dir

CASES = [(b.listing_quarantine, b.LISTING_QUARANTINE_SQL), (b.second_board_star_load, b.SECOND_BOARD_STAR_LOAD_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_every_broken_rule_is_named_in_order(spark):
    day = date(2024, 1, 1)
    rows = [  # made up for the test
        (1, 5, 9, day), (2, 9, 5, day), (2, None, -1, date(2022, 12, 31)), (None, None, None, None), (3, -2, -3, date(2025, 7, 1)), (4, None, 7, None),
    ]
    listings = spark.createDataFrame(rows, "job_id long, salary_min int, salary_max int, posted_date date")
    out = {(r["job_id"], r["salary_max"]): (r["status"], r["reasons"]) for r in b.judged(listings, "2023-01-01", "2025-06-30").collect()}
    assert out == {
        (1, 9): ("loaded", ""), (4, 7): ("loaded", ""), (2, 5): ("quarantined", "repeated_id,salary_order"),
        (2, -1): ("quarantined", "repeated_id,negative_salary,date_out_of_range"), (None, None): ("quarantined", "missing_id"),
        (3, -3): ("quarantined", "negative_salary,salary_order,date_out_of_range"),
    }


def test_titles_get_the_role_of_equal_or_similar_titles(spark):
    titles = ["Data Engineer", " data engineer", "DATA ENGINEER", "Senior Data Engineer", "Data Analyst", "Analyst, Sales", "Analyst"]
    roles = ["DE", "DE", "DA", "DE", "DA", "DA", "DA"]
    fact = spark.createDataFrame(list(zip(range(7), titles, roles)), "job_id long, job_title string, job_title_short string")
    asked = ["data engineer ", "Data Engineer", "Data Engineer", "Junior Engineer", "Marketing analyst", "***", " ", None]
    listings = spark.createDataFrame([(t,) for t in asked], "title string")
    out = {r["title"]: (r["role"], r["listing_count"]) for r in b.title_roles(listings, fact).collect()}
    assert out == {
        "data engineer ": ("DE", 1), "Data Engineer": ("DE", 2), "Junior Engineer": ("DE", 1), "Marketing analyst": ("DA", 1),
        "***": ("DA", 1), " ": (None, 1),
    }


def test_roles_of_postings_kept_out_are_found(spark, sf001, tmp_path):
    roles = b.listing_title_roles(spark, sf001, out=str(tmp_path))
    assert roles.filter("role IS NULL AND trim(title) <> ''").isEmpty()
    assert TableStore(spark, str(tmp_path)).read("listings", "title_role_accuracy").first()["share_right"] > 0.8


def test_the_same_listings_add_nothing_again(spark, odd, tmp_path):
    first = b.second_board_star_load(spark, odd, out=str(tmp_path)).collect()
    assert all(r["rows_added"] == 0 for r in b.second_board_star_load(spark, odd, out=str(tmp_path)).collect())
    store = TableStore(spark, str(tmp_path))
    fact, origin = store.read("star", "job_postings_fact"), store.read("star", "listing_origin")
    added = {r["table_name"]: r["rows_added"] for r in first}
    assert fact.join(origin, "job_id").count() == origin.distinct().count() == added["job_postings_fact"] > 0
    assert fact.count() == fact.select("job_id").distinct().count()
    companies = store.read("star", "company_dim").select("company_id")
    assert fact.join(origin, "job_id").filter("company_id IS NOT NULL").join(companies, "company_id", "left_anti").isEmpty()
