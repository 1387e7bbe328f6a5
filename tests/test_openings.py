from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hiremart.operators.numbering import running_count
from hiremart.plans import openings as o
from hiremart.sources.tables import read_table
from tests.conftest import assert_matches_sql, data_dir, spark_rows

CASES = [
    (o.reposted_openings, o.REPOSTED_OPENINGS_SQL),
    (o.open_postings_daily, o.OPEN_POSTINGS_DAILY_SQL),
    (o.withdrawn_posting_alternatives, o.WITHDRAWN_POSTING_ALTERNATIVES_SQL),
    (o.hiring_companies_by_period, o.HIRING_COMPANIES_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_reposts_count_the_window_to_the_microsecond(spark):
    day = datetime(2024, 3, 1, 12)
    rows = [
        (1, 5, "Data Engineer", day), (2, 5, " data engineer ", day), (3, 5, "DATA ENGINEER", datetime(2024, 3, 3, 12)),
        (4, 5, "Data Engineer", datetime(2024, 3, 5, 12, 0, 0, 1)), (5, 6, "Data Engineer", day), (6, 5, None, day), (7, 5, "data  engineer", day),
        (8, 5, "Data Engineer", datetime(1969, 12, 31)), (9, 5, "Data Engineer", datetime(1970, 1, 1)),
    ]
    fact = spark.createDataFrame(rows, "job_id long, company_id long, job_title string, job_posted_date timestamp_ntz")
    assert sorted(map(tuple, o.reposts(fact, 2).collect())) == [(2, 1, 1), (3, 2, 2), (9, 8, 1)]
    assert sorted(map(tuple, o.reposts(fact, 0).collect())) == [(2, 1, 1)]


def test_a_posting_closes_and_opens_again(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    postings = spark.createDataFrame([(1, "A", at(2)), (2, None, at(9))], "job_id long, job_title_short string, job_posted_date timestamp_ntz")
    updates = spark.createDataFrame([(1, at(5)), (1, at(3, 9)), (1, None)], "job_id long, extracted_at timestamp_ntz")
    # Gone on the 3rd (at the very time of an extract), back on the 5th, gone before it was posted.
    withdrawals = spark.createDataFrame([(1, at(3, 9)), (2, at(1)), (7, at(1)), (1, None)], "job_id long, withdrawn_at timestamp_ntz")
    out = {(r[1], r[0]): r[2] for r in o.open_by_day(postings, updates, withdrawals, "2024-01-01", "2024-01-06").collect()}
    assert [out["A", date(2024, 1, d)] for d in range(1, 7)] == [0, 1, 0, 0, 1, 1]
    assert [out[None, date(2024, 1, d)] for d in range(1, 7)] == [0] * 6


def test_running_count_over_partitions(spark):
    rows = spark.range(1000).withColumn("odd", F.col("id") % 2 == 1)
    counted = running_count(rows, ["id"], F.col("odd"), "n", partitions=7)
    assert [r["n"] for r in counted.orderBy("id").collect()] == [(i + 1) // 2 for i in range(1000)]


def test_only_the_needed_columns_meet_the_feed(spark, sf0001):
    from hiremart.streaming.jobs import apply_newer

    fact = read_table(spark, sf0001, "job_postings_fact").withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    feed = read_table(spark, sf0001, "posting_updates")
    narrow = apply_newer(fact, feed, ["job_id", "job_title_short"])
    assert narrow.columns == ["job_id", "job_title_short", "extracted_at"]
    assert spark_rows(narrow) == spark_rows(apply_newer(fact, feed).select(*narrow.columns))
