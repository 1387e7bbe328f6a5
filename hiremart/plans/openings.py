"""Postings as they open, close and come back, and who hires when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import month_start, quarter_start, year_start
from hiremart.operators.numbering import running_count
from hiremart.plans.upkeep import POSTING_UPSERT_LATEST_SQL, latest_postings
from hiremart.sources.tables import read_table
from hiremart.streaming.jobs import STREAM_SNAPSHOT_SYNC_SQL, apply_newer, marked_open


def reposts(fact: DataFrame, window: int) -> DataFrame:
    """Postings that follow others of the same company and title within ``window``
    days: how many they follow, and the latest of those.

    Time is cut into buckets as long as the window.  Each posting stands in its
    own bucket and in the next, so one bucket holds all that a posting can
    follow, and a company with very many postings is spread over time.
    """
    length = window * 86_400_000_000
    # The time as it is written, whatever the session's time zone.
    at = F.unix_micros(F.concat(F.col("job_posted_date").cast("string"), F.lit("Z")).cast("timestamp"))
    title = F.lower(F.trim("job_title"))
    rows = fact.filter("company_id IS NOT NULL AND job_title IS NOT NULL AND job_posted_date IS NOT NULL")
    rows = rows.select("job_id", "company_id", title.alias("title"), at.alias("at"))
    rows = rows.withColumn("own", F.expr(f"at div {max(length, 1)}"))
    rows = rows.withColumn("bucket", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    bucket = Window.partitionBy("company_id", "title", "bucket")
    in_order = bucket.orderBy("at", "job_id")
    too_old = F.count(F.lit(1)).over(bucket.orderBy("at").rangeBetween(Window.unboundedPreceding, -length - 1))
    followed = rows.withColumns({"earlier_count": F.rank().over(in_order) - 1 - too_old, "previous_job_id": F.lag("job_id").over(in_order)})
    return followed.filter("bucket = own AND earlier_count > 0").select("job_id", "previous_job_id", "earlier_count")


def open_by_day(postings: DataFrame, updates: DataFrame, withdrawals: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Open postings of each role at the end of each day.

    Only changes are counted: a posting opens on its day, closes when it is
    withdrawn and opens again with a later extract.  Their running sum is the
    number of open postings, so no posting is repeated for the days it is open.
    """
    posted = postings.filter("job_posted_date IS NOT NULL").select("job_id", "job_title_short", F.to_date("job_posted_date").alias("day"))
    extracted = updates.select("job_id", F.col("extracted_at").alias("at"), F.lit(False).alias("closed"))
    withdrawn = withdrawals.select("job_id", F.col("withdrawn_at").alias("at"), F.lit(True).alias("closed"))
    feed = extracted.unionByName(withdrawn).filter("at IS NOT NULL")
    # A day's last event counts, and of two at the same time the withdrawal.
    events = posted.join(feed, "job_id").groupBy("job_id", "job_title_short", F.greatest("day", F.to_date("at")).alias("day"))
    events = events.agg(F.max(F.struct("at", "closed"))["closed"].cast("int").alias("closed"))
    before = F.lag("closed", 1, 0).over(Window.partitionBy("job_id").orderBy("day"))
    changes = posted.select("job_title_short", "day", F.lit(1).alias("change")).unionByName(
        events.select("job_title_short", "day", (before - F.col("closed")).alias("change"))
    )
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    changes = changes.groupBy("job_title_short", F.greatest("day", first).alias("day")).agg(F.sum("change").alias("change"))
    every_day = F.explode(F.sequence(first, last)).alias("day")
    days = changes.select("job_title_short").distinct().select("job_title_short", every_day, F.lit(0).cast("long").alias("change"))
    daily = days.unionByName(changes.filter(F.col("day") <= last)).groupBy("day", "job_title_short").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("job_title_short").orderBy("day")
    return daily.select("day", "job_title_short", F.sum("change").over(so_far).alias("open_count"))


def alternatives(postings: DataFrame, k: int) -> DataFrame:
    """For each posting that is not ``is_open`` the ``k`` open ones of its role and
    country with the lowest salary that is not below its own.

    In the order of role, country and salary these are the next ``k`` open
    postings.  All open ones are numbered in that order, over as many tasks as
    there are partitions, and the numbers are joined.
    """
    alike = ["job_title_short", "job_country"]
    order = [*alike, "salary_year_avg", "is_open", "job_id"]  # a closed posting comes before open ones of equal pay
    placed = running_count(postings.select(*order).dropna(subset=order[:3]), order, F.col("is_open"), "number")
    choice = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("choice")
    wanted = placed.filter("NOT is_open").select("job_id", *alike, "number", choice)
    wanted = wanted.withColumn("number", F.col("number") + F.col("choice"))
    offers = placed.filter("is_open").select(*alike, "number", F.col("job_id").alias("alternative_job_id"), "salary_year_avg")
    return wanted.join(offers, [*alike, "number"]).select("job_id", "choice", "alternative_job_id", "salary_year_avg")


def companies_by_period(fact: DataFrame) -> DataFrame:
    """Different companies per role and month, quarter and year, and those new to the role.

    The companies of a month are bits of a map.  Maps of months are merged to
    those of quarters and years, so the postings are counted only once.
    """
    role, company = "job_title_short", F.col("company_id")
    posted = fact.filter("job_posted_date IS NOT NULL").select(role, "company_id", month_start("job_posted_date").alias("month"))
    starts = {"month": F.col("month"), "quarter": quarter_start("month"), "year": year_start("month")}
    periods = F.explode(F.array(*(F.struct(F.lit(t).alias("period_type"), s.alias("period_start")) for t, s in starts.items())))
    group = ["period_type", "period_start", role]

    maps = posted.groupBy(role, "month", F.bitmap_bucket_number(company).alias("part"))
    maps = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(company)).alias("bits"))
    maps = maps.select(role, "part", "bits", periods.alias("p")).select("p.*", role, "part", "bits")
    merged = maps.groupBy(*group, "part").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("company_count"))

    first = posted.filter(company.isNotNull()).groupBy(role, "company_id").agg(F.min("month").alias("month"))
    new = first.groupBy(role, "month").agg(F.count(F.lit(1)).alias("new_company_count"))
    new = new.select(role, "new_company_count", periods.alias("p")).select("p.*", role, F.lit(0).alias("company_count"), "new_company_count")
    both = merged.select(*group, "company_count", F.lit(0).alias("new_company_count")).unionByName(new)
    return both.groupBy(*group).agg(F.sum("company_count").alias("company_count"), F.sum("new_company_count").alias("new_company_count"))


# ------------------------------------------------------------------ jobs

def reposted_openings(spark: SparkSession, base: str, window: int = 30) -> DataFrame:
    """Postings that repeat earlier ones of the same company and title, so that reposts aren't taken for new demand."""
    return reposts(read_table(spark, base, "job_postings_fact"), window)


def open_postings_daily(spark: SparkSession, base: str, first_day: str = "2023-01-01", last_day: str = "2025-06-30") -> DataFrame:
    """Open postings of each role at the end of each day, with withdrawals and reopenings."""
    updates = read_table(spark, base, "posting_updates")
    postings = latest_postings(read_table(spark, base, "job_postings_fact"), updates)
    return open_by_day(postings, updates, read_table(spark, base, "posting_withdrawals"), first_day, last_day)


def withdrawn_posting_alternatives(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For postings taken down: the nearest open ones of the same role and country that pay at least as much."""
    needed = ["job_id", "job_title_short", "job_country", "salary_year_avg"]
    fact = read_table(spark, base, "job_postings_fact").select(*needed, F.lit(None).cast("timestamp_ntz").alias("extracted_at"))
    postings = apply_newer(fact, read_table(spark, base, "posting_updates"), needed)
    return alternatives(marked_open(postings, read_table(spark, base, "posting_withdrawals")), k)


def hiring_companies_by_period(spark: SparkSession, base: str) -> DataFrame:
    """How many companies hire for each role per month, quarter and year, and how many are new to it."""
    return companies_by_period(read_table(spark, base, "job_postings_fact"))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

REPOSTED_OPENINGS_SQL = """
WITH p AS (
  SELECT job_id, company_id, lower(trim(job_title)) AS title, job_posted_date AS at FROM job_postings_fact
  WHERE company_id IS NOT NULL AND job_title IS NOT NULL AND job_posted_date IS NOT NULL
)
SELECT p.job_id, LAST(e.job_id ORDER BY e.at, e.job_id) AS previous_job_id, COUNT(*) AS earlier_count
FROM p JOIN p AS e USING (company_id, title)
WHERE (e.at < p.at OR (e.at = p.at AND e.job_id < p.job_id)) AND p.at <= e.at + INTERVAL 720 HOUR GROUP BY p.job_id
"""

OPEN_POSTINGS_DAILY_SQL = f"""
WITH posted AS (
  SELECT job_id, job_title_short, CAST(job_posted_date AS DATE) AS since FROM ({POSTING_UPSERT_LATEST_SQL}) WHERE job_posted_date IS NOT NULL
), away AS (
  SELECT w.job_id, CAST(withdrawn_at AS DATE) AS gone, CAST(MIN(extracted_at) AS DATE) AS back
  FROM posting_withdrawals w LEFT JOIN posting_updates u ON u.job_id = w.job_id AND extracted_at > withdrawn_at
  WHERE withdrawn_at IS NOT NULL GROUP BY w.job_id, withdrawn_at
), days AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY)
), grid AS (SELECT day, role FROM days, (SELECT DISTINCT job_title_short AS role FROM posted)
), started AS (
  SELECT day, role, COUNT(since) AS n FROM grid LEFT JOIN posted ON role IS NOT DISTINCT FROM job_title_short AND since <= day GROUP BY ALL
), closed AS (
  SELECT day, job_title_short AS role, COUNT(DISTINCT job_id) AS n FROM posted JOIN away USING (job_id)
  JOIN days ON day >= since AND day >= gone AND (back IS NULL OR day < back) GROUP BY ALL
)
SELECT s.day, s.role AS job_title_short, s.n - COALESCE(c.n, 0) AS open_count
FROM started s LEFT JOIN closed c ON c.day = s.day AND c.role IS NOT DISTINCT FROM s.role
"""

WITHDRAWN_POSTING_ALTERNATIVES_SQL = f"""
WITH open AS ({STREAM_SNAPSHOT_SYNC_SQL}),
gone AS (SELECT * FROM ({POSTING_UPSERT_LATEST_SQL}) WHERE job_id NOT IN (SELECT job_id FROM open))
SELECT gone.job_id, CAST(ROW_NUMBER() OVER (PARTITION BY gone.job_id ORDER BY open.salary_year_avg, open.job_id) AS INTEGER) AS choice,
       open.job_id AS alternative_job_id, open.salary_year_avg
FROM gone JOIN open ON open.job_title_short = gone.job_title_short AND open.job_country = gone.job_country
                   AND open.salary_year_avg >= gone.salary_year_avg
QUALIFY choice <= 3
"""

HIRING_COMPANIES_BY_PERIOD_SQL = """
WITH posted AS (
  SELECT job_title_short, company_id, job_posted_date AS day,
         MIN(job_posted_date) OVER (PARTITION BY job_title_short, company_id) AS first_day
  FROM job_postings_fact WHERE job_posted_date IS NOT NULL
), period AS (SELECT unnest(['month', 'quarter', 'year']) AS period_type)
SELECT period_type, CAST(date_trunc(period_type, day) AS DATE) AS period_start, job_title_short,
       COUNT(DISTINCT company_id) AS company_count,
       COUNT(DISTINCT CASE WHEN date_trunc(period_type, day) = date_trunc(period_type, first_day) THEN company_id END) AS new_company_count
FROM posted, period GROUP BY ALL
"""
