"""Marts over the job star: flat postings, skill demand, company hiring.

Every mart aggregates at a declared grain.  Bridges and facts are reduced
to that grain (or to one row per posting) before they are joined, so joins
move aggregated rows instead of raw pairs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremart.functions.dates import month_start, quarter_name, year_quarter
from hiremart.functions.scalars import round_half_away
from hiremart.operators.aggregates import count_true, share, sorted_struct_list
from hiremart.operators.joins import left_join_heavy
from hiremart.operators.numbering import build_dimension
from hiremart.operators.storage import TableStore, stage
from hiremart.session import new_run_dir
from hiremart.sources.schemas import POSTING_COLUMNS
from hiremart.sources.tables import Star, load_star, read_table

SKILL_ARRAY = T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("name", T.StringType())]))


# ------------------------------------------------------------ transforms

def flat_mart(star: Star) -> DataFrame:
    """One row per posting with company name and a sorted (type, name) skill array."""
    skills = star.skills.select("skill_id", F.col("type"), F.col("skills").alias("name"))
    per_job = (
        star.bridge.join(skills, "skill_id")
        .groupBy("job_id")
        .agg(sorted_struct_list("type", "name").alias("skills_and_types"))
    )
    company = star.company.select("company_id", F.col("name").alias("company_name"))
    joined = left_join_heavy(star.fact, company, "company_id").join(per_job, "job_id", "left")
    empty = F.array().cast(SKILL_ARRAY)
    return joined.select(
        "job_id", *POSTING_COLUMNS, "company_id", "company_name",
        F.coalesce(F.col("skills_and_types"), empty).cast(SKILL_ARRAY).alias("skills_and_types"),
    )


def month_dimension_of(fact: DataFrame) -> DataFrame:
    months = fact.filter(F.col("job_posted_date").isNotNull()).select(
        month_start("job_posted_date").alias("month_start_date")
    ).distinct()
    m = F.col("month_start_date")
    return months.select(
        "month_start_date",
        F.year(m).alias("year"),
        F.month(m).alias("month"),
        F.quarter(m).alias("quarter"),
        quarter_name(m).alias("quarter_name"),
        year_quarter(m).alias("year_quarter"),
    )


def skill_demand_monthly_of(star: Star) -> DataFrame:
    fact = star.fact.filter(F.col("job_posted_date").isNotNull()).select(
        "job_id", "job_title_short", "job_posted_date", "job_work_from_home",
        "job_health_insurance", "job_no_degree_mention",
    )
    skills = star.skills.select("skill_id")
    pairs = star.bridge.join(skills, "skill_id").join(fact, "job_id")
    return pairs.groupBy(
        "skill_id", month_start("job_posted_date").alias("month_start_date"), "job_title_short"
    ).agg(
        F.count(F.lit(1)).alias("postings_count"),
        count_true("job_work_from_home").alias("remote_postings_count"),
        count_true("job_health_insurance").alias("health_insurance_postings_count"),
        count_true("job_no_degree_mention").alias("no_degree_mention_count"),
    )


def quarterly_rollup(monthly: DataFrame) -> DataFrame:
    """Monthly counts summed to quarters; the remote share is derived at read time."""
    m = F.col("month_start_date")
    q = monthly.groupBy("skill_id", F.year(m).alias("year"), F.quarter(m).alias("quarter"), "job_title_short").agg(
        F.sum("postings_count").alias("postings_count"),
        F.sum("remote_postings_count").alias("remote_postings_count"),
    )
    return q.withColumn(
        "remote_share",
        F.when(F.col("postings_count") == 0, F.lit(0.0)).otherwise(
            F.col("remote_postings_count").cast("double") / F.col("postings_count").cast("double")
        ),
    )


def title_dimension_of(fact: DataFrame) -> DataFrame:
    short = build_dimension(fact, ["job_title_short"], "title_id").select(
        F.lit("job_title_short").alias("kind"), F.col("job_title_short").alias("title"), "title_id"
    )
    full = build_dimension(fact, ["job_title"], "title_id").select(
        F.lit("job_title").alias("kind"), F.col("job_title").alias("title"), "title_id"
    )
    return short.unionByName(full)


def location_dimension_of(fact: DataFrame) -> DataFrame:
    return build_dimension(fact, ["job_country", "job_location"], "location_id")


def company_location_pairs(fact: DataFrame, locations: DataFrame) -> DataFrame:
    pairs = (
        fact.filter(F.col("company_id").isNotNull())
        .select("company_id", "job_country", "job_location")
        .distinct()
    )
    return pairs.join(locations, ["job_country", "job_location"]).select("company_id", "location_id").distinct()


def title_pairs(fact: DataFrame, titles: DataFrame) -> DataFrame:
    pairs = fact.select("job_title_short", "job_title").dropna().distinct()
    short = titles.filter(F.col("kind") == "job_title_short").select(
        F.col("title").alias("job_title_short"), F.col("title_id").alias("job_title_short_id")
    )
    full = titles.filter(F.col("kind") == "job_title").select(
        F.col("title").alias("job_title"), F.col("title_id").alias("job_title_id")
    )
    return pairs.join(short, "job_title_short").join(full, "job_title").select("job_title_short_id", "job_title_id")


def company_hiring_of(fact: DataFrame, short_titles: DataFrame) -> DataFrame:
    """Aggregate at (company, role, country, month) first, then swap the role
    name for its id from the (checked-small) short-title dimension."""
    rows = fact.filter(
        F.col("company_id").isNotNull()
        & F.col("job_posted_date").isNotNull()
        & F.col("job_country").isNotNull()
        & F.col("job_title_short").isNotNull()
    )
    agg = rows.groupBy(
        "company_id", "job_title_short", "job_country", month_start("job_posted_date").alias("month_start_date")
    ).agg(
        F.count(F.lit(1)).alias("postings_count"),
        F.median("salary_year_avg").alias("median_salary_year"),
        F.min("salary_year_avg").alias("min_salary_year"),
        F.max("salary_year_avg").alias("max_salary_year"),
        share("job_work_from_home").alias("remote_share"),
        share("job_health_insurance").alias("health_insurance_share"),
        share("job_no_degree_mention").alias("no_degree_mention_share"),
    )
    ids = (
        short_titles.select(F.col("title").alias("job_title_short"), F.col("title_id").alias("job_title_short_id"))
    )
    return agg.join(ids, "job_title_short").select(
        "company_id", "job_title_short_id", "job_country", "month_start_date", "postings_count",
        "median_salary_year", "min_salary_year", "max_salary_year",
        "remote_share", "health_insurance_share", "no_degree_mention_share",
    )


def company_profile_of(fact: DataFrame, company: DataFrame, min_count: int = 5) -> DataFrame:
    """Per company name: salaried count, mean pay, last salaried posting date
    and the most frequent role over all postings.

    Both parts are reduced per company id (and per id and role) before they
    meet the company dimension, so a company holding a tenth of all postings
    reaches the join as a handful of rows.
    """
    names = company.select("company_id", F.col("name").alias("company_name"))
    salaried = (
        fact.filter(F.col("salary_year_avg").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("salary_year_avg").alias("s"),
            F.max("job_posted_date").alias("last"),
        )
        .join(names, "company_id")
        .groupBy("company_name")
        .agg(F.sum("n").alias("total_postings"), F.sum("s").alias("s"), F.max("last").alias("last"))
        .filter(F.col("total_postings") >= min_count)
    )
    roles = fact.groupBy("company_id", "job_title_short").agg(F.count(F.lit(1)).alias("n")).join(names, "company_id")
    role_totals = roles.groupBy("company_name", "job_title_short").agg(F.sum("n").alias("n"))
    top = _top_weighted(role_totals)
    avg = round_half_away(F.col("s") / F.col("total_postings"), 2).cast("decimal(10,2)")
    top = top.withColumnRenamed("company_name", "_name")
    joined = salaried.join(top, F.col("company_name").eqNullSafe(F.col("_name")), "left")
    return joined.select(
        "company_name", "total_postings", avg.alias("avg_salary"),
        F.col("last").cast("date").alias("last_posting"), "top_role",
    )


def _top_weighted(counts: DataFrame) -> DataFrame:
    """Role with the largest count per company name (ties: smallest name, NULL last)."""
    pick = F.struct(-F.col("n"), F.col("job_title_short").isNull(), F.col("job_title_short"))
    return counts.groupBy("company_name").agg(F.min_by("job_title_short", pick).alias("top_role"))


def work_type_of(postings: DataFrame) -> DataFrame:
    work_type = F.when(F.coalesce(F.col("job_work_from_home"), F.lit(False)), F.lit("Remote")).otherwise(F.lit("On-site"))
    positive = F.when(F.col("salary_year_avg") > 0, F.col("salary_year_avg"))
    return postings.groupBy(month_start("job_posted_date").alias("posted_month"), work_type.alias("work_type")).agg(
        F.count(F.lit(1)).alias("job_count"), F.round(F.avg(positive), 0).alias("avg_salary")
    )


def monthly_trends_of(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("job_posted_date").isNotNull())
        .groupBy(month_start("job_posted_date").alias("month_start_date"), "job_title_short")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.avg("salary_year_avg").alias("avg_salary"),
            F.count_distinct("company_id").alias("company_count"),
        )
    )


# ------------------------------------------------------------------ jobs

def flat_posting_mart(spark: SparkSession, base: str) -> DataFrame:
    """One denormalized row per posting with company name and skill array."""
    return flat_mart(load_star(spark, base))


def month_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per month with postings, with calendar attributes and labels."""
    return month_dimension_of(read_table(spark, base, "job_postings_fact"))


def skill_demand_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Skill demand at skill x month x role grain."""
    return skill_demand_monthly_of(load_star(spark, base))


def skill_demand_quarterly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly skill demand rolled up to quarters with the remote share."""
    return quarterly_rollup(skill_demand_monthly_of(load_star(spark, base)))


def title_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Short-title and full-title dimensions, numbered in title order."""
    return title_dimension_of(read_table(spark, base, "job_postings_fact"))


def location_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (country, location) pairs numbered in order."""
    return location_dimension_of(read_table(spark, base, "job_postings_fact"))


def company_location_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Observed company and location pairs with location ids."""
    fact = read_table(spark, base, "job_postings_fact")
    return company_location_pairs(fact, location_dimension_of(fact))


def job_title_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Observed short-title and full-title pairs with their ids."""
    fact = read_table(spark, base, "job_postings_fact")
    return title_pairs(fact, title_dimension_of(fact))


def company_hiring_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Company hiring fact at company x role x country x month grain."""
    fact = read_table(spark, base, "job_postings_fact")
    short = build_dimension(fact, ["job_title_short"], "title_id").select(
        F.col("job_title_short").alias("title"), "title_id"
    )
    return company_hiring_of(fact, short)


def company_profile_mart(spark: SparkSession, base: str, min_count: int = 5) -> DataFrame:
    """Per company name with enough salaried postings: pay, last date, top role."""
    return company_profile_of(
        read_table(spark, base, "job_postings_fact"), read_table(spark, base, "company_dim"), min_count
    )


def work_type_mart(spark: SparkSession, base: str, role: str = "Data Engineer", out: str | None = None) -> DataFrame:
    """Stage one role's postings, aggregate remote vs on-site per month, write the mart."""
    run = out or new_run_dir(spark, "work_type_mart")
    fact = read_table(spark, base, "job_postings_fact")
    staged = stage(
        fact.filter(F.col("job_title_short") == F.lit(role)).select(
            "job_posted_date", "job_work_from_home", "salary_year_avg"
        ),
        f"{run}/staging/role_postings-{uuid.uuid4().hex[:12]}",
    )
    store = TableStore(spark, run)
    return store.replace("marts", "work_type_mart", work_type_of(staged))


def monthly_trends_mart(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly posting count, mean pay and distinct companies per role, written as a mart."""
    run = out or new_run_dir(spark, "monthly_trends_mart")
    store = TableStore(spark, run)
    return store.replace("marts", "monthly_trends_mart", monthly_trends_of(read_table(spark, base, "job_postings_fact")))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

_MONTH = "CAST(date_trunc('month', f.job_posted_date) AS DATE)"
_POSTING_COLS = ", ".join(f"f.{c}" for c in POSTING_COLUMNS)

FLAT_POSTING_MART_SQL = f"""
WITH sk AS (
  SELECT b.job_id,
         list({{'type': s.type, 'name': s.skills}} ORDER BY s.type ASC NULLS LAST, s.skills ASC NULLS LAST) AS arr
  FROM skills_job_dim b JOIN skills_dim s ON s.skill_id = b.skill_id
  GROUP BY b.job_id
)
SELECT f.job_id, {_POSTING_COLS}, f.company_id, c.name AS company_name,
       COALESCE(sk.arr, CAST([] AS STRUCT(type VARCHAR, name VARCHAR)[])) AS skills_and_types
FROM job_postings_fact f
LEFT JOIN company_dim c ON c.company_id = f.company_id
LEFT JOIN sk ON sk.job_id = f.job_id
"""

MONTH_DIMENSION_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', job_posted_date) AS DATE) AS d
           FROM job_postings_fact WHERE job_posted_date IS NOT NULL)
SELECT d AS month_start_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name,
       CAST(year(d) AS VARCHAR) || '-Q' || quarter(d) AS year_quarter
FROM m
"""

_DEMAND_MONTHLY = f"""
SELECT b.skill_id, {_MONTH} AS month_start_date, f.job_title_short,
       COUNT(*) AS postings_count,
       COUNT(*) FILTER (WHERE f.job_work_from_home) AS remote_postings_count,
       COUNT(*) FILTER (WHERE f.job_health_insurance) AS health_insurance_postings_count,
       COUNT(*) FILTER (WHERE f.job_no_degree_mention) AS no_degree_mention_count
FROM skills_job_dim b
JOIN job_postings_fact f ON f.job_id = b.job_id
JOIN skills_dim s ON s.skill_id = b.skill_id
WHERE f.job_posted_date IS NOT NULL
GROUP BY 1, 2, 3
"""

SKILL_DEMAND_MONTHLY_SQL = _DEMAND_MONTHLY

SKILL_DEMAND_QUARTERLY_SQL = f"""
WITH m AS ({_DEMAND_MONTHLY})
SELECT skill_id, CAST(year(month_start_date) AS INTEGER) AS year, CAST(quarter(month_start_date) AS INTEGER) AS quarter,
       job_title_short, CAST(SUM(postings_count) AS BIGINT) AS postings_count,
       CAST(SUM(remote_postings_count) AS BIGINT) AS remote_postings_count,
       CASE WHEN SUM(postings_count) = 0 THEN 0.0
            ELSE CAST(SUM(remote_postings_count) AS DOUBLE) / CAST(SUM(postings_count) AS DOUBLE) END AS remote_share
FROM m GROUP BY 1, 2, 3, 4
"""

_TITLES = """
SELECT 'job_title_short' AS kind, t AS title, ROW_NUMBER() OVER (ORDER BY t) AS title_id
FROM (SELECT DISTINCT job_title_short AS t FROM job_postings_fact WHERE job_title_short IS NOT NULL)
UNION ALL
SELECT 'job_title' AS kind, t AS title, ROW_NUMBER() OVER (ORDER BY t) AS title_id
FROM (SELECT DISTINCT job_title AS t FROM job_postings_fact WHERE job_title IS NOT NULL)
"""

TITLE_DIMENSIONS_SQL = _TITLES

_LOCATIONS = """
SELECT ROW_NUMBER() OVER (ORDER BY job_country, job_location) AS location_id, job_country, job_location
FROM (SELECT DISTINCT job_country, job_location FROM job_postings_fact
      WHERE job_country IS NOT NULL AND job_location IS NOT NULL)
"""

LOCATION_DIMENSION_SQL = _LOCATIONS

COMPANY_LOCATION_BRIDGE_SQL = f"""
WITH loc AS ({_LOCATIONS})
SELECT DISTINCT f.company_id, loc.location_id
FROM job_postings_fact f JOIN loc ON loc.job_country = f.job_country AND loc.job_location = f.job_location
WHERE f.company_id IS NOT NULL
"""

JOB_TITLE_BRIDGE_SQL = f"""
WITH t AS ({_TITLES}),
p AS (SELECT DISTINCT job_title_short, job_title FROM job_postings_fact
      WHERE job_title_short IS NOT NULL AND job_title IS NOT NULL)
SELECT s.title_id AS job_title_short_id, j.title_id AS job_title_id
FROM p JOIN t s ON s.kind = 'job_title_short' AND s.title = p.job_title_short
       JOIN t j ON j.kind = 'job_title' AND j.title = p.job_title
"""

COMPANY_HIRING_MONTHLY_SQL = f"""
WITH t AS ({_TITLES})
SELECT f.company_id, t.title_id AS job_title_short_id, f.job_country, {_MONTH} AS month_start_date,
       COUNT(*) AS postings_count,
       MEDIAN(f.salary_year_avg) AS median_salary_year,
       MIN(f.salary_year_avg) AS min_salary_year, MAX(f.salary_year_avg) AS max_salary_year,
       CAST(COUNT(*) FILTER (WHERE f.job_work_from_home) AS DOUBLE) / COUNT(*) AS remote_share,
       CAST(COUNT(*) FILTER (WHERE f.job_health_insurance) AS DOUBLE) / COUNT(*) AS health_insurance_share,
       CAST(COUNT(*) FILTER (WHERE f.job_no_degree_mention) AS DOUBLE) / COUNT(*) AS no_degree_mention_share
FROM job_postings_fact f JOIN t ON t.kind = 'job_title_short' AND t.title = f.job_title_short
WHERE f.company_id IS NOT NULL AND f.job_posted_date IS NOT NULL AND f.job_country IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

WORK_TYPE_MART_SQL = """
SELECT CAST(date_trunc('month', job_posted_date) AS DATE) AS posted_month,
       CASE WHEN job_work_from_home THEN 'Remote' ELSE 'On-site' END AS work_type,
       COUNT(*) AS job_count,
       ROUND(AVG(CASE WHEN salary_year_avg > 0 THEN salary_year_avg END), 0) AS avg_salary
FROM job_postings_fact WHERE job_title_short = 'Data Engineer'
GROUP BY 1, 2
"""

MONTHLY_TRENDS_MART_SQL = """
SELECT CAST(date_trunc('month', job_posted_date) AS DATE) AS month_start_date, job_title_short,
       COUNT(*) AS job_count, AVG(salary_year_avg) AS avg_salary, COUNT(DISTINCT company_id) AS company_count
FROM job_postings_fact WHERE job_posted_date IS NOT NULL
GROUP BY 1, 2
"""

# Ties for the most frequent role are resolved towards the smallest role name
# (NULL last), as company_profile_of does.
COMPANY_PROFILE_MART_SQL = """
WITH f AS (
  SELECT f.*, c.name AS company_name FROM job_postings_fact f JOIN company_dim c ON c.company_id = f.company_id
), sal AS (
  SELECT company_name, COUNT(*) AS total_postings,
         CAST(ROUND(AVG(salary_year_avg) * 100.0, 0) / 100.0 AS DECIMAL(10,2)) AS avg_salary,
         CAST(MAX(job_posted_date) AS DATE) AS last_posting
  FROM f WHERE salary_year_avg IS NOT NULL GROUP BY company_name HAVING COUNT(*) >= 5
), roles AS (
  SELECT company_name, job_title_short, COUNT(*) AS n FROM f GROUP BY 1, 2
), top AS (
  SELECT company_name, job_title_short AS top_role FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY company_name ORDER BY n DESC, job_title_short ASC NULLS LAST) AS rn
    FROM roles
  ) WHERE rn = 1
)
SELECT sal.company_name, sal.total_postings, sal.avg_salary, sal.last_posting, top.top_role
FROM sal LEFT JOIN top ON top.company_name IS NOT DISTINCT FROM sal.company_name
"""
