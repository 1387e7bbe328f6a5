"""Salary-range listings from a second job board: clean, load, summarize."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.lists import comma_items
from hiremart.operators.cleaning import clean_table, trim_columns
from hiremart.operators.storage import TableStore
from hiremart.operators.windows import latest_per_key
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2025-07-01 00:00:00"
OUTPUT_COLUMNS = [
    "job_id", "title", "company", "salary_min", "salary_max", "salary_avg", "skills", "location", "posted_date", "loaded_at",
]


def cleaned_listings(raw: DataFrame, as_of: str) -> DataFrame:
    """Drop all-NULL and repeated rows, trim text, drop rows without a job id,
    add the salary midpoint and load time, and keep one row per job id."""
    rows = clean_table(raw)
    rows = trim_columns(rows, ["title", "company", "location"]).filter(F.col("job_id").isNotNull())
    midpoint = F.round((F.col("salary_min").cast("long") + F.col("salary_max").cast("long")) / F.lit(2.0), 0).cast("int")
    rows = rows.withColumns({"salary_avg": midpoint, "loaded_at": F.lit(as_of).cast("timestamp_ntz")})
    # Several distinct rows may share a job id after cleaning; keep the greatest
    # row so the choice does not depend on partitioning.
    others = [c for c in OUTPUT_COLUMNS if c != "job_id"]
    return latest_per_key(rows.select(*OUTPUT_COLUMNS), ["job_id"], others)


def skills_summary(listings: DataFrame) -> DataFrame:
    per_skill = listings.select(
        F.explode(comma_items("skills")).alias("skill"), "salary_min", "salary_max", "salary_avg"
    )
    return per_skill.groupBy("skill").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("salary_min").alias("avg_salary_min"),
        F.avg("salary_max").alias("avg_salary_max"),
        F.avg("salary_avg").alias("avg_salary"),
    )


# ------------------------------------------------------------------ jobs

def clean_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw listings without repeated and all-NULL rows, with tidy column names."""
    return clean_table(read_table(spark, base, "salary_listings"))


def salary_listings_etl(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Extract, clean and load the listings as a jobs table keyed by job id,
    with a per-skill summary beside it."""
    raw = read_table(spark, base, "salary_listings")
    store = TableStore(spark, out or new_run_dir(spark, "salary_listings_etl"))
    jobs = store.replace("listings", "jobs", cleaned_listings(raw, as_of))
    summary = store.replace("listings", "skills_summary", skills_summary(jobs))
    log.info("listings loaded: %d jobs, %d skills", jobs.count(), summary.count())
    return jobs


def listing_skills_summary(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per skill named in the cleaned listings: count and mean salaries."""
    return skills_summary(cleaned_listings(read_table(spark, base, "salary_listings"), as_of))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

CLEAN_LISTING_ROWS_SQL = """
SELECT DISTINCT * FROM salary_listings
WHERE NOT (job_id IS NULL AND title IS NULL AND company IS NULL AND salary_min IS NULL AND salary_max IS NULL
           AND skills IS NULL AND location IS NULL AND posted_date IS NULL)
"""

LISTING_SKILLS_SUMMARY_SQL = r"""
WITH c AS (
  SELECT DISTINCT job_id, trim(title) AS title, trim(company) AS company, salary_min, salary_max, skills,
         trim(location) AS location, posted_date
  FROM (SELECT DISTINCT * FROM salary_listings) WHERE job_id IS NOT NULL
), one AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY title DESC, company DESC, salary_min DESC,
                 salary_max DESC, skills DESC, location DESC, posted_date DESC) AS rn FROM c) WHERE rn = 1
), s AS (
  SELECT DISTINCT job_id, lower(trim(unnest(string_split(skills, ',')))) AS skill, salary_min, salary_max,
         CAST(round((CAST(salary_min AS BIGINT) + salary_max) / 2.0) AS INTEGER) AS salary_avg
  FROM one
)
SELECT skill, COUNT(*) AS job_count, AVG(salary_min) AS avg_salary_min, AVG(salary_max) AS avg_salary_max,
       AVG(salary_avg) AS avg_salary
FROM s WHERE skill <> '' GROUP BY skill
"""

SALARY_LISTINGS_ETL_SQL = """
WITH c AS (
  SELECT DISTINCT job_id, trim(title) AS title, trim(company) AS company, salary_min, salary_max, skills,
         trim(location) AS location, posted_date
  FROM (SELECT DISTINCT * FROM salary_listings) WHERE job_id IS NOT NULL
), one AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY title DESC, company DESC, salary_min DESC,
                 salary_max DESC, skills DESC, location DESC, posted_date DESC) AS rn FROM c) WHERE rn = 1
)
SELECT job_id, title, company, salary_min, salary_max,
       CAST(round((CAST(salary_min AS BIGINT) + salary_max) / 2.0) AS INTEGER) AS salary_avg,
       skills, location, posted_date, TIMESTAMP '2025-07-01 00:00:00' AS loaded_at
FROM one
"""
