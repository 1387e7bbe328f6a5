"""Analyses over the posting fact: time series, bands, ranks and company views.

Aggregations run before windows wherever the semantics allow, so windows see
one row per month or per distinct value instead of one per posting.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import month_start, shift, weekday_name, weekday_number
from hiremart.functions.scalars import band, flag_int, is_true, pct_change, recode
from hiremart.operators.aggregates import complete_grid, counts_by_value, distinct_string_list
from hiremart.operators.windows import group_baseline, value_ranks
from hiremart.sources.tables import month_series, read_table

DEFAULT_START, DEFAULT_STOP = "2023-01-01", "2025-06-01"

# Salary tiers by lower bound, checked from the top; below the last is 'Entry Level'.
SALARY_TIERS = [(200000, "Very High"), (150000, "High"), (100000, "Medium"), (70000, "Low")]
# Role -> department; any other role (and NULL) is 'Other'.
ROLE_DEPARTMENTS = {
    "Data Engineer": "Engineering",
    "Data Scientist": "Science",
    "Data Analyst": "Analytics",
    "Machine Learning Engineer": "ML/AI",
}
# Roles that get their own column in the month crosstab, and the column names.
PIVOT_ROLES = ["Data Analyst", "Data Engineer", "Data Scientist"]
PIVOT_COLUMNS = ["data_analyst", "data_engineer", "data_scientist"]


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_postings_fact")


def _monthly_counts(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("job_posted_date").isNotNull())
        .groupBy(month_start("job_posted_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("posting_count"))
    )


# ----------------------------------------------------------- transforms

def hiring_companies(fact: DataFrame, company: DataFrame, country: str, min_count: int) -> DataFrame:
    """Company names with more than ``min_count`` postings in ``country``.

    Postings are counted per company id before the join, so the join moves
    one row per company; names shared by several ids are summed afterwards.
    """
    per_id = (
        fact.filter(F.col("job_country") == F.lit(country))
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = per_id.join(company.select("company_id", "name"), "company_id", "left")
    return (
        named.groupBy(F.col("name").alias("company_name"))
        .agg(F.sum("n").alias("posting_count"))
        .filter(F.col("posting_count") > min_count)
    )


def posting_change(fact: DataFrame) -> DataFrame:
    monthly = _monthly_counts(fact)
    w = Window.orderBy("month")  # over one row per month
    prev = F.lag("posting_count").over(w)
    out = monthly.select("month", "posting_count", prev.alias("prev_count"))
    return out.select(
        "month", "posting_count", "prev_count",
        (F.col("posting_count") - F.col("prev_count")).alias("change"),
        pct_change("posting_count", "prev_count", 2).alias("pct_change"),
    )


def gap_filled_months(fact: DataFrame, start: str, stop: str) -> DataFrame:
    spark = fact.sparkSession
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = shift(F.to_timestamp_ntz(F.lit(stop)), months=1)
    counts = (
        fact.filter((F.col("job_posted_date") >= lo) & (F.col("job_posted_date") < hi))
        .groupBy(month_start("job_posted_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    months = month_series(spark, start, stop)
    return months.join(counts, "month", "left").select(
        "month", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("posting_count")
    )


def weekday_counts(fact: DataFrame) -> DataFrame:
    d = F.col("job_posted_date")
    return (
        fact.filter(d.isNotNull())
        .groupBy(weekday_number(d).alias("weekday_number"), weekday_name(d).alias("weekday_name"))
        .agg(F.count(F.lit(1)).alias("posting_count"))
    )


def flag_scores(fact: DataFrame) -> DataFrame:
    score = (
        flag_int(is_true("job_health_insurance"))
        + flag_int(is_true("job_work_from_home"))
        + flag_int(is_true("job_no_degree_mention"))
        + flag_int(F.coalesce(F.col("salary_year_avg") > F.lit(100000), F.lit(False)))
    ).cast("int")
    return fact.groupBy("job_title_short", score.alias("score")).agg(F.count(F.lit(1)).alias("job_count"))


def salary_vs_average(fact: DataFrame) -> DataFrame:
    salaried = fact.filter(F.col("salary_year_avg").isNotNull()).select("job_id", "job_title_short", "salary_year_avg")
    out = group_baseline(salaried, ["job_title_short"], "salary_year_avg", {"role_avg": F.avg("salary_year_avg")})
    return out.select(
        "job_id", "job_title_short", "salary_year_avg", "role_avg",
        (F.col("salary_year_avg") - F.col("role_avg")).alias("diff"),
    )


def salary_ranks(fact: DataFrame) -> DataFrame:
    """Ranks of salaried postings within their role, without a role-wide window
    (see ``value_ranks``): a role holding a third of all rows is spread over as
    many tasks as it has distinct salaries."""
    salaried = fact.select("job_id", "job_title_short", "salary_year_avg")
    ranked = value_ranks(salaried, ["job_title_short"], "salary_year_avg", "job_id", descending=True)
    return ranked.select("job_id", "job_title_short", "salary_year_avg", "row_num", "rnk", "dense_rnk", "pct_rank")


def running_totals(fact: DataFrame) -> DataFrame:
    monthly = _monthly_counts(fact)
    w = Window.orderBy("month")  # over one row per month
    return monthly.select(
        "month", "posting_count",
        F.sum("posting_count").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.avg("posting_count").over(w.rowsBetween(-2, 0)).alias("moving_avg_3"),
    )


def latest_per_company(fact: DataFrame) -> DataFrame:
    """Newest posting per company via ``max_by`` (partially aggregated, skew-safe)."""
    d = F.col("job_posted_date")
    recency = F.struct(d.isNotNull(), d, F.col("job_id"))
    picked = (
        fact.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.max_by(F.struct("job_id", "job_posted_date"), recency).alias("r"))
    )
    return picked.select("company_id", "r.job_id", "r.job_posted_date")


def year_month_rollup(fact: DataFrame) -> DataFrame:
    d = F.col("job_posted_date")
    dated = fact.filter(d.isNotNull()).select(
        "job_title_short", F.year(d).alias("year"), F.month(d).alias("month")
    )
    return dated.rollup("job_title_short", "year", "month").agg(
        (F.grouping("job_title_short") + F.grouping("year") + F.grouping("month")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("job_count"),
    ).select("job_title_short", "year", "month", "level", "job_count")


def month_role_crosstab(fact: DataFrame) -> DataFrame:
    dated = fact.filter(F.col("job_posted_date").isNotNull()).withColumn("month", month_start("job_posted_date"))
    return counts_by_value(dated, ["month"], "job_title_short", PIVOT_ROLES, PIVOT_COLUMNS)


def company_roles(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(distinct_string_list("job_title_short", ", ").alias("roles"))
    )


def top_company_rows(fact: DataFrame, n: int = 5) -> DataFrame:
    """Postings of the ``n`` companies with most postings (ties by smaller id).

    The top-n list is produced by a take-ordered limit, so the broadcast that
    filters the fact holds exactly ``n`` rows.
    """
    top = (
        fact.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("company_id").asc())
        .limit(n)
        .select("company_id")
    )
    return fact.join(F.broadcast(top), "company_id", "left_semi").select("job_id", "company_id")


def not_in_companies(fact: DataFrame, company: DataFrame) -> DataFrame:
    """``company_id NOT IN (SELECT company_id FROM company_dim)`` with SQL semantics.

    A NULL in the list makes every comparison unknown, so nothing qualifies;
    a NULL id in the fact never qualifies.  Written as a hash anti-join plus a
    scalar NULL check instead of the nested-loop plan a null-aware anti-join
    falls back to when the list is too large to broadcast.
    """
    ids = company.select("company_id")
    list_has_null = ids.agg(F.count_if(F.col("company_id").isNull()) > 0).scalar()
    return (
        fact.filter(F.col("company_id").isNotNull())
        .join(ids.filter(F.col("company_id").isNotNull()), "company_id", "left_anti")
        .filter(~list_has_null)
        .select("job_id", "company_id")
    )


RECURSIVE_MONTHS_SQL_SPARK = """
WITH RECURSIVE months(month) MAX RECURSION LEVEL {levels} AS (
  SELECT DATE'{start}'
  UNION ALL
  SELECT add_months(month, 1) FROM months WHERE add_months(month, 1) <= DATE'{stop}'
)
SELECT m.month, COALESCE(c.n, 0) AS posting_count
FROM months m
LEFT JOIN (
  SELECT trunc(CAST(job_posted_date AS DATE), 'MM') AS month, COUNT(*) AS n
  FROM {{fact}} WHERE job_posted_date IS NOT NULL GROUP BY 1
) c ON c.month = m.month
"""


def recursive_months(fact: DataFrame, start: str, stop: str) -> DataFrame:
    """Months by a recursive series (SQL ``WITH RECURSIVE``) with posting counts."""
    spark = fact.sparkSession
    first, last = date.fromisoformat(start), date.fromisoformat(stop)
    levels = max(1, 12 * (last.year - first.year) + last.month - first.month + 2)
    return spark.sql(RECURSIVE_MONTHS_SQL_SPARK.format(start=start, stop=stop, levels=levels), fact=fact)


def tier_histogram(fact: DataFrame) -> DataFrame:
    tier = band("salary_year_avg", SALARY_TIERS, "Entry Level")
    return (
        fact.filter(F.col("salary_year_avg").isNotNull())
        .groupBy(tier.alias("salary_tier"))
        .agg(F.count(F.lit(1)).alias("job_count"), F.avg("salary_year_avg").alias("avg_salary"))
    )


def department_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        "job_title_short", recode("job_title_short", ROLE_DEPARTMENTS, "Other").alias("department")
    ).agg(F.count(F.lit(1)).alias("job_count"))


def hourly_rates(fact: DataFrame) -> DataFrame:
    rate = F.coalesce(F.col("salary_hour_avg"), F.col("salary_year_avg") / F.lit(2080.0), F.lit(0.0))
    return fact.select("job_id", rate.alias("hourly_rate"))


def role_overlap(fact: DataFrame, a: str, b: str) -> DataFrame:
    """Companies with role ``a`` that also have ``b`` ('both') or not ('first_only'),
    as set intersection and difference of distinct company ids."""
    ids = fact.filter(F.col("company_id").isNotNull())
    with_a = ids.filter(F.col("job_title_short") == F.lit(a)).select("company_id")
    with_b = ids.filter(F.col("job_title_short") == F.lit(b)).select("company_id")
    both = with_a.intersect(with_b).withColumn("relation", F.lit("both"))
    only = with_a.subtract(with_b).withColumn("relation", F.lit("first_only"))
    return both.unionByName(only)


# ------------------------------------------------------------------ jobs

def top_hiring_companies(spark: SparkSession, base: str, country: str = "United States", min_count: int = 3000) -> DataFrame:
    """Company names with more than ``min_count`` postings in one country."""
    return hiring_companies(_fact(spark, base), read_table(spark, base, "company_dim"), country, min_count)


def monthly_posting_change(spark: SparkSession, base: str) -> DataFrame:
    """Postings per month with absolute and percent change from the previous month."""
    return posting_change(_fact(spark, base))


def monthly_gap_fill(spark: SparkSession, base: str, start: str = DEFAULT_START, stop: str = DEFAULT_STOP) -> DataFrame:
    """Postings per month over a fixed range, zero for months without any."""
    return gap_filled_months(_fact(spark, base), start, stop)


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Postings per weekday (Sunday = 0)."""
    return weekday_counts(_fact(spark, base))


def benefit_flag_score(spark: SparkSession, base: str) -> DataFrame:
    """Postings per role and benefit score (insurance, remote, no degree, pay > 100k)."""
    return flag_scores(_fact(spark, base))


def role_country_grid(spark: SparkSession, base: str) -> DataFrame:
    """Posting counts for every role and country pair, zero where none."""
    return complete_grid(_fact(spark, base), "job_title_short", "job_country", "posting_count")


def salary_vs_role_average(spark: SparkSession, base: str) -> DataFrame:
    """Each salaried posting beside its role's average pay."""
    return salary_vs_average(_fact(spark, base))


def salary_rank_within_role(spark: SparkSession, base: str) -> DataFrame:
    """Row number, rank, dense rank and percent rank of pay within each role."""
    return salary_ranks(_fact(spark, base))


def monthly_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts with running total and three-month moving average."""
    return running_totals(_fact(spark, base))


def latest_posting_per_company(spark: SparkSession, base: str) -> DataFrame:
    """The newest posting of each company."""
    return latest_per_company(_fact(spark, base))


def role_year_month_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Posting counts by role, year and month with subtotals and a grand total."""
    return year_month_rollup(_fact(spark, base))


def month_role_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Postings per month with one column per main role and a total."""
    return month_role_crosstab(_fact(spark, base))


def company_role_list(spark: SparkSession, base: str) -> DataFrame:
    """Each company's distinct roles as one sorted, comma-separated string."""
    return company_roles(_fact(spark, base))


def top_company_postings(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Postings of the five companies with the most postings."""
    return top_company_rows(_fact(spark, base), n)


def unknown_company_postings(spark: SparkSession, base: str) -> DataFrame:
    """Postings whose company id is NOT IN the company dimension."""
    return not_in_companies(_fact(spark, base), read_table(spark, base, "company_dim"))


def recursive_month_series(spark: SparkSession, base: str, start: str = DEFAULT_START, stop: str = DEFAULT_STOP) -> DataFrame:
    """Months of the data span from a recursive series, with posting counts."""
    return recursive_months(_fact(spark, base), start, stop)


def salary_tier_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Salaried postings and mean pay per salary tier."""
    return tier_histogram(_fact(spark, base))


def role_department_counts(spark: SparkSession, base: str) -> DataFrame:
    """Roles recoded to departments, with postings per role."""
    return department_counts(_fact(spark, base))


def hourly_rate_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Hourly pay, else yearly pay / 2080, else 0 for every posting."""
    return hourly_rates(_fact(spark, base))


def company_role_overlap(spark: SparkSession, base: str, a: str = "Data Engineer", b: str = "Data Scientist") -> DataFrame:
    """Companies hiring for both roles, and those hiring only for the first."""
    return role_overlap(_fact(spark, base), a, b)


# --------------------------- SQL definitions (DuckDB dialect), used in tests

_MONTH = "CAST(date_trunc('month', job_posted_date) AS DATE)"

TOP_HIRING_COMPANIES_SQL = """
SELECT c.name AS company_name, COUNT(*) AS posting_count
FROM job_postings_fact f LEFT JOIN company_dim c ON c.company_id = f.company_id
WHERE f.job_country = 'United States'
GROUP BY c.name
HAVING COUNT(*) > 3000
"""

MONTHLY_POSTING_CHANGE_SQL = f"""
WITH m AS (
  SELECT {_MONTH} AS month, COUNT(*) AS posting_count
  FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1
), l AS (
  SELECT month, posting_count, LAG(posting_count) OVER (ORDER BY month) AS prev_count FROM m
)
SELECT month, posting_count, prev_count, posting_count - prev_count AS change,
       ROUND(CAST(posting_count - prev_count AS DOUBLE) * 100.0 / CAST(prev_count AS DOUBLE) * 100.0, 0) / 100.0 AS pct_change
FROM l
"""

MONTHLY_GAP_FILL_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m)
), c AS (
  SELECT {_MONTH} AS month, COUNT(*) AS n FROM job_postings_fact
  WHERE job_posted_date >= TIMESTAMP '2023-01-01' AND job_posted_date < TIMESTAMP '2025-07-01'
  GROUP BY 1
)
SELECT months.month, COALESCE(c.n, 0) AS posting_count FROM months LEFT JOIN c ON c.month = months.month
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(dayofweek(job_posted_date) AS INTEGER) AS weekday_number, dayname(job_posted_date) AS weekday_name,
       COUNT(*) AS posting_count
FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1, 2
"""

BENEFIT_FLAG_SCORE_SQL = """
SELECT job_title_short,
       CAST((CASE WHEN job_health_insurance THEN 1 ELSE 0 END) + (CASE WHEN job_work_from_home THEN 1 ELSE 0 END)
          + (CASE WHEN job_no_degree_mention THEN 1 ELSE 0 END) + (CASE WHEN salary_year_avg > 100000 THEN 1 ELSE 0 END)
            AS INTEGER) AS score,
       COUNT(*) AS job_count
FROM job_postings_fact GROUP BY 1, 2
"""

ROLE_COUNTRY_GRID_SQL = """
WITH r AS (SELECT DISTINCT job_title_short FROM job_postings_fact WHERE job_title_short IS NOT NULL),
     c AS (SELECT DISTINCT job_country FROM job_postings_fact WHERE job_country IS NOT NULL),
     n AS (SELECT job_title_short, job_country, COUNT(*) AS k FROM job_postings_fact
           WHERE job_title_short IS NOT NULL AND job_country IS NOT NULL GROUP BY 1, 2)
SELECT r.job_title_short, c.job_country, COALESCE(n.k, 0) AS posting_count
FROM r CROSS JOIN c LEFT JOIN n ON n.job_title_short = r.job_title_short AND n.job_country = c.job_country
"""

SALARY_VS_ROLE_AVERAGE_SQL = """
SELECT job_id, job_title_short, salary_year_avg,
       AVG(salary_year_avg) OVER (PARTITION BY job_title_short) AS role_avg,
       salary_year_avg - AVG(salary_year_avg) OVER (PARTITION BY job_title_short) AS diff
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
"""

SALARY_RANK_WITHIN_ROLE_SQL = """
SELECT job_id, job_title_short, salary_year_avg,
       CAST(ROW_NUMBER() OVER (w ORDER BY salary_year_avg DESC, job_id) AS INTEGER) AS row_num,
       CAST(RANK() OVER (w ORDER BY salary_year_avg DESC) AS INTEGER) AS rnk,
       CAST(DENSE_RANK() OVER (w ORDER BY salary_year_avg DESC) AS INTEGER) AS dense_rnk,
       CAST(PERCENT_RANK() OVER (w ORDER BY salary_year_avg DESC) AS DOUBLE) AS pct_rank
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
WINDOW w AS (PARTITION BY job_title_short)
"""

MONTHLY_RUNNING_TOTALS_SQL = f"""
WITH m AS (SELECT {_MONTH} AS month, COUNT(*) AS posting_count
           FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1)
SELECT month, posting_count,
       CAST(SUM(posting_count) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       AVG(posting_count) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM m
"""

LATEST_POSTING_PER_COMPANY_SQL = """
SELECT company_id, job_id, job_posted_date FROM (
  SELECT company_id, job_id, job_posted_date,
         ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY job_posted_date DESC NULLS LAST, job_id DESC) AS rn
  FROM job_postings_fact WHERE company_id IS NOT NULL
) WHERE rn = 1
"""

ROLE_YEAR_MONTH_ROLLUP_SQL = """
SELECT job_title_short, CAST(year(job_posted_date) AS INTEGER) AS year, CAST(month(job_posted_date) AS INTEGER) AS month,
       CAST(GROUPING(job_title_short) + GROUPING(year(job_posted_date)) + GROUPING(month(job_posted_date)) AS INTEGER) AS level,
       COUNT(*) AS job_count
FROM job_postings_fact WHERE job_posted_date IS NOT NULL
GROUP BY ROLLUP (job_title_short, year(job_posted_date), month(job_posted_date))
"""

MONTH_ROLE_PIVOT_SQL = f"""
SELECT {_MONTH} AS month,
       COUNT(*) FILTER (WHERE job_title_short = 'Data Analyst') AS data_analyst,
       COUNT(*) FILTER (WHERE job_title_short = 'Data Engineer') AS data_engineer,
       COUNT(*) FILTER (WHERE job_title_short = 'Data Scientist') AS data_scientist,
       COUNT(*) AS total
FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1
"""

COMPANY_ROLE_LIST_SQL = """
SELECT company_id, string_agg(DISTINCT job_title_short, ', ' ORDER BY job_title_short) AS roles
FROM job_postings_fact WHERE company_id IS NOT NULL GROUP BY company_id
"""

TOP_COMPANY_POSTINGS_SQL = """
WITH top AS (
  SELECT company_id FROM job_postings_fact WHERE company_id IS NOT NULL
  GROUP BY company_id ORDER BY COUNT(*) DESC, company_id LIMIT 5
)
SELECT f.job_id, f.company_id FROM job_postings_fact f WHERE f.company_id IN (SELECT company_id FROM top)
"""

UNKNOWN_COMPANY_POSTINGS_SQL = """
SELECT job_id, company_id FROM job_postings_fact
WHERE company_id NOT IN (SELECT company_id FROM company_dim)
"""

RECURSIVE_MONTH_SERIES_SQL = f"""
WITH RECURSIVE months(month) AS (
  SELECT DATE '2023-01-01'
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM months WHERE month + INTERVAL 1 MONTH <= DATE '2025-06-01'
), c AS (
  SELECT {_MONTH} AS month, COUNT(*) AS n FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1
)
SELECT months.month, COALESCE(c.n, 0) AS posting_count FROM months LEFT JOIN c ON c.month = months.month
"""

SALARY_TIER_HISTOGRAM_SQL = """
SELECT CASE WHEN salary_year_avg >= 200000 THEN 'Very High' WHEN salary_year_avg >= 150000 THEN 'High'
            WHEN salary_year_avg >= 100000 THEN 'Medium' WHEN salary_year_avg >= 70000 THEN 'Low'
            ELSE 'Entry Level' END AS salary_tier,
       COUNT(*) AS job_count, AVG(salary_year_avg) AS avg_salary
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL GROUP BY 1
"""

ROLE_DEPARTMENT_COUNTS_SQL = """
SELECT job_title_short,
       CASE job_title_short WHEN 'Data Engineer' THEN 'Engineering' WHEN 'Data Scientist' THEN 'Science'
            WHEN 'Data Analyst' THEN 'Analytics' WHEN 'Machine Learning Engineer' THEN 'ML/AI' ELSE 'Other' END AS department,
       COUNT(*) AS job_count
FROM job_postings_fact GROUP BY 1, 2
"""

HOURLY_RATE_FALLBACK_SQL = """
SELECT job_id, COALESCE(salary_hour_avg, salary_year_avg / 2080.0, 0.0) AS hourly_rate FROM job_postings_fact
"""

COMPANY_ROLE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT company_id FROM job_postings_fact WHERE job_title_short = 'Data Engineer' AND company_id IS NOT NULL),
     b AS (SELECT DISTINCT company_id FROM job_postings_fact WHERE job_title_short = 'Data Scientist' AND company_id IS NOT NULL)
SELECT company_id, 'both' AS relation FROM (SELECT company_id FROM a INTERSECT SELECT company_id FROM b)
UNION ALL
SELECT company_id, 'first_only' AS relation FROM (SELECT company_id FROM a EXCEPT SELECT company_id FROM b)
"""
