"""Exploratory posting queries: cleaning, subqueries, ranks, grouping sets,
paging, text and number functions, date differences, summaries.

These answer the everyday questions an analyst asks of the posting fact and
exercise the relational building blocks (scalar and lateral subqueries,
NTILE, FIRST_VALUE, grouping sets, cube, LIMIT/OFFSET, UNION, RIGHT JOIN,
LIKE, BETWEEN) in forms that stay distributed on large data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import month_start, months_crossed
from hiremart.functions.scalars import safe_ln
from hiremart.operators.aggregates import summarize_by
from hiremart.operators.lines import line_fields, line_slice
from hiremart.operators.storage import keep_snapshot
from hiremart.operators.windows import group_baseline, ntile_of, percentile_threshold, value_ranks
from hiremart.plans.logs import parse_log_lines
from hiremart.plans import priority as P
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

# Working hours that turn an hourly rate into a yearly one; width of a pay band.
HOURS_A_YEAR, BAND_WIDTH = 2080, 25000
SENIOR_PREFIX, SENIOR_WORD = "Senior%", "%senior%"
DURATION_MESSAGE = r"^Pipeline finished in [0-9.]+s$"


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_postings_fact")


# ------------------------------------------------------------ transforms

def cleaned_postings(fact: DataFrame) -> DataFrame:
    """Postings with comparable pay: hourly rates count as a year's work, and
    ``band_from`` is the lower edge of the pay band.  Titles lose surplus white
    space; a location is split into its first and last part."""
    pay = F.coalesce("salary_year_avg", F.col("salary_hour_avg") * HOURS_A_YEAR)
    place = F.split("job_location", ",")
    return fact.filter(pay > 0).select(
        "job_id",
        F.trim(F.regexp_replace("job_title", " +", " ")).alias("title"),
        F.trim(place[0]).alias("place"),
        F.when(F.size(place) > 1, F.trim(F.element_at(place, -1))).alias("region"),
        F.col("job_posted_date").cast("date").alias("posted_on"),
        pay.alias("yearly_pay"),
        (F.floor(pay / BAND_WIDTH) * BAND_WIDTH).cast("long").alias("band_from"),
    )


def above_average(fact: DataFrame) -> DataFrame:
    """Per role, the salaried postings that beat the mean of all roles, their share
    and by how much they beat it on average.  The mean is a scalar subquery."""
    paid = fact.filter("salary_year_avg IS NOT NULL").select("job_title_short", F.col("salary_year_avg").alias("pay"))
    lead = F.col("pay") - paid.agg(F.avg("pay")).scalar()
    return paid.select("job_title_short", lead.alias("lead")).groupBy("job_title_short").agg(
        F.count_if(F.col("lead") > 0).alias("above_mean"),
        F.avg((F.col("lead") > 0).cast("int")).alias("share_above"),
        F.avg(F.when(F.col("lead") > 0, F.col("lead"))).alias("mean_lead"),
    )


def role_top_paid(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-paid postings of every role with their place in it.  Spark
    keeps only ``n`` rows per role and task before the shuffle."""
    best_first = Window.partitionBy("job_title_short").orderBy(F.desc("salary_year_avg"), "job_id")
    paid = fact.filter("salary_year_avg IS NOT NULL AND job_title_short IS NOT NULL")
    placed = paid.select("job_title_short", F.row_number().over(best_first).alias("place"), "job_id", "job_title", "salary_year_avg")
    return placed.filter(F.col("place") <= n)


def salary_quartiles(fact: DataFrame, n: int = 4) -> DataFrame:
    ranked = value_ranks(fact.select("job_id", "job_title_short", "salary_year_avg"), ["job_title_short"], "salary_year_avg", "job_id")
    return ranked.select(
        "job_id", "job_title_short", "salary_year_avg",
        ntile_of(F.col("row_num"), F.col("group_size"), n).alias("salary_quartile"),
    )


def share_of_role_top(fact: DataFrame) -> DataFrame:
    """How far each salary is from the best one of its role, and which posting
    pays that.  The share is NULL where the best salary is 0."""
    paid = fact.filter(F.col("salary_year_avg").isNotNull()).select("job_id", "job_title_short", "salary_year_avg")
    best = F.max(F.struct("salary_year_avg", (-F.col("job_id")).alias("minus_id")))
    out = group_baseline(paid, ["job_title_short"], "salary_year_avg", {"best": best})
    top = F.col("best.salary_year_avg")
    return out.select(
        "job_id",
        "job_title_short",
        (-F.col("best.minus_id")).alias("best_job_id"),
        (top - F.col("salary_year_avg")).alias("below_best"),
        F.try_divide("salary_year_avg", top).alias("share_of_best"),
    )


def p90_by_role(fact: DataFrame, p: float = 0.9) -> DataFrame:
    return percentile_threshold(fact, ["job_title_short"], "salary_year_avg", p, out="p90_salary")


def hiring_levels(fact: DataFrame) -> DataFrame:
    """Postings, and those open to remote work, of each role in each country, beside
    the totals of the role and of the country."""
    known = fact.filter("job_title_short IS NOT NULL AND job_country IS NOT NULL")
    levels = known.groupingSets([["job_title_short", "job_country"], ["job_title_short"], ["job_country"]], "job_title_short", "job_country")
    return levels.agg(F.count(F.lit(1)).alias("postings"), F.count_if("job_work_from_home").alias("remote"))


def cube_counts(fact: DataFrame) -> DataFrame:
    return fact.cube("job_title_short", "job_work_from_home").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("job_count")
    )


def salaried_page(fact: DataFrame, page: int, size: int) -> DataFrame:
    """One page of salaried postings, best paid first (ties by job id)."""
    return (
        fact.filter(F.col("salary_year_avg").isNotNull())
        .select("job_id", "job_title", "salary_year_avg")
        .orderBy(F.col("salary_year_avg").desc(), F.col("job_id").asc())
        .offset((page - 1) * size)
        .limit(size)
    )


def union_locations(fact: DataFrame, a: str, b: str) -> DataFrame:
    first = fact.filter(F.col("job_title_short") == F.lit(a)).select("job_location")
    second = fact.filter(F.col("job_title_short") == F.lit(b)).select("job_location")
    return first.union(second).distinct()


def company_counts(fact: DataFrame, company: DataFrame) -> DataFrame:
    """Every company with its posting count (0 if none), counting per company
    before a RIGHT JOIN that keeps companies without postings."""
    per = fact.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(company.select("company_id", "name"), "company_id", "right")
    return joined.select("company_id", F.col("name").alias("company_name"), F.coalesce("n", F.lit(0)).alias("posting_count"))


def ages(fact: DataFrame, as_of: str) -> DataFrame:
    ref = F.to_date(F.lit(as_of))
    d = F.col("job_posted_date")
    return fact.select(
        "job_id",
        F.datediff(ref, d.cast("date")).cast("long").alias("days_ago"),
        months_crossed(d, ref).cast("long").alias("months_ago"),
    )


def title_text(fact: DataFrame) -> DataFrame:
    """How tidy the titles of each role are: the longest one, those in capitals
    only, those with outer spaces, and how many different openings there are."""
    title = F.col("job_title")
    return fact.groupBy("job_title_short").agg(
        F.max(F.length(title)).alias("longest_title"),
        F.count_if((title == F.upper(title)) & (title != F.lower(title))).alias("in_capitals"),
        F.count_if(title != F.trim(title)).alias("padded"),
        F.count_distinct(F.lower(F.left(F.trim(title), F.lit(12)))).alias("openings"),
    )


def salary_math(fact: DataFrame) -> DataFrame:
    """How often salaries are whole thousands, by their number of digits."""
    pay = F.col("salary_year_avg")
    off = F.abs(pay - F.round(pay, -3))
    digits = (F.floor(safe_ln(pay) / F.ln(F.lit(10.0)) + 1e-9) + 1).cast("int")
    return fact.filter(pay >= 1).groupBy(digits.alias("digits")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(off == 0).alias("whole_thousands"),
        F.avg(off).alias("mean_distance"),
        F.floor(F.min(pay)).cast("long").alias("from_pay"),
        F.ceil(F.max(pay)).cast("long").alias("to_pay"),
    )


def senior_titles(fact: DataFrame) -> DataFrame:
    t = F.col("job_title")
    return fact.groupBy("job_title_short").agg(
        F.count_if(t.like(SENIOR_PREFIX)).alias("starts_with_senior"),
        F.count_if(t.ilike(SENIOR_WORD)).alias("mentions_senior"),
        F.count_if(~t.ilike(SENIOR_WORD)).alias("without_senior"),
    )


def between_postings(fact: DataFrame, lo: float, hi: float, start: str, stop: str) -> DataFrame:
    """Postings paid within [lo, hi] and posted within [start, stop]; a date
    bound on a timestamp means midnight, so the last day is mostly excluded."""
    return fact.filter(
        F.col("salary_year_avg").between(F.lit(lo), F.lit(hi))
        & F.col("job_posted_date").between(F.lit(start).cast("timestamp_ntz"), F.lit(stop).cast("timestamp_ntz"))
    ).select("job_id", "job_title", "salary_year_avg", "job_posted_date")


def monthly_lag_lead(fact: DataFrame) -> DataFrame:
    """Seasonality: each month beside the same month a year before, with the
    growth since, and beside the month that follows.  A calendar month without
    postings leaves a NULL; no other month takes its place."""
    posted = fact.filter(F.col("job_posted_date").isNotNull()).groupBy(month_start("job_posted_date").alias("month"))
    by_month = Window.orderBy(F.year("month") * 12 + F.month("month"))  # over one row per month

    def postings(months: int) -> Column:
        return F.first("postings").over(by_month.rangeBetween(months, months))

    return posted.agg(F.count(F.lit(1)).alias("postings")).select(
        "month",
        "postings",
        postings(-12).alias("year_before"),
        F.try_divide(F.col("postings") - postings(-12), postings(-12)).alias("yearly_growth"),
        postings(1).alias("following"),
    )


def pipeline_runs(lines: DataFrame) -> DataFrame:
    """Durations from 'Pipeline finished in Xs' messages: the last space-separated
    field of the message, without its unit, summed and maxed per log file.

    Non-matching lines get a NULL duration and files without runs are dropped
    after the aggregate (a filter on the parsed message would be pushed below
    the parse and run it twice)."""
    parsed = parse_log_lines(lines).select("log_file", F.col("message").alias("line"))
    last = line_fields(parsed, " ", [-1], ["_last"])
    secs = F.when(F.col("line").rlike(DURATION_MESSAGE), F.regexp_replace(F.col("_last"), "s$", "").cast("double"))
    return (
        last.select("log_file", secs.alias("secs"))
        .groupBy("log_file")
        .agg(F.count("secs").alias("runs"), F.sum("secs").alias("total_seconds"), F.max("secs").alias("max_seconds"))
        .filter(F.col("runs") > 0)
    )


# ------------------------------------------------------------------ jobs

def clean_postings(spark: SparkSession, base: str) -> DataFrame:
    """Postings with trimmed title, split location, month, year and salary band; paid ones only."""
    return cleaned_postings(_fact(spark, base))


def above_average_salary_postings(spark: SparkSession, base: str) -> DataFrame:
    """Per role: how many salaries beat the mean of all roles, and by how much."""
    return above_average(_fact(spark, base))


def role_top_paid_postings(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The three best-paid postings of every role."""
    return role_top_paid(_fact(spark, base), n)


def role_salary_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Salary quartile of each salaried posting within its role."""
    return salary_quartiles(_fact(spark, base))


def salary_share_of_role_top(spark: SparkSession, base: str) -> DataFrame:
    """Each salary beside its role's highest salary and the ratio to it."""
    return share_of_role_top(_fact(spark, base))


def role_p90_salary(spark: SparkSession, base: str, p: float = 0.9) -> DataFrame:
    """Per role, the smallest salary whose percent rank is at least 0.9."""
    return p90_by_role(_fact(spark, base), p)


def role_location_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Postings of every role in every country, with the totals of each role and country."""
    return hiring_levels(_fact(spark, base))


def role_remote_cube(spark: SparkSession, base: str) -> DataFrame:
    """Counts for every combination of role and remote flag, with subtotals."""
    return cube_counts(_fact(spark, base))


def salaried_postings_page(spark: SparkSession, base: str, page: int = 2, size: int = 10) -> DataFrame:
    """The second page of ten salaried postings, best paid first."""
    return salaried_page(_fact(spark, base), page, size)


def engineer_or_analyst_locations(spark: SparkSession, base: str, a: str = "Data Engineer", b: str = "Data Analyst") -> DataFrame:
    """Distinct locations with postings of either role (UNION)."""
    return union_locations(_fact(spark, base), a, b)


def company_posting_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every company with its number of postings, zero included."""
    return company_counts(_fact(spark, base), read_table(spark, base, "company_dim"))


def posting_age(spark: SparkSession, base: str, as_of: str = "2025-06-30") -> DataFrame:
    """Days and month boundaries between each posting date and a reference date."""
    return ages(_fact(spark, base), as_of)


def title_text_fields(spark: SparkSession, base: str) -> DataFrame:
    """Length, case, prefixes and suffix of each title, with a shortened location."""
    return title_text(_fact(spark, base))


def salary_rounding(spark: SparkSession, base: str) -> DataFrame:
    """Rounded, ceiling, floor, distance and log forms of each salary."""
    return salary_math(_fact(spark, base))


def senior_title_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per role, titles starting with 'Senior', mentioning it in any case, or not."""
    return senior_titles(_fact(spark, base))


def mid_salary_q1_postings(
    spark: SparkSession, base: str, lo: float = 100000, hi: float = 150000,
    start: str = "2024-01-01", stop: str = "2024-03-31",
) -> DataFrame:
    """Postings paid 100k-150k and posted in the first quarter of 2024."""
    return between_postings(_fact(spark, base), lo, hi, start, stop)


def monthly_lag_lead_counts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts beside those of the same month a year before and of the next month."""
    return monthly_lag_lead(_fact(spark, base))


def role_salary_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per role: count, mean and total of yearly salaries."""
    return summarize_by(_fact(spark, base), "job_title_short", "salary_year_avg")


def pipeline_durations(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: finished pipeline runs with total and longest duration."""
    return pipeline_runs(read_table(spark, base, "pipeline_logs"))


def log_lines_range(spark: SparkSession, base: str, first: int = 11, last: int = 20) -> DataFrame:
    """Lines 11 to 20 of every log file."""
    return line_slice(read_table(spark, base, "pipeline_logs"), "log_file", first, last)


def priority_snapshot_history(
    spark: SparkSession, base: str, as_of1: str = P.DEFAULT_AS_OF1, as_of2: str = P.DEFAULT_AS_OF2, out: str | None = None
) -> DataFrame:
    """Dated snapshots of the priority snapshot, before and after the config
    change.  A later run on the same ``out`` adds its dates and keeps all others."""
    root = out or new_run_dir(spark, "priority_snapshot_history")
    pipeline = P.PriorityPipeline(spark, base, f"{root}/priority")
    pipeline.seed_config()
    keep_snapshot(pipeline.initial_load(as_of1), f"{root}/history", as_of1[:10])
    pipeline.apply_config_change()
    return keep_snapshot(pipeline.refresh(as_of2, delete_missing=True), f"{root}/history", as_of2[:10])


# --------------------------- SQL definitions (DuckDB dialect), used in tests

CLEAN_POSTINGS_SQL = """
WITH paid AS (
  SELECT *, COALESCE(salary_year_avg, salary_hour_avg * 2080) AS pay, string_split(job_location, ',') AS parts FROM job_postings_fact
)
SELECT job_id, trim(regexp_replace(job_title, ' +', ' ', 'g')) AS title, trim(parts[1]) AS place,
       CASE WHEN len(parts) > 1 THEN trim(parts[-1]) END AS region, CAST(job_posted_date AS DATE) AS posted_on,
       pay AS yearly_pay, CAST(floor(pay / 25000) * 25000 AS BIGINT) AS band_from
FROM paid WHERE pay > 0
"""

ABOVE_AVERAGE_SALARY_POSTINGS_SQL = """
WITH mean AS (SELECT SUM(salary_year_avg) / COUNT(salary_year_avg) AS pay FROM job_postings_fact),
high AS (SELECT job_id, salary_year_avg - pay AS lead FROM job_postings_fact, mean WHERE salary_year_avg > pay)
SELECT job_title_short, COUNT(lead) AS above_mean, COUNT(lead) / COUNT(*) AS share_above, SUM(lead) / COUNT(lead) AS mean_lead
FROM job_postings_fact LEFT JOIN high USING (job_id) WHERE salary_year_avg IS NOT NULL GROUP BY ALL
"""

ROLE_TOP_PAID_POSTINGS_SQL = """
SELECT job_title_short, row_number() OVER (PARTITION BY job_title_short ORDER BY salary_year_avg DESC, job_id) AS place,
       job_id, job_title, salary_year_avg
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL AND job_title_short IS NOT NULL
QUALIFY place <= 3
"""

ROLE_SALARY_QUARTILES_SQL = """
SELECT job_id, job_title_short, salary_year_avg,
       CAST(NTILE(4) OVER (PARTITION BY job_title_short ORDER BY salary_year_avg, job_id) AS INTEGER) AS salary_quartile
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
"""

SALARY_SHARE_OF_ROLE_TOP_SQL = """
WITH paid AS (SELECT * FROM job_postings_fact WHERE salary_year_avg IS NOT NULL),
best AS (SELECT job_title_short AS role, max(salary_year_avg) AS top FROM paid GROUP BY 1),
holder AS (SELECT role, top, min(job_id) AS best_job_id FROM best
           JOIN paid ON role IS NOT DISTINCT FROM job_title_short AND top = salary_year_avg GROUP BY 1, 2)
SELECT job_id, job_title_short, best_job_id, top - salary_year_avg AS below_best, salary_year_avg / nullif(top, 0) AS share_of_best
FROM paid JOIN holder ON role IS NOT DISTINCT FROM job_title_short
"""

ROLE_P90_SALARY_SQL = """
WITH level AS (
  SELECT job_title_short AS role, salary_year_avg AS pay, COUNT(*) AS n FROM job_postings_fact WHERE salary_year_avg IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT role, pay, SUM(n) OVER (PARTITION BY role ORDER BY pay) - n AS lower, SUM(n) OVER (PARTITION BY role) AS everyone FROM level
)
SELECT role AS job_title_short, MIN(pay) AS p90_salary FROM placed
WHERE everyone > 1 AND 10 * lower >= 9 * (everyone - 1) GROUP BY role
"""

ROLE_LOCATION_GROUPING_SETS_SQL = """
WITH known AS (
  SELECT job_title_short AS role, job_country AS country, CAST(COALESCE(job_work_from_home, FALSE) AS BIGINT) AS home
  FROM job_postings_fact WHERE job_title_short IS NOT NULL AND job_country IS NOT NULL
), pair AS (SELECT role, country, COUNT(*) AS postings, CAST(SUM(home) AS BIGINT) AS remote FROM known GROUP BY role, country)
SELECT role AS job_title_short, country AS job_country, postings, remote FROM pair
UNION ALL SELECT role, NULL, CAST(SUM(postings) AS BIGINT), CAST(SUM(remote) AS BIGINT) FROM pair GROUP BY role
UNION ALL SELECT NULL, country, CAST(SUM(postings) AS BIGINT), CAST(SUM(remote) AS BIGINT) FROM pair GROUP BY country
"""

ROLE_REMOTE_CUBE_SQL = """
SELECT job_title_short, job_work_from_home, CAST(GROUPING(job_title_short, job_work_from_home) AS INTEGER) AS grouping_id,
       COUNT(*) AS job_count
FROM job_postings_fact GROUP BY CUBE (job_title_short, job_work_from_home)
"""

SALARIED_POSTINGS_PAGE_SQL = """
SELECT job_id, job_title, salary_year_avg FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
ORDER BY salary_year_avg DESC, job_id LIMIT 10 OFFSET 10
"""

ENGINEER_OR_ANALYST_LOCATIONS_SQL = """
SELECT job_location FROM job_postings_fact WHERE job_title_short = 'Data Engineer'
UNION
SELECT job_location FROM job_postings_fact WHERE job_title_short = 'Data Analyst'
"""

COMPANY_POSTING_COUNTS_SQL = """
SELECT c.company_id, c.name AS company_name, COALESCE(p.n, 0) AS posting_count
FROM (SELECT company_id, COUNT(*) AS n FROM job_postings_fact GROUP BY company_id) p
RIGHT JOIN company_dim c ON p.company_id = c.company_id
"""

POSTING_AGE_SQL = """
SELECT job_id, date_diff('day', CAST(job_posted_date AS DATE), DATE '2025-06-30') AS days_ago,
       date_diff('month', CAST(job_posted_date AS DATE), DATE '2025-06-30') AS months_ago
FROM job_postings_fact
"""

TITLE_TEXT_FIELDS_SQL = """
SELECT job_title_short, CAST(max(length(job_title)) AS INTEGER) AS longest_title,
       COUNT(*) FILTER (WHERE job_title = upper(job_title) AND job_title <> lower(job_title)) AS in_capitals,
       COUNT(*) FILTER (WHERE job_title <> trim(job_title)) AS padded,
       COUNT(DISTINCT lower(left(trim(job_title), 12))) AS openings
FROM job_postings_fact GROUP BY 1
"""

SALARY_ROUNDING_SQL = """
SELECT CAST(length(CAST(CAST(floor(salary_year_avg) AS BIGINT) AS VARCHAR)) AS INTEGER) AS digits, COUNT(*) AS postings,
       COUNT(*) FILTER (WHERE salary_year_avg % 1000 = 0) AS whole_thousands,
       avg(least(salary_year_avg % 1000, 1000 - salary_year_avg % 1000)) AS mean_distance,
       CAST(floor(min(salary_year_avg)) AS BIGINT) AS from_pay, CAST(ceil(max(salary_year_avg)) AS BIGINT) AS to_pay
FROM job_postings_fact WHERE salary_year_avg >= 1 GROUP BY 1
"""

SENIOR_TITLE_COUNTS_SQL = """
SELECT job_title_short,
       COUNT(*) FILTER (WHERE job_title LIKE 'Senior%') AS starts_with_senior,
       COUNT(*) FILTER (WHERE job_title ILIKE '%senior%') AS mentions_senior,
       COUNT(*) FILTER (WHERE job_title NOT ILIKE '%senior%') AS without_senior
FROM job_postings_fact GROUP BY job_title_short
"""

MID_SALARY_Q1_POSTINGS_SQL = """
SELECT job_id, job_title, salary_year_avg, job_posted_date FROM job_postings_fact
WHERE salary_year_avg BETWEEN 100000 AND 150000
  AND job_posted_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""

MONTHLY_LAG_LEAD_COUNTS_SQL = """
WITH counted AS (
  SELECT CAST(date_trunc('month', job_posted_date) AS DATE) AS month, COUNT(*) AS postings
  FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1
)
SELECT c.month, c.postings, b.postings AS year_before, (c.postings - b.postings) / b.postings AS yearly_growth, f.postings AS following
FROM counted c LEFT JOIN counted b ON b.month + INTERVAL 1 YEAR = c.month LEFT JOIN counted f ON f.month = c.month + INTERVAL 1 MONTH
"""

ROLE_SALARY_SUMMARY_SQL = """
SELECT job_title_short, COUNT(salary_year_avg) AS salary_year_avg_count, AVG(salary_year_avg) AS salary_year_avg_avg,
       COALESCE(SUM(salary_year_avg), 0) AS salary_year_avg_total
FROM job_postings_fact WHERE job_title_short IS NOT NULL GROUP BY job_title_short
"""

PIPELINE_DURATIONS_SQL = r"""
WITH l AS (SELECT log_file, regexp_replace(line, '\r$', '') AS line FROM pipeline_logs),
m AS (
  SELECT log_file,
    CASE WHEN regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$')
         THEN regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] +\[([A-Za-z]+)\] +(.*)$', 3)
         WHEN log_file LIKE '%.jsonl' AND json_valid(line) THEN json_extract_string(line, '$.message') END AS message
  FROM l
), d AS (
  SELECT log_file, CAST(regexp_extract(message, '([0-9.]+)s$', 1) AS DOUBLE) AS secs FROM m
  WHERE regexp_matches(message, '^Pipeline finished in [0-9.]+s$')
)
SELECT log_file, COUNT(*) AS runs, SUM(secs) AS total_seconds, MAX(secs) AS max_seconds FROM d GROUP BY log_file
"""

LOG_LINES_RANGE_SQL = """
SELECT log_file, line_no, line FROM pipeline_logs WHERE line_no > 0 AND line_no >= 11 AND line_no <= 20
"""

PRIORITY_SNAPSHOT_HISTORY_SQL = f"""
SELECT *, DATE '2025-07-01' AS snapshot_date FROM ({P.PRIORITY_SNAPSHOT_LOAD_SQL})
UNION ALL
SELECT *, DATE '2025-07-02' AS snapshot_date FROM ({P.PRIORITY_CONFIG_REFRESH_SQL})
"""
