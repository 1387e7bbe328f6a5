"""Skill demand and pay rankings over the job-postings star.

The star is joined bridge -> skills (the skill dimension also drops
unnamed skills early) -> postings filtered first
on role, remote flag and salary so the filters reach the Parquet scan.  All
rankings aggregate per skill with partial aggregation before the shuffle;
medians are exact, and no task holds all salaries of a skill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import month_start
from hiremart.functions.scalars import round_half_away, safe_ln
from hiremart.operators.medians import exact_median
from hiremart.operators.merge import update_from
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import Star, load_star, read_table

DEFAULT_ROLE = "Data Engineer"


def skill_rows(
    star: Star,
    role: str | None = DEFAULT_ROLE,
    remote: bool = False,
    salaried: bool = False,
    dated: bool = False,
) -> DataFrame:
    """One row per (posting, named skill) pair of the filtered postings.

    Columns: ``skills``, ``skill_type``, ``skill_id`` and the posting columns
    the rankings use.  Bridge pairs without a posting or skill drop out.
    """
    fact = star.fact
    if role is not None:
        fact = fact.filter(F.col("job_title_short") == F.lit(role))
    if remote:
        fact = fact.filter(F.col("job_work_from_home") == F.lit(True))
    if salaried:
        fact = fact.filter(F.col("salary_year_avg").isNotNull())
    if dated:
        fact = fact.filter(F.col("job_posted_date").isNotNull())
    fact = fact.select(
        "job_id", "company_id", "job_title_short", "job_posted_date", "job_work_from_home",
        "job_health_insurance", "job_no_degree_mention", "salary_year_avg",
    )
    skills = (
        star.skills.filter(F.col("skills").isNotNull()).select(
            "skill_id", "skills", F.col("type").alias("skill_type")
        )
    )
    named_pairs = star.bridge.join(skills, "skill_id")
    return named_pairs.join(fact, "job_id")


def demanded_skills(star: Star, role: str = DEFAULT_ROLE, remote: bool = True, k: int = 10) -> DataFrame:
    rows = skill_rows(star, role, remote)
    return (
        rows.groupBy("skills")
        .agg(F.count(F.lit(1)).alias("demand_count"))
        .orderBy(F.col("demand_count").desc(), F.col("skills").asc())
        .limit(k)
    )


def skills_with_median(rows: DataFrame, name: str, *aggregates: Column) -> DataFrame:
    """Per skill the exact median salary and ``aggregates``.  The rows are written once."""
    rows = stage(rows.select("skills", "company_id", "salary_year_avg"), new_run_dir(rows.sparkSession, name))
    return rows.groupBy("skills").agg(*aggregates).join(exact_median(rows, ["skills"], "salary_year_avg"), "skills", "left")


def paying_skills(
    star: Star, role: str = DEFAULT_ROLE, remote: bool = True, min_count: int = 100, k: int = 25
) -> DataFrame:
    rows = skills_with_median(skill_rows(star, role, remote), "skill-pay", F.count(F.lit(1)).alias("skill_count"))
    return (
        rows.filter(F.col("skill_count") >= min_count)
        .select("skills", F.round("median", 0).alias("median_salary"), "skill_count")
        .orderBy(F.col("median_salary").desc_nulls_last(), F.col("skills").asc())
        .limit(k)
    )


def scored_skills(
    star: Star, role: str = DEFAULT_ROLE, remote: bool = True, min_count: int = 100, k: int = 25
) -> DataFrame:
    rows = skill_rows(star, role, remote, salaried=True)
    scored = skills_with_median(rows, "skill-scores", F.count(F.lit(1)).alias("demand_count"))
    return (
        scored.filter(F.col("demand_count") >= min_count)
        .select(
            "skills",
            F.round("median", 0).alias("median_salary"),
            "demand_count",
            F.round(safe_ln("demand_count"), 0).alias("ln_demand_count"),
            round_half_away(F.col("median") * safe_ln("demand_count") / F.lit(1000000.0), 2).alias("optimal_score"),
        )
        .orderBy(F.col("optimal_score").desc_nulls_last(), F.col("skills").asc())
        .limit(k)
    )


def demand_vs_pay(star: Star, role: str = DEFAULT_ROLE, min_count: int = 100, k: int = 15) -> DataFrame:
    """Demand over all postings and mean pay over salaried ones, in one aggregate."""
    rows = skill_rows(star, role)
    return (
        rows.groupBy(F.col("skills").alias("skill_name"))
        .agg(
            F.count(F.lit(1)).alias("demand_count"),
            F.round(F.avg("salary_year_avg"), 0).alias("avg_salary"),
        )
        .filter(F.col("avg_salary").isNotNull() & (F.col("demand_count") >= min_count))
        .orderBy(F.col("avg_salary").desc(), F.col("skill_name").asc())
        .limit(k)
    )


def trending_skills(star: Star, role: str = DEFAULT_ROLE, k: int = 5) -> DataFrame:
    """Monthly top-k skills with the change against each skill's previous
    observed month.  Windows run over the (month, skill) aggregate, whose size
    is months x skills, never over posting rows."""
    rows = skill_rows(star, role, salaried=True, dated=True)
    monthly = rows.groupBy(month_start("job_posted_date").alias("month"), F.col("skills").alias("skill_name")).agg(
        F.count(F.lit(1)).alias("demand_count"),
        F.round(F.avg("salary_year_avg"), 0).alias("avg_salary"),
    )
    by_month = Window.partitionBy("month").orderBy(F.col("demand_count").desc(), F.col("skill_name").asc())
    by_skill = Window.partitionBy("skill_name").orderBy("month")
    change = F.col("demand_count") - F.lag("demand_count").over(by_skill)
    ranked = monthly.select(
        "month", "skill_name", "demand_count", "avg_salary",
        F.row_number().over(by_month).alias("skill_rank"),
        change.alias("demand_change"),
    )
    trend = (
        F.when(F.col("demand_change").isNull(), F.lit("N/A"))
        .when(F.col("demand_change") > 0, F.lit("Growing"))
        .when(F.col("demand_change") < 0, F.lit("Declining"))
        .otherwise(F.lit("Stable"))
    )
    return ranked.filter(F.col("skill_rank") <= k).withColumn("trend", trend)


def approx_median_pay(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per skill over salaried postings: exact count, approximate median.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a skill holding a third of all rows costs no more
    memory than a small one.
    """
    rows = skill_rows(star, role=None, salaried=True)
    return rows.groupBy("skills").agg(
        F.count(F.lit(1)).alias("posting_count"),
        F.percentile_approx("salary_year_avg", 0.5, accuracy).alias("approx_median"),
    )


def skill_summary(star: Star, min_count: int = 50) -> DataFrame:
    summary = skills_with_median(
        skill_rows(star, role=None, salaried=True), "skill-summary",
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("company_id").alias("company_count"),
        round_half_away(F.avg("salary_year_avg"), 2).alias("avg_salary"),
        F.min("salary_year_avg").alias("min_salary"),
        F.max("salary_year_avg").alias("max_salary"),
    )
    return summary.filter(F.col("job_count") >= min_count).select(
        F.col("skills").alias("skill"), "job_count", "company_count", "avg_salary", F.col("median").alias("median_salary"), "min_salary", "max_salary"
    )


def skill_demand_counts(skills: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each skill with the number of bridge rows naming it (0 when none).

    The bridge is aggregated to one row per skill id before it meets the
    dimension, so the join moves one row per skill, not per pair.
    """
    counts = bridge.groupBy("skill_id").agg(F.count(F.lit(1)).alias("n"))
    target = skills.withColumn("demand_count", F.lit(0).cast("long"))
    return update_from(target, counts, ["skill_id"], {"demand_count": "n"}, defaults={"demand_count": F.lit(0).cast("long")})


def learning_path(rows: DataFrame, k: int) -> DataFrame:
    """The order in which to learn skills, so that each opens the most further postings.

    ``rows`` has a ``job_id`` and one of its ``skills``.  Postings with the same
    skills are counted together once; a step then looks for the skill that is the
    only one missing from most of them.  Ties go to the skill named more often,
    then to the smaller name.
    """
    spark = rows.sparkSession
    sets = rows.groupBy("job_id").agg(F.array_sort(F.collect_set("skills")).alias("needs")).groupBy("needs").agg(F.count(F.lit(1)).alias("n"))
    sets = stage(sets, new_run_dir(spark, "skill-sets"))
    named = stage(sets.select(F.explode("needs").alias("skills"), "n").groupBy("skills").agg(F.sum("n").alias("named")), new_run_dir(spark, "skill-names"))
    path: list[tuple[int, str, int, int]] = []
    while len(path) < k:
        learned = [skill for _, skill, _, _ in path]
        missing = F.array_except("needs", F.array(*map(F.lit, learned)).cast("array<string>"))
        opened = sets.select(missing.alias("missing"), "n").filter(F.size("missing") == 1)
        opened = opened.groupBy(F.col("missing")[0].alias("skills")).agg(F.sum("n").alias("opened"))
        left = named.filter(~F.col("skills").isin(learned)).join(opened, "skills", "left").fillna(0, ["opened"])
        best = left.orderBy(F.desc("opened"), F.desc("named"), "skills").first()
        if best is None:
            break
        path.append((len(path) + 1, best["skills"], best["opened"], best["opened"] + (path[-1][3] if path else 0)))
    return spark.createDataFrame(path, "step int, skills string, new_postings long, open_postings long")


# ---------------------------------------------------------------- jobs

def top_demanded_skills(spark: SparkSession, base: str, role: str = DEFAULT_ROLE, remote: bool = True, k: int = 10) -> DataFrame:
    """Skills most often required by postings of one role: top k by postings."""
    return demanded_skills(load_star(spark, base), role, remote, k)


def highest_paying_skills(
    spark: SparkSession, base: str, role: str = DEFAULT_ROLE, remote: bool = True, min_count: int = 100, k: int = 25
) -> DataFrame:
    """Skills of one role with the highest median yearly pay."""
    return paying_skills(load_star(spark, base), role, remote, min_count, k)


def optimal_skills(
    spark: SparkSession, base: str, role: str = DEFAULT_ROLE, remote: bool = True, min_count: int = 100, k: int = 25
) -> DataFrame:
    """Skills scored by median pay times the log of demand over salaried postings."""
    return scored_skills(load_star(spark, base), role, remote, min_count, k)


def skill_demand_vs_pay(spark: SparkSession, base: str, role: str = DEFAULT_ROLE, min_count: int = 100, k: int = 15) -> DataFrame:
    """Per skill of one role: demand over all postings beside mean pay."""
    return demand_vs_pay(load_star(spark, base), role, min_count, k)


def skill_trends(spark: SparkSession, base: str, role: str = DEFAULT_ROLE, k: int = 5) -> DataFrame:
    """Monthly top skills of one role with a Growing/Declining/Stable label."""
    return trending_skills(load_star(spark, base), role, k)


def approx_skill_median_pay(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median yearly pay per skill with a bounded rank error."""
    return approx_median_pay(load_star(spark, base))


def skill_learning_path(spark: SparkSession, base: str, role: str = DEFAULT_ROLE, k: int = 10) -> DataFrame:
    """Which skills to learn for a role, in which order, to open the most postings at each step."""
    return learning_path(skill_rows(load_star(spark, base), role).select("job_id", "skills"), k)


def skill_summary_mart(spark: SparkSession, base: str, min_count: int = 50) -> DataFrame:
    """Per skill over salaried postings: counts and salary statistics."""
    return skill_summary(load_star(spark, base), min_count)


def skill_demand_count_update(spark: SparkSession, base: str) -> DataFrame:
    """Skills dimension updated with the number of postings requiring each skill."""
    return skill_demand_counts(read_table(spark, base, "skills_dim"), read_table(spark, base, "skills_job_dim"))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

_SKILL_JOIN = """
FROM skills_job_dim b
JOIN job_postings_fact f ON f.job_id = b.job_id
JOIN skills_dim s ON s.skill_id = b.skill_id
"""

TOP_DEMANDED_SKILLS_SQL = f"""
SELECT s.skills, COUNT(*) AS demand_count
{_SKILL_JOIN}
WHERE f.job_title_short = 'Data Engineer' AND f.job_work_from_home = TRUE AND s.skills IS NOT NULL
GROUP BY s.skills
ORDER BY demand_count DESC, s.skills ASC
LIMIT 10
"""

HIGHEST_PAYING_SKILLS_SQL = f"""
SELECT s.skills, ROUND(MEDIAN(f.salary_year_avg), 0) AS median_salary, COUNT(*) AS skill_count
{_SKILL_JOIN}
WHERE f.job_title_short = 'Data Engineer' AND f.job_work_from_home = TRUE AND s.skills IS NOT NULL
GROUP BY s.skills
HAVING COUNT(*) >= 100
ORDER BY median_salary DESC NULLS LAST, s.skills ASC
LIMIT 25
"""

OPTIMAL_SKILLS_SQL = f"""
SELECT s.skills,
       ROUND(MEDIAN(f.salary_year_avg), 0) AS median_salary,
       COUNT(*) AS demand_count,
       ROUND(LN(COUNT(*)), 0) AS ln_demand_count,
       ROUND(MEDIAN(f.salary_year_avg) * LN(COUNT(*)) / 1000000.0 * 100.0, 0) / 100.0 AS optimal_score
{_SKILL_JOIN}
WHERE f.job_title_short = 'Data Engineer' AND f.job_work_from_home = TRUE
  AND f.salary_year_avg IS NOT NULL AND s.skills IS NOT NULL
GROUP BY s.skills
HAVING COUNT(*) >= 100
ORDER BY optimal_score DESC, s.skills ASC
LIMIT 25
"""

SKILL_DEMAND_VS_PAY_SQL = f"""
SELECT s.skills AS skill_name, COUNT(*) AS demand_count, ROUND(AVG(f.salary_year_avg), 0) AS avg_salary
{_SKILL_JOIN}
WHERE f.job_title_short = 'Data Engineer' AND s.skills IS NOT NULL
GROUP BY s.skills
HAVING AVG(f.salary_year_avg) IS NOT NULL AND COUNT(*) >= 100
ORDER BY avg_salary DESC, skill_name ASC
LIMIT 15
"""

SKILL_TRENDS_SQL = f"""
WITH monthly AS (
  SELECT CAST(date_trunc('month', f.job_posted_date) AS DATE) AS month, s.skills AS skill_name,
         COUNT(*) AS demand_count, ROUND(AVG(f.salary_year_avg), 0) AS avg_salary
  {_SKILL_JOIN}
  WHERE f.job_title_short = 'Data Engineer' AND f.salary_year_avg IS NOT NULL
    AND f.job_posted_date IS NOT NULL AND s.skills IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY demand_count DESC, skill_name) AS INTEGER) AS skill_rank,
         demand_count - LAG(demand_count) OVER (PARTITION BY skill_name ORDER BY month) AS demand_change
  FROM monthly
)
SELECT month, skill_name, demand_count, avg_salary, skill_rank, demand_change,
       CASE WHEN demand_change IS NULL THEN 'N/A' WHEN demand_change > 0 THEN 'Growing'
            WHEN demand_change < 0 THEN 'Declining' ELSE 'Stable' END AS trend
FROM ranked WHERE skill_rank <= 5
"""

SKILL_SUMMARY_MART_SQL = f"""
SELECT s.skills AS skill, COUNT(*) AS job_count, COUNT(DISTINCT f.company_id) AS company_count,
       ROUND(AVG(f.salary_year_avg) * 100.0, 0) / 100.0 AS avg_salary,
       MEDIAN(f.salary_year_avg) AS median_salary, MIN(f.salary_year_avg) AS min_salary,
       MAX(f.salary_year_avg) AS max_salary
{_SKILL_JOIN}
WHERE f.salary_year_avg IS NOT NULL AND s.skills IS NOT NULL
GROUP BY s.skills
HAVING COUNT(*) >= 50
"""

SKILL_DEMAND_COUNT_UPDATE_SQL = """
SELECT d.skill_id, d.skills, d.type, COALESCE(c.n, 0) AS demand_count
FROM skills_dim d
LEFT JOIN (SELECT skill_id, COUNT(*) AS n FROM skills_job_dim GROUP BY skill_id) c ON c.skill_id = d.skill_id
"""
