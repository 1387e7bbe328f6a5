"""Reading signals from postings and runs: trends, spikes, histories, affinities."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import month_start
from hiremart.functions.scalars import round_half_away
from hiremart.operators.storage import TableStore, stage
from hiremart.operators.windows import partition_stats
from hiremart.plans.logs import LOAD_MESSAGE, parse_log_lines
from hiremart.session import new_run_dir
from hiremart.sources.schemas import FACT_COLUMNS
from hiremart.sources.tables import load_star, read_table

log = logging.getLogger(__name__)


def smoothed_months(fact: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Monthly postings per role outside ``excluded``, with the mean over the
    previous, this and the next month that the role has."""
    role = F.col("job_title_short")
    others = fact.filter(role.isNotNull() & ~role.isin(*excluded) & F.col("job_posted_date").isNotNull())
    monthly = others.groupBy(role, month_start("job_posted_date").alias("month")).agg(F.count(F.lit(1)).alias("posting_count"))
    near = Window.partitionBy("job_title_short").orderBy("month").rowsBetween(-1, 1)
    return monthly.withColumn("smoothed_count", F.avg("posting_count").over(near))


def run_report(lines: DataFrame) -> DataFrame:
    """One row per log file: span, rows loaded, warnings and errors.

    A line counts as parsed when it gives a time and a level.
    """
    parsed = F.col("ts").isNotNull() & F.col("level").isNotNull()
    loaded = F.when(F.col("message").rlike(LOAD_MESSAGE), F.regexp_extract("message", LOAD_MESSAGE, 1).cast("long"))
    report = parse_log_lines(lines).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~parsed).alias("unparsed_count"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("finished_at"),
        F.coalesce(F.sum(loaded), F.lit(0)).alias("rows_loaded"),
        F.count_if(parsed & (F.col("level") == "WARN")).alias("warn_count"),
        F.count_if(parsed & (F.col("level") == "ERROR")).alias("error_count"),
    )
    seconds = F.timestamp_diff("SECOND", "started_at", "finished_at")
    return report.select(
        "log_file", "line_count", "unparsed_count", "started_at", "finished_at", seconds.alias("duration_seconds"),
        "rows_loaded", "warn_count", "error_count",
    )


def version_history(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Every different state of a posting in order, with the time it was valid.

    The fact's row is the oldest state.  A state equal to the one before it is
    no new version; one that returns later is.
    """
    state = F.struct(*[c for c in FACT_COLUMNS if c != "job_id"])
    feed = updates.dropDuplicates(["job_id", "extracted_at"]).select(*FACT_COLUMNS, F.col("extracted_at").alias("valid_from"))
    states = fact.select(*FACT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from")).unionByName(feed)
    by_time = Window.partitionBy("job_id").orderBy(F.col("valid_from").asc_nulls_first())
    states = states.withColumns({"_n": F.row_number().over(by_time), "_before": F.lag(state).over(by_time)})
    versions = states.filter((F.col("_n") == 1) | ~F.col("_before").eqNullSafe(state))
    following = F.lead("valid_from").over(by_time)  # only a posting's first version has no start
    return versions.select(
        "job_id", F.row_number().over(by_time).alias("version_no"), *[c for c in FACT_COLUMNS if c != "job_id"],
        "valid_from", following.alias("valid_to"), following.isNull().alias("is_current"),
    )


def role_spikes(fact: DataFrame, roles: DataFrame, window: int, factor: float) -> DataFrame:
    """Daily postings of the configured roles beside the mean of the ``window``
    days before; days without postings count as zero."""
    daily = fact.filter("job_posted_date IS NOT NULL").groupBy(
        F.col("job_title_short").alias("role_name"), F.to_date("job_posted_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("posting_count"))
    daily = daily.join(roles, "role_name").withColumn("_day", F.unix_date("day"))
    role = Window.partitionBy("role_id")
    before = role.orderBy("_day").rangeBetween(-window, -1)
    earlier = F.coalesce(F.sum("posting_count").over(before), F.lit(0)) / F.lit(float(window))
    known = F.col("_day") - F.min("_day").over(role) >= window
    usual = daily.withColumn("usual_count", F.when(known, earlier))
    spike = F.coalesce(F.col("posting_count") > F.lit(factor) * F.col("usual_count"), F.lit(False))
    return usual.select("role_id", "role_name", "priority_lvl", "day", "posting_count", "usual_count", spike.alias("is_spike"))


def skills_together(bridge: DataFrame) -> DataFrame:
    """Postings per pair of skills ``a <= b``; a pair of one skill counts that skill.

    A posting's skills are gathered once; pairs are counted before they are
    shuffled, so at most one row per pair leaves a task.
    """
    sets = bridge.groupBy("job_id").agg(F.collect_set("skill_id").alias("ids"))
    firsts = sets.select(F.explode("ids").alias("a"), "ids")
    pairs = firsts.select("a", F.explode(F.expr("filter(ids, x -> x >= a)")).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ jobs

def other_roles_trend(
    spark: SparkSession, base: str, excluded: Sequence[str] = ("Data Engineer", "Data Scientist")
) -> DataFrame:
    """Monthly postings of the roles outside a list, smoothed over neighbouring months."""
    return smoothed_months(read_table(spark, base, "job_postings_fact"), excluded)


def pipeline_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Start, end, duration, rows loaded, warnings and errors of every log file."""
    return run_report(read_table(spark, base, "pipeline_logs"))


def posting_headlines(spark: SparkSession, base: str) -> DataFrame:
    """Role, company and place of each posting in one text, missing parts left out."""
    company = read_table(spark, base, "company_dim").select("company_id", "name")
    postings = read_table(spark, base, "job_postings_fact").join(company, "company_id", "left")
    return postings.select("job_id", F.concat_ws(" | ", "job_title_short", "name", "job_location").alias("headline"))


def posting_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Each version of every posting with the time from which and until which it was valid."""
    return version_history(read_table(spark, base, "job_postings_fact"), read_table(spark, base, "posting_updates"))


def priority_role_spikes(
    spark: SparkSession, base: str, window: int = 28, factor: float = 2.0, out: str | None = None
) -> DataFrame:
    """Daily postings of priority roles against the weeks before.  Days far above
    them are written to an alert table and logged."""
    store = TableStore(spark, out or new_run_dir(spark, "priority_role_spikes"))
    fact, roles = read_table(spark, base, "job_postings_fact"), read_table(spark, base, "priority_roles")
    days = store.replace("monitor", "role_days", role_spikes(fact, roles, window, factor))
    alerts = store.replace("monitor", "role_alerts", days.filter("is_spike"))
    log.warning("%d days on which a priority role had far more postings than usual", alerts.count())
    return days


def salary_beside_role_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each yearly salary beside its role's count, mean, lowest and highest pay."""
    paid = read_table(spark, base, "job_postings_fact").filter("salary_year_avg IS NOT NULL")
    stats = partition_stats(paid.select("job_id", "job_title_short", "salary_year_avg"), ["job_title_short"], "salary_year_avg")
    return stats.select(
        "job_id", "job_title_short", "salary_year_avg", F.col("group_count").alias("role_count"),
        F.col("group_avg").alias("role_avg_salary"), F.col("group_min").alias("role_min_salary"),
        F.col("group_max").alias("role_max_salary"), round_half_away("pct_of_avg", 1).alias("pct_of_avg"),
    )


def skill_pair_affinity(spark: SparkSession, base: str) -> DataFrame:
    """For every pair of skills, the postings that name both and their lift over chance."""
    star = load_star(spark, base)
    named = star.skills.filter("skills IS NOT NULL").select("skill_id", "skills")
    used = star.bridge.join(named.select("skill_id"), "skill_id", "left_semi").join(star.fact.select("job_id"), "job_id", "left_semi")
    counts = stage(skills_together(used), new_run_dir(spark, "skill_pairs"))
    single = counts.filter("a = b").join(named, F.col("a") == F.col("skill_id"))
    first = single.select("a", F.col("n").alias("count_a"), F.col("skills").alias("skill_a"))
    second = single.select("b", F.col("n").alias("count_b"), F.col("skills").alias("skill_b"))
    total = star.fact.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("n") * total / (F.col("count_a").cast("double") * F.col("count_b"))
    return counts.filter("a < b").join(first, "a").join(second, "b").select(
        F.col("a").alias("skill_id_a"), F.col("b").alias("skill_id_b"), "skill_a", "skill_b",
        F.col("n").alias("pair_count"), lift.alias("lift"),
    )


# --------------------------- SQL definitions (DuckDB dialect), used in tests

OTHER_ROLES_TREND_SQL = """
SELECT job_title_short, CAST(date_trunc('month', job_posted_date) AS DATE) AS month, COUNT(*) AS posting_count,
       AVG(COUNT(*)) OVER (PARTITION BY job_title_short ORDER BY CAST(date_trunc('month', job_posted_date) AS DATE)
                           ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed_count
FROM job_postings_fact
WHERE job_title_short NOT IN ('Data Engineer', 'Data Scientist') AND job_posted_date IS NOT NULL GROUP BY 1, 2
"""

POSTING_HEADLINES_SQL = """
SELECT job_id, concat_ws(' | ', job_title_short, name, job_location) AS headline
FROM job_postings_fact LEFT JOIN company_dim USING (company_id)
"""

PRIORITY_ROLE_SPIKES_SQL = """
WITH d AS (
  SELECT role_id, role_name, priority_lvl, CAST(job_posted_date AS DATE) AS day, COUNT(*) AS posting_count
  FROM priority_roles JOIN job_postings_fact ON job_title_short = role_name
  WHERE job_posted_date IS NOT NULL GROUP BY ALL
), u AS (
  SELECT *, CASE WHEN day - (SELECT MIN(day) FROM d f WHERE f.role_id = d.role_id) >= 28 THEN
    (SELECT COALESCE(SUM(posting_count), 0) FROM d e WHERE e.role_id = d.role_id AND e.day >= d.day - 28 AND e.day < d.day)
    / 28.0 END AS usual_count
  FROM d
)
SELECT *, COALESCE(posting_count > 2 * usual_count, FALSE) AS is_spike FROM u
"""

SALARY_BESIDE_ROLE_STATS_SQL = """
SELECT job_id, job_title_short, salary_year_avg, COUNT(*) OVER r AS role_count, AVG(salary_year_avg) OVER r AS role_avg_salary,
       MIN(salary_year_avg) OVER r AS role_min_salary, MAX(salary_year_avg) OVER r AS role_max_salary,
       round(100 * salary_year_avg / nullif(AVG(salary_year_avg) OVER r, 0), 1) AS pct_of_avg
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL WINDOW r AS (PARTITION BY job_title_short)
"""

SKILL_PAIR_AFFINITY_SQL = """
WITH u AS (
  SELECT DISTINCT b.job_id, s.skill_id, s.skills FROM skills_job_dim b JOIN skills_dim s USING (skill_id)
  WHERE s.skills IS NOT NULL AND b.job_id IN (SELECT job_id FROM job_postings_fact)
), c AS (SELECT skill_id, COUNT(*) AS n FROM u GROUP BY 1), p AS (
  SELECT x.skill_id AS skill_id_a, y.skill_id AS skill_id_b, x.skills AS skill_a, y.skills AS skill_b, COUNT(*) AS pair_count
  FROM u x JOIN u y ON x.job_id = y.job_id AND x.skill_id < y.skill_id GROUP BY ALL
)
SELECT p.*, CAST(pair_count AS DOUBLE) * (SELECT COUNT(*) FROM job_postings_fact) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.skill_id = skill_id_a JOIN c b ON b.skill_id = skill_id_b
"""
