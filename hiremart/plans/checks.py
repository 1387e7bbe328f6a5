"""Quality checks of the star, the flat extract and the update feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators import quality as Q
from hiremart.operators.storage import TableStore
from hiremart.plans.upkeep import latest_postings
from hiremart.session import new_run_dir
from hiremart.sources.schemas import FACT_COLUMNS
from hiremart.sources.tables import Star, load_star, read_table

log = logging.getLogger(__name__)

GATE_COLUMNS = ["job_id", "company_id", "job_title_short", "job_posted_date", "job_country"]


def star_orphans(star: Star) -> DataFrame:
    return Q.orphan_report(
        {
            "job_postings_fact.company_id": (star.fact, "company_id", star.company, "company_id"),
            "skills_job_dim.job_id": (star.bridge, "job_id", star.fact, "job_id"),
            "skills_job_dim.skill_id": (star.bridge, "skill_id", star.skills, "skill_id"),
        }
    )


def fact_constraints(fact: DataFrame, company: DataFrame) -> DataFrame:
    return Q.constraint_report(
        fact,
        not_null=["job_id"],
        unique=["job_id"],
        checks={"salary_year_positive": F.col("salary_year_avg") <= 0, "posted_date_not_null": F.col("job_posted_date").isNull()},
        foreign_keys={"company_id_fk": ("company_id", company, "company_id")},
    )


def star_join_steps(star: Star) -> DataFrame:
    """Rows after each inner join along the star, without joining any rows.

    A posting meets as many rows as the other tables have for its keys, so the
    numbers of rows per key are multiplied and summed up.
    """
    one = F.count(F.lit(1))
    skills = star.skills.groupBy("skill_id").agg(one.alias("named"))
    pairs = star.bridge.groupBy("job_id", "skill_id").agg(one.alias("n")).join(skills, "skill_id", "left")
    pairs = pairs.groupBy("job_id").agg(F.sum("n").alias("pairs"), F.sum(F.col("n") * F.col("named")).alias("named"))
    companies = star.company.groupBy("company_id").agg(one.alias("companies"))
    # Postings of one company meet the same number of rows; they are summed up first.
    jobs = star.fact.select("job_id", "company_id").join(pairs, "job_id", "left").groupBy("company_id")
    jobs = jobs.agg(one.alias("fact"), F.sum("pairs").alias("pairs"), F.sum("named").alias("named")).join(companies, "company_id", "left")
    steps = {
        "fact": F.col("fact"), "fact_bridge": F.col("pairs"), "fact_bridge_skills": F.col("named"),
        "fact_bridge_skills_company": F.col("named") * F.col("companies"),
    }
    sums = jobs.agg(*(F.coalesce(F.sum(rows), F.lit(0)).alias(step) for step, rows in steps.items()))
    return sums.unpivot([], list(steps), "step", "row_count")


def fact_vs_updates(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows differing between the fact and the feed, for postings in both."""
    ids_u = updates.select("job_id").distinct()
    ids_f = fact.select("job_id").distinct()
    a = fact.join(ids_u, "job_id", "left_semi").select(*FACT_COLUMNS)
    b = updates.join(ids_f, "job_id", "left_semi").select(*FACT_COLUMNS)
    return Q.table_diff(a, b, "side", ("fact", "update"))


def reconciliation(target: DataFrame, fact: DataFrame, updates: DataFrame, lo: str, hi: str) -> DataFrame:
    keys = fact.select("job_id").union(updates.select("job_id")).distinct()
    expected = keys.agg(F.count(F.lit(1)).alias("k"))
    day = F.to_date("job_posted_date")
    wide = target.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("job_id").isNull()).alias("null_ids"),
        F.count_if(F.coalesce((F.col("salary_year_avg") < 0) | (F.col("salary_hour_avg") < 0), F.lit(False))).alias("neg"),
        F.count_if(F.coalesce((day < F.to_date(F.lit(lo))) | (day > F.to_date(F.lit(hi))), F.lit(False))).alias("out"),
    ).select("*", expected.scalar().alias("k"))
    items = F.array(
        F.struct(F.lit("row_count").alias("check_name"), F.greatest(F.col("k") - F.col("rows"), F.lit(0)).alias("failing")),
        F.struct(F.lit("job_id_not_null").alias("check_name"), F.col("null_ids").alias("failing")),
        F.struct(F.lit("salary_non_negative").alias("check_name"), F.col("neg").alias("failing")),
        F.struct(F.lit("posted_date_in_range").alias("check_name"), F.col("out").alias("failing")),
    )
    return Q.pass_fail(wide.select(F.explode(items).alias("x")).select("x.check_name", F.col("x.failing").cast("long").alias("failing")))


def duplicate_lines(flat: DataFrame) -> DataFrame:
    return flat.groupBy(*flat.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


# ------------------------------------------------------------------ jobs

def orphan_report(spark: SparkSession, base: str) -> DataFrame:
    """Foreign-key values of the star without a parent row."""
    return star_orphans(load_star(spark, base))


def constraint_report(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the fact's key, not-null, range and foreign-key rules."""
    return fact_constraints(read_table(spark, base, "job_postings_fact"), read_table(spark, base, "company_dim"))


def star_join_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts before and after each join of the star."""
    return star_join_steps(load_star(spark, base))


def flat_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type, NULL, empty and distinct counts of every column of the flat extract."""
    return Q.profile_table(read_table(spark, base, "job_postings_flat"))


def update_diff(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the fact and the update feed, tagged by side."""
    return fact_vs_updates(read_table(spark, base, "job_postings_fact"), read_table(spark, base, "posting_updates"))


def load_reconciliation(
    spark: SparkSession, base: str, lo: str = "2023-01-01", hi: str = "2025-06-30"
) -> DataFrame:
    """Reconcile the upserted postings with their sources as pass/fail checks."""
    fact = read_table(spark, base, "job_postings_fact")
    updates = read_table(spark, base, "posting_updates")
    return reconciliation(latest_postings(fact, updates), fact, updates, lo, hi)


def completeness_gate(spark: SparkSession, base: str, threshold: float = 0.95, out: str | None = None) -> DataFrame:
    """Share of non-NULL values in key columns of the feed; the feed is loaded
    only when every column meets the threshold."""
    updates = read_table(spark, base, "posting_updates")
    report = Q.completeness(updates, GATE_COLUMNS, threshold)
    if report.filter(~F.col("passed")).limit(1).count() == 0:
        TableStore(spark, out or new_run_dir(spark, "completeness_gate")).replace("staging", "posting_updates", updates)
    else:
        log.warning("update feed not loaded: a key column is below %.2f complete", threshold)
    return report


def flat_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the flat extract occurring more than once, with their copies."""
    return duplicate_lines(read_table(spark, base, "job_postings_flat"))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

ORPHAN_REPORT_SQL = """
SELECT 'job_postings_fact.company_id' AS relation, COUNT(*) AS orphan_count FROM job_postings_fact f
WHERE f.company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_dim c WHERE c.company_id = f.company_id)
UNION ALL
SELECT 'skills_job_dim.job_id', COUNT(*) FROM skills_job_dim b
WHERE b.job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM job_postings_fact f WHERE f.job_id = b.job_id)
UNION ALL
SELECT 'skills_job_dim.skill_id', COUNT(*) FROM skills_job_dim b
WHERE b.skill_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM skills_dim s WHERE s.skill_id = b.skill_id)
"""

CONSTRAINT_REPORT_SQL = """
SELECT 'job_id_not_null' AS rule, COUNT(*) FILTER (WHERE job_id IS NULL) AS violations FROM job_postings_fact
UNION ALL
SELECT 'salary_year_positive', COUNT(*) FILTER (WHERE salary_year_avg <= 0) FROM job_postings_fact
UNION ALL
SELECT 'posted_date_not_null', COUNT(*) FILTER (WHERE job_posted_date IS NULL) FROM job_postings_fact
UNION ALL
SELECT 'job_id_unique', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM
  (SELECT job_id, COUNT(*) AS n FROM job_postings_fact GROUP BY job_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'company_id_fk', COUNT(*) FROM job_postings_fact f
WHERE f.company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_dim c WHERE c.company_id = f.company_id)
"""

STAR_JOIN_AUDIT_SQL = """
SELECT 'fact' AS step, COUNT(*) AS row_count FROM job_postings_fact
UNION ALL
SELECT 'fact_bridge', COUNT(*) FROM job_postings_fact f JOIN skills_job_dim b ON b.job_id = f.job_id
UNION ALL
SELECT 'fact_bridge_skills', COUNT(*) FROM job_postings_fact f JOIN skills_job_dim b ON b.job_id = f.job_id
  JOIN skills_dim s ON s.skill_id = b.skill_id
UNION ALL
SELECT 'fact_bridge_skills_company', COUNT(*) FROM job_postings_fact f JOIN skills_job_dim b ON b.job_id = f.job_id
  JOIN skills_dim s ON s.skill_id = b.skill_id JOIN company_dim c ON c.company_id = f.company_id
"""

_FLAT_TYPES = [
    ("job_title_short", "string"), ("job_title", "string"), ("job_location", "string"), ("job_via", "string"),
    ("job_schedule_type", "string"), ("job_work_from_home", "boolean"), ("search_location", "string"),
    ("job_posted_date", "timestamp_ntz"), ("job_no_degree_mention", "boolean"), ("job_health_insurance", "boolean"),
    ("job_country", "string"), ("salary_rate", "string"), ("salary_year_avg", "double"), ("salary_hour_avg", "double"),
    ("company_name", "string"), ("job_skills", "string"), ("job_type_skills", "string"),
]

FLAT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"COUNT(*) FILTER (WHERE {c} = '')" if t == "string" else "CAST(0 AS BIGINT)")
    + f" AS empty_count, COUNT(DISTINCT {c}) AS distinct_count FROM job_postings_flat"
    for c, t in _FLAT_TYPES
)

_FACT_COLS = ", ".join(FACT_COLUMNS)

UPDATE_DIFF_SQL = f"""
WITH a AS (SELECT {_FACT_COLS} FROM job_postings_fact WHERE job_id IN (SELECT job_id FROM posting_updates)),
     b AS (SELECT {_FACT_COLS} FROM posting_updates WHERE job_id IN (SELECT job_id FROM job_postings_fact))
SELECT 'fact' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'update' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

_LATEST = f"""
latest AS (
  SELECT {_FACT_COLS} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY extracted_at DESC) AS rn FROM posting_updates
  ) WHERE rn = 1
), upserted AS (
  SELECT * FROM latest
  UNION ALL
  SELECT {_FACT_COLS} FROM job_postings_fact f WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.job_id = f.job_id)
)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {_LATEST}, k AS (SELECT COUNT(*) AS k FROM (SELECT job_id FROM job_postings_fact UNION SELECT job_id FROM posting_updates)),
c AS (
  SELECT 'row_count' AS check_name, CAST(GREATEST((SELECT k FROM k) - COUNT(*), 0) AS BIGINT) AS failing FROM upserted
  UNION ALL SELECT 'job_id_not_null', COUNT(*) FILTER (WHERE job_id IS NULL) FROM upserted
  UNION ALL SELECT 'salary_non_negative', COUNT(*) FILTER (WHERE salary_year_avg < 0 OR salary_hour_avg < 0) FROM upserted
  UNION ALL SELECT 'posted_date_in_range',
    COUNT(*) FILTER (WHERE CAST(job_posted_date AS DATE) < DATE '2023-01-01' OR CAST(job_posted_date AS DATE) > DATE '2025-06-30')
    FROM upserted
)
SELECT check_name, failing, failing = 0 AS passed FROM c
"""

COMPLETENESS_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS DOUBLE) / COUNT(*) AS completeness, "
    f"CAST(COUNT({c}) AS DOUBLE) / COUNT(*) >= 0.95 AS passed FROM posting_updates"
    for c in GATE_COLUMNS
)

FLAT_DUPLICATE_LINES_SQL = """
SELECT *, COUNT(*) AS copies FROM job_postings_flat GROUP BY ALL HAVING COUNT(*) >= 2
"""
