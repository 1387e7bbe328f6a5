"""Priority-jobs snapshot: postings of configured roles, kept current.

The configuration is a small table of roles and priority levels (checked
small, then broadcast).  The snapshot is keyed by job_id; refreshes stage
their source first and then apply an upsert or a three-way merge that only
tracks ``priority_lvl``, so re-running a refresh changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.merge import merge_sync, require_unique_keys, update_where, upsert_replace
from hiremart.operators.storage import TableStore
from hiremart.plans.upkeep import DEFAULT_AS_OF1, DEFAULT_AS_OF2
from hiremart.session import new_run_dir
from hiremart.sources.schemas import PRIORITY_ROLES
from hiremart.sources.tables import read_table

SNAPSHOT_COLUMNS = [
    "job_id", "job_title_short", "company_name", "job_posted_date", "salary_year_avg", "priority_lvl", "updated_at",
]
# The configuration change applied by the refreshes: role 1 moves to level 1
# and the 'Data Analyst' role is added at level 2.
PROMOTED_ROLE, PROMOTED_LEVEL = 1, 1
ADDED_ROLES = [(5, "Data Analyst", 2)]


def snapshot_rows(fact: DataFrame, company: DataFrame, roles: DataFrame, as_of: str) -> DataFrame:
    """Postings whose role matches a configured role name exactly, with company
    name, the role's priority and the load time."""
    cfg = roles.select(F.col("role_name").alias("job_title_short"), "priority_lvl")
    picked = fact.select("job_id", "job_title_short", "company_id", "job_posted_date", "salary_year_avg").join(
        cfg, "job_title_short"
    )
    named = picked.join(company.select("company_id", F.col("name").alias("company_name")), "company_id", "left")
    return named.select(
        "job_id", "job_title_short", "company_name", "job_posted_date", "salary_year_avg",
        F.col("priority_lvl").cast("int").alias("priority_lvl"),
        F.lit(as_of).cast("timestamp_ntz").alias("updated_at"),
    )


def changed_config(roles: DataFrame) -> DataFrame:
    spark = roles.sparkSession
    promoted = update_where(roles, F.col("role_id") == F.lit(PROMOTED_ROLE), {"priority_lvl": F.lit(PROMOTED_LEVEL)})
    added = spark.createDataFrame(ADDED_ROLES, PRIORITY_ROLES)
    return upsert_replace(promoted, added, ["role_id"])


def refresh(target: DataFrame, source: DataFrame, delete_missing: bool) -> DataFrame:
    """Update changed priorities (NULL-safe) with their load time, insert new
    jobs, and optionally delete jobs the source no longer selects."""
    return merge_sync(
        target, source, ["job_id"], tracked=["priority_lvl"], update_cols=["priority_lvl", "updated_at"],
        delete_missing=delete_missing,
    ).select(*SNAPSHOT_COLUMNS)


def role_summary(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("job_title_short", "priority_lvl").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


class PriorityPipeline:
    """Snapshot upkeep in its own namespaces: ``priority`` (target, config)
    and ``staging`` (staged sources)."""

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark = spark
        self.base = base
        self.root = root
        self.store = TableStore(spark, root)
        for namespace in ("priority", "staging"):
            self.store.ensure_namespace(namespace)
        self.fact = read_table(spark, base, "job_postings_fact")
        self.company = read_table(spark, base, "company_dim")

    def seed_config(self, roles: DataFrame | None = None) -> DataFrame:
        roles = roles if roles is not None else read_table(self.spark, self.base, "priority_roles")
        return self.store.replace("priority", "priority_roles", roles)

    def initial_load(self, as_of: str) -> DataFrame:
        rows = snapshot_rows(self.fact, self.company, self.store.read("priority", "priority_roles"), as_of)
        return self.store.replace(
            "priority", "priority_jobs_snapshot", rows, check=lambda written: require_unique_keys(written, ["job_id"], "priority snapshot")
        )

    def _staged_source(self, as_of: str) -> DataFrame:
        cfg = self.store.read("priority", "priority_roles")
        rows = snapshot_rows(self.fact, self.company, cfg, as_of)
        return self.store.replace("staging", "priority_jobs_source", rows)

    def apply_config_change(self) -> DataFrame:
        return self.store.replace("priority", "priority_roles", changed_config(self.store.read("priority", "priority_roles")))

    def refresh(self, as_of: str, delete_missing: bool) -> DataFrame:
        source = self._staged_source(as_of)
        target = self.store.read("priority", "priority_jobs_snapshot")
        return self.store.replace("priority", "priority_jobs_snapshot", refresh(target, source, delete_missing))


# ------------------------------------------------------------------ jobs

def priority_snapshot_load(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF1, out: str | None = None) -> DataFrame:
    """Initial snapshot: postings of configured roles with company and priority."""
    p = PriorityPipeline(spark, base, out or new_run_dir(spark, "priority_snapshot_load"))
    p.seed_config()
    return p.initial_load(as_of)


def priority_incremental_refresh(
    spark: SparkSession, base: str, as_of1: str = DEFAULT_AS_OF1, as_of2: str = DEFAULT_AS_OF2, out: str | None = None
) -> DataFrame:
    """After the config change: update changed priorities, insert new jobs, keep the rest."""
    p = PriorityPipeline(spark, base, out or new_run_dir(spark, "priority_incremental_refresh"))
    p.seed_config()
    p.initial_load(as_of1)
    p.apply_config_change()
    return p.refresh(as_of2, delete_missing=False)


def priority_config_refresh(
    spark: SparkSession, base: str, as_of1: str = DEFAULT_AS_OF1, as_of2: str = DEFAULT_AS_OF2, out: str | None = None
) -> DataFrame:
    """After the config change: three-way merge that also deletes unselected jobs."""
    p = PriorityPipeline(spark, base, out or new_run_dir(spark, "priority_config_refresh"))
    p.seed_config()
    p.initial_load(as_of1)
    p.apply_config_change()
    return p.refresh(as_of2, delete_missing=True)


def priority_jobs_refresh_run(
    spark: SparkSession, base: str, as_of1: str = DEFAULT_AS_OF1, as_of2: str = DEFAULT_AS_OF2, out: str | None = None
) -> DataFrame:
    """Seed config, load, refresh incrementally, merge, and summarize per role."""
    p = PriorityPipeline(spark, base, out or new_run_dir(spark, "priority_jobs_refresh_run"))
    p.seed_config()
    p.initial_load(as_of1)
    p.apply_config_change()
    p.refresh(as_of2, delete_missing=False)
    final = p.refresh(as_of2, delete_missing=True)
    return role_summary(final)


# --------------------------- SQL definitions (DuckDB dialect), used in tests

_CHANGED_CFG = """
cfg2 AS (
  SELECT role_id, role_name, CAST(CASE WHEN role_id = 1 THEN 1 ELSE priority_lvl END AS INTEGER) AS priority_lvl
  FROM priority_roles WHERE role_id <> 5
  UNION ALL SELECT 5, 'Data Analyst', 2
)
"""


def _snap(cfg: str, as_of: str) -> str:
    return f"""
  SELECT f.job_id, f.job_title_short, c.name AS company_name, f.job_posted_date, f.salary_year_avg,
         CAST(r.priority_lvl AS INTEGER) AS priority_lvl, TIMESTAMP '{as_of}' AS updated_at
  FROM job_postings_fact f JOIN {cfg} r ON r.role_name = f.job_title_short
  LEFT JOIN company_dim c ON c.company_id = f.company_id
"""


PRIORITY_SNAPSHOT_LOAD_SQL = _snap("priority_roles", DEFAULT_AS_OF1)

_MERGED = f"""
WITH {_CHANGED_CFG}, old AS ({_snap('priority_roles', DEFAULT_AS_OF1)}), src AS ({_snap('cfg2', DEFAULT_AS_OF2)})
SELECT o.job_id, o.job_title_short, o.company_name, o.job_posted_date, o.salary_year_avg,
       CASE WHEN s.job_id IS NOT NULL AND s.priority_lvl IS DISTINCT FROM o.priority_lvl THEN s.priority_lvl ELSE o.priority_lvl END AS priority_lvl,
       CASE WHEN s.job_id IS NOT NULL AND s.priority_lvl IS DISTINCT FROM o.priority_lvl THEN s.updated_at ELSE o.updated_at END AS updated_at
FROM old o {{join}} src s ON s.job_id = o.job_id
UNION ALL
SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.job_id = s.job_id)
"""

PRIORITY_INCREMENTAL_REFRESH_SQL = _MERGED.format(join="LEFT JOIN")
PRIORITY_CONFIG_REFRESH_SQL = _MERGED.format(join="JOIN")

PRIORITY_JOBS_REFRESH_RUN_SQL = f"""
WITH final AS ({PRIORITY_CONFIG_REFRESH_SQL})
SELECT job_title_short, priority_lvl, COUNT(*) AS job_count, MIN(updated_at) AS first_updated_at,
       MAX(updated_at) AS last_updated_at
FROM final GROUP BY 1, 2
"""
