"""Keeping the posting warehouse current: upserts, inserts, deletes, refreshes.

Each job computes the table's next state as a transform of the current
state and the changes, writes it as a new version (``TableStore``) and
returns the written table.  Reruns with the same input give the same state.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.scalars import round_half_away
from hiremart.operators.merge import apply_latest_versions, delete_where, update_where, upsert_replace
from hiremart.operators.storage import TableStore, evolve_schema
from hiremart.operators.windows import latest_per_key
from hiremart.session import new_run_dir
from hiremart.sources.files import read_csv_typed, write_csv
from hiremart.sources.schemas import JOB_POSTINGS_FACT
from hiremart.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF1 = "2025-07-01 00:00:00"
DEFAULT_AS_OF2 = "2025-07-02 00:00:00"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def reject_null_keys(df: DataFrame, key: str, what: str) -> None:
    nulls = df.filter(F.col(key).isNull()).limit(1).count()
    if nulls:
        raise ValueError(f"{what}: NULL {key} rows are not allowed")


def latest_postings(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Fact with the newest version of every re-delivered posting applied."""
    return apply_latest_versions(fact, updates, ["job_id"], "extracted_at")


def new_postings_only(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Fact unchanged plus the newest version of each posting it lacks."""
    return apply_latest_versions(fact, updates, ["job_id"], "extracted_at", replace_existing=False)


def daily_counts(fact: DataFrame, as_of: str) -> DataFrame:
    dated = fact.filter(F.col("job_posted_date").isNotNull())
    return dated.groupBy(F.to_date("job_posted_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("job_count"),
        round_half_away(F.avg("salary_year_avg"), 2).cast("decimal(10,2)").alias("avg_salary"),
        _ts(as_of).alias("loaded_at"),
    )


def recent_orders(orders: DataFrame, as_of: str | None, lookback_days: int) -> DataFrame:
    """Orders dated within ``lookback_days`` before ``as_of`` (default: the
    latest order time), with the taxed total and the load time."""
    as_of_col = _ts(as_of) if as_of else orders.agg(F.max("o_orderdate")).scalar()
    since = as_of_col - F.make_dt_interval(F.lit(lookback_days))
    picked = orders.filter(F.col("o_orderdate") >= since)
    # One row per order key even if the source repeats a key.
    picked = latest_per_key(picked, ["o_orderkey"], [c for c in orders.columns if c != "o_orderkey"])
    return picked.withColumns({"total_with_tax": F.col("o_totalprice") * F.lit(1.08), "loaded_at": as_of_col})


# ------------------------------------------------------------------ jobs

def posting_upsert_latest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply re-delivered postings: newest version replaces, unseen ones are inserted."""
    fact = read_table(spark, base, "job_postings_fact")
    updates = read_table(spark, base, "posting_updates")
    reject_null_keys(updates, "job_id", "posting_updates")
    store = TableStore(spark, out or new_run_dir(spark, "posting_upsert_latest"))
    return store.replace("warehouse", "job_postings_fact", latest_postings(fact, updates))


def posting_insert_new_only(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add postings whose job id the fact lacks; existing postings stay untouched."""
    fact = read_table(spark, base, "job_postings_fact")
    updates = read_table(spark, base, "posting_updates")
    store = TableStore(spark, out or new_run_dir(spark, "posting_insert_new_only"))
    return store.replace("warehouse", "job_postings_fact", new_postings_only(fact, updates))


def stale_posting_delete(spark: SparkSession, base: str, cutoff: str = "2023-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Delete postings dated before ``cutoff``; undated postings stay."""
    fact = read_table(spark, base, "job_postings_fact")
    remaining = delete_where(fact, F.col("job_posted_date") < _ts(cutoff))
    store = TableStore(spark, out or new_run_dir(spark, "stale_posting_delete"))
    return store.replace("warehouse", "job_postings_fact", remaining)


def daily_job_counts_refresh(
    spark: SparkSession,
    base: str,
    cutoff: str = "2023-06-30",
    as_of1: str = DEFAULT_AS_OF1,
    as_of2: str = DEFAULT_AS_OF2,
    out: str | None = None,
) -> DataFrame:
    """Daily posting counts: first load up to ``cutoff``, then replace later days by key."""
    fact = read_table(spark, base, "job_postings_fact")
    store = TableStore(spark, out or new_run_dir(spark, "daily_job_counts"))
    day_after = F.date_add(F.to_date(F.lit(cutoff)), 1).cast("timestamp_ntz")
    first = daily_counts(fact.filter(F.col("job_posted_date") < day_after), as_of1)
    store.replace("marts", "daily_job_counts", first)
    later = daily_counts(fact.filter(F.col("job_posted_date") >= day_after), as_of2)
    current = store.read("marts", "daily_job_counts")
    return store.replace("marts", "daily_job_counts", upsert_replace(current, later, ["report_date"]))


def order_incremental_append(
    spark: SparkSession, base: str, as_of: str | None = None, lookback_days: int = 1, out: str | None = None
) -> DataFrame:
    """Append recent orders with a taxed total and load time, skipping loaded keys."""
    orders = read_table(spark, base, "orders")
    store = TableStore(spark, out or new_run_dir(spark, "order_incremental_append"))
    source = recent_orders(orders, as_of, lookback_days)
    if store.exists("sales", "orders_loaded"):
        source = source.join(store.read("sales", "orders_loaded").select("o_orderkey"), "o_orderkey", "left_anti")
    return store.append("sales", "orders_loaded", source)


def role_config_evolution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Evolve the role config: add and fill a boolean preference, rename it to
    ``priority_lvl``, retype it to INT, set levels, and rename the table.  A
    rerun adds a new version under the new name; the old name is gone after each."""
    roles = read_table(spark, base, "priority_roles").drop("priority_lvl")
    store = TableStore(spark, out or new_run_dir(spark, "role_config_evolution"))
    store.replace("config", "job_roles", roles)
    rid = F.col("role_id")
    preferred = F.when(rid.isin(1, 2), F.lit(True)).when(rid == F.lit(3), F.lit(False)).otherwise(F.lit(None).cast("boolean"))
    step = evolve_schema(store.read("config", "job_roles"), add={"preferred_role": preferred})
    store.replace("config", "job_roles", step)
    step = evolve_schema(store.read("config", "job_roles"), rename={"preferred_role": "priority_lvl"}, retype={"priority_lvl": "int"})
    store.replace("config", "job_roles", step)
    step = update_where(store.read("config", "job_roles"), rid.isin(1, 2), {"priority_lvl": F.lit(1)})
    step = update_where(step, rid == F.lit(3), {"priority_lvl": F.lit(3)})
    store.replace("config", "job_roles", step)
    return store.rename("config", "job_roles", "priority_roles").select("role_id", "role_name", "priority_lvl")


def publication_checks(candidate: DataFrame, previous_rows: DataFrame) -> DataFrame:
    """One row: candidate_rows, violations (NULL ids + rows with a repeated id +
    1 if fewer rows than the previous table) and published = no violations."""
    nulls = candidate.agg(F.count_if(F.col("job_id").isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows"))
    repeats = (
        candidate.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("repeats"))
    )
    prev = previous_rows.agg(F.count(F.lit(1)).alias("prev"))
    stats = nulls.select(
        "rows", "nulls", repeats.scalar().alias("repeats"), prev.scalar().alias("prev")
    )
    violations = F.col("nulls") + F.col("repeats") + F.when(F.col("rows") < F.col("prev"), F.lit(1)).otherwise(F.lit(0))
    return stats.select(
        (violations == 0).alias("published"),
        F.col("rows").alias("candidate_rows"),
        violations.cast("long").alias("violations"),
    )


def publish_postings_if_valid(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the upserted postings only if they validate; otherwise readers
    keep the previous version."""
    fact = read_table(spark, base, "job_postings_fact")
    updates = read_table(spark, base, "posting_updates")
    store = TableStore(spark, out or new_run_dir(spark, "publish_postings"))
    previous = store.replace("warehouse", "job_postings_fact", fact)
    candidate = latest_postings(fact, updates)

    outcome: dict[str, DataFrame] = {}

    def validate(written: DataFrame) -> bool:
        row = publication_checks(written, previous).first()
        outcome["report"] = spark.createDataFrame([row], "published boolean, candidate_rows bigint, violations bigint")
        return bool(row["published"])

    published, _ = store.publish_if_valid("warehouse", "job_postings_fact", candidate, validate)
    if not published:
        log.warning("candidate postings failed validation; previous version stays visible")
    return outcome["report"]


def postings_csv_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the fact as gzip CSV with a header and read it back with the declared schema."""
    fact = read_table(spark, base, "job_postings_fact")
    path = f"{out or new_run_dir(spark, 'postings_csv_export')}/job_postings_fact_csv-{uuid.uuid4().hex[:12]}"
    write_csv(fact, path, compression="gzip")
    return read_csv_typed(spark, path, JOB_POSTINGS_FACT)


# --------------------------- SQL definitions (DuckDB dialect), used in tests

_FACT_COLS = ", ".join(JOB_POSTINGS_FACT.fieldNames())

_LATEST_UPDATES = f"""
latest AS (
  SELECT {_FACT_COLS} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY extracted_at DESC) AS rn FROM posting_updates
  ) WHERE rn = 1
)
"""

POSTING_UPSERT_LATEST_SQL = f"""
WITH {_LATEST_UPDATES}
SELECT * FROM latest
UNION ALL
SELECT {_FACT_COLS} FROM job_postings_fact f WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.job_id = f.job_id)
"""

POSTING_INSERT_NEW_ONLY_SQL = f"""
WITH {_LATEST_UPDATES}
SELECT {_FACT_COLS} FROM job_postings_fact
UNION ALL
SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM job_postings_fact f WHERE f.job_id = l.job_id)
"""

STALE_POSTING_DELETE_SQL = """
SELECT * FROM job_postings_fact WHERE NOT COALESCE(job_posted_date < TIMESTAMP '2023-07-01 00:00:00', FALSE)
"""

DAILY_JOB_COUNTS_REFRESH_SQL = """
SELECT CAST(job_posted_date AS DATE) AS report_date, COUNT(*) AS job_count,
       CAST(ROUND(AVG(salary_year_avg) * 100.0, 0) / 100.0 AS DECIMAL(10,2)) AS avg_salary,
       CASE WHEN CAST(job_posted_date AS DATE) <= DATE '2023-06-30' THEN TIMESTAMP '2025-07-01 00:00:00'
            ELSE TIMESTAMP '2025-07-02 00:00:00' END AS loaded_at
FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1
"""

ORDER_INCREMENTAL_APPEND_SQL = """
WITH a AS (SELECT MAX(o_orderdate) AS as_of FROM orders),
r AS (
  SELECT o.*, ROW_NUMBER() OVER (PARTITION BY o_orderkey ORDER BY o_custkey DESC, o_orderstatus DESC,
         o_totalprice DESC, o_orderdate DESC, o_orderpriority DESC) AS rn
  FROM orders o, a WHERE o.o_orderdate >= a.as_of - INTERVAL 1 DAY
)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       o_totalprice * 1.08 AS total_with_tax, (SELECT as_of FROM a) AS loaded_at
FROM r WHERE rn = 1
"""

ROLE_CONFIG_EVOLUTION_SQL = """
SELECT role_id, role_name,
       CAST(CASE WHEN role_id IN (1, 2) THEN 1 WHEN role_id = 3 THEN 3 END AS INTEGER) AS priority_lvl
FROM priority_roles
"""

PUBLISH_POSTINGS_IF_VALID_SQL = f"""
WITH {_LATEST_UPDATES}, c AS (
  SELECT * FROM latest
  UNION ALL
  SELECT {_FACT_COLS} FROM job_postings_fact f WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.job_id = f.job_id)
), v AS (
  SELECT (SELECT COUNT(*) FROM c) AS rows,
         (SELECT COUNT(*) FROM c WHERE job_id IS NULL) AS nulls,
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM c WHERE job_id IS NOT NULL
                                            GROUP BY job_id HAVING COUNT(*) > 1)) AS repeats,
         (SELECT COUNT(*) FROM job_postings_fact) AS prev
)
SELECT nulls + repeats + CASE WHEN rows < prev THEN 1 ELSE 0 END = 0 AS published,
       rows AS candidate_rows,
       CAST(nulls + repeats + CASE WHEN rows < prev THEN 1 ELSE 0 END AS BIGINT) AS violations
FROM v
"""

POSTINGS_CSV_EXPORT_SQL = "SELECT * FROM job_postings_fact"
