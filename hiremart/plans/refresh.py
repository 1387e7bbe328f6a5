"""The daily refresh: apply the update feed, rebuild the marts, report the changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.numbering import build_dimension
from hiremart.operators.quality import changed_rows, row_digest
from hiremart.operators.storage import TableStore, stage
from hiremart.plans import marts as M
from hiremart.plans.checks import fact_constraints
from hiremart.plans.upkeep import publication_checks
from hiremart.plans.warehouse import MART_GRAINS, check_grain
from hiremart.session import new_run_dir
from hiremart.sources.schemas import FACT_COLUMNS
from hiremart.sources.tables import Star, load_star, read_table
from hiremart.streaming.jobs import apply_newer

REFRESHED = ["job_postings_fact", "flat_posting_mart", "month_dimension", "skill_demand_monthly", "company_hiring_monthly"]


def marts_of(star: Star) -> dict[str, DataFrame]:
    """The flat, skill and company marts of one state of the star."""
    titles = build_dimension(star.fact, ["job_title_short"], "title_id")
    return {
        "flat_posting_mart": M.flat_mart(star),
        "month_dimension": M.month_dimension_of(star.fact),
        "skill_demand_monthly": M.skill_demand_monthly_of(star),
        "company_hiring_monthly": M.company_hiring_of(star.fact, titles.withColumnRenamed("job_title_short", "title")),
    }


def table_changes(name: str, old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows of ``new`` and how many keys came, changed and went.  NULLs are equal.

    Only buckets of keys whose digests differ are compared row by row, and of
    those rows only keys and digests are moved.
    """
    others = [c for c in new.columns if c not in keys]
    rows = new.agg(F.count(F.lit(1)).alias("row_count"))
    old, new = changed_rows(old, new, keys)
    was = old.select(F.struct(*keys).alias("old_key"), row_digest(old, others).alias("was"))
    now = new.select(F.struct(*keys).alias("new_key"), row_digest(old, others).alias("now"))
    same = reduce(Column.__and__, [F.col(f"old_key.{k}").eqNullSafe(F.col(f"new_key.{k}")) for k in keys])
    both = F.col("old_key").isNotNull() & F.col("new_key").isNotNull()
    counts = was.join(now, same, "full").agg(
        F.count_if(F.col("old_key").isNull()).alias("inserted"),
        F.count_if(both & ~F.col("was").eqNullSafe(F.col("now"))).alias("updated"),
        F.count_if(F.col("new_key").isNull()).alias("deleted"),
    )
    return counts.select(F.lit(name).alias("table_name"), rows.scalar().alias("row_count"), "inserted", "updated", "deleted")


def warehouse_daily_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the update feed to the postings, bring the marts up to date, and report
    what changed in each.  A second run on the same ``out`` finds nothing to change.

    The stored postings keep the time of their version, so that a feed that
    arrives late never undoes a newer one.  Postings with missing or repeated
    ids, or fewer than before, are not published; nor are marts that repeat a key.
    """
    store = TableStore(spark, out or new_run_dir(spark, "warehouse_daily_refresh"))
    star = load_star(spark, base)
    if store.exists("warehouse", "job_postings_fact"):
        old = {n: spark.read.parquet(store.latest_published("warehouse", n)) for n in REFRESHED}
    else:
        # Written, as the report reads them several times.
        old = {n: stage(df, new_run_dir(spark, "marts-before")) for n, df in marts_of(star).items()}
        old["job_postings_fact"] = star.fact.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    before = old["job_postings_fact"]
    path = store.write_version("warehouse", "job_postings_fact", apply_newer(before, read_table(spark, base, "posting_updates")))
    fact = spark.read.parquet(path)
    if not publication_checks(fact, before).first()["published"]:
        raise ValueError("the refreshed postings have missing or repeated ids, or rows were lost")
    store.replace("checks", "fact_constraints", fact_constraints(fact, star.company))
    marts = marts_of(Star(fact.select(*FACT_COLUMNS), star.company, star.skills, star.bridge))
    # The postings come first: if the run stops behind them, the next one still finds and reports the old marts.
    new = {"job_postings_fact": store.point("warehouse", "job_postings_fact", path)}
    new |= {key[1]: df for key, df in store.replace_all({("warehouse", n): df for n, df in marts.items()}, check=check_grain).items()}
    old["job_postings_fact"], new["job_postings_fact"] = (t["job_postings_fact"].select(*FACT_COLUMNS) for t in (old, new))
    keys = {"job_postings_fact": ["job_id"], **MART_GRAINS}
    report = reduce(DataFrame.unionByName, [table_changes(n, old[n], new[n], keys[n]) for n in REFRESHED])
    return store.replace("checks", "refresh_report", report)
