"""Building the warehouse: load the star, normalize the flat extract, build marts.

Dense ids (company, skill and posting ids) come from the distributed
numbering operator, never from a single-partition window.  The flat fact is
numbered once and both the fact and the bridge are derived from that one
checkpointed numbering, so their job ids agree.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.lists import bracket_list_tokens
from hiremart.operators import quality as Q
from hiremart.operators.numbering import build_dimension, number_rows
from hiremart.operators.storage import TableStore
from hiremart.plans import marts as M
from hiremart.plans import priority as P
from hiremart.plans.checks import star_orphans
from hiremart.session import new_run_dir
from hiremart.sources.schemas import POSTING_COLUMNS
from hiremart.sources.tables import Star, load_star, read_table

log = logging.getLogger(__name__)

STAR_TABLES = ["company_dim", "skills_dim", "job_postings_fact", "skills_job_dim"]


# ------------------------------------------------------------ flat to star

def with_tokens(flat: DataFrame) -> DataFrame:
    return flat.withColumn("skill_tokens", bracket_list_tokens("job_skills"))


def flat_company_dim(flat: DataFrame) -> DataFrame:
    return build_dimension(flat, ["company_name"], "company_id")


def flat_skills_dim(flat: DataFrame) -> DataFrame:
    tokens = with_tokens(flat).select(F.explode("skill_tokens").alias("skill"))
    return build_dimension(tokens, ["skill"], "skill_id")


def numbered_flat(flat: DataFrame) -> DataFrame:
    """Every flat line with a dense ``job_id`` in posting-time order (NULL dates last).

    Lines sharing a posting time are spread over partitions by a hash of the
    whole line, so a midnight import holding many lines does not become one
    task; their relative order is unspecified.
    """
    tie = F.xxhash64(*[F.col(c) for c in flat.columns])
    return number_rows(with_tokens(flat), [F.col("job_posted_date").asc_nulls_last(), tie.asc()], "job_id")


def flat_fact(numbered: DataFrame, companies: DataFrame) -> DataFrame:
    ids = companies
    return numbered.join(ids, "company_name", "left").select("job_id", "company_id", *POSTING_COLUMNS)


def flat_bridge(numbered: DataFrame, skills: DataFrame) -> DataFrame:
    pairs = numbered.select("job_id", F.explode(F.array_distinct("skill_tokens")).alias("skill"))
    return pairs.join(skills, "skill").select("job_id", "skill_id")


def flat_star(flat: DataFrame) -> dict[str, DataFrame]:
    companies = flat_company_dim(flat)
    skills = flat_skills_dim(flat)
    numbered = numbered_flat(flat)
    return {
        "company_dim": companies,
        "skills_dim": skills,
        "job_postings_fact": flat_fact(numbered, companies),
        "skills_job_dim": flat_bridge(numbered, skills),
    }


# ------------------------------------------------------------------ jobs

def flat_company_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct company names of the flat extract numbered in name order."""
    return flat_company_dim(read_table(spark, base, "job_postings_flat"))


def flat_skills_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct parsed skill tokens of the flat extract numbered in token order."""
    return flat_skills_dim(read_table(spark, base, "job_postings_flat"))


def flat_posting_fact(spark: SparkSession, base: str) -> DataFrame:
    """One fact row per flat line with a dense posting id and company id."""
    flat = read_table(spark, base, "job_postings_flat")
    return flat_fact(numbered_flat(flat), flat_company_dim(flat))


def flat_skill_bridge(spark: SparkSession, base: str) -> DataFrame:
    """One row per posting and distinct skill token of its line."""
    flat = read_table(spark, base, "job_postings_flat")
    return flat_bridge(numbered_flat(flat), flat_skills_dim(flat))


def require_whole_joins(rows: dict[str, int], with_company: int, bridge: int) -> None:
    """Raise when a join of the star loses or repeats rows.

    Every bridge row must find its posting and its skill, and every posting
    that has a company must find it.
    """
    expected = {"fact_bridge": bridge, "fact_bridge_skills": bridge, "all_tables": with_company}
    wrong = {step: (rows[step], n) for step, n in expected.items() if rows[step] != n}
    if wrong:
        raise ValueError(f"star joins with unexpected row counts (found, expected): {wrong}")


def flat_to_star(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the flat extract, write dimensions, fact and bridge, verify the joins,
    and report rows written per table."""
    store = TableStore(spark, out or new_run_dir(spark, "flat_to_star"))
    flat = store.replace("landing", "job_postings_flat", read_table(spark, base, "job_postings_flat"))
    built = flat_star(flat)
    written = {key[1]: df for key, df in store.replace_all({("star", n): df for n, df in built.items()}).items()}
    fact = written["job_postings_fact"].select("job_id", "company_id")
    skilled = fact.join(written["skills_job_dim"], "job_id")
    named = skilled.join(written["skills_dim"].select("skill_id"), "skill_id")
    # Postings delivered without a company name have no company to join.
    whole = named.filter("company_id IS NOT NULL").join(written["company_dim"].select("company_id"), "company_id")
    audit = Q.join_audit({"fact": fact, "fact_bridge": skilled, "fact_bridge_skills": named, "all_tables": whole})
    audit = store.replace("checks", "star_join_audit", audit)
    require_whole_joins({r["step"]: r["row_count"] for r in audit.collect()}, skilled.filter("company_id IS NOT NULL").count(), written["skills_job_dim"].count())
    return Q.row_count_report(written)


def load_declared_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    star = load_star(spark, base)
    return {
        "company_dim": star.company,
        "skills_dim": star.skills.filter(F.col("skills").isNotNull()),
        "job_postings_fact": star.fact,
        "skills_job_dim": star.bridge,
    }


def star_warehouse_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the four star tables with declared schemas (unnamed skills dropped),
    write them, record orphan counts, and report loaded rows per table."""
    store = TableStore(spark, out or new_run_dir(spark, "star_warehouse_load"))
    declared = load_declared_star(spark, base)
    written = {key[1]: df for key, df in store.replace_all({("warehouse", n): df for n, df in declared.items()}).items()}
    loaded = Star(written["job_postings_fact"], written["company_dim"], written["skills_dim"], written["skills_job_dim"])
    store.replace("checks", "orphan_report", star_orphans(loaded))
    return Q.row_count_report(written)


MART_GRAINS = {
    "flat_posting_mart": ["job_id"],
    "month_dimension": ["month_start_date"],
    "skill_demand_monthly": ["skill_id", "month_start_date", "job_title_short"],
    "priority_snapshot_load": ["job_id"],
    "priority_config_refresh": ["job_id"],
    "title_dimensions": ["kind", "title"],
    "location_dimension": ["job_country", "job_location"],
    "company_location_bridge": ["company_id", "location_id"],
    "job_title_bridge": ["job_title_short_id", "job_title_id"],
    "company_hiring_monthly": ["company_id", "job_title_short_id", "job_country", "month_start_date"],
}


def check_grain(name: str, df: DataFrame) -> None:
    """Raise when a mart repeats a key of its grain."""
    keys = MART_GRAINS[name]
    dupes = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"{name} is not unique at its grain {keys}")


def warehouse_mart_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load and verify the star, then write the flat, skill, priority and company
    marts into their own namespaces and report rows per written mart.

    Marts are computed from the loaded star, which has no unnamed skills.
    """
    root = out or new_run_dir(spark, "warehouse_mart_build")
    store = TableStore(spark, root)
    star_warehouse_load(spark, base, out=f"{root}/star")
    loaded = TableStore(spark, f"{root}/star")
    star = Star(*[loaded.read("warehouse", n) for n in ["job_postings_fact", "company_dim", "skills_dim", "skills_job_dim"]])
    fact = star.fact
    dims = store.replace_all(
        {
            ("company_mart", "title_dimensions"): M.title_dimension_of(fact),
            ("company_mart", "location_dimension"): M.location_dimension_of(fact),
        },
        check=check_grain,
    )
    titles = dims[("company_mart", "title_dimensions")]
    locations = dims[("company_mart", "location_dimension")]
    short = titles.filter(F.col("kind") == "job_title_short").select("title", "title_id")
    marts = {
        "flat_posting_mart": ("flat_mart", lambda: M.flat_mart(star)),
        "month_dimension": ("skills_mart", lambda: M.month_dimension_of(fact)),
        "skill_demand_monthly": ("skills_mart", lambda: M.skill_demand_monthly_of(star)),
        "company_location_bridge": ("company_mart", lambda: M.company_location_pairs(fact, locations)),
        "job_title_bridge": ("company_mart", lambda: M.title_pairs(fact, titles)),
        "company_hiring_monthly": ("company_mart", lambda: M.company_hiring_of(fact, short)),
    }
    written = {"title_dimensions": titles, "location_dimension": locations}
    built = store.replace_all({(namespace, name): build() for name, (namespace, build) in marts.items()}, check=check_grain)
    written.update({key[1]: df for key, df in built.items()})
    pipeline = P.PriorityPipeline(spark, base, f"{root}/priority_mart")
    pipeline.seed_config()
    written["priority_snapshot_load"] = pipeline.initial_load(P.DEFAULT_AS_OF1)
    pipeline.apply_config_change()
    written["priority_config_refresh"] = pipeline.refresh(P.DEFAULT_AS_OF2, delete_missing=True)
    check_grain("priority_config_refresh", written["priority_config_refresh"])
    order = list(MART_GRAINS)
    return Q.row_count_report({name: written[name] for name in order})


# --------------------------- SQL definitions (DuckDB dialect), used in tests

FLAT_TOKENS = """list_filter(list_transform(string_split(translate(job_skills, '[]''', ''), ','), lambda x: trim(x)), lambda x: x <> '')"""

FLAT_COMPANY_DIMENSION_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY company_name) AS company_id, company_name
FROM (SELECT DISTINCT company_name FROM job_postings_flat WHERE company_name IS NOT NULL)
"""

FLAT_SKILLS_DIMENSION_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY skill) AS skill_id, skill
FROM (SELECT DISTINCT unnest({FLAT_TOKENS}) AS skill FROM job_postings_flat)
"""

FLAT_TO_STAR_SQL = f"""
SELECT 'company_dim' AS table_name, COUNT(DISTINCT company_name) AS row_count FROM job_postings_flat
UNION ALL
SELECT 'skills_dim', COUNT(*) FROM (SELECT DISTINCT unnest({FLAT_TOKENS}) FROM job_postings_flat)
UNION ALL
SELECT 'job_postings_fact', COUNT(*) FROM job_postings_flat
UNION ALL
SELECT 'skills_job_dim', CAST(COALESCE(SUM(len(list_distinct({FLAT_TOKENS}))), 0) AS BIGINT) FROM job_postings_flat
"""

STAR_WAREHOUSE_LOAD_SQL = """
SELECT 'company_dim' AS table_name, COUNT(*) AS row_count FROM company_dim
UNION ALL SELECT 'skills_dim', COUNT(*) FROM skills_dim WHERE skills IS NOT NULL
UNION ALL SELECT 'job_postings_fact', COUNT(*) FROM job_postings_fact
UNION ALL SELECT 'skills_job_dim', COUNT(*) FROM skills_job_dim
"""

WAREHOUSE_MART_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("flat_posting_mart", M.FLAT_POSTING_MART_SQL),
        ("month_dimension", M.MONTH_DIMENSION_SQL),
        ("skill_demand_monthly", f"""SELECT * FROM ({M.SKILL_DEMAND_MONTHLY_SQL})
          WHERE skill_id IN (SELECT skill_id FROM skills_dim WHERE skills IS NOT NULL)"""),
        ("priority_snapshot_load", P.PRIORITY_SNAPSHOT_LOAD_SQL),
        ("priority_config_refresh", P.PRIORITY_CONFIG_REFRESH_SQL),
        ("title_dimensions", M.TITLE_DIMENSIONS_SQL),
        ("location_dimension", M.LOCATION_DIMENSION_SQL),
        ("company_location_bridge", M.COMPANY_LOCATION_BRIDGE_SQL),
        ("job_title_bridge", M.JOB_TITLE_BRIDGE_SQL),
        ("company_hiring_monthly", M.COMPANY_HIRING_MONTHLY_SQL),
    ]
)
