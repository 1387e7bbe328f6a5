"""Listings of a second job board on their way into the star: checked, given a role, loaded."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.numbering import number_rows
from hiremart.operators.storage import TableStore, append_rows
from hiremart.plans.listings import CLEAN_LISTING_ROWS_SQL, clean_listing_rows
from hiremart.session import new_run_dir
from hiremart.sources.schemas import COMPANY_DIM, JOB_POSTINGS_FACT, SKILLS_DIM, SKILLS_JOB_DIM
from hiremart.sources.tables import read_table

log = logging.getLogger(__name__)

STAR_TABLES = {"job_postings_fact": JOB_POSTINGS_FACT, "company_dim": COMPANY_DIM, "skills_dim": SKILLS_DIM, "skills_job_dim": SKILLS_JOB_DIM}


def plain(text: Column | str) -> Column:
    """A name as it is compared: without case and outer spaces."""
    return F.lower(F.trim(text))


def judged(listings: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Add ``status`` and the ``reasons`` against each listing; a NULL breaks no rule but that on ids."""
    repeated = listings.groupBy("job_id").agg((F.count(F.lit(1)) > 1).alias("repeated")).filter("repeated")
    posted = F.col("posted_date")
    rules = {
        "missing_id": F.col("job_id").isNull(),
        "repeated_id": F.col("repeated"),
        "negative_salary": (F.col("salary_min") < 0) | (F.col("salary_max") < 0),
        "salary_order": F.col("salary_min") > F.col("salary_max"),
        "date_out_of_range": (posted < F.lit(first_day).cast("date")) | (posted > F.lit(last_day).cast("date")),
    }
    reasons = F.concat_ws(",", *(F.when(broken, F.lit(name)) for name, broken in rules.items()))
    status = F.when(reasons == "", "loaded").otherwise("quarantined")
    return listings.join(repeated, "job_id", "left").select(*listings.columns, status.alias("status"), reasons.alias("reasons"))


def known_titles(fact: DataFrame) -> DataFrame:
    """Postings (``n``) of each title and role, for titles as they are compared."""
    rows = fact.filter("job_title IS NOT NULL AND job_title_short IS NOT NULL")
    return rows.groupBy(plain("job_title").alias("title"), F.col("job_title_short").alias("role")).agg(F.count(F.lit(1)).alias("n"))


def roles_of(titles: DataFrame, known: DataFrame) -> DataFrame:
    """The role of each ``title``: the most frequent one it has among ``known``.

    A title never seen gets the likeliest role by its words (naive Bayes, summed
    only over the words and roles that occur together), and one without any known
    word the most frequent role of all.
    """
    seen = known.groupBy("title").agg(F.max_by("role", F.struct("n", "role")).alias("seen"))
    found = titles.join(seen, "title", "left")
    word = F.explode(F.array_distinct(F.split("title", r"[^\p{L}\p{N}+#]+"))).alias("word")
    roles = known.groupBy("role").agg(F.sum("n").alias("of_role"))
    share = F.col("of_role") / roles.agg(F.sum("of_role")).scalar()
    together = known.select(word, "role", "n").filter("word <> ''").groupBy("word", "role").agg(F.sum("n").alias("n"))
    # How much likelier the word makes the role, with one posting's worth of doubt.
    weights = together.join(roles, "role").select("word", "role", F.log1p(F.col("n") / share).alias("weight"), F.log(share).alias("usual"))
    scores = found.filter("seen IS NULL").select("title", word).join(weights, "word").groupBy("title", "role")
    scores = scores.agg(F.round(F.sum("weight") + F.max("usual"), 6).alias("score"))  # rounded: sums depend on their order
    likely = scores.groupBy("title").agg(F.max_by("role", F.struct("score", "role")).alias("likely"))
    most = roles.agg(F.max_by("role", F.struct("of_role", "role"))).scalar()
    role = F.when(F.col("title") != "", F.coalesce("seen", "likely", most))
    return found.join(likely, "title", "left").select("title", role.alias("role"))


def accuracy(fact: DataFrame) -> DataFrame:
    """Share of postings, one tenth kept out of the learning, whose role is found from the title."""
    kept_out = F.pmod(F.xxhash64("job_id"), F.lit(10)) == 0
    asked = known_titles(fact.filter(kept_out))
    found = roles_of(asked.select("title").distinct(), known_titles(fact.filter(~kept_out))).withColumnRenamed("role", "found")
    right = F.sum(F.when(F.col("role") == F.col("found"), F.col("n")).otherwise(0))
    return asked.join(found, "title").agg(F.sum("n").alias("postings"), (right / F.sum("n")).alias("share_right"))


def title_roles(listings: DataFrame, fact: DataFrame) -> DataFrame:
    """The role of each distinct title of the listings, and how many listings carry it."""
    titles = listings.filter("title IS NOT NULL").groupBy("title").agg(F.count(F.lit(1)).alias("listing_count"))
    titles = titles.withColumn("_plain", plain("title"))
    roles = roles_of(titles.select(F.col("_plain").alias("title")).distinct(), known_titles(fact)).withColumnRenamed("title", "_plain")
    return titles.join(roles, "_plain").select("title", "role", "listing_count")


def members(dimension: DataFrame, names: DataFrame, id_col: str, name_col: str) -> tuple[DataFrame, DataFrame]:
    """Ids of all ``plain`` names (the smallest, if several), and the rows that ``names`` add to the dimension."""
    ids = dimension.filter(F.col(name_col).isNotNull()).groupBy(plain(name_col).alias("plain")).agg(F.min(id_col).alias(id_col))
    name = F.col(names.columns[0])
    missing = names.filter(plain(name) != "").groupBy(plain(name).alias("plain")).agg(F.min(F.trim(name)).alias(name_col))
    last = F.coalesce(dimension.agg(F.max(id_col)).scalar(), F.lit(0))
    added = number_rows(missing.join(ids, "plain", "left_anti"), ["plain"], "_n").withColumn(id_col, last + F.col("_n"))
    return ids.unionByName(added.select("plain", id_col)), added.select(id_col, name_col)


def load_listings(store: TableStore, listings: DataFrame, roles: DataFrame) -> None:
    """Append the listings that the star in ``store`` lacks, with their companies and skills.

    ``listing_origin`` says which listing a posting came from and is written last:
    a load that stopped before is done again and takes the place of its postings.
    """
    spark = listings.sparkSession
    origin = store.read("star", "listing_origin")
    fact = store.read("star", "job_postings_fact")
    load = f"listings-{origin.count()}"
    new = listings.withColumnRenamed("job_id", "listing_id").join(origin, "listing_id", "left_anti")
    new = number_rows(new, ["listing_id"], "_n").withColumn("job_id", F.coalesce(fact.agg(F.max("job_id")).scalar(), F.lit(0)) + F.col("_n"))
    new = spark.read.parquet(store.write_version("star", "new_listings", new))
    if new.isEmpty():
        return
    named = new.select("job_id", F.explode(F.split("skills", ",")).alias("skill"))
    companies, new_companies = members(store.read("star", "company_dim"), new.select("company"), "company_id", "name")
    skills, new_skills = members(store.read("star", "skills_dim"), named.select("skill"), "skill_id", "skills")
    postings = new.withColumn("plain", plain("company")).join(companies, "plain", "left").join(roles, "title", "left").select(
        "job_id", "company_id", F.col("role").alias("job_title_short"), F.col("title").alias("job_title"), F.col("location").alias("job_location"),
        F.col("posted_date").cast("timestamp_ntz").alias("job_posted_date"), F.lit("year").alias("salary_rate"),
        ((F.col("salary_min").cast("double") + F.col("salary_max")) / 2).alias("salary_year_avg"),
    )
    pairs = named.withColumn("plain", plain("skill")).join(skills, "plain").select("skill_id", "job_id").distinct()
    added = {"job_postings_fact": postings, "skills_job_dim": pairs, "company_dim": new_companies, "skills_dim": new_skills}
    for table, rows in added.items():
        # Written before the tables grow, as ids are looked up in them.
        added[table] = spark.read.parquet(store.write_version("star", f"new_{table}", rows))
    for table, rows in added.items():
        whole = append_rows(spark.createDataFrame([], STAR_TABLES[table]), rows)
        store.append("star", table, whole, load=load if table in ("job_postings_fact", "skills_job_dim") else None)
    store.append("star", "listing_origin", new.select("listing_id", "job_id"))


# ------------------------------------------------------------------ jobs

def listing_quarantine(
    spark: SparkSession, base: str, first_day: str = "2023-01-01", last_day: str = "2025-06-30", out: str | None = None
) -> DataFrame:
    """Check the second board's listings: valid ones and bad ones, with the reasons, go to a table each."""
    store = TableStore(spark, out or new_run_dir(spark, "listing_quarantine"))
    rows = judged(clean_listing_rows(spark, base), first_day, last_day)
    parts = {("listings", s): rows.filter(F.col("status") == s) for s in ("loaded", "quarantined")}
    loaded, quarantined = store.replace_all(parts).values()
    return loaded.unionByName(quarantined)


def listing_title_roles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The role of each listing's free title, learned from postings whose role is known."""
    store = TableStore(spark, out or new_run_dir(spark, "listing_title_roles"))
    fact = read_table(spark, base, "job_postings_fact").select("job_id", "job_title", "job_title_short")
    tested = store.replace("listings", "title_role_accuracy", accuracy(fact)).first()
    log.info("roles by title: %s of %s postings kept out of the learning are right", tested["share_right"], tested["postings"])
    return store.replace("listings", "title_roles", title_roles(read_table(spark, base, "salary_listings"), fact))


def second_board_star_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bring the valid listings into the star and report what each table gained.  The same listings add nothing again."""
    root = out or new_run_dir(spark, "second_board_star_load")
    store = TableStore(spark, root)
    if not store.exists("star", "listing_origin"):
        for table in STAR_TABLES:
            store.append("star", table, read_table(spark, base, table), load="given")
        store.append("star", "listing_origin", spark.createDataFrame([], "listing_id long, job_id long"))
    before = {table: store.read("star", table).count() for table in STAR_TABLES}
    valid = listing_quarantine(spark, base, out=f"{root}/checked").filter("status = 'loaded'")
    load_listings(store, valid, listing_title_roles(spark, base, out=f"{root}/roles").select("title", "role"))
    report = [(table, n, store.read("star", table).count() - n) for table, n in before.items()]
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_added long")


# --------------------------- SQL definitions (DuckDB dialect), used in tests

LISTING_QUARANTINE_SQL = f"""
WITH l AS ({CLEAN_LISTING_ROWS_SQL}), r AS (
  SELECT *, concat_ws(',',
    CASE WHEN job_id IS NULL THEN 'missing_id' END,
    CASE WHEN job_id IN (SELECT job_id FROM l GROUP BY job_id HAVING COUNT(*) > 1) THEN 'repeated_id' END,
    CASE WHEN LEAST(salary_min, salary_max) < 0 THEN 'negative_salary' END,
    CASE WHEN salary_min > salary_max THEN 'salary_order' END,
    CASE WHEN posted_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-06-30' THEN 'date_out_of_range' END) AS reasons
  FROM l
)
SELECT * EXCLUDE (reasons), CASE WHEN reasons = '' THEN 'loaded' ELSE 'quarantined' END AS status, reasons FROM r
"""

SECOND_BOARD_STAR_LOAD_SQL = f"""
WITH valid AS (SELECT * FROM ({LISTING_QUARANTINE_SQL}) WHERE status = 'loaded'),
named AS (SELECT DISTINCT job_id, lower(trim(unnest(string_split(skills, ',')))) AS skill FROM valid)
SELECT 'job_postings_fact' AS table_name, (SELECT COUNT(*) FROM job_postings_fact) AS rows_before, (SELECT COUNT(*) FROM valid) AS rows_added
UNION ALL SELECT 'company_dim', (SELECT COUNT(*) FROM company_dim), (
  SELECT COUNT(DISTINCT lower(trim(company))) FROM valid
  WHERE trim(company) <> '' AND lower(trim(company)) NOT IN (SELECT lower(trim(name)) FROM company_dim WHERE name IS NOT NULL))
UNION ALL SELECT 'skills_dim', (SELECT COUNT(*) FROM skills_dim), (
  SELECT COUNT(DISTINCT skill) FROM named
  WHERE skill <> '' AND skill NOT IN (SELECT lower(trim(skills)) FROM skills_dim WHERE skills IS NOT NULL))
UNION ALL SELECT 'skills_job_dim', (SELECT COUNT(*) FROM skills_job_dim), (SELECT COUNT(*) FROM named WHERE skill <> '')
"""
