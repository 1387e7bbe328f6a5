"""Taking in data that arrives in parts, from other boards or as files.

Each job writes what it takes in as tables of a ``TableStore`` and can run
again on the same ``out`` folder without adding anything twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators.numbering import build_dimension, unseen_members
from hiremart.operators.storage import TableStore, append_rows
from hiremart.plans.checks import star_orphans
from hiremart.plans.listings import clean_listing_rows
from hiremart.plans.warehouse import FLAT_TOKENS, flat_bridge, flat_fact, numbered_flat
from hiremart.session import new_run_dir
from hiremart.sources.files import read_csv_inferred, read_csv_typed, write_csv
from hiremart.sources.schemas import SALARY_LISTINGS, TABLES
from hiremart.sources.tables import Star, read_table

DEFAULT_CUTOFF = "2023-07-01 00:00:00"
BOARD_POSTINGS = (
    "board string, job_id bigint, job_title string, company_name string, job_location string, job_country string, "
    "job_posted_date timestamp_ntz, salary_rate string, salary_year_avg double, load_date date"
)
STAR_FILES = ["company_dim", "skills_dim", "job_postings_fact", "skills_job_dim"]


def in_first_delivery(cutoff: str) -> Column:
    """True for lines posted before ``cutoff``; undated lines come later."""
    return F.coalesce(F.col("job_posted_date") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))


def company_names_merged(company: DataFrame) -> DataFrame:
    """Map every company id to the smallest id with the same name.

    Case and outer spaces don't count.  Companies without a name stay alone.
    """
    tidy = F.lower(F.trim("name"))
    named = company.select("company_id", "name", F.when(tidy != "", tidy).alias("tidy"))
    kept = named.filter("tidy IS NOT NULL").groupBy("tidy").agg(F.min("company_id").alias("kept_id"))
    return named.join(kept, "tidy", "left").select(
        "company_id", F.coalesce("kept_id", "company_id").alias("kept_id"), "name"
    )


def column_report(name: str, loaded: DataFrame, detected: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and detected type of every column of a loaded table.

    Each column is counted by a scan of its own, which reads that column alone.
    """
    types = dict(detected.dtypes)
    counts = [
        loaded.select(F.col(c).alias("v")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.count_distinct("v").alias("distinct_count"),
        ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*", F.lit(types[c]).alias("detected_type"))
        for c in loaded.columns
    ]
    return reduce(DataFrame.unionByName, counts)


def add_members(store: TableStore, table: str, rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Give the values of ``key`` that a dimension lacks the next ids; no id changes."""
    if not store.exists("star", table):
        return store.append("star", table, build_dimension(rows, [key], id_col))
    return store.append("star", table, unseen_members(store.read("star", table), rows, [key], id_col))


def load_delivery(store: TableStore, lines: DataFrame, delivery: str) -> None:
    """Add one delivery of flat lines to the star.

    Every appended row names its delivery, and each table is looked at by itself:
    a load that broke off goes on where it stopped, a finished one adds nothing.
    """

    def lacks(namespace: str, table: str) -> bool:
        return not store.exists(namespace, table) or store.read(namespace, table).filter(F.col("delivery") == delivery).isEmpty()

    if lacks("landing", "lines"):
        start = store.read("landing", "lines").agg(F.coalesce(F.max("job_id"), F.lit(0))).first()[0] if store.exists("landing", "lines") else 0
        numbered = numbered_flat(lines).withColumns({"job_id": F.col("job_id") + start, "delivery": F.lit(delivery)})
        store.append("landing", "lines", numbered)
    landed = store.read("landing", "lines").filter(F.col("delivery") == delivery)
    if lacks("star", "job_postings_fact"):
        companies = add_members(store, "company_dim", landed, "company_name", "company_id")
        store.append("star", "job_postings_fact", flat_fact(landed, companies).withColumn("delivery", F.lit(delivery)))
    if lacks("star", "skills_job_dim"):
        skills = add_members(store, "skills_dim", landed.select(F.explode("skill_tokens").alias("skill")), "skill", "skill_id")
        store.append("star", "skills_job_dim", flat_bridge(landed, skills).withColumn("delivery", F.lit(delivery)))


# ------------------------------------------------------------------ jobs

def flat_star_incremental_load(
    spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Load the flat extract into the star in two deliveries, before and from
    ``cutoff``, and count the postings of every company and skill."""
    store = TableStore(spark, out or new_run_dir(spark, "flat_star_incremental_load"))
    flat = read_table(spark, base, "job_postings_flat")
    load_delivery(store, flat.filter(in_first_delivery(cutoff)), f"before {cutoff}")
    load_delivery(store, flat.filter(~in_first_delivery(cutoff)), f"from {cutoff}")
    postings = store.read("star", "job_postings_fact").select("job_id", "company_id")
    skilled = postings.join(store.read("star", "skills_job_dim").select("job_id", "skill_id"), "job_id")
    return skilled.groupBy("company_id", "skill_id").agg(F.count(F.lit(1)).alias("posting_count"))


def company_consolidation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge companies whose names differ only in case or outer spaces, and move
    their postings to the smallest id.  Writes the id map and the moved postings."""
    store = TableStore(spark, out or new_run_dir(spark, "company_consolidation"))
    ids = store.replace("companies", "id_map", company_names_merged(read_table(spark, base, "company_dim")))
    fact = read_table(spark, base, "job_postings_fact")
    moved = ids.filter("company_id <> kept_id").select("company_id", "kept_id")
    postings = fact.join(moved, "company_id", "left").withColumn("company_id", F.coalesce("kept_id", "company_id"))
    postings = store.replace("companies", "job_postings_fact", postings.select(*fact.columns))
    companies = ids.groupBy(F.col("kept_id").alias("company_id")).agg(
        F.min_by("name", "company_id").alias("name"), F.count(F.lit(1)).alias("id_count")
    )
    counts = postings.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    return companies.join(counts, "company_id", "left").select(
        "company_id", "name", "id_count", F.coalesce("n", F.lit(0)).cast("long").alias("posting_count")
    )


def company_mart_rebuild_incremental(
    spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Company dimension of the lines before ``cutoff``, extended by the companies
    of all later lines.  Ids once given stay."""
    flat = read_table(spark, base, "job_postings_flat").select("company_name", "job_posted_date")
    store = TableStore(spark, out or new_run_dir(spark, "company_mart_rebuild_incremental"))
    if not store.exists("company_mart", "company_dim"):
        first = build_dimension(flat.filter(in_first_delivery(cutoff)), ["company_name"], "company_id")
        store.append("company_mart", "company_dim", first)
    known = store.read("company_mart", "company_dim")
    later = flat.filter(~in_first_delivery(cutoff))
    return store.append("company_mart", "company_dim", unseen_members(known, later, ["company_name"], "company_id"))


def job_board_union(
    spark: SparkSession, base: str, load_date: str = "2025-07-01", out: str | None = None
) -> DataFrame:
    """One table of the main postings and the second board's listings.  A column
    that a board does not supply takes the table's default."""
    store = TableStore(spark, out or new_run_dir(spark, "job_board_union"))
    empty = spark.createDataFrame([], BOARD_POSTINGS)
    defaults = {"salary_rate": F.lit("year"), "load_date": F.lit(load_date)}
    company = read_table(spark, base, "company_dim").select("company_id", F.col("name").alias("company_name"))
    main = read_table(spark, base, "job_postings_fact").join(company, "company_id", "left").select(
        F.lit("main").alias("board"), "job_id", "job_title", "company_name", "job_location", "job_country",
        "job_posted_date", "salary_rate", "salary_year_avg",
    )
    listings = clean_listing_rows(spark, base).select(
        F.lit("listings").alias("board"), "job_id", F.col("title").alias("job_title"),
        F.col("company").alias("company_name"), F.col("location").alias("job_location"),
        F.col("posted_date").cast("timestamp_ntz").alias("job_posted_date"),
        ((F.col("salary_min").cast("double") + F.col("salary_max")) / 2).alias("salary_year_avg"),
    )
    store.append("boards", "postings", append_rows(empty, main, defaults), load="main")
    return store.append("boards", "postings", append_rows(empty, listings, defaults), load="listings")


def listing_json_intake(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Salary listings as monthly deliveries of JSON records, read together into
    one table that keeps each record's delivery and file; a report per delivery."""
    root = out or new_run_dir(spark, "listing_json_intake")
    files = f"{root}/json-{uuid.uuid4().hex[:8]}"
    month = F.coalesce(F.date_format("posted_date", "yyyy-MM"), F.lit("undated"))
    listings = read_table(spark, base, "salary_listings")
    # Fields that are NULL are written too, so that a blank record is still a record.
    listings.withColumn("delivery", month).write.partitionBy("delivery").option("ignoreNullFields", "false").json(files)
    fields = SALARY_LISTINGS.fieldNames()
    # With a declared type, a folder name such as 2024-05 is not read as a date.
    records = spark.read.schema(f"{SALARY_LISTINGS.toDDL()}, delivery STRING").json(files)
    records = records.select(*fields, "delivery", F.col("_metadata.file_name").alias("file_name"))
    table = TableStore(spark, root).replace("listings", "records", records)
    blank = reduce(Column.__and__, [F.col(c).isNull() for c in fields])
    return table.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(blank).alias("blank_count"),
        F.count_distinct("company").alias("company_count"),
    )


def star_csv_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the star from CSV files with declared types, and report what arrived in
    every column beside the type that the file alone suggests."""
    root = out or new_run_dir(spark, "star_csv_load")
    files = f"{root}/csv-{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, root)
    typed = {}
    for name in STAR_FILES:
        write_csv(read_table(spark, base, name), f"{files}/{name}")
        typed[name] = read_csv_typed(spark, f"{files}/{name}", TABLES[name])
    typed["skills_dim"] = typed["skills_dim"].filter("skills IS NOT NULL")
    loaded = {key[1]: df for key, df in store.replace_all({("warehouse", n): df for n, df in typed.items()}).items()}
    star = Star(loaded["job_postings_fact"], loaded["company_dim"], loaded["skills_dim"], loaded["skills_job_dim"])
    store.replace("checks", "orphan_report", star_orphans(star))
    reports = [column_report(n, df, read_csv_inferred(spark, f"{files}/{n}")) for n, df in loaded.items()]
    return store.replace("checks", "column_report", reduce(DataFrame.unionByName, reports))


# --------------------------- SQL definitions (DuckDB dialect), used in tests

COMPANY_CONSOLIDATION_SQL = """
WITH k AS (
  SELECT company_id, name, nullif(lower(trim(name, ' ')), '') AS tidy FROM company_dim
), m AS (
  SELECT *, CASE WHEN tidy IS NULL THEN company_id ELSE MIN(company_id) OVER (PARTITION BY tidy) END AS kept_id FROM k
), p AS (
  SELECT kept_id, COUNT(*) AS n FROM job_postings_fact JOIN m USING (company_id) GROUP BY kept_id
)
SELECT c.company_id, c.name, (SELECT COUNT(*) FROM m WHERE m.kept_id = c.company_id) AS id_count,
       COALESCE(p.n, 0) AS posting_count
FROM m c LEFT JOIN p ON p.kept_id = c.company_id WHERE c.company_id = c.kept_id
"""

COMPANY_MART_REBUILD_INCREMENTAL_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY early DESC, company_name) AS company_id, company_name
FROM (SELECT company_name, COALESCE(BOOL_OR(job_posted_date < TIMESTAMP '2023-07-01'), FALSE) AS early
      FROM job_postings_flat WHERE company_name IS NOT NULL GROUP BY company_name)
"""

JOB_BOARD_UNION_SQL = """
SELECT 'main' AS board, job_id, job_title, name AS company_name, job_location, job_country, job_posted_date,
       salary_rate, salary_year_avg, DATE '2025-07-01' AS load_date
FROM job_postings_fact LEFT JOIN company_dim USING (company_id)
UNION ALL
SELECT 'listings', job_id, title, company, location, NULL, CAST(posted_date AS TIMESTAMP), 'year',
       (CAST(salary_min AS DOUBLE) + salary_max) / 2, DATE '2025-07-01'
FROM (SELECT DISTINCT * FROM salary_listings)
WHERE COALESCE(CAST(job_id AS VARCHAR), title, company, CAST(salary_min AS VARCHAR), CAST(salary_max AS VARCHAR),
               skills, location, CAST(posted_date AS VARCHAR)) IS NOT NULL
"""

LISTING_JSON_INTAKE_SQL = """
SELECT COALESCE(strftime(posted_date, '%Y-%m'), 'undated') AS delivery, COUNT(*) AS record_count,
       COUNT(*) FILTER (WHERE COALESCE(CAST(job_id AS VARCHAR), title, company, CAST(salary_min AS VARCHAR),
         CAST(salary_max AS VARCHAR), skills, location, CAST(posted_date AS VARCHAR)) IS NULL) AS blank_count,
       COUNT(DISTINCT company) AS company_count
FROM salary_listings GROUP BY 1
"""

FLAT_STAR_INCREMENTAL_LOAD_SQL = f"""
WITH c AS ({COMPANY_MART_REBUILD_INCREMENTAL_SQL}), t AS (
  SELECT company_name, COALESCE(job_posted_date < TIMESTAMP '2023-07-01', FALSE) AS early,
         unnest(list_distinct({FLAT_TOKENS})) AS skill
  FROM job_postings_flat
), s AS (
  SELECT skill, ROW_NUMBER() OVER (ORDER BY early DESC, skill) AS skill_id
  FROM (SELECT skill, BOOL_OR(early) AS early FROM t GROUP BY skill)
)
SELECT company_id, skill_id, COUNT(*) AS posting_count
FROM t JOIN s USING (skill) LEFT JOIN c USING (company_name) GROUP BY ALL
"""
