"""Declared schemas of the job-market tables.

Readers apply these instead of inferring types, so a file with a drifted
column type fails loudly at the scan rather than silently downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen posting columns shared by the fact, the flat extract and the
# update feed, in their delivered order.
POSTING_FIELDS = [
    T.StructField("job_title_short", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_location", T.StringType()),
    T.StructField("job_via", T.StringType()),
    T.StructField("job_schedule_type", T.StringType()),
    T.StructField("job_work_from_home", T.BooleanType()),
    T.StructField("search_location", T.StringType()),
    T.StructField("job_posted_date", T.TimestampNTZType()),
    T.StructField("job_no_degree_mention", T.BooleanType()),
    T.StructField("job_health_insurance", T.BooleanType()),
    T.StructField("job_country", T.StringType()),
    T.StructField("salary_rate", T.StringType()),
    T.StructField("salary_year_avg", T.DoubleType()),
    T.StructField("salary_hour_avg", T.DoubleType()),
]
POSTING_COLUMNS = [f.name for f in POSTING_FIELDS]

JOB_POSTINGS_FACT = T.StructType(
    [T.StructField("job_id", T.LongType()), T.StructField("company_id", T.LongType())]
    + POSTING_FIELDS
)
FACT_COLUMNS = JOB_POSTINGS_FACT.fieldNames()

COMPANY_DIM = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("link_google", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
    ]
)

SKILLS_DIM = T.StructType(
    [
        T.StructField("skill_id", T.LongType()),
        T.StructField("skills", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

SKILLS_JOB_DIM = T.StructType(
    [T.StructField("skill_id", T.LongType()), T.StructField("job_id", T.LongType())]
)

JOB_POSTINGS_FLAT = T.StructType(
    POSTING_FIELDS
    + [
        T.StructField("company_name", T.StringType()),
        T.StructField("job_skills", T.StringType()),
        T.StructField("job_type_skills", T.StringType()),
    ]
)

PRIORITY_ROLES = T.StructType(
    [
        T.StructField("role_id", T.LongType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("priority_lvl", T.IntegerType()),
    ]
)

POSTING_UPDATES = T.StructType(
    list(JOB_POSTINGS_FACT.fields) + [T.StructField("extracted_at", T.TimestampNTZType())]
)

POSTING_WITHDRAWALS = T.StructType(
    [T.StructField("job_id", T.LongType()), T.StructField("withdrawn_at", T.TimestampNTZType())]
)

PIPELINE_LOGS = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SALARY_LISTINGS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("salary_min", T.IntegerType()),
        T.StructField("salary_max", T.IntegerType()),
        T.StructField("skills", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("posted_date", T.DateType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)

PRIORITY_SNAPSHOT = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("job_title_short", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("job_posted_date", T.TimestampNTZType()),
        T.StructField("salary_year_avg", T.DoubleType()),
        T.StructField("priority_lvl", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "job_postings_fact": JOB_POSTINGS_FACT,
    "company_dim": COMPANY_DIM,
    "skills_dim": SKILLS_DIM,
    "skills_job_dim": SKILLS_JOB_DIM,
    "job_postings_flat": JOB_POSTINGS_FLAT,
    "priority_roles": PRIORITY_ROLES,
    "posting_updates": POSTING_UPDATES,
    "posting_withdrawals": POSTING_WITHDRAWALS,
    "pipeline_logs": PIPELINE_LOGS,
    "salary_listings": SALARY_LISTINGS,
    "orders": ORDERS,
}
