import pytest

from hiremart.plans import warehouse as w
from tests.conftest import assert_matches_sql, data_dir, duck, spark_rows

CASES = [
    (w.flat_company_dimension, w.FLAT_COMPANY_DIMENSION_SQL),
    (w.flat_skills_dimension, w.FLAT_SKILLS_DIMENSION_SQL),
    (w.flat_to_star, w.FLAT_TO_STAR_SQL),
    (w.star_warehouse_load, w.STAR_WAREHOUSE_LOAD_SQL),
    (w.warehouse_mart_build, w.WAREHOUSE_MART_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    base = data_dir("sf0.01")
    assert_matches_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    base = data_dir("odd")
    assert_matches_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flat_fact_numbering(spark, scale):
    """Ids are 1..n once each, follow posting time (NULLs last), and the other
    columns reproduce the flat lines as a multiset."""
    from hiremart.sources.schemas import POSTING_COLUMNS

    base = data_dir(scale)
    fact = w.flat_posting_fact(spark, base)
    rows = fact.orderBy("job_id").collect()
    assert [r["job_id"] for r in rows] == list(range(1, len(rows) + 1))
    dates = [r["job_posted_date"] for r in rows]
    seen_null = False
    prev = None
    for d in dates:
        if d is None:
            seen_null = True
            continue
        assert not seen_null, "a dated row after an undated one"
        assert prev is None or prev <= d
        prev = d
    con = duck(base)
    cols = ", ".join(POSTING_COLUMNS)
    expected = con.execute(f"SELECT {cols} FROM job_postings_flat").fetchall()
    got = [tuple(r[c] for c in POSTING_COLUMNS) for r in rows]
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flat_bridge_reproduces_tokens(spark, scale):
    """Joining the bridge back gives each line's distinct tokens."""
    from pyspark.sql import functions as F

    from hiremart.sources.tables import read_table

    base = data_dir(scale)
    flat = read_table(spark, base, "job_postings_flat")
    numbered = w.numbered_flat(flat)
    skills = w.flat_skills_dim(flat)
    bridge = w.flat_bridge(numbered, skills)
    back = (
        bridge.join(skills, "skill_id")
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_list("skill")).alias("s"))
    )
    expect = numbered.select("job_id", F.array_sort(F.array_distinct("skill_tokens")).alias("s")).filter(F.size("s") > 0)
    assert spark_rows(back) == spark_rows(expect)


def test_list_token_edge_cases(spark):
    from hiremart.functions.lists import bracket_list_tokens

    rows = [(None,), ("[]",), ("['sql', '', 'sql']",), ("[\"o'reilly\", 'a, b']",), ("['  Python ', 'R']",)]
    df = spark.createDataFrame(rows, "s string").select(bracket_list_tokens("s").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got[0] is None
    assert got[1] == []
    assert got[2] == ["sql", "sql"]
    assert got[3] == ['"oreilly"', "a", "b"]
    assert got[4] == ["Python", "R"]


def test_star_load_rerun_replaces(spark, sf001, tmp_path):
    a = spark_rows(w.star_warehouse_load(spark, sf001, out=str(tmp_path)))
    b = spark_rows(w.star_warehouse_load(spark, sf001, out=str(tmp_path)))
    assert a == b


def test_lost_star_rows_are_reported():
    rows = {"fact": 9, "fact_bridge": 5, "fact_bridge_skills": 5, "all_tables": 4}
    w.require_whole_joins(rows, with_company=4, bridge=5)
    with pytest.raises(ValueError, match="all_tables"):
        w.require_whole_joins(rows, with_company=5, bridge=5)


def test_a_bad_mart_is_never_visible(spark, tmp_path):
    from hiremart.operators.storage import TableStore

    store = TableStore(spark, str(tmp_path))
    months = spark.createDataFrame([(1,), (2,)], "month_start_date int")
    store.replace_all({("m", "month_dimension"): months}, check=w.check_grain)
    with pytest.raises(ValueError, match="month_dimension"):
        store.replace_all({("m", "month_dimension"): months.unionByName(months)}, check=w.check_grain)
    assert store.read("m", "month_dimension").count() == 2


def test_appends_write_only_new_rows(spark, tmp_path):
    from hiremart.operators.storage import TableStore

    store = TableStore(spark, str(tmp_path))
    for n in range(3):
        table = store.append("m", "t", spark.createDataFrame([(n,)], "x long"))
    folders = (tmp_path / "m" / "t" / "loads").glob("_load=*")  # the first holds the columns
    assert sorted(r.x for r in table.collect()) == [0, 1, 2]
    assert sorted(spark.read.parquet(str(p)).count() for p in folders) == [0, 1, 1, 1]
