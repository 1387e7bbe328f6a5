import pytest

from hiremart.__main__ import main, resolve


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "result")
    main(["skills.top_demanded_skills", sf001, "--param", "k=3", "--param", "role=Data Analyst", "--out", out], spark=spark)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and rows[0]["demand_count"] >= rows[-1]["demand_count"]


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        resolve("skills.no_such_job")
    with pytest.raises(SystemExit):
        resolve("nowhere.job")
