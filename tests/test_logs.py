import pytest

from hiremart.plans import logs as g
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (g.log_head_tail, g.LOG_HEAD_TAIL_SQL),
    (g.log_error_lines, g.LOG_ERROR_LINES_SQL),
    (g.log_match_counts, g.LOG_MATCH_COUNTS_SQL),
    (g.log_match_context, g.LOG_MATCH_CONTEXT_SQL),
    (g.log_level_counts, g.LOG_LEVEL_COUNTS_SQL),
    (g.log_clean_lines, g.LOG_CLEAN_LINES_SQL),
    (g.log_text_counts, g.LOG_TEXT_COUNTS_SQL),
    (g.log_error_summary, g.LOG_ERROR_SUMMARY_SQL),
    (g.log_rows_loaded, g.LOG_ROWS_LOADED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql)


def test_parse_both_formats(spark):
    # Log lines made up for the test.
    rows = [
        ("a.log", 1, "[2024-01-02 03:04:05]  [warning] Disk low\r"),
        ("a.log", 2, "    at module.fn (line 3)"),
        ("b.jsonl", 1, '{"timestamp": "2024-01-03 00:00:01", "level": "error", "message": "Loaded 5 rows to t1"}'),
        ("b.jsonl", 2, "not json"),
    ]
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, line string")
    out = {(r["log_file"], r["line_no"]): r for r in g.parse_log_lines(df).collect()}
    assert out[("a.log", 1)]["level"] == "WARN"
    assert out[("a.log", 1)]["message"] == "Disk low"
    assert out[("a.log", 2)]["level"] is None
    assert out[("b.jsonl", 1)]["level"] == "ERROR"
    assert str(out[("b.jsonl", 1)]["ts"]) == "2024-01-03 00:00:01"
    assert out[("b.jsonl", 2)]["level"] is None
    loaded = [tuple(r) for r in g.rows_loaded(df).collect()]
    assert loaded == [("t1", 1, 5)]
