"""Unit tests of column expressions and connectors on small hand-made frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hiremart.functions import dates as D
from hiremart.functions import scalars as S


def one(spark, expr, value=None, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_round_half_away_follows_binary_value(spark):
    assert one(spark, S.round_half_away(F.col("x"), 2), 1.005) == 1.0
    assert one(spark, S.round_half_away(F.col("x"), 0), 2.5) == 3.0
    assert one(spark, S.round_half_away(F.col("x"), 0), -2.5) == -3.0
    assert one(spark, S.bankers_to_int(F.col("x")), 2.5) == 2
    assert one(spark, S.bankers_to_int(F.col("x")), 3.5) == 4


def test_safe_arithmetic(spark):
    assert one(spark, S.safe_divide(F.lit(1.0), F.col("x")), 0.0) is None
    assert one(spark, S.safe_ln(F.col("x")), 0.0) is None
    assert one(spark, S.pct_change(F.lit(5), F.col("x")), None) is None
    assert one(spark, S.pct_change(F.lit(3), F.col("x")), 2.0) == 50.0


def test_concat_skips_null(spark):
    assert one(spark, S.concat_skip_null(F.lit("a"), F.col("x"), F.lit("b")), None, "x string") == "ab"
    assert one(spark, F.concat(F.lit("a"), F.col("x")), None, "x string") is None


def test_band_and_recode(spark):
    rows = [(250000.0,), (150000.0,), (99999.0,), (None,)]
    df = spark.createDataFrame(rows, "x double")
    got = [r[0] for r in df.select(S.band("x", [(200000, "Very High"), (100000, "Medium")], "Low", "n/a")).collect()]
    assert got == ["Very High", "Medium", "Low", "n/a"]
    df = spark.createDataFrame([("Data Engineer",), ("data engineer",), (None,)], "x string")
    got = [r[0] for r in df.select(S.recode("x", {"Data Engineer": "Engineering"}, "Other")).collect()]
    assert got == ["Engineering", "Other", "Other"]


def test_null_safe_flags(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "x boolean")
    assert [r[0] for r in df.select(S.is_true("x")).collect()] == [True, False, False]
    assert df.select(F.count_if(S.is_true("x"))).first()[0] == 1
    pairs = spark.createDataFrame([(1, 1), (1, None), (None, None)], "a int, b int")
    assert [r[0] for r in pairs.select(S.is_distinct_from("a", "b")).collect()] == [False, True, False]


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 2, 1)), (dt.datetime(2024, 3, 3, 9), dt.datetime(2024, 3, 3, 10))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    r = df.select(
        D.months_crossed("a", "b").alias("m"),
        D.days_crossed("a", "b").alias("d"),
        D.month_start("a").alias("ms"),
        D.weekday_number("a").alias("wd"),
        D.weekday_name("a").alias("wn"),
        D.year_quarter("a").alias("yq"),
        D.shift("a", months=1).alias("s"),
    ).collect()
    assert r[0]["m"] == 1 and r[0]["d"] == 1
    assert r[0]["ms"] == dt.date(2024, 1, 1)
    assert r[1]["wd"] == 0 and r[1]["wn"] == "Sunday"  # 2024-03-03 was a Sunday
    assert r[0]["yq"] == "2024-Q1"
    assert r[0]["s"] == dt.datetime(2024, 2, 29, 12)


def test_between_on_timestamp_excludes_last_day_after_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 31, 0, 0),), (dt.datetime(2023, 3, 31, 12, 0),)], "t timestamp_ntz")
    lo, hi = F.lit("2023-01-01").cast("timestamp_ntz"), F.lit("2023-03-31").cast("timestamp_ntz")
    assert df.filter(F.col("t").between(lo, hi)).count() == 1


def test_month_and_date_series(spark):
    from hiremart.sources.tables import date_series, month_series

    months = [r[0] for r in month_series(spark, "2024-11-01", "2025-02-01").collect()]
    assert months == [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert date_series(spark, "2024-02-27", "2024-03-01").count() == 4


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    from hiremart.sources.files import read_csv_inferred, read_csv_typed, write_csv

    # Awkward text made up for the test: commas, doubled quotes, a newline,
    # surrounding spaces, an empty string and a NULL.
    rows = [(1, 'a, "quoted" word', "  padded  "), (2, "line\nbreak", ""), (3, None, "x")]
    schema = "id bigint, t string, u string"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path, compression="gzip")
    back = read_csv_typed(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    inferred = read_csv_inferred(spark, path)
    assert inferred.count() == 3


def test_json_and_many_files(spark, tmp_path):
    from hiremart.sources.files import read_json
    from hiremart.sources.tables import read_many, rows_per_file

    (tmp_path / "a.log").write_text("one\ntwo\n")
    (tmp_path / "b.log").write_text("three\n")
    (tmp_path / "skip.txt").write_text("nope\n")
    df = read_many(spark, str(tmp_path), "*.log")
    assert sorted((r["source"], r["row_count"]) for r in rows_per_file(df).collect()) == [("a.log", 2), ("b.log", 1)]
    (tmp_path / "j").mkdir()
    (tmp_path / "j" / "r.json").write_text('{"id": 1, "name": "x"}\n{"id": 2}\n')
    got = read_json(spark, str(tmp_path / "j"), spark.createDataFrame([], "id bigint, name string").schema)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [(1, "x"), (2, None)]


def test_clean_table_tidies_names_and_rows(spark):
    from hiremart.operators.cleaning import clean_table

    df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, None), ("b", 2)], "` Full Name ` string, `Age` int"
    )
    out = clean_table(df)
    assert out.columns == ["full_name", "age"]
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("b", 2)]


def test_window_helpers(spark):
    from hiremart.operators.windows import partition_stats, qualify, top_category, top_n_per_group
    from pyspark.sql import Window

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 7.0)], "g string, v double")
    stats = {(r["g"], r["v"]): r for r in partition_stats(df, ["g"], "v").collect()}
    assert stats[("a", 1.0)]["group_avg"] == 2.0 and stats[("a", 1.0)]["diff_from_avg"] == -1.0
    assert stats[(None, 7.0)]["group_count"] == 1
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 1)
    assert sorted((r["g"] or "", r["v"]) for r in top.collect()) == [("", 7.0), ("a", 3.0), ("b", 5.0)]
    q = qualify(df, F.row_number().over(Window.partitionBy("g").orderBy("v")), lambda c: c == 1)
    assert q.count() == 3
    cats = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (2, "x"), (2, "z")], "k int, c string")
    assert sorted(map(tuple, top_category(cats, ["k"], "c").collect())) == [(1, "y"), (2, "x")]


def test_upsert_and_append_helpers(spark):
    from hiremart.operators.merge import insert_ignore, update_from, upsert_replace
    from hiremart.operators.storage import append_rows, evolve_schema

    target = spark.createDataFrame([(1, "sql", 10), (2, "python", 20)], "id int, skill string, demand int")
    source = spark.createDataFrame([(2, "python", 99), (3, "spark", 5)], "id int, skill string, demand int")
    rep = sorted(map(tuple, upsert_replace(target, source, ["id"]).collect()))
    assert rep == [(1, "sql", 10), (2, "python", 99), (3, "spark", 5)]
    ign = sorted(map(tuple, insert_ignore(spark.createDataFrame(rep, target.schema), source, ["id"]).collect()))
    assert ign == rep  # replace then ignore on the same key keeps the replaced values
    counts = spark.createDataFrame([(1, 7)], "id int, n int")
    upd = sorted(map(tuple, update_from(target, counts, ["id"], {"demand": "n"}, {"demand": F.lit(0)}).collect()))
    assert upd == [(1, "sql", 7), (2, "python", 0)]
    rows = spark.createDataFrame([(4, "go")], "id int, skill string")
    app = append_rows(target, rows, {"demand": F.lit(1)})
    assert sorted(map(tuple, app.collect()))[-1] == (4, "go", 1)
    ev = evolve_schema(target, add={"flag": F.lit(True)}, rename={"flag": "active"}, retype={"active": "int"}, drop=["skill"])
    assert ev.columns == ["id", "demand", "active"] and ev.first()["active"] == 1


def test_extend_dimension_keeps_ids(spark):
    from hiremart.operators.numbering import build_dimension, extend_dimension

    first = build_dimension(spark.createDataFrame([("b",), ("a",)], "name string"), ["name"], "id")
    more = spark.createDataFrame([("c",), ("a",), (None,), ("aa",)], "name string")
    ext = sorted(map(tuple, extend_dimension(first, more, ["name"], "id").collect()))
    assert ext == [(1, "a"), (2, "b"), (3, "aa"), (4, "c")]


def test_table_store_survives_a_new_session_view_loss(spark, tmp_path):
    """A store on the same root finds the newest published version even when
    its catalog views are gone, and ignores unpublished candidates."""
    from hiremart.operators.storage import TableStore

    store = TableStore(spark, str(tmp_path))
    store.replace("w", "t", spark.createDataFrame([(1,)], "x int"))
    store.replace("w", "t", spark.createDataFrame([(2,)], "x int"))
    store.write_version("w", "t", spark.createDataFrame([(3,)], "x int"))  # written, never published
    spark.sql(f"DROP VIEW IF EXISTS {store.qualified('w', 't')}")
    assert [r[0] for r in TableStore(spark, str(tmp_path)).read("w", "t").collect()] == [2]
    renamed = store.rename("w", "t", "t2")
    assert [r[0] for r in renamed.collect()] == [2]
    assert not store.exists("w", "t")


def test_line_operators(spark):
    from hiremart.operators.lines import frequency_table, number_lines, replace_matches

    # Documents made up for the test.
    docs = spark.createDataFrame([(1, "a b\nERROR x\n"), (2, "solo")], "doc_id bigint, text string")
    lines = number_lines(docs, "doc_id", "text")
    assert sorted(map(tuple, lines.collect())) == [(1, 1, "a b"), (1, 2, "ERROR x"), (1, 3, ""), (2, 1, "solo")]
    first = replace_matches(lines, "[a-z]", "#", first_only=True)
    assert sorted(r["line"] for r in first.collect()) == sorted(["", "#olo", "# b", "ERROR #"])
    freq = frequency_table(lines, ["source"])
    assert [tuple(r) for r in freq.collect()] == [(1, 3), (2, 1)]


@pytest.mark.parametrize("descending", [False, True])
def test_value_ranks_equal_window_functions(spark, descending):
    """Distributed ranks equal the window functions, with one hot tie group
    spread over many partitions and a NULL group."""
    from pyspark.sql import Window

    from hiremart.operators.windows import value_ranks

    rows = [(i, "hot", 100.0) for i in range(300)] + [(1000 + i, "hot", float(i % 7)) for i in range(50)]
    rows += [(2000 + i, None, float(i % 3)) for i in range(10)] + [(3000, "one", 5.0), (3001, "nulls", None)]
    df = spark.createDataFrame(rows, "id bigint, g string, v double").repartition(13)
    got = value_ranks(df, ["g"], "v", "id", descending).select("id", "row_num", "rnk", "dense_rnk", "pct_rank", "group_size")
    order = F.col("v").desc() if descending else F.col("v").asc()
    w = Window.partitionBy("g").orderBy(order)
    expected = df.filter(F.col("v").isNotNull()).select(
        "id",
        F.row_number().over(Window.partitionBy("g").orderBy(order, F.col("id"))).alias("row_num"),
        F.rank().over(w).alias("rnk"),
        F.dense_rank().over(w).alias("dense_rnk"),
        F.percent_rank().over(w).alias("pct_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("group_size"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_cast_columns_safe_and_strict(spark):
    from pyspark.errors import PySparkException

    from hiremart.operators.cleaning import cast_columns

    df = spark.createDataFrame([("12", "2024-02-29", "true"), ("N/A", "not a date", "maybe")], "a string, d string, b string")
    out = cast_columns(df, {"a": "int", "d": "date", "b": "boolean"}).collect()
    assert tuple(out[0]) == (12, dt.date(2024, 2, 29), True)
    assert tuple(out[1]) == (None, None, None)
    with pytest.raises(PySparkException):
        cast_columns(df, {"a": "int"}, strict=True).collect()
