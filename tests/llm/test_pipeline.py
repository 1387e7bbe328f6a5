import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, junk=False):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(40, 120))]
    return " ".join(w.upper() + "!!" if junk else w + "." * (rng.random() < 0.1) for w in words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    texts = [_text(rng, i % 12 == 0) for i in range(600)]
    texts[101] = texts[1]
    texts[102] = texts[2] + " more"
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(None, texts[5], None, None, None), (7, texts[7], "en", "s1", 1), (9999, None, "en", "s0", 0)]
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 12 != 0), 0) for i in range(600)], "doc_id long, quality long, toxic long").write.parquet(
        f"{base}/labels.parquet"
    )
    return base


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for _, step in pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append(Counter(r.doc_id for r in docs.collect()))
    clean, single, mixed = seen
    assert 9999 not in clean and sum(i % 12 == 0 for i in clean if i is not None) <= 3
    assert sum(i % 12 != 0 for i in clean if i is not None) >= 545
    assert clean[7] == 2 and single[7] == 1 and single[None] == 1 and 5 not in single
    assert {1, 2} <= set(single) and not {101, 102} & set(single)
    assert set(mixed) <= set(single) and max(mixed.values()) == 2
    places = pipeline.pack_sequences(spark, docs, folder).collect()
    assert Counter(r.doc_id for r in places if r.piece == 0) == mixed


def test_clashing_columns_shared_ids_and_repeated_rows(spark, folder):
    rng = random.Random(5)
    schema = "doc_id long, text string, source string, row_key string, copies int, nth int, key string, times int"
    texts = [_text(rng) for _ in range(120)]
    rows = [(i // 3, t, f"s{i % 2}", "k", 1, 2, "x", 3) for i, t in enumerate(texts)]  # three texts under each id
    rows += [(None, _text(rng), "s0", "k", 1, 2, "x", 3) for _ in range(5)] + [rows[4]] * 6 + [(900, texts[9], "s1", "k", 1, 2, "x", 3)]
    docs = spark.createDataFrame(rows, schema)
    single = pipeline.keep_one_of_each_group(spark, docs, folder)
    assert single.columns == docs.columns and Counter(map(tuple, single.collect())) == Counter(set(rows[:-1]))
    mixed = pipeline.mix_to_targets(spark, docs, folder)
    drawn = Counter(map(tuple, mixed.collect()))
    assert mixed.columns == docs.columns and set(drawn) <= set(rows)
    words = sum(n * len(r[1].split()) for r, n in drawn.items())
    assert abs(words / sum(len(r[1].split()) for r in rows) - 1.5) < 0.03
    given = Counter(rows)
    assert all(n <= 2 * given[r] for r, n in drawn.items())


def _rows_moved(plan):
    """Rows that the shuffles of an executed plan wrote."""
    name, below = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return _rows_moved(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _rows_moved(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(_rows_moved(below.apply(i)) for i in range(below.size()))


def test_texts_without_near_duplicates_stay_in_place(spark, folder):
    rng = random.Random(3)
    texts = [_text(rng) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, texts[0]), (501, texts[1]), (2, texts[2])]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        single = pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
        assert sorted(map(tuple, single.collect())) == rows[:400]
        assert 0 < _rows_moved(single._jdf.queryExecution().executedPlan()) < 40
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_whole_run(spark, folder):
    assert pipeline.run(spark, folder).count() > 500


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
