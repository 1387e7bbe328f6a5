import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hiremart.llm.infilling import fill_in_middle, original_text

ODD = [None, "", "a", "é", "漢字", "🙂🙂🙂", "a🙂é漢 b\n" * 50, "has <S> inside", "<P", "x<", "<M>", "<<P S>M", "z" * 30_000 + "ü" + "y" * 30_000]


def _expected(key, text, seed=1):
    """The same rearrangement on Python strings, which count in code points."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_string_slicing_and_restores(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("ab <>PSM\né漢🙂") for _ in range(rng.randint(0, 60))) for _ in range(600)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "same id", "x"), (5, "same id", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    made = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in made.collect()), key=repr)
    assert got == sorted(((k, *_expected(k, t), t or "") for k, t, _ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_other_columns_marks_and_empty_table(spark):
    docs = spark.createDataFrame([("k1", "some words")], "name string, body string")
    marks = ("[pre]", "[suf]", "[mid]")
    made = fill_in_middle(docs, "body", "name", plain_percent=0, marks=marks)
    row = made.select("name", "form", "output", original_text(F.col("output"), F.col("form"), marks).alias("back")).first()
    assert row.name == "k1" and row.back == "some words" and "[mid]" in row.output
    assert fill_in_middle(docs.limit(0), "body", "name").collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(docs, "body", "name", marks=("<a<", "<b>", "<c>"))
