import random

import numpy as np
from pyspark.sql import functions as F

from hiremart.llm.fingerprints import add_fingerprints, band_lexicon, likeness


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, term long")


def test_lexicon_is_the_frequency_band(spark):
    texts = [f"the w{i % 50} only{i}" for i in range(1000)] + [None, ""]
    got = band_lexicon(_docs(spark, texts), rarest=0.01, commonest=0.5)
    assert len(got) == 50


def test_edits_keep_most_and_other_texts_none(spark):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}{c}" for a in "bcdfgh" for b in "aeiou" for c in "klmnprst"]
    words = [[rng.choice(vocabulary) + rng.choice(["", "s", "ed"]) for _ in range(rng.randint(20, 300))] for _ in range(200)]
    rows = [(i, " ".join(w), " ".join(w[: len(w) * 4 // 5] + ["new"] * (len(w) // 5)), " ".join(words[i - 1])) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    lexicon = band_lexicon(df, rarest=0.0, commonest=0.2)
    marked = add_fingerprints(df, lexicon, {"text": "a", "edited": "b", "other": "c"})
    got = marked.select(likeness("a", "b"), likeness("a", "c")).collect()
    edited, other = np.array([tuple(r) for r in got]).T
    assert edited.mean() > 0.55 and (edited > other).mean() > 0.98


def test_edited_copies_in_a_large_group_stay_alike(spark):
    # Made-up texts: a third of the rows are copies of one text, each with other edits.
    rng = random.Random(4)
    vocabulary = [f"{a}{b}{c}{d}" for a in "bcdfgh" for b in "aeiou" for c in "klmnprst" for d in ("", "s", "ed", "er")]
    texts = [[rng.choice(vocabulary) for _ in range(60)] + ["the", "of"] for _ in range(600)]
    original = texts[0]
    for i in range(1, 200):
        texts[i] = original[:42] + texts[i][42:] if i % 2 else [rng.choice(vocabulary) if rng.random() < 0.1 else w for w in original]
    df = spark.createDataFrame([(i, " ".join(t), " ".join(original)) for i, t in enumerate(texts)], "doc_id long, text string, original string")
    lexicon = band_lexicon(df, commonest=0.15)
    marked = add_fingerprints(df, lexicon, {"text": "a", "original": "b"}).orderBy("doc_id")
    near = np.array([r[0] for r in marked.select(likeness("a", "b")).collect()])
    assert near[0] == 1 and near[1:200].mean() > 0.5 and near[1:200].min() > 0.1
    assert near[200:].mean() < 0.15
    common = band_lexicon(df.select(F.lit("the of").alias("text")).limit(1))
    assert len(common) == 2 and not np.isin(common, lexicon).any()


def test_odd_texts(spark):
    texts = [None, "", " \n", "same text", "SAME  text", "x" * 50_000, "a " * 20_000]
    marked = add_fingerprints(_docs(spark, texts), np.zeros(0, np.uint64), {"text": "print"}).orderBy("doc_id").collect()
    prints = [r.print for r in marked]
    assert prints[:3] == ["", "", ""] and prints[3] == prints[4] and len(set(prints)) == 4
    assert add_fingerprints(_docs(spark, []), np.zeros(0, np.uint64), {"text": "print"}).collect() == []
