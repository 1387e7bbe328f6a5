import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hiremart.llm.quality import COUNTS, best_threshold, fit_forest, judge_quality, keep_good_documents, text_statistics

WORD = r"[^\x20\x09-\x0D]+"


def _plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines, seen, dups = text.split("\n"), set(), 0
    for line in lines:
        if re.search(WORD, line):
            dups += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(covered))


def test_counts_equal_a_plain_version():
    rng = random.Random(2)
    texts = [None, "", "\n\n", " a\na\n a\na", "é ß  x\x1cy", "one two three four five six seven eight " * 3, "a\r\na\r\n#|<>", "end\n"]
    texts += ["".join(rng.choice("ab \n#é") for _ in range(rng.randint(0, 90))) for _ in range(300)]
    got = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        assert tuple(int(got[c][i]) for c in COUNTS) == _plain(text), repr(text)


def test_forest_scores_outliers_higher():
    rng = np.random.default_rng(0)
    rows = np.concatenate([rng.normal(0, 1, (2000, 3)), rng.normal(9, 1, (20, 3))])
    scores = fit_forest(rows).scores(rows)
    assert scores[2000:].min() > np.quantile(scores[:2000], 0.99)


def test_threshold_keeps_good_rows():
    h = np.array([[90, 0], [9, 5], [1, 5], [0, 90]])
    assert best_threshold(h, 0.0) == 3
    assert best_threshold(h, 0.02) == 2
    assert best_threshold(np.zeros((4, 2)), 0.1) == 4


def _text(rng, junk):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(30, 200))]
    return " ".join(w.upper() + "!!" if junk else w + "." * (rng.random() < 0.1) for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, i % 10 == 0), 1) for i in range(1500)] + [(None, None, 1), (7777, "short", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(700)] + [(None, 1), (3, None)], "doc_id long, quality long")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    held_out = [got[i].kept == (i % 10 != 0) for i in range(700, 1500)]
    assert np.mean(held_out) > 0.98
    assert not got[None].kept and got[7777].base_failed
    good = keep_good_documents(docs, labels)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == sorted(i for i, r in got.items() if r.kept)


@pytest.mark.parametrize("n", [0, 40])
def test_without_labels_only_base_rules_decide(spark, n):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, _text(rng, False)) for i in range(n)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality long")
    assert all(r.kept for r in judge_quality(docs, labels).collect())
