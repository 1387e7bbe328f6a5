import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from hiremart.llm.repetition import PRIME, find_runs, periodic_runs, restore, run_digests, transform, zero_mismatches


def _runs(words, shortest=12):
    """All maximal runs, found by trying every period at every place."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q) and j > i:
                best.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in best.items())


def _collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _made_up(rng, n):
    """Words from a small vocabulary with repeated stretches, some broken by one other word."""
    words = [rng.choice("abcdef") for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        q = rng.randint(1, max(1, n // 4))
        at = rng.randrange(n)
        words[at:at] = words[at : at + q] * rng.randint(1, 5)
    for _ in range(rng.randint(0, 2)):
        words[rng.randrange(len(words))] = "x"
    return words


def test_transform_round_trip_and_convolution():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, PRIME, (16, 3)).astype(np.uint64) for _ in range(2))
    assert (restore(transform(a)) == a).all()
    product = restore(transform(a) * transform(b) % np.uint64(PRIME))
    expected = [[sum(int(a[i, c]) * int(b[(k - i) % 16, c]) for i in range(16)) % PRIME for c in range(3)] for k in range(16)]
    assert product.tolist() == expected


def test_zero_mismatches_are_the_repeats_of_each_block():
    rng = np.random.default_rng(2)
    ids = rng.integers(1, 3, 300)
    starts = np.arange(0, 296, 4)
    at, distance = zero_mismatches(ids, starts, 4, 3, 30)
    expected = {(s, d) for s in starts for d in range(3, 31) if s + d + 4 <= 300 and (ids[s : s + 4] == ids[s + d : s + d + 4]).all()}
    assert {(a, d) for a, d in zip(at, distance)} == expected


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(3)
    for n in [*range(1, 40), *(rng.randint(40, 400) for _ in range(250))]:
        words = _made_up(rng, n)
        ids = np.array([ord(c) - 60 for c in words])
        shortest = rng.choice([2, 5, 12, 12, 30])
        assert [tuple(r) for r in find_runs(ids, len(ids), shortest)] == _runs(words, shortest), (words, shortest)


def test_texts_of_one_batch_keep_apart(spark):
    rng = random.Random(4)
    texts = [rng.choice(["", " "]) + rng.choice([" ", "\n", " \t "]).join(_made_up(rng, rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", " \n", "é 漢字 " * 9, "no no no " * 7, "same " * 12, "same " * 12, "same " * 11, "A a " * 8]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "b c " * 10, "clash")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(2))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs(words)
        assert [tuple(r) for r in got[key].runs] == runs and got[key].collapsed == _collapsed(words, runs)
    assert periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").limit(0)).collect() == []


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y " + "d " * 15), (2, "nothing")], "doc_id long, text string")
    one, two = run_digests(periodic_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 1, 15, 3, 5000)
    assert one.runs_sha256 == hashlib.sha256(b"1,15,3\n17,15,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b c y d").hexdigest()
    assert two[1:6] == (0, None, None, None, None) and two.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_long_texts(spark):
    texts = [("w" * 5 + " ") * 200_000, " ".join(map(str, range(100_000))), " ".join(map(str, range(60_000))) + " " + " ".join(map(str, range(60_000)))]
    found = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).withColumn("n", F.length("collapsed"))
    got = [([tuple(x) for x in r.runs], r.n) for r in found.orderBy("doc_id").collect()]
    assert got == [([(0, 200_000, 1)], 5), ([], len(texts[1])), ([(0, 120_000, 60_000)], len(texts[2]) // 2)]
