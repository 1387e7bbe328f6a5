import random
import re

import pytest

from hiremart.llm.components import connected_components
from hiremart.llm.near_duplicates import SHARE, document_groups, improbable, kept_shingles, near_duplicate_groups, probable

WORD = r"[^\x20\x09-\x0D]+"


def _shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(rows):
    sets = [_shingles(t) for _, t in rows]
    home = list(range(len(rows)))

    def top(i):
        while home[i] != i:
            i = home[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if rows[i][0] is not None and rows[j][0] is not None and sets[i] and sets[j]:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    home[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[top(i)] = min(least.get(top(i), key), key)
    return sorted(((k, len(s), None if k is None else least[top(i)]) for i, ((k, _), s) in enumerate(zip(rows, sets))), key=str)


def _edit(rng, words, times):
    words = list(words)
    for _ in range(times):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1, 2])] = [f"edit{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return words


def _family(rng, copies, length, edits, vocabulary):
    base = [rng.choice(vocabulary) for _ in range(length)]
    return [" ".join(_edit(rng, base, rng.randint(0, edits))) for _ in range(copies)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "a b c", "A b  c", "a b c d", "a b c d e f", "x " * 500]
    for _ in range(12):
        texts += _family(rng, rng.choice([1, 2, 3, 9]), rng.randint(6, 250), 9, vocabulary)
    texts += _family(rng, 120, 140, 14, vocabulary)
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts += [f"{passage} {' '.join(rng.choice(vocabulary) for _ in range(rng.randint(5, 90)))}" for _ in range(60)]
    chain = [rng.choice(vocabulary) for _ in range(100)]
    for _ in range(15):  # each copy differs from the last a little, the ends much
        chain = _edit(rng, chain, 2)
        texts.append(" ".join(chain))
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1]), (0, "another text under a used id")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n long, node long")
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == _brute_force(rows)


def test_linked_sets_keep_enough_in_common():
    rng = random.Random(9)
    for _ in range(3000):
        n = rng.choice([1, 2, 3, 5, 17, 40, 200])
        both = {rng.random() for _ in range(n)}
        room = n // 3  # so that both / all >= 75%
        more = rng.randint(0, room)
        a = sorted(both | {rng.random() * rng.choice([1, 0.01]) for _ in range(more)})
        b = sorted(both | {rng.random() * rng.choice([1, 0.01]) for _ in range(room - more)})
        assert 100 * len(both) >= 75 * len(set(a) | set(b))
        kept_a, kept_b = a[: kept_shingles(len(a), 75)], b[: kept_shingles(len(b), 75)]
        assert len(set(kept_a) & set(kept_b)) >= min(len(both), 1 + max(len(a), len(b)) // SHARE)


def test_filter_passes_every_key_and_few_others(spark):
    rows, keys = spark.range(50000).withColumnRenamed("id", "place"), spark.range(0, 50000, 7)
    got = {r.place for r in probable(rows, "place", keys, "id").collect()}
    assert got >= set(range(0, 50000, 7)) and len(got) < 7143 + 100
    assert probable(rows, "place", keys.limit(0), "id").count() == 0
    assert {r.place for r in improbable(rows, "place", keys, "id").collect()} == set(range(50000)) - got
    assert improbable(rows, "place", keys.limit(0), "id").count() == 50000
    named = spark.createDataFrame([(1, 5), (2, 6), (None, 7)], "word int, marks int")
    assert set(map(tuple, improbable(named, "word", named.filter("word = 1"), "word").collect())) == {(2, 6), (None, 7)}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 900), (7, 7)], "u long, v long")
    got = {r.u: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 900: 500}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_groups(spark, str(tmp_path)).collect() == []
