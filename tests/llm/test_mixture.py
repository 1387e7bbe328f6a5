import itertools
import random

import pytest

from hiremart.llm.mixture import capped_targets, mix_sources, mixed_documents, route_tokens


def test_targets_are_capped_and_shared_again():
    assert capped_targets([100, 100, 100], [3, 1, 2]) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert capped_targets([10, 1000], [3, 1]) == [20.0, 1495.0]
    assert capped_targets([], []) == [] and capped_targets([0, 0], [1, 1]) == [0.0, 0.0]


def test_flow_is_the_cheapest_that_fills_the_quotas():
    rng = random.Random(4)
    for _ in range(60):
        supply = [rng.randint(0, 3) for _ in range(3)]
        members = [set(rng.sample(range(2), rng.randint(1, 2))) for _ in supply]
        quotas = [rng.randint(0, 5) for _ in range(2)]
        best = None
        for f in itertools.product(*(range(2 * s + 1) for s in supply)):
            both = [x for x, m in zip(f, members) if len(m) == 2]
            alone = [sum(x for x, m in zip(f, members) if m == {s}) for s in range(2)]
            if any(a > q for a, q in zip(alone, quotas)) or sum(both) > sum(quotas) - sum(alone):
                continue
            key = (-sum(f), sum(max(0, x - s) for x, s in zip(f, supply)))
            best = min(best or key, key)
        got = route_tokens(supply, members, quotas, 2)
        assert (-sum(got), sum(max(0, x - s) for x, s in zip(got, supply))) == best


def test_mix_meets_targets_and_repeats(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice("abcd"), 1) for i in range(3000)] + [(3001, None, None, 1), (3002, "a b", None, 1)]
    rows += [(None, "null id", "a", 1), (5, "twice", "b", 1), (5, "twice", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixed_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_target = {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(by_target) == 5
    for (_, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= 2
    again = mixed_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_overlapping_sources(spark):
    rows = [(i, 10, ["a"] if i % 2 else ["a", "b"]) for i in range(400)]
    mix = mix_sources(spark.createDataFrame(rows, "key long, size long, sources array<string>"), weights=(1,)).collect()
    assert sum(r.taken for r in mix) == pytest.approx(6000, abs=20)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert mixed_documents(spark, str(tmp_path)).collect() == []
