import zlib

from hiremart.llm.sharding import deal_groups, shard_by_bytes


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, size long")


def test_shards_are_balanced_whole_and_gapless(spark):
    rows = [(i, f"{i} " + "x" * (i % 37) if i % 11 else None, 5) for i in range(2000)] + [(7, "same", 5)] * 700 + [(None, "é", 1)]
    out = shard_by_bytes(_docs(spark, rows), 8).collect()
    assert len(out) == len(rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in out) == sorted(
        (i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    total = sum(r.size for r in out)
    for shard in range(8):
        own = [r for r in out if r.shard == shard]
        assert abs(sum(r.size for r in own) - total / 8) <= 0.01 * total / 8 + 40
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_equal_texts_share_a_shard(spark):
    # Group sizes from two copies to an eighth of all rows; 5000 rows are one text, more than a shard holds.
    rows = [(i, f"text {i % 300}", None) for i in range(900)] + [(i, f"many {i % 7}", None) for i in range(6000)]
    rows += [(i, "most of all", None) for i in range(5000)] + [(i, f"own {i}", None) for i in range(4000)]
    out = shard_by_bytes(_docs(spark, rows), 6).collect()
    homes, sizes = {}, [0] * 6
    for r in out:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
        sizes[r.shard] += r.size
    assert len(out) == len(rows) and max(sizes) - min(sizes) < 0.05 * max(sizes)
    assert [crc for crc, h in homes.items() if len(h) > 1] == [zlib.crc32(b"most of all")]
    assert all(sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out))) for s in range(6))


def test_groups_go_to_the_emptiest_shard():
    assert deal_groups([(1, 50), (2, 30), (3, 30), (4, 10)], 2) == ({1: 0, 2: 1, 3: 1, 4: 0}, [60, 60])


def test_one_very_long_text(spark):
    out = shard_by_bytes(_docs(spark, [(1, "x" * 1_000_000, 0), *((i, "short", 0) for i in range(2, 40))]), 4).collect()
    assert len(out) == 39 and len({r.shard for r in out if r.size == 6}) == 1


def test_empty_table(spark):
    assert shard_by_bytes(_docs(spark, [])).collect() == []
