import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from hiremart.llm.packing import pack, pack_documents, plan_sequences
from hiremart.llm.tokens import count_tokens, load_tokenizer, tokenizer_spec

TEXTS = [
    None, "", "   \n\t", "Hello, World! it's 42", "Σίσυφος ΣΊΣΥΦΟΣ été İstanbul", "a b c\x1cd",
    "see <|endoftext|>x and <|startoftext|>", "word " * 3000, "同じ文章 " * 40, "x" * 5000, "same", "same",
]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, 1, 2) for i, t in enumerate(TEXTS)] + [(0, "repeated row", 1, 2)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, hash long")


@pytest.mark.parametrize("frequent", [0, 3, 1 << 18])
def test_counts_equal_whole_text_encoding(docs, spec, frequent):
    tokenizer = load_tokenizer(spec)
    expected = sorted(
        (r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in docs.collect()
    )
    got = count_tokens(docs, spec, frequent=frequent).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == expected


def test_packed_pieces_hold_the_tokenizers_ids(docs, spec):
    tokenizer = load_tokenizer(spec)
    expected = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[at : at + 512], "<u4")
            expected.append((r.doc_id is None, r.doc_id or 0, n, at, len(part), zlib.crc32(part.tobytes())))
    got = pack_documents(docs, spec, capacity=512).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    _assert_gapless(got, 512)


def _assert_gapless(rows, capacity):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_packing_is_close_to_the_least_possible(spark):
    rng = np.random.default_rng(5)
    lengths = [int(x) for x in np.minimum(1 + rng.exponential(60, 3000), 256)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lengths)], "id long, length long")
    n = _assert_gapless(pack(rows, 256).collect(), 256)
    assert n <= -(-sum(lengths) // 256) + 1


def test_plan_uses_exact_complements():
    # 10 = 7+3 = 6+2+2 = 5+3+1+1, so nothing needs padding.
    assert plan_sequences({7: 5, 3: 6, 6: 4, 2: 8, 5: 1, 1: 2}, 10)[1] == 10
    assert plan_sequences({}, 10)[1] == 0
    assert plan_sequences({1: 25}, 10)[1] == 3


def test_empty_tables(spark, spec):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, spec).collect() == []
    assert pack_documents(empty, spec).collect() == []
