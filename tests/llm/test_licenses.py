import random
import re

from hiremart.llm.licenses import NAMES, NOTICES, TERMS, evaluate, expression_at, licences_in, scan_licenses


def _terms(text):
    return TERMS[evaluate(expression_at(text.encode()))]


def test_expressions():
    assert _terms("mit") == "permissive"
    assert _terms("gpl-2.0-only or mit and cc-by-nc-4.0") == "copyleft"  # "and" binds closer
    assert _terms("(gpl-2.0-only or mit) and cc-by-nc-4.0") == "restricted"
    assert _terms("gpl-2.0-only with classpath-exception-2.0") == "weak copyleft"
    assert _terms("apache-2.0 and gpl-3.0 with gcc-exception-3.1") == "weak copyleft"
    assert _terms("mit or somebodys-own") == "permissive" and _terms("somebodys-own") == "unknown"


def test_an_expression_ends_where_prose_begins():
    assert expression_at(b"mit or apache-2.0 */ int x;") == ["mit", "or", "apache-2.0"]
    assert expression_at(b"mit. and so on") == ["mit"]
    assert expression_at(b"mit and\napache-2.0") == ["mit"]
    assert expression_at(b"((mit or isc) and bsd-3-clause") == ["(", "(", "mit", "or", "isc", ")", "and", "bsd-3-clause", ")"]
    assert expression_at(b"(((") == expression_at(b"or mit") == expression_at(b"") == []
    assert licences_in(expression_at(b"gpl-2.0+ with classpath-exception-2.0 or x-1")) == ["gpl", "x-1"]


def test_finds_and_scores(spark):
    # Texts made up for this test.
    rows = [
        (0, "Released under the MIT License."),
        (1, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nint x;"),
        (2, "GNU General\n * Public License, and the Apache-License too"),
        (3, "emit license; mit licenses"),
        (4, "Licensed under CC BY-NC 4.0."),
        (5, "the license expression of a face"),
        (6, None),
        (7, ""),
        (7, ""),
        (None, "mit license " * 20_000),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (got[0].first_word, got[0].labels, got[0].score) == (3, ["mit"], 0.6)
    assert (got[1].labels, got[1].expressions, got[1].terms, got[1].named) == (["gpl", "mit"], ["(mit or gpl-2.0-only)"], "permissive", [])
    assert (got[2].named, got[2].n_named, got[2].first_word, got[2].last_word) == (["apache", "gpl"], 2, 0, 6)
    assert got[4].labels == ["cc-by", "cc-by-nc"] and got[4].named == ["cc-by"]
    for i in (3, 5, 6, 7):
        assert got[i].labels == [] and got[i].score == 0 and got[i].first_word is None and got[i].terms is None
    assert got[None].n_named == 20_000 and got[None].last_word == 39_998
    assert scan_licenses(docs).count() == len(rows)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_places_equal_a_search_word_by_word(spark):
    rng = random.Random(5)
    pool = ["mit", "license", "apache", "GNU", "general", "public", "cc", "by", "Nc", "é", "x1", "K", "lesser"]
    texts = ["".join(rng.choice(pool) + rng.choice([" ", "-", "\n", "_", " ", ", ", ""]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(lower))
        hits = [(k, label) for p, label in NAMES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        more = {label for p, label in NOTICES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()}
        places = [k for k, _ in hits]
        assert (got[i].n_words, got[i].n_named, got[i].named) == (len(words), len(hits), sorted({x for _, x in hits}))
        assert (got[i].first_word, got[i].last_word) == (min(places, default=None), max(places, default=None))
        assert got[i].labels == sorted(more | {x for _, x in hits})
