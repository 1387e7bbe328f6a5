import pytest

from hiremart.llm.warc import archived_pages, assemble_captures, parse_archive, payload_digest, read_records, write_captures

# Made-up pages; one payload imitates archive records.
PAGES = [
    (5, "http://a.example/ x\r\ny", "<p>é</p>", "x"), (3, None, "<p>é</p>", "x"), (9, "u", None, "x"), (4, "u", "", "x"),
    (7, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x"), (8, "u", "z" * 300_000, "x"), (None, "u", "null id", "x"),
    (11, "u", "only", "x"), (11, "u", "only", "x"),
]


def test_pages_survive_the_archive(spark, tmp_path):
    base = str(tmp_path / "in")
    spark.createDataFrame(PAGES, "page_id long, url string, html string, fields string").write.parquet(f"{base}/pages.parquet")
    got = sorted(
        ((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(spark, base).collect()),
        key=str,
    )
    first = {5: 3, 9: 4}
    expected = []
    for i, (page, _, html, _) in enumerate(PAGES):
        body = (html or "").encode()
        to = 11 if i == 8 else first.get(page)
        expected.append((page, len(body), payload_digest(body), "revisit" if to else "response", to))
    assert got == sorted(expected, key=str)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, fields string")
    write_captures(pages, str(tmp_path / "w"), min_revisit_bytes=1000)
    captures = assemble_captures(read_records(spark, str(tmp_path / "w"))).collect()
    assert len(captures) == len(PAGES)
    assert {c.response.type for c in captures} == {"response"}
    assert sorted(c.response.payload for c in captures) == sorted(p[2] or "" for p in PAGES)
    assert all(c.request and c.metadata for c in captures)


def test_broken_archive_is_an_error():
    with pytest.raises(ValueError):
        list(parse_archive(b"HTTP/1.1 200 OK\r\n"))


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
