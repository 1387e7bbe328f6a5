"""Web archives: write captures as WARC records and assemble them again.

A capture is three records: the request, the response (or a revisit, when an
earlier capture has the same payload) and metadata.  Request and metadata name
the response's record in ``WARC-Concurrent-To``; the reader joins the three on
it and returns one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, digest string, http_length long, payload string, fields map<string,string>"
_BATCH_BYTES = 4 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, date: str, block: str, **headers: str | None) -> str:
    """One record as text; the text writer's line separator ends its block."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date}
    named |= {k.replace("_", "-"): v for k, v in headers.items() if v is not None}
    lines = [VERSION, *(f"{k}: {v}" for k, v in named.items()), f"Content-Length: {len(block.encode())}", "", block]
    return "\r\n".join(lines)


def write_captures(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", captures_per_file: int = 1000
) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest ``page_id`` is a response and the others revisit it.  A
    null html is an empty payload, a null url an empty one; repeated rows are
    captures of their own.  ``captures_per_file`` bounds the archives' size.
    """
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("page_id").cast("string"),
        F.struct(
            F.col("page_id").isNull().alias("late"), F.col("page_id").alias("page"), F.monotonically_increasing_id().alias("row")
        ).alias("rank"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("sha", F.sha1(F.col("html").cast("binary")))
    # Copies are few beside the pages, and partial sums keep a payload that
    # very many pages share out of any single task.
    shared = (
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("sha", F.col("first.page").cast("string").alias("first_page"), F.col("first.row").alias("first_row"))
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[str] = []
            size = 0
            for r in (x for i in range(batch.num_rows) for x in batch.slice(i, 1).to_pylist()):
                own = f"{r['row']}:{r['page_id'] or ''}"
                first = None if r["first_row"] in (None, r["row"]) else f"{r['first_row']}:{r['first_page'] or ''}"
                response, body = f"<urn:capture:{own}:response>", r["html"]
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body.encode())}\r\n\r\n"
                out += [
                    _record(
                        "request", f"<urn:capture:{own}:request>", date, "GET / HTTP/1.1\r\n\r\n",
                        WARC_Target_URI=r["url"], WARC_Concurrent_To=response, Content_Type="application/http; msgtype=request",
                    ),
                    _record(
                        "revisit" if first else "response", response, date, head if first else head + body,
                        WARC_Target_URI=r["url"], WARC_Payload_Digest="sha1:" + payload_digest(body.encode()),
                        WARC_Refers_To=first and f"<urn:capture:{first}:response>", WARC_Profile=REVISIT_PROFILE if first else None,
                        Content_Type="application/http; msgtype=response",
                    ),
                    _record(
                        "metadata", f"<urn:capture:{own}:metadata>", date, f"page_id: {r['page_id'] or ''}\r\n",
                        WARC_Target_URI=r["url"], WARC_Concurrent_To=response, Content_Type="application/warc-fields",
                    ),
                ]
                size += len(body)
                if size > _BATCH_BYTES:
                    yield pa.record_batch([pa.array(out, pa.string())], ["value"])
                    out, size = [], 0
            yield pa.record_batch([pa.array(out, pa.string())], ["value"])

    columns = ("row", "page_id", "url", "html", "first_page", "first_row")
    written = rows.drop("rank").join(shared, "sha", "left").select(*columns).mapInArrow(records, "value string")
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", 3 * captures_per_file
    ).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, by their stated lengths."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        h = _headers(stream)
        block = io.BytesIO(stream.read(int(h["content-length"])))
        kind = h["warc-type"]
        http, fields, payload = {}, None, None
        if kind in ("response", "revisit"):
            block.readline()
            http = _headers(block)
            payload = block.read().decode("utf-8", "replace") if kind == "response" else None
        elif kind == "metadata":
            fields = _headers(block)
        yield {
            "record_id": h["warc-record-id"], "type": kind, "concurrent_to": h.get("warc-concurrent-to"),
            "refers_to": h.get("warc-refers-to"), "uri": h.get("warc-target-uri"),
            "digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "http_length": int(http["content-length"]) if "content-length" in http else None,
            "payload": payload, "fields": list(fields.items()) if fields is not None else None,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record of the archives under ``path``.

    An archive is read as a whole, so each must fit in a task's memory.
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "map<string,string>": pa.map_(pa.string(), pa.string())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_archive(content.as_py()):
                    held.append(record)
                    size += len(record["payload"] or "")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture`` (response id), ``request``, ``response``, ``metadata``.

    A record that a crawler left out is null.  Records other than the four
    capture types are left aside.
    """
    whole = F.struct("record_id", "type", "refers_to", "uri", "digest", "http_length", "payload")
    is_response = F.col("type").isin("response", "revisit")

    def one(condition, value):
        return F.first(F.when(condition, value), ignorenulls=True)

    return (
        records.filter(F.col("type").isin("request", "response", "revisit", "metadata"))
        .groupBy(F.when(is_response, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("capture"))
        .agg(
            one(F.col("type") == "request", F.struct("record_id", "uri")).alias("request"),
            one(is_response, whole).alias("response"),
            one(F.col("type") == "metadata", F.struct(F.col("record_id"), F.map_entries("fields").alias("fields"))).alias("metadata"),
        )
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = new_run_dir(spark, "archives")
    pages = read_table(spark, base, "pages")
    write_captures(pages, path)
    captures = assemble_captures(read_records(spark, path))
    page_type = pages.schema["page_id"].dataType

    def page_of(record_id):
        return F.nullif(F.regexp_extract(record_id, r"^<urn:capture:\d+:(.*):response>$", 1), F.lit("")).cast(page_type)

    fields = F.map_from_entries("metadata.fields")
    body = F.col("response.payload")
    return captures.select(
        F.nullif(fields["page_id"], F.lit("")).cast(page_type).alias("page_id"),
        F.coalesce(F.octet_length(body).cast("long"), "response.http_length").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", page_of(F.col("response.refers_to"))).alias("refers_to"),
    )
