"""Fill-in-the-middle training texts: prefix and suffix first, the middle last.

Cuts are given in code points, texts arrive as UTF-8 bytes.  Most characters
take one byte, so only the others are written down: where they stand and how
many bytes more they take.  A binary search in that short list turns a cut into
a byte position; all text between two of them needs plain addition only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.words import chunks
from hiremart.sources.tables import read_table

#: Marks in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class CharIndex:
    """Code point and byte positions in the joined bytes of several texts."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.data = memoryview(body if body is not None else b"")[self.bounds[0] : self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        data = np.frombuffer(self.data, np.uint8)
        self._bytes = np.flatnonzero(data >= 0xC0)  # first bytes of characters with several
        lead = data[self._bytes]
        self._excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self._chars = self._bytes - self._excess[:-1]

    def char_at(self, byte: np.ndarray) -> np.ndarray:
        return byte - self._excess[np.searchsorted(self._bytes, byte)]

    def byte_at(self, char: np.ndarray) -> np.ndarray:
        return char + self._excess[np.searchsorted(self._chars, char)]


def seeded_draws(key: Column, seed: int, n: int) -> list[Column]:
    """``n`` (8 at most) numbers below 2**32 from the SHA-256 of ``seed:key``; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1,
    plain_percent: int = 10, suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Rearrange whole texts; return ``key``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Two seeded cuts part each text (``n`` code points) into prefix, middle and
    suffix.  ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or
    "plain": ``plain_percent`` of the texts, empty and null ones, and those that
    hold a mark themselves stay as they are and have null lengths.  Draws depend
    on the key and the seed alone, so equal rows give equal results.
    """
    if any(m[1:].count(first[0]) for m in marks for first in marks) or len(set(marks)) < 3:
        raise ValueError("a mark's first character may not stand at a later place of any mark")
    lead, back, middle_mark = (m.encode() for m in marks)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(1)):
                keys, *draws = (batch.column(i).slice(at, len(part)) for i in (0, 2, 3, 4, 5))
                at += len(part)
                index = CharIndex(part)
                first = index.char_at(index.bounds)
                n = np.diff(first)
                h = [d.to_numpy() for d in draws]
                cuts = np.sort([h[0] % (n + 1), h[1] % (n + 1)], axis=0)
                plain = (n == 0) | (h[2] % 100 >= 100 - plain_percent)
                for mark in marks:
                    plain |= pc.fill_null(pc.match_substring(part, mark), False).to_numpy(zero_copy_only=False)
                suffix_first = h[3] % 100 < suffix_first_percent
                one, two = (index.byte_at(first[:-1] + c) for c in cuts)
                out = []
                for a, b, c, d, whole, spm in zip(index.bounds[:-1], one, two, index.bounds[1:], plain, suffix_first):
                    body = index.data
                    if whole:
                        out.append(bytes(body[a:d]))
                    elif spm:
                        out.append(b"".join((back, body[c:d], lead, body[a:b], middle_mark, body[b:c])))
                    else:
                        out.append(b"".join((lead, body[a:b], back, body[c:d], middle_mark, body[b:c])))
                form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
                yield pa.record_batch(
                    [
                        keys, pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[0], mask=plain),
                        pa.array(cuts[1] - cuts[0], mask=plain), pa.array(out, pa.binary()).cast(pa.string()),
                    ],
                    ["key", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), *seeded_draws(F.col(key), seed, 4))
    return rows.mapInArrow(
        rearrange, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("key", key)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    lead, back, middle = marks

    def after(part: Column, mark: str) -> Column:
        return F.substring_index(part, mark, -1)

    front = F.substring_index(output, middle, 1)
    in_order = F.concat(after(F.substring_index(front, back, 1), lead), after(output, middle), after(front, back))
    moved = F.concat(after(front, lead), after(output, middle), after(F.substring_index(front, lead, 1), back))
    return F.when(form == "psm", in_order).when(form == "spm", moved).otherwise(output)


def infilling_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of all documents rearranged for infilling, and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, base, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
