"""I-Match fingerprints that survive partial edits.

Words that most documents use say nothing about one text, and words that next
to none uses are often slips.  So only terms within a band of inverse document
frequency count: the lexicon.  A text copied many times, with or without edits,
doesn't make its words common.  A text's distinct lexicon terms are hashed
under many randomised sub-lexicons.  Each sub-lexicon is a chain of ever
smaller halves, and a text uses the smallest half that still holds one of its
terms; an edit then changes only the hashes whose few terms it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.llm.words import Words, chunks, mix

SLOTS = 32
_DIGITS = 4  # hexadecimal digits of a slot
_TERM_BITS = 40  # of a hash kept for counting: telling apart, yet small to shuffle
_PASSAGE_WORDS = 5
_PASSAGES = 16  # of a text that are compared to find large groups of near copies
_TURNS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def _term(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _TERM_BITS)


def _passages(w: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The smallest passage hashes of each text: near copies have most of them in common."""
    first, found = w.windows(_PASSAGE_WORDS, hashes)
    cuts = np.searchsorted(first, w.bounds)
    for i in range(w.n):
        own = found[cuts[i] : cuts[i + 1]]
        if not len(own) and w.bounds[i + 1] > w.bounds[i]:
            own = mix(hashes[w.bounds[i] : w.bounds[i + 1]].sum(keepdims=True))
        yield np.unique(own)[:_PASSAGES]


def _users(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms and the number of texts that use each."""
    distinct, inverse = np.unique(terms, return_inverse=True)
    pairs = np.unique(owner * max(1, len(distinct)) + inverse)
    return distinct, np.bincount(pairs % max(1, len(distinct)), minlength=len(distinct))


def _isin(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def band_lexicon(docs: DataFrame, text: str = "text", rarest: float = 1 / 5000, commonest: float = 0.05) -> np.ndarray:
    """Sorted hashes of the terms used by between ``rarest`` and ``commonest`` of all rows.

    Counts cover every text.  Large groups of near copies don't make their
    words common: the upper bound holds among the rows outside such groups.
    The lexicon can't outgrow the mean number of distinct terms in a text
    divided by ``rarest``, however many texts there are.
    """
    texts = docs.select(F.col(text).cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                w = Words(part, lower=True)
                h = w.hashes()
                terms, used = _users(_term(h), w.owner)
                passages, shared = np.unique(_term(np.concatenate([np.zeros(0, np.uint64), *_passages(w, h)])), return_counts=True)
                # Passages are told from terms by their sign.
                keys = np.concatenate([terms.view(np.int64), ~passages.view(np.int64)])
                yield pa.record_batch([pa.array(keys), pa.array(np.concatenate([used, shared]))], ["term", "n"])

    rows = docs.count()
    used = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    least = F.when(F.col("term") >= 0, F.lit(rarest * rows)).otherwise(F.lit(max(2.0, commonest / 5 * rows)))
    found = used.filter(F.col("n") >= least).toArrow()
    keys, n = (found.column(i).to_numpy() for i in range(2))
    repeated = np.sort((~keys[keys < 0]).view(np.uint64))
    order = np.argsort(keys[keys >= 0])
    terms, n = keys[keys >= 0][order].view(np.uint64), n[keys >= 0][order]

    def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                w = Words(part, lower=True)
                h = w.hashes()
                copy = np.array([3 * _isin(_term(p), repeated).sum() >= max(1, len(p)) for p in _passages(w, h)], bool)
                own = copy[w.owner] & _isin(_term(h), terms)
                distinct, used = _users(_term(h[own]), w.owner[own])
                keys = np.append(distinct.view(np.int64), -1)
                yield pa.record_batch([pa.array(keys), pa.array(np.append(used, copy.sum()))], ["term", "n"])

    if len(repeated):
        copies = texts.mapInArrow(count_copies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        keys, in_copies = (copies.column(i).to_numpy() for i in range(2))
        rows -= int(in_copies[keys < 0].sum())
        n = n.copy()
        n[np.searchsorted(terms, keys[keys >= 0].view(np.uint64))] -= in_copies[keys >= 0]
    return terms[n <= max(1.0, commonest * rows)]


def fingerprint(terms: np.ndarray) -> str:
    """Fingerprint of a text's distinct terms, given as sorted hashes."""
    if not len(terms):
        return ""
    order = terms[:, None] * _TURNS
    top = ~order.max(0)
    # The smallest half: all values that share the leading one bits of the highest.
    width = np.ceil(np.log2(top.astype(np.float64) + 1)).astype(np.uint64)
    least = ~((np.uint64(1) << np.minimum(width, np.uint64(63))) - np.uint64(1))
    inside = order >= np.minimum(least, ~top)
    slots = mix(np.where(inside, mix(terms)[:, None], np.uint64(0)).sum(0, dtype=np.uint64)) >> np.uint64(64 - 4 * _DIGITS)
    return slots.astype(">u2").tobytes().hex()


def add_fingerprints(df: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column (``columns``: text -> name).

    Text columns are consumed.  A text without lexicon terms uses all of its
    terms; a null or blank text has an empty fingerprint.
    """
    others = [c for c in df.columns if c not in columns]

    def terms_of(part: pa.Array) -> Iterator[np.ndarray]:
        w = Words(part, lower=True)
        h = _term(w.hashes())
        known = _isin(h, lexicon)
        for a, b in zip(w.bounds[:-1], w.bounds[1:]):
            own = h[a:b][known[a:b]]
            yield np.unique(own if len(own) else h[a:b])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [batch.column(len(others) + i) for i in range(len(columns))]
            found = [pa.array([fingerprint(t) for part in chunks(x) for t in terms_of(part)], pa.string()) for x in texts]
            yield pa.record_batch([*batch.columns[: len(others)], *found], [*others, *columns.values()])

    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others), *(f"`{c}` string" for c in columns.values())])
    return df.select(*others, *columns).mapInArrow(mark, schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal slots of two fingerprint columns, from 0 to 1."""
    pick = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    same = F.filter(
        pick,
        lambda i: F.substr(F.col(a), i * _DIGITS + 1, F.lit(_DIGITS)) == F.substr(F.col(b), i * _DIGITS + 1, F.lit(_DIGITS)),
    )
    return (
        F.when(F.col(a) == F.col(b), F.lit(1.0))
        .when((F.col(a) == "") | (F.col(b) == ""), F.lit(0.0))
        .otherwise(F.size(same) / F.lit(float(SLOTS)))
    )
