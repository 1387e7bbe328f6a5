"""Token counts and token ids, each distinct word tokenized once.

A word here is a run of text without ASCII white space.  The tokenizers this
module is for (normalizer, splitter, byte-pair model) never merge across white
space, so the tokens of a text are those of its words in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.words import Words, chunks
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

_JOINED = 500  # new words encoded in one text


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON text, read once here and sent to the executors."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """String array of the given byte spans."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[index])))


class WordIds:
    """Token ids of words, kept from one batch to the next.

    Words are known by their hashes, held in order in plain arrays beside the
    place and number of their ids.  The store starts anew before it outgrows
    ``limit`` bytes, which bounds memory and changes no result.
    """

    def __init__(self, spec: str, limit: int = 48 << 20) -> None:
        self.tokenizer, self.limit = load_tokenizer(spec), limit
        self._kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.pool, self.used = np.zeros(1 << 16, self._kind), 0

    def nbytes(self) -> int:
        return self.known.nbytes + self.starts.nbytes + self.lengths.nbytes + self.pool.nbytes

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words and their number for each, many words in one text; token offsets tell them apart."""
        chars = np.asarray(pc.utf8_length(words), np.int64) + 1
        lengths, ids = [], []
        for i in range(0, len(words), _JOINED * 8):
            texts = [" ".join(words.slice(k, _JOINED).to_pylist()) for k in range(i, min(i + _JOINED * 8, len(words)), _JOINED)]
            for k, found in enumerate(self.tokenizer.encode_batch(texts, add_special_tokens=False)):
                marks = np.cumsum(chars[i + k * _JOINED : i + (k + 1) * _JOINED])
                begins = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
                lengths.append(np.bincount(np.searchsorted(marks, begins, "right"), minlength=len(marks)))
                ids.append(np.array(found.ids, self._kind))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Add new words; ``hashes`` are in order."""
        ids, lengths = self._encode_words(words)
        if self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, max(self.used + len(ids), len(self.pool) * 5 // 4))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin."""
        distinct, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if self.nbytes() > self.limit:
            self._clear()
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)] != distinct
        if new.any():
            at = first[new]
            self._learn(distinct[new], take_spans(words.data, words.starts[at], words.ends[at]))
        slot = np.searchsorted(self.known, distinct)[inverse]
        lengths = self.lengths[slot].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        index = np.arange(ends[-1]) + np.repeat(self.starts[slot] - ends[:-1], lengths)
        return self.pool[index].astype(np.uint32), ends[words.bounds]


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """The store of this Python worker; later tasks find earlier tasks' words in it."""
    return WordIds(spec)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def word_pieces(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """One row per distinct word of the corpus: ``hash``, ``uses``, ``pieces``.

    ``uses`` counts the blocks of text (about 2 MB each) that hold the word.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                w = Words(part)
                _, first = np.unique(w.hashes(), return_index=True)
                if len(first):
                    yield pa.record_batch([take_spans(w.data, w.starts[first], w.ends[first]).cast(pa.string())], ["word"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec)
        for batch in batches:
            column = batch.column(0)
            hashes = np.zeros(len(column), np.int64)
            at = 0
            for part in chunks(column):
                hashes[at : at + len(part)] = _signed(Words(part).hashes())
                at += len(part)
            found = tokenizer.encode_batch_fast(column.to_pylist(), add_special_tokens=False)
            yield pa.record_batch(
                [pa.array(hashes), batch.column(1), pa.array([len(e) for e in found], pa.int64())], ["hash", "uses", "pieces"]
            )

    distinct = docs.select(text).mapInArrow(words, "word string").groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    return distinct.mapInArrow(count, "hash long, uses long, pieces long")


def count_tokens(
    docs: DataFrame, spec: str, text: str = "text", key: str = "doc_id", frequent: int = 1 << 18
) -> DataFrame:
    """Return ``key``, ``n_bytes`` and ``n_tokens`` of every row.

    Pieces are counted once per distinct word and joined to each document's
    word frequencies; token ids are never kept.  The ``frequent`` most widely
    used words are joined inside the scan (their number bounds what is
    broadcast, and no common word can crowd one task); all other words go
    through a shuffled join.  A null text counts as empty; repeated rows and
    null keys keep a row each.
    """
    spark = docs.sparkSession
    pieces = stage(word_pieces(docs, spec, text), new_run_dir(spark, "word-pieces"))
    top = pieces.orderBy(F.desc("uses"), "hash").limit(frequent).select("hash", "pieces").toArrow()
    order = np.argsort(known := top.column(0).to_numpy())
    known, known_pieces = known[order], top.column(1).to_numpy()[order].astype(np.int32)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(2)):
                rows, keys = (batch.column(i).slice(at, len(part)) for i in (0, 1))
                at += len(part)
                w = Words(part)
                distinct, inverse = np.unique(_signed(w.hashes()), return_inverse=True)
                place = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
                hit = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
                own = np.where(hit, known_pieces[place], 0) if len(known) else np.zeros(len(distinct), np.int32)
                summed = np.bincount(w.owner, weights=own[inverse], minlength=w.n).astype(np.int64)
                rare = np.flatnonzero(~hit[inverse])
                pairs, times = np.unique(w.owner[rare] * len(distinct) + inverse[rare], return_counts=True)
                owner, word = np.divmod(pairs, max(1, len(distinct)))
                # First a row for each document, then one for each of its rare words.
                n = w.n
                row = rows.to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate([row, row[owner]])),
                        pa.concat_arrays([keys, keys.take(pa.array(owner))]),
                        pa.array(np.concatenate([np.diff(w.offsets), np.zeros(len(owner), np.int64)])),
                        pa.array(np.concatenate([summed, np.zeros(len(owner), np.int64)])),
                        pa.array(np.concatenate([row, distinct[word]])),
                        pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                    ],
                    ["row", "key", "n_bytes", "summed", "hash", "times"],
                )

    kind = docs.schema[key].dataType.simpleString()
    used = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("string"))
    used = used.mapInArrow(frequencies, f"row long, key {kind}, n_bytes long, summed long, hash long, times long")
    return (
        used.join(pieces.select("hash", "pieces"), "hash", "left")
        .groupBy("row", "key")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.col("summed") + F.col("times") * F.coalesce("pieces", F.lit(0))).alias("n_tokens"),
        )
        .select(F.col("key").alias(key), "n_bytes", "n_tokens")
    )


def document_token_counts(spark: SparkSession, base: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``."""
    counted = count_tokens(read_table(spark, base, "documents"), tokenizer_spec())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
