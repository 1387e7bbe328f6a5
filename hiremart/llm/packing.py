"""Packing documents into training sequences with little padding.

Only the lengths matter for a packing, and there are at most as many lengths
as a sequence has tokens.  So the plan is made on the histogram of lengths:
the longest piece left opens a sequence; an index of what one, two or three
available lengths add up to finds a complement that fills the gap exactly;
failing that, the longest piece that fits goes in and the search repeats.
Each step is applied as often as the counts allow.  Spark then numbers the
pieces of each length and reads their places off the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tokens import tokenizer_spec, word_ids
from hiremart.llm.words import Words, chunks
from hiremart.operators.numbering import number_rows
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table


class Complements:
    """Which lengths are available, and the sums that pairs of them reach."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts  # by length; index 0 stays 0
        self.have = counts > 0
        self.twice = counts > 1
        size = len(counts)
        self.pairs = np.zeros(size, np.int64)  # ways to reach each sum with two pieces
        for a in np.flatnonzero(self.have):
            self.pairs[2 * a :] += self._partners(a)

    def _partners(self, a: int) -> np.ndarray:
        """For sums from 2a on: 1 where a and a length b >= a reach the sum."""
        partners = self.have[a : len(self.counts) - a].astype(np.int64)
        if len(partners):
            partners[0] = self.twice[a]
        return partners

    def _sums_with(self, a: int, sign: int) -> None:
        size = len(self.counts)
        other = np.flatnonzero(self.have[: size - a])
        other = other[other != a]
        self.pairs[other + a] += sign
        if self.twice[a] and 2 * a < size:
            self.pairs[2 * a] += sign

    def use(self, length: int, times: int) -> None:
        left = self.counts[length] - times
        if left <= 1 and self.have[length]:
            self._sums_with(length, -1)
            self.counts[length] = left
            self.have[length], self.twice[length] = left > 0, left > 1
            if left > 0:
                self._sums_with(length, 1)
        else:
            self.counts[length] = left

    def _free(self, lengths: tuple[int, ...], taken: Counter) -> bool:
        need = taken + Counter(lengths)
        return all(self.counts[x] >= n for x, n in need.items())

    def exact(self, gap: int, taken: Counter) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to ``gap``."""
        if self.have[gap] and self._free((gap,), taken):
            return (gap,)
        if self.pairs[gap]:
            for a in np.flatnonzero(self.have[: gap // 2 + 1] & self.have[gap - np.arange(gap // 2 + 1)])[::-1]:
                if self._free((int(a), gap - int(a)), taken):
                    return (int(a), gap - int(a))
        firsts = np.flatnonzero(self.have[:gap] & (self.pairs[gap - np.arange(gap)] > 0))[::-1]
        for a in firsts:
            rest = gap - int(a)
            for b in np.flatnonzero(self.have[: rest // 2 + 1] & self.have[rest - np.arange(rest // 2 + 1)])[::-1]:
                if self._free((int(a), int(b), rest - int(b)), taken):
                    return (int(a), int(b), rest - int(b))
        return None

    def largest(self, gap: int, taken: Counter) -> int | None:
        for a in np.flatnonzero(self.have[: gap + 1])[::-1]:
            if self._free((int(a),), taken):
                return int(a)
        return None


def plan_sequences(histogram: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Runs of places for each length, and the number of sequences.

    A run is (length, copies per sequence, sequences, first sequence, offset);
    it serves ``copies * sequences`` pieces.  The runs of a length together
    serve all of its pieces.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    index, runs, sequence = Complements(counts), [], 0
    for longest in range(capacity, 0, -1):
        while index.counts[longest]:
            taken, gap = Counter({longest: 1}), capacity - longest
            while gap:
                if found := index.exact(gap, taken):
                    taken.update(found)
                    gap = 0
                elif fit := index.largest(gap, taken):
                    copies = min(gap // fit, int(index.counts[fit]) - taken[fit])
                    taken[fit] += copies
                    gap -= copies * fit
                else:
                    break
            times = min(int(index.counts[x]) // n for x, n in taken.items())
            offset = 0
            for length, copies in sorted(taken.items(), reverse=True):
                runs.append((length, copies, times, sequence, offset))
                offset += length * copies
                index.use(length, copies * times)
            sequence += times
    return np.array(runs, np.int64).reshape(-1, 5), sequence


def token_pieces(docs: DataFrame, spec: str, capacity: int, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its tokens and ``end_id``; only longer ones are cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(spec)
        for batch in batches:
            at = 0
            for part in chunks(batch.column(1)):
                keys = batch.column(0).slice(at, len(part))
                at += len(part)
                ids, bounds = words.encode(Words(part))
                out: list[tuple[int, int, int, int, int]] = []
                for i in range(len(part)):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    out += (
                        (i, n, start, len(piece := own[start : start + capacity]), zlib.crc32(piece.tobytes()))
                        for n, start in enumerate(range(0, len(own), capacity))
                    )
                columns = np.array(out, np.int64).reshape(-1, 5).T
                yield pa.record_batch(
                    [keys.take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                    ["key", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key), F.col(text).cast("string"))
        .mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")
        .withColumnRenamed("key", key)
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    Offsets in a sequence are gapless from 0.  Rows are numbered by length, so
    equal rows get places of their own; an empty table stays empty.
    """
    pieces = stage(pieces, new_run_dir(pieces.sparkSession, "pieces"))
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    runs, _ = plan_sequences(histogram, capacity)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    served = runs[:, 1] * runs[:, 2]
    firsts = np.cumsum(served) - served

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column(batch.schema.get_field_index("_nth")).to_numpy() - 1
            run = np.searchsorted(firsts, nth, "right") - 1
            length, copies, _, sequence, offset = runs[run].T
            turn, copy = np.divmod(nth - firsts[run], copies)
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + copy * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    spread = F.xxhash64(*pieces.columns)
    numbered = number_rows(pieces.withColumn("_spread", spread), ["length", "_spread"], id_col="_nth")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*pieces.columns, "_nth").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_spec())


def pack_documents(docs: DataFrame, spec: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize and pack; a null text is a document of ``end_id`` alone."""
    return pack(token_pieces(docs, spec, capacity, end_id), capacity)
