"""Periodic runs of words: stretches that repeat the same few words on and on.

A run with period q holds a stretch in which every word equals the one q places
on.  Blocks of words are laid over the text at all powers of two, so that each
such stretch covers a whole block about half as long as its period.  Sums of
squared differences between a block and all places of the window behind it come
from one convolution, computed with a number-theoretic transform: whole numbers
modulo a prime, so a perfect match is exactly zero.  Every zero gives a distance
that seeds a run, which is then extended word by word as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.tokens import take_spans
from hiremart.llm.words import Words, chunks

#: 15 * 2**27 + 1, a prime with roots of unity for transforms of up to 2**27 numbers; 31 generates them.
PRIME, GENERATOR = 2013265921, 31

_P = np.uint64(PRIME)
_AT_ONCE = 1 << 19  # numbers transformed together


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    product = a * b
    return product - product // _P * _P


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = np.uint64(pow(root, -1, PRIME) if inverse else root)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, _times(powers, np.uint64(pow(int(root), len(powers), PRIME)))])
    return powers[:, None]


def transform(a: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column; frequencies come in bit-reversed order."""
    size, columns = a.shape
    half = size // 2
    while half:
        pairs = a.reshape(-1, 2, half, columns)
        x, y = pairs[:, 0], pairs[:, 1]
        total = x + y
        a = np.stack([np.minimum(total, total - _P), _times(x + (_P - y), _roots(half, False))], 1)
        half //= 2
    return a.reshape(size, columns)


def restore(a: np.ndarray) -> np.ndarray:
    """The columns that ``transform`` made ``a`` from."""
    size, columns = a.shape
    half = 1
    while half < size:
        pairs = a.reshape(-1, 2, half, columns)
        x, y = pairs[:, 0], _times(pairs[:, 1], _roots(half, True))
        total, rest = x + y, x + (_P - y)
        a = np.stack([np.minimum(total, total - _P), np.minimum(rest, rest - _P)], 1)
        half *= 2
    return _times(a.reshape(size, columns), np.uint64(pow(size, -1, PRIME)))


def zero_mismatches(ids: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``block`` ids occur again ``low`` to ``high`` places on: (start, distance).

    Differences count modulo a prime, so a zero can come from unequal blocks
    (about one place in two billion), but equal ones always give zero.
    """
    lags = high - low + 1
    size = 1 << (lags + block - 2).bit_length()
    padded = np.concatenate([ids, np.zeros(high + block, ids.dtype)]).astype(np.uint64)
    found_at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(starts), group := max(1, _AT_ONCE // size)):
        at = starts[i : i + group]
        own = np.zeros((size, len(at)), np.uint64)
        own[:block] = padded[at + np.arange(block)[::-1, None]]
        window = np.zeros((size, len(at)), np.uint64)
        window[: lags + block - 1] = padded[at + low + np.arange(lags + block - 1)[:, None]]
        both = restore(_times(transform(own), transform(window)))[block - 1 : block - 1 + lags]
        squares = np.zeros((lags + block, len(at)), np.uint64)
        np.cumsum(_times(window, window)[: lags + block - 1], 0, out=squares[1:])
        total = squares[block:] - squares[:lags] + _times(own, own).sum(0)
        distance, column = np.nonzero((total + 2 * (_P - both)) % _P == 0)
        found_at.append(at[column])
        found.append(distance + low)
    return np.concatenate(found_at), np.concatenate(found)


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading ids of ``a`` and ``b`` are equal."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = a[at : min(n, at + step)] != b[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return n


def _blocks(longest: int, shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Block lengths, each with the periods of runs that are sure to repeat such a block."""
    periods = np.arange(1, longest // 2 + 1)
    repeated = np.maximum(periods, shortest - periods)  # words of a run that have an equal one a period on
    exponent = np.frexp((repeated + 1) // 2)[1] - 1
    for e in dict.fromkeys(exponent.tolist()):  # from short periods to long ones
        yield 1 << e, periods[exponent == e]


def find_runs(ids: np.ndarray, longest: int, shortest: int = 12) -> np.ndarray:
    """Maximal runs in ``ids`` (numbers from 1) as rows (start, length, smallest period), in order.

    A run has at least ``shortest`` ids and two periods; ``longest`` bounds its
    length.  Runs can overlap.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    again = np.full(n, n, np.int64)  # distance to the next equal id
    equal = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][equal]] = np.diff(order)[equal]
    covered, period = np.zeros(n, np.int64), np.ones(n, np.int64)  # end and period of a known run at each place
    runs: dict[tuple[int, int], int] = {}
    for block, periods in _blocks(min(n, longest), shortest):
        low, high = int(periods[0]), int(periods[-1])
        # A block can only occur again where each of its words does.
        starts = np.flatnonzero(again[: n // block * block].reshape(-1, block).max(1) <= high) * block
        # A block that holds a whole period of the known run around it meets only multiples of that period there.
        starts = starts[(covered[starts] < starts + high + block) | (period[starts] > block)]
        at, distance = zero_mismatches(ids, starts, block, low, high)
        # Inside a known run, multiples of its period lead to the same run.
        new = np.isin(distance, periods) & ((covered[at] < at + block + distance) | (distance % period[at] != 0))
        at, distance = at[new], distance[new]
        done = {}
        for i in np.lexsort((at, distance)):
            start, q = int(at[i]), int(distance[i])
            if start < done.get(q, 0) or (covered[start] >= start + block + q and q % period[start] == 0):
                continue
            end = start + _same(ids[start:], ids[start + q :])
            if end < start + block:
                continue
            done[q] = end
            start -= _same(ids[start - 1 :: -1], ids[start + q - 1 :: -1][:start]) if start else 0
            end += q
            if end - start >= max(shortest, 2 * q):
                runs[start, end] = min(q, runs.get((start, end), q))
                wider = (covered[start:end] < end) | ((covered[start:end] == end) & (period[start:end] > q))
                covered[start:end][wider], period[start:end][wider] = end, q
    return np.array(sorted((a, b - a, q) for (a, b), q in runs.items()), np.int64).reshape(-1, 3)


def text_runs(texts: pa.Array, shortest: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of each text, the text each belongs to, and the texts without the repeats."""
    w = Words(texts)
    words = take_spans(w.data, w.starts, w.ends)
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    # An id of its own before each text keeps runs inside.
    apart = ids.max(initial=0) + 1 + np.arange(w.n)
    runs = find_runs(np.insert(ids, w.bounds[:-1], apart), int(np.diff(w.bounds).max(initial=0)), shortest)
    first = w.bounds[:-1] + np.arange(w.n) + 1
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    start = runs[:, 0] - owner - 1  # among all words
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, start + runs[:, 2], 1)
    np.add.at(change, start + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[w.bounds]
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), words.filter(pa.array(kept)).cast(pa.string()))
    runs = np.column_stack([start - w.bounds[owner], runs[:, 1:]])
    return runs, owner, pc.binary_join(lists, " ")


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", shortest: int = 12) -> DataFrame:
    """Maximal periodic runs of words in every whole text.

    Returns ``key``, ``runs`` (array of start word, length and smallest period,
    in order) and ``collapsed``: the text's words, one space between, without
    those that a run repeats after its first period.  Words are runs of text
    without ASCII white space and compare exactly.  A run has at least
    ``shortest`` words and two periods.  A null text counts as empty and has no
    runs; every row keeps a row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(1)):
                runs, owner, collapsed = text_runs(part, shortest)
                items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                bounds = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(part)), pa.ListArray.from_arrays(bounds, items), collapsed],
                    ["key", "runs", "collapsed"],
                )
                at += len(part)

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
        .mapInArrow(find, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
        .withColumnRenamed("key", key)
    )


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, from ``periodic_runs``.

    Of equally long runs the first counts, then the one with the smaller
    period; a text without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select(
        key, "runs", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), listed.alias("listed")
    ).select(
        key, "n_runs", (-F.col("longest")["col2"]).alias("start"), F.col("longest")["length"].alias("length"),
        (-F.col("longest")["col3"]).alias("period"),
        F.floor(1000 * F.col("longest")["length"] / -F.col("longest")["col3"]).alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat("listed", F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
