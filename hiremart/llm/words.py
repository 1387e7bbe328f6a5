"""Array-at-a-time word and shingle hashes of UTF-8 text columns.

Text stays in the Arrow buffer it arrives in: words are found with byte
tables and hashed with prefix sums, so no Python object is made per word.
A word is a maximal run of bytes other than space and the controls 9-13.
Hashes are 64 bits wide and depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finishing step of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTables:
    """Powers of the radix and its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            self.up, self.down = _powers(_RADIX, n), _powers(_INVERSE, n)
        return self.up, self.down


_tables = _PowerTables()


class Words:
    """The words of several texts: byte positions, owning text and hashes."""

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
        self.n = len(texts)
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        self.data = _LOWER[data] if lower else data
        self.in_word = ~_SPACE[self.data]
        first, last = self.in_word.copy(), self.in_word.copy()
        first[1:] &= ~self.in_word[:-1]
        last[:-1] &= ~self.in_word[1:]
        edges = self.offsets[1:-1]
        inner = edges[(edges > 0) & (edges < len(data))]
        first[inner] = self.in_word[inner]
        last[inner - 1] = self.in_word[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.owner = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.bounds = np.searchsorted(self.owner, np.arange(self.n + 1))
        up, self._down = _tables.get(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(data)], out=self._sums[1:])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span ``[start, end)``; equal bytes, equal hash."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words inside one text."""
        h = self.hashes() if hashes is None else hashes
        n = max(0, len(h) - size + 1)
        out = np.zeros(n, np.uint64)
        for j in range(size):
            out = out * _RADIX + h[j : j + n]
        inside = np.flatnonzero(self.owner[:n] == self.owner[size - 1 : size - 1 + n]) if n else np.zeros(0, np.int64)
        return inside, mix(out[inside])


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.  ASCII letters are lower-cased.
    """
    for part in chunks(texts):
        words = Words(part, lower=True)
        h = words.hashes()
        first, shingles = words.windows(size, h)
        cuts = np.searchsorted(first, words.bounds)
        for i in range(words.n):
            a, b = words.bounds[i], words.bounds[i + 1]
            if b - a >= size:
                yield np.unique(shingles[cuts[i] : cuts[i + 1]])
            elif b > a:
                whole = np.uint64(0)
                with np.errstate(over="ignore"):
                    for x in h[a:b]:
                        whole = whole * _RADIX + x
                    yield mix(np.array([whole + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``size`` bytes, one text at least."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    at = 0
    while at < len(texts):
        stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
        stop = max(at + 1, stop)
        yield texts.slice(at, stop - at)
        at = stop
