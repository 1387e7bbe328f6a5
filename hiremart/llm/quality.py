"""Quality rules: statistics of each text and an isolation forest over them.

Fixed rules reject very short and repetitive texts.  The rest is judged by an
isolation forest: random splits of a few hundred documents isolate unusual
ones early, so a short average path marks an anomaly.  Labelled documents set
how short is too short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.words import Words, chunks, mix
from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols", "capitals", "exclamations", "bars", "sentence_ends", "word_length")
#: Base rules: fewest words, and most words (in percent) in repeated 8-word windows.
MIN_WORDS, MAX_REPEATED = 20, 30
_SCORES = 1000  # steps of the anomaly score that thresholds are chosen from


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS, _CAPITALS, _ENDS = _table("[#*$%&|<>]"[1:-1]), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table(".?!")
_BAR, _EXCLAMATION = _table("|"), _table("!")


def _distinct_per_text(owner: np.ndarray, hashes: np.ndarray):
    """Unique (text, hash) pairs: first index, inverse, counts."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    return np.unique(keys, return_index=True, return_inverse=True, return_counts=True)[1:]


def text_statistics(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The counts and shares of each text, over the whole text."""
    w = Words(texts)
    n, data = w.n, w.data
    words = np.diff(w.bounds)
    chars = w.per_text(w.in_word & ((data & 0xC0) != 0x80))
    symbols = w.per_text(_SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([w.offsets[:-1][np.diff(w.offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = np.where(data[ends - 1] == 10, ends - 1, ends) if len(starts) else ends
    filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(w.offsets, starts, "right") - 1
    first, _, _ = _distinct_per_text(owner, w.span_hashes(starts, ends))
    dup_lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    at, hashes = w.windows(window)
    _, inverse, counts = _distinct_per_text(w.owner[at], hashes)
    again = at[counts[inverse] > 1]
    cover = np.zeros(len(w.starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + window, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    repeated = covered[w.bounds[1:]] - covered[w.bounds[:-1]]

    per_char, per_word = np.maximum(chars, 1), np.maximum(words, 1)
    return {
        "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeated,
        "symbols": symbols / per_word, "capitals": w.per_text(_CAPITALS[data]) / per_char,
        "exclamations": w.per_text(_EXCLAMATION[data]) / per_word, "bars": w.per_text(_BAR[data]) / per_word,
        "sentence_ends": w.per_text(_ENDS[data]) / per_word, "word_length": chars / per_word,
    }


def _shares(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([statistics[c] for c in SHARES], 1).astype(np.float64)


def rule_statistics(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns, the counts, ``base_failed`` and ``shares`` of every row.

    A null text has no words.  Rows with fewer than 20 words, or with over 30%
    of their words in repeated 8-word windows, fail the base rules.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(len(carry))):
                s = text_statistics(part)
                shares = _shares(s)
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(SHARES))
                columns = [c.slice(at, len(part)) for c in batch.columns[:-1]] + [pa.array(s[c], pa.int64()) for c in COUNTS]
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(shares.ravel())))
                yield pa.record_batch(columns, [*carry, *COUNTS, "shares"])
                at += len(part)

    carried = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return (
        docs.select(*carry, F.col(text).cast("string").alias("_text"))
        .mapInArrow(measure, f"{carried}, {counts}, shares array<double>")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    )


@dataclass(frozen=True)
class Forest:
    """Complete binary trees as arrays (tree, node); leaves have feature -1."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    typical: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; the shorter the mean path, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[every, feature[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / max(1, len(self.path)) / self.typical)


def _mean_path(n: int) -> float:
    """Mean path of a failed search in a binary tree of ``n`` keys."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def fit_forest(rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 0) -> Forest:
    """Grow isolation trees on random samples of ``rows``."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    depth = int(np.ceil(np.log2(max(2, sample))))
    size = 2 ** (depth + 1) - 1
    feature, split, path = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))

    def grow(t: int, node: int, own: np.ndarray, level: int) -> None:
        low, high = own.min(0), own.max(0)
        varied = np.flatnonzero(high > low)
        if level == depth or len(own) < 2 or not len(varied):
            path[t, node] = level + _mean_path(len(own))
            return
        f = rng.choice(varied)
        cut = rng.uniform(low[f], high[f])
        right = own[:, f] >= cut
        if right.all() or not right.any():
            cut = high[f]
            right = own[:, f] >= cut
        feature[t, node], split[t, node] = f, cut
        grow(t, 2 * node + 1, own[~right], level + 1)
        grow(t, 2 * node + 2, own[right], level + 1)

    for t in range(trees if len(rows) else 0):
        grow(t, 0, rows[rng.choice(len(rows), sample, replace=False)], 0)
    return Forest(feature, split, path, max(_mean_path(sample), 1.0))


def best_threshold(histogram: np.ndarray, clean_loss: float) -> int:
    """Lowest score step that rejects at most ``clean_loss`` of the good rows.

    ``histogram`` counts the good (column 0) and bad (column 1) rows at each
    step.  Among steps that reject equally many bad rows the highest is taken.
    """
    above = histogram[::-1].cumsum(0)[::-1]
    allowed = above[:, 0] <= clean_loss * max(1, histogram[:, 0].sum())
    caught = np.where(allowed, above[:, 1], -1)
    return int(np.flatnonzero(caught == caught.max())[-1]) if caught.max() > 0 else len(histogram)


@dataclass(frozen=True)
class QualityModel:
    """A fitted forest and the anomaly score from which documents are rejected."""

    forest: Forest
    threshold: float

    def anomaly(self, shares: np.ndarray) -> np.ndarray:
        return np.round(self.forest.scores(shares) * _SCORES) / _SCORES

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly`` to rows that have ``shares``."""

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index("shares")
                rows = batch.column(at).flatten().to_numpy().reshape(-1, len(SHARES))
                yield pa.record_batch([*batch.columns, pa.array(self.anomaly(rows))], [*batch.schema.names, "anomaly"])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        return df.mapInArrow(scored, f"{schema}, anomaly double")

    def accepts(self, text: Column) -> Column:
        """Whether a text passes the base rules and the forest, from the text alone."""

        @F.arrow_udf("boolean")
        def accepted(texts: pa.Array) -> pa.Array:
            found = [np.zeros(0, bool)]
            for part in chunks(texts):
                s = text_statistics(part)
                failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED * s["n_words"])
                found.append(~failed & (self.anomaly(_shares(s)) < self.threshold))
            return pa.array(np.concatenate(found))

        return accepted(text.cast("string"))


def fit_quality(stats: DataFrame, labels: DataFrame, key: str = "doc_id", fit_rows: int = 20_000, bad_share: float = 0.03, clean_loss: float = 0.005) -> QualityModel:
    """Fit the forest and its threshold on the labelled rows of ``stats``.

    The forest grows on at most ``fit_rows`` labelled documents, ``bad_share``
    of them bad: anomalies must be few to be isolated early.  The threshold
    rests on all labelled documents.  Without labels of both kinds only the
    base rules decide.  Null keys match no label.
    """
    verdicts = labels.groupBy(F.col(key).alias("_labelled")).agg(F.min("quality").alias("quality")).filter("quality IS NOT NULL")
    judged = stats.filter(~F.col("base_failed")).join(verdicts, F.col(key) == F.col("_labelled")).select("_labelled", "quality", "shares")
    pools = []
    for quality, n in ((1, round(fit_rows * (1 - bad_share))), (0, round(fit_rows * bad_share))):
        chosen = judged.filter(F.col("quality") == quality).orderBy(F.xxhash64("_labelled"), "_labelled").limit(n)
        pools.append(np.array([r.shares for r in chosen.select("shares").collect()]).reshape(-1, len(SHARES)))
    good, bad = pools
    bad = bad[: max(1, round(len(good) * bad_share / (1 - bad_share)))]
    model = QualityModel(fit_forest(np.concatenate([good, bad])), np.inf)

    histogram = np.zeros((_SCORES + 1, 2))
    step = F.round(F.col("anomaly") * _SCORES).cast("int").alias("step")
    for r in model.score(judged).groupBy(step, "quality").count().collect():  # two rows for each step at most
        histogram[r["step"], int(r["quality"] != 1)] += r["count"]
    return QualityModel(model.forest, (best_threshold(histogram, clean_loss) - 0.5) / _SCORES)


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and statistics of every row, ``anomaly`` (score) and ``kept``.

    Repeated rows are judged alike; an empty table gives an empty result.
    """
    stats = stage(rule_statistics(docs, carry=(key,)), new_run_dir(docs.sparkSession, "statistics"))
    model = fit_quality(stats, labels, key)
    return model.score(stats).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < model.threshold))


def keep_good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    The texts are judged where they are: measuring them again costs less than
    a join that moves every text.
    """
    stats = stage(rule_statistics(docs, carry=(key,)), new_run_dir(docs.sparkSession, "statistics"))
    return docs.filter(fit_quality(stats, labels, key).accepts(F.col("text")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    judged = judge_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
