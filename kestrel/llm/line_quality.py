"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad by its own features, those of its
neighbours and the labels next to it. Forward and backward messages give each
line's probability of being good; their mean, weighted by length, is what a
document's score rises with. With two labels a message is a single number, the logarithm
of a ratio, so a batch of documents is worked through line by line, all
documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.labels import labelled_sample
from kestrel.llm.text_hash import SEPARATOR, U64, WindowHasher, mix, text_slices, word_bounds

#: what is measured of each line, from 0 to 1
OWN = ("symbols", "exclamations", "bars", "capitals", "echoes", "repeated_words", "repeated_line", "word_length", "shortness")
FEATURES = ("constant", *OWN, *(f"{f}_before" for f in OWN), *(f"{f}_after" for f in OWN))
#: documents are cut into chains of at most this many lines for fitting
LONGEST_CHAIN = 200
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&<>"))


def withheld(doc_id: Column) -> Column:
    """Whether a document's labels are kept away from training: crc32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


@dataclass(frozen=True)
class Lines:
    """The lines of some documents: ``first[i]`` is where document ``i`` starts, ``first[-1]`` the number of lines."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def measure_lines(data: np.ndarray, starts: np.ndarray) -> Lines:
    """Features and lengths of all lines that hold a word; a document without one counts as one empty line.

    ``data`` and ``starts`` are a slice of texts as ``text_slices`` yields it.
    """
    begin, end = word_bounds(data)
    breaks = np.flatnonzero(data == 10)
    line_of = np.searchsorted(breaks, begin)
    used, first_word = np.unique(line_of, return_index=True)
    document = np.searchsorted(starts, np.concatenate([[0], breaks + 1])[used], side="right") - 1
    empty = np.setdiff1d(np.arange(len(starts) - 1), document)
    words = np.diff(np.append(first_word, len(begin)))
    rank = np.repeat(np.arange(len(used)), words)
    hashes = WindowHasher(data)
    word = hashes(begin, end)

    def per_line(values: np.ndarray) -> np.ndarray:
        """Sums over the bytes of each line's words."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.bincount(rank, sums[end] - sums[begin], len(used)) if len(used) else np.zeros(0)

    chars = per_line((data & 0xC0) != 0x80)
    echo = np.bincount(rank[1:], (word[1:] == word[:-1]) & (rank[1:] == rank[:-1]), len(used)) if len(used) else np.zeros(0)
    kinds = np.unique(mix(word + rank.astype(U64) * U64(0x9E3779B97F4A7C15)), return_index=True)[1]
    distinct = np.bincount(rank[kinds], minlength=len(used))
    line = mix(hashes(begin[first_word], end[first_word + words - 1]) + document.astype(U64)) if len(used) else word
    repeated = np.ones(len(used))
    repeated[np.unique(line, return_index=True)[1]] = 0
    n = np.maximum(words, 1)
    own = np.stack([np.tanh(per_line(_SYMBOL[data]) / n), np.tanh(per_line(data == 33) / n), np.tanh(per_line(data == 124) / n * 2),
                    per_line((data >= 65) & (data <= 90)) / np.maximum(chars, 1), echo / n, 1 - distinct / n, repeated,
                    np.tanh(chars / n / 10), 1 / n], axis=1)
    # Documents without words come in as empty lines of length 1.
    document = np.concatenate([document, empty])
    own = np.concatenate([own, np.zeros((len(empty), len(OWN)))])
    sizes = np.concatenate([chars, np.ones(len(empty))])
    order = np.argsort(document, kind="stable")
    document, own, sizes = document[order], own[order], sizes[order]
    first = np.searchsorted(document, np.arange(len(starts)))
    before, after = np.zeros_like(own), np.zeros_like(own)
    inside = document[1:] == document[:-1]
    before[1:][inside] = own[:-1][inside]
    after[:-1][inside] = own[1:][inside]
    return Lines(np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1), sizes, first)


class Chains:
    """Message passing over chains of lines, for a line's evidence of being good and a table of label changes."""

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        starts, ends = first[:-1][order], first[1:][order] - 1
        alive = [int(np.searchsorted(-lengths[order], -t)) for t in range(int(lengths.max(initial=0)))]
        self._forward = [starts[:k] + t for t, k in enumerate(alive)]
        self._backward = [ends[:k] - t for t, k in enumerate(alive)]

    def messages(self, evidence: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log ratios of good to bad from all lines up to each one, and from all lines behind it.

        ``change[a, b]`` is the weight of label ``b`` following label ``a``.
        """
        up, down = evidence.copy(), np.zeros_like(evidence)
        for at in self._forward[1:]:
            r = up[at - 1]
            up[at] += np.logaddexp(change[0, 1], change[1, 1] + r) - np.logaddexp(change[0, 0], change[1, 0] + r)
        for at in self._backward[1:]:
            r = evidence[at + 1] + down[at + 1]
            down[at] = np.logaddexp(change[1, 0], change[1, 1] + r) - np.logaddexp(change[0, 0], change[0, 1] + r)
        return up, down


def _share(ratio: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * ratio)


@dataclass(frozen=True)
class LineField:
    """Weights of the features and of label changes, and how a document's mean becomes its score."""

    weights: np.ndarray
    change: np.ndarray
    calibration: tuple[float, float] = (0.0, 1.0)

    def good(self, lines: Lines) -> np.ndarray:
        """Each line's probability of being good."""
        up, down = Chains(lines.first).messages(lines.features @ self.weights, self.change)
        return _share(up + down)

    def scores(self, lines: Lines, good: np.ndarray) -> np.ndarray:
        """Each document's probability of being good."""
        start, slope = self.calibration
        return _share(start + slope * _mean_log_odds(lines, good))


def _mean_log_odds(lines: Lines, good: np.ndarray) -> np.ndarray:
    first = lines.first[:-1]
    mean = np.clip(np.add.reduceat(good * lines.sizes, first) / np.add.reduceat(lines.sizes, first), 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def calibrate(log_odds: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Logistic regression of document labels on the log odds of their lines, by Newton's method; the slope leans towards 1."""
    x, theta, lean = np.stack([np.ones_like(log_odds), log_odds]), np.array([0.0, 1.0]), np.array([0.0, 1.0])
    for _ in range(30):
        p = _share(theta @ x)
        step = np.linalg.solve((x * p * (1 - p)) @ x.T + penalty * np.eye(2), x @ (good - p) - penalty * (theta - lean))
        theta = theta + step * min(1.0, 2 / np.abs(step).max(initial=1e-9))
    return float(theta[0]), float(max(theta[1], 0.0))


def fit_lines(lines: Lines, good: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 1e-4) -> LineField:
    """Maximise the likelihood of the line labels ``good`` (0 or 1) by gradient steps of adaptive size."""
    chains, n = Chains(lines.first), len(good)
    pairs = np.setdiff1d(np.arange(1, n), lines.first)
    a, b = good[pairs - 1], good[pairs]
    seen = np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
    k = lines.features.shape[1]
    theta, speed, scale = np.zeros(k + 4), np.zeros(k + 4), np.zeros(k + 4)
    for step in range(1, steps + 1):
        change = theta[k:].reshape(2, 2)
        evidence = lines.features @ theta[:k]
        up, down = chains.messages(evidence, change)
        joint = np.stack([np.zeros(len(pairs)), evidence[pairs] + down[pairs], up[pairs - 1], up[pairs - 1] + evidence[pairs] + down[pairs]]) \
            + change.reshape(4, 1)
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        slope = np.concatenate([lines.features.T @ (good - _share(up + down)), seen.ravel() - expected]) / max(n, 1) - penalty * theta
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta = theta + rate * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
    return LineField(theta[:k], theta[k:].reshape(2, 2))


def fit_line_field(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, shards: int = 4) -> LineField:
    """Fit the field to at most ``sample_rows`` documents labelled with ``quality`` 0 or 1; each line takes its document's label.

    The sample is dealt over ``shards`` tasks by a hash of the id, and the
    field is the mean of their results. Without labels every line is as likely
    good as bad.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows, withheld).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(shards)))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        parts, labels_of, label = [], [], table["label"].to_numpy()
        for row, data, starts in text_slices(table["text"].combine_chunks()):
            lines = measure_lines(data, starts)
            parts.append(lines)
            labels_of.append(np.repeat(label[row:row + len(starts) - 1], np.diff(lines.first)))
        offsets = np.cumsum([0, *(len(p.sizes) for p in parts)])
        first = np.concatenate([*(p.first[:-1] + o for p, o in zip(parts, offsets)), [offsets[-1]]])
        cut = np.concatenate([np.arange(a, b, LONGEST_CHAIN) for a, b in zip(first[:-1], first[1:], strict=True)] + [[offsets[-1]]])
        features, sizes = np.concatenate([p.features for p in parts]), np.concatenate([p.sizes for p in parts])
        field, whole = fit_lines(Lines(features, sizes, cut), np.concatenate(labels_of)), Lines(features, sizes, first)
        return pa.table({"theta": [np.concatenate([field.weights, field.change.ravel(), calibrate(_mean_log_odds(whole, field.good(whole)), label)])]})

    found = sample.groupBy("shard").applyInArrow(fit, "theta array<double>").collect()
    theta = np.mean([r["theta"] for r in found], axis=0) if found else np.zeros(len(FEATURES) + 6)
    return LineField(theta[:-6], theta[-6:-2].reshape(2, 2), (theta[-2], theta[-1]))


def score_lines(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better), ``n_lines`` and ``bad_lines`` of every whole text.

    Lines without words are skipped; a null or empty text is scored as one empty line.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], []]
            for _, data, starts in text_slices(batch["text"]):
                lines = measure_lines(data, starts)
                good = field.good(lines)
                first = lines.first[:-1]
                for column, values in zip(columns, (field.scores(lines, good), np.diff(lines.first), np.add.reduceat((good < 0.5).astype(np.int64), first)),
                                          strict=True):
                    column.append(values)
            arrays = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, (pa.float64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "score", "n_lines", "bad_lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, n_lines bigint, bad_lines bigint")


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out`` (its labels are never learned), ``score``, ``predicted`` and line counts for every row of ``docs``."""
    scored = score_lines(docs, fit_line_field(docs, labels))
    return scored.select("doc_id", withheld(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                         "n_lines", "bad_lines")
