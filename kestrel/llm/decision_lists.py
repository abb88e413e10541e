"""Quality rules learned as a decision list.

Sequential covering: from labelled statistics, grow a conjunction of
thresholds that best separates low-quality documents from those still
uncovered, prune it on rows held back from growing, keep it if it is precise
enough, remove what it covers, and start again. The list becomes one ordered
Spark ``CASE WHEN`` expression that a reader can check.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.labels import labelled_sample
from kestrel.llm.text_hash import SEPARATOR, U64, WindowHasher, mix, text_slices, word_bounds

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("symbols_per_word", "repeated_share", "dup_lines_per_word", "chars_per_word", "capital_share", "exclamations_per_word",
          "bars_per_word", "echo_share")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = " \t\n\v\f\r"


def _dup_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _repeat_words(words: np.ndarray) -> int:
    """Words inside five-word windows that occur twice or more."""
    if len(words) < 6:
        return 0
    windows = words[:-4].copy()
    for k in range(1, 5):
        windows = mix(windows * U64(3) + words[k:len(words) - 4 + k])
    _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(sizes[group] > 1)
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + 5, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated words of every whole text, and add the ratios that rules may test.

    All columns but ``text`` are kept; columns named like a statistic are
    replaced. A null text counts as empty, and every ratio of an empty text is 0.
    """
    kept = [c for c in docs.columns if c not in ("text", *COUNTS, *RATIOS)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, starts in text_slices(batch["text"]):
                begin, end = word_bounds(data)
                words = WindowHasher(data)(begin, end)
                first = np.searchsorted(begin, starts)
                echo = np.concatenate([[0], np.cumsum(np.diff(words, prepend=U64(0)) == 0)])
                inside = ~SEPARATOR[data]
                sums = [np.add.reduceat(x, starts[:-1], dtype=np.int64) for x in (
                    inside & ((data & 0xC0) != 0x80), _SYMBOL[data], (data >= 65) & (data <= 90), data == 33, data == 124)]
                for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    n, own = b - a, words[a:b]
                    chars, symbols, capitals, shouts, bars = (int(s[i]) for s in sums)
                    dups = _dup_lines(data[starts[i]:starts[i + 1] - 1].tobytes().decode()) if n else 0
                    repeats, m = _repeat_words(own), max(n, 1)
                    rows.append((n, chars, symbols, dups, repeats, symbols / m, repeats / m, dups / m, chars / m,
                                 capitals / max(chars, 1), shouts / m, bars / m, (echo[b] - echo[min(a + 1, b)]) / m))
            columns = zip(*rows, strict=True) if rows else [[]] * (len(COUNTS) + len(RATIOS))
            types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(RATIOS)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                             names=[*kept, *COUNTS, *RATIOS])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} bigint" for c in COUNTS] + [f"{c} double" for c in RATIOS]
    return docs.select(*kept, "text").mapInArrow(measure, ", ".join(kinds))


@dataclass(frozen=True)
class Test:
    """One threshold test: ``feature >= bound`` or ``feature < bound``."""

    feature: str
    at_least: bool
    bound: float

    def on(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return (columns[self.feature] >= self.bound) == self.at_least

    def column(self) -> Column:
        return F.col(self.feature) >= self.bound if self.at_least else F.col(self.feature) < self.bound


def _covered(rule: Sequence[Test], columns: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for test in rule:
        hit &= test.on(columns)
    return hit


def _grow(columns: dict[str, np.ndarray], low: np.ndarray, depth: int) -> list[Test]:
    """Add the test with the greatest gain in information about low quality until none helps."""
    rule: list[Test] = []
    hit = np.ones(len(low), bool)
    for _ in range(depth):
        p0, n0 = low[hit].sum(), hit.sum()
        best, best_gain = None, 1e-9
        for name, values in columns.items():
            bounds = np.unique(np.quantile(np.concatenate([values[hit], values[hit & low]]), np.linspace(0.02, 0.98, 49))) if p0 else []
            for bound in bounds:
                for at_least in (True, False):
                    test = Test(name, at_least, float(bound))
                    now = hit & test.on(columns)
                    p, n = low[now].sum(), now.sum()
                    if p and (gain := p * (np.log2(p / n) - np.log2(p0 / n0))) > best_gain:
                        best, best_gain = test, gain
        if best is None:
            break
        rule.append(best)
        hit &= best.on(columns)
        if low[hit].all():
            break
    return rule


def learn_rules(columns: dict[str, np.ndarray], low: np.ndarray, least_precision: float = 0.9, least_rows: int = 5,
                depth: int = 3, most_rules: int = 20) -> list[list[Test]]:
    """Sequential covering over labelled statistics; ``low`` marks low-quality rows.

    Every third row is held back for pruning: trailing tests go as long as
    precision on those rows doesn't suffer. A rule must reach
    ``least_precision`` on at least ``least_rows`` rows, all rows considered.
    """
    rules: list[list[Test]] = []
    left = np.ones(len(low), bool)
    held = np.arange(len(low)) % 3 == 2
    while len(rules) < most_rules and low[left].any():
        part = lambda rows: ({k: v[rows] for k, v in columns.items()}, low[rows])
        rule = _grow(*part(left & ~held), depth)
        prune, truth = part(left & held)

        def worth(tests: Sequence[Test]) -> float:
            hit = _covered(tests, prune, len(truth))
            return (truth[hit].sum() - (~truth[hit]).sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = left & _covered(rule, columns, len(low))
        if not rule or hit.sum() < least_rows or low[hit].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: Sequence[Sequence[Test]]) -> Column:
    """The list as one ordered expression: false at the first rule that holds, true if none does."""
    out = F.lit(True)
    for rule in reversed(rules):
        condition = F.lit(True)
        for test in rule:
            condition = condition & test.column()
        out = F.when(condition, F.lit(False)).otherwise(out)
    return out


def quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> list[list[Test]]:
    """Learn rules from at most ``sample_rows`` documents labelled with ``quality`` 0 or 1; none without labels."""
    rows = text_statistics(labelled_sample(docs, labels, "quality", sample_rows)).orderBy(F.xxhash64("doc_id"), "doc_id") \
        .select("label", *RATIOS).toPandas()
    return learn_rules({c: rows[c].to_numpy() for c in RATIOS}, rows["label"].to_numpy() == 0)


def apply_rules(docs: DataFrame, rules: Sequence[Sequence[Test]], least_words: int = 10, most_repeated_percent: int = 20) -> DataFrame:
    """Add the statistics, ``base_failed`` (too short or too repetitive) and ``kept`` to every document."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
