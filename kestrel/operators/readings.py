"""Keyed readings ``key,a,b`` and their running (per-key, arrival-ordered) aggregates.

The batch forms here use ``ordering.running``, which splits the arrival order
into balanced ranges so a key holding most of the lines is still processed by
many tasks. The streaming forms keep the same accumulators in keyed state
(see ``kestrel.streaming.state``).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import strict_int
from kestrel.operators import count_windows as cw
from kestrel.operators.ordering import Running, running


def split_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split ``value`` into ``key``, ``a``, ``b`` and flag whether the line is valid.

    A line is valid when it has at least three comma-separated fields and the
    second and third are plain decimal 32-bit integers; extra fields are
    ignored and the key is kept exactly as written.
    """
    fields = F.split(F.col(value), ",", -1)
    a = strict_int(F.get(fields, 1), 32)
    b = strict_int(F.get(fields, 2), 32)
    valid = (F.size(fields) >= 3) & a.isNotNull() & b.isNotNull()
    return lines.select("*", F.get(fields, 0).alias("key"), a.alias("a"), b.alias("b"),
                        F.coalesce(valid, F.lit(False)).alias("is_valid"))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, key, a, b``."""
    return split_readings(lines).filter("is_valid").select("line_id", "key", "a", "b")


def reading_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with their ``line_id``."""
    return split_readings(lines).filter(~F.col("is_valid")).select("line_id", "value")


def running_extreme(records: DataFrame, kind: str, keys: Sequence[str] = ("key",),
                    order: Sequence[str] = ("line_id",)) -> DataFrame:
    """Running max (``kind="max"``) or min of ``a`` per key; ``b`` stays the key's first ``b``."""
    first = F.struct(*[F.col(c) for c in order], F.col("b").alias("b"))
    out = running(records, keys, order,
                  [Running("a_" + kind, kind, F.col("a")), Running("_first", "min", first)])
    return out.select(*order, *keys, "a_" + kind, F.col("_first.b").alias("b"))


def running_best(records: DataFrame, kind: str, keys: Sequence[str] = ("key",)) -> DataFrame:
    """The whole record holding the running min (or max) of ``a``; the earliest wins ties."""
    tie = F.col("line_id") if kind == "min" else -F.col("line_id")
    best = F.struct(F.col("a").alias("a"), tie.alias("t"), F.col("line_id").alias("line_id"),
                    F.col("b").alias("b"))
    out = running(records, keys, ["line_id"], [Running("_best", kind, best)])
    return out.select("line_id", *keys, F.col("_best.line_id").alias("best_line_id"),
                      F.col("_best.a").alias("a"), F.col("_best.b").alias("b"))


def running_counter(records: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    """Rows seen so far per key (this one included) and ``a`` plus that count."""
    out = running(records, keys, ["line_id"], [Running("seen", "count")])
    return out.select("line_id", *keys, F.col("seen").cast("bigint").alias("seen"),
                      (F.col("a").cast("bigint") + F.col("seen")).alias("value"))


def window_sums(records: DataFrame, n: int = 4) -> DataFrame:
    """Sums of ``a`` and ``b`` per full count window of ``n`` records per key."""
    windows = cw.count_windows(records, ["key"], ["line_id"], n)
    return cw.full_windows(windows, ["key"], n,
                           F.sum(F.col("a").cast("bigint")).alias("sum_a"),
                           F.sum(F.col("b").cast("bigint")).alias("sum_b"))


def window_product_sum(records: DataFrame, n: int = 4) -> DataFrame:
    """Product of ``a`` times sum of ``b`` per full window, exact in 64 bits (overflow raises)."""
    windows = cw.count_windows(records, ["key"], ["line_id"], n)
    agg = cw.full_windows(windows, ["key"], n,
                          cw.exact_product(F.collect_list(F.col("a").cast("bigint"))).alias("_prod"),
                          F.sum(F.col("b").cast("bigint")).alias("_sum_b"))
    value = cw.checked(F.try_multiply(F.col("_prod"), F.col("_sum_b")),
                       "count window product leaves the 64-bit range")
    return agg.select("key", "window_no", value.alias("value"))


def window_pair_apply(records: DataFrame, n: int = 2) -> DataFrame:
    """Each record of a full window of ``n`` emits ``key, a + b, n``."""
    windows = cw.count_windows(records, ["key"], ["line_id"], n)
    rows = cw.full_window_rows(windows, ["key"], n)
    return rows.select("line_id", "key", (F.col("a").cast("bigint") + F.col("b")).alias("total"),
                       F.lit(n).cast("int").alias("size"))
