"""Event-time and arrival-time windows: tumbling, sliding and gap sessions.

Windows are half-open ``[start, start + size)`` and aligned to the epoch;
empty windows never appear. Every function takes the time column as an
argument, so the same code serves event time (``event_time``) and processing
time taken from the arrival stamp (``arrival_ts``).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import floor_div
from kestrel.operators.ordering import BUCKET, Running, order_buckets, running


def seconds(duration: str | int) -> int:
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def window_counts(events: DataFrame, keys: Sequence[str], time_col: str, size: str,
                  slide: str | None = None) -> DataFrame:
    """Rows per key per window: ``keys..., window_start, window_end, n``."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (events.groupBy(*keys, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def window_counts_with_last(events: DataFrame, time_col: str, size: str, label: str,
                            order_cols: Sequence[str]) -> DataFrame:
    """Unkeyed window counts plus ``label`` of the window's last row in ``order_cols``."""
    last = F.max_by(F.col(label), F.struct(*[F.col(c) for c in order_cols]))
    return (events.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), last.alias("last_" + label))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "last_" + label))


def window_bounds(time_col: str, size: str):
    """Epoch-aligned tumbling window start and end of each row, as columns."""
    size_us = seconds(size) * 1_000_000
    us = F.unix_micros(F.col(time_col))
    start = us - F.pmod(us, F.lit(size_us))
    return F.timestamp_micros(start), F.timestamp_micros(start + size_us)


def sessions(events: DataFrame, keys: Sequence[str], time_col: str, gap: str,
             tiebreak: Sequence[str] = (), num_buckets: int | None = None) -> DataFrame:
    """Gap sessions: ``keys..., session_start, session_end, n``.

    A new session starts where the gap to the key's previous row exceeds
    ``gap``; rows exactly ``gap`` apart share a session, which spans from its
    first time to its last time plus ``gap``.

    The time axis is first cut into balanced ranges (see ``ordering``), so a
    key holding most rows is still sessionised by many tasks. Sessions in the
    middle of a range are final; only the first and last session of each
    (key, range) can continue across a range edge, so just those (two per
    key and range) are merged in a second, small pass.
    """
    keys = list(keys)
    gap_us = seconds(gap) * 1_000_000
    t = F.unix_micros(F.col(time_col))
    part = keys + [BUCKET]
    b = order_buckets(events.select(*keys, time_col, *tiebreak), [time_col, *tiebreak], num_buckets)
    w = Window.partitionBy(*part).orderBy("_t")
    timed = b.select(*part, t.alias("_t"))
    starts = timed.withColumn(
        "_new", F.coalesce((F.col("_t") - F.lag("_t").over(w)) > gap_us, F.lit(True)).cast("int"))
    sid = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    partial = (sid.groupBy(*part, "_sid")
               .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("n")))
    partial = partial.withColumn("_max_sid", F.max("_sid").over(Window.partitionBy(*part)))
    edge = (F.col("_sid") == 1) | (F.col("_sid") == F.col("_max_sid"))
    inner = partial.filter(~edge).select(*keys, "_first", "_last", "n")
    wk = Window.partitionBy(*keys).orderBy("_first") if keys else Window.orderBy("_first")
    border = partial.filter(edge).select(*keys, "_first", "_last", "n")
    border = border.withColumn(
        "_new", F.coalesce((F.col("_first") - F.lag("_last").over(wk)) > gap_us, F.lit(True)).cast("int"))
    border = border.withColumn("_grp", F.sum("_new").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    merged = (border.groupBy(*keys, "_grp")
              .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("n").alias("n"))
              .drop("_grp"))
    return (inner.unionByName(merged)
            .select(*keys, F.timestamp_micros("_first").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
                    F.col("n").cast("bigint").alias("n")))


def explode_ordinals(df: DataFrame, n_col: str = "n", first: int = 2, name: str = "ordinal",
                     chunk: int = 1 << 20) -> DataFrame:
    """Replace each row by ``n`` rows numbered ``first .. first + n - 1``.

    Long runs are cut into chunks of ``chunk`` numbers that are spread over
    tasks, so one huge session does not emit all its rows from one task.
    """
    n = F.col(n_col).cast("bigint")
    chunks = (df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), floor_div(n - 1, chunk))))
              .repartition(F.col("_chunk"), *[F.col(c) for c in df.columns]))
    lo = F.col("_chunk") * chunk
    hi = F.least(n, lo + chunk) - 1
    return (chunks.withColumn(name, F.explode(F.sequence(lo + first, hi + first)))
            .drop("_chunk", n_col))


def arrival_watermarks(events: DataFrame, order_cols: Sequence[str], time_col: str,
                       delay: str, num_buckets: int | None = None) -> DataFrame:
    """Add ``watermark``: the greatest ``time_col`` of rows arriving earlier, minus ``delay``.

    Null for the first row. Arrival order is ``order_cols`` (unique).
    """
    delay_us = seconds(delay) * 1_000_000
    ranked = running(events.withColumn("_t", F.unix_micros(F.col(time_col))), [], order_cols,
                     [Running("_seen", "max", F.col("_t"), inclusive=False)], num_buckets)
    return ranked.withColumn("watermark", F.timestamp_micros(F.col("_seen") - delay_us)).drop("_t", "_seen")
