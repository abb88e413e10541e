"""The event-time window count as a recoverable stream.

``messages -> validate -> watermark -> drop redeliveries -> count per
(database, 10 s window)``, written in append mode: a window is emitted once,
after the watermark (greatest event time seen minus the delay) passes its
end, and rows for closed windows are dropped. Offsets and window state live
in the checkpoint, so the job can stop after any micro-batch and resume
without losing or repeating a window; the Parquet file sink commits each
batch exactly once.

A bounded replay ends with an end-of-input marker (like the final watermark
a batch source sends): ``finish`` lands a far-future marker event in the
job's own control folder, which advances the watermark past every window;
the marker itself is never counted.
"""

from __future__ import annotations

import os
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.events import check_messages
from kestrel.operators.time_windows import seconds, window_bounds
from kestrel.sources.tables import read_if_there
from kestrel.streaming.topic import MESSAGE_SCHEMA, file_topic

MARKER_PARTITION = -1
# Event time of the end-of-input marker: 9999-12-31, beyond any real event.
MARKER_TS_MS = 253402214400000


def window_counts(messages: DataFrame, size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Append-mode counts per database per event-time window of a message stream.

    The watermark is kept on each row's window end, ``size + delay`` behind
    the greatest window end seen. A window ``[s, e)`` closes when ``e`` is at
    or before the watermark; as window ends are multiples of the size, that
    is exactly when ``e <= (greatest event time) - delay``, the rule of an
    event-time watermark ``delay`` behind the events. Keying the watermark on
    the window end lets redelivered copies be dropped with bounded state
    (keys are forgotten once their window closes) without dropping any row
    whose window is still open.
    """
    events = check_messages(messages).filter(
        F.col("is_object") & F.col("database").isNotNull() & F.col("ts_ms").isNotNull())
    _, end = window_bounds("event_time", size)
    lag = seconds(size) + seconds(delay)
    marked = events.withColumn("window_end", end).withWatermark("window_end", f"{lag} seconds")
    once = marked.dropDuplicates(["partition", "offset", "window_end"]) \
        .filter(F.col("partition") != MARKER_PARTITION)
    counts = once.groupBy("database", "window_end").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("database", (F.col("window_end") - F.expr(f"INTERVAL {seconds(size)} SECONDS"))
                         .alias("window_start"), "window_end", "n")


def session_counts(messages: DataFrame, gap: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Append-mode gap sessions per database: ``database, session_start, session_end, n``.

    A session is emitted once the event-time watermark (``delay`` behind the
    greatest event time) passes its end (last event plus ``gap``). Redelivered
    copies are dropped with state that the watermark evicts.
    """
    events = check_messages(messages).filter(
        F.col("is_object") & F.col("database").isNotNull() & F.col("ts_ms").isNotNull())
    marked = events.withWatermark("event_time", delay)
    once = marked.dropDuplicates(["partition", "offset", "event_time"]) \
        .filter(F.col("partition") != MARKER_PARTITION)
    found = once.groupBy("database", F.session_window("event_time", gap).alias("s")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return found.select("database", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n")


def session_ordinals(messages: DataFrame, gap: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """``session_counts`` with one row per event: a session of n events emits the ordinals 2 .. n+1."""
    return session_counts(messages, gap, delay).select(
        "database", "session_start", "session_end", F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("n") + 1)).alias("ordinal"))


class MarkedStreamJob:
    """A restartable run of a message-stream job from landed topic files into a Parquet sink.

    ``source`` is a folder or glob of message files; ``state_dir`` holds the
    checkpoint, the control folder (for end-of-input markers) and the sink
    (``state_dir/out``). ``build`` turns the message stream into the output
    stream, written in append mode. ``max_files`` bounds how many landed files
    one batch takes, so that a backlog runs in several.
    """

    def __init__(self, spark: SparkSession, source: str, state_dir: str,
                 build: Callable[[DataFrame], DataFrame], max_files: int | None = None):
        self.spark = spark
        self.max_files = max_files
        self.source = source
        self.build = build
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.control = os.path.join(state_dir, "control")
        self.sink = os.path.join(state_dir, "out")

    def _stream(self) -> DataFrame:
        topic = file_topic(self.spark, self.source, max_files_per_trigger=self.max_files)
        control = file_topic(self.spark, self.control)
        return topic.unionByName(control)

    def run_available(self) -> None:
        """Process everything landed so far, then stop (resumes from the checkpoint).

        After ``finish`` every new event would count as late, so a further run is an error.
        """
        control = read_if_there(self.spark, self.control)
        if control is None:
            self._land_marker(create_only=True)
        elif not control.isEmpty():
            raise RuntimeError(f"the job in {self.checkpoint} is finished; start a new one for further events")
        self._drain()

    def _drain(self) -> None:
        q = (self.build(self._stream()).writeStream.format("parquet")
             .option("checkpointLocation", self.checkpoint).outputMode("append")
             .trigger(availableNow=True).start(self.sink))
        q.awaitTermination()

    def _land_marker(self, create_only: bool = False) -> None:
        # A unique negative offset per marker, so a marker is never taken for a redelivery.
        rows = [] if create_only else [(MARKER_PARTITION, -time.time_ns(), None,
                                        '{"database": "", "ts": %d}' % MARKER_TS_MS)]
        df = self.spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
            "arrival_ts", F.coalesce("arrival_ts", F.to_timestamp(F.lit("9999-12-31 00:00:00"))))
        df.coalesce(1).write.mode("append").parquet(self.control)

    def finish(self) -> None:
        """Close everything still open: land an end-of-input marker and drain.

        The marker's batch raises the watermark past every window; Spark then
        runs a batch without data that emits what closed. When such batches
        are switched off, a second marker plays that part.
        """
        no_data = self.spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled", "true")
        for _ in range(1 if no_data.lower() == "true" else 2):
            self._land_marker()
            self._drain()

    def result(self) -> DataFrame:
        """Everything the job has emitted so far."""
        return self.spark.read.parquet(self.sink)


class WindowCountJob(MarkedStreamJob):
    """``window_counts`` as a restartable job (see ``MarkedStreamJob``)."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str,
                 size: str = "10 seconds", delay: str = "10 seconds", max_files: int | None = None):
        super().__init__(spark, source, state_dir, lambda m: window_counts(m, size, delay), max_files)


class SessionJob(MarkedStreamJob):
    """``session_ordinals`` as a restartable job (see ``MarkedStreamJob``)."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str,
                 gap: str = "10 seconds", delay: str = "10 seconds"):
        super().__init__(spark, source, state_dir, lambda m: session_ordinals(m, gap, delay))


class SessionCountJob(MarkedStreamJob):
    """``session_counts`` as a restartable job (see ``MarkedStreamJob``)."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str,
                 gap: str = "10 seconds", delay: str = "1 day", max_files: int | None = None):
        super().__init__(spark, source, state_dir, lambda m: session_counts(m, gap, delay), max_files)
