"""Copies of many source tables, kept current from their change events.

The state is one row per source row: its last change, also if that deleted it,
so that an older event that arrives in a later batch can't bring it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import envelopes
from kestrel.operators.events import MESSAGE_KEY
from kestrel.streaming.buckets import BucketedTable
from kestrel.streaming.topic import file_topic

SCHEMA = ("database STRING, table_name STRING, id BIGINT, arrival_ts TIMESTAMP, partition INT, offset BIGINT, "
          "type STRING, amount DOUBLE, note STRING")


class MirrorJob:
    """Follow the change events under ``source``; the mirrored rows and the rejected events live in ``state_dir``.

    ``buckets`` can't change later. ``max_files`` bounds how many landed files one batch takes.
    """

    def __init__(self, spark: SparkSession, source: str, state_dir: str, buckets: int = 16, max_files: int | None = None):
        self.spark = spark
        self.source = source
        self.state_dir = state_dir
        self.max_files = max_files
        self.last = BucketedTable(spark, os.path.join(state_dir, "last"), SCHEMA, envelopes.ROW_KEY, buckets)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of events (called by ``foreachBatch``); redelivered events change nothing."""
        parsed = envelopes.parse_envelopes(batch).persist()
        parsed.where("not usable").select(*MESSAGE_KEY, "arrival_ts").write.mode("overwrite") \
            .parquet(os.path.join(self.state_dir, "rejected", f"batch={batch_id}"))
        new = envelopes.last_changes(parsed.where("usable")).persist()
        touched = [r["bucket"] for r in new.select(F.pmod(F.hash(*envelopes.ROW_KEY), F.lit(self.last.buckets)).alias("bucket")).distinct().collect()]
        self.last.replace(envelopes.last_changes(self.last.before(batch_id, touched).unionByName(new)), batch_id, touched)
        new.unpersist()
        parsed.unpersist()

    def run_available(self) -> None:
        """Process every event landed so far, then stop (resumes from the checkpoint)."""
        q = (file_topic(self.spark, self.source, max_files_per_trigger=self.max_files).writeStream.foreachBatch(self.merge_batch)
             .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint")).trigger(availableNow=True).start())
        q.awaitTermination()

    def rows(self) -> DataFrame:
        """The source tables' present rows."""
        return envelopes.rows_left(self.last.before())

    def rejected(self) -> DataFrame:
        """Position and arrival of the events that can't be applied."""
        return self.spark.read.parquet(os.path.join(self.state_dir, "rejected")).drop("batch").dropDuplicates(MESSAGE_KEY)
