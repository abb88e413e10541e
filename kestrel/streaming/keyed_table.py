"""Keeping the keyed table current from the change topic (strict rules).

The job keeps every id's row before any change and all its change lines, in
hash buckets. A micro-batch adds its lines to those of the ids it names, orders
them by partition, offset and position, and works out these ids anew. So it
doesn't matter which batch brings a message, and a redelivered one changes
nothing. Of the table, only buckets that a batch touches are written again.

Folders below the state folder: ``table`` and ``first`` (the rows now and before
any change), ``lines`` (valid change lines), ``changes`` (each batch's net
effect, for replicas to follow) and ``rejected`` (malformed change lines).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import cdc
from kestrel.session import cut_lineage
from kestrel.streaming.buckets import BucketedTable, bucketed
from kestrel.streaming.topic import file_topic

ROWS = "id BIGINT, valuess INT, timess STRING"
LINES = f"partition INT, offset BIGINT, line_no INT, op STRING, {ROWS}, n_fields INT, batch BIGINT, bucket INT"
#: batch number of the rows before any change
FIRST = -1


class KeyedTableJob:
    """Apply the change stream under ``source`` onto ``snapshot``; state lives in ``state_dir``.

    ``buckets`` can't change later. ``max_files`` bounds how many landed files one batch takes.
    """

    def __init__(self, spark: SparkSession, source: str, snapshot: DataFrame, state_dir: str, buckets: int = 16, max_files: int | None = None):
        self.spark = spark
        self.source = source
        self.snapshot = snapshot.select(F.col("id").cast("bigint"), F.col("valuess").cast("int"), F.col("timess").cast("string"))
        self.state_dir = state_dir
        self.max_files = max_files
        self.table = BucketedTable(spark, os.path.join(state_dir, "table"), ROWS, ["id"], buckets)
        self.first = BucketedTable(spark, os.path.join(state_dir, "first"), ROWS, ["id"], buckets)

    def current(self) -> DataFrame:
        """The table after all batches so far."""
        return self.snapshot if self.table.is_new() else self.table.before()

    def changes(self) -> DataFrame:
        """``batch, op, id, valuess, timess``: what each batch changed. Applied batch by batch they rebuild the table."""
        return self.spark.read.schema(f"op STRING, {ROWS}, batch BIGINT").parquet(os.path.join(self.state_dir, "changes"))

    def rejected(self) -> DataFrame:
        """Malformed change lines, with their position and raw fields."""
        return self.spark.read.parquet(os.path.join(self.state_dir, "rejected")).drop("batch").dropDuplicates(cdc.LINE_KEY)

    def _folder(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.state_dir, kind, f"batch={batch_id}")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of messages (called by ``foreachBatch``)."""
        split = cdc.split_change_lines(batch).persist()
        cdc.rejected_lines(split).write.mode("overwrite").parquet(self._folder("rejected", batch_id))
        valid = split.filter("is_valid").select(*cdc.LINE_KEY, "op", "id", "valuess", "timess", "n_fields")
        bucketed(valid, ["id"], self.table.buckets).write.mode("overwrite").partitionBy("bucket").parquet(self._folder("lines", batch_id))
        split.unpersist()
        lines = self.spark.read.schema(LINES).parquet(os.path.join(self.state_dir, "lines")).where(F.col("batch") <= batch_id)
        new = lines.where(F.col("batch") == batch_id)
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        history = lines.where(F.col("bucket").isin(touched)).join(new.select("id").distinct(), "id", "left_semi").dropDuplicates(cdc.LINE_KEY)
        before = self.table.before(batch_id, touched)
        decided = cut_lineage(cdc.strict_changes(self.first.before(touched=touched), history))
        after = self.table.replace(cdc.merge_changes(before, decided), batch_id, touched)
        cdc.net_changes(before, after).write.mode("overwrite").parquet(self._folder("changes", batch_id))

    def run_available(self) -> None:
        """Process every message landed so far, then stop (resumes from the checkpoint)."""
        for table in (self.first, self.table):
            if table.is_new():
                table.replace(self.snapshot, FIRST)
        q = (file_topic(self.spark, self.source, max_files_per_trigger=self.max_files).writeStream.foreachBatch(self.apply_batch)
             .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint")).trigger(availableNow=True).start())
        q.awaitTermination()
