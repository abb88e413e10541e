"""Running aggregates over a stream: counters, sums, maxima and minima per key.

A micro-batch runs the same ordered scan as the batch jobs, which spreads a
crowded key over many tasks, and adds what earlier batches left for its keys:
one row of totals per key, kept in hash buckets of the key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordering import Running, combine, running, window_agg
from kestrel.streaming.buckets import BucketedTable
from kestrel.streaming.topic import file_topic


class RunningJob:
    """Emit every record once with its running aggregates, in the order in which rows land.

    ``parse`` turns landed rows of ``source_schema`` into records with ``keys``
    (never null) and the unique ``order`` columns. ``buckets`` can't change
    later; ``max_files`` bounds how many landed files one batch takes.
    """

    def __init__(self, spark: SparkSession, source: str, source_schema: str, parse: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                 order: Sequence[str], specs: Sequence[Running], state_dir: str, buckets: int = 16, max_files: int | None = None):
        self.spark, self.source, self.source_schema, self.parse = spark, source, source_schema, parse
        self.keys, self.order, self.specs = list(keys), list(order), list(specs)
        self.state_dir, self.max_files = state_dir, max_files
        shape = self._totals(parse(spark.createDataFrame([], source_schema)))
        self.totals = BucketedTable(spark, os.path.join(state_dir, "totals"), ", ".join(f"`{c}` {t}" for c, t in shape.dtypes), keys, buckets)

    def _totals(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self.keys).agg(*(window_agg(s.kind, s.expr).alias(f"_{s.name}") for s in self.specs))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Emit one micro-batch (called by ``foreachBatch``)."""
        records = self.parse(batch).persist()
        new = self._totals(records)
        touched = [r["bucket"] for r in records.select(F.pmod(F.hash(*self.keys), F.lit(self.totals.buckets)).alias("bucket")).distinct().collect()]
        before = self.totals.before(batch_id, touched)
        out = running(records, self.keys, self.order, self.specs).join(before, self.keys, "left")
        for s in self.specs:
            out = out.withColumn(s.name, combine(s.kind, F.col(f"_{s.name}"), F.col(s.name)))
        out.drop(*(f"_{s.name}" for s in self.specs)).write.mode("overwrite").parquet(os.path.join(self.state_dir, "out", f"batch={batch_id}"))
        kinds = {s.name: "sum" if s.kind == "count" else s.kind for s in self.specs}
        merged = before.unionByName(new).groupBy(*self.keys).agg(*(window_agg(k, F.col(f"_{n}")).alias(f"_{n}") for n, k in kinds.items()))
        self.totals.replace(merged, batch_id, touched)
        records.unpersist()

    def run_available(self) -> None:
        """Process every row landed so far, then stop (resumes from the checkpoint)."""
        q = (file_topic(self.spark, self.source, self.source_schema, self.max_files).writeStream.foreachBatch(self.apply_batch)
             .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint")).trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self) -> DataFrame:
        """All records emitted so far."""
        return self.spark.read.parquet(os.path.join(self.state_dir, "out")).drop("batch")
