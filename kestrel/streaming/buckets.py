"""A table in hash buckets of its key, of which a micro-batch replaces only those it touches.

Plain Parquet can't change single rows. Here each batch writes the buckets that
it changed into a folder of its own and then notes them as done; readers take
each bucket from the last batch that did so. A batch that is repeated after a
failure writes the same folder again and reads only those of earlier batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_if_there

#: beyond any batch number
LAST = 1 << 62


def bucketed(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """Add ``bucket`` and deal the rows by it, each bucket over up to four tasks."""
    return df.withColumn("bucket", F.pmod(F.hash(*key), F.lit(buckets)).cast("int")) \
        .repartition("bucket", F.pmod(F.xxhash64(*df.columns), F.lit(4)))


class BucketedTable:
    """Rows of ``schema`` below ``path``, unique by ``key``, in a fixed number of buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets

    def _done(self, before: int) -> dict[int, list[int]]:
        """The buckets to take from each batch: each from the last one, older than ``before``, that wrote it."""
        done = read_if_there(self.spark, os.path.join(self.path, "done"))
        found: dict[int, list[int]] = {}
        if done is not None:
            for r in done.where(F.col("batch") < before).groupBy("bucket").agg(F.max("batch").alias("batch")).collect():
                found.setdefault(r["batch"], []).append(r["bucket"])
        return found

    def is_new(self) -> bool:
        """Whether no batch has been written yet."""
        return not self._done(LAST)

    def last_batch(self) -> int:
        """The number of the last batch that was written, -1 if there is none."""
        return max(self._done(LAST), default=-1)

    def before(self, batch_id: int = LAST, touched: Sequence[int] | None = None) -> DataFrame:
        """The table, or the ``touched`` buckets of it, as left by the batches older than ``batch_id``."""
        wanted: Column = reduce(Column.__or__, [(F.col("batch") == v) & F.col("bucket").isin(b) for v, b in self._done(batch_id).items()], F.lit(False))
        if touched is not None:
            wanted = wanted & F.col("bucket").isin(list(touched))
        rows = read_if_there(self.spark, os.path.join(self.path, "rows"), f"{self.schema}, batch BIGINT, bucket INT")
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.where(wanted).drop("batch", "bucket")

    def replace(self, rows: DataFrame, batch_id: int, touched: Sequence[int] | None = None) -> DataFrame:
        """Write the whole content of the ``touched`` buckets (all by default) and return it."""
        bucketed(rows, self.key, self.buckets).write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.path, "rows", f"batch={batch_id}"))
        touched = range(self.buckets) if touched is None else touched
        self.spark.createDataFrame([(b,) for b in touched], "bucket INT").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(self.path, "done", f"batch={batch_id}"))
        return self.before(batch_id + 1, touched)
