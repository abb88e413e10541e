"""Message topics as streams: Kafka, or Parquet files landed from a topic.

A message stream has the columns ``partition, offset, arrival_ts, value``.
"""

from __future__ import annotations

import json
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGE_SCHEMA = "partition INT, offset BIGINT, arrival_ts TIMESTAMP, value STRING"


def file_topic(spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files under ``path`` (a folder or glob), read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Messages of a Kafka topic as a stream (needs the Kafka connector on the classpath).

    With a checkpoint the query resumes from its own committed offsets;
    ``starting_offsets`` applies only to a fresh checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("partition", "offset", F.col("timestamp").alias("arrival_ts"),
                                F.col("value").cast("string").alias("value"))


def starting_offsets_after(topic: str, committed: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` JSON resuming after committed offsets (next offset = committed + 1)."""
    return json.dumps({topic: {str(p): int(o) + 1 for p, o in committed.items()}})


def once_per_record(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a record (same partition and offset).

    Every delivered key is remembered in the state store, which is exact
    however unevenly partitions are consumed.
    """
    return messages.dropDuplicates(["partition", "offset"])


def records_after(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Records past the committed offsets (``partition, offset`` per partition);
    partitions without a committed offset start from the earliest record."""
    c = committed.select("partition", F.col("offset").alias("_committed"))
    return (messages.join(F.broadcast(c), "partition", "left")
            .filter(F.col("_committed").isNull() | (F.col("offset") > F.col("_committed")))
            .drop("_committed"))


def deliver(messages: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
            available_now: bool = True) -> StreamingQuery:
    """Write each record once to an append-only sink; offsets live in the checkpoint."""
    writer = (once_per_record(messages).select("partition", "offset", "arrival_ts", "value")
              .writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def print_batches(messages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Print every micro-batch to the console (the queue-to-console entry point)."""
    writer = (messages.writeStream.format("console").option("truncate", "false")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
