"""Maintaining the lineage graph from the lineage log stream.

Each micro-batch's records are parsed (unparsable ones go to a quarantine
folder), writing queries are turned into nodes and edges, and only rows not
yet in the graph tables are appended, so repeated records and replayed
batches add nothing. Both tables are partitioned by a hash of the row, and a
batch reads only the partitions that its own rows fall in.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import lineage as lg
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_if_there
from kestrel.streaming.topic import file_topic

LOG_SCHEMA = "log_offset BIGINT, log_ts TIMESTAMP, record STRING"
EDGE_KEY = ["kind", "src", "dst", "edge_type"]
NODE_KEY = ["kind", "name"]


def graph_edges(graph: DataFrame) -> DataFrame:
    """Containment and data-flow edges as ``kind, src, dst, edge_type``."""
    contains = lg.containment(graph).select(F.lit("contains").alias("kind"), F.col("child").alias("src"),
                                            F.col("parent").alias("dst"),
                                            F.lit(None).cast("string").alias("edge_type"))
    flows = lg.column_edges(graph).select(F.lit("flows").alias("kind"), F.col("source").alias("src"),
                                          F.col("target").alias("dst"), "edge_type")
    return contains.unionByName(flows)


class LineageGraphJob:
    """Stream the lineage log under ``source`` into node and edge tables in ``state_dir``.

    ``parts`` is the number of partitions of each table and can't change
    later; ``max_files`` bounds how many landed files one batch takes.
    """

    def __init__(self, spark: SparkSession, source: str, state_dir: str, parts: int = 16, max_files: int | None = None):
        self.parts = parts
        self.max_files = max_files
        self.spark = spark
        self.source = source
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.nodes_path = os.path.join(state_dir, "nodes")
        self.edges_path = os.path.join(state_dir, "edges")
        self.quarantine = os.path.join(state_dir, "quarantine")

    def _append_new(self, rows: DataFrame, path: str, key: Sequence[str]) -> None:
        rows = cut_lineage(rows.select(*key).distinct().withColumn("part", F.pmod(F.hash(*key), F.lit(self.parts))))
        existing = read_if_there(self.spark, path, ", ".join(f"{k} STRING" for k in key) + ", part INT")
        if existing is not None:
            named = [r["part"] for r in rows.select("part").distinct().collect()]
            known = existing.where(F.col("part").isin(named))
            rows = rows.join(known, reduce(Column.__and__, [rows[k].eqNullSafe(known[k]) for k in ["part", *key]]), "left_anti")
        rows.write.mode("append").partitionBy("part").parquet(path)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of log records into the graph (called by ``foreachBatch``)."""
        records = lg.parse_records(batch).persist()
        bad = records.filter(~F.col("is_object") | F.col("query_text").isNull()
                             | F.col("vertices").isNull() | F.col("edges").isNull())
        bad.select("log_offset").write.mode("overwrite").parquet(
            os.path.join(self.quarantine, f"batch={batch_id}"))
        graph = lg.graph_records(records)
        self._append_new(lg.nodes(graph), self.nodes_path, NODE_KEY)
        self._append_new(graph_edges(graph), self.edges_path, EDGE_KEY)
        records.unpersist()

    def run_available(self) -> None:
        """Process every record landed so far, then stop (resumes from the checkpoint)."""
        stream = file_topic(self.spark, self.source, LOG_SCHEMA, self.max_files)
        q = (stream.writeStream.foreachBatch(self.merge_batch)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    def edges(self) -> DataFrame:
        """``kind, src, dst, edge_type`` of all edges."""
        return self.spark.read.schema(", ".join(f"{k} STRING" for k in EDGE_KEY)).parquet(self.edges_path).select(*EDGE_KEY)

    def nodes(self) -> DataFrame:
        """``kind, name`` of all nodes."""
        return self.spark.read.schema(", ".join(f"{k} STRING" for k in NODE_KEY)).parquet(self.nodes_path).select(*NODE_KEY)

    def graph(self) -> DataFrame:
        """Nodes and edges in one table; a node's name stands in ``src``."""
        nothing = F.lit(None).cast("string")
        return self.nodes().select("kind", F.col("name").alias("src"), nothing.alias("dst"), nothing.alias("edge_type")).unionByName(self.edges())
