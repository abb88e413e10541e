"""Stateful streaming forms fed in slices equal the batch forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.functions.sql import register_sql_functions
from kestrel.operators import readings as rd
from kestrel.streaming import state

EPOCH = dt.datetime(2024, 3, 1)


def _run(spark, stream_df, root):
    q = (stream_df.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "ck"))
         .outputMode("append").trigger(availableNow=True).start(os.path.join(root, "out")))
    q.awaitTermination()


def test_running_counter_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="kestrel-state-")
    rows = [(i, EPOCH, f"k{i % 3 if i % 5 else 0},{i},{i * 2}") for i in range(1, 41)]
    lines = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string")
    for k, lo in enumerate(range(0, 40, 10)):
        lines.filter((F.col("line_id") > lo) & (F.col("line_id") <= lo + 10)) \
            .write.parquet(os.path.join(root, "landing", f"s{k}"))
        stream = spark.readStream.schema(lines.schema).parquet(os.path.join(root, "landing", "*", "*.parquet"))
        _run(spark, state.running_counts(rd.parse_readings(stream), "key", "line_id", "a"), root)
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "out")).collect())
    want = sorted(tuple(r) for r in rd.running_counter(rd.parse_readings(lines)).collect())
    assert got == want


def test_count_window_concat_stream(spark):
    root = tempfile.mkdtemp(prefix="kestrel-state-")
    rows = [(i, "a" if i % 4 else "b", f"p{i}") for i in range(1, 26)]
    df = spark.createDataFrame(rows, "seq bigint, db string, payload string")
    for k, lo in enumerate(range(0, 25, 7)):
        df.filter((F.col("seq") > lo) & (F.col("seq") <= lo + 7)).write.parquet(os.path.join(root, "in", f"s{k}"))
        stream = spark.readStream.schema(df.schema).parquet(os.path.join(root, "in", "*", "*.parquet"))
        _run(spark, state.count_window_concat(stream, "db", ["seq"], "payload", 3), root)
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "out")).collect())
    a = [f"p{i}" for i in range(1, 26) if i % 4]
    b = [f"p{i}" for i in range(1, 26) if not i % 4]
    want = sorted([("a", w, "".join(reversed(a[3 * w:3 * w + 3]))) for w in range(len(a) // 3)]
                  + [("b", w, "".join(reversed(b[3 * w:3 * w + 3]))) for w in range(len(b) // 3)])
    assert got == want


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT fingerprint('123456789') AS f, fingerprint(NULL) AS g, "
                    "json_string_array('[1, \"a\"]') AS j").first()
    assert row["f"] == "25f9e794323b453885f5181f1b624d0b" and row["g"] == "" and row["j"] == ["1", "a"]
