"""Streaming jobs run over a table read as a bounded stream (one file-source replay).

Each job keeps its checkpoint, state and sink in a fresh folder below the
shared checkpoint folder and returns what its sink holds at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import work_dir
from kestrel.sources.tables import load, table_glob
from kestrel.streaming.event_windows import WindowCountJob
from kestrel.streaming.keyed_table import KeyedTableJob
from kestrel.streaming.lineage_graph import LineageGraphJob
from kestrel.streaming.mirror import MirrorJob
from kestrel.streaming.topic import deliver, file_topic


def event_time_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event topic, count events per database in 10 s event-time windows
    behind a 10 s watermark, emit each window once after it closes."""
    job = WindowCountJob(spark, table_glob(data_dir, "event_messages"), work_dir(spark, "event_windows"))
    job.run_available()
    job.finish()
    return job.result()


def read_event_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event topic from the earliest record, delivering each record once."""
    state = work_dir(spark, "read_event_topic")
    deliver(file_topic(spark, table_glob(data_dir, "event_messages")), state + "/out",
            state + "/checkpoint").awaitTermination()
    return spark.read.parquet(state + "/out")


def read_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the change topic as a stream, writing every message unaltered."""
    state = work_dir(spark, "read_change_topic")
    deliver(file_topic(spark, table_glob(data_dir, "change_messages")), state + "/out",
            state + "/checkpoint").awaitTermination()
    return spark.read.parquet(state + "/out")


def change_log_to_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change topic onto the keyed table snapshot under strict rules."""
    job = KeyedTableJob(spark, table_glob(data_dir, "change_messages"), load(spark, data_dir, "keyed_rows"),
                        work_dir(spark, "keyed_table"))
    job.run_available()
    return job.current()


def mirror_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change events of all source tables into copies of them; returns the present rows."""
    job = MirrorJob(spark, table_glob(data_dir, "event_messages"), work_dir(spark, "mirror"))
    job.run_available()
    return job.rows()


def lineage_log_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lineage log into a deduplicated graph; returns its edge table."""
    job = LineageGraphJob(spark, table_glob(data_dir, "lineage_log"), work_dir(spark, "lineage_graph"))
    job.run_available()
    return job.edges()


# --- expected results as SQL (DuckDB) ---------------------------------------

EVENT_TOPIC_RECORDS_SQL = 'SELECT DISTINCT partition, "offset", arrival_ts, value FROM event_messages'

CHANGE_TOPIC_RECORDS_SQL = 'SELECT DISTINCT partition, "offset", arrival_ts, value FROM change_messages'

MIRRORED_ROWS_SQL = r"""
WITH m AS (SELECT DISTINCT partition, "offset", arrival_ts, trim(value, e' \t\r\n') AS v FROM event_messages),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM m),
e AS (SELECT arrival_ts, partition, "offset", j ->> '$.database' AS database, j ->> '$.table' AS table_name, j ->> '$.type' AS type,
             TRY_CAST(j ->> '$.data.id' AS BIGINT) AS id,
             CASE WHEN json_type(j, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.data.amount' AS DOUBLE) END AS amount,
             CASE WHEN json_type(j, '$.data.note') = 'VARCHAR' THEN j ->> '$.data.note' END AS note
      FROM j WHERE json_type(j, '$.database') = 'VARCHAR' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.type') = 'VARCHAR'
        AND json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.id') IN ('BIGINT', 'UBIGINT')),
n AS (SELECT *, row_number() OVER (PARTITION BY database, table_name, id ORDER BY arrival_ts DESC, partition DESC, "offset" DESC) AS k
      FROM e WHERE type IN ('insert', 'update', 'delete') AND id IS NOT NULL)
SELECT database, table_name, id, amount, note, arrival_ts AS changed_at FROM n WHERE k = 1 AND type <> 'delete'
"""
