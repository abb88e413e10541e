"""Jobs over the queued change-event topic (table ``event_messages``).

Every job first keeps one copy per ``(partition, offset)`` and validates the
JSON value (see ``kestrel.operators.events``). Windows, gaps and watermark
delays default to 10 seconds; the hourly job is the batch
overview of the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import floor_div
from kestrel.operators import count_windows as cw
from kestrel.operators import events as ev
from kestrel.operators import ordering
from kestrel.operators import time_windows as tw
from kestrel.operators.envelopes import payload_fields
from kestrel.session import work_dir
from kestrel.sources.tables import load

SIZE = "10 seconds"
SLIDE = "5 seconds"
GAP = "10 seconds"
DELAY = "10 seconds"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "event_messages")


def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database key and event time of every usable event, with its raw payload."""
    return ev.parse_events(_messages(spark, data_dir))


def event_parse_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every distinct message that cannot be used, with the reason, and read the table back."""
    path = path or work_dir(spark, "rejected-events")
    ev.quarantine_events(_messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def source_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields, of which types, each source table's change events carry, and since when."""
    return payload_fields(_messages(spark, data_dir))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (partition, offset) with the number of delivered copies."""
    return ev.dedupe_messages(_messages(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per database per event-time hour, however late they arrived."""
    events = ev.usable_events(_messages(spark, data_dir))
    return tw.window_counts(events, ["database"], "event_time", "1 hour")


def event_time_tumbling_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the 10 s event-time window count with its watermark rule.

    An event counts when its window ends after the watermark in force when it
    arrived (the greatest event time seen earlier, minus 10 s). This is the
    ideal result the streaming job approximates batch by batch.
    """
    events = ev.usable_events(_messages(spark, data_dir)).select(*ev.ARRIVAL_ORDER, "database", "event_time")
    marked = tw.arrival_watermarks(events, ev.ARRIVAL_ORDER, "event_time", DELAY)
    _, end = tw.window_bounds("event_time", SIZE)
    kept = marked.filter(F.col("watermark").isNull() | (end > F.col("watermark")))
    return tw.window_counts(kept, ["database"], "event_time", SIZE)


def tumbling_counts_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event per database per 10 s event-time window, however late it arrived."""
    events = ev.usable_events(_messages(spark, data_dir))
    return tw.window_counts(events, ["database"], "event_time", SIZE)


def event_time_tumbling_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed 10 s event-time windows, naming the database of the last arrival."""
    events = ev.usable_events(_messages(spark, data_dir))
    return tw.window_counts_with_last(events, "event_time", SIZE, "database", ev.ARRIVAL_ORDER)


def event_time_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per database in 10 s event-time windows sliding by 5 s."""
    events = ev.usable_events(_messages(spark, data_dir))
    return tw.window_counts(events, ["database"], "event_time", SIZE, SLIDE)


def event_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 10 s-gap event-time session per database."""
    events = ev.usable_events(_messages(spark, data_dir))
    return tw.sessions(events, ["database"], "event_time", GAP, tiebreak=ev.MESSAGE_KEY)


def event_time_session_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session of n events emits ordinals 2 .. n+1 (a per-session counter that starts at 2)."""
    return tw.explode_ordinals(event_session_summary(spark, data_dir), first=2)


def cumulative_window_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and 10 s window, the global arrival number of its last-arrived event."""
    events = ev.usable_events(_messages(spark, data_dir)).select(*ev.ARRIVAL_ORDER, "database", "event_time")
    numbered = ordering.ordinal(events, ev.ARRIVAL_ORDER)
    start, end = tw.window_bounds("event_time", SIZE)
    return (numbered.groupBy("database", start.alias("window_start"), end.alias("window_end"))
            .agg(F.max("ordinal").alias("ordinal")))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and 10 s window, events that arrived after the watermark closed it."""
    events = ev.usable_events(_messages(spark, data_dir)).select(*ev.ARRIVAL_ORDER, "database", "event_time")
    marked = tw.arrival_watermarks(events, ev.ARRIVAL_ORDER, "event_time", DELAY)
    start, end = tw.window_bounds("event_time", SIZE)
    late = (marked.select("database", start.alias("window_start"), end.alias("window_end"), "watermark")
            .filter(F.col("window_end") <= F.col("watermark")))
    lateness_ms = floor_div(F.unix_micros("watermark") - F.unix_micros("window_end"), 1000)
    return (late.groupBy("database", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(lateness_ms).alias("max_lateness_ms")))


def arrival_time_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per database in 10 s windows of arrival (processing) time."""
    events = ev.usable_events(_messages(spark, data_dir), need_ts=False)
    return tw.window_counts(events, ["database"], "arrival_ts", SIZE)


def arrival_time_tumbling_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed 10 s arrival-time windows, naming the database of the last arrival (may be null)."""
    events = ev.distinct_messages(ev.check_messages(_messages(spark, data_dir))).filter("is_object")
    return tw.window_counts_with_last(events, "arrival_ts", SIZE, "database", ev.ARRIVAL_ORDER)


def arrival_time_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per database in 10 s arrival-time windows sliding by 5 s."""
    events = ev.usable_events(_messages(spark, data_dir), need_ts=False)
    return tw.window_counts(events, ["database"], "arrival_ts", SIZE, SLIDE)


def arrival_time_session_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-time gap sessions per database, ordinals 2 .. n+1."""
    events = ev.usable_events(_messages(spark, data_dir), need_ts=False)
    summary = tw.sessions(events, ["database"], "arrival_ts", GAP, tiebreak=ev.MESSAGE_KEY)
    return tw.explode_ordinals(summary, first=2)


def count_window_payload_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database, every 10 arrivals: their raw payloads joined newest first."""
    events = ev.usable_events(_messages(spark, data_dir), "value", need_ts=False) \
        .select(*ev.ARRIVAL_ORDER, "database", "value")
    windows = cw.count_windows(events, ["database"], ev.ARRIVAL_ORDER, 10)
    return cw.full_windows(windows, ["database"], 10, cw.concat_newest_first("value")
                           .alias("payloads"))


def count_window_all_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 arrivals overall: the first raw payload, then the database names of the rest."""
    events = ev.distinct_messages(ev.check_messages(_messages(spark, data_dir), "value")).filter("is_object") \
        .select(*ev.ARRIVAL_ORDER, "database", "value")
    windows = cw.count_windows(events, [], ev.ARRIVAL_ORDER, 10)
    return cw.full_windows(windows, [], 10, cw.first_then_labels("value", "database")
                           .alias("text"))


def event_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of arrival delay per database, to size the watermark."""
    events = ev.usable_events(_messages(spark, data_dir))
    delay = floor_div(F.unix_micros("arrival_ts"), 1000) - F.col("ts_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (events.groupBy("database")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("database", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


# --- expected results as SQL (DuckDB) ---------------------------------------

# Distinct messages, their trimmed JSON object text, string database and integral ts.
EVENTS_SQL_PREFIX = r"""
WITH m AS (SELECT DISTINCT partition, "offset", arrival_ts, value FROM event_messages),
t AS (SELECT *, trim(value, e' \t\r\n') AS tv FROM m),
o AS (SELECT *, CASE WHEN json_valid(tv) AND json_type(tv) = 'OBJECT' THEN tv END AS j FROM t),
c AS (
  SELECT partition, "offset", arrival_ts, value, j IS NOT NULL AS is_object,
         CASE WHEN j IS NOT NULL AND json_type(j, '$.database') = 'VARCHAR'
              THEN json_extract_string(j, '$.database') END AS database,
         CASE WHEN j IS NOT NULL AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts_ms
  FROM o),
e AS (SELECT *, make_timestamp(ts_ms * 1000) AS event_time,
             epoch_us(arrival_ts) AS arr_us, ts_ms * 1000 AS ev_us
      FROM c WHERE is_object AND database IS NOT NULL AND ts_ms IS NOT NULL)
"""

PARSED_EVENTS_SQL = EVENTS_SQL_PREFIX + """
SELECT partition, "offset", arrival_ts, database, event_time, value AS payload FROM e
"""

QUARANTINED_EVENTS_SQL = EVENTS_SQL_PREFIX + """
SELECT partition, "offset",
       CASE WHEN NOT is_object THEN 'not_json' WHEN database IS NULL THEN 'no_database'
            ELSE 'no_ts' END AS reason
FROM c WHERE NOT is_object OR database IS NULL OR ts_ms IS NULL
"""

MESSAGE_COPIES_SQL = """
SELECT partition, "offset", any_value(arrival_ts) AS arrival_ts, any_value(value) AS value,
       count(*) AS copies
FROM event_messages GROUP BY partition, "offset"
"""

HOURLY_EVENT_COUNTS_SQL = EVENTS_SQL_PREFIX + """
SELECT database, make_timestamp(ev_us // 3600000000 * 3600000000) AS window_start,
       make_timestamp(ev_us // 3600000000 * 3600000000 + 3600000000) AS window_end, count(*) AS n
FROM e GROUP BY ALL
"""

EVENT_SLIDING_COUNTS_SQL = EVENTS_SQL_PREFIX + """
, s AS (SELECT database, ev_us // 5000000 * 5000000 AS s1 FROM e)
SELECT database, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS n
FROM (SELECT database, s1 AS ws FROM s UNION ALL SELECT database, s1 - 5000000 FROM s) GROUP BY ALL
"""

EVENT_TUMBLING_ALL_SQL = EVENTS_SQL_PREFIX + """
SELECT make_timestamp(ev_us // 10000000 * 10000000) AS window_start,
       make_timestamp(ev_us // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS n,
       arg_max_null(database, (arr_us, partition, "offset")) AS last_database
FROM e GROUP BY 1, 2
"""

SESSIONS_SQL_BODY = """
, g AS (SELECT database, {t} AS t,
          CASE WHEN {t} - lag({t}) OVER (PARTITION BY database ORDER BY {t}) <= 10000000
               THEN 0 ELSE 1 END AS new_s FROM e),
h AS (SELECT *, sum(new_s) OVER (PARTITION BY database ORDER BY t
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT database, make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t) + 10000000) AS session_end, count(*) AS n
FROM h GROUP BY database, sid
"""

EVENT_SESSIONS_SQL = EVENTS_SQL_PREFIX + SESSIONS_SQL_BODY.format(t="ev_us")

ORDINALS_SQL_TEMPLATE = """
SELECT database, session_start, session_end, o.ordinal::BIGINT AS ordinal
FROM ({sessions}) s, LATERAL (SELECT unnest(range(2, s.n + 2)) AS ordinal) o
"""

EVENT_SESSION_ORDINALS_SQL = ORDINALS_SQL_TEMPLATE.format(sessions=EVENT_SESSIONS_SQL)

CUMULATIVE_WINDOW_ORDINALS_SQL = EVENTS_SQL_PREFIX + """
, n AS (SELECT *, row_number() OVER (ORDER BY arr_us, partition, "offset") AS ordinal FROM e)
SELECT database, make_timestamp(ev_us // 10000000 * 10000000) AS window_start,
       make_timestamp(ev_us // 10000000 * 10000000 + 10000000) AS window_end, max(ordinal) AS ordinal
FROM n GROUP BY ALL
"""

LATE_EVENT_AUDIT_SQL = EVENTS_SQL_PREFIX + """
, w AS (SELECT *, max(ev_us) OVER (ORDER BY arr_us, partition, "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm,
               ev_us // 10000000 * 10000000 + 10000000 AS we FROM e)
SELECT database, make_timestamp(we - 10000000) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS late_rows, max(wm - we) // 1000 AS max_lateness_ms
FROM w WHERE we <= wm GROUP BY database, we
"""

# Usable for arrival-time jobs: JSON object with a string database (ts not needed).
ARRIVAL_EVENTS_SQL_PREFIX = EVENTS_SQL_PREFIX.replace(
    "WHERE is_object AND database IS NOT NULL AND ts_ms IS NOT NULL",
    "WHERE is_object AND database IS NOT NULL")

ARRIVAL_TUMBLING_COUNTS_SQL = ARRIVAL_EVENTS_SQL_PREFIX + """
SELECT database, make_timestamp(arr_us // 10000000 * 10000000) AS window_start,
       make_timestamp(arr_us // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS n
FROM e GROUP BY ALL
"""

ARRIVAL_SLIDING_COUNTS_SQL = ARRIVAL_EVENTS_SQL_PREFIX + """
, s AS (SELECT database, arr_us // 5000000 * 5000000 AS s1 FROM e)
SELECT database, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS n
FROM (SELECT database, s1 AS ws FROM s UNION ALL SELECT database, s1 - 5000000 FROM s) GROUP BY ALL
"""

ARRIVAL_TUMBLING_ALL_SQL = EVENTS_SQL_PREFIX + """
SELECT make_timestamp(epoch_us(arrival_ts) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) // 10000000 * 10000000 + 10000000) AS window_end,
       count(*) AS n, arg_max_null(database, (epoch_us(arrival_ts), partition, "offset")) AS last_database
FROM c WHERE is_object GROUP BY 1, 2
"""

ARRIVAL_SESSION_ORDINALS_SQL = ORDINALS_SQL_TEMPLATE.format(
    sessions=ARRIVAL_EVENTS_SQL_PREFIX + SESSIONS_SQL_BODY.format(t="arr_us"))

PAYLOAD_CONCAT_SQL = ARRIVAL_EVENTS_SQL_PREFIX + """
, n AS (SELECT *, row_number() OVER (PARTITION BY database ORDER BY arr_us, partition, "offset") - 1 AS i
        FROM e)
SELECT database, i // 10 AS window_no,
       string_agg(value, '' ORDER BY arr_us DESC, partition DESC, "offset" DESC) AS payloads
FROM n GROUP BY database, i // 10 HAVING count(*) = 10
"""

ALL_CONCAT_SQL = EVENTS_SQL_PREFIX + """
, n AS (SELECT *, row_number() OVER (ORDER BY epoch_us(arrival_ts), partition, "offset") - 1 AS i
        FROM c WHERE is_object)
SELECT i // 10 AS window_no,
       string_agg(CASE WHEN i % 10 = 0 THEN value ELSE coalesce(database, 'null') END, ''
                  ORDER BY i) AS text
FROM n GROUP BY i // 10 HAVING count(*) = 10
"""

PAYLOAD_FIELDS_SQL = r"""
WITH m AS (SELECT DISTINCT partition, "offset", arrival_ts, trim(value, e' \t\r\n') AS v FROM event_messages),
j AS (SELECT arrival_ts, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM m),
e AS (SELECT *, j ->> '$.database' AS database, j ->> '$.table' AS table_name, count(*) OVER (PARTITION BY j ->> '$.database', j ->> '$.table') AS table_events
      FROM j WHERE json_type(j, '$.database') = 'VARCHAR' AND json_type(j, '$.table') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'),
f AS (SELECT *, unnest(json_keys(j, '$.data')) AS field FROM e),
t AS (SELECT *, json_type(j, '$.data."' || field || '"') AS t FROM f)
SELECT database, table_name, field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS events, table_events, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
FROM t GROUP BY ALL
"""
