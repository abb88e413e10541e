"""Change-capture jobs: the change topic (``change_messages``) applied to the keyed
table snapshot (``keyed_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import cdc
from kestrel.session import work_dir
from kestrel.sources.tables import load, set_aside


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.parse_changes(load(spark, data_dir, "change_messages"))


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "keyed_rows")


def parse_change_messages(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Valid typed change lines; malformed ones are written to ``rejected``."""
    set_aside(change_message_quarantine(spark, data_dir), rejected, "changes")
    return _lines(spark, data_dir)


def change_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed I/U/D lines with their position."""
    return cdc.change_quarantine(load(spark, data_dir, "change_messages"))


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after its insert lines only."""
    return cdc.apply_inserts(_table(spark, data_dir), _lines(spark, data_dir))


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after its update lines only."""
    return cdc.apply_updates(_table(spark, data_dir), _lines(spark, data_dir))


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after its delete lines only."""
    return cdc.apply_deletes(_table(spark, data_dir), _lines(spark, data_dir))


def apply_changes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after the whole log under strict rules."""
    return cdc.apply_strict(_table(spark, data_dir), _lines(spark, data_dir))


def apply_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after the whole log under upsert rules."""
    return cdc.apply_upsert(_table(spark, data_dir), _lines(spark, data_dir))


def replicate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot and its effective changes as an ordered +I/-U/+U/-D changelog."""
    return cdc.changelog(_table(spark, data_dir), _lines(spark, data_dir))


def keyed_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every row with the time it was valid, for queries as of a point in time."""
    return cdc.history(_table(spark, data_dir), _lines(spark, data_dir), load(spark, data_dir, "change_messages"))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each id's net change since the snapshot, for replicas that still hold it, and read it back."""
    snapshot = _table(spark, data_dir).select(*cdc.TABLE_COLUMNS)
    path = work_dir(spark, "compacted-changes")
    cdc.net_changes(snapshot, apply_changes_strict(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ignored_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change lines that had no effect under strict rules, with the reason."""
    return cdc.ignored_changes(_table(spark, data_dir), _lines(spark, data_dir))


def hourly_change_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change lines per op per hour of message arrival."""
    lines = cdc.split_change_lines(load(spark, data_dir, "change_messages")).filter("is_valid")
    return (lines.groupBy(F.window("arrival_ts", "1 hour").alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "n"))


def create_keyed_table(spark: SparkSession, data_dir: str, table_name: str | None = None,
                       path: str | None = None) -> DataFrame:
    """Create the keyed table from its snapshot: key checked (non-null, unique),
    3 hash buckets on ``id``, ``id`` recorded as the table key. Returns the rows
    with their bucket."""
    snapshot = _table(spark, data_dir).select(*cdc.TABLE_COLUMNS)
    path = path or work_dir(spark, "keyed_table")
    table_name = table_name or "keyed_rows_" + path.rstrip("/").rsplit("-", 1)[-1]
    cdc.write_keyed_table(snapshot, table_name, path, "id", 3)
    return spark.table(table_name).select(*cdc.TABLE_COLUMNS, cdc.bucket_of("id", 3).alias("bucket"))


# --- expected results as SQL (DuckDB) ---------------------------------------

# Valid change lines of distinct messages (trim, LF split, trailing CR, xxx fields).
CHANGE_LINES_SQL_PREFIX = r"""
WITH m AS (SELECT DISTINCT partition, "offset", arrival_ts, value FROM change_messages),
t AS (SELECT partition, "offset", arrival_ts,
             CASE WHEN regexp_matches(value, '[\r\n]')
                  THEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE value END AS v
      FROM m),
l AS (SELECT partition, "offset", arrival_ts, unnest(range(len(string_split(v, chr(10)))))::INTEGER AS line_no,
             unnest(string_split(v, chr(10))) AS line FROM t),
f AS (SELECT partition, "offset", arrival_ts, line_no,
             string_split(regexp_replace(line, '\r$', ''), 'xxx') AS f FROM l),
p AS (SELECT partition, "offset", arrival_ts, line_no, upper(f[1]) AS op, (len(f) - 1)::INTEGER AS n_fields,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id,
             CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER)
                  END AS valuess,
             CASE WHEN len(f) >= 4 THEN f[4] END AS timess
      FROM f WHERE upper(f[1]) IN ('I', 'U', 'D')),
v AS (SELECT * FROM p WHERE id IS NOT NULL AND (n_fields < 2 OR valuess IS NOT NULL))
"""

PARSED_CHANGES_SQL = CHANGE_LINES_SQL_PREFIX + """
SELECT partition, "offset", line_no, op, id, valuess, timess, n_fields FROM v
"""

INSERTS_APPLIED_SQL = CHANGE_LINES_SQL_PREFIX + """
, firsts AS (SELECT id, arg_min_null(valuess, (partition, "offset", line_no)) AS valuess,
                    arg_min_null(timess, (partition, "offset", line_no)) AS timess
             FROM v WHERE op = 'I' GROUP BY id)
SELECT id, valuess, timess FROM keyed_rows
UNION ALL
SELECT id, valuess, timess FROM firsts WHERE id NOT IN (SELECT id FROM keyed_rows)
"""

UPDATES_APPLIED_SQL = CHANGE_LINES_SQL_PREFIX + """
, u AS (SELECT id,
               arg_max(valuess, (partition, "offset", line_no)) FILTER (WHERE n_fields >= 2) AS nv,
               count(*) FILTER (WHERE n_fields >= 2) AS has_v,
               arg_max_null(timess, (partition, "offset", line_no)) FILTER (WHERE n_fields >= 3) AS nt,
               count(*) FILTER (WHERE n_fields >= 3) AS has_t
        FROM v WHERE op = 'U' GROUP BY id)
SELECT k.id, CASE WHEN coalesce(u.has_v, 0) > 0 THEN u.nv ELSE k.valuess END AS valuess,
       CASE WHEN coalesce(u.has_t, 0) > 0 THEN u.nt ELSE k.timess END AS timess
FROM keyed_rows k LEFT JOIN u ON k.id = u.id
"""

DELETES_APPLIED_SQL = CHANGE_LINES_SQL_PREFIX + """
SELECT id, valuess, timess FROM keyed_rows WHERE id NOT IN (SELECT id FROM v WHERE op = 'D')
"""

# Snapshot rows become inserts ahead of the log; ops numbered per id in order.
OPS_SQL = CHANGE_LINES_SQL_PREFIX + """
, ops AS (SELECT 0 AS src, -1 AS partition, -1::BIGINT AS "offset", 0 AS line_no, 'I' AS op, id,
                 valuess, timess, 3 AS n_fields FROM keyed_rows
          UNION ALL
          SELECT 1, partition, "offset", line_no, op, id, valuess, timess, n_fields FROM v),
lastd AS (SELECT id, max((src, partition, "offset", line_no)) FILTER (WHERE op = 'D') AS ld
          FROM ops GROUP BY id),
aft AS (SELECT o.* FROM ops o JOIN lastd USING (id)
        WHERE ld IS NULL OR (src, partition, "offset", line_no) > ld)
"""

STRICT_APPLIED_SQL = OPS_SQL + """
, anc AS (SELECT id, min((src, partition, "offset", line_no)) FILTER (WHERE op = 'I') AS a
          FROM aft GROUP BY id),
live AS (SELECT aft.*, (src, partition, "offset", line_no) = a AS is_anchor
         FROM aft JOIN anc USING (id)
         WHERE a IS NOT NULL AND (src, partition, "offset", line_no) >= a
           AND ((src, partition, "offset", line_no) = a OR op = 'U'))
SELECT id,
       arg_max_null(valuess, (src, partition, "offset", line_no))
           FILTER (WHERE is_anchor OR n_fields >= 2) AS valuess,
       arg_max_null(timess, (src, partition, "offset", line_no))
           FILTER (WHERE is_anchor OR n_fields >= 3) AS timess
FROM live GROUP BY id
"""

UPSERT_APPLIED_SQL = OPS_SQL + """
SELECT id,
       arg_max_null(valuess, (src, partition, "offset", line_no)) FILTER (WHERE n_fields >= 2) AS valuess,
       arg_max_null(timess, (src, partition, "offset", line_no)) FILTER (WHERE n_fields >= 3) AS timess
FROM aft WHERE op IN ('I', 'U') GROUP BY id
"""

HOURLY_CHANGE_OPS_SQL = CHANGE_LINES_SQL_PREFIX + """
SELECT make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       op, count(*) AS n
FROM v GROUP BY 1, 2, 3
"""

COMPACTED_CHANGES_SQL = "WITH a AS (" + STRICT_APPLIED_SQL + """)
SELECT CASE WHEN b.id IS NULL THEN 'I' WHEN a.id IS NULL THEN 'D' ELSE 'U' END AS op, coalesce(a.id, b.id) AS id, a.valuess, a.timess
FROM a FULL JOIN keyed_rows b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.valuess IS DISTINCT FROM b.valuess OR a.timess IS DISTINCT FROM b.timess
"""
