"""Jobs over socket reading lines ``key,a,b`` (table ``reading_lines``).

Arrival order is ``line_id``. Running aggregates emit one row per record;
count windows emit per full window of a key's consecutive records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import readings as rd
from kestrel.sources.tables import load, set_aside


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.parse_readings(load(spark, data_dir, "reading_lines"))


def parse_reading_lines(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Valid lines as typed records; malformed ones are written to ``rejected``."""
    set_aside(reading_line_quarantine(spark, data_dir), rejected, "readings")
    return _records(spark, data_dir)


def reading_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their line id."""
    return rd.reading_quarantine(load(spark, data_dir, "reading_lines"))


def keyed_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum of ``a`` per key; ``b`` stays that of the key's first record."""
    return rd.running_extreme(_records(spark, data_dir), "max")


def keyed_running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum of ``a`` per key; ``b`` stays that of the key's first record."""
    return rd.running_extreme(_records(spark, data_dir), "min")


def keyed_running_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the record holding the running minimum of ``a`` (earliest on ties)."""
    return rd.running_best(_records(spark, data_dir), "min")


def keyed_running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the record holding the running maximum of ``a`` (earliest on ties)."""
    return rd.running_best(_records(spark, data_dir), "max")


def keyed_running_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's ``a`` plus the number of the key's records so far."""
    return rd.running_counter(_records(spark, data_dir))


def count_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of ``a`` and ``b`` per full window of 4 records per key."""
    return rd.window_sums(_records(spark, data_dir), 4)


def count_window_product_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of ``a`` times sum of ``b`` per full window of 4 records, exact."""
    return rd.window_product_sum(_records(spark, data_dir), 4)


def count_window_pair_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of a full window of 2 emits ``key, a + b, 2``."""
    return rd.window_pair_apply(_records(spark, data_dir), 2)


def hourly_reading_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and arrival hour: record count and least and greatest ``a``."""
    lines = load(spark, data_dir, "reading_lines")
    records = rd.split_readings(lines).filter("is_valid")
    return (records.groupBy("key", F.window("arrival_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("a").alias("a_min"), F.max("a").alias("a_max"))
            .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "a_min", "a_max"))


# --- expected results as SQL (DuckDB) ---------------------------------------

# Valid reading lines: at least three fields, the 2nd and 3rd plain 32-bit integers.
READINGS_SQL_PREFIX = r"""
WITH s AS (SELECT line_id, arrival_ts, string_split(value, ',') AS f FROM reading_lines),
r AS (SELECT line_id, arrival_ts, f[1] AS key,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS a,
             CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS b
      FROM s WHERE len(f) >= 3),
v AS (SELECT * FROM r WHERE a IS NOT NULL AND b IS NOT NULL)
"""

PARSED_READINGS_SQL = READINGS_SQL_PREFIX + "SELECT line_id, key, a, b FROM v"

RUNNING_MAX_SQL = READINGS_SQL_PREFIX + """
SELECT line_id, key, max(a) OVER w AS a_max, first_value(b) OVER w AS b
FROM v WINDOW w AS (PARTITION BY key ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MIN_SQL = READINGS_SQL_PREFIX + """
SELECT line_id, key, min(a) OVER w AS a_min, first_value(b) OVER w AS b
FROM v WINDOW w AS (PARTITION BY key ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MIN_BY_SQL = READINGS_SQL_PREFIX + """
, m AS (SELECT line_id, key, min({'a': a, 'l': line_id, 'b': b}) OVER (PARTITION BY key ORDER BY line_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM v)
SELECT line_id, key, best.l AS best_line_id, best.a AS a, best.b AS b FROM m
"""

RUNNING_MAX_BY_SQL = READINGS_SQL_PREFIX + """
, m AS (SELECT line_id, key, max({'a': a, 't': -line_id, 'l': line_id, 'b': b}) OVER (PARTITION BY key
          ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM v)
SELECT line_id, key, best.l AS best_line_id, best.a AS a, best.b AS b FROM m
"""

RUNNING_COUNTER_SQL = READINGS_SQL_PREFIX + """
SELECT line_id, key, row_number() OVER w AS seen, a + row_number() OVER w AS value
FROM v WINDOW w AS (PARTITION BY key ORDER BY line_id)
"""

WINDOW_SUMS_SQL = READINGS_SQL_PREFIX + """
, n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY line_id) - 1) // 4 AS window_no FROM v)
SELECT key, window_no, sum(a)::BIGINT AS sum_a, sum(b)::BIGINT AS sum_b
FROM n GROUP BY key, window_no HAVING count(*) = 4
"""

WINDOW_PRODUCT_SUM_SQL = READINGS_SQL_PREFIX + """
, n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY line_id) - 1) // 4 AS window_no FROM v)
SELECT key, window_no,
       (list_reduce(list(a::HUGEINT), lambda x, y: x * y) * sum(b)::HUGEINT)::BIGINT AS value
FROM n GROUP BY key, window_no HAVING count(*) = 4
"""

WINDOW_PAIR_APPLY_SQL = READINGS_SQL_PREFIX + """
, n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) AS rn,
               count(*) OVER (PARTITION BY key) AS cnt FROM v)
SELECT line_id, key, a::BIGINT + b AS total, 2 AS size FROM n WHERE rn <= cnt - cnt % 2
"""

HOURLY_READING_EXTREMES_SQL = READINGS_SQL_PREFIX + """
SELECT key, make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       count(*) AS n, min(a) AS a_min, max(a) AS a_max
FROM v GROUP BY 1, 2, 3
"""
