"""Warehouse jobs over versioned business rows (table ``tenant_records``).

Rows are keyed by ``(id, tenant_id)`` and versioned by ``update_time``;
``pt_date`` is the load partition. Written tables go below the shared
checkpoint folder unless a target path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import aggregates as ag
from kestrel.operators import versions as vs
from kestrel.session import work_dir
from kestrel.sources.tables import load

KEY = ["id", "tenant_id"]
VERSION = "update_time"
PARTITION = ["pt_date"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tenant_records")


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with ``rn``: its rank within its key, newest first, null versions first."""
    return vs.rank_versions(_rows(spark, data_dir), KEY, VERSION)


def latest_version_per_key(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rows holding their key's newest version, loaded into a table partitioned by
    ``pt_date`` that replaces only the partitions produced."""
    rows = _rows(spark, data_dir)
    latest = vs.latest_versions(rows, KEY, VERSION)
    target = target or work_dir(spark, "latest_version_per_key")
    vs.overwrite_partitions(latest, target, PARTITION)
    return vs.read_partitioned(spark, target, rows)


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of ``amount`` per tenant."""
    return ag.group_median(_rows(spark, data_dir), ["tenant_id"], "amount", "median_amount")


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest ``amount`` and latest ``update_time`` per tenant."""
    out = ag.group_max(_rows(spark, data_dir), ["tenant_id"], ["amount", "update_time"])
    return out.select("tenant_id", "max_amount", "max_update_time")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: double sum of ``amount``, 64-bit sum of ``shard_no`` and the row count."""
    out = ag.group_sum(_rows(spark, data_dir), ["tenant_id"], ["amount", "shard_no"])
    return out.select("tenant_id", "sum_amount", "sum_shard_no", "rows")


def fingerprint_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``status`` and ``remark`` replaced by MD5 fingerprints (null gives the empty string)."""
    rows = _rows(spark, data_dir)
    return rows.select("id", "tenant_id", "update_time", ag.fingerprint("status").alias("status_md5"),
                       ag.fingerprint("remark").alias("remark_md5"))


# --- expected results as SQL (DuckDB) ---------------------------------------

LATEST_VERSIONS_SQL = """
WITH a AS (SELECT id, tenant_id, max(update_time) AS mx, count(*) - count(update_time) AS nn
           FROM tenant_records GROUP BY id, tenant_id)
SELECT t.* FROM tenant_records t JOIN a USING (id, tenant_id) WHERE a.nn = 0 AND t.update_time = a.mx
"""

GROUP_MEDIAN_SQL = """
SELECT tenant_id, median(amount)::DOUBLE AS median_amount FROM tenant_records GROUP BY tenant_id
"""

GROUP_MAX_SQL = """
SELECT tenant_id, max(amount) AS max_amount, max(update_time) AS max_update_time
FROM tenant_records GROUP BY tenant_id
"""

GROUP_SUM_SQL = """
SELECT tenant_id, sum(amount)::DOUBLE AS sum_amount, sum(shard_no)::BIGINT AS sum_shard_no, count(*) AS rows
FROM tenant_records GROUP BY tenant_id
"""

FINGERPRINT_SQL = """
SELECT id, tenant_id, update_time, coalesce(md5(status), '') AS status_md5, coalesce(md5(remark), '') AS remark_md5
FROM tenant_records
"""


def load_shard_union(spark: SparkSession, shards: list[DataFrame], target: str) -> DataFrame:
    """Union same-schema shard tables by position (duplicates kept) into a table
    partitioned by ``pt_date``, replacing only the partitions produced."""
    unioned = vs.union_shards(*shards)
    vs.overwrite_partitions(unioned, target, PARTITION)
    return vs.read_partitioned(spark, target, shards[0])


def replace_partitions(spark: SparkSession, new_rows: DataFrame, target: str) -> DataFrame:
    """Load ``new_rows`` into the ``pt_date``-partitioned table at ``target``, replacing
    only the partitions they touch; returns the whole table afterwards."""
    vs.overwrite_partitions(new_rows, target, PARTITION)
    return vs.read_partitioned(spark, target, new_rows)
