"""Data-dictionary jobs over the catalog tables (``catalog_columns``,
``catalog_properties``, ``dictionary_rows``) and the data tables they describe."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import dictionary as dd
from kestrel.session import cut_lineage, work_dir
from kestrel.sources.tables import load
from kestrel.streaming.buckets import BucketedTable

# Schema under which the data tables are catalogued, and the tables whose data exists.
DATA_SCHEMA = "ods"
DATA_TABLES = ["event_messages", "change_messages", "keyed_rows", "lineage_log", "tenant_records",
               "reading_lines", "text_lines"]
# Time stamped on fresh dictionary rows by the registered build job.
AS_OF = "2024-03-15 00:00:00"


def _data_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in DATA_TABLES}


def list_catalog_tables(spark: SparkSession, data_dir: str, schemas: Sequence[str] | None = None) -> DataFrame:
    """Tables of the named schemas (all schemas by default) known to the catalog."""
    return dd.list_tables(load(spark, data_dir, "catalog_columns"), load(spark, data_dir, "catalog_properties"),
                          schemas)


def list_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog column with name, type, comment and key flag."""
    return dd.list_columns(load(spark, data_dir, "catalog_columns"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct and null counts of every column of every data table."""
    return dd.profile_tables_data(_data_tables(spark, data_dir), DATA_SCHEMA, exact=True)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct counts (exact null and row counts) for wide or huge tables."""
    return dd.profile_tables_data(_data_tables(spark, data_dir), DATA_SCHEMA, exact=False)


def _row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("numrows"))
             .select(F.lit(DATA_SCHEMA).alias("schema_nm"), F.lit(name).alias("table_nm"), "numrows")
             for name, df in _data_tables(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table facts from the formatted descriptions; actual row counts where data exists."""
    return dd.table_facts(load(spark, data_dir, "catalog_properties"), _row_counts(spark, data_dir))


def attach_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog columns with their profiled distinct and null counts (0 when absent)."""
    return dd.attach_column_stats(list_catalog_columns(spark, data_dir), profile_columns(spark, data_dir))


@dataclass(frozen=True)
class Scope:
    """The schemas, and single tables as ``schema.table``, to document; everything by default."""

    schemas: Sequence[str] = ()
    tables: Sequence[str] = ()

    def holds(self, schema_nm: str, table_nm: str) -> bool:
        return not (self.schemas or self.tables) or schema_nm in self.schemas or f"{schema_nm}.{table_nm}" in self.tables

    def filter(self, df: DataFrame) -> DataFrame:
        """The rows whose ``schema_nm`` and ``table_nm`` are in scope."""
        if not (self.schemas or self.tables):
            return df
        return df.where(F.col("schema_nm").isin(*self.schemas) | F.concat_ws(".", "schema_nm", "table_nm").isin(*self.tables))


def _attached(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    cols = scope.filter(list_catalog_columns(spark, data_dir))
    tables = {name: load(spark, data_dir, name) for name in DATA_TABLES if scope.holds(DATA_SCHEMA, name)}
    if tables:
        # The profile (one small row per column) is written once, so each data table
        # is scanned once even though both the column stats and the row counts use it.
        stats = cut_lineage(dd.profile_tables_data(tables, DATA_SCHEMA, exact=True))
    else:
        stats = spark.createDataFrame([], "schema_nm STRING, table_nm STRING, column_nm STRING, distinct_values BIGINT, nulls_number BIGINT, numrows BIGINT")
    counts = stats.select(*dd.TABLE_KEY, "numrows").distinct()
    facts = dd.table_facts(scope.filter(load(spark, data_dir, "catalog_properties")), counts)
    return dd.attach_table_facts(dd.attach_column_stats(cols, stats), facts)


def attach_table_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled catalog columns with the facts of their table."""
    return _attached(spark, data_dir)


def dictionary_table(spark: SparkSession, path: str, first_rows: DataFrame) -> BucketedTable:
    """The stored dictionary below ``path``; a new one starts with ``first_rows``."""
    schema = ", ".join(f"{c} {t}" for c, t in first_rows.select(*dd.DICTIONARY_FIELDS).dtypes)
    table = BucketedTable(spark, path, schema, dd.KEY, buckets=4)
    if table.is_new():
        table.replace(first_rows.select(*dd.DICTIONARY_FIELDS).dropDuplicates(dd.KEY), 0)
    return table


def merge_into(table: BucketedTable, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` rows into the stored dictionary and return what it then holds.

    Readers see the old rows until all new ones are written. Two merges must
    not run at once.
    """
    run = table.last_batch() + 1
    return table.replace(dd.upsert(table.before(run), fresh), run)


def refresh_dictionary(spark: SparkSession, data_dir: str, table: BucketedTable | None = None, as_of: str = AS_OF, scope: Scope = Scope()) -> DataFrame:
    """Document what is in scope anew: profile its tables only, and merge the rows into the stored dictionary.

    Without ``table`` that is a new one, begun with the rows of ``dictionary_rows``.
    """
    if table is None:
        table = dictionary_table(spark, work_dir(spark, "dictionary"), load(spark, data_dir, "dictionary_rows"))
    return merge_into(table, dd.fresh_rows(_attached(spark, data_dir, scope), as_of))


def build_data_dictionary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The whole crawl: profile, attach facts, stamp and upsert into the stored dictionary."""
    return refresh_dictionary(spark, data_dir, as_of=as_of)


def refresh_dictionary_scope(spark: SparkSession, data_dir: str, as_of: str = AS_OF, schemas: Sequence[str] = ("tmp",),
                             tables: Sequence[str] = ("ods.event_messages", "ods.keyed_rows")) -> DataFrame:
    """Refresh the rows of some schemas and tables; all others stay as they are."""
    return refresh_dictionary(spark, data_dir, as_of=as_of, scope=Scope(schemas, tables))


def check_declared_keys(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Check each declared key against its table's data; repeated key values are written to ``path``.

    The last three counts are null where the data lacks a key column.
    """
    path, checked = path or work_dir(spark, "repeated-keys"), []
    for row in dd.declared_keys(load(spark, data_dir, "catalog_columns")).where(F.col("schema_nm") == DATA_SCHEMA).collect():
        if row["table_nm"] not in DATA_TABLES:
            continue
        df, key = load(spark, data_dir, row["table_nm"]), row["key"]
        complete = set(key) <= set(df.columns)
        missing = F.count_if(reduce(Column.__or__, [F.col(k).isNull() for k in key])) if complete else F.lit(None).cast("bigint")
        sizes = df.agg(F.count(F.lit(1)).alias("numrows"), missing.alias("null_rows"))
        repeated = F.lit(None).cast("bigint").alias("repeated_keys"), F.lit(None).cast("bigint").alias("surplus_rows")
        if complete:
            folder = f"{path}/table_nm={row['table_nm']}"
            dd.repeated_keys(df, key).write.parquet(folder)
            again = spark.read.schema("key_values ARRAY<STRING>, rows BIGINT").parquet(folder)
            sizes = sizes.crossJoin(again.agg(F.count(F.lit(1)).alias("repeated_keys"), F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("surplus_rows")))
            repeated = "repeated_keys", "surplus_rows"
        checked.append(sizes.select(F.lit(DATA_SCHEMA).alias("schema_nm"), F.lit(row["table_nm"]).alias("table_nm"), F.lit(",".join(key)).alias("key_columns"),
                                    "numrows", "null_rows", *repeated))
    none = spark.createDataFrame([], "schema_nm STRING, table_nm STRING, key_columns STRING, numrows BIGINT, null_rows BIGINT, repeated_keys BIGINT, surplus_rows BIGINT")
    return reduce(DataFrame.unionByName, checked) if checked else none


def dictionary_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns documented but gone from the catalog, and catalog columns not yet documented."""
    return dd.drift(load(spark, data_dir, "dictionary_rows"), load(spark, data_dir, "catalog_columns"))


# --- expected results as SQL (DuckDB) ---------------------------------------

# Columns of the data tables, as the profiling SQL names them.
DATA_TABLE_COLUMNS = {
    "event_messages": ["partition", "offset", "arrival_ts", "value"],
    "change_messages": ["partition", "offset", "arrival_ts", "value"],
    "keyed_rows": ["id", "valuess", "timess"],
    "lineage_log": ["log_offset", "log_ts", "record"],
    "tenant_records": ["id", "tenant_id", "update_time", "pt_date", "status", "amount", "remark",
                       "create_time", "shard_no"],
    "reading_lines": ["line_id", "arrival_ts", "value"],
    "text_lines": ["path", "line_no", "value"],
}

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'ods' AS schema_nm, '{t}' AS table_nm, '{c}' AS column_nm, count(DISTINCT "{c}") AS distinct_values,
       count(*) - count("{c}") AS nulls_number, count(*) AS numrows FROM {t}"""
    for t, cols in DATA_TABLE_COLUMNS.items() for c in cols)

LIST_TABLES_SQL = """
SELECT DISTINCT schema_nm, table_nm FROM (SELECT schema_nm, table_nm FROM catalog_columns
                                          UNION ALL SELECT schema_nm, table_nm FROM catalog_properties)
"""

LIST_COLUMNS_SQL = """
SELECT schema_nm, table_nm, column_nm, column_type, column_comment,
       coalesce(lower(trim(primary_key)) = 'true', false) AS isprimarykey
FROM catalog_columns
"""

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'ods' AS schema_nm, '{t}' AS table_nm, count(*) AS numrows FROM {t}" for t in DATA_TABLE_COLUMNS)

TABLE_FACTS_SQL = """
WITH l AS (SELECT schema_nm, table_nm, line_no, trim(data_type) AS k, trim(comment) AS v,
                  contains(data_type, 'kudu') AS kudu
           FROM catalog_properties WHERE data_type IS NOT NULL AND comment IS NOT NULL),
f AS (SELECT schema_nm, table_nm,
             arg_max(v, line_no) FILTER (WHERE k = 'COMMENT') AS table_comment,
             arg_max(lower(v) = 'true', line_no) FILTER (WHERE k = 'EXTERNAL' AND lower(v) IN ('true', 'false'))
                 AS is_external,
             arg_max(TRY_CAST(v AS BIGINT), line_no)
                 FILTER (WHERE k = 'totalSize' AND regexp_full_match(v, '-?[0-9]+')
                         AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS total_size,
             arg_max(TRY_CAST(v AS BIGINT), line_no)
                 FILTER (WHERE k = 'numRows' AND regexp_full_match(v, '-?[0-9]+')
                         AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS numrows,
             bool_or(kudu) AS kudu
      FROM l GROUP BY 1, 2),
t AS (SELECT DISTINCT schema_nm, table_nm FROM catalog_properties),
rc AS (""" + ROW_COUNTS_SQL + """)
SELECT t.schema_nm, t.table_nm, coalesce(f.table_comment, '') AS table_comment,
       coalesce(f.is_external, false) AS is_external, coalesce(f.total_size, -1) AS total_size,
       coalesce(rc.numrows, f.numrows, -1) AS numrows,
       CASE WHEN coalesce(f.kudu, false) THEN 'kudu' ELSE 'hive' END AS tabletype
FROM t LEFT JOIN f USING (schema_nm, table_nm) LEFT JOIN rc USING (schema_nm, table_nm)
"""

COLUMN_STATS_SQL = "WITH c AS (" + LIST_COLUMNS_SQL + "), s AS (" + PROFILE_COLUMNS_SQL + """)
SELECT c.*, coalesce(s.distinct_values, 0) AS distinct_values, coalesce(s.nulls_number, 0) AS nulls_number
FROM c LEFT JOIN s USING (schema_nm, table_nm, column_nm)
"""

TABLE_FACTS_ATTACHED_SQL = "WITH c AS (" + COLUMN_STATS_SQL + "), f AS (" + TABLE_FACTS_SQL + """)
SELECT c.*, coalesce(f.table_comment, '') AS table_comment, coalesce(f.is_external, false) AS is_external,
       coalesce(f.total_size, -1) AS total_size, coalesce(f.numrows, -1) AS numrows,
       coalesce(f.tabletype, 'hive') AS tabletype
FROM c LEFT JOIN f USING (schema_nm, table_nm)
"""

BUILD_DICTIONARY_SQL = "WITH a AS (" + TABLE_FACTS_ATTACHED_SQL + """),
fresh AS (SELECT *, '' AS fromtable, '' AS fromcolumn, '2024-03-15 00:00:00' AS createtime,
                 '2024-03-15 00:00:00' AS updatetime FROM a)
SELECT fresh.* REPLACE (coalesce(o.createtime_old, fresh.createtime) AS createtime)
FROM fresh LEFT JOIN (SELECT schema_nm, table_nm, column_nm, createtime AS createtime_old, true AS present
                      FROM dictionary_rows) o USING (schema_nm, table_nm, column_nm)
UNION ALL
SELECT d.* FROM dictionary_rows d
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.schema_nm = d.schema_nm AND a.table_nm = d.table_nm
                                      AND a.column_nm = d.column_nm)
"""

DRIFT_SQL = """
WITH d AS (SELECT DISTINCT schema_nm, table_nm, column_nm FROM dictionary_rows),
c AS (SELECT DISTINCT schema_nm, table_nm, column_nm FROM catalog_columns)
SELECT *, 'dictionary_only' AS side FROM (SELECT * FROM d EXCEPT SELECT * FROM c)
UNION ALL
SELECT *, 'catalog_only' AS side FROM (SELECT * FROM c EXCEPT SELECT * FROM d)
"""

SCOPED_REFRESH_SQL = "WITH b AS (" + BUILD_DICTIONARY_SQL + """),
s AS (SELECT b.* FROM b SEMI JOIN catalog_columns c USING (schema_nm, table_nm, column_nm)
      WHERE schema_nm = 'tmp' OR (schema_nm = 'ods' AND table_nm IN ('event_messages', 'keyed_rows')))
SELECT * FROM s UNION ALL SELECT d.* FROM dictionary_rows d ANTI JOIN s USING (schema_nm, table_nm, column_nm)
"""
