"""Data dictionary: catalog listings, column profiles, table facts and the 17-field dictionary.

Catalog listings are small tables (one row per column or per description
line); the column profiles come from one aggregate scan per data table, run
by Spark. The dictionary is merged by key, never losing rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import strict_int

KEY = ["schema_nm", "table_nm", "column_nm"]
TABLE_KEY = ["schema_nm", "table_nm"]
COLUMN_FIELDS = [*KEY, "column_type", "column_comment", "isprimarykey"]
STAT_FIELDS = ["distinct_values", "nulls_number"]
FACT_FIELDS = ["table_comment", "is_external", "total_size", "numrows", "tabletype"]
DICTIONARY_FIELDS = [*COLUMN_FIELDS, *STAT_FIELDS, *FACT_FIELDS, "fromtable", "fromcolumn",
                     "createtime", "updatetime"]
# Defaults of a table with no description: comment, external flag, size, rows, storage kind.
FACT_DEFAULTS = {"table_comment": "", "is_external": False, "total_size": -1, "numrows": -1,
                 "tabletype": "hive"}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def list_tables(columns: DataFrame, properties: DataFrame, schemas: Sequence[str] | None = None) -> DataFrame:
    """Distinct (schema, table) known to the catalog, optionally for some schemas only."""
    both = columns.select(*TABLE_KEY).unionByName(properties.select(*TABLE_KEY))
    if schemas is not None:
        both = both.filter(F.col("schema_nm").isin(list(schemas)))
    return both.distinct()


def list_columns(columns: DataFrame) -> DataFrame:
    """Catalog columns with a boolean key flag (``true`` in any case, after trimming)."""
    flag = F.coalesce(F.lower(F.trim("primary_key")) == "true", F.lit(False))
    return columns.select(*KEY, "column_type", "column_comment", flag.alias("isprimarykey"))


def _distinct_key(c: str, dtype: str) -> Column:
    """A value the HLL sketch accepts that keeps distinct values distinct."""
    if dtype in ("int", "bigint", "string", "binary"):
        return F.col(c)
    if dtype in ("tinyint", "smallint", "boolean"):
        return F.col(c).cast("int")
    if dtype == "timestamp" or dtype == "timestamp_ntz":
        return F.unix_micros(F.col(c).cast("timestamp"))
    if dtype == "date":
        return F.unix_date(F.col(c))
    return F.col(c).cast("string")


def profile_table(df: DataFrame, schema_nm: str, table_nm: str, exact: bool = True,
                  lg_k: int = 14) -> DataFrame:
    """Distinct and null counts of every column plus the row count, in one aggregate scan.

    ``exact=False`` uses HLL sketches (``hll_sketch_agg``, relative error about
    0.8 % at ``lg_k=14``, exact for small counts) instead of exact distinct
    counting, which avoids expanding every row once per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, dtype in df.dtypes:
        if exact:
            aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
        else:
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_distinct_key(c, dtype), lg_k)).alias(f"d_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    one = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_nm"), F.col(f"d_{c}").cast("bigint").alias("d"),
                                    F.col(f"n_{c}").cast("bigint").alias("n")) for c in df.columns])
    return one.select(F.lit(schema_nm).alias("schema_nm"), F.lit(table_nm).alias("table_nm"),
                      F.inline(per_column), F.col("_rows").cast("bigint").alias("numrows")) \
        .select(*KEY, F.col("d").alias("distinct_values"), F.col("n").alias("nulls_number"), "numrows")


def profile_tables_data(tables: Mapping[str, DataFrame], schema_nm: str, exact: bool = True) -> DataFrame:
    """Profiles of several tables of one schema, one aggregate scan each."""
    parts = [profile_table(df, schema_nm, name, exact) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_facts(properties: DataFrame, row_counts: DataFrame | None = None) -> DataFrame:
    """Comment, external flag, size, rows and storage kind per described table.

    Lines with a null key or value are skipped; keys and values are trimmed;
    the last parseable value of a property wins. ``row_counts`` (schema_nm,
    table_nm, numrows) replaces the described row count where data exists.
    """
    lines = (properties.filter(F.col("data_type").isNotNull() & F.col("comment").isNotNull())
             .select(*TABLE_KEY, "line_no", F.trim("data_type").alias("k"), F.trim("comment").alias("v"),
                     F.col("data_type").contains("kudu").alias("_kudu")))

    def last(key: str, value: Column) -> Column:
        return F.max(F.when((F.col("k") == key) & value.isNotNull(),
                            F.struct(F.col("line_no").alias("l"), value.alias("x"))))["x"]

    flag = F.lower("v")
    external = F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False))
    facts = lines.groupBy(*TABLE_KEY).agg(
        last("COMMENT", F.col("v")).alias("table_comment"),
        last("EXTERNAL", external).alias("is_external"),
        last("totalSize", strict_int("v", 64)).alias("total_size"),
        last("numRows", strict_int("v", 64)).alias("numrows"),
        F.max("_kudu").alias("_kudu"))
    every = properties.select(*TABLE_KEY).distinct()
    facts = every.join(facts, TABLE_KEY, "left")
    if row_counts is not None:
        facts = (facts.join(row_counts.select(*TABLE_KEY, F.col("numrows").alias("_actual")), TABLE_KEY, "left")
                 .withColumn("numrows", F.coalesce("_actual", "numrows")).drop("_actual"))
    return facts.select(
        *TABLE_KEY,
        F.coalesce("table_comment", F.lit(FACT_DEFAULTS["table_comment"])).alias("table_comment"),
        F.coalesce("is_external", F.lit(FACT_DEFAULTS["is_external"])).alias("is_external"),
        F.coalesce("total_size", F.lit(FACT_DEFAULTS["total_size"])).cast("bigint").alias("total_size"),
        F.coalesce("numrows", F.lit(FACT_DEFAULTS["numrows"])).cast("bigint").alias("numrows"),
        F.when(F.coalesce("_kudu", F.lit(False)), F.lit("kudu"))
         .otherwise(F.lit(FACT_DEFAULTS["tabletype"])).alias("tabletype"))


def attach_column_stats(cols: DataFrame, stats: DataFrame) -> DataFrame:
    """Catalog columns with their distinct and null counts (0 where none were taken)."""
    joined = cols.join(stats.select(*KEY, *STAT_FIELDS), KEY, "left")
    return joined.select(*COLUMN_FIELDS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in STAT_FIELDS])


def attach_table_facts(cols: DataFrame, facts: DataFrame) -> DataFrame:
    """Columns with the facts of their table (defaults when the table has no description)."""
    joined = cols.join(F.broadcast(facts.select(*TABLE_KEY, *FACT_FIELDS)), TABLE_KEY, "left")
    return joined.select(*COLUMN_FIELDS, *STAT_FIELDS, *[
        F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in FACT_DEFAULTS.items()])


def fresh_rows(attached: DataFrame, as_of: str) -> DataFrame:
    """Dictionary rows stamped ``as_of`` (``yyyy-MM-dd HH:mm:ss``); lineage references left empty."""
    stamp = F.date_format(F.to_timestamp(F.lit(as_of)), TIME_FORMAT)
    return attached.select(*COLUMN_FIELDS, *STAT_FIELDS, *FACT_FIELDS, F.lit("").alias("fromtable"),
                           F.lit("").alias("fromcolumn"), stamp.alias("createtime"), stamp.alias("updatetime"))


def upsert(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` into ``existing`` by key: fresh rows win but keep the existing
    creation time; existing rows without a fresh row stay unchanged."""
    old = existing.select(*DICTIONARY_FIELDS).dropDuplicates(KEY).withColumn("_old", F.lit(True)).alias("o")
    new = fresh.select(*DICTIONARY_FIELDS).dropDuplicates(KEY).withColumn("_fresh", F.lit(True)).alias("n")
    joined = old.join(new, KEY, "full")
    has_new = F.col("n._fresh").isNotNull()
    has_old = F.col("o._old").isNotNull()
    out = []
    for c in DICTIONARY_FIELDS:
        if c in KEY:
            out.append(F.col(c))
        elif c == "createtime":
            out.append(F.when(has_new & has_old, F.col("o.createtime"))
                       .when(has_new, F.col("n.createtime")).otherwise(F.col("o.createtime")).alias(c))
        else:
            out.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return joined.select(*out)


def drift(existing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keys in only one of the stored dictionary and the catalog, with the side."""
    d = existing.select(*KEY).distinct().withColumn("_d", F.lit(True))
    c = catalog.select(*KEY).distinct().withColumn("_c", F.lit(True))
    both = d.join(c, KEY, "full")
    return (both.filter(F.col("_d").isNull() | F.col("_c").isNull())
            .select(*KEY, F.when(F.col("_d").isNotNull(), "dictionary_only").otherwise("catalog_only").alias("side")))


def declared_keys(catalog: DataFrame) -> DataFrame:
    """The key columns that the catalog declares for each table, in order of their names: ``schema_nm, table_nm, key``."""
    return list_columns(catalog).where("isprimarykey").groupBy(*TABLE_KEY).agg(F.array_sort(F.collect_set("column_nm")).alias("key"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values without nulls that more than one row holds, as ``key_values`` (text), and their number of ``rows``."""
    return df.dropna(subset=list(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1") \
        .select(F.array(*(F.col(k).cast("string") for k in key)).alias("key_values"), F.col("_rows").alias("rows"))
