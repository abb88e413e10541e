"""Versioned warehouse rows: ranking versions, keeping the newest, unioning shards
and replacing only the partitions a load touches."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import ordinal


def rank_versions(df: DataFrame, keys: Sequence[str], version: str, name: str = "rn") -> DataFrame:
    """Number each key's rows 1..n, newest first, rows with a null version first.

    Rows tied on the version take consecutive numbers in an arbitrary order.
    The numbering is an ordered scan over balanced ranges (see ``ordering``),
    so one key with very many versions does not pin a single task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    order = [*keys, F.col(version).desc_nulls_first(), *others]
    return ordinal(df, order, keys, name=name).withColumn(name, F.col(name).cast("int"))


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Every row holding its key's newest version; all ties survive.

    A null version ranks first but equals nothing, so a key with any null
    version keeps no row. Computed with one partial aggregate per key and a
    semi join (skewed keys are split by adaptive execution).
    """
    keys = list(keys)
    newest = (df.groupBy(*keys)
              .agg(F.max(version).alias(version), F.count_if(F.col(version).isNull()).alias("_nulls"))
              .filter(F.col("_nulls") == 0).drop("_nulls"))
    return df.join(newest, [*keys, version], "left_semi")


def union_shards(*shards: DataFrame) -> DataFrame:
    """``UNION ALL`` of same-schema shard tables by column position, keeping duplicates."""
    return reduce(DataFrame.union, shards)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds rows for.

    Spark's dynamic partition overwrite stages the new files and swaps each
    touched partition folder; partitions without new rows are not rewritten.
    """
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).save(path))


def read_partitioned(spark, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with the column order and types of ``like``."""
    return spark.read.format(fmt).schema(like.schema).load(path).select(*like.columns)
