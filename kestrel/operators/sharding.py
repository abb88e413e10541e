"""Laying rows out in ``n`` shards: by key, by id, evenly, at random, gathered or replicated.

Each function adds a ``shard`` column and also lays the rows out physically
so that a shard's rows sit in the same partition (ready for a partitioned
write, or a join that needs the rows together).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import ordinal


def shard_by_key(df: DataFrame, key: Column, n: int = 2) -> DataFrame:
    """Rows with equal ``key`` share a shard (hash of the key)."""
    shard = F.pmod(F.hash(key), F.lit(n)).cast("int")
    return df.withColumn("shard", shard).repartitionById(n, "shard")


def shard_by_id(df: DataFrame, shard_id: Column, n: int) -> DataFrame:
    """The expression names the shard, taken modulo ``n`` and non-negative."""
    return df.withColumn("shard", F.pmod(shard_id, F.lit(n)).cast("int")).repartitionById(n, "shard")


def shard_evenly(df: DataFrame, order_cols, n: int = 2) -> DataFrame:
    """Round-robin over ``n`` shards in ``order_cols`` order: sizes differ by at most one."""
    numbered = ordinal(df, order_cols, name="_ord")
    return numbered.withColumn("shard", F.pmod(F.col("_ord") - 1, F.lit(n)).cast("int")) \
        .drop("_ord").repartitionById(n, "shard")


def shard_randomly(df: DataFrame, id_cols, seed: int, n: int = 2) -> DataFrame:
    """A uniform pseudo-random shard from a seeded hash of the row id (stable under retries)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    return df.withColumn("shard", F.pmod(h, F.lit(n)).cast("int")).repartitionById(n, "shard")


def compact_shards(df: DataFrame, n: int = 1) -> DataFrame:
    """Gather finished rows into ``n`` partitions (for small final outputs); the work before stays parallel."""
    return df.repartition(n).withColumn("shard", F.spark_partition_id().cast("int"))


def replicate_to_shards(df: DataFrame, n: int = 2) -> DataFrame:
    """Every shard receives every row."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def write_shards(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one folder per shard (``shard=k``)."""
    df.write.mode(mode).partitionBy("shard").parquet(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a small final result as one file (one task gathers it)."""
    df.coalesce(1).write.format(fmt).mode(mode).save(path)
