"""Aggregates and column functions: exact median, max, typed sums, fingerprints, JSON arrays."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json import MARKER, STRICT
from kestrel.operators.ordering import Running, running


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_json_array(text) -> Column:
    """JSON array text to ``array<string>``: strings unquoted, JSON null as null, other
    elements as JSON text; text that is not a JSON array (or is blank) gives null."""
    both = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f',["{MARKER}"]]')), "array<array<string>>", STRICT)
    return F.when((F.size(both) == 2) & (F.get(F.get(both, 1), 0) == MARKER), F.get(both, 0))


def fingerprint(c) -> Column:
    """Lower-case hex MD5 of the value's UTF-8 bytes; null gives the empty string."""
    return F.coalesce(F.md5(_col(c).cast("string")), F.lit(""))


def group_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Greatest non-null value of each column per key (null when there is none)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(f"max_{c}") for c in cols])


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Typed sums: 64-bit integers for integral columns (and timestamps), double otherwise."""
    types = dict(df.dtypes)
    aggs = []
    for c in cols:
        integral = types[c] in ("tinyint", "smallint", "int", "bigint", "timestamp")
        target = "bigint" if integral else "double"
        aggs.append(F.sum(F.col(c).cast(target)).alias(f"sum_{c}"))
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("rows"))


def group_median(df: DataFrame, keys: Sequence[str], col: str, name: str = "median") -> DataFrame:
    """Exact median of the non-null values of ``col`` per key (mean of the middle two).

    Equal values are counted before the shuffle, so a value that fills most of
    the table is one row. The distinct values are then scanned in order (see
    ``ordering``) with the number of values up to each, and the one or two that
    cover the middle ranks are kept. A key without values gives null; a null
    key is a group of its own.
    """
    # a struct of the key columns is never null itself, so null keys join like others
    key = F.struct(*keys).alias("_key")
    counted = df.select(key, F.col(col).cast("double").alias("_v")).groupBy("_key", "_v").agg(F.count("_v").alias("_count"))
    # a null value has a count of 0, so it keeps its key and covers no rank
    upto = running(counted, ["_key"], ["_key", "_v"], [Running("_upto", "sum", F.col("_count"))])
    sizes = upto.groupBy("_key").agg(F.max("_upto").alias("_n"))
    covers = lambda rank: (F.col("_upto") - F.col("_count") < rank) & (rank <= F.col("_upto"))
    middle = lambda rank: F.max(F.when(covers(rank), F.col("_v")))
    low, high = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    return upto.join(sizes, "_key").groupBy("_key").agg(((middle(low) + middle(high)) / 2).alias(name)).select("_key.*", name)
