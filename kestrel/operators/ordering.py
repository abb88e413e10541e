"""Ordered scans that stay parallel under skew.

A running aggregate "per key in arrival order" is naturally a window function
``partitionBy(key).orderBy(seq)``, but that puts every row of a key into one
task: a key holding a third of the data would run in a single task. These
helpers split the order into balanced ranges first:

1. ``repartitionByRange`` over the order columns cuts the data into buckets of
   roughly equal size whose ranges follow the order (bucket ``i`` holds rows
   that all precede the rows of bucket ``i + 1``);
2. the window runs per ``(key, bucket)``;
3. per-bucket totals (one row per key and bucket) are combined over the
   earlier buckets of the same key and joined back.

The order columns must identify a row uniquely, so that ties never straddle
buckets and the result is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage, shuffle_partitions

BUCKET = "_order_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is ``count``, ``sum``, ``max`` or ``min`` (structs compare field
    by field, which gives min-by and max-by); ``inclusive`` says whether the
    current row belongs to its own frame.
    """

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True


def _cols(order_cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def order_buckets(df: DataFrame, order_cols, num_buckets: int | None = None) -> DataFrame:
    """Add ``_order_bucket``: the index of a balanced range of the order.

    ``order_cols`` are column names or sort expressions such as
    ``F.col("t").desc_nulls_first()``.

    The range bounds come from sampling the input, and two separate reads of
    an unmaterialised input could sample differently; the bucketed rows are
    therefore written once to the shared checkpoint folder, so every later
    branch (and any recomputation after a lost executor) sees the same
    buckets.
    """
    n = num_buckets or shuffle_partitions(df.sparkSession)
    return cut_lineage(df.repartitionByRange(n, *_cols(order_cols)).withColumn(BUCKET, F.spark_partition_id()))


def window_agg(kind: str, expr: Column | None) -> Column:
    """The aggregate that a ``Running`` of this kind computes."""
    if kind == "count":
        return F.count(F.lit(1))
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](expr)


def combine(kind: str, before: Column, inside: Column) -> Column:
    """The aggregate over two stretches of rows from those over each."""
    if kind in ("count", "sum"):
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def running(df: DataFrame, keys: Sequence[str], order_cols,
            specs: Sequence[Running], num_buckets: int | None = None) -> DataFrame:
    """Add one column per spec: the aggregate over the key's rows up to this one."""
    keys = list(keys)
    part = keys + [BUCKET]
    b = order_buckets(df, order_cols, num_buckets)
    w_in = Window.partitionBy(*part).orderBy(*_cols(order_cols))
    for s in specs:
        frame = w_in.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        b = b.withColumn(f"_in_{s.name}", window_agg(s.kind, s.expr).over(frame))
    totals = b.groupBy(*part).agg(*[window_agg(s.kind, s.expr).alias(f"_tot_{s.name}") for s in specs])
    w_before = (Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*part, *[
        window_agg("sum" if s.kind == "count" else s.kind, F.col(f"_tot_{s.name}"))
        .over(w_before).alias(f"_pre_{s.name}") for s in specs])
    out = b.join(prefix, part, "left")
    for s in specs:
        out = out.withColumn(s.name, combine(s.kind, F.col(f"_pre_{s.name}"), F.col(f"_in_{s.name}")))
    return out.drop(BUCKET, *[f"_in_{s.name}" for s in specs], *[f"_pre_{s.name}" for s in specs])


def ordinal(df: DataFrame, order_cols, keys: Sequence[str] = (),
            name: str = "ordinal", num_buckets: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... in order, per key (or over the whole table)."""
    return running(df, keys, order_cols, [Running(name, "count")], num_buckets) \
        .withColumn(name, F.col(name).cast("bigint"))
