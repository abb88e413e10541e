"""Count windows: every ``n`` consecutive rows of a key, in arrival order.

Window ``k`` of a key holds its rows ``k*n+1 .. (k+1)*n`` in arrival order;
only full windows emit, the remainder waits (in a stream) or is dropped (at
the end of a batch). Arrival numbers come from ``ordering.ordinal``, which
stays parallel when one key holds most rows; each window then has at most
``n`` rows, so the final grouping is bounded per group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import floor_div
from kestrel.operators.ordering import ordinal

WINDOW_NO = "window_no"
POS = "_pos"


def count_windows(df: DataFrame, keys: Sequence[str], order_cols, n: int) -> DataFrame:
    """Add ``window_no`` and the position inside the window (``_pos``, 0-based)."""
    numbered = ordinal(df, order_cols, keys, name="_ord")
    return (numbered.withColumn(WINDOW_NO, floor_div(F.col("_ord") - 1, n))
            .withColumn(POS, ((F.col("_ord") - 1) % n).cast("int"))
            .drop("_ord"))


def full_windows(windows: DataFrame, keys: Sequence[str], n: int, *aggs: Column) -> DataFrame:
    """Aggregate each window; keep only windows holding exactly ``n`` rows."""
    return (windows.groupBy(*keys, WINDOW_NO)
            .agg(F.count(F.lit(1)).alias("_size"), *aggs)
            .filter(F.col("_size") == n).drop("_size"))


def full_window_rows(windows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The rows of full windows (a window fills when its last position is present)."""
    filled = (windows.groupBy(*keys, WINDOW_NO).agg(F.count(F.lit(1)).alias("_size"))
              .filter(F.col("_size") == n).drop("_size"))
    return windows.join(filled, [*keys, WINDOW_NO], "left_semi")


def _ordered_values(value: Column, descending: bool) -> Column:
    items = F.sort_array(F.collect_list(F.struct(F.col(POS).alias("p"), value.alias("v"))),
                         asc=not descending)
    return F.transform(items, lambda x: x["v"])


def concat_newest_first(value: str) -> Column:
    """The window's values joined with no separator, the last-arrived first."""
    return F.array_join(_ordered_values(F.col(value), descending=True), "")


def first_then_labels(raw: str, label: str) -> Column:
    """The first row's ``raw`` text followed by ``label`` of the others (``null`` when missing)."""
    piece = F.when(F.col(POS) == 0, F.col(raw)).otherwise(F.coalesce(F.col(label), F.lit("null")))
    return F.array_join(_ordered_values(piece, descending=False), "")


def exact_product(values: Column) -> Column:
    """Product of a bigint array; null when it leaves the 64-bit range."""
    return F.aggregate(values, F.lit(1).cast("bigint"), lambda acc, x: F.try_multiply(acc, x))


def checked(value: Column, message: str) -> Column:
    """``value``, raising an error instead of returning null."""
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(F.lit(message)))
