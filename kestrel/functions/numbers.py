"""Integer arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(c: Column, k: int) -> Column:
    """Floor division of an integer column by a positive constant, as bigint."""
    return ((c - F.pmod(c, F.lit(k))) / F.lit(k)).cast("bigint")
