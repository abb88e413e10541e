"""Headerless, space-separated person rows (``name sex``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared schema of a person row.

def parse_people(lines: DataFrame, value: str = "value", sep: str = " ") -> DataFrame:
    """Split each line into ``name`` and ``sex``; ``is_valid`` when exactly two non-empty fields."""
    fields = F.split(F.col(value), sep, -1)
    valid = (F.size(fields) == 2) & (F.get(fields, 0) != "") & (F.get(fields, 1) != "")
    others = [c for c in lines.columns if c != value]
    return lines.select(*others, F.get(fields, 0).cast("string").alias("name"),
                        F.get(fields, 1).cast("string").alias("sex"),
                        F.coalesce(valid, F.lit(False)).alias("is_valid"))


def people_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly two non-empty fields."""
    return parse_people(lines).filter(~F.col("is_valid")).drop("name", "sex", "is_valid")
