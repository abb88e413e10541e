"""Change-data-capture sources: a table snapshot over JDBC and decoded row-change envelopes.

A change feed of one table is its initial snapshot followed by row changes.
The snapshot is read in parallel over JDBC; changes arrive as JSON
envelopes (``{"op": "c|r|u|d", "before": {...}, "after": {...}}``, the shape
common CDC connectors emit) and are turned into the change lines of
``kestrel.operators.cdc`` so the same strict or upsert rules apply.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Envelope op codes mapped to change-line ops: create and snapshot read insert, update, delete.
ENVELOPE_OPS = {"c": "I", "r": "I", "u": "U", "d": "D"}


def jdbc_snapshot(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                  partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def envelope_lines(envelopes: DataFrame, row_schema: str, key: str = "id", value: str = "value") -> DataFrame:
    """Change lines ``partition, offset, line_no, op, id, valuess, timess, n_fields`` from envelopes.

    ``row_schema`` is the table's row type (e.g. ``"id BIGINT, valuess INT, timess STRING"``).
    Inserts and updates supply every column of the new row; deletes carry the
    key of the old row. ``id`` or ``op`` is null for envelopes without a key or a
    known op; ``split_envelopes`` sets those aside.
    """
    schema = f"op STRING, before STRUCT<{row_schema}>, after STRUCT<{row_schema}>"
    env = envelopes.select("partition", "offset", F.from_json(F.col(value), schema).alias("e"))
    mapping = F.create_map(*[x for k, v in ENVELOPE_OPS.items() for x in (F.lit(k), F.lit(v))])
    op = mapping[F.col("e.op")]
    row = F.when(op == "D", F.col("e.before")).otherwise(F.col("e.after"))
    others = [c.strip().split()[0] for c in row_schema.split(",") if c.strip().split()[0] != key]
    out = env.select("partition", "offset", F.lit(0).alias("line_no"), op.alias("op"),
                     row[key].cast("bigint").alias("id"),
                     *[row[c].alias(c) for c in others],
                     F.when(op == "D", F.lit(1)).otherwise(F.lit(1 + len(others))).alias("n_fields"))
    return out


def split_envelopes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable change lines, and the lines that can't be applied for want of an op or a key."""
    usable = F.col("op").isNotNull() & F.col("id").isNotNull()
    return lines.filter(usable), lines.filter(~usable)
