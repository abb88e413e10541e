"""Text sources: line files, headerless delimited files, number ranges, sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_dir


def read_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line (column ``value``), as a batch or a stream of newly landed files."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = " ",
                   bad_rows: str | None = None) -> DataFrame:
    """Headerless delimited files read with an explicit schema (never inferred).

    A malformed line fails the read. With ``bad_rows`` set, such lines are
    written to that folder as JSON instead, and the others are returned.
    """
    reader = spark.read.option("sep", sep).option("header", "false")
    if not bad_rows:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    # Spark parses only the columns that a query asks for and would miss faults in the others, so all are parsed once and stored.
    parsed = work_dir(spark, "delimited")
    reader.schema(f"{schema}, _line STRING").option("columnNameOfCorruptRecord", "_line").csv(path).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    rows.where("_line is not null").select(F.col("_line").alias("value"), F.struct(*rows.columns[:-1]).alias("parsed")) \
        .write.mode("append").json(bad_rows)
    return rows.where("_line is null").drop("_line")


def number_sequence(spark: SparkSession, lo: int = 1, hi: int = 10) -> DataFrame:
    """Longs ``lo .. hi``, both ends included (column ``id``)."""
    return spark.range(lo, hi + 1)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP peer as a stream (Spark's socket source; for demos, not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
