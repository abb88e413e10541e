"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet below ``spark.checkpoint.dir`` and read it back.

    Like a checkpoint it survives lost executors and cuts the lineage, but
    later reads can pick columns and it takes a fraction of the space.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
