"""Loading named tables from a folder holding one Parquet file (or folder) per table."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kestrel.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the table's file, usable as a streaming file-source path.

    A streaming file source needs a folder or a pattern rather than a single
    file; ``[t]`` matches the final ``t`` literally.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or return None if the path doesn't exist; any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def set_aside(rows: DataFrame, path: str | None, name: str) -> None:
    """Write rows that a job can't use to ``path``, by default to a folder of their own below the checkpoint folder."""
    rows.write.parquet(path or work_dir(rows.sparkSession, f"rejected-{name}"))
