"""SQL names for the column functions, for users who write Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL bodies of the session functions registered by ``register_sql_functions``.
SQL_FUNCTIONS = {
    "fingerprint": "(s STRING) RETURNS STRING RETURN coalesce(md5(s), '')",
    "json_string_array": "(t STRING) RETURNS ARRAY<STRING> RETURN from_json(t, 'array<string>')",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the functions as temporary SQL functions of the session."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
