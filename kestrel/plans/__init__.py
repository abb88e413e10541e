"""Ready-made jobs over named tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (one Parquet file per table) and returns
its result. Where a job's result can be stated in plain SQL, the module also
holds that SQL as a constant; the test suite runs it in DuckDB over the same
tables and compares.
"""
