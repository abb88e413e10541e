"""Structured Streaming forms of the long-running jobs.

Every job reads a message stream (Kafka on a cluster, or landed Parquet
files), keeps its progress and state in a checkpoint folder, and writes to an
exactly-once sink, so it can stop after any micro-batch and resume.
"""
