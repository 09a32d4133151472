"""Incremental jobs on Structured Streaming: file-fed ingestion and continuously kept aggregates.

All of them read a folder of Parquet files as a stream with the raw schema declared up front,
apply the same Silver rule as the batch jobs, and keep progress in a checkpoint so that a
stopped job resumes where it left off. Writes are keyed by micro-batch id, so a batch that is
replayed after a crash can never be counted twice.
"""
