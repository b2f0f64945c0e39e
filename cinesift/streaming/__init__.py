"""Restartable Structured Streaming jobs.

Both jobs append each micro-batch to a Parquet table through ``foreachBatch``, and keep
their progress in a checkpoint folder. After a restart, Spark
replays the one batch that was not committed with the same files and state. Readers
keep the latest row per key, so a batch stored twice counts once.
"""
