"""How much of the arrived files one micro-batch takes."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamReader


def batch_limits(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """``reader`` with at most ``max_files`` files or ``max_bytes`` in a batch.

    A file larger than ``max_bytes`` is a batch of its own. Spark refuses both limits at once.
    """
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader
