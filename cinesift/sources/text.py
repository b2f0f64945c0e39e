"""Plain-text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` (any Hadoop URI) as a ``value`` column, one row per line.

    Lines end at a line feed, which is removed; nothing else is trimmed, so a carriage
    return stays in its line. Blank lines are kept.
    """
    return spark.read.option("lineSep", "\n").text(path)
