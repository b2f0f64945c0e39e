"""Word frequencies of text lines.

Lines are split at runs of Unicode white space and words keep their case and
punctuation. Counting is a grouped count, which Spark combines on the map side, so a
word holding a third of all occurrences still leaves each map task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import split_words
from cinesift.operators.aggregates import top_k
from cinesift.sources.tables import read_table
from cinesift.sources.text import read_lines


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per word occurrence (blank lines give none)."""
    return lines.select(F.explode(split_words(column)).alias("word"))


def word_frequencies(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every distinct word with its number of occurrences."""
    return words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, k: int = 10, column: str = "value") -> DataFrame:
    """The ``k`` most frequent words; ties go to the word first in binary order."""
    return top_k(word_frequencies(lines, column), k, [F.col("count").desc(), F.col("word").asc()])


def word_count_job(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Top ``k`` words of the text files under ``path`` (any Hadoop URI, e.g. ``s3a://``)."""
    return word_count(read_lines(spark, path), k)


def write_word_frequencies(frequencies: DataFrame, path: str) -> None:
    """Write the word-frequency table as Parquet to a new folder."""
    frequencies.write.parquet(path)


def word_count_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten words of the ``text_lines`` table in ``data_dir``."""
    return word_count(read_table(spark, data_dir, "text_lines"))


def word_frequencies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-frequency table of the ``text_lines`` table in ``data_dir``."""
    return word_frequencies(read_table(spark, data_dir, "text_lines"))
