"""The catalogue benchmark: mean score per release year on the raw, unscrubbed rows.

The benchmark reads the catalogue as header CSV, one record per line (the splittable
path), parses year, score and votes leniently, keeps films with a positive score, at
least 100 votes and a year, and averages the score per year. It skips scrubbing, fills,
range checks and de-duplication on purpose, so repeated rows count each time.

``timed_yearly_avg_rating`` measures the two stages the way the benchmark reports them:
load and filter (ending in a row count), then the aggregation alone over the filtered
rows, which are cached with only the two columns the aggregation needs.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import exact_mean, lenient_double, lenient_int
from cinesift.sources.csv import read_csv_plain
from cinesift.sources.tables import CATALOGUE_FIELDS, catalogue_string_schema, read_raw_catalogue

MIN_VOTES = 100


def benchmark_rows(raw: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Rows the benchmark keeps, as ``year, rating_score`` (lenient parsing, no cleaning)."""
    parsed = raw.where(F.col("movie_id").isNotNull()).select(
        lenient_int("year").alias("year"),
        lenient_double("rating_score").alias("rating_score"),
        lenient_int("rating_count").alias("rating_count"),
    )
    return parsed.where(
        (F.col("rating_score") > 0) & (F.col("rating_count") >= min_votes) & F.col("year").isNotNull()
    ).select("year", "rating_score")


def benchmark_valid_count(raw: DataFrame) -> DataFrame:
    """One row: ``valid_count``, the number of rows the benchmark keeps."""
    return benchmark_rows(raw).agg(F.count(F.lit(1)).alias("valid_count"))


def yearly_avg_rating(raw: DataFrame) -> DataFrame:
    """Unrounded mean score per release year over the benchmark's rows, ascending.

    The mean comes from exact sums (``exact_mean``), so it is the same on any cluster.
    """
    return (
        benchmark_rows(raw).groupBy("year").agg(exact_mean("rating_score").alias("avg_score")).orderBy("year")
    )


def read_benchmark_input(spark: SparkSession, path: str, input_format: str = "csv") -> DataFrame:
    """The benchmark input: header CSV read one record per line, or a Parquet table."""
    if input_format == "csv":
        return read_csv_plain(spark, path, catalogue_string_schema(CATALOGUE_FIELDS))
    return spark.read.format(input_format).load(path)


@dataclass
class BenchmarkResult:
    rows: list
    valid_count: int
    load_filter_seconds: float
    aggregate_seconds: float


def timed_yearly_avg_rating(spark: SparkSession, path: str, input_format: str = "csv") -> BenchmarkResult:
    """Run the benchmark and time its two stages separately (see the module docstring)."""
    start = time.perf_counter()
    kept = benchmark_rows(read_benchmark_input(spark, path, input_format)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        valid_count = kept.count()
        loaded = time.perf_counter()
        rows = kept.groupBy("year").agg(exact_mean("rating_score").alias("avg_score")).orderBy("year").collect()
        done = time.perf_counter()
    finally:
        kept.unpersist()
    return BenchmarkResult(rows, valid_count, loaded - start, done - loaded)


def yearly_avg_rating_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per year of the raw ``movie_records`` in ``data_dir`` (benchmark parse)."""
    return yearly_avg_rating(read_raw_catalogue(spark, data_dir))


def benchmark_valid_count_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``movie_records`` in ``data_dir`` that pass the benchmark's filter."""
    return benchmark_valid_count(read_raw_catalogue(spark, data_dir))
