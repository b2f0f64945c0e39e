"""Table layout of the raw catalogue and how to load named tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fields of one crawled catalogue record, in file order. All are text as crawled.
CATALOGUE_FIELDS = (
    "movie_id",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
)

# A raw catalogue row: the record plus when it was crawled and which drop file held it.
RAW_COLUMNS = CATALOGUE_FIELDS + ("crawled_at", "source_file")

LIST_FIELDS = ("genres", "countries", "directors")


def catalogue_string_schema(fields=CATALOGUE_FIELDS, corrupt_column: str | None = None) -> T.StructType:
    """All-string, nullable schema for catalogue CSV files, optionally with a corrupt column."""
    cols = [T.StructField(f, T.StringType(), True) for f in fields]
    if corrupt_column:
        cols.append(T.StructField(corrupt_column, T.StringType(), True))
    return T.StructType(cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_catalogue(records: DataFrame) -> DataFrame:
    """Exactly the raw columns, in order: record fields as text, the crawl as a timestamp.

    Tables that stored a field with another type (a numeric year, say) are read as text,
    as the cleaning expects; for string columns the casts cost nothing.
    """
    return records.select(
        *[F.col(c).cast("string").alias(c) for c in CATALOGUE_FIELDS],
        F.col("crawled_at").cast("timestamp").alias("crawled_at"),
        F.col("source_file").cast("string").alias("source_file"),
    )


def read_raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue rows (``movie_records``) with exactly the raw columns, in order."""
    return raw_catalogue(read_table(spark, data_dir, "movie_records"))
