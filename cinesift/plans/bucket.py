"""Bucket jobs: file listings, total size, a session smoke check and drop reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.aggregates import total
from cinesift.sources.listing import files_from_listing, first_files
from cinesift.sources.storage import first_dir_names
from cinesift.sources.tables import read_table

log = logging.getLogger(__name__)


def list_files(listing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` files with the smallest key (folder markers excluded) and their sizes."""
    return first_files(files_from_listing(listing), k)


def file_inventory(listing: DataFrame) -> DataFrame:
    """Every file of the listing (folder markers excluded) with size and modification time."""
    return files_from_listing(listing)


def global_sum(listing: DataFrame) -> DataFrame:
    """Total bytes of the listing (folder markers add 0); 0 for an empty listing."""
    return total(listing, "size_bytes")


def smoke_check(spark: SparkSession, files: DataFrame | None, k: int = 10) -> DataFrame:
    """One row proving the session works: ``total`` and ``first_files``.

    ``total`` is the sum of 1..5, created on the driver and summed by the executors.
    ``first_files`` holds the ``k`` smallest file paths of ``files`` (``path`` column) in
    ascending order; it is empty when no listing is available.
    """
    log.info("Spark %s, master %s", spark.version, spark.sparkContext.master)
    numbers = spark.createDataFrame([(i,) for i in range(1, 6)], "n long")
    summed = numbers.agg(F.sum("n").alias("total"))
    if files is None:
        first = F.array().cast("array<string>")
    else:
        top = files.orderBy("path").limit(k)
        first = top.agg(
            F.coalesce(F.array_sort(F.collect_list("path")), F.array().cast("array<string>"))
        ).scalar()
    return summed.select(F.col("total").cast("long"), first.alias("first_files"))


def smoke_check_path(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Smoke check against a live bucket path, of which only the first ``k`` names are listed.

    A listing failure gives no files, not an error.
    """
    try:
        files = spark.createDataFrame([(name,) for name in first_dir_names(spark, path, k)], "path string")
    except Exception as err:  # a missing or unreadable bucket must not fail the check
        log.warning("listing %s failed: %s", path, err)
        files = None
    return smoke_check(spark, files, k)


def drop_reconciliation(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Drop files (keys ending in ``.csv``) against the catalogue rows that name them.

    One row per drop file with its ``record_count`` (0 if no row names it), plus one row
    per ``source_file`` that is not a listed drop file, with NULL size and time. Rows are
    counted per file before the join, so the join sees one row per file on each side.
    """
    drops = listing.where(F.col("object_key").endswith(".csv")).select(
        "object_key", "size_bytes", "last_modified"
    )
    counts = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    joined = drops.join(counts, drops.object_key == counts.source_file, "full_outer")
    return joined.select(
        F.coalesce("object_key", "source_file").alias("object_key"),
        "size_bytes",
        "last_modified",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("record_count"),
    )


def list_files_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten files of the ``bucket_objects`` listing in ``data_dir``."""
    return list_files(read_table(spark, data_dir, "bucket_objects"))


def file_inventory_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of the ``bucket_objects`` listing in ``data_dir``."""
    return file_inventory(read_table(spark, data_dir, "bucket_objects"))


def global_sum_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bytes of the ``bucket_objects`` listing in ``data_dir``."""
    return global_sum(read_table(spark, data_dir, "bucket_objects"))


def smoke_check_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke check over the ``bucket_objects`` listing in ``data_dir``."""
    try:
        files = files_from_listing(read_table(spark, data_dir, "bucket_objects"))
    except Exception as err:  # an unreadable listing gives no files, not a failed check
        log.warning("listing in %s failed: %s", data_dir, err)
        files = None
    return smoke_check(spark, files)


def drop_reconciliation_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop files of ``bucket_objects`` reconciled with ``movie_records`` in ``data_dir``."""
    return drop_reconciliation(
        read_table(spark, data_dir, "bucket_objects"), read_table(spark, data_dir, "movie_records")
    )
