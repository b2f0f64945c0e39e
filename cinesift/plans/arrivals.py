"""Arrival order of catalogue drops: late rows and the keyed "latest crawl" table.

Drop files reach the bucket in ``last_modified`` order, but a crawler may deliver a row
weeks after it fetched the page, so a later file can hold an older crawl of a film than
an earlier file. Two jobs follow from that:

* ``late_records`` finds rows that arrived after a newer crawl of the same film had
  already arrived;
* ``latest_catalogue`` keeps, per film, its most recently crawled clean row, and the
  keyed table it defines can be built in one pass or by merging drop after drop
  (``merge_drops``): the choice is an associative, idempotent "pick the best row", so the
  order and grouping of merges never change the result and re-applying a drop changes
  nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.operators.cleaning import first_per_key
from cinesift.plans.catalogue import (
    RECORD_FIELDS,
    YEAR_RANGE,
    drop_unrated,
    fill_list_fields,
    keyed_rows,
    plausible,
    scrub_types,
)
from cinesift.sources.storage import path_exists
from cinesift.sources.tables import RAW_COLUMNS, read_raw_catalogue, read_table


def arrival_times(listing: DataFrame) -> DataFrame:
    """``source_file, arrived_at``: when each object of the listing reached the bucket."""
    return listing.select(
        F.col("object_key").alias("source_file"), F.col("last_modified").alias("arrived_at")
    )


def late_records(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows whose film already had a newer crawl in a file that arrived strictly earlier.

    ``newer_crawled_at`` is the latest crawl of the film among earlier-arriving files.

    Rows are first reduced to the latest crawl per film and file. The running maximum
    over earlier files is then taken in two levels, so that a film present in every drop
    never puts all its files into one window: per film over arrival days (a few rows per
    film), and per film and day over that day's files; the newer crawl is the larger of
    the two. The result joins back on (film, file arrival), which spreads a hot film over
    its files.
    """
    rows = records.where(F.col("movie_id").isNotNull() & F.col("crawled_at").isNotNull()).select(
        "movie_id", "source_file", "crawled_at"
    )
    rows = rows.join(arrival_times(listing), "source_file")
    per_file = (
        rows.groupBy("movie_id", "arrived_at")
        .agg(F.max("crawled_at").alias("file_latest"))
        .withColumn("arrival_day", F.date_trunc("day", "arrived_at"))
    )
    same_day = Window.partitionBy("movie_id", "arrival_day")
    earlier_same_day = same_day.orderBy(F.unix_micros("arrived_at")).rangeBetween(Window.unboundedPreceding, -1)
    files = per_file.select(
        "movie_id",
        "arrived_at",
        "arrival_day",
        F.max("file_latest").over(earlier_same_day).alias("before_in_day"),
        F.max("file_latest").over(same_day).alias("day_latest"),
    )
    earlier_days = (
        Window.partitionBy("movie_id")
        .orderBy("arrival_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before_day = (
        files.groupBy("movie_id", "arrival_day")
        .agg(F.max("day_latest").alias("day_latest"))
        .select("movie_id", "arrival_day", F.max("day_latest").over(earlier_days).alias("before_day"))
    )
    newer = (
        files.join(before_day, ["movie_id", "arrival_day"])
        .select(
            "movie_id",
            "arrived_at",
            F.greatest("before_day", "before_in_day").alias("newer_crawled_at"),
        )
        .where(F.col("newer_crawled_at").isNotNull())
    )
    return (
        rows.join(newer, ["movie_id", "arrived_at"])
        .where(F.col("crawled_at") < F.col("newer_crawled_at"))
        .select("movie_id", "source_file", "crawled_at", "newer_crawled_at")
    )


def clean_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each raw row cleaned on its own (no median fill, no de-duplication).

    Drops empty rows, missing ids, rows with neither score nor votes, and implausible
    years and scores; fills list fields and summary. A missing year stays NULL. Columns
    named in ``keep`` are carried along unchanged.
    """
    return (
        records.select(*RAW_COLUMNS, *keep)
        .transform(keyed_rows)
        .transform(scrub_types)
        .transform(fill_list_fields)
        .transform(drop_unrated)
        .transform(plausible)
    )


def rejected_rows(records: DataFrame) -> DataFrame:
    """Rows ``clean_rows`` drops, with the first reason: the quarantine of an ingest."""
    empty = F.lit(True)
    for c in RECORD_FIELDS:
        empty = empty & F.col(c).isNull()
    typed = scrub_types(records.select(*RAW_COLUMNS))
    year_ok = F.col("year").isNull() | F.col("year").between(*YEAR_RANGE)
    score_ok = F.col("rating_score").isNull() | F.col("rating_score").between(0.0, 10.0)
    reason = (
        F.when(empty, "empty_row")
        .when(F.col("movie_id").isNull(), "missing_key")
        .when(F.col("rating_score").isNull() & F.col("rating_count").isNull(), "unrated")
        .when(~year_ok, "year_out_of_range")
        .when(~score_ok, "score_out_of_range")
    )
    return typed.select(
        "movie_id", "source_file", "crawled_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def with_arrival(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach each row's file arrival time (NULL when its file is not in the listing)."""
    return rows.join(arrival_times(listing), "source_file", "left").select(*RAW_COLUMNS, "arrived_at")


def latest_per_film(rows: DataFrame) -> DataFrame:
    """Per film, the row with the latest crawl, then the later file, then the smallest row.

    ``rows`` carries ``arrived_at``; NULL crawl and arrival times count as oldest.
    """
    order = [F.col("crawled_at").desc_nulls_last(), F.col("arrived_at").desc_nulls_last()]
    return first_per_key(rows, ["movie_id"], order)


def latest_catalogue(records: DataFrame, listing: DataFrame) -> DataFrame:
    """The keyed catalogue: one clean row per film, its most recently crawled one.

    Only the rows of each film's latest crawl time are joined to the listing, to choose among
    them; Spark drops most others before the shuffle.
    """
    by_crawl = Window.partitionBy("movie_id").orderBy(F.col("crawled_at").desc_nulls_last())
    newest = clean_rows(records).withColumn("crawl_rank", F.rank().over(by_crawl)).where("crawl_rank = 1")
    return latest_per_film(with_arrival(newest, listing)).select(*RAW_COLUMNS)


def merge_drops(table_path: str, drop_rows: DataFrame, listing: DataFrame | None) -> None:
    """Merge raw rows of one or more drop files into the keyed catalogue stored under ``table_path``.

    Arrival times come from ``listing`` (``object_key, last_modified``); for files that it
    lacks, and without one, from an ``arrived_at`` column of ``drop_rows`` (for example
    each file's modification time). The clean rows are reduced to one per film and appended
    to the Parquet files there; ``read_keyed_catalogue`` picks each film's row among them.
    """
    if "arrived_at" not in drop_rows.columns:
        rows = with_arrival(clean_rows(drop_rows), listing)
    else:
        rows = clean_rows(drop_rows, keep=("arrived_at",)).select(*RAW_COLUMNS, "arrived_at")
        if listing is not None:
            listed = arrival_times(listing).withColumnRenamed("arrived_at", "listed_at")
            arrived_at = F.coalesce("listed_at", "arrived_at").alias("arrived_at")
            rows = rows.join(listed, "source_file", "left").select(*RAW_COLUMNS, arrived_at)
    latest_per_film(rows).write.mode("append").parquet(table_path)


def read_keyed_catalogue(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The keyed catalogue that ``merge_drops`` has built (raw columns), or None before the first merge."""
    if not path_exists(spark, f"{table_path}/_SUCCESS"):
        return None
    return latest_per_film(spark.read.parquet(table_path)).select(*RAW_COLUMNS)


def late_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows of ``movie_records`` against the arrivals in ``bucket_objects``."""
    return late_records(read_table(spark, data_dir, "movie_records"), read_table(spark, data_dir, "bucket_objects"))


def latest_catalogue_upsert_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed latest-crawl catalogue of the tables in ``data_dir``."""
    return latest_catalogue(read_raw_catalogue(spark, data_dir), read_table(spark, data_dir, "bucket_objects"))
