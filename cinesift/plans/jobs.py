"""Batch jobs a data team runs end to end: the cleaning job and the catalogue report.

``run_cleaning_job`` reads raw catalogue drops, cleans them and writes the cleaned
catalogue as a table, with the stage audit and the null profile as side tables. When the
input is CSV it is parsed once into a Parquet copy under ``spark.checkpoint.dir``, which
is removed at the end; every later step reads that copy, pruned to the columns it needs,
and it also cuts the lineage, so a lost executor re-reads Parquet instead of re-parsing CSV.

``run_report`` writes the cleaned films once, and every report over them as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.plans import analyses
from cinesift.plans.catalogue import (
    clean_movies,
    cleaning_stats,
    median_year_value,
    null_counts,
    quarantine_rejects,
    register_views,
    stage_counts,
    valid_movies,
)
from cinesift.sources.csv import read_csv_by_header
from cinesift.sources.listing import object_key
from cinesift.sources.storage import materialized, path_exists, shared_dir
from cinesift.sources.tables import CATALOGUE_FIELDS, RAW_COLUMNS, read_raw_catalogue


@dataclass
class CleaningOutputs:
    cleaned_path: str
    audit_path: str
    profile_path: str
    rejects_path: str


def read_catalogue_drops(spark: SparkSession, path: str, input_format: str = "csv") -> DataFrame:
    """Raw catalogue rows of the drop files under ``path`` with all record fields as text.

    CSV drops hold the ten record fields and ``crawled_at`` in any order, which each file's
    header tells (quoted line breaks allowed); the crawl time is parsed leniently and
    ``source_file`` is the object key of the file each record was read from. Other
    formats must already carry the raw columns.
    """
    if input_format == "csv":
        fields = CATALOGUE_FIELDS + ("crawled_at",)
        records = read_csv_by_header(spark, path, fields)
        return records.select(
            *CATALOGUE_FIELDS,
            F.col("crawled_at").try_cast("timestamp").alias("crawled_at"),
            object_key(F.col("file_path")).alias("source_file"),
        )
    raw = spark.read.format(input_format).load(path)
    return raw.select(
        *[F.col(c).cast("string") for c in CATALOGUE_FIELDS],
        F.col("crawled_at").cast("timestamp"),
        F.col("source_file").cast("string"),
    )


def run_cleaning_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "csv",
    partition_by: Sequence[str] = (),
) -> CleaningOutputs:
    """Clean the drops under ``input_path`` and write the catalogue to ``output_path``.

    Side tables go next to it: ``<output>_audit`` (rows per cleaning stage),
    ``<output>_null_profile`` (missing values before filling) and ``<output>_rejects``
    (dropped rows with their reason). The job replaces nothing: if one of these folders
    exists, it raises ``FileExistsError`` before it reads any input. The catalogue views are
    registered for SQL afterwards. ``partition_by`` (for example ``("decade",)``) writes the
    catalogue in partition folders, so readers that filter on those columns skip the rest;
    each writing task then writes one file per partition value it holds.
    """
    base = output_path.rstrip("/")
    outputs = CleaningOutputs(output_path, f"{base}_audit", f"{base}_null_profile", f"{base}_rejects")
    for path in astuple(outputs):
        if path_exists(spark, path):
            raise FileExistsError(path)

    raw = read_catalogue_drops(spark, input_path, input_format)
    with materialized(raw, "cleaning-job") if input_format == "csv" else nullcontext(raw) as rows:
        write_cleaned(rows.select(*RAW_COLUMNS), outputs, partition_by)
    register_views(spark, spark.read.parquet(outputs.cleaned_path))
    return outputs


def write_cleaned(raw: DataFrame, outputs: CleaningOutputs, partition_by: Sequence[str] = ()) -> None:
    """Write the cleaned catalogue of ``raw`` and its side tables.

    The imputation year is computed once and shared; the audit and the null profile come
    from one aggregate, cached as its single row and shaped twice.
    """
    median = median_year_value(raw)
    stats = cleaning_stats(raw, median).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        null_counts(stats).coalesce(1).write.parquet(outputs.profile_path)
        stage_counts(stats).coalesce(1).write.parquet(outputs.audit_path)
    finally:
        stats.unpersist()
    quarantine_rejects(raw, median).write.parquet(outputs.rejects_path)
    clean_movies(raw, median_year=median).write.parquet(outputs.cleaned_path, partitionBy=list(partition_by) or None)


def catalogue_cleaning_job_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on ``movie_records`` in ``data_dir``; returns the written table."""
    out = shared_dir(spark, "cleaned-catalogue")
    outputs = run_cleaning_job(
        spark, f"{data_dir.rstrip('/')}/movie_records.parquet", f"{out}/movies", input_format="parquet"
    )
    return spark.read.parquet(outputs.cleaned_path)


# Reports over the cleaned films (M) and over the valid films (V).
MOVIE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "decade_avg_rating": analyses.decade_avg_rating,
    "rating_level_counts": analyses.rating_level_counts,
    "top_genres": analyses.top_genres,
    "numeric_summary": analyses.numeric_profile,
    "valid_ratio": analyses.valid_ratio,
}
VALID_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rating_level_share": analyses.rating_level_share,
    "top_rated": analyses.top_rated,
    "most_rated": analyses.most_rated,
    "yearly_trend": analyses.yearly_trend,
    "acclaim_vs_popularity": analyses.acclaim_vs_popularity,
    "genre_stats": analyses.genre_stats,
    "top_genres_per_decade": analyses.top_genres_per_decade,
    "genre_pairs": analyses.genre_pairs,
    "country_stats": analyses.country_stats,
    "coproduction": analyses.coproduction,
    "prolific_directors": analyses.prolific_directors,
    "best_directors": analyses.best_directors,
    "stable_directors": analyses.stable_directors,
}
TOP_RATED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_rated_genres": analyses.top_rated_genres,
    "top_rated_countries": analyses.top_rated_countries,
    "top_rated_decades": analyses.top_rated_decades,
}
# Reports over the statistics of the cleaning stages.
CLEANING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "null_profile": null_counts,
    "cleaning_audit": stage_counts,
}

# Every column of any report, for the reports as one table.
REPORT_COLUMNS = """
    column_name string, null_count bigint, null_ratio double, stage string, rows_before bigint, rows_after bigint,
    removed bigint, count bigint, mean double, stddev double, min double, max double, valid_count bigint,
    scored_count bigint, filtered_pct double, decade int, avg_score double, rating_level string, movie_count bigint,
    genre string, percentage double, movie_id string, title string, year int, rating_score double, rating_count int,
    genres string, countries string, genres_array array<string>, country string, total_movies bigint,
    avg_rating double, total_ratings bigint, category string, avg_rating_count double, median_rating double,
    genre_pair string, pair_count bigint, film_type string, director string, rating_stddev double
"""


def run_report(raw: DataFrame, output_path: str, concurrency: int = 4) -> dict[str, str]:
    """Write every catalogue report as a table under ``output_path``, cleaning once.

    Returns the folder of each report; some have a row for every country or genre text, so
    none is collected. The cleaned films are a small fraction of the raw rows and every
    report reads them, so they are written once as a Parquet table in the shared folder
    (which also cuts the lineage) and every report scans only the columns it needs; the
    top-rated hundred, read by three reports, are written the same way. The reports are
    independent Spark jobs, submitted from ``concurrency`` threads so that small ones share
    the cluster instead of queueing behind each other. The folders must be new.
    """

    def write(name: str, report: DataFrame) -> str:
        path = f"{output_path.rstrip('/')}/{name}"
        report.write.parquet(path)
        return path

    median = median_year_value(raw)
    with materialized(clean_movies(raw, median_year=median), "report-movies") as movies:
        valid = valid_movies(movies)
        with (
            materialized(analyses.top_rated(valid), "report-top-rated") as high,
            materialized(cleaning_stats(raw, median), "report-cleaning") as stats,
        ):
            work = [(name, fn, stats) for name, fn in CLEANING_REPORTS.items()]
            work += [(name, fn, movies) for name, fn in MOVIE_REPORTS.items()]
            work += [(name, fn, valid) for name, fn in VALID_REPORTS.items()]
            work += [(name, fn, high) for name, fn in TOP_RATED_REPORTS.items()]
            with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
                futures = {name: pool.submit(lambda n=name, f=fn, d=df: write(n, f(d))) for name, fn, df in work}
                return {name: future.result() for name, future in futures.items()}


def catalogue_report(raw: DataFrame) -> DataFrame:
    """All reports as one table: ``report`` names the report of a row, whose other columns are NULL."""
    spark = raw.sparkSession
    columns = [c.strip().split(" ") for c in REPORT_COLUMNS.split(",")]

    def widened(name: str, path: str) -> DataFrame:
        rows = spark.read.parquet(path)
        values = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns]
        return rows.select(F.lit(name).alias("report"), *values)

    paths = run_report(raw, shared_dir(spark, "catalogue-report"))
    return reduce(DataFrame.unionAll, [widened(name, path) for name, path in paths.items()])


def catalogue_report_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report over ``movie_records`` in ``data_dir``."""
    return catalogue_report(read_raw_catalogue(spark, data_dir))
