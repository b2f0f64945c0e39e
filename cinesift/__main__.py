"""Command line: ``spark-submit -m cinesift <job> ...`` or ``python -m cinesift <job> ...``.

Jobs:
    clean INPUT OUTPUT [--format csv|parquet]   cleaning job (table plus side tables)
    report TABLES_DIR OUTPUT [--director-table PATH]   every catalogue report as a table, begun in print
    wordcount PATH [--top K] [--output PATH]    most frequent words of text files
    smoke BUCKET_PATH                           session check: local sum and first files
    benchmark PATH [--format csv|parquet]       timed mean score per year
    ingest SOURCE TABLE WORK [--listing PATH]   streaming ingest of arriving drop files

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
(master, ``spark.checkpoint.dir``, shuffle partitions) are taken from spark-submit.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinesift")
    jobs = parser.add_subparsers(dest="job", required=True)
    clean = jobs.add_parser("clean")
    clean.add_argument("input")
    clean.add_argument("output")
    clean.add_argument("--format", default="csv")
    report = jobs.add_parser("report")
    report.add_argument("tables_dir")
    report.add_argument("output", help="new folder for the reports, a table each")
    report.add_argument("--director-table", default=None, help="also write the full director table here")
    wordcount = jobs.add_parser("wordcount")
    wordcount.add_argument("path")
    wordcount.add_argument("--top", type=int, default=10)
    wordcount.add_argument("--output", default=None, help="also write the full word-frequency table here")
    smoke = jobs.add_parser("smoke")
    smoke.add_argument("path")
    bench = jobs.add_parser("benchmark")
    bench.add_argument("path")
    bench.add_argument("--format", default="csv")
    ingest = jobs.add_parser("ingest")
    ingest.add_argument("source")
    ingest.add_argument("table")
    ingest.add_argument("work", help="folder for the quarantine and the checkpoint")
    ingest.add_argument("--format", default="parquet")
    ingest.add_argument(
        "--listing", default=None, help="Parquet listing (object_key, last_modified); default: file times"
    )
    ingest.add_argument("--continuous", default=None, help="trigger interval, e.g. '1 minute'")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cinesift-{args.job}").getOrCreate()
    print(f"Spark {spark.version}")

    if args.job == "clean":
        from cinesift.plans.jobs import run_cleaning_job

        outputs = run_cleaning_job(spark, args.input, args.output, input_format=args.format)
        spark.read.parquet(outputs.audit_path).show(truncate=False)
        spark.read.parquet(outputs.profile_path).show(truncate=False)
    elif args.job == "report":
        from cinesift.plans.jobs import run_report
        from cinesift.sources.tables import read_raw_catalogue

        raw = read_raw_catalogue(spark, args.tables_dir)
        for name, path in run_report(raw, args.output).items():
            print(f"\n== {name}: the first rows of {path}")
            spark.read.parquet(path).show(truncate=False)
        if args.director_table:
            from cinesift.plans.analyses import director_stats, write_director_table
            from cinesift.plans.catalogue import clean_movies, valid_movies

            write_director_table(director_stats(valid_movies(clean_movies(raw))), args.director_table)
    elif args.job == "wordcount":
        from cinesift.plans.words import word_count_job, word_frequencies, write_word_frequencies
        from cinesift.sources.text import read_lines

        word_count_job(spark, args.path, args.top).show(args.top, truncate=False)
        if args.output:
            write_word_frequencies(word_frequencies(read_lines(spark, args.path)), args.output)
    elif args.job == "smoke":
        from cinesift.plans.bucket import smoke_check_path

        smoke_check_path(spark, args.path).show(truncate=False)
    elif args.job == "benchmark":
        from cinesift.plans.benchmark import timed_yearly_avg_rating

        result = timed_yearly_avg_rating(spark, args.path, args.format)
        for row in result.rows:
            print(row)
        print(
            json.dumps(
                {
                    "valid_count": result.valid_count,
                    "load_filter_seconds": round(result.load_filter_seconds, 3),
                    "aggregate_seconds": round(result.aggregate_seconds, 3),
                }
            )
        )
    elif args.job == "ingest":
        from cinesift.streaming.ingest import start_catalogue_ingest

        query = start_catalogue_ingest(
            spark,
            args.source,
            spark.read.parquet(args.listing) if args.listing else None,
            args.table,
            f"{args.work.rstrip('/')}/quarantine",
            f"{args.work.rstrip('/')}/checkpoint",
            input_format=args.format,
            available_now=args.continuous is None,
            processing_time=args.continuous,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
