"""End-to-end jobs on CSV drops written by the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cinesift.plans import analyses, catalogue, jobs
from cinesift.plans.jobs import run_cleaning_job, run_report
from cinesift.sources.tables import RAW_COLUMNS
from tests.support import assert_same_rows, data_dir, duck, spark_rows
from tests.test_reference_sql import CASES

T0 = datetime.datetime(2025, 3, 1)
SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'crawled_at' else 'string'}" for c in RAW_COLUMNS)


def made_up_rows():
    """Made-up raw catalogue rows with the usual dirt: units, repeats, missing ids, quotes."""
    rows = []
    for k in range(120):
        rows.append(
            (
                None if k % 17 == 0 else str(k % 40),
                f'Film "{k}", part {k % 3}',
                ["1994", "1994年", "n/a", "2031", None][k % 5],
                ["8.5", "7.1分", "0", "11.5", None, "6.0"][k % 6],
                ["1234", "1,234", "12人评价", None, "150"][k % 5],
                str(k),
                ["剧情 / 犯罪", "喜剧,　爱情", None, "Unknown"][k % 4],
                ["中国大陆,美国", "美国", None][k % 3],
                ["A, B/C", "D", None][k % 3],
                None if k % 7 == 0 else f"line one\nline \"two\", {k}",
                T0 + datetime.timedelta(hours=k % 9),
                f"drop-{k % 3}.csv",
            )
        )
    return rows


def test_reports_are_written_as_tables(spark, tmp_path):
    raw = spark.createDataFrame(made_up_rows(), SCHEMA)
    paths = run_report(raw, str(tmp_path / "reports"))
    movies = catalogue.clean_movies(raw)
    assert len(paths) == 23
    for name, report in [("top_genres", analyses.top_genres), ("decade_avg_rating", analyses.decade_avg_rating)]:
        written = spark.read.parquet(paths[name]).collect()
        assert written and sorted(map(str, written)) == sorted(map(str, report(movies).collect()))


def test_one_table_holds_every_report(spark):
    folder = data_dir("odd")
    table = jobs.catalogue_report_from_dir(spark, folder)
    names = [*jobs.MOVIE_REPORTS, *jobs.VALID_REPORTS, *jobs.TOP_RATED_REPORTS, *jobs.CLEANING_REPORTS]
    assert {r["report"] for r in table.select("report").distinct().collect()} <= set(names)
    for name in names:
        expected = duck(folder).execute(CASES[name][1])
        columns = [c[0] for c in expected.description]
        rows = table.where(F.col("report") == name)
        assert_same_rows(spark_rows(rows.select(*columns)), expected.fetchall())
        others = [F.count(c) for c in table.columns if c not in (*columns, "report")]
        assert set(rows.agg(*others).first()) == {0}


def test_cleaning_job_can_partition_the_catalogue(spark, tmp_path):
    raw = spark.createDataFrame(made_up_rows(), SCHEMA)
    source = str(tmp_path / "raw")
    raw.write.parquet(source)
    out = str(tmp_path / "movies")
    run_cleaning_job(spark, source, out, input_format="parquet", partition_by=("decade",))
    written = spark.read.parquet(out)
    expected = catalogue.clean_movies(raw)
    assert sorted(map(tuple, written.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    plan = written.where("decade = 1990")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(decade" in plan
