"""Drop files as they really come: reordered headers, odd line ends, a second checkpoint."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinesift.functions.numbers import exact_mean, lenient_double, lenient_int, round_half_up
from cinesift.plans.arrivals import read_keyed_catalogue
from cinesift.plans.jobs import read_catalogue_drops
from cinesift.sources.tables import CATALOGUE_FIELDS
from cinesift.sources.text import read_lines
from cinesift.streaming.ingest import start_catalogue_ingest
from cinesift.streaming.wordcount import read_word_counts, start_word_count_stream

#: A made-up catalogue record.
RECORD = dict(
    zip(CATALOGUE_FIELDS, ["1", "A, \"B\"\nC", "2001", "7.5", "300", "1", "剧情", "美国", "D", "plot"], strict=True),
    crawled_at="2025-03-01 00:00:00",
)


def write_drop(path, order, **changes) -> None:
    record = RECORD | changes
    cells = ",".join('"' + record[f].replace('"', '""') + '"' for f in order)
    path.write_text(",".join(order) + "\n" + cells + "\n", encoding="utf-8")


def test_columns_follow_each_files_header(spark, tmp_path):
    fields = [*CATALOGUE_FIELDS, "crawled_at"]
    write_drop(tmp_path / "a.csv", fields)
    write_drop(tmp_path / "b+c d.csv", fields[::-1], movie_id="2")
    rows = {r["movie_id"]: r for r in read_catalogue_drops(spark, str(tmp_path)).collect()}
    root = str(tmp_path).lstrip("/")
    assert {i: r["source_file"] for i, r in rows.items()} == {"1": f"{root}/a.csv", "2": f"{root}/b+c d.csv"}
    for row in rows.values():
        assert [row[f] for f in CATALOGUE_FIELDS[1:]] == [RECORD[f] for f in CATALOGUE_FIELDS[1:]]
        assert row["crawled_at"] == datetime.datetime(2025, 3, 1)


def test_unknown_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n", encoding="utf-8")
    with pytest.raises(PySparkException, match="header"):
        read_catalogue_drops(spark, str(tmp_path)).collect()


def test_later_drop_wins_among_equal_crawls(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    write_drop(landing / "new.csv", [*CATALOGUE_FIELDS, "crawled_at"], title="later")
    write_drop(landing / "old.csv", [*CATALOGUE_FIELDS, "crawled_at"], title="earlier")
    key = str(landing).lstrip("/")
    listing = spark.createDataFrame(
        [(f"{key}/old.csv", datetime.datetime(2025, 3, 2)), (f"{key}/new.csv", datetime.datetime(2025, 3, 3))],
        "object_key string, last_modified timestamp",
    )
    for checkpoint in ("one", "two"):  # a second checkpoint counts its batches from 0 again
        start_catalogue_ingest(
            spark, str(landing), listing, f"{tmp_path}/table", f"{tmp_path}/rejects", f"{tmp_path}/{checkpoint}",
            input_format="csv",
        ).awaitTermination()
        assert [r["title"] for r in read_keyed_catalogue(spark, f"{tmp_path}/table").collect()] == ["later"]
        write_drop(landing / "newest.csv", [*CATALOGUE_FIELDS, "crawled_at"], movie_id="1", title="later")
        write_drop(landing / "other.csv", [*CATALOGUE_FIELDS, "crawled_at"], movie_id="1", title="x", crawled_at="2024-01-01 00:00:00")


def test_word_counts_refuse_a_second_checkpoint(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("x x x\n")
    start_word_count_stream(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/one").awaitTermination()
    with pytest.raises(PySparkException):
        start_word_count_stream(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/two").awaitTermination()
    assert [tuple(r) for r in read_word_counts(spark, f"{tmp_path}/table").collect()] == [("x", 3)]


def test_only_line_feeds_end_lines_and_numbers_end_at_the_end(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"a\rb\r\n c \n")
    assert [r[0] for r in read_lines(spark, str(tmp_path)).collect()] == ["a\rb\r", " c "]
    row = spark.createDataFrame([("1994\n", "8.5\n")], "i string, d string")
    assert tuple(row.select(lenient_int("i"), lenient_double("d")).first()) == (None, None)


def test_arithmetic_of_very_large_groups_and_odd_values(spark):
    n = 10**12
    row = spark.range(1).select(round_half_up(F.lit(7_125_000 * n), F.lit(n) * 1_000_000, 2)).first()
    assert row[0] == 7.13
    values = spark.createDataFrame([(0.1,), (0.2,), (1e13,)], "x double").select(exact_mean("x")).first()
    assert values[0] == pytest.approx((0.3 + 1e13) / 3)
