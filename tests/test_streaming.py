"""Streaming jobs survive restarts: every input counts once, replays change nothing."""

from __future__ import annotations

import datetime
import os

from cinesift.plans import arrivals, words
from cinesift.sources.tables import RAW_COLUMNS
from cinesift.streaming.ingest import start_catalogue_ingest
from cinesift.streaming.wordcount import read_word_counts, start_word_count_stream

T0 = datetime.datetime(2025, 3, 1)
SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'crawled_at' else 'string'}" for c in RAW_COLUMNS)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the job died right after its sink wrote."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_word_count_stream_counts_each_line_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up text lines.
    files = {
        "a.txt": "the cat  the\n\nThe cat.\n",
        "b.txt": "　the\tdog\n   \n",
        "c.txt": "dog the\n",
        "d.txt": "cat\n",
    }
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for batch in (["a.txt", "b.txt"], ["c.txt"], ["d.txt"]):
        for name in batch:
            (landing / name).write_text(files[name], encoding="utf-8")
        start_word_count_stream(spark, str(landing), table, checkpoint).awaitTermination()
        if batch == ["c.txt"]:
            _drop_last_commit(checkpoint)
    got = sorted(tuple(r) for r in read_word_counts(spark, table).collect())
    lines = spark.read.text(str(landing))
    expected = sorted(tuple(r) for r in words.word_frequencies(lines).collect())
    assert got == expected
    assert dict(got)["the"] == 4


def test_small_text_files_share_a_batch_up_to_the_byte_limit(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up text lines: twelve files of eight bytes.
    for i in range(12):
        (landing / f"{i:02}.txt").write_text("cat dog\n", encoding="utf-8")
    for limit, batches in ((1_000_000, 1), (32, 3)):
        base = str(tmp_path / str(limit))
        query = start_word_count_stream(spark, str(landing), f"{base}/table", f"{base}/checkpoint", max_bytes_per_trigger=limit)
        query.awaitTermination()
        assert len([n for n in os.listdir(f"{base}/checkpoint/commits") if n.isdigit()]) == batches
        assert {tuple(r) for r in read_word_counts(spark, f"{base}/table").collect()} == {("cat", 12), ("dog", 12)}


def test_small_drops_share_a_batch_up_to_the_byte_limit(spark, tmp_path):
    # Made-up catalogue rows: six drops of one film, crawled on six days.
    day = datetime.timedelta(days=1)
    rows = [("7", f"t{i}", "2001", "7.0", "100", "1", "剧情", "美国", "D", "s", T0 + i * day, f"d{i}.csv") for i in range(6)]
    raw = spark.createDataFrame(rows, SCHEMA)
    for i in range(6):
        raw.where(f"source_file = 'd{i}.csv'").coalesce(1).write.parquet(str(tmp_path / "landing" / f"d{i}"))
    for limit, batches in ((1_000_000, 1), (1, 6)):
        base = str(tmp_path / str(limit))
        start_catalogue_ingest(
            spark, f"{tmp_path}/landing/*/", None, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint",
            max_bytes_per_trigger=limit,
        ).awaitTermination()
        assert len([n for n in os.listdir(f"{base}/checkpoint/commits") if n.isdigit()]) == batches
        assert [r.title for r in arrivals.read_keyed_catalogue(spark, f"{base}/table").collect()] == ["t5"]


def test_catalogue_ingest_equals_the_batch_table_after_a_restart(spark, tmp_path):
    day = datetime.timedelta(days=1)
    listing = spark.createDataFrame(
        [(f"d{i}.csv", 1, T0 + i * day) for i in range(4)],
        "object_key string, size_bytes long, last_modified timestamp",
    )
    # Made-up catalogue rows spread over four drops, with late crawls and rejects.
    rows = []
    for k in range(60):
        score = "11.5" if k % 13 == 0 else f"{5 + k % 5}.{k % 10}"
        rows.append(
            (str(k % 7), f"t{k}", "2001", score, str(100 + k), "1", "剧情", "美国", "D", "s",
             T0 + ((k * 5) % 9) * day, f"d{k % 4}.csv")
        )
    rows.append((None,) * 11 + ("d0.csv",))
    raw = spark.createDataFrame(rows, SCHEMA)
    expected = sorted(tuple(r) for r in arrivals.latest_catalogue(raw, listing).collect())

    landing = tmp_path / "landing"
    base = str(tmp_path)
    for phase, drops in enumerate([["d0.csv", "d1.csv"], ["d2.csv", "d3.csv"]]):
        for drop in drops:
            raw.where(f"source_file = '{drop}'").coalesce(1).write.parquet(str(landing / drop.replace(".", "_")))
        query = start_catalogue_ingest(
            spark, f"{landing}/*/", listing, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint",
            max_files_per_trigger=1,
        )
        query.awaitTermination()
        if phase == 0:
            _drop_last_commit(f"{base}/checkpoint")
    got = sorted(tuple(r) for r in arrivals.read_keyed_catalogue(spark, f"{base}/table").collect())
    assert got == expected
    rejects = spark.read.parquet(f"{base}/quarantine")
    assert rejects.where("reason = 'score_out_of_range'").count() == sum(1 for r in rows if r[3] == "11.5")
    assert rejects.where("reason = 'empty_row'").count() == 1


def test_catalogue_ingest_without_a_listing_uses_file_times(spark, tmp_path):
    from pyspark.sql import functions as F

    day = datetime.timedelta(days=1)
    # Made-up rows of one film in three drops; the second drop holds an older crawl.
    rows = [
        ("7", "new", "2001", "7.0", "100", "1", "剧情", "美国", "D", "s", T0 + 3 * day, "a.csv"),
        ("7", "old", "2001", "7.0", "100", "1", "剧情", "美国", "D", "s", T0, "b.csv"),
        ("8", "x", "2001", "7.0", "100", "1", "剧情", "美国", "D", "s", None, "c.csv"),
        ("8", "y", "2001", "7.0", "100", "1", "剧情", "美国", "D", "s", None, "b.csv"),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    landing = tmp_path / "landing"
    base = str(tmp_path)
    for drop in ["a.csv", "b.csv", "c.csv"]:
        raw.where(f"source_file = '{drop}'").coalesce(1).write.parquet(str(landing / drop.replace(".", "_")))
        start_catalogue_ingest(
            spark, f"{landing}/*/", None, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
        ).awaitTermination()
    got = {r.movie_id: r.title for r in arrivals.read_keyed_catalogue(spark, f"{base}/table").collect()}
    files = spark.read.parquet(f"{landing}/*/").select(
        *RAW_COLUMNS, F.col("_metadata.file_modification_time").alias("arrived_at")
    )
    expected = arrivals.latest_per_film(arrivals.clean_rows(files, keep=("arrived_at",)))
    assert got == {r.movie_id: r.title for r in expected.collect()}
    assert got["7"] == "new"
