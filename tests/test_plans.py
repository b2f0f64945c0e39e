"""Catalogue jobs on small hand-built raw rows: edge cases, invariants and plan shape."""

from __future__ import annotations

import datetime

from cinesift.plans import analyses, arrivals, bucket, catalogue, words
from cinesift.sources.tables import RAW_COLUMNS

T0 = datetime.datetime(2025, 3, 1)
SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'crawled_at' else 'string'}" for c in RAW_COLUMNS)


def film(movie_id, score="7.0", votes="500", year="2001", genres="剧情", countries="美国",
         directors="D1", crawled=T0, source="drop-1.csv", title="T"):
    """A made-up catalogue row; every field is text as crawled."""
    return (movie_id, title, year, score, votes, "10", genres, countries, directors, "s", crawled, source)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def valid(spark, rows):
    return catalogue.valid_movies(catalogue.clean_movies(raw_frame(spark, rows)))


def test_clean_movies_keeps_the_most_voted_latest_row(spark):
    later = T0 + datetime.timedelta(days=1)
    rows = [
        film("1", votes="100", crawled=later),
        film("1", votes="1,200人评价", crawled=T0),
        film("1", votes="1200", crawled=later, title="Z"),
        film("01", votes="5"),
        film(" 1", votes="5"),
        film(None),
        (None,) * 11 + ("drop-1.csv",),
    ]
    movies = {r.movie_id: r for r in catalogue.clean_movies(raw_frame(spark, rows)).collect()}
    assert set(movies) == {"1", "01", " 1"}
    assert movies["1"].rating_count == 1200 and movies["1"].title == "Z"


def test_median_fill_uses_the_lower_median_before_range_checks(spark):
    rows = [film(str(i), year=y) for i, y in enumerate(["1990", "1994.0", "2010", "2020", None])]
    movies = {r.movie_id: r.year for r in catalogue.clean_movies(raw_frame(spark, rows)).collect()}
    # Scrubbed years are 1990, 19940, 2010, 2020: the lower median is 2010; 19940 is then dropped.
    assert movies == {"0": 1990, "2": 2010, "3": 2020, "4": 2010}


def test_acclaim_vs_popularity_always_has_two_rows(spark):
    empty = analyses.acclaim_vs_popularity(valid(spark, [film("1", year="1990")])).collect()
    assert {(r.category, r.movie_count, r.avg_rating) for r in empty} == {
        (analyses.POPULAR, 0, None),
        (analyses.ACCLAIMED, 0, None),
    }
    rows = [
        film("a", score="9.0", votes="150", year="2015"),
        film("b", score="7.0", votes="1000", year="2015"),
        film("c", score="5.0", votes="5000", year="2015"),
        film("d", score="9.5", votes="1000", year="2015"),
    ]
    got = {r.category: r for r in analyses.acclaim_vs_popularity(valid(spark, rows)).collect()}
    # Median votes of 2015 is 1000: 'a' is acclaimed, 'c' popular, 'b' and 'd' sit at the median.
    assert (got[analyses.ACCLAIMED].movie_count, got[analyses.ACCLAIMED].avg_rating_count) == (1, 150.0)
    assert (got[analyses.POPULAR].movie_count, got[analyses.POPULAR].avg_rating) == (1, 5.0)


def test_coproduction_labels(spark):
    rows = [
        film("1", countries="中国大陆,中国香港"),
        film("2", countries="中国大陆/美国"),
        film("3", countries="美国"),
        film("4", countries="美国,英国"),
        film("5", countries=None),
    ]
    got = {r.film_type: r.movie_count for r in analyses.coproduction(valid(spark, rows)).collect()}
    assert got == {analyses.CO_PRODUCTION: 1, analyses.DOMESTIC: 1, analyses.IMPORTED: 1}


def test_directors_group_by_the_untrimmed_name(spark):
    rows = [film("1", directors="A, B"), film("2", directors="B")]
    prolific = sorted((r.director, r.movie_count) for r in analyses.prolific_directors(valid(spark, rows)).collect())
    assert prolific == [("A", 1), ("B", 1), ("B", 1)]
    table = sorted((r.director, r.movie_count) for r in analyses.director_stats(valid(spark, rows)).collect())
    assert table == [("A", 1), ("B", 2)]


def test_stable_directors_need_three_films(spark):
    rows = [film(str(i), score=s, directors="X") for i, s in enumerate(["7", "8", "9"])]
    rows += [film("y1", directors="Y"), film("y2", directors="Y")]
    got = analyses.stable_directors(valid(spark, rows)).collect()
    assert [(r.director, r.movie_count, r.rating_stddev) for r in got] == [("X", 3, 1.0)]


def test_genre_pairs_count_a_repeated_genre_once(spark):
    rows = [film("1", genres="B, A, A"), film("2", genres="A")]
    got = [(r.genre_pair, r.pair_count) for r in analyses.genre_pairs(valid(spark, rows)).collect()]
    assert got == [("A + B", 1)]


def test_reports_over_an_empty_catalogue(spark):
    v = valid(spark, [])
    assert analyses.genre_stats(v).count() == 0
    assert analyses.rating_level_share(v).count() == 0
    assert analyses.top_rated(v).count() == 0
    ratio = analyses.valid_ratio(catalogue.clean_movies(raw_frame(spark, []))).first()
    assert (ratio.valid_count, ratio.scored_count, ratio.filtered_pct) == (0, 0, None)
    audit = {r.stage: (r.rows_before, r.rows_after) for r in catalogue.cleaning_audit(raw_frame(spark, [])).collect()}
    assert audit == {"invalid_rows": (0, 0), "outliers": (0, 0), "duplicates": (0, 0), "overall": (0, 0)}


def test_quarantine_reasons_follow_the_stage_order(spark):
    rows = [
        (None,) * 11 + ("f.csv",),
        film(None),
        film("u", score="暂无评分", votes=""),
        film("y", year="1888", score="11"),
        film("s", score="11.5"),
        film("ok"),
        film("ok"),
    ]
    got = sorted((r.movie_id or "-", r.reason) for r in catalogue.quarantine_rejects(raw_frame(spark, rows)).collect())
    assert got == [("-", "empty_row"), ("-", "missing_key"), ("s", "score_out_of_range"),
                   ("u", "unrated"), ("y", "year_out_of_range")]


def test_late_records_and_latest_catalogue(spark):
    day = datetime.timedelta(days=1)
    listing = spark.createDataFrame(
        [("d1.csv", 10, T0 + day), ("d2.csv", 10, T0 + 2 * day), ("d3.csv", 10, T0 + 2 * day)],
        "object_key string, size_bytes long, last_modified timestamp",
    )
    rows = [
        film("1", crawled=T0, source="d1.csv", title="new"),
        film("1", crawled=T0 - 5 * day, source="d2.csv", title="old"),
        film("1", crawled=T0 - 6 * day, source="d3.csv", title="older"),
        film("2", crawled=T0 - 5 * day, source="d2.csv"),
        film("2", crawled=T0, source="d3.csv"),
    ]
    late = sorted((r.movie_id, r.source_file) for r in arrivals.late_records(raw_frame(spark, rows), listing).collect())
    # d2 and d3 arrive together, so neither is earlier than the other.
    assert late == [("1", "d2.csv"), ("1", "d3.csv")]
    latest = {r.movie_id: r.title for r in arrivals.latest_catalogue(raw_frame(spark, rows), listing).collect()}
    assert latest == {"1": "new", "2": "T"}


def test_drops_merge_to_the_one_pass_result_in_any_order(spark, tmp_path):
    day = datetime.timedelta(days=1)
    listing = spark.createDataFrame(
        [(f"d{i}.csv", 1, T0 + i * day) for i in range(4)], "object_key string, size_bytes long, last_modified timestamp"
    )
    rows = [film(str(k % 5), votes=str(100 + k), crawled=T0 + (k % 3) * day, source=f"d{k % 4}.csv",
                 title=f"t{k}") for k in range(40)]
    raw = raw_frame(spark, rows)
    expected = sorted(tuple(r) for r in arrivals.latest_catalogue(raw, listing).collect())
    table = str(tmp_path / "keyed")
    assert arrivals.read_keyed_catalogue(spark, table) is None
    # The last two drops are applied again, which changes nothing.
    for drop in ["d3.csv", "d0.csv", "d2.csv", "d1.csv", "d1.csv", "d0.csv"]:
        arrivals.merge_drops(table, raw.where(f"source_file = '{drop}'"), listing)
    assert sorted(tuple(r) for r in arrivals.read_keyed_catalogue(spark, table).collect()) == expected


def test_bucket_jobs(spark):
    listing = spark.createDataFrame(
        [("a/", 0, T0), ("a/x.csv", 5, T0), ("a/_SUCCESS", 0, T0), ("a/y.csv.crdownload", 7, T0)],
        "object_key string, size_bytes long, last_modified timestamp",
    )
    assert [r.path for r in bucket.list_files(listing).collect()] == ["a/_SUCCESS", "a/x.csv", "a/y.csv.crdownload"]
    assert bucket.global_sum(listing).first().total == 12
    smoke = bucket.smoke_check(spark, bucket.file_inventory(listing)).first()
    assert smoke.total == 15 and smoke.first_files == ["a/_SUCCESS", "a/x.csv", "a/y.csv.crdownload"]
    assert bucket.smoke_check(spark, None).first().first_files == []
    records = raw_frame(spark, [film("1", source="a/x.csv"), film("2", source="b/z.csv")])
    rec = {r.object_key: (r.size_bytes, r.record_count) for r in bucket.drop_reconciliation(listing, records).collect()}
    assert rec == {"a/x.csv": (5, 1), "b/z.csv": (None, 1)}


def test_word_count_ties_and_blank_lines(spark):
    lines = spark.createDataFrame([("b a",), ("a b",), ("   ",), ("",), ("c",)], "value string")
    got = [(r.word, r["count"]) for r in words.word_count(lines, k=2).collect()]
    assert got == [("a", 2), ("b", 2)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_sort_only_top_k(spark):
    raw = raw_frame(spark, [film("1")])
    movies = catalogue.clean_movies(raw)
    v = catalogue.valid_movies(movies)
    for df in [movies, analyses.genre_stats(v), analyses.genre_pairs(v), analyses.director_stats(v)]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "TakeOrderedAndProject" in plan_text(analyses.top_genres(movies))
    assert "TakeOrderedAndProject" in plan_text(analyses.genre_pairs(v))


def test_views_answer_sql(spark):
    rows = [film("1", score="9.0"), film("2", score="5.0", directors="A/B"), film("3", votes="10")]
    catalogue.register_views(spark, catalogue.clean_movies(raw_frame(spark, rows)))
    assert spark.sql("SELECT count(*) FROM movies").first()[0] == 3
    assert spark.sql("SELECT count(*) FROM valid_movies").first()[0] == 2
    assert [r[0] for r in spark.sql("SELECT movie_id FROM high_rate_movies").collect()] == ["1"]
    dirs = spark.sql("SELECT directors_array FROM valid_movies_with_dir WHERE movie_id = '2'").first()[0]
    assert dirs == ["A", "B"]


def test_trim_keys_merges_padded_names(spark):
    rows = [film("1", directors="A, B"), film("2", directors="B")]
    merged = sorted((r.director, r.movie_count) for r in analyses.prolific_directors(valid(spark, rows), trim_keys=True).collect())
    assert merged == [("A", 1), ("B", 2)]


def test_cli_report_runs(spark, capsys, tmp_path):
    import os

    from cinesift.__main__ import main

    main(["report", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "r"), "--director-table", str(tmp_path / "d")])
    out = capsys.readouterr().out
    assert "== genre_stats" in out and "== top_rated_decades" in out
    assert spark.read.parquet(str(tmp_path / "d")).columns == ["director", "movie_count", "avg_rating", "rating_stddev"]


def test_late_records_match_brute_force_with_arrivals_within_days(spark):
    import random

    rng = random.Random(8)
    hour = datetime.timedelta(hours=1)
    # Made-up drop files arriving over three days, several per day, some at the same time.
    arrivals_at = {f"d{i}.csv": T0 + rng.choice([0, 5, 5, 23, 24, 30, 49, 50]) * hour for i in range(12)}
    listing = spark.createDataFrame(
        [(k, 1, v) for k, v in arrivals_at.items()], "object_key string, size_bytes long, last_modified timestamp"
    )
    rows = []
    for _ in range(300):
        film_id = rng.choice(["hot", "hot", "hot", "a", "b", "c"])
        source = rng.choice(list(arrivals_at))
        rows.append(film(film_id, crawled=T0 - rng.randint(0, 200) * hour, source=source))
    raw = raw_frame(spark, rows)
    got = sorted((r.movie_id, r.source_file, r.crawled_at, r.newer_crawled_at)
                 for r in arrivals.late_records(raw, listing).collect())
    expected = []
    for r in rows:
        film_id, crawled, source = r[0], r[10], r[11]
        earlier = [o[10] for o in rows if o[0] == film_id and arrivals_at[o[11]] < arrivals_at[source]]
        if earlier and max(earlier) > crawled:
            expected.append((film_id, source, crawled, max(earlier)))
    assert got == sorted(expected)


def test_crawls_microseconds_apart_are_different_versions(spark):
    from cinesift.plans.catalogue import duplicate_keys
    from cinesift.sources.tables import RAW_COLUMNS

    moments = ["2025-01-01 00:00:00.000100", "2025-01-01 00:00:00.000200", "2025-01-01 00:00:00.000200"]
    rows = spark.createDataFrame([(m,) for m in moments], "at string")
    raw = rows.selectExpr(*["timestamp(at) as crawled_at" if c == "crawled_at" else f"'1' as {c}" for c in RAW_COLUMNS])
    assert [tuple(r) for r in duplicate_keys(raw).collect()] == [("1", 3, 2)]
