"""Generic operators on small hand-built tables, with brute-force Python models."""

from __future__ import annotations

import datetime
import itertools
import math
import random

from pyspark.sql import functions as F

from cinesift.operators.aggregates import (
    approx_median,
    distinct_pairs,
    lower_median,
    top_k_per_group,
    total,
)
from cinesift.operators.cleaning import (
    drop_all_null,
    fill_constants,
    fill_median,
    first_per_key,
    keep_in_range,
)
from cinesift.operators.profiling import null_profile, numeric_summary

T0 = datetime.datetime(2025, 1, 1)


def survivor_model(rows):
    """Brute force: sort each key's rows by (votes desc, time desc, other columns asc)."""

    def key(r):
        _, votes, crawled, title = r
        return (
            votes is None, -(votes or 0),
            crawled is None, -(crawled - T0).total_seconds() if crawled else 0,
            title is not None, title or "",
        )

    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


def test_first_per_key_matches_brute_force_on_a_hot_key(spark):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        # A third of the rows belong to one hot key.
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 300)}"
        votes = rng.choice([None, rng.randint(0, 50)])
        crawled = rng.choice([None, T0 + datetime.timedelta(days=rng.randint(0, 20))])
        title = rng.choice([None, "a", "b", "B", "é"])
        rows.append((key, votes, crawled, title))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "id string, votes int, crawled timestamp, title string")
    rank = [F.col("votes").desc_nulls_last(), F.col("crawled").desc_nulls_last()]
    expected = survivor_model(rows)
    for partitions in (1, 7, 32):
        got = first_per_key(df.repartition(partitions), ["id"], rank).orderBy("id").collect()
        assert [tuple(r) for r in got] == expected


def test_first_per_key_combines_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1, "x")], "id string, votes int, t string")
    best = first_per_key(df, ["id"], [F.col("votes").desc_nulls_last()])
    plan = best._jdf.queryExecution().executedPlan().toString()
    # A group limit runs on each map task, below the exchange on the key.
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_drop_all_null_and_fill_constants(spark):
    df = spark.createDataFrame(
        [(None, None, "f"), ("", None, "f"), (None, "x", "f")], "a string, b string, file string"
    )
    kept = drop_all_null(df, ["a", "b"]).collect()
    assert [tuple(r) for r in kept] == [("", None, "f"), (None, "x", "f")]
    filled = fill_constants(df, {"a": "Unknown", "absent": "z"}).collect()
    assert [r.a for r in filled] == ["Unknown", "", "Unknown"]


def test_keep_in_range_lets_null_through(spark):
    df = spark.createDataFrame([(1899,), (1900,), (2026,), (2027,), (None,)], "y int")
    got = [r.y for r in keep_in_range(df, {"y": (1900, 2026)}).collect()]
    assert got == [1900, 2026, None]


def lower_median_model(values):
    values = sorted(v for v in values if v is not None)
    return values[math.ceil(len(values) / 2) - 1] if values else None


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 9), rng.choice([None, rng.randint(0, 30)])) for _ in range(3000)]
    rows += [(99, 1), (99, 2), (99, 3), (99, 4), (98, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(lower_median("v").alias("m")).collect()}
    for g in {r[0] for r in rows}:
        expected = lower_median_model([v for k, v in rows if k == g])
        assert (got[g] if got[g] is None else int(got[g])) == expected
    assert got[99] == 2


def test_approx_median_stays_within_its_rank_error(spark):
    rng = random.Random(9)
    values = [rng.randint(0, 10**6) for _ in range(50000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    (m,) = df.agg(approx_median("v", 1000)).first()
    ordered = sorted(values)
    first = ordered.index(m) + 1
    last = len(ordered) - ordered[::-1].index(m)
    target = math.ceil(len(values) / 2)
    distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
    assert distance <= 0.001 * len(values)


def test_fill_median_fills_only_nulls(spark):
    df = spark.createDataFrame([(1990,), (2000,), (2010,), (2020,), (None,)], "y int")
    assert [r.y for r in fill_median(df, "y").collect()] == [1990, 2000, 2010, 2020, 2000]
    empty = spark.createDataFrame([(None,), (None,)], "y int")
    assert [r.y for r in fill_median(empty, "y").collect()] == [None, None]


def test_distinct_pairs_matches_brute_force(spark):
    rng = random.Random(2)
    arrays = [[rng.choice("ABCDEé") for _ in range(rng.randint(0, 6))] for _ in range(500)]
    arrays += [["B", "A", "A"], ["A"], []]
    df = spark.createDataFrame([(a,) for a in arrays], "a array<string>")
    got = [sorted(r[0]) for r in df.select(distinct_pairs("a")).collect()]
    expected = [sorted(f"{x} + {y}" for x, y in itertools.combinations(sorted(set(a)), 2)) for a in arrays]
    assert got == expected
    assert got[-3] == ["A + B"] and got[-2] == [] and got[-1] == []


def test_top_k_per_group_cuts_ties_strictly(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (1, "c", 5), (1, "d", 5), (2, "x", 1)], "g int, item string, n long"
    )
    got = top_k_per_group(df, ["g"], 3, [F.col("n").desc(), F.col("item").asc()]).orderBy("g", "item").collect()
    assert [(r.g, r.item) for r in got] == [(1, "a"), (1, "b"), (1, "c"), (2, "x")]


def test_null_profile_and_numeric_summary(spark):
    df = spark.createDataFrame([(1, None, ""), (2, 3.0, None), (None, 5.0, "x")], "a int, b double, c string")
    profile = {r.column_name: (r.null_count, r.null_ratio) for r in null_profile(df).collect()}
    assert profile == {"a": (1, 1 / 3), "b": (1, 1 / 3), "c": (1, 1 / 3)}
    assert null_profile(df.where("false")).count() == 0
    summary = {r.column_name: r for r in numeric_summary(df, ["a", "b"]).collect()}
    assert summary["a"]["count"] == 2 and summary["a"]["mean"] == 1.5 and summary["b"]["max"] == 5.0
    single = numeric_summary(df.where("a = 1"), ["a"]).first()
    assert single["stddev"] is None


def test_total_of_empty_table_is_zero(spark):
    df = spark.createDataFrame([], "n long")
    assert total(df, "n").first()[0] == 0


def test_grouped_lower_median_matches_brute_force_with_a_hot_group(spark):
    from cinesift.operators.aggregates import grouped_lower_median

    rng = random.Random(21)
    rows = []
    for i in range(6000):
        # A third of the rows belong to one hot group; values are heavy-tailed.
        g = 0 if i % 3 == 0 else rng.randint(1, 8)
        v = rng.choice([None, int(rng.paretovariate(1.2) * 50), rng.randint(0, 10**7)])
        rows.append((g, v))
    rows += [(50, 7), (51, 1), (51, 2), (52, None)]
    df = spark.createDataFrame(rows, "g int, v long")
    for bits in (2, 12):
        got = {r.g: r.median for r in grouped_lower_median(df, ["g"], "v", bucket_bits=bits).collect()}
        expected = {}
        for g in {r[0] for r in rows}:
            m = lower_median_model([v for k, v in rows if k == g])
            if m is not None:
                expected[g] = m
        assert got == expected
