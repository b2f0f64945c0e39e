"""Column functions against hand-picked edge cases and brute-force Python models."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cinesift.functions import (
    band,
    bucket,
    lenient_double,
    lenient_int,
    round_half_up,
    scrub_double,
    scrub_int,
    split_keep_all,
    split_stripped,
    split_words,
    token_count,
)

# The characters Python's str.split() and str.strip() treat as white space.
PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_class_matches_python(spark):
    chars = [chr(c) for c in range(0, 0x3100)] + [" ", "　"]
    got = one_column(spark, ["a" + ch + "b" for ch in chars], lambda c: F.size(split_words(c)))
    expected = [len(("a" + ch + "b").split()) for ch in chars]
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1994年", 1994), ("(1994)", 1994), ("1994.0", 19940), ("-5", 5), ("1,234", 1234),
        ("12.3万", 123), ("1234人评价", 1234), ("n/a", None), ("", None), ("99999999999", None),
        ("0012", 12), ("２０１９", None), (None, None),
    ],
)
def test_scrub_int(spark, raw, expected):
    assert one_column(spark, [raw], scrub_int) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("8.5分", 8.5), ("8.5/10", 8.51), ("-8.5", 8.5), ("8.", 8.0), (".5", 0.5), ("0", 0.0),
        ("11.5", 11.5), ("8.5.1", None), ("暂无评分", None), ("", None), (".", None), (None, None),
    ],
)
def test_scrub_double(spark, raw, expected):
    assert one_column(spark, [raw], scrub_double) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1994.0", 1994), (" 1994 ", 1994), ("-5", -5), ("1994.7", 1994), ("+7", 7), ("1994.", 1994),
        ("1994年", None), ("(1994)", None), ("1,234", None), ("1e3", None), ("99999999999", None),
        ("", None), (None, None),
    ],
)
def test_lenient_int(spark, raw, expected):
    assert one_column(spark, [raw], lenient_int) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("-8.5", -8.5), (" 8.5 ", 8.5), ("1e3", 1000.0), (".5", 0.5), ("8.", 8.0), ("+2", 2.0),
        ("8.5分", None), ("8.5/10", None), ("Infinity", None), ("NaN", None), ("1d", None),
        ("8.5.1", None), ("", None), (None, None),
    ],
)
def test_lenient_double(spark, raw, expected):
    assert one_column(spark, [raw], lenient_double) == [expected]


def py_strip_split(value):
    if value is None or value in ("", "Unknown"):
        return []
    return [p.strip(PY_WS) for p in re.split("[,/]", value) if p.strip(PY_WS)]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("A / B,C", ["A", "B", "C"]), ("A,,A", ["A", "A"]), ("Unknown", []), ("", []), (None, []),
        ("Unknown,A", ["Unknown", "A"]), (" Unknown", ["Unknown"]), ("　科幻,　剧情", ["科幻", "剧情"]),
        ("Science Fiction / Drama", ["Science Fiction", "Drama"]),
    ],
)
def test_split_stripped_examples(spark, raw, expected):
    assert one_column(spark, [raw], split_stripped) == [expected]


def test_split_stripped_matches_python_model(spark):
    rng = random.Random(7)
    pieces = ["A", "剧情", "x y", "Unknown", ",", "/", " ", "　", "\t", "\xa0", " ", "\n", ""]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    got = one_column(spark, values, split_stripped)
    assert got == [py_strip_split(v) for v in values]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("A, B/C", ["A", " B", "C"]), ("A / B", ["A ", " B"]), ("A/", ["A", ""]),
        ("Unknown", ["Unknown"]), (None, [""]),
    ],
)
def test_split_keep_all(spark, raw, expected):
    assert one_column(spark, [raw], split_keep_all) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [("A,B", 2), ("A, B", 2), ("A,", 2), ("A/B", 1), ("A / B", 1), ("Unknown", 0), ("", 0), (None, 0)],
)
def test_token_count(spark, raw, expected):
    assert one_column(spark, [raw], lambda c: token_count(c, ",")) == [expected]


def test_split_words_keeps_case_and_punctuation(spark):
    got = one_column(spark, ["a  A a.", "   ", "", "\tthe,　The\xa0the"], split_words)
    assert got == [["a", "A", "a."], [], [], ["the,", "The", "the"]]


@pytest.mark.parametrize(
    "score, level",
    [(8.0, "high"), (11.5, "high"), (7.9, "medium"), (6.0, "medium"), (5.9, "low"), (0.0, "low"), (None, "unknown")],
)
def test_band(spark, score, level):
    got = one_column(
        spark, [score], lambda c: band(c, [(8.0, "high"), (6.0, "medium")], "low", "unknown"), "double"
    )
    assert got == [level]


@pytest.mark.parametrize("year, decade", [(1999, 1990), (2000, 2000), (19940, 19940), (None, 0)])
def test_bucket(spark, year, decade):
    assert one_column(spark, [year], lambda c: bucket(c, 10, 0), "int") == [decade]


def test_round_half_up_is_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(3000)]
    pairs += [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (125, 1000), (0, 3), (7, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_up(F.col("n"), F.col("d"), 2)).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
            continue
        exact = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == float(exact), (n, d, value, exact)


@pytest.mark.parametrize("raw, expected", [("8.5/10", 8.5), ("1994.0", 1994.0), ("12.3万", 12.3), ("n/a", None), ("-5", 5.0)])
def test_first_number(spark, raw, expected):
    from cinesift.functions import first_number

    assert one_column(spark, [raw], first_number) == [expected]


def test_exact_mean_and_stddev_match_fractions_on_any_partitioning(spark):
    from fractions import Fraction

    from cinesift.functions import exact_mean, exact_stddev

    rng = random.Random(13)
    values = [round(rng.uniform(0, 10), rng.choice([0, 1, 2])) for _ in range(5000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    known = [Fraction(str(v)) for v in values if v is not None]
    n = len(known)
    mean = sum(known) / n
    variance = (n * sum(v * v for v in known) - sum(known) ** 2) / (n * (n - 1))
    results = set()
    for partitions in (1, 3, 17):
        row = df.repartition(partitions).agg(exact_mean("x").alias("m"), exact_stddev("x").alias("s")).first()
        results.add((row.m, row.s))
    assert len(results) == 1
    m, s = results.pop()
    assert m == float(mean)
    assert abs(s - float(variance) ** 0.5) <= 1e-12 * s


def test_exact_mean_falls_back_for_inexact_values(spark):
    from cinesift.functions import exact_mean, exact_stddev

    df = spark.createDataFrame([(1.0,), (1e15,), (0.1234567,)], "x double")
    row = df.agg(exact_mean("x").alias("m"), exact_stddev("x").alias("s"), F.avg("x"), F.stddev_samp("x")).first()
    assert row.m == row[2] and row.s == row[3]
    empty = spark.createDataFrame([(None,)], "x double").agg(exact_mean("x"), exact_stddev("x")).first()
    assert tuple(empty) == (None, None)


def _random_number_texts(seed: int, count: int = 3000) -> list[str]:
    rng = random.Random(seed)
    parts = ["1", "9", "0", "19", "94", ".", ".", "-", "+", " ", ",", "年", "分", "万", "/", "e", "E", "人评价",
             "n/a", "(", ")", "２", "\t", "9999999999", "x"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(count)]


def _int_or_none(text: str):
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def py_scrub_int(v):
    digits = "".join(ch for ch in v if "0" <= ch <= "9")
    return _int_or_none(digits) if digits else None


def py_scrub_double(v):
    kept = "".join(ch for ch in v if "0" <= ch <= "9" or ch == ".")
    if not any("0" <= ch <= "9" for ch in kept) or kept.count(".") > 1:
        return None
    return float(kept)


def py_lenient_int(v):
    m = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", v)
    return _int_or_none(m.group(1)) if m else None


def py_lenient_double(v):
    m = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", v)
    return float(v.strip(" ")) if m else None


@pytest.mark.parametrize(
    "expr, model",
    [(scrub_int, py_scrub_int), (scrub_double, py_scrub_double), (lenient_int, py_lenient_int),
     (lenient_double, py_lenient_double)],
    ids=["scrub_int", "scrub_double", "lenient_int", "lenient_double"],
)
def test_number_parsers_match_python_models(spark, expr, model):
    values = _random_number_texts(5)
    got = one_column(spark, values, expr)
    expected = [model(v) for v in values]
    bad = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not bad, bad[:5]


def test_split_words_matches_python_split(spark):
    rng = random.Random(17)
    pieces = ["the", "The", "the,", "词", "a.b", '"q"'] + list(PY_WS)
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    got = one_column(spark, values, split_words)
    assert got == [v.split() for v in values]
