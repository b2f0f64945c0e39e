"""Monthly vote gains of made-up crawls."""

from __future__ import annotations

import datetime

import pytest

from cinesift.plans.votes import monthly_vote_gains

SCHEMA = "movie_id string, crawled_at timestamp, rating_count string"


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_votes_are_spread_over_the_months_between_crawls(spark, zone):
    utc = lambda *a: datetime.datetime(*a, tzinfo=datetime.timezone.utc)
    rows = [
        ("a", utc(2025, 1, 31), "100"),
        ("a", utc(2025, 1, 31), "90"),  # the same crawl again, with fewer votes
        ("a", utc(2025, 3, 2), "400人评价"),  # 30 days later: 1 in January, 28 in February, 1 in March
        ("a", utc(2025, 3, 12), "350"),
        ("a", utc(2025, 4, 1), "350"),  # no time of April lies before it
        ("once", utc(2025, 1, 1), "5"),
        ("once", utc(2025, 2, 1), "n/a"),
        (None, utc(2025, 1, 1), "5"),
        ("b", None, "5"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(r[0], str(r[1])): r[2] for r in monthly_vote_gains(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = {("a", "2025-01-01"): 10.0, ("a", "2025-02-01"): 280.0, ("a", "2025-03-01"): -40.0}
    assert got == pytest.approx(expected)
