"""Votes that films gain month by month, from their repeated crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.functions import scrub_int
from cinesift.sources.tables import read_table

DAY = 86_400_000_000  # microseconds


def utc_month(at: Column) -> Column:
    """First day of the UTC month that holds ``at``, microseconds since 1970."""
    return F.trunc(F.date_from_unix_date(((at - F.pmod(at, F.lit(DAY))) / DAY).cast("int")), "MM")


def monthly_vote_gains(records: DataFrame) -> DataFrame:
    """Votes gained per film and calendar month: ``movie_id``, ``month``, ``votes_gained``.

    Votes change evenly between two crawls, so a month without a crawl gets its share of the
    change around it. Months count from a film's first crawl to its last one; films crawled
    once have no rows. Of rows for one crawl, the most votes count. Needs an id, a crawl time
    and a usable vote count; other rows are left out.

    Only the first and last crawl of each month matter, so a film crawled all the time is
    reduced before the shuffle, and a window holds a film's months, not its crawls.
    """
    crawls = (
        records.where("movie_id IS NOT NULL AND crawled_at IS NOT NULL")
        .select("movie_id", F.unix_micros("crawled_at").alias("at"), scrub_int("rating_count").cast("long").alias("votes"))
        .where("votes IS NOT NULL")
    )
    months = crawls.groupBy("movie_id", utc_month(F.col("at")).alias("month")).agg(
        F.min(F.struct("at", (-F.col("votes")).alias("minus_votes"))).alias("first"), F.max(F.struct("at", "votes")).alias("last")
    )
    first = F.struct(F.col("first.at").alias("at"), (-F.col("first.minus_votes")).alias("votes"))
    ordered = Window.partitionBy("movie_id").orderBy("month")
    months = months.select("movie_id", first.alias("first"), "last", F.lag("last").over(ordered).alias("before"))
    spans = months.selectExpr("movie_id", "before AS start", "first AS end").union(months.select("movie_id", "first", "last"))

    # Each span is cut where months begin; pieces without any length drop out.
    month = F.explode(F.sequence(utc_month(F.col("start.at")), utc_month(F.col("end.at")), F.expr("interval 1 month")))
    begins = F.unix_date("month").cast("long") * DAY
    ends = F.unix_date(F.add_months("month", 1)).cast("long") * DAY
    length = F.least(F.col("end.at"), ends) - F.greatest(F.col("start.at"), begins)
    share = length / (F.col("end.at") - F.col("start.at"))
    return (
        spans.where("start.at < end.at")
        .select("movie_id", "start", "end", month.alias("month"))
        .where(length > 0)
        .groupBy("movie_id", "month")
        .agg(F.sum((F.col("end.votes") - F.col("start.votes")) * share).alias("votes_gained"))
    )


def monthly_vote_gains_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vote gains of every film in ``movie_records`` of ``data_dir``."""
    return monthly_vote_gains(read_table(spark, data_dir, "movie_records"))
