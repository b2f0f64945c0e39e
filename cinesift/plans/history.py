"""Score history: from when until when each score of a film held, over its repeated crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.functions import scrub_double, scrub_int
from cinesift.plans.catalogue import SCORE_RANGE
from cinesift.sources.tables import read_table


def rating_history(records: DataFrame) -> DataFrame:
    """One row per unbroken run of a film's crawls with equal scores.

    Reads rows with an id, a crawl time and a plausible score; of rows for one crawl, the one
    with the most votes counts, then the higher score. Returns ``movie_id``, ``valid_from``,
    ``valid_to`` (start of the film's next period, NULL for the latest), ``rating_score``,
    ``crawls`` and ``max_votes``.

    A popular film can hold a large share of all rows, so no window spans all of its crawls:
    changes are counted within each day, then over the film's days.
    """
    crawls = (
        records.where("movie_id IS NOT NULL AND crawled_at IS NOT NULL")
        .select(
            "movie_id",
            F.to_date("crawled_at").alias("day"),
            "crawled_at",
            F.struct(scrub_int("rating_count").alias("votes"), scrub_double("rating_score").alias("score")).alias("rating"),
        )
        .where(F.col("rating.score").between(*SCORE_RANGE))
        .groupBy("movie_id", "day", "crawled_at")
        .agg(F.max("rating").alias("rating"))
        .select("movie_id", "day", "crawled_at", "rating.votes", "rating.score")
    )
    within_day = Window.partitionBy("movie_id", "day").orderBy("crawled_at")
    changed = F.coalesce(F.col("score") != F.col("before"), F.lit(False)).cast("long")
    crawls = crawls.withColumn("before", F.lag("score").over(within_day)).withColumn("step", F.sum(changed).over(within_day))

    over_days = Window.partitionBy("movie_id").orderBy("day")
    starts_anew = F.coalesce(F.col("first") != F.lag("last").over(over_days), F.lit(True)).cast("long")
    days = (
        crawls.groupBy("movie_id", "day")
        .agg(F.min_by("score", "crawled_at").alias("first"), F.max_by("score", "crawled_at").alias("last"), F.max("step").alias("steps"))
        .withColumn("added", starts_anew + F.lag("steps", 1, 0).over(over_days))
        .select("movie_id", "day", F.sum("added").over(over_days).alias("offset"))
    )
    periods = (
        crawls.join(days, ["movie_id", "day"])
        .groupBy("movie_id", (F.col("offset") + F.col("step")).alias("period"))
        .agg(
            F.min("crawled_at").alias("valid_from"),
            F.first("score").alias("rating_score"),
            F.count(F.lit(1)).alias("crawls"),
            F.max("votes").alias("max_votes"),
        )
    )
    following = periods.select("movie_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["movie_id", "period"], "left").select(
        "movie_id", "valid_from", "valid_to", "rating_score", "crawls", "max_votes"
    )


def rating_history_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score history of every film in ``movie_records`` of ``data_dir``."""
    return rating_history(read_table(spark, data_dir, "movie_records"))
