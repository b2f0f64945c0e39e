"""Films that the catalogue holds under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.text import UNICODE_WHITESPACE, strip_unicode
from cinesift.operators.components import connected_components
from cinesift.plans.catalogue import clean_movies
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_raw_catalogue


def folded(text: Column | str) -> Column:
    """``text`` in lower case, without any white space."""
    return F.lower(F.regexp_replace(text, UNICODE_WHITESPACE, ""))


def same_film_groups(movies: DataFrame) -> DataFrame:
    """Groups of cleaned films that are the same film: ``movie_id``, ``group_id``, ``group_size``.

    Two films are linked if their ids differ only in surrounding white space and leading
    zeros, or if title, year and one director agree, case and white space aside. Links
    chain; ``group_id`` is the smallest id of the group. Films without a link are left out.

    Films with a common key are linked to the smallest id that has it, so that a key shared
    by very many films gives one link a film.
    """
    plain_id = F.regexp_replace(strip_unicode("movie_id"), "^0+", "")
    directors = F.array_distinct(F.split(folded("directors"), "[,/]"))
    named = F.filter(directors, lambda d: ~d.isin("", "unknown"))
    title = F.when(folded("title") != "", folded("title"))
    by_film = F.transform(
        F.when(title.isNotNull() & F.col("year").isNotNull(), named), lambda d: F.struct(title.alias("name"), "year", d.alias("director"))
    )
    by_id = F.array(F.struct(plain_id.alias("name"), F.lit(None).cast("int").alias("year"), F.lit("").alias("director")))
    keys = F.concat(F.when(plain_id != "", by_id).otherwise(F.slice(by_id, 1, 0)), F.coalesce(by_film, F.slice(by_id, 1, 0)))
    keyed = staged(movies.select("movie_id", F.explode(keys).alias("key")), "same-film-keys")
    lowest = keyed.groupBy("key").agg(F.min("movie_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keyed.join(lowest, "key").select(F.col("movie_id").alias("a"), F.col("low").alias("b"))
    groups = staged(connected_components(links), "same-film-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("id").alias("movie_id"), F.col("component").alias("group_id"), "group_size")


def same_film_groups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal films in the cleaned catalogue of ``data_dir``."""
    return same_film_groups(clean_movies(read_raw_catalogue(spark, data_dir)))
