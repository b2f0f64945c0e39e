"""Catalogue reports over the cleaned films (M) and the valid films (V).

Every report is a short chain of grouped aggregates. Means are rounded half up from
exact integer sums (see ``cinesift.functions.numbers``), medians are the lower median of
the group, and every ranking ends with an explicit tie-breaker so results do not depend
on partitioning. Top-k reports keep their ``k``; other reports return every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import (
    exact_mean,
    mean_half_up,
    round_half_up,
    split_keep_all,
    stddev_half_up,
)
from cinesift.functions.numbers import SCALE, scaled
from cinesift.operators.aggregates import (
    accuracy_for,
    approx_median,
    distinct_pairs,
    exploded,
    grouped_lower_median,
    lower_median,
    share_of_total,
    top_k,
    top_k_per_group,
    value_counts,
)
from cinesift.operators.profiling import numeric_summary
from cinesift.plans.catalogue import clean_movies, valid_movies
from cinesift.sources.tables import read_raw_catalogue

# Score at or above which a valid film counts as top rated, and how many are kept.
TOP_RATED_MIN_SCORE = 8.5
TOP_RATED_COUNT = 100

# Category labels of the acclaim-versus-popularity comparison: '叫好不叫座' is
# acclaimed but little seen, '叫座不叫好' is popular but poorly rated.
ACCLAIMED = "叫好不叫座"
POPULAR = "叫座不叫好"

# Film origin labels: '中外合拍' co-production, '纯国产' domestic, '纯引进' imported.
# Origin is a substring test for the home country in the unsplit country text.
HOME_COUNTRY = "中国"
CO_PRODUCTION = "中外合拍"
DOMESTIC = "纯国产"
IMPORTED = "纯引进"


# ---------------------------------------------------------------- over M


def decade_avg_rating(movies: DataFrame) -> DataFrame:
    """Unrounded mean score per known decade (> 0); zero scores count, NULL do not."""
    return (
        movies.where(F.col("decade") > 0)
        .groupBy("decade")
        .agg(exact_mean("rating_score").alias("avg_score"))
        .orderBy("decade")
    )


def rating_level_counts(movies: DataFrame) -> DataFrame:
    """Films per score band."""
    return value_counts(movies, "rating_level").orderBy("rating_level")


def genre_occurrences(films: DataFrame, *keep: str) -> DataFrame:
    """One row per genre of each film (repeats within a film count twice)."""
    return exploded(films, "genres_array", "genre", *keep)


def top_genres(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent genres; ties go to the genre first in binary order."""
    counts = value_counts(genre_occurrences(movies), "genre")
    return top_k(counts, k, [F.col("movie_count").desc(), F.col("genre").asc()])


def numeric_profile(movies: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of year, score and votes."""
    return numeric_summary(movies, ["year", "rating_score", "rating_count"])


def valid_ratio(movies: DataFrame, min_votes: int = 100) -> DataFrame:
    """Share of scored films that the valid-film filter rejects, in percent (1 decimal)."""
    valid = (
        F.col("rating_score").isNotNull()
        & (F.col("rating_score") > 0)
        & F.col("rating_count").isNotNull()
        & (F.col("rating_count") >= min_votes)
    )
    counts = movies.agg(
        F.count_if(valid).alias("valid_count"),
        F.count_if(F.col("rating_score").isNotNull()).alias("scored_count"),
    )
    return counts.select(
        F.col("valid_count").cast("long"),
        F.col("scored_count").cast("long"),
        round_half_up(
            (F.col("scored_count") - F.col("valid_count")) * F.lit(100), F.col("scored_count"), 1
        ).alias("filtered_pct"),
    )


# ---------------------------------------------------------------- over V


def rating_level_share(valid: DataFrame) -> DataFrame:
    """Films per score band and their percentage of all valid films (2 decimals)."""
    counts = value_counts(valid, "rating_level")
    order = F.when(F.col("rating_level") == "high", 0).when(F.col("rating_level") == "medium", 1).otherwise(2)
    return share_of_total(counts, "movie_count", "percentage", 2).orderBy(order, "rating_level")


def top_rated(valid: DataFrame, min_score: float = TOP_RATED_MIN_SCORE, k: int = TOP_RATED_COUNT) -> DataFrame:
    """The ``k`` best valid films scoring at least ``min_score`` (the set called H).

    Ordered by score, then votes (both descending), then ``movie_id``.
    """
    best = top_k(
        valid.where(F.col("rating_score") >= min_score),
        k,
        [F.col("rating_score").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()],
    )
    return best.select(
        "movie_id", "title", "year", "rating_score", "rating_count",
        "genres", "countries", "decade", "genres_array",
    )


def top_rated_genres(high: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent genres among the top-rated films."""
    return top_genres(high, k)


def country_pieces(films: DataFrame, *keep: str) -> DataFrame:
    """One row per comma-separated piece of a film's country text; ``Unknown`` skipped."""
    return films.where(F.col("countries") != F.lit("Unknown")).select(
        *keep, F.explode(F.split("countries", ",")).alias("piece")
    )


def top_rated_countries(high: DataFrame, k: int = 10, trim_keys: bool = False) -> DataFrame:
    """The ``k`` most frequent country pieces among the top-rated films.

    Groups are the untrimmed pieces, labelled trimmed of spaces, so ``' 美国'`` and
    ``'美国'`` are two rows with one label; ``trim_keys=True`` merges them instead.
    """
    pieces = country_pieces(high)
    if trim_keys:
        pieces = pieces.select(F.trim("piece").alias("piece"))
    counts = value_counts(pieces, "piece")
    best = top_k(counts, k, [F.col("movie_count").desc(), F.col("piece").asc()])
    return best.select(F.trim("piece").alias("country"), "movie_count")


def top_rated_decades(high: DataFrame) -> DataFrame:
    """Top-rated films per known decade."""
    return value_counts(high.where(F.col("decade") > 0), "decade").orderBy("decade")


def most_rated(valid: DataFrame, k: int = 50) -> DataFrame:
    """Score and votes of the ``k`` most-voted films (ties: smaller ``movie_id``)."""
    best = top_k(valid, k, [F.col("rating_count").desc(), F.col("movie_id").asc()])
    return best.select("rating_score", "rating_count")


def yearly_trend(valid: DataFrame, first_year: int = 2000, last_year: int = 2020) -> DataFrame:
    """Per year in range: films, mean score (2 decimals) and total votes."""
    return (
        valid.where(F.col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("total_movies"),
            mean_half_up("rating_score", 2).alias("avg_rating"),
            F.sum(F.col("rating_count").cast("long")).alias("total_ratings"),
        )
        .orderBy("year")
    )


def acclaim_vs_popularity(
    valid: DataFrame,
    first_year: int = 2014,
    last_year: int = 2023,
    high: float = 8.5,
    low: float = 6.0,
    rank_error: float | None = None,
) -> DataFrame:
    """Acclaimed-but-little-seen versus popular-but-poorly-rated films of recent years.

    Each film is compared with the lower median vote count of its year: acclaimed is
    score >= ``high`` with fewer votes, popular is score < ``low`` with more votes; a
    film at the median is neither. Always two rows, even when a category is empty.
    The exact yearly medians use ``grouped_lower_median``, whose per-task state stays
    bounded even when one year holds most films; with ``rank_error`` they come from
    bounded sketches instead.
    """
    recent = valid.where(F.col("year").between(first_year, last_year))
    # One row per year of a fixed range: broadcasts are bounded by the range length.
    if rank_error:
        medians = recent.groupBy("year").agg(
            approx_median("rating_count", accuracy_for(rank_error)).cast("long").alias("median_votes")
        )
    else:
        medians = grouped_lower_median(recent, ["year"], "rating_count", "median_votes", small_groups=True)
    films = recent.join(F.broadcast(medians), "year")
    acclaimed = (F.col("rating_score") >= high) & (F.col("rating_count") < F.col("median_votes"))
    popular = (F.col("rating_score") < low) & (F.col("rating_count") > F.col("median_votes"))

    def stats(cond: Column, prefix: str) -> list[Column]:
        return [
            F.count_if(cond).alias(f"{prefix}_n"),
            F.sum(F.when(cond, scaled("rating_score"))).alias(f"{prefix}_scores"),
            F.sum(F.when(cond, F.col("rating_count").cast("long"))).alias(f"{prefix}_votes"),
        ]

    sums = films.agg(*stats(acclaimed, "a"), *stats(popular, "p"))

    def row(label: str, prefix: str) -> Column:
        n = F.col(f"{prefix}_n")
        return F.struct(
            F.lit(label).alias("category"),
            n.cast("long").alias("movie_count"),
            round_half_up(F.col(f"{prefix}_scores"), n * F.lit(SCALE), 2).alias("avg_rating"),
            round_half_up(F.col(f"{prefix}_votes"), n, 0).alias("avg_rating_count"),
        )

    return sums.select(F.explode(F.array(row(ACCLAIMED, "a"), row(POPULAR, "p"))).alias("r")).select("r.*")


def genre_stats(valid: DataFrame, rank_error: float | None = None) -> DataFrame:
    """Per genre: films, mean score and median score, both rounded half up to 2 decimals.

    Each genre occurrence counts, repeats within a film twice. The median is the lower
    median; with ``rank_error`` it comes from a bounded sketch.
    """
    median = approx_median("rating_score", accuracy_for(rank_error)) if rank_error else lower_median("rating_score")
    return (
        genre_occurrences(valid, "rating_score")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            mean_half_up("rating_score", 2).alias("avg_rating"),
            F.round(median, 2).alias("median_rating"),
        )
        .orderBy(F.col("movie_count").desc(), "genre")
    )


def top_genres_per_decade(valid: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent genres of each known decade; the cut at ``k`` is strict."""
    counts = (
        genre_occurrences(valid.where(F.col("decade") > 0), "decade")
        .groupBy("decade", "genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    best = top_k_per_group(counts, ["decade"], k, [F.col("movie_count").desc(), F.col("genre").asc()])
    return best.orderBy("decade", F.col("movie_count").desc(), "genre")


def genre_pairs(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` genre pairs found together in the most films, labelled ``a + b`` (a < b)."""
    pairs = valid.select(F.explode(distinct_pairs("genres_array")).alias("genre_pair"))
    counts = pairs.groupBy("genre_pair").agg(F.count(F.lit(1)).alias("pair_count"))
    return top_k(counts, k, [F.col("pair_count").desc(), F.col("genre_pair").asc()])


def country_stats(valid: DataFrame, min_movies: int = 10) -> DataFrame:
    """Per country (pieces trimmed of spaces): films and mean score, if >= ``min_movies``."""
    return (
        country_pieces(valid, "rating_score")
        .select(F.trim("piece").alias("country"), "rating_score")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("movie_count"), mean_half_up("rating_score", 2).alias("avg_rating"))
        .where(F.col("movie_count") >= min_movies)
        .orderBy(F.col("movie_count").desc(), "country")
    )


def coproduction(valid: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Domestic, imported and co-produced films: count and mean score.

    On the unsplit country text: home and a comma is a co-production, home without a
    comma domestic, neither imported; a comma without home (foreign co-production) and
    ``Unknown`` are left out.
    """
    text = F.col("countries")
    has_home = text.contains(home)
    has_comma = text.contains(",")
    film_type = (
        F.when(has_home & has_comma, CO_PRODUCTION)
        .when(has_home, DOMESTIC)
        .when(~has_comma, IMPORTED)
    )
    return (
        valid.where(text != F.lit("Unknown"))
        .select(film_type.alias("film_type"), "rating_score")
        .where(F.col("film_type").isNotNull())
        .groupBy("film_type")
        .agg(F.count(F.lit(1)).alias("movie_count"), mean_half_up("rating_score", 2).alias("avg_rating"))
    )


def director_pieces(valid: DataFrame, trim_keys: bool = False) -> DataFrame:
    """One row per director piece of each film (untrimmed unless ``trim_keys``), with its score."""
    piece = F.explode(split_keep_all("directors"))
    rows = valid.select(piece.alias("piece"), "rating_score")
    return rows.select(F.trim("piece").alias("piece"), "rating_score") if trim_keys else rows


def _director_groups(valid: DataFrame, trim_keys: bool = False) -> DataFrame:
    return director_pieces(valid, trim_keys).groupBy("piece").agg(
        F.count(F.lit(1)).alias("movie_count"),
        mean_half_up("rating_score", 2).alias("avg_rating"),
        stddev_half_up("rating_score", 2).alias("rating_stddev"),
    )


def prolific_directors(valid: DataFrame, k: int = 20, trim_keys: bool = False) -> DataFrame:
    """The ``k`` directors (untrimmed pieces, labelled trimmed) with the most valid films.

    ``' X'`` and ``'X'`` are separate groups with one label; ``trim_keys=True`` merges them.
    """
    best = top_k(_director_groups(valid, trim_keys), k, [F.col("movie_count").desc(), F.col("piece").asc()])
    return best.select(F.trim("piece").alias("director"), "movie_count", "avg_rating")


def best_directors(valid: DataFrame, min_movies: int = 5, k: int = 20, trim_keys: bool = False) -> DataFrame:
    """The ``k`` directors with at least ``min_movies`` films and the best rounded mean."""
    groups = _director_groups(valid, trim_keys).where(F.col("movie_count") >= min_movies)
    best = top_k(groups, k, [F.col("avg_rating").desc(), F.col("piece").asc()])
    return best.select(F.trim("piece").alias("director"), "movie_count", "avg_rating")


def stable_directors(valid: DataFrame, min_movies: int = 3, k: int = 20, trim_keys: bool = False) -> DataFrame:
    """The ``k`` directors with at least ``min_movies`` films whose scores vary least."""
    groups = _director_groups(valid, trim_keys).where(F.col("movie_count") >= min_movies)
    best = top_k(groups, k, [F.col("rating_stddev").asc(), F.col("piece").asc()])
    return best.select(F.trim("piece").alias("director"), "movie_count", "avg_rating", "rating_stddev")


def director_stats(valid: DataFrame) -> DataFrame:
    """Every director (names trimmed of spaces): films, mean score and score spread."""
    return (
        director_pieces(valid, trim_keys=True)
        .select(F.col("piece").alias("director"), "rating_score")
        .groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            mean_half_up("rating_score", 2).alias("avg_rating"),
            stddev_half_up("rating_score", 2).alias("rating_stddev"),
        )
    )


def write_director_table(directors: DataFrame, path: str) -> None:
    """Write the director table as Parquet to a new folder."""
    directors.write.parquet(path)


# ---------------------------------------------------------------- entry points by folder


def _over_movies(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(clean_movies(read_raw_catalogue(spark, data_dir)))

    run.__name__ = f"{fn.__name__}_from_dir"
    run.__doc__ = f"{fn.__doc__.splitlines()[0].rstrip('.')} (cleaned films of ``data_dir``)."
    return run


def _over_valid(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(valid_movies(clean_movies(read_raw_catalogue(spark, data_dir))))

    run.__name__ = f"{fn.__name__}_from_dir"
    run.__doc__ = f"{fn.__doc__.splitlines()[0].rstrip('.')} (valid films of ``data_dir``)."
    return run


def _over_top_rated(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(top_rated(valid_movies(clean_movies(read_raw_catalogue(spark, data_dir)))))

    run.__name__ = f"{fn.__name__}_from_dir"
    run.__doc__ = f"{fn.__doc__.splitlines()[0].rstrip('.')} (top-rated films of ``data_dir``)."
    return run


def _genre_stats_approx(valid: DataFrame) -> DataFrame:
    """Per genre: films, mean score and a sketch median within 0.0001 * n positions."""
    return genre_stats(valid, rank_error=0.0001)


def _acclaim_vs_popularity_approx(valid: DataFrame) -> DataFrame:
    """Acclaimed versus popular films with sketch medians within 0.0001 * n positions."""
    return acclaim_vs_popularity(valid, rank_error=0.0001)


decade_avg_rating_from_dir = _over_movies(decade_avg_rating)
rating_level_counts_from_dir = _over_movies(rating_level_counts)
top_genres_from_dir = _over_movies(top_genres)
numeric_summary_from_dir = _over_movies(numeric_profile)
valid_ratio_from_dir = _over_movies(valid_ratio)
rating_level_share_from_dir = _over_valid(rating_level_share)
top_rated_from_dir = _over_valid(top_rated)
most_rated_from_dir = _over_valid(most_rated)
yearly_trend_from_dir = _over_valid(yearly_trend)
acclaim_vs_popularity_from_dir = _over_valid(acclaim_vs_popularity)
acclaim_vs_popularity_approx_from_dir = _over_valid(_acclaim_vs_popularity_approx)
genre_stats_from_dir = _over_valid(genre_stats)
genre_stats_approx_from_dir = _over_valid(_genre_stats_approx)
top_genres_per_decade_from_dir = _over_valid(top_genres_per_decade)
genre_pairs_from_dir = _over_valid(genre_pairs)
country_stats_from_dir = _over_valid(country_stats)
coproduction_from_dir = _over_valid(coproduction)
prolific_directors_from_dir = _over_valid(prolific_directors)
best_directors_from_dir = _over_valid(best_directors)
stable_directors_from_dir = _over_valid(stable_directors)
director_stats_from_dir = _over_valid(director_stats)
top_rated_genres_from_dir = _over_top_rated(top_rated_genres)
top_rated_countries_from_dir = _over_top_rated(top_rated_countries)
top_rated_decades_from_dir = _over_top_rated(top_rated_decades)
