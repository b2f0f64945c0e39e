"""Cleaning the raw film catalogue into one typed row per film.

Raw rows come from crawler drop files: every field is text, ids are never normalised
(``' 1'``, ``'01'`` and ``'1'`` are three films), numbers carry units, and popular films
are crawled again and again. The cleaning order matters and is fixed here:

1. drop rows whose catalogue fields are all NULL;
2. drop rows without a ``movie_id``;
3. scrub ``year``, ``rating_count``, ``collect_count`` to ints and ``rating_score`` to a double;
4. fill missing list fields with ``Unknown`` and a missing summary with ``''``;
5. fill missing years with the lower median year of the rows at this point;
6. drop rows with neither a score nor a vote count;
7. drop implausible years (outside 1900-2026) and scores (outside 0-10), NULL passes;
8. keep one row per ``movie_id``: most votes, then latest crawl, then smallest row;
9. derive ``genres_array``, ``genres_count``, ``countries_count``, ``rating_level``, ``decade``.

Each step is also exposed on its own, together with the per-row rejects, the stage
audit, the null profile and a duplicate-key report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import (
    band,
    bucket,
    first_number,
    scrub_double,
    scrub_int,
    split_keep_all,
    split_stripped,
    token_count,
)
from cinesift.operators.aggregates import accuracy_for, approx_median, lower_median
from cinesift.operators.cleaning import (
    drop_all_null,
    fill_constants,
    first_per_key,
    in_range,
    keep_in_range,
    median_value,
    require,
)
from cinesift.operators.profiling import null_profile
from cinesift.sources.tables import RAW_COLUMNS, read_raw_catalogue

# Fields whose all-NULL marks an empty record: every raw column but the drop file name.
RECORD_FIELDS = tuple(c for c in RAW_COLUMNS if c != "source_file")

# Missing list fields and summaries are filled with these constants.
FILL_VALUES = {"genres": "Unknown", "countries": "Unknown", "directors": "Unknown", "summary": ""}

# Plausible ranges, inclusive; NULL always passes.
YEAR_RANGE = (1900, 2026)
SCORE_RANGE = (0.0, 10.0)
VOTES_RANGE = (0, None)

# Score bands: at least 8.0 is high, at least 6.0 medium, below that low.
RATING_LEVELS = [(8.0, "high"), (6.0, "medium")]

# Films with fewer votes than this are too thinly rated for the analyses.
MIN_VALID_VOTES = 100


# ---------------------------------------------------------------- cleaning steps


def drop_empty_rows(raw: DataFrame) -> DataFrame:
    """Drop rows whose record fields (all but ``source_file``) are all NULL."""
    return drop_all_null(raw, RECORD_FIELDS)


def require_key(df: DataFrame) -> DataFrame:
    """Keep rows that carry a ``movie_id``; ids are compared as stored, never trimmed."""
    return require(df, "movie_id")


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that are neither empty nor missing their key (steps 1-2).

    ``movie_id`` is one of the record fields, so a row that has one is never empty:
    requiring the key alone gives the same rows, and lets Spark read only ``movie_id``
    (plus what the caller needs) instead of every field for the emptiness test.
    """
    return require_key(raw)


def scrub_types(df: DataFrame, number_mode: str = "scrub") -> DataFrame:
    """Step 3: numeric fields scrubbed to ``int`` / ``double``; failures become NULL.

    ``number_mode="scrub"`` deletes every character that cannot belong to a number
    (``'8.5/10'`` -> 8.51, ``'1994.0'`` -> 19940); ``"first_number"`` reads the first number
    in the text instead (``'8.5/10'`` -> 8.5, ``'1994.0'`` -> 1994), which suits sources
    whose units follow the number.
    """
    if number_mode == "first_number":
        def as_int(c):
            return first_number(c).try_cast("long").try_cast("int")

        return df.withColumns(
            {
                "year": as_int("year"),
                "rating_score": first_number("rating_score"),
                "rating_count": as_int("rating_count"),
                "collect_count": as_int("collect_count"),
            }
        )
    if number_mode != "scrub":
        raise ValueError(f"unknown number_mode {number_mode!r}")
    return df.withColumns(
        {
            "year": scrub_int("year"),
            "rating_score": scrub_double("rating_score"),
            "rating_count": scrub_int("rating_count"),
            "collect_count": scrub_int("collect_count"),
        }
    )


def fill_list_fields(df: DataFrame) -> DataFrame:
    """Step 4: missing genres, countries and directors become ``Unknown``, summary ``''``."""
    return fill_constants(df, FILL_VALUES)


def impute_year(df: DataFrame, accuracy: int | None = None, median_year: Column | None = None) -> DataFrame:
    """Step 5: fill missing years with the lower median year of ``df``'s rows.

    ``median_year`` supplies the value when it is already known (a job computing it once
    for several outputs); otherwise it is a scalar subquery over ``df``.
    """
    median = median_year if median_year is not None else median_value(df, "year", accuracy)
    return df.withColumn("year", F.coalesce(F.col("year"), median))


def drop_unrated(df: DataFrame) -> DataFrame:
    """Step 6: drop rows whose score and vote count are both NULL (one NULL is fine)."""
    return drop_all_null(df, ["rating_score", "rating_count"])


def plausible(df: DataFrame) -> DataFrame:
    """Step 7: keep plausible years, scores and vote counts; NULL passes."""
    return keep_in_range(
        df, {"year": YEAR_RANGE, "rating_score": SCORE_RANGE, "rating_count": VOTES_RANGE}
    )


def survivor_rank():
    """Ranking of duplicate rows of one film: most votes first, then the latest crawl."""
    return [F.col("rating_count").desc_nulls_last(), F.col("crawled_at").desc_nulls_last()]


def dedup_films(df: DataFrame) -> DataFrame:
    """Step 8: one row per ``movie_id`` (see ``first_per_key`` for the tie rules)."""
    return first_per_key(df, ["movie_id"], survivor_rank())


def add_features(df: DataFrame) -> DataFrame:
    """Step 9: genre list and counts, score band and decade."""
    genres_array = split_stripped("genres")
    return df.withColumns(
        {
            "genres_array": genres_array,
            "genres_count": F.size(genres_array),
            "countries_count": token_count("countries", ","),
            "rating_level": band("rating_score", RATING_LEVELS, "low", "unknown"),
            "decade": bucket("year", 10, 0),
        }
    )


def clean_movies(
    raw: DataFrame,
    median_accuracy: int | None = None,
    number_mode: str = "scrub",
    median_year: Column | None = None,
) -> DataFrame:
    """The cleaned catalogue: one typed row per film with derived fields (steps 1-9).

    ``median_accuracy`` switches the year median to a bounded approximate sketch;
    ``number_mode`` chooses how numbers are read (see ``scrub_types``); ``median_year``
    passes an imputation value computed beforehand (see ``median_year_value``).
    """
    return (
        raw.transform(keyed_rows)
        .transform(lambda d: scrub_types(d, number_mode))
        .transform(fill_list_fields)
        .transform(lambda d: impute_year(d, median_accuracy, median_year))
        .transform(drop_unrated)
        .transform(plausible)
        .transform(dedup_films)
        .transform(add_features)
    )


def valid_movies(movies: DataFrame, min_votes: int = MIN_VALID_VOTES) -> DataFrame:
    """Films with a positive score and at least ``min_votes`` votes, columns unchanged."""
    return movies.where(
        F.col("rating_score").isNotNull()
        & (F.col("rating_score") > 0)
        & F.col("rating_count").isNotNull()
        & (F.col("rating_count") >= min_votes)
    )


# ---------------------------------------------------------------- reports on cleaning


def dedup_by_key(raw: DataFrame) -> DataFrame:
    """One raw row per film id with ``rating_count`` scrubbed, chosen as in cleaning."""
    keyed = keyed_rows(raw).withColumn("rating_count", scrub_int("rating_count"))
    return first_per_key(keyed, ["movie_id"], survivor_rank())


def median_fill_summary(raw: DataFrame) -> DataFrame:
    """``median_year, filled_rows``: the imputation value and how many rows receive it.

    When no row has a year, ``median_year`` is NULL and ``filled_rows`` is 0.
    """
    years = keyed_rows(raw).select(scrub_int("year").alias("year"))
    return years.agg(
        lower_median("year").cast("int").alias("median_year"),
        F.count_if(F.col("year").isNull()).alias("nulls"),
        F.count("year").alias("known"),
    ).select(
        "median_year",
        F.when(F.col("known") > 0, F.col("nulls")).otherwise(F.lit(0)).cast("long").alias("filled_rows"),
    )


def approx_median_year(raw: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """``median_year`` from a bounded sketch, within ``rank_error`` * n positions."""
    years = keyed_rows(raw).select(scrub_int("year").alias("year"))
    return years.agg(approx_median("year", accuracy_for(rank_error)).cast("int").alias("median_year"))


def drop_unrated_rows(raw: DataFrame) -> DataFrame:
    """Keyed rows that keep a score or a vote count after scrubbing."""
    rows = keyed_rows(raw).select(
        "movie_id",
        scrub_double("rating_score").alias("rating_score"),
        scrub_int("rating_count").alias("rating_count"),
        "crawled_at",
        "source_file",
    )
    return drop_unrated(rows)


def filter_ranges_rows(raw: DataFrame) -> DataFrame:
    """Keyed rows, scrubbed but not filled, whose year, score and votes are plausible."""
    rows = keyed_rows(raw).select(
        "movie_id",
        scrub_int("year").alias("year"),
        scrub_double("rating_score").alias("rating_score"),
        scrub_int("rating_count").alias("rating_count"),
        "crawled_at",
        "source_file",
    )
    return plausible(rows)


def median_year_value(raw: DataFrame) -> Column:
    """The imputation year as a literal, computed by one aggregate over the keyed rows.

    For jobs that write several outputs from the same input: each output would otherwise
    evaluate the median subquery on its own. The single value returns to the driver.
    """
    years = keyed_rows(raw).select(scrub_int("year").alias("year"))
    value = years.agg(lower_median("year").cast("int")).first()[0]
    return F.lit(value).cast("int")


def _flagged(raw: DataFrame, median_year: Column | None = None) -> DataFrame:
    """Every raw row, scrubbed, with its filled year and per-stage flags."""
    empty = F.lit(True)
    for c in RECORD_FIELDS:
        empty = empty & F.col(c).isNull()
    typed = scrub_types(raw.select(*RAW_COLUMNS, empty.alias("is_empty")))
    keyed = ~F.col("is_empty") & F.col("movie_id").isNotNull()
    median = median_year if median_year is not None else median_value(typed.where(keyed), "year")
    return typed.select(
        "*",
        keyed.alias("is_keyed"),
        (F.col("rating_score").isNotNull() | F.col("rating_count").isNotNull()).alias("is_rated"),
        F.coalesce(F.col("year"), median).alias("filled_year"),
    ).select(
        "*",
        (
            F.col("filled_year").isNull()
            | F.col("filled_year").between(YEAR_RANGE[0], YEAR_RANGE[1])
        ).alias("year_ok"),
        in_range("rating_score", *SCORE_RANGE).alias("score_ok"),
        in_range("rating_count", *VOTES_RANGE).alias("votes_ok"),
    )


def quarantine_rejects(raw: DataFrame, median_year: Column | None = None) -> DataFrame:
    """Raw rows dropped before de-duplication, with the first stage that drops them.

    Reasons, in stage order: ``empty_row``, ``missing_key``, ``unrated``,
    ``year_out_of_range`` (after the median fill), ``score_out_of_range``. Rows lost only
    to de-duplication are not rejects.
    """
    flags = _flagged(raw, median_year)
    reason = (
        F.when(F.col("is_empty"), "empty_row")
        .when(F.col("movie_id").isNull(), "missing_key")
        .when(~F.col("is_rated"), "unrated")
        .when(~F.col("year_ok"), "year_out_of_range")
        .when(~F.col("score_ok"), "score_out_of_range")
        .when(~F.col("votes_ok"), "votes_out_of_range")
    )
    return (
        flags.select("movie_id", "source_file", "crawled_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_stats(raw: DataFrame, median_year: Column | None = None) -> DataFrame:
    """One row from one scan: rows per cleaning stage, and NULLs per column of keyed rows.

    Columns ``all_rows``, ``keyed``, ``rated``, ``kept``, ``films`` and ``null__<column>``
    for each raw column (after scrubbing, before any fill). ``stage_counts`` and
    ``null_counts`` shape it into the audit and the null profile.
    """
    flags = _flagged(raw, median_year)
    rated = F.col("is_keyed") & F.col("is_rated")
    kept = rated & F.col("year_ok") & F.col("score_ok") & F.col("votes_ok")
    return flags.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("is_keyed")).alias("keyed"),
        F.count_if(rated).alias("rated"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept, F.col("movie_id"))).alias("films"),
        *[F.count_if(F.col("is_keyed") & F.col(c).isNull()).alias(f"null__{c}") for c in RAW_COLUMNS],
    )


def stage_counts(stats: DataFrame) -> DataFrame:
    """The audit rows ``stage, rows_before, rows_after, removed`` of ``cleaning_stats``."""
    stages = F.explode(
        F.array(
            F.struct(F.lit("invalid_rows").alias("stage"), F.col("all_rows").alias("b"), F.col("keyed").alias("a")),
            F.struct(F.lit("outliers").alias("stage"), F.col("rated").alias("b"), F.col("kept").alias("a")),
            F.struct(F.lit("duplicates").alias("stage"), F.col("kept").alias("b"), F.col("films").alias("a")),
            F.struct(F.lit("overall").alias("stage"), F.col("keyed").alias("b"), F.col("films").alias("a")),
        )
    )
    return stats.select(stages.alias("s")).select(
        "s.stage",
        F.col("s.b").cast("long").alias("rows_before"),
        F.col("s.a").cast("long").alias("rows_after"),
        (F.col("s.b") - F.col("s.a")).cast("long").alias("removed"),
    )


def null_counts(stats: DataFrame) -> DataFrame:
    """The null profile ``column_name, null_count, null_ratio`` of ``cleaning_stats``."""
    names = [f"null__{c}" for c in RAW_COLUMNS]
    long_form = stats.select("keyed", *names).unpivot("keyed", names, "column_name", "null_count")
    return long_form.where(F.col("null_count") > 0).select(
        F.regexp_replace("column_name", "^null__", "").alias("column_name"),
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") / F.col("keyed")).alias("null_ratio"),
    )


def cleaning_audit(raw: DataFrame, median_year: Column | None = None) -> DataFrame:
    """Rows before and after each cleaning stage, from one aggregate over the raw rows.

    Stages: ``invalid_rows`` (empty rows and missing keys), ``outliers`` (range filter),
    ``duplicates`` (one row per film) and ``overall`` (from keyed rows to the result).
    """
    return stage_counts(cleaning_stats(raw, median_year))


def catalogue_null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column of the keyed rows after scrubbing, before any fill."""
    return null_profile(scrub_types(keyed_rows(raw)), list(RAW_COLUMNS))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Film ids on more than one raw row: ``row_count`` and ``distinct_rows`` (NULLs equal).

    Versions are told apart by a SHA-256 of the row, in which a missing value and an empty
    one differ, so only ids and digests are shuffled.
    """
    # JSON writes timestamps in milliseconds, so the crawl's microseconds go in as a number.
    columns = [F.unix_micros(c).alias(c) if c == "crawled_at" else F.col(c) for c in RAW_COLUMNS]
    version = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    versions = (
        raw.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", version.alias("version"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        versions.groupBy("movie_id")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select("movie_id", F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))
    )


# ---------------------------------------------------------------- per-value functions


def _distinct_values(raw: DataFrame, column: str, null_as: str | None) -> DataFrame:
    value = F.coalesce(F.col(column), F.lit(null_as)) if null_as is not None else F.col(column)
    return raw.select(value.alias(column)).distinct()


def scrub_int_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw year, vote and collection text with its scrubbed integer."""
    columns = ["year", "rating_count", "collect_count"]
    pairs = raw.select(*columns).unpivot([], columns, "column_name", "raw_value")
    return (
        pairs.where(F.col("raw_value").isNotNull())
        .distinct()
        .withColumn("int_value", scrub_int("raw_value"))
    )


def scrub_double_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw score text with its scrubbed double."""
    return (
        raw.select(F.col("rating_score").alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .distinct()
        .withColumn("double_value", scrub_double("raw_value"))
    )


def lenient_cast_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw year, score and vote text parsed the lenient (benchmark) way."""
    from cinesift.functions import lenient_double, lenient_int

    columns = ["year", "rating_score", "rating_count"]
    pairs = (
        raw.select(*columns)
        .unpivot([], columns, "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .distinct()
    )
    is_score = F.col("column_name") == F.lit("rating_score")
    return pairs.select(
        "column_name",
        "raw_value",
        F.when(~is_score, lenient_int("raw_value")).alias("int_value"),
        F.when(is_score, lenient_double("raw_value")).alias("double_value"),
    )


def genres_array_values(raw: DataFrame) -> DataFrame:
    """Each distinct genre text (NULL read as ``Unknown``) with its clean genre list."""
    return _distinct_values(raw, "genres", "Unknown").withColumn(
        "genres_array", split_stripped("genres")
    )


def genres_count_values(raw: DataFrame) -> DataFrame:
    """Each distinct genre text with the number of genres it lists."""
    return _distinct_values(raw, "genres", "Unknown").withColumn(
        "genres_count", F.size(split_stripped("genres"))
    )


def countries_count_values(raw: DataFrame) -> DataFrame:
    """Each distinct country text with its number of comma-separated pieces."""
    return _distinct_values(raw, "countries", "Unknown").withColumn(
        "countries_count", token_count("countries", ",")
    )


def directors_array_values(raw: DataFrame) -> DataFrame:
    """Each distinct director text with its untrimmed pieces."""
    return _distinct_values(raw, "directors", "Unknown").withColumn(
        "directors_array", split_keep_all("directors")
    )


def rating_level_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw score text (NULL included) with its scrubbed score and band."""
    return (
        _distinct_values(raw, "rating_score", None)
        .withColumn("score", scrub_double("rating_score"))
        .withColumn("rating_level", band("score", RATING_LEVELS, "low", "unknown"))
    )


def decade_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw year text (NULL included) with its scrubbed year and decade."""
    return (
        _distinct_values(raw, "year", None)
        .withColumn("year_value", scrub_int("year"))
        .withColumn("decade", bucket("year_value", 10, 0))
    )


def explode_countries(raw: DataFrame) -> DataFrame:
    """One row per distinct country text and comma-separated piece, trimmed of spaces."""
    values = (
        raw.select("countries")
        .where(F.col("countries").isNotNull() & (F.col("countries") != F.lit("Unknown")))
        .distinct()
    )
    return values.select(
        "countries", F.posexplode(F.split("countries", ",")).alias("pos0", "piece")
    ).select(
        "countries",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.trim("piece").alias("country"),
    )


def fill_constants_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with missing list fields and summary filled, nothing else changed."""
    return fill_list_fields(raw)


def register_views(spark: SparkSession, movies: DataFrame, min_votes: int = MIN_VALID_VOTES) -> None:
    """Expose ``movies``, ``valid_movies``, ``high_rate_movies`` and ``valid_movies_with_dir``.

    ``high_rate_movies`` is the top-rated hundred; ``valid_movies_with_dir`` adds the
    untrimmed director list. Ad-hoc SQL can then query the cleaned catalogue directly.
    """
    from cinesift.plans.analyses import top_rated

    valid = valid_movies(movies, min_votes)
    movies.createOrReplaceTempView("movies")
    valid.createOrReplaceTempView("valid_movies")
    top_rated(valid).createOrReplaceTempView("high_rate_movies")
    valid.withColumn("directors_array", split_keep_all("directors")).createOrReplaceTempView(
        "valid_movies_with_dir"
    )


CATALOGUE_VIEWS = ("movies", "valid_movies", "high_rate_movies", "valid_movies_with_dir")


def view_row_counts(spark: SparkSession, movies: DataFrame) -> DataFrame:
    """Register the catalogue views and count each one's rows through SQL.

    A quick check that ad-hoc SQL sees the cleaned catalogue: ``view_name, row_count``.
    """
    register_views(spark, movies)
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in CATALOGUE_VIEWS
        )
    )


# ---------------------------------------------------------------- entry points by folder


def clean_movies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue of the tables in ``data_dir``."""
    return clean_movies(read_raw_catalogue(spark, data_dir))


def valid_movies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid films of the tables in ``data_dir``."""
    return valid_movies(clean_movies_from_dir(spark, data_dir))


def sql_views_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the catalogue views of ``data_dir``, read back through SQL."""
    return view_row_counts(spark, clean_movies_from_dir(spark, data_dir))


def _raw(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_raw_catalogue(spark, data_dir))

    run.__name__ = f"{fn.__name__}_from_dir"
    run.__doc__ = f"{fn.__doc__.splitlines()[0].rstrip('.')} (tables in ``data_dir``)."
    return run


dedup_by_key_from_dir = _raw(dedup_by_key)
median_fill_summary_from_dir = _raw(median_fill_summary)
approx_median_year_from_dir = _raw(approx_median_year)
drop_empty_rows_from_dir = _raw(drop_empty_rows)
require_key_from_dir = _raw(keyed_rows)
drop_unrated_from_dir = _raw(drop_unrated_rows)
filter_ranges_from_dir = _raw(filter_ranges_rows)
quarantine_rejects_from_dir = _raw(quarantine_rejects)
cleaning_audit_from_dir = _raw(cleaning_audit)
null_profile_from_dir = _raw(catalogue_null_profile)
duplicate_keys_from_dir = _raw(duplicate_keys)
scrub_int_from_dir = _raw(scrub_int_values)
scrub_double_from_dir = _raw(scrub_double_values)
cast_lenient_from_dir = _raw(lenient_cast_values)
genres_array_from_dir = _raw(genres_array_values)
genres_count_from_dir = _raw(genres_count_values)
countries_count_from_dir = _raw(countries_count_values)
directors_array_from_dir = _raw(directors_array_values)
rating_level_from_dir = _raw(rating_level_values)
decade_from_dir = _raw(decade_values)
explode_countries_from_dir = _raw(explode_countries)
fill_constants_from_dir = _raw(fill_constants_rows)
