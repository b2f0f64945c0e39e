"""Each catalogue query equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cinesift.plans import (
    analyses,
    analyses_sql,
    arrivals,
    arrivals_sql,
    benchmark,
    benchmark_sql,
    bucket,
    bucket_sql,
    catalogue,
    catalogue_sql,
    history,
    history_sql,
    identity,
    identity_sql,
    jobs,
    votes,
    votes_sql,
    words,
    words_sql,
)
from tests.support import assert_same_rows, data_dir, duck, spark_rows

CASES = {
    "clean_movies": (catalogue.clean_movies_from_dir, catalogue_sql.CLEAN_MOVIES_SQL),
    "valid_movies": (catalogue.valid_movies_from_dir, catalogue_sql.VALID_MOVIES_SQL),
    "sql_views": (catalogue.sql_views_from_dir, catalogue_sql.SQL_VIEWS_SQL),
    "drop_empty_rows": (catalogue.drop_empty_rows_from_dir, catalogue_sql.DROP_EMPTY_ROWS_SQL),
    "require_key": (catalogue.require_key_from_dir, catalogue_sql.REQUIRE_KEY_SQL),
    "dedup_by_key": (catalogue.dedup_by_key_from_dir, catalogue_sql.DEDUP_BY_KEY_SQL),
    "fill_median": (catalogue.median_fill_summary_from_dir, catalogue_sql.MEDIAN_YEAR_SQL),
    "drop_unrated": (catalogue.drop_unrated_from_dir, catalogue_sql.DROP_UNRATED_SQL),
    "filter_ranges": (catalogue.filter_ranges_from_dir, catalogue_sql.FILTER_RANGES_SQL),
    "quarantine_rejects": (catalogue.quarantine_rejects_from_dir, catalogue_sql.QUARANTINE_REJECTS_SQL),
    "cleaning_audit": (catalogue.cleaning_audit_from_dir, catalogue_sql.CLEANING_AUDIT_SQL),
    "null_profile": (catalogue.null_profile_from_dir, catalogue_sql.NULL_PROFILE_SQL),
    "duplicate_keys": (catalogue.duplicate_keys_from_dir, catalogue_sql.DUPLICATE_KEYS_SQL),
    "scrub_int": (catalogue.scrub_int_from_dir, catalogue_sql.SCRUB_INT_SQL),
    "scrub_double": (catalogue.scrub_double_from_dir, catalogue_sql.SCRUB_DOUBLE_SQL),
    "cast_lenient": (catalogue.cast_lenient_from_dir, catalogue_sql.CAST_LENIENT_SQL),
    "genres_array": (catalogue.genres_array_from_dir, catalogue_sql.GENRES_ARRAY_SQL),
    "genres_count": (catalogue.genres_count_from_dir, catalogue_sql.GENRES_COUNT_SQL),
    "countries_count": (catalogue.countries_count_from_dir, catalogue_sql.COUNTRIES_COUNT_SQL),
    "directors_array": (catalogue.directors_array_from_dir, catalogue_sql.DIRECTORS_ARRAY_SQL),
    "rating_level": (catalogue.rating_level_from_dir, catalogue_sql.RATING_LEVEL_SQL),
    "decade": (catalogue.decade_from_dir, catalogue_sql.DECADE_SQL),
    "explode_countries": (catalogue.explode_countries_from_dir, catalogue_sql.EXPLODE_COUNTRIES_SQL),
    "fill_constants": (catalogue.fill_constants_from_dir, catalogue_sql.FILL_CONSTANTS_SQL),
    "decade_avg_rating": (analyses.decade_avg_rating_from_dir, analyses_sql.DECADE_AVG_RATING_SQL),
    "rating_level_counts": (analyses.rating_level_counts_from_dir, analyses_sql.RATING_LEVEL_COUNTS_SQL),
    "top_genres": (analyses.top_genres_from_dir, analyses_sql.TOP_GENRES_SQL),
    "numeric_summary": (analyses.numeric_summary_from_dir, analyses_sql.NUMERIC_SUMMARY_SQL),
    "valid_ratio": (analyses.valid_ratio_from_dir, analyses_sql.VALID_RATIO_SQL),
    "rating_level_share": (analyses.rating_level_share_from_dir, analyses_sql.RATING_LEVEL_SHARE_SQL),
    "top_rated": (analyses.top_rated_from_dir, analyses_sql.TOP_RATED_SQL),
    "top_rated_genres": (analyses.top_rated_genres_from_dir, analyses_sql.TOP_RATED_GENRES_SQL),
    "top_rated_countries": (analyses.top_rated_countries_from_dir, analyses_sql.TOP_RATED_COUNTRIES_SQL),
    "top_rated_decades": (analyses.top_rated_decades_from_dir, analyses_sql.TOP_RATED_DECADES_SQL),
    "most_rated": (analyses.most_rated_from_dir, analyses_sql.MOST_RATED_SQL),
    "yearly_trend": (analyses.yearly_trend_from_dir, analyses_sql.YEARLY_TREND_SQL),
    "acclaim_vs_popularity": (analyses.acclaim_vs_popularity_from_dir, analyses_sql.ACCLAIM_VS_POPULARITY_SQL),
    "acclaim_vs_popularity_approx": (
        analyses.acclaim_vs_popularity_approx_from_dir,
        analyses_sql.ACCLAIM_VS_POPULARITY_SQL,
    ),
    "genre_stats": (analyses.genre_stats_from_dir, analyses_sql.GENRE_STATS_SQL),
    "genre_stats_approx": (analyses.genre_stats_approx_from_dir, analyses_sql.GENRE_STATS_SQL),
    "top_genres_per_decade": (analyses.top_genres_per_decade_from_dir, analyses_sql.TOP_GENRES_PER_DECADE_SQL),
    "genre_pairs": (analyses.genre_pairs_from_dir, analyses_sql.GENRE_PAIRS_SQL),
    "country_stats": (analyses.country_stats_from_dir, analyses_sql.COUNTRY_STATS_SQL),
    "coproduction": (analyses.coproduction_from_dir, analyses_sql.COPRODUCTION_SQL),
    "prolific_directors": (analyses.prolific_directors_from_dir, analyses_sql.PROLIFIC_DIRECTORS_SQL),
    "best_directors": (analyses.best_directors_from_dir, analyses_sql.BEST_DIRECTORS_SQL),
    "stable_directors": (analyses.stable_directors_from_dir, analyses_sql.STABLE_DIRECTORS_SQL),
    "director_stats": (analyses.director_stats_from_dir, analyses_sql.DIRECTOR_STATS_SQL),
    "word_count": (words.word_count_from_dir, words_sql.WORD_COUNT_SQL),
    "word_frequencies": (words.word_frequencies_from_dir, words_sql.WORD_FREQUENCIES_SQL),
    "list_files": (bucket.list_files_from_dir, bucket_sql.LIST_FILES_SQL),
    "file_inventory": (bucket.file_inventory_from_dir, bucket_sql.FILE_INVENTORY_SQL),
    "global_sum": (bucket.global_sum_from_dir, bucket_sql.GLOBAL_SUM_SQL),
    "smoke_check": (bucket.smoke_check_from_dir, bucket_sql.SMOKE_CHECK_SQL),
    "drop_reconciliation": (bucket.drop_reconciliation_from_dir, bucket_sql.DROP_RECONCILIATION_SQL),
    "yearly_avg_rating": (benchmark.yearly_avg_rating_from_dir, benchmark_sql.YEARLY_AVG_RATING_SQL),
    "benchmark_valid_count": (benchmark.benchmark_valid_count_from_dir, benchmark_sql.BENCHMARK_VALID_COUNT_SQL),
    "rating_history": (history.rating_history_from_dir, history_sql.RATING_HISTORY_SQL),
    "same_film_groups": (identity.same_film_groups_from_dir, identity_sql.SAME_FILM_GROUPS_SQL),
    "monthly_vote_gains": (votes.monthly_vote_gains_from_dir, votes_sql.MONTHLY_VOTE_GAINS_SQL),
    "late_records": (arrivals.late_records_from_dir, arrivals_sql.LATE_RECORDS_SQL),
    "latest_catalogue_upsert": (
        arrivals.latest_catalogue_upsert_from_dir,
        arrivals_sql.LATEST_CATALOGUE_UPSERT_SQL,
    ),
    "catalogue_cleaning_job": (jobs.catalogue_cleaning_job_from_dir, catalogue_sql.CLEAN_MOVIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    d = data_dir(folder)
    expected = duck(d).execute(sql).fetchall()
    actual = spark_rows(query(spark, d))
    assert_same_rows(actual, expected)
