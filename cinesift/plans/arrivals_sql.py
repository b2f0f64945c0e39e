"""Reference SQL (DuckDB dialect) for the arrival-order queries in ``arrivals.py``."""

from cinesift.plans.catalogue_sql import _ALL_NULL, scrub_double_sql, scrub_int_sql, utc_statements

LATE_RECORDS_SQL = """
WITH r AS (
  SELECT m.movie_id, m.source_file, m.crawled_at, b.last_modified AS arrived_at
  FROM movie_records m JOIN bucket_objects b ON m.source_file = b.object_key
  WHERE m.movie_id IS NOT NULL AND m.crawled_at IS NOT NULL
)
SELECT r.movie_id, r.source_file, r.crawled_at,
       (SELECT max(e.crawled_at) FROM r e
         WHERE e.movie_id = r.movie_id AND e.arrived_at < r.arrived_at) AS newer_crawled_at
FROM r
WHERE r.crawled_at < (SELECT max(e.crawled_at) FROM r e
                       WHERE e.movie_id = r.movie_id AND e.arrived_at < r.arrived_at)
"""

_ORDER = (
    "crawled_at DESC NULLS LAST, arrived_at DESC NULLS LAST, "
    + ", ".join(
        f"{c} ASC NULLS FIRST"
        for c in [
            "title", "year", "rating_score", "rating_count", "collect_count", "genres",
            "countries", "directors", "summary", "crawled_at", "source_file",
        ]
    )
)

LATEST_CATALOGUE_UPSERT_SQL = f"""
WITH clean AS (
  SELECT movie_id, title,
         {scrub_int_sql('year')} AS year,
         {scrub_double_sql('rating_score')} AS rating_score,
         {scrub_int_sql('rating_count')} AS rating_count,
         {scrub_int_sql('collect_count')} AS collect_count,
         coalesce(genres, 'Unknown') AS genres, coalesce(countries, 'Unknown') AS countries,
         coalesce(directors, 'Unknown') AS directors, coalesce(summary, '') AS summary,
         crawled_at, source_file
  FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL
),
kept AS (
  SELECT c.*, b.last_modified AS arrived_at
  FROM clean c LEFT JOIN bucket_objects b ON c.source_file = b.object_key
  WHERE NOT (rating_score IS NULL AND rating_count IS NULL)
    AND (year IS NULL OR year BETWEEN 1900 AND 2026)
    AND (rating_score IS NULL OR rating_score BETWEEN 0 AND 10)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_ORDER}) AS rn FROM kept
)
SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres, countries,
       directors, summary, crawled_at, source_file
FROM ranked WHERE rn = 1
"""


utc_statements(globals())
