"""Reference SQL (DuckDB dialect) for the benchmark queries in ``benchmark.py``."""

from cinesift.plans.catalogue_sql import (
    _LENIENT_DOUBLE_PATTERN,
    _LENIENT_INT_PATTERN,
    exact_mean_sql,
    utc_statements,
)

_KEPT = f"""
WITH parsed AS (
  SELECT TRY_CAST(regexp_extract(year, '{_LENIENT_INT_PATTERN}', 1) AS INTEGER) AS year,
         CASE WHEN regexp_matches(rating_score, '{_LENIENT_DOUBLE_PATTERN}')
              THEN TRY_CAST(trim(rating_score, ' ') AS DOUBLE) END AS rating_score,
         TRY_CAST(regexp_extract(rating_count, '{_LENIENT_INT_PATTERN}', 1) AS INTEGER) AS rating_count
  FROM movie_records WHERE movie_id IS NOT NULL
),
kept AS (
  SELECT year, rating_score FROM parsed
  WHERE rating_score > 0 AND rating_count >= 100 AND year IS NOT NULL
)"""

YEARLY_AVG_RATING_SQL = (
    _KEPT + f"\nSELECT year, {exact_mean_sql('rating_score')} AS avg_score FROM kept GROUP BY year ORDER BY year"
)

BENCHMARK_VALID_COUNT_SQL = _KEPT + "\nSELECT count(*) AS valid_count FROM kept"


utc_statements(globals())
