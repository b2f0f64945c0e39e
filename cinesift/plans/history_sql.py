"""Reference SQL (DuckDB dialect) for the score history in ``history.py``."""

from __future__ import annotations

from cinesift.plans.catalogue_sql import scrub_double_sql, scrub_int_sql, utc_statements

RATING_HISTORY_SQL = f"""
WITH typed AS (
  SELECT movie_id, crawled_at, {scrub_double_sql("rating_score")} AS score, {scrub_int_sql("rating_count")} AS votes
  FROM movie_records WHERE movie_id IS NOT NULL AND crawled_at IS NOT NULL
),
crawls AS (
  SELECT * FROM typed WHERE score BETWEEN 0 AND 10
  QUALIFY row_number() OVER (PARTITION BY movie_id, crawled_at ORDER BY votes DESC NULLS LAST, score DESC) = 1
),
marked AS (
  SELECT *, lag(score) OVER (PARTITION BY movie_id ORDER BY crawled_at) IS DISTINCT FROM score AS changed FROM crawls
),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY movie_id ORDER BY crawled_at) AS period FROM marked
),
periods AS (
  SELECT movie_id, min(crawled_at) AS valid_from, any_value(score) AS rating_score, count(*) AS crawls, max(votes) AS max_votes
  FROM numbered GROUP BY movie_id, period
)
SELECT movie_id, valid_from, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to,
       rating_score, crawls, max_votes
FROM periods
"""


utc_statements(globals())
