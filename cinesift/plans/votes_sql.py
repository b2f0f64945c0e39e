"""Reference SQL (DuckDB dialect) for the monthly vote gains in ``votes.py``."""

from __future__ import annotations

from cinesift.plans.catalogue_sql import scrub_int_sql, utc_statements

MONTHLY_VOTE_GAINS_SQL = f"""
WITH crawls AS (
  SELECT movie_id, crawled_at AS t0, max({scrub_int_sql("rating_count")}) AS v0
  FROM movie_records WHERE movie_id IS NOT NULL AND crawled_at IS NOT NULL
  GROUP BY ALL HAVING v0 IS NOT NULL
),
steps AS (
  SELECT *, lead(t0) OVER film AS t1, lead(v0) OVER film AS v1
  FROM crawls WINDOW film AS (PARTITION BY movie_id ORDER BY t0)
),
pieces AS (
  SELECT *, unnest(generate_series(date_trunc('month', t0)::TIMESTAMP, t1::TIMESTAMP, INTERVAL 1 MONTH)) AS month
  FROM steps WHERE t1 IS NOT NULL
),
lengths AS (
  SELECT *, epoch_us(least(t1, month + INTERVAL 1 MONTH)) - epoch_us(greatest(t0, month)) AS length FROM pieces
)
SELECT movie_id, month::DATE AS month, sum((v1 - v0) * (length / (epoch_us(t1) - epoch_us(t0)))) AS votes_gained
FROM lengths WHERE length > 0 GROUP BY ALL
"""


utc_statements(globals())
