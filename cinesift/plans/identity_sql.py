"""Reference SQL (DuckDB dialect) for the groups of equal films in ``identity.py``."""

from __future__ import annotations

from cinesift.functions.text import UNICODE_WHITESPACE
from cinesift.plans.catalogue_sql import CLEANING_CTES, utc_statements

SAME_FILM_GROUPS_SQL = f"""
WITH {CLEANING_CTES},
plain AS (
  SELECT movie_id, year,
         regexp_replace(regexp_replace(movie_id, '^{UNICODE_WHITESPACE}+|{UNICODE_WHITESPACE}+$', '', 'g'), '^0+', '') AS plain_id,
         lower(regexp_replace(title, '{UNICODE_WHITESPACE}', '', 'g')) AS name,
         lower(regexp_replace(directors, '{UNICODE_WHITESPACE}', '', 'g')) AS people
  FROM movies
),
directed AS (
  SELECT movie_id, year, name, unnest(regexp_split_to_array(people, '[,/]')) AS director FROM plain WHERE name <> ''
),
links AS (
  SELECT x.movie_id AS a, y.movie_id AS b FROM plain x JOIN plain y USING (plain_id)
  WHERE plain_id <> '' AND x.movie_id <> y.movie_id
  UNION
  SELECT x.movie_id, y.movie_id FROM directed x JOIN directed y USING (name, year, director)
  WHERE director NOT IN ('', 'unknown') AND x.movie_id <> y.movie_id
),
reached AS (
  WITH RECURSIVE steps AS (
    SELECT a, b FROM links
    UNION
    SELECT s.a, l.b FROM steps s JOIN links l ON s.b = l.a
  )
  SELECT * FROM steps
)
SELECT a AS movie_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
"""


utc_statements(globals())
