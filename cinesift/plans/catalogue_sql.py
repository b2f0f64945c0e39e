"""Reference SQL (DuckDB dialect) for the catalogue cleaning queries.

Each constant states, as plain SQL over the raw ``movie_records`` table, what the query
of the same name in ``catalogue.py`` returns. The tests run both and compare them. The
SQL is written for clarity, not speed: de-duplication is a window, medians are exact.
"""

from __future__ import annotations

import re

from cinesift.functions.numbers import LENIENT_DOUBLE_PATTERN, LENIENT_INT_PATTERN
from cinesift.functions.text import UNICODE_WHITESPACE

# Timestamp columns of the raw tables, returned as naive UTC values as Spark returns them.
_UTC_SHADOWS = {
    "movie_records": "movie_records AS (SELECT * REPLACE "
    "(timezone('UTC', crawled_at::TIMESTAMPTZ) AS crawled_at) FROM movie_records)",
    "bucket_objects": "bucket_objects AS (SELECT * REPLACE "
    "(timezone('UTC', last_modified::TIMESTAMPTZ) AS last_modified) FROM bucket_objects)",
}


def with_utc_timestamps(sql: str) -> str:
    """Prefix ``sql`` with CTEs that shadow the raw tables with naive UTC timestamps."""
    shadows = [cte for name, cte in _UTC_SHADOWS.items() if re.search(rf"\b{name}\b", sql)]
    if not shadows:
        return sql
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(shadows) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(shadows) + "\n" + body


def utc_statements(namespace: dict) -> None:
    """Apply ``with_utc_timestamps`` to every ``*_SQL`` statement of a module."""
    for name, value in list(namespace.items()):
        if name.endswith("_SQL") and isinstance(value, str):
            namespace[name] = with_utc_timestamps(value)

# The same white-space class as the Spark expressions; RE2 reads it as Java does.
_WS = UNICODE_WHITESPACE

_OTHER_COLUMNS = [
    "title", "year", "rating_score", "rating_count", "collect_count", "genres",
    "countries", "directors", "summary", "crawled_at", "source_file",
]

# Survivor order of duplicate rows: most votes, latest crawl, then the smallest row.
SURVIVOR_ORDER = (
    "rating_count DESC NULLS LAST, crawled_at DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _OTHER_COLUMNS)
)

_ALL_NULL = " AND ".join(
    f"{c} IS NULL"
    for c in ["movie_id"] + _OTHER_COLUMNS
    if c != "source_file"
)


def _exact_ok_sql(expr: str, digits: int) -> str:
    unit = f"{10**digits}.0"
    return f"(abs({expr}) < 1e12 AND abs({expr} * {unit} - round({expr} * {unit})) <= 0.001)"


def exact_mean_sql(expr: str, digits: int = 6) -> str:
    """The mean of ``exact_mean``: exact scaled sums, else the floating-point average."""
    unit = 10**digits
    ok = _exact_ok_sql(expr, digits)
    return (
        f"(CASE WHEN count({expr}) = 0 THEN NULL "
        f"WHEN count(*) FILTER (WHERE {expr} IS NOT NULL AND NOT {ok}) = 0 "
        f"THEN sum(CASE WHEN {ok} THEN round({expr} * {unit}.0)::BIGINT END)::DOUBLE "
        f"/ (count({expr}) * {unit})::DOUBLE "
        f"ELSE avg({expr}) END)"
    )


def exact_stddev_sql(expr: str, digits: int = 6) -> str:
    """The sample standard deviation of ``exact_stddev``, from the exact numerator."""
    unit = 10**digits
    ok = _exact_ok_sql(expr, digits)
    xs = f"(CASE WHEN {ok} THEN round({expr} * {unit}.0)::BIGINT END)::HUGEINT"
    numerator = f"(count({expr})::HUGEINT * sum({xs} * {xs}) - sum({xs}) * sum({xs}))"
    return (
        f"(CASE WHEN count({expr}) < 2 THEN NULL "
        f"WHEN count(*) FILTER (WHERE {expr} IS NOT NULL AND NOT {ok}) = 0 "
        f"THEN sqrt({numerator}::VARCHAR::DOUBLE / (count({expr}) * (count({expr}) - 1))::DOUBLE) / {unit}.0 "
        f"ELSE stddev_samp({expr}) END)"
    )


def scrub_int_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_replace({expr}, '[^0-9]', '', 'g') AS INTEGER)"


def scrub_double_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_replace({expr}, '[^0-9.]', '', 'g') AS DOUBLE)"


def genres_array_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} IN ('', 'Unknown') THEN []::VARCHAR[] ELSE "
        f"list_filter(list_transform(regexp_split_to_array({expr}, '[,/]'), "
        f"lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '') END"
    )


def countries_count_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} IN ('', 'Unknown') THEN 0 "
        f"ELSE len(string_split({expr}, ',')) END"
    )


def rating_level_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} >= 8.0 THEN 'high' WHEN {expr} >= 6.0 THEN 'medium' "
        f"WHEN {expr} IS NULL THEN 'unknown' ELSE 'low' END"
    )


# CTE chain from raw rows to the cleaned catalogue (``movies``) and valid films (``valid``).
CLEANING_CTES = f"""
keyed AS (
  SELECT * FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL
),
scrubbed AS (
  SELECT movie_id, title,
         {scrub_int_sql('year')} AS year,
         {scrub_double_sql('rating_score')} AS rating_score,
         {scrub_int_sql('rating_count')} AS rating_count,
         {scrub_int_sql('collect_count')} AS collect_count,
         coalesce(genres, 'Unknown') AS genres,
         coalesce(countries, 'Unknown') AS countries,
         coalesce(directors, 'Unknown') AS directors,
         coalesce(summary, '') AS summary,
         crawled_at, source_file
  FROM keyed
),
filled AS (
  SELECT * REPLACE (coalesce(year, (SELECT quantile_disc(year, 0.5) FROM scrubbed)) AS year)
  FROM scrubbed
),
kept AS (
  SELECT * FROM filled
  WHERE NOT (rating_score IS NULL AND rating_count IS NULL)
    AND (year IS NULL OR year BETWEEN 1900 AND 2026)
    AND (rating_score IS NULL OR rating_score BETWEEN 0 AND 10)
    AND (rating_count IS NULL OR rating_count >= 0)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {SURVIVOR_ORDER}) AS rn FROM kept
),
movies AS (
  SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres, countries,
         directors, summary, crawled_at, source_file,
         {genres_array_sql('genres')} AS genres_array,
         len({genres_array_sql('genres')})::INTEGER AS genres_count,
         {countries_count_sql('countries')}::INTEGER AS countries_count,
         {rating_level_sql('rating_score')} AS rating_level,
         coalesce(year - year % 10, 0)::INTEGER AS decade
  FROM ranked WHERE rn = 1
),
valid AS (
  SELECT * FROM movies
  WHERE rating_score IS NOT NULL AND rating_score > 0
    AND rating_count IS NOT NULL AND rating_count >= 100
)"""

_MOVIE_COLUMNS = (
    "movie_id, title, year, rating_score, rating_count, collect_count, genres, countries, "
    "directors, summary, crawled_at, source_file, genres_array, genres_count, "
    "countries_count, rating_level, decade"
)

CLEAN_MOVIES_SQL = f"WITH {CLEANING_CTES}\nSELECT {_MOVIE_COLUMNS} FROM movies"

VALID_MOVIES_SQL = f"WITH {CLEANING_CTES}\nSELECT {_MOVIE_COLUMNS} FROM valid"

DROP_EMPTY_ROWS_SQL = f"SELECT * FROM movie_records WHERE NOT ({_ALL_NULL})"

REQUIRE_KEY_SQL = (
    f"SELECT * FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL"
)

DEDUP_BY_KEY_SQL = f"""
WITH keyed AS (
  SELECT * REPLACE ({scrub_int_sql('rating_count')} AS rating_count)
  FROM movie_records WHERE movie_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {SURVIVOR_ORDER}) AS rn FROM keyed
)
SELECT movie_id, title, year, rating_score, rating_count, collect_count, genres, countries,
       directors, summary, crawled_at, source_file
FROM ranked WHERE rn = 1
"""

MEDIAN_YEAR_SQL = f"""
WITH years AS (
  SELECT {scrub_int_sql('year')} AS y
  FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL
)
SELECT quantile_disc(y, 0.5)::INTEGER AS median_year,
       (CASE WHEN count(y) > 0 THEN count(*) - count(y) ELSE 0 END)::BIGINT AS filled_rows
FROM years
"""

DROP_UNRATED_SQL = f"""
SELECT movie_id, rating_score, rating_count, crawled_at, source_file FROM (
  SELECT movie_id, {scrub_double_sql('rating_score')} AS rating_score,
         {scrub_int_sql('rating_count')} AS rating_count, crawled_at, source_file
  FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL
) WHERE rating_score IS NOT NULL OR rating_count IS NOT NULL
"""

FILTER_RANGES_SQL = f"""
SELECT movie_id, year, rating_score, rating_count, crawled_at, source_file FROM (
  SELECT movie_id, {scrub_int_sql('year')} AS year, {scrub_double_sql('rating_score')} AS rating_score,
         {scrub_int_sql('rating_count')} AS rating_count, crawled_at, source_file
  FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL
)
WHERE (year IS NULL OR year BETWEEN 1900 AND 2026)
  AND (rating_score IS NULL OR rating_score BETWEEN 0 AND 10)
  AND (rating_count IS NULL OR rating_count >= 0)
"""

_FLAGS_CTES = f"""
flags AS (
  SELECT movie_id, source_file, crawled_at, ({_ALL_NULL}) AS is_empty,
         {scrub_int_sql('year')} AS y, {scrub_double_sql('rating_score')} AS s,
         {scrub_int_sql('rating_count')} AS c
  FROM movie_records
),
med AS (SELECT quantile_disc(y, 0.5) AS m FROM flags WHERE NOT is_empty AND movie_id IS NOT NULL),
staged AS (
  SELECT flags.*,
         NOT is_empty AND movie_id IS NOT NULL AS keyed,
         s IS NOT NULL OR c IS NOT NULL AS rated,
         coalesce(coalesce(y, med.m) BETWEEN 1900 AND 2026, true) AS year_ok,
         coalesce(s BETWEEN 0 AND 10, true) AS score_ok,
         coalesce(c >= 0, true) AS votes_ok
  FROM flags, med
)"""

QUARANTINE_REJECTS_SQL = f"""
WITH {_FLAGS_CTES},
reasons AS (
  SELECT movie_id, source_file, crawled_at,
         CASE WHEN is_empty THEN 'empty_row'
              WHEN movie_id IS NULL THEN 'missing_key'
              WHEN NOT rated THEN 'unrated'
              WHEN NOT year_ok THEN 'year_out_of_range'
              WHEN NOT score_ok THEN 'score_out_of_range'
              WHEN NOT votes_ok THEN 'votes_out_of_range' END AS reason
  FROM staged
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

CLEANING_AUDIT_SQL = f"""
WITH {_FLAGS_CTES},
counts AS (
  SELECT count(*) AS all_rows,
         count(*) FILTER (WHERE keyed) AS keyed_rows,
         count(*) FILTER (WHERE keyed AND rated) AS rated_rows,
         count(*) FILTER (WHERE keyed AND rated AND year_ok AND score_ok AND votes_ok) AS kept_rows,
         count(DISTINCT movie_id) FILTER (WHERE keyed AND rated AND year_ok AND score_ok AND votes_ok) AS films
  FROM staged
)
SELECT stage, b::BIGINT AS rows_before, a::BIGINT AS rows_after, (b - a)::BIGINT AS removed FROM (
  SELECT 'invalid_rows' AS stage, all_rows AS b, keyed_rows AS a FROM counts
  UNION ALL SELECT 'outliers', rated_rows, kept_rows FROM counts
  UNION ALL SELECT 'duplicates', kept_rows, films FROM counts
  UNION ALL SELECT 'overall', keyed_rows, films FROM counts
)
"""

_RAW_COLUMNS = ["movie_id"] + _OTHER_COLUMNS

NULL_PROFILE_SQL = (
    f"""
WITH t AS (
  SELECT * REPLACE ({scrub_int_sql('year')} AS year, {scrub_double_sql('rating_score')} AS rating_score,
                    {scrub_int_sql('rating_count')} AS rating_count, {scrub_int_sql('collect_count')} AS collect_count)
  FROM movie_records WHERE NOT ({_ALL_NULL}) AND movie_id IS NOT NULL
),
p AS (
"""
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n FROM t"
        for c in _RAW_COLUMNS
    )
    + """
)
SELECT column_name, null_count::BIGINT AS null_count, null_count / n AS null_ratio
FROM p WHERE null_count > 0
"""
)

DUPLICATE_KEYS_SQL = f"""
WITH versions AS (
  SELECT movie_id, count(*) AS copies FROM movie_records WHERE movie_id IS NOT NULL
  GROUP BY {", ".join(_RAW_COLUMNS)}
)
SELECT movie_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM versions GROUP BY movie_id HAVING sum(copies) > 1
"""

SCRUB_INT_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT column_name, raw_value FROM (
    SELECT 'year' AS column_name, year AS raw_value FROM movie_records
    UNION ALL SELECT 'rating_count', rating_count FROM movie_records
    UNION ALL SELECT 'collect_count', collect_count FROM movie_records
  ) WHERE raw_value IS NOT NULL
)
SELECT column_name, raw_value, {scrub_int_sql('raw_value')} AS int_value FROM pairs
"""

SCRUB_DOUBLE_SQL = f"""
SELECT raw_value, {scrub_double_sql('raw_value')} AS double_value
FROM (SELECT DISTINCT rating_score AS raw_value FROM movie_records WHERE rating_score IS NOT NULL)
"""

_LENIENT_INT_PATTERN = LENIENT_INT_PATTERN
_LENIENT_DOUBLE_PATTERN = LENIENT_DOUBLE_PATTERN

CAST_LENIENT_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT column_name, raw_value FROM (
    SELECT 'year' AS column_name, year AS raw_value FROM movie_records
    UNION ALL SELECT 'rating_score', rating_score FROM movie_records
    UNION ALL SELECT 'rating_count', rating_count FROM movie_records
  ) WHERE raw_value IS NOT NULL
)
SELECT column_name, raw_value,
       CASE WHEN column_name <> 'rating_score'
            THEN TRY_CAST(regexp_extract(raw_value, '{_LENIENT_INT_PATTERN}', 1) AS INTEGER) END AS int_value,
       CASE WHEN column_name = 'rating_score' AND regexp_matches(raw_value, '{_LENIENT_DOUBLE_PATTERN}')
            THEN TRY_CAST(trim(raw_value, ' ') AS DOUBLE) END AS double_value
FROM pairs
"""

GENRES_ARRAY_SQL = f"""
SELECT genres, {genres_array_sql('genres')} AS genres_array
FROM (SELECT DISTINCT coalesce(genres, 'Unknown') AS genres FROM movie_records)
"""

GENRES_COUNT_SQL = f"""
SELECT genres, len({genres_array_sql('genres')})::INTEGER AS genres_count
FROM (SELECT DISTINCT coalesce(genres, 'Unknown') AS genres FROM movie_records)
"""

COUNTRIES_COUNT_SQL = f"""
SELECT countries, {countries_count_sql('countries')}::INTEGER AS countries_count
FROM (SELECT DISTINCT coalesce(countries, 'Unknown') AS countries FROM movie_records)
"""

DIRECTORS_ARRAY_SQL = """
SELECT directors, regexp_split_to_array(directors, '[,/]') AS directors_array
FROM (SELECT DISTINCT coalesce(directors, 'Unknown') AS directors FROM movie_records)
"""

RATING_LEVEL_SQL = f"""
SELECT rating_score, score, {rating_level_sql('score')} AS rating_level FROM (
  SELECT rating_score, {scrub_double_sql('rating_score')} AS score
  FROM (SELECT DISTINCT rating_score FROM movie_records)
)
"""

DECADE_SQL = f"""
SELECT year, year_value, coalesce(year_value - year_value % 10, 0)::INTEGER AS decade FROM (
  SELECT year, {scrub_int_sql('year')} AS year_value FROM (SELECT DISTINCT year FROM movie_records)
)
"""

EXPLODE_COUNTRIES_SQL = """
WITH v AS (
  SELECT DISTINCT countries FROM movie_records
  WHERE countries IS NOT NULL AND countries <> 'Unknown'
)
SELECT countries, pos::INTEGER AS pos, trim(pieces[pos], ' ') AS country
FROM (SELECT countries, string_split(countries, ',') AS pieces FROM v),
     LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS pos)
"""

FILL_CONSTANTS_SQL = """
SELECT * REPLACE (coalesce(genres, 'Unknown') AS genres, coalesce(countries, 'Unknown') AS countries,
                  coalesce(directors, 'Unknown') AS directors, coalesce(summary, '') AS summary)
FROM movie_records
"""

SQL_VIEWS_SQL = f"""
WITH {CLEANING_CTES},
high AS (
  SELECT * FROM valid WHERE rating_score >= 8.5
  ORDER BY rating_score DESC, rating_count DESC, movie_id ASC LIMIT 100
)
SELECT 'movies' AS view_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'valid_movies', count(*) FROM valid
UNION ALL SELECT 'high_rate_movies', count(*) FROM high
UNION ALL SELECT 'valid_movies_with_dir', count(*) FROM valid
"""


utc_statements(globals())
