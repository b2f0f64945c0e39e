"""Reference SQL (DuckDB dialect) for the catalogue reports in ``analyses.py``.

Each constant builds on the cleaning CTEs (``movies`` is M, ``valid`` is V) and states
what the report of the same name returns. Rounded means use exact integer arithmetic
on scores scaled to six decimals, matching the Spark side bit for bit.
"""

from __future__ import annotations

from cinesift.plans.catalogue_sql import CLEANING_CTES, exact_mean_sql, exact_stddev_sql, utc_statements


def mean_half_up_sql(expr: str, digits: int) -> str:
    """Mean of ``expr`` rounded half up to ``digits`` decimals, exactly (NULL for none)."""
    unit = 10 ** (6 - digits)
    return (
        f"((2 * sum(CAST(round({expr} * 1000000) AS BIGINT)) + {unit} * count({expr})) "
        f"// nullif({2 * unit} * count({expr}), 0))::DOUBLE / {10 ** digits}"
    )


def ratio_half_up_sql(num: str, den: str, digits: int) -> str:
    """``num / den`` for non-negative integers rounded half up to ``digits`` decimals."""
    unit = 10**digits
    return f"((2 * ({num}) * {unit} + ({den})) // nullif(2 * ({den}), 0))::DOUBLE / {unit}"


def _with(body: str, extra: str = "") -> str:
    ctes = CLEANING_CTES + (",\n" + extra if extra else "")
    return f"WITH {ctes}\n{body}"


_TOP_RATED = """
high AS (
  SELECT movie_id, title, year, rating_score, rating_count, genres, countries, decade, genres_array
  FROM valid WHERE rating_score >= 8.5
  ORDER BY rating_score DESC, rating_count DESC, movie_id ASC LIMIT 100
)"""

_DIRECTOR_PIECES = """
pieces AS (
  SELECT unnest(regexp_split_to_array(directors, '[,/]')) AS piece, rating_score FROM valid
),
groups AS (
  SELECT piece, count(*) AS movie_count,
         {mean} AS avg_rating,
         round({sd}::DECIMAL(38, 10), 2)::DOUBLE AS rating_stddev
  FROM pieces GROUP BY piece
)""".format(mean=mean_half_up_sql("rating_score", 2), sd=exact_stddev_sql("rating_score"))

DECADE_AVG_RATING_SQL = _with(
    f"SELECT decade, {exact_mean_sql('rating_score')} AS avg_score FROM movies WHERE decade > 0 "
    "GROUP BY decade ORDER BY decade"
)

RATING_LEVEL_COUNTS_SQL = _with(
    "SELECT rating_level, count(*) AS movie_count FROM movies GROUP BY rating_level ORDER BY rating_level"
)

TOP_GENRES_SQL = _with(
    """SELECT genre, count(*) AS movie_count FROM (SELECT unnest(genres_array) AS genre FROM movies)
GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10"""
)

NUMERIC_SUMMARY_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, {exact_mean_sql(f'{c}::DOUBLE', d)} AS mean, "
        f"{exact_stddev_sql(f'{c}::DOUBLE', d)} AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
        "FROM movies"
        for c, d in (("year", 0), ("rating_score", 6), ("rating_count", 0))
    )
)

VALID_RATIO_SQL = _with(
    """SELECT valid_count, scored_count, {pct} AS filtered_pct FROM (
  SELECT count(*) FILTER (WHERE rating_score > 0 AND rating_count >= 100) AS valid_count,
         count(rating_score) AS scored_count FROM movies
)""".format(pct=ratio_half_up_sql("(scored_count - valid_count) * 100", "scored_count", 1))
)

RATING_LEVEL_SHARE_SQL = _with(
    """SELECT rating_level, movie_count, {pct} AS percentage FROM (
  SELECT rating_level, count(*) AS movie_count, sum(count(*)) OVER () AS n FROM valid GROUP BY rating_level
) ORDER BY CASE rating_level WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END""".format(
        pct=ratio_half_up_sql("movie_count * 100", "n", 2)
    )
)

TOP_RATED_SQL = _with("SELECT * FROM high", _TOP_RATED)

TOP_RATED_GENRES_SQL = _with(
    """SELECT genre, count(*) AS movie_count FROM (SELECT unnest(genres_array) AS genre FROM high)
GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10""",
    _TOP_RATED,
)

TOP_RATED_COUNTRIES_SQL = _with(
    """SELECT trim(piece, ' ') AS country, movie_count FROM (
  SELECT piece, count(*) AS movie_count FROM (
    SELECT unnest(string_split(countries, ',')) AS piece FROM high WHERE countries <> 'Unknown'
  ) GROUP BY piece ORDER BY movie_count DESC, piece LIMIT 10
)""",
    _TOP_RATED,
)

TOP_RATED_DECADES_SQL = _with(
    "SELECT decade, count(*) AS movie_count FROM high WHERE decade > 0 GROUP BY decade ORDER BY decade",
    _TOP_RATED,
)

MOST_RATED_SQL = _with(
    """SELECT rating_score, rating_count FROM (
  SELECT * FROM valid ORDER BY rating_count DESC, movie_id ASC LIMIT 50
)"""
)

YEARLY_TREND_SQL = _with(
    """SELECT year, count(*) AS total_movies, {mean} AS avg_rating, sum(rating_count)::BIGINT AS total_ratings
FROM valid WHERE year BETWEEN 2000 AND 2020 GROUP BY year ORDER BY year""".format(
        mean=mean_half_up_sql("rating_score", 2)
    )
)

ACCLAIM_VS_POPULARITY_SQL = _with(
    """SELECT c.category, count(f.rating_score) AS movie_count,
       {mean} AS avg_rating,
       ((2 * sum(f.rating_count) + count(f.rating_count)) // nullif(2 * count(f.rating_count), 0))::DOUBLE AS avg_rating_count
FROM (VALUES ('叫好不叫座'), ('叫座不叫好')) c(category)
LEFT JOIN (
  SELECT CASE WHEN v.rating_score >= 8.5 AND v.rating_count < m.median_votes THEN '叫好不叫座'
              WHEN v.rating_score < 6.0 AND v.rating_count > m.median_votes THEN '叫座不叫好' END AS category,
         v.rating_score, v.rating_count
  FROM valid v JOIN (
    SELECT year, quantile_disc(rating_count, 0.5) AS median_votes FROM valid
    WHERE year BETWEEN 2014 AND 2023 GROUP BY year
  ) m USING (year)
  WHERE v.year BETWEEN 2014 AND 2023
) f USING (category)
GROUP BY c.category""".format(mean=mean_half_up_sql("f.rating_score", 2))
)

GENRE_STATS_SQL = _with(
    """SELECT genre, count(*) AS movie_count, {mean} AS avg_rating,
       round(quantile_disc(rating_score, 0.5)::DECIMAL(38, 10), 2)::DOUBLE AS median_rating
FROM (SELECT unnest(genres_array) AS genre, rating_score FROM valid)
GROUP BY genre ORDER BY movie_count DESC, genre""".format(mean=mean_half_up_sql("rating_score", 2))
)

TOP_GENRES_PER_DECADE_SQL = _with(
    """SELECT decade, genre, movie_count FROM (
  SELECT decade, genre, count(*) AS movie_count,
         row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, genre) AS rn
  FROM (SELECT decade, unnest(genres_array) AS genre FROM valid WHERE decade > 0)
  GROUP BY decade, genre
) WHERE rn <= 3 ORDER BY decade, movie_count DESC, genre"""
)

GENRE_PAIRS_SQL = _with(
    """SELECT g1.genre || ' + ' || g2.genre AS genre_pair, count(DISTINCT g1.movie_id) AS pair_count
FROM (SELECT DISTINCT movie_id, unnest(genres_array) AS genre FROM valid) g1
JOIN (SELECT DISTINCT movie_id, unnest(genres_array) AS genre FROM valid) g2
  ON g1.movie_id = g2.movie_id AND g1.genre < g2.genre
GROUP BY genre_pair ORDER BY pair_count DESC, genre_pair LIMIT 20"""
)

COUNTRY_STATS_SQL = _with(
    """SELECT country, count(*) AS movie_count, {mean} AS avg_rating FROM (
  SELECT trim(unnest(string_split(countries, ',')), ' ') AS country, rating_score
  FROM valid WHERE countries <> 'Unknown'
) GROUP BY country HAVING count(*) >= 10 ORDER BY movie_count DESC, country""".format(
        mean=mean_half_up_sql("rating_score", 2)
    )
)

COPRODUCTION_SQL = _with(
    """SELECT film_type, count(*) AS movie_count, {mean} AS avg_rating FROM (
  SELECT CASE WHEN contains(countries, '中国') AND contains(countries, ',') THEN '中外合拍'
              WHEN contains(countries, '中国') THEN '纯国产'
              WHEN NOT contains(countries, ',') THEN '纯引进' END AS film_type, rating_score
  FROM valid WHERE countries <> 'Unknown'
) WHERE film_type IS NOT NULL GROUP BY film_type""".format(mean=mean_half_up_sql("rating_score", 2))
)

PROLIFIC_DIRECTORS_SQL = _with(
    """SELECT trim(piece, ' ') AS director, movie_count, avg_rating FROM (
  SELECT * FROM groups ORDER BY movie_count DESC, piece LIMIT 20
)""",
    _DIRECTOR_PIECES,
)

BEST_DIRECTORS_SQL = _with(
    """SELECT trim(piece, ' ') AS director, movie_count, avg_rating FROM (
  SELECT * FROM groups WHERE movie_count >= 5 ORDER BY avg_rating DESC, piece LIMIT 20
)""",
    _DIRECTOR_PIECES,
)

STABLE_DIRECTORS_SQL = _with(
    """SELECT trim(piece, ' ') AS director, movie_count, avg_rating, rating_stddev FROM (
  SELECT * FROM groups WHERE movie_count >= 3 ORDER BY rating_stddev ASC, piece LIMIT 20
)""",
    _DIRECTOR_PIECES,
)

DIRECTOR_STATS_SQL = _with(
    """SELECT director, count(*) AS movie_count, {mean} AS avg_rating,
       round({sd}::DECIMAL(38, 10), 2)::DOUBLE AS rating_stddev
FROM (SELECT trim(unnest(regexp_split_to_array(directors, '[,/]')), ' ') AS director, rating_score FROM valid)
GROUP BY director""".format(mean=mean_half_up_sql("rating_score", 2), sd=exact_stddev_sql("rating_score"))
)


utc_statements(globals())
