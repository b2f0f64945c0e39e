"""Reference SQL (DuckDB dialect) for the word-frequency queries in ``words.py``."""

from cinesift.plans.catalogue_sql import _WS, utc_statements

_WORDS = f"""
WITH w AS (
  SELECT unnest(regexp_split_to_array(value, '{_WS}+')) AS word FROM text_lines
)"""

WORD_FREQUENCIES_SQL = _WORDS + "\nSELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"

WORD_COUNT_SQL = WORD_FREQUENCIES_SQL + "\nORDER BY count DESC, word LIMIT 10"


utc_statements(globals())
