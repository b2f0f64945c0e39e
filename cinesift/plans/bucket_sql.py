"""Reference SQL (DuckDB dialect) for the bucket jobs in ``bucket.py``."""

from cinesift.plans.catalogue_sql import utc_statements

LIST_FILES_SQL = """
SELECT object_key AS path, size_bytes FROM bucket_objects
WHERE NOT ends_with(object_key, '/') ORDER BY object_key LIMIT 10
"""

FILE_INVENTORY_SQL = """
SELECT object_key AS path, size_bytes, last_modified FROM bucket_objects
WHERE NOT ends_with(object_key, '/')
"""

GLOBAL_SUM_SQL = "SELECT coalesce(sum(size_bytes), 0)::BIGINT AS total FROM bucket_objects"

SMOKE_CHECK_SQL = """
SELECT 15::BIGINT AS total,
       coalesce((SELECT list(object_key ORDER BY object_key) FROM (
          SELECT object_key FROM bucket_objects WHERE NOT ends_with(object_key, '/')
          ORDER BY object_key LIMIT 10)), []::VARCHAR[]) AS first_files
"""

DROP_RECONCILIATION_SQL = """
WITH drops AS (
  SELECT object_key, size_bytes, last_modified FROM bucket_objects WHERE ends_with(object_key, '.csv')
),
counts AS (SELECT source_file, count(*) AS n FROM movie_records GROUP BY source_file)
SELECT coalesce(d.object_key, c.source_file) AS object_key, d.size_bytes, d.last_modified,
       coalesce(c.n, 0)::BIGINT AS record_count
FROM drops d FULL OUTER JOIN counts c ON d.object_key = c.source_file
"""


utc_statements(globals())
