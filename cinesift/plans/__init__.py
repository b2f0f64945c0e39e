"""The catalogue jobs: cleaning, reports, arrivals, benchmark, words and bucket checks.

Each module holds DataFrame -> DataFrame functions, ``<name>_from_dir(spark, folder)``
entry points that read the Parquet tables of one folder, and, in ``*_sql.py`` beside it,
DuckDB SQL that states what each query returns.
"""
