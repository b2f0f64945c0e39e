"""Data-quality profiles computed in a single scan.

A per-column loop of ``filter(...).count()`` would launch one job per column and read
the input each time; here every statistic of every column is one aggregate over one
scan, unpivoted afterwards on the tiny one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.numbers import SCALE_DIGITS, exact_mean, exact_stddev


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count, null_ratio`` for each column that has a NULL.

    ``null_ratio`` is ``null_count / rows``. Columns without NULLs are left out, so an
    empty input gives no rows. Empty strings are values, not NULLs.
    """
    columns = list(columns) if columns is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long_form = counts.unpivot("__rows", columns, "column_name", "null_count")
    return long_form.where(F.col("null_count") > 0).select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") / F.col("__rows")).alias("null_ratio"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, count, mean, stddev, min, max`` per column over its non-NULL values.

    ``stddev`` is the sample standard deviation (NULL for fewer than two values); all
    statistics but ``count`` are doubles. Mean and standard deviation come from exact
    integer sums (see ``exact_mean``), so they do not change with the partitioning.
    """
    types = dict(df.dtypes)
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        digits = 0 if types[c] in ("tinyint", "smallint", "int", "bigint") else SCALE_DIGITS
        stats += [
            F.count(v).alias(f"{c}__count"),
            exact_mean(v, digits).alias(f"{c}__mean"),
            exact_stddev(v, digits).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    one_row = df.agg(*stats)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__count").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    )
    return one_row.select(rows.alias("s")).select("s.*")
