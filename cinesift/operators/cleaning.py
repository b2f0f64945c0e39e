"""Row filters, fills and key de-duplication for dirty tables.

All operators are lazy transformations. None collects data to the driver: a median used
for imputation is a scalar subquery that Spark evaluates as its own aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators.aggregates import approx_median, lower_median


def drop_all_null(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose columns (or ``subset``) are all NULL; empty strings are values."""
    return df.dropna(how="all", subset=list(subset) if subset is not None else None)


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every named column is non-NULL; values are compared as stored."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with per-column constants; columns absent from ``df`` are skipped."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def median_value(df: DataFrame, column: str, accuracy: int | None = None) -> Column:
    """Scalar subquery: the lower median of ``column`` over ``df`` (NULL if no value).

    The lower median is the value at position ceil(n/2) of the ascending values. With
    ``accuracy`` it is approximate (rank error about n / accuracy) and uses a bounded
    sketch; the exact form keeps one counter per distinct value.
    """
    agg = approx_median(column, accuracy) if accuracy else lower_median(column)
    dtype = dict(df.dtypes)[column]
    return df.agg(agg.cast(dtype).alias(column)).scalar()


def fill_median(df: DataFrame, column: str, accuracy: int | None = None) -> DataFrame:
    """Fill NULLs of ``column`` with its lower median; nothing changes if all are NULL."""
    return df.withColumn(column, F.coalesce(F.col(column), median_value(df, column, accuracy)))


def in_range(column: str, low=None, high=None) -> Column:
    """True when the value lies in the inclusive bounds or is NULL (missing passes)."""
    c = F.col(column)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return c.isNull() | cond


def keep_in_range(df: DataFrame, bounds: Mapping[str, tuple[object, object]]) -> DataFrame:
    """Keep rows whose bounded columns lie in their inclusive ``(low, high)`` or are NULL.

    ``None`` as a bound leaves that side open.
    """
    cond = F.lit(True)
    for column, (low, high) in bounds.items():
        cond = cond & in_range(column, low, high)
    return df.where(cond)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``, then by every other column.

    ``order`` holds sort orders such as ``F.col("votes").desc_nulls_last()``. Remaining
    ties go to the row that is smallest in the other columns, in schema order, strings in
    binary order, NULL first; exact repeats collapse to one row.

    The choice is ``row_number() == 1`` over a window per key. Spark plans that filter as
    a group limit that also runs before the shuffle, on each map task, so a key held by a
    third of all rows leaves every map task as a single row; only the winners of each
    task are shuffled, with no extra columns for the sort keys.
    """
    keys = list(keys)
    others = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *others)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
