"""Aggregate shapes shared by the reports: counts, top-k, medians, shares and pairs.

Every grouped aggregate here is algebraic or has a bounded buffer, so Spark combines it
on the map side before the shuffle and a hot key costs one row per map task. Top-k
queries sort only their ``k`` survivors (``TakeOrderedAndProject``), and per-group
top-k uses a rank filter that Spark plans as a group limit. Exact medians come in two
forms: ``lower_median`` (one counter per distinct value, for columns with few distinct
values such as scores and years) and ``grouped_lower_median`` (two rounds of counting
with bounded state, for integer columns whose distinct values grow with the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median(column: str) -> Column:
    """Aggregate: exact lower median (position ceil(n/2) of the ascending values).

    Spark keeps one counter per distinct value per group and merges them map-side, so
    memory grows with distinct values (scores, years), never with rows. Returns a double.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def approx_median(column: str, accuracy: int) -> Column:
    """Aggregate: approximate median with rank error about n / ``accuracy``, bounded memory."""
    return F.percentile_approx(F.col(column), 0.5, accuracy)


def accuracy_for(rank_error: float) -> int:
    """Sketch accuracy that keeps the rank error below ``rank_error`` * n with margin."""
    return int(2 / rank_error)


def value_counts(df: DataFrame, column: str, count_name: str = "movie_count") -> DataFrame:
    """Occurrences per value of ``column`` (NULL is a value) as ``column, count_name``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def exploded(df: DataFrame, array_col: Column | str, alias: str, *keep: str) -> DataFrame:
    """One row per array element (an empty or NULL array gives no row), keeping ``keep``."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.explode(arr).alias(alias))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (all if fewer); Spark sorts only the survivors."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column]
) -> DataFrame:
    """Per group, the first ``k`` rows in ``order``; the cut is strict (ties are cut).

    Input is an aggregate (one row per group and item), so a window partition holds the
    distinct items of one group, and the rank filter lets Spark drop rows before the
    window sort completes.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).drop("__rank")


def share_of_total(
    counts: DataFrame, count_col: str, alias: str, digits: int
) -> DataFrame:
    """Add ``alias`` = count * 100 / total count, rounded half up to ``digits`` decimals.

    The total is a scalar subquery (an aggregate combined map-side), so no task ever
    holds all groups, however many there are.
    """
    from cinesift.functions.numbers import round_half_up

    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(alias, round_half_up(F.col(count_col) * F.lit(100), total, digits))


def distinct_pairs(array_col: Column | str, separator: str = " + ") -> Column:
    """Labels ``a + b`` for every unordered pair of different elements, ``a < b``.

    Elements are de-duplicated and sorted (binary order) first, so a film's repeated
    genre counts once; the work is per row and proportional to that row's own pairs.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    items = F.array_sort(F.array_distinct(arr))
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda y: F.concat(x, F.lit(separator), y),
            ),
        )
    )


def total(df: DataFrame, column: str, alias: str = "total") -> DataFrame:
    """One row: the sum of ``column`` as a long, 0 for an empty table."""
    return df.agg(F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0).cast("long")).alias(alias))


def grouped_lower_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    alias: str = "median",
    bucket_bits: int = 12,
    small_groups: bool = False,
) -> DataFrame:
    """Exact lower median of an integer column per group, with bounded per-task state.

    Returns one row per group with non-NULL values: ``groups..., alias`` (a long), the
    value at position ceil(n/2) of the group's ascending values.

    A single aggregate would hold every distinct value of a group in one task, which for
    a group with a third of all rows grows with the data. Here the selection runs in two
    rounds of counting: first per (group, value >> ``bucket_bits``), locating the bucket
    that holds the middle rank with a running sum over the group's buckets; then per
    (group, value) inside that bucket only, locating the value. Counting is combined
    map-side, and each window holds at most the group's bucket count or
    2^``bucket_bits`` values. ``small_groups`` broadcasts the one-row-per-group target
    table; set it only when the number of groups is bounded (for example a year range).
    """
    groups = list(groups)
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("long").alias("__v"))
    rows = rows.withColumn("__b", F.shiftright("__v", bucket_bits))

    def locate(counts: DataFrame, order_col: str, rank: Column) -> DataFrame:
        running = Window.partitionBy(*groups).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cum = F.sum("__n").over(running)
        with_cum = counts.withColumn("__cum", cum)
        return with_cum.where((F.col("__cum") >= rank) & (F.col("__cum") - F.col("__n") < rank))

    coarse = rows.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__n"))
    coarse = coarse.withColumn("__total", F.sum("__n").over(Window.partitionBy(*groups)))
    middle = F.call_function("div", F.col("__total") + 1, F.lit(2))
    target = locate(coarse, "__b", middle).select(
        *groups, "__b", (middle - (F.col("__cum") - F.col("__n"))).alias("__r")
    )
    if small_groups:
        target = F.broadcast(target)
    fine = (
        rows.join(target, [*groups, "__b"])
        .groupBy(*groups, "__v", "__r")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return locate(fine, "__v", F.col("__r")).select(*groups, F.col("__v").alias(alias))
