"""Banding and bucketing of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(
    c: Column | str,
    thresholds: Sequence[tuple[float, str]],
    otherwise: str,
    null_label: str,
) -> Column:
    """Label a value by the first threshold it reaches (``value >= threshold``).

    Thresholds are tried in the given order; NULL gets ``null_label`` and everything
    below the last threshold gets ``otherwise``.
    """
    value = F.col(c) if isinstance(c, str) else c
    expr = None
    for threshold, label in thresholds:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.when(value.isNull(), F.lit(null_label)) if expr is None else expr.when(
        value.isNull(), F.lit(null_label)
    )
    return expr.otherwise(F.lit(otherwise))


def bucket(c: Column | str, width: int, null_value: int = 0) -> Column:
    """Truncate an integer to a multiple of ``width`` (1999 -> 1990); NULL -> ``null_value``."""
    value = F.col(c) if isinstance(c, str) else c
    return F.coalesce(value - value % F.lit(width), F.lit(null_value))
