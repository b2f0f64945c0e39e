"""Number parsing and exact, order-independent rounding.

Two parsing families exist because the catalogue is read two ways:

* scrubbing (``scrub_int``, ``scrub_double``) deletes every character that cannot belong
  to a number and parses the rest, so ``1234人评价`` -> 1234 and ``8.5分`` -> 8.5;
* lenient casting (``lenient_int``, ``lenient_double``) parses only values that already
  look numeric and turns everything else into NULL, never raising under ANSI mode.

Means rounded half up are computed from exact integer sums of values scaled by
``SCALE``. Floating-point sums depend on the order in which partitions are merged, and
at a rounding boundary (x.xx5) a last-bit difference becomes a visible 0.01; integer
sums give the same answer on every cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept from each value before exact summation.
SCALE_DIGITS = 6
SCALE = 10**SCALE_DIGITS

# Plain numbers read by the lenient parsers: an integer with an optional fraction, and a
# signed decimal with an optional exponent, each with optional spaces around it.
LENIENT_INT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z"
LENIENT_DOUBLE_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_int(c: Column | str) -> Column:
    """Delete every non-digit and read the rest as an int.

    ``'1994年'`` -> 1994, ``'1,234'`` -> 1234, ``'1994.0'`` -> 19940, ``'-5'`` -> 5. Nothing
    left, or a value beyond the 32-bit range, gives NULL.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def scrub_double(c: Column | str) -> Column:
    """Keep only digits and dots and read the rest as a double.

    ``'8.5分'`` -> 8.5, ``'8.5/10'`` -> 8.51, ``'-8.5'`` -> 8.5; ``'8.5.1'`` or no digit -> NULL.
    """
    return F.regexp_replace(_col(c), "[^0-9.]", "").try_cast("double")


def first_number(c: Column | str) -> Column:
    """The first run of digits, with an optional fraction, as a double.

    An alternative to scrubbing for values where digits from different numbers must not
    be joined: ``'8.5/10'`` -> 8.5 (scrubbing gives 8.51), ``'1994.0'`` -> 1994.0,
    ``'12.3万'`` -> 12.3. NULL when the text has no digit.
    """
    return F.regexp_extract(_col(c), r"([0-9]+([.][0-9]+)?)", 1).try_cast("double")


def lenient_int(c: Column | str) -> Column:
    """Integer part of a plain number (``' 1994.0 '`` -> 1994, ``'-5'`` -> -5), else NULL.

    Accepts optional spaces, an optional sign, digits, an optional fraction and optional
    spaces. Units, commas or brackets make the value NULL, as does a 32-bit overflow.
    """
    return F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def lenient_double(c: Column | str) -> Column:
    """A signed decimal number with optional exponent, spaces trimmed; anything else NULL.

    The pattern keeps words such as ``Infinity`` and suffixes such as ``1d``, which a
    plain cast would accept, out of the result.
    """
    value = _col(c)
    return F.when(value.rlike(LENIENT_DOUBLE_PATTERN), F.trim(value).try_cast("double"))


def scaled(c: Column | str) -> Column:
    """The value times ``SCALE`` as an exact long (for magnitudes below about 9e12)."""
    return F.round(_col(c) * F.lit(SCALE)).cast("long")


def integer_divide(a: Column, b: Column) -> Column:
    """Exact long division truncated toward zero (SQL ``div``); NULL when ``b`` is 0."""
    return F.call_function("div", a, b)


def round_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """Exact ``numerator / denominator`` rounded to ``digits`` decimals, halves away from 0.

    Both arguments are integral columns; the result is a double, NULL when the
    denominator is 0 or NULL.
    """
    # Decimals leave room for groups of any size: a long times the unit would overflow.
    unit = F.lit(10**digits).cast("decimal(10,0)")
    num = (numerator.cast("decimal(27,0)") * unit).cast("decimal(36,0)")
    den = denominator.cast("decimal(36,0)")
    magnitude = integer_divide(F.abs(num) * F.lit(2) + F.abs(den), F.abs(den) * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed.cast("double") / unit.cast("double"))


def sum_scaled(c: Column | str) -> Column:
    """Aggregate: exact sum of the values scaled by ``SCALE`` (a long)."""
    return F.sum(scaled(c))


def mean_half_up(c: Column | str, digits: int) -> Column:
    """Aggregate: mean rounded half up to ``digits`` decimals, computed exactly.

    Values keep ``SCALE_DIGITS`` decimals and are summed as longs, then the quotient is
    rounded in integer arithmetic. NULLs are ignored; NULL when there is no value.
    """
    return round_half_up(sum_scaled(c), F.count(_col(c)) * F.lit(SCALE), digits)


def int_mean_half_up(c: Column | str, digits: int) -> Column:
    """Aggregate: mean of an integer column rounded half up to ``digits`` decimals."""
    return round_half_up(F.sum(_col(c).cast("long")), F.count(_col(c)), digits)


def stddev_half_up(c: Column | str, digits: int) -> Column:
    """Aggregate: sample standard deviation rounded half up (NULL for fewer than 2 values).

    Computed from exact sums (``exact_stddev``), so the rounded value never depends on
    the order in which partitions are merged.
    """
    return F.round(exact_stddev(c), digits)


# Magnitude below which a value is summed exactly after scaling.
EXACT_BOUND = 1e12


def _exact_parts(c: Column | str, digits: int):
    """Per-row scaled integer of a value, and whether it is exact at ``digits`` decimals."""
    x = _col(c)
    unit = float(10**digits)
    xs = x * F.lit(unit)
    r = F.round(xs)
    exact = (F.abs(x) < F.lit(EXACT_BOUND)) & (F.abs(xs - r) <= F.lit(1e-3))
    return x, F.when(exact, r).cast("long"), exact


def exact_mean(c: Column | str, digits: int = SCALE_DIGITS) -> Column:
    """Aggregate: mean from exact integer sums, the same on every partitioning.

    Values with at most ``digits`` decimals and a magnitude below ``EXACT_BOUND`` are
    scaled to longs and summed exactly; only the others are summed in floating point, and
    the two parts are added. NULL when there is no value.
    """
    x, xs, exact = _exact_parts(c, digits)
    n = F.count(x).cast("double")
    exact_part = F.coalesce(F.sum(xs), F.lit(0)).cast("double") / (n * F.lit(float(10**digits)))
    other_part = F.sum(F.when(~exact, x)) / n
    return F.when(n > 0, F.when(other_part.isNull(), exact_part).otherwise(exact_part + other_part))


def exact_stddev(c: Column | str, digits: int = SCALE_DIGITS) -> Column:
    """Aggregate: sample standard deviation from the exact numerator n*sum(x^2) - sum(x)^2.

    Scaled as in ``exact_mean``; the numerator is computed in exact decimal arithmetic
    and rounded once, so the result does not depend on partitioning. Falls back to the
    floating-point ``stddev_samp`` for values that are not exact or on overflow. NULL for
    fewer than two values.
    """
    x, xs, exact = _exact_parts(c, digits)
    n = F.count(x)
    big = xs.cast("decimal(38,0)")
    s1 = F.sum(xs).cast("decimal(38,0)")
    s2 = F.try_sum(F.try_multiply(big, big))
    numerator = F.try_subtract(F.try_multiply(n.cast("decimal(38,0)"), s2), F.try_multiply(s1, s1))
    all_exact = F.count_if(x.isNotNull() & ~exact) == 0
    exact_value = F.sqrt(numerator.cast("double") / (n.cast("double") * (n - 1).cast("double"))) / F.lit(float(10**digits))
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(all_exact & numerator.isNotNull(), exact_value)
        .otherwise(F.stddev_samp(x))
    )
