"""Column expressions built only from Spark built-ins, so they stay inside code generation."""

from cinesift.functions.numbers import (
    exact_mean,
    exact_stddev,
    first_number,
    int_mean_half_up,
    integer_divide,
    lenient_double,
    lenient_int,
    mean_half_up,
    round_half_up,
    scrub_double,
    scrub_int,
    stddev_half_up,
    sum_scaled,
)
from cinesift.functions.text import (
    UNICODE_WHITESPACE,
    split_keep_all,
    split_stripped,
    split_words,
    strip_unicode,
    token_count,
)
from cinesift.functions.bands import band, bucket

__all__ = [
    "UNICODE_WHITESPACE",
    "band",
    "bucket",
    "exact_mean",
    "exact_stddev",
    "first_number",
    "int_mean_half_up",
    "integer_divide",
    "lenient_double",
    "lenient_int",
    "mean_half_up",
    "round_half_up",
    "scrub_double",
    "scrub_int",
    "stddev_half_up",
    "sum_scaled",
    "split_keep_all",
    "split_stripped",
    "split_words",
    "strip_unicode",
    "token_count",
]
