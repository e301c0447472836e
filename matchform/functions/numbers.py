"""Numeric expressions with explicit null handling and rounding rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    isnan,
    lit,
    rint,
    try_divide,
    when,
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if all of the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark aggregates ignore nulls but propagate NaN."""
    return when(~isnan(value), value)


def finite(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < float("inf"), value)


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places in double precision: scale up, round half to even, scale down.

    This differs from ``bround``, which rounds the decimal representation: 0.575 gives 0.57 here. Adding zero
    normalizes negative zero.
    """
    return rint(value * 100.0) / 100.0 + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_score(score: Column) -> Column:
    """Round a mean score to remove floating-point error caused by summation order, so that equal scores tie."""
    return F.round(score, 9)


def score_text(score: Column) -> Column:
    """Format a score with exactly four decimal places."""
    return format_string("%.4f", F.round(round_score(score), 4))
