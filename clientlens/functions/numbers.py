"""Exact sums and null-safe ratios.

Revenue is summed as integer cents. This is faster than decimal arithmetic and equally exact, so row
order cannot affect comparisons. Sums above 92 quadrillion raise an overflow error in ANSI mode,
Spark's default. Amounts are converted to doubles only for output.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def to_cents(amount: Column | str) -> Column:
    """Convert a revenue amount to integer cents.

    Exact up to 15 digits, where floating-point error is well below half a cent. Revenue has 12.
    """
    return F.rint(_to_column(amount).cast("double") * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a currency amount, rounded to the nearest double."""
    return _to_column(cents) / 100


def profit_from_cents(cents: Column | str, margin: Decimal) -> Column:
    """Compute profit from revenue in cents, rounded to the nearest double.

    The margin is applied as an integer ratio: a double cannot represent 0.3 exactly, but it can
    multiply by 3 exactly and then divide by 10.
    """
    numerator, denominator = (margin / 100).as_integer_ratio()
    return _to_column(cents) * float(numerator) / float(denominator)


def to_wide_decimal(whole_number: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` for products that would overflow 64 bits."""
    return _to_column(whole_number).cast("decimal(38,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def exact_mean(column: Column | str) -> Column:
    """Return the mean of non-null values, avoiding the limited decimal scale of Spark's ``avg``."""
    return safe_divide(F.sum(column), F.count(column))
