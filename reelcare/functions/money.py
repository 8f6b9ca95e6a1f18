"""Exact monetary arithmetic. Decimals keep sums independent of how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
PERCENTAGE_TYPE = "decimal(5,2)"


def total_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return total_or_zero(F.sum(amount))


def apply_percentage(amount: Column, percentage: Column) -> Column:
    """Return the given percentage of the amount, rounded once to cents (half away from zero)."""
    return F.round(amount * percentage / 100, 2).cast(TOTAL_TYPE)


def price_text(price: Column) -> Column:
    """Format a price with a decimal point, two decimal places and no thousands separator."""
    return price.cast(PRICE_TYPE).cast("string")
