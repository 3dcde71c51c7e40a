"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = "decimal(18,2)"
CURRENCY_SUM = "decimal(28,2)"


def cents_to_units(cents: Column) -> Column:
    """Integer cents to currency units with two places, exactly: 1234 gives 12.34."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(CURRENCY)


def as_sum(value: Column) -> Column:
    """Cast a money expression to the type of a money sum."""
    return value.cast(CURRENCY_SUM)


def exact_sum(value: Column) -> Column:
    """Sum of a money column as decimal(28,2); null when every value is null."""
    return F.sum(value).cast(CURRENCY_SUM)


def zero_if_null(value: Column) -> Column:
    """Replace a null money value by 0.00."""
    return F.coalesce(value, F.lit(0).cast(CURRENCY_SUM))
