"""Aggregation and rounding of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_exact_decimal(amount: Column) -> Column:
    """Cast to decimal so that sums are order-independent and stay exact when large terms cancel."""
    return amount.cast("decimal(38,12)")


def round_half_even(amount: Column) -> Column:
    """Round to the nearest integer, with ties to even.

    Returns null on BIGINT overflow so that a single outlier price cannot fail the job.
    """
    return F.rint(amount).try_cast("bigint")


def to_cents(amount: Column) -> Column:
    """Convert ``amount`` to integer cents, rounding half away from zero.

    ``round`` gives the same result but allocates a decimal object for every row.
    """
    cents = amount * 100
    nearest = F.rint(cents)
    is_tie = F.abs(cents - nearest) == 0.5
    return F.when(is_tie, cents + F.signum(cents) / 2).otherwise(nearest).cast("bigint")
