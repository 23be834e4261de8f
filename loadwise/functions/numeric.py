"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round to ``places`` decimals as ``round(x * 10^n) / 10^n`` in double arithmetic.

    Halves round away from zero. Scaling first matches the rounding the reports
    were specified with; ``round(x, n)`` can differ on values such as 23/40.
    """
    scale = float(10 ** places)
    return F.round(x.cast("double") * scale) / scale


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# Values below the limit are added as decimals with 12 fractional digits; a million million of them fit in one sum.
EXACT_SUM_TYPE = "decimal(38,12)"
EXACT_BELOW = 1e14


def order_free_sum(x: Column) -> Column:
    """Sum of a double column whose result does not depend on the order rows arrive in.

    Adding doubles is not associative, so a plain ``sum`` can change in its
    last bits with the partitioning or shuffle order, and two builds of the
    same data would no longer compare equal. Each value is rounded to 12
    decimals and added exactly as a decimal; the total is cast back to double.
    NaN, infinite values and those of ``EXACT_BELOW`` or more are summed as
    doubles beside the others and added at the end. NULLs are skipped; a sum
    over only NULLs is NULL.
    """
    small = F.abs(x) < EXACT_BELOW
    exact = F.sum(F.when(small, x).cast(EXACT_SUM_TYPE)).cast("double")
    large = F.sum(F.when(~small, x))
    return F.coalesce(exact + large, exact, large)
