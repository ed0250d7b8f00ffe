"""Exact money and distance arithmetic.

Doubles that stand for decimal amounts are summed as decimals, so sums are
exact and do not depend on the order in which partitions are combined.
Averages are rounded half up from the decimal quotient, which a division of
doubles cannot guarantee on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for NaN,
    for both infinities and for null.
    """
    return F.coalesce(F.abs(x) < F.lit(INF), F.lit(False))


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


# Twelve decimals, and room for sums below 1e26.
EXACT = T.DecimalType(38, 12)
LARGEST_VALUE = 1e20
LARGEST_TOTAL = 1e24


def exact(x: Column, largest: float = LARGEST_VALUE) -> Column:
    """``x`` as an exact decimal (null unless finite), from the double's shortest decimal text.

    A magnitude above ``largest`` counts as ``largest``: a corrupt value still
    shows in its total, and cannot make the sum fail.
    """
    bounded = F.least(F.greatest(x, F.lit(-largest)), F.lit(largest))
    return F.when(is_finite(x), bounded).cast(EXACT)


def rounded_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``digits`` places, as a double.

    Null when ``total`` is null or ``count`` is not positive.  The decimal
    quotient has twelve places, so a total in cents is rounded correctly for
    counts below ten billion.
    """
    quotient = total.cast(EXACT) / F.when(count > 0, count).cast(T.DecimalType(20, 0))
    return F.round(quotient, digits).cast(T.DoubleType())


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Half-up rounding of a double via its shortest decimal text (Spark's ``round``)."""
    return F.round(x, digits)
