"""Exact half-up rounding of cent totals, checked against rational arithmetic."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridecell.functions.numbers import rounded_ratio


def _half_up(c: int, n: int) -> float:
    q = Fraction(abs(c), 100 * n)
    cents = (q * 100 + Fraction(1, 2)).__floor__()
    return float(Fraction(cents if c >= 0 else -cents, 100))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_rounded_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "c long, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("c").cast("decimal(18,0)") / 100, F.col("n"))).collect()]
    assert got == [_half_up(c, n) for c, n in pairs]
