"""Exploratory rebuild and sampling."""

from __future__ import annotations

import math

import pytest

from ridecell.plans import cleaning, exploration
from tests.oracle import assert_same, rows_of_spark

CASES = [
    (exploration.exploratory_silver, exploration.EXPLORATORY_SILVER_SQL),
    (exploration.exploratory_rebuild, exploration.EXPLORATORY_REBUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), tables_odd, sql)


def test_sample_is_a_bounded_sub_multiset(spark, tables_mid):
    population = rows_of_spark(cleaning.clean_trips_loose(spark, tables_mid))
    sample = exploration.sample_trips(spark, tables_mid)
    picked = rows_of_spark(sample)
    assert not (picked - population)
    n, k = sum(population.values()), sum(picked.values())
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n)
    assert sample.rdd.getNumPartitions() == 10


def test_sample_repeats_with_the_same_seed(spark, tables_mid):
    first = rows_of_spark(exploration.sample_trips(spark, tables_mid))
    again = rows_of_spark(exploration.sample_trips(spark, tables_mid))
    assert first == again


def test_sampled_rebuild_counts_only_sampled_trips(spark, tables_mid):
    summary = exploration.exploratory_rebuild_sampled(spark, tables_mid)
    total = summary.agg({"total_trips": "sum"}).first()[0]
    n = cleaning.clean_trips_loose(spark, tables_mid).count()
    assert abs(total - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n)
