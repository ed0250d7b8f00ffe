"""Global ranking, the chronological split and the metric definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridecell.operators.metrics import mape, median_absolute_error, metric_set, regression_metrics
from ridecell.operators.ranking import SplitBounds, SplitError, chronological_split, global_row_number, split_audit


@pytest.mark.parametrize("n,sizes", [(3, (1, 1, 1)), (90, (62, 14, 14)), (100, (70, 15, 15))])
def test_split_sizes(n, sizes):
    b = SplitBounds.of(n)
    assert (b.train_end, b.validation_end - b.train_end, n - b.validation_end) == sizes


def test_split_needs_three_rows():
    with pytest.raises(SplitError):
        SplitBounds.of(2)


def test_global_rank_equals_sorted_order_with_a_hot_group_of_copies(spark):
    # A third of the rows are identical copies; nulls sort last.
    rows = [(i % 97, f"k{i % 13}") for i in range(600)] + [(50, "hot")] * 300 + [(None, "z")] * 7
    df = spark.createDataFrame(rows, "t long, k string").repartition(5)
    ranked = global_row_number(df, [F.col("t").asc_nulls_last(), F.col("k").asc_nulls_last()], partitions=6)
    got = [(r.t, r.k) for r in ranked.orderBy("row_number").collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert got == want
    numbers = sorted(r.row_number for r in ranked.select("row_number").collect())
    assert numbers == list(range(1, len(rows) + 1))


def test_split_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).select(F.col("id").alias("x"), (F.col("id") % 7).cast("timestamp").alias("start_time"),
                                  F.col("id").cast("string").alias("trip_id"))
    split, _ = chronological_split(df)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_split_is_complete_disjoint_and_ordered(spark):
    df = spark.range(500).select(
        (F.col("id") % 37).cast("timestamp").alias("start_time"), (F.col("id") % 11).cast("string").alias("trip_id")
    )
    split, bounds = chronological_split(df)
    audit = {r.split: r for r in split_audit(split, min_rows=10).collect()}
    assert sum(r.rows for r in audit.values()) == 500
    assert audit["train"].max_start_time <= audit["validation"].min_start_time
    assert audit["validation"].max_start_time <= audit["test"].min_start_time
    assert split.select("row_number").distinct().count() == 500


def test_split_audit_fails_on_small_splits(spark):
    df = spark.range(50).select(F.col("id").cast("timestamp").alias("start_time"), F.lit("a").alias("trip_id"))
    split, _ = chronological_split(df)
    with pytest.raises(SplitError):
        split_audit(split, min_rows=100)


def _scored(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 3.0), (10.0, 6.0)], "label double, prediction double")


def test_metric_example(spark):
    m = regression_metrics(_scored(spark)).first()
    assert m.rows == 4
    assert math.isclose(m.rmse, 2.121320, abs_tol=1e-6)
    assert math.isclose(m.mae, 1.5)
    assert math.isclose(m.r2, 0.630769, abs_tol=1e-6)
    assert median_absolute_error(_scored(spark), rel_error=0.0).first().median_absolute_error == 1.0
    assert median_absolute_error(_scored(spark)).first().median_absolute_error == 1.0
    assert math.isclose(mape(_scored(spark)).first().mape_percent, 21.666667, abs_tol=1e-6)


def test_constant_label_has_null_r2_and_fails_the_metric_set(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    assert regression_metrics(df).first().r2 is None
    with pytest.raises(ValueError):
        metric_set(df)


def test_mape_without_rows_is_null(spark):
    df = spark.createDataFrame([(0.5, 2.0), (1.0, 4.0)], "label double, prediction double")
    row = mape(df).first()
    assert row.rows_used == 0 and row.mape_percent is None


def test_approximate_median_is_an_observed_value_near_the_middle(spark):
    df = spark.range(10001).select((F.col("id") * 7 % 10001).cast("double").alias("label"), F.lit(0.0).alias("prediction"))
    m = median_absolute_error(df, rel_error=0.01).first().median_absolute_error
    assert m == int(m) and abs(m - 5000) <= 0.01 * 10001
