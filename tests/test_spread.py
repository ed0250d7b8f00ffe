"""Spreading inputs of too few splits over the cores."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridecell.sources.tables import TASK_BYTES, spread


def test_many_splits_are_left_alone(spark):
    df = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(df) is df


def test_one_split_is_spread_without_losing_rows(spark):
    df = spark.range(0, 1000, numPartitions=1)
    out = spread(df)
    assert out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in out.collect()) == list(range(1000))


def test_large_inputs_get_more_tasks_than_cores(spark):
    out = spread(spark.range(0, 1000, numPartitions=1), 100 * TASK_BYTES + 1)
    assert out.rdd.getNumPartitions() == max(101, spark.sparkContext.defaultParallelism)
    assert out.count() == 1000


def test_one_large_row_group_is_spread_although_it_has_many_splits(spark, tmp_path):
    spark.range(0, 200_000, numPartitions=1).write.parquet(str(tmp_path / "ids"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = spark.read.parquet(str(tmp_path / "ids"))
        cores = spark.sparkContext.defaultParallelism
        assert df.rdd.getNumPartitions() > cores
        tasks = spread(df).groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == cores and sum(r["count"] for r in tasks) == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
