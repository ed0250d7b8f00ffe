"""Physical plans: pushdown, pruning, no Python in the row path, partial aggregation."""

from __future__ import annotations

from ridecell.operators import gold
from ridecell.operators.silver import to_silver
from ridecell.plans import storage
from ridecell.sources.bronze import read_batch
from ridecell.sources.tables import read_trip_records, table_path


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_silver_has_no_python_and_prunes_columns(spark, tables_mid):
    plan = _plan(to_silver(read_trip_records(spark, tables_mid)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(" in plan and "GreaterThan(Passenger_Count,0)" in plan
    read_schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "Fare_Amt" in read_schema and "vendor_name" not in read_schema and "Tip_Amt" not in read_schema


def test_batch_read_pushes_the_file_filter(spark, tables_mid):
    plan = _plan(read_batch(spark, table_path(tables_mid, "trip_records"), "batch_0000001.parquet"))
    assert "EqualTo(batch_file,batch_0000001.parquet)" in plan


def test_gold_aggregates_partially_before_the_shuffle(spark, tables_mid):
    units = gold.batch_units(to_silver(read_trip_records(spark, tables_mid)))
    plan = _plan(units)
    assert "partial_count" in plan and "partial_sum" in plan


def test_month_slice_prunes_partitions(spark, tables_small):
    df = storage.silver_month_slice(spark, tables_small)
    plan = _plan(df)
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "pickup_year" in filters and "= 2009)" in filters and "pickup_month" in filters
