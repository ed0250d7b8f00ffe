"""Distinct trips, cell pairs, and model work on trips with known fares or without ids."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridecell.operators import gold
from ridecell.operators.occupancy import trips_under_way
from ridecell.operators.ranking import ROWS_PER_PARTITION, partitions_for
from ridecell.operators.silver import to_silver
from ridecell.plans import batch_job, summary
from ridecell.plans.training import predict, train
from ridecell.session import run_folder
from ridecell.sources.bronze import by_batch_file
from ridecell.sources.tables import read_trip_records
from tests.oracle import assert_same

CASES = [
    (summary.cell_to_cell_trips, summary.CELL_TO_CELL_TRIPS_SQL),
    (summary.deduplicated_silver, summary.DEDUPLICATED_SILVER_SQL),
    (summary.trips_under_way, summary.TRIPS_UNDER_WAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables_mid, tables_odd, job, sql):
    for tables in (tables_mid, tables_odd):
        assert_same(job(spark, tables), tables, sql)


def test_stretches_go_on_over_midnight_and_changes_of_trip(spark):
    rows = [
        ("a", "2014-01-01 10:00:00", "2014-01-04 09:00:00"),  # longer than two days without any change
        ("a", "2014-01-01 23:00:00", "2014-01-01 23:30:00"),
        ("a", "2014-01-01 23:30:00", "2014-01-02 00:10:00"),  # begins as the last one ends
        ("a", "2014-01-05 08:00:00", "2014-01-05 08:00:00"),  # no duration
        ("b", "2014-01-01 10:00:00", None),
        (None, "2014-01-01 10:00:00", "2014-01-01 11:00:00"),
    ]
    trips = spark.createDataFrame(rows, "start_geo_hash string, start_time string, end_time string")
    trips = trips.withColumn("start_time", F.to_timestamp("start_time")).withColumn("end_time", F.to_timestamp("end_time"))
    found = trips_under_way(trips).orderBy("from_time").select("start_geo_hash", "from_time", "to_time", "trips_under_way")
    assert [(r[0], f"{r[1]:%d %H:%M}", f"{r[2]:%d %H:%M}", r[3]) for r in found.collect()] == [
        ("a", "01 10:00", "01 23:00", 1),
        ("a", "01 23:00", "02 00:10", 2),
        ("a", "02 00:10", "04 09:00", 1),
    ]
    assert trips_under_way(trips.limit(0)).count() == 0


def test_partitions_grow_with_rows():
    assert partitions_for(1000, 8) == 8
    assert partitions_for(100 * ROWS_PER_PARTITION + 1, 8) == 101


def test_trips_without_ids_train_and_known_fares_stay(spark, tables_small):
    silver = to_silver(read_trip_records(spark, tables_small))
    run = train(spark, silver.drop("trip_id"), "fare", run_folder(spark, "models"), algorithm="lr")
    order = ["start_time", "Start_Lat", "Start_Lon", "End_Lat", "End_Lon", "Passenger_Count"]
    rows = run.split.orderBy("row_number").select("row_number", *order).collect()
    assert [r.row_number for r in rows] == list(range(1, len(rows) + 1))
    assert [tuple(r)[1:] for r in rows] == sorted(tuple(r)[1:] for r in rows)

    # Fares that a label filter would drop stay beside the prediction, and don't influence it.
    odd_fares = silver.withColumn("Fare_Amt", F.when(F.col("Passenger_Count") > 1, F.lit(-1.0)))
    scored = {}
    for name, trips in (("known", silver), ("odd", odd_fares)):
        out = predict(spark, trips, run.path, "fare", run_folder(spark, name))
        assert {"end_time", "Fare_Amt", "trip_duration_sec"} <= set(out.columns)
        scored[name] = sorted(r.prediction for r in out.collect())
    assert scored["known"] == scored["odd"] and all(map(math.isfinite, scored["known"]))


def test_one_batch_reads_only_its_own_files(spark, tables_small):
    bronze = read_trip_records(spark, tables_small)
    name = bronze.select(F.max("batch_file")).first()[0]
    with by_batch_file(bronze) as files:
        batch = files.where(F.col("batch_file") == name)
        read = {r[0] for r in batch.select(F.input_file_name()).distinct().collect()}
        assert read and all(f"batch_file={name}/" in path for path in read)
        assert "PartitionFilters: [isnotnull(batch_file" in batch._jdf.queryExecution().toString()
        assert batch.count() == bronze.where(F.col("batch_file") == name).count()
        assert files.count() == bronze.count()


def test_states_of_several_batches_are_spread_over_the_cores(spark):
    columns = "start_geo_hash string, pickup_hour int, total_trips long, total_fare double, " + (
        "total_recorded_distance double, total_haversine_distance double"
    )
    state = gold.state_units(spark.createDataFrame([(f"cell{i}", 1, 1, 2.0, 3.0, 4.0) for i in range(50)], columns))
    units = state.withColumn("turn", F.lit(2).cast("long"))
    states = gold.states_in_turn(state, units, 3)
    assert {r.turn: r.n for r in states.groupBy("turn").agg(F.sum("total_trips").alias("n")).collect()} == {1: 50, 2: 100, 3: 100}
    if spark.sparkContext.defaultParallelism > 1:
        assert states.select(F.spark_partition_id()).distinct().count() > 1


def test_long_backlogs_are_applied_in_few_parts_up_to_a_faulty_batch(spark, monkeypatch):
    names, calls, applied = [f"{i:02d}.parquet" for i in range(40)], [], []

    def process(spark, bronze, paths, names, grid, commit_each):
        calls.append(names)
        if "33.parquet" in names:
            raise ValueError("unreadable")
        applied.extend(names)

    monkeypatch.setattr(batch_job, "process_file_group", process)
    monkeypatch.setattr(batch_job, "BATCHES_A_JOB", 2)
    paths = batch_job.StorePaths.fresh(spark, "backlog")
    batch_job.apply_landed_batches(spark, None, None, paths, batches=names[:33])
    assert len(calls) <= 8 and applied == names[:33]
    applied.clear()
    with pytest.raises(ValueError, match="unreadable"):
        batch_job.apply_landed_batches(spark, None, None, paths, batches=names)
    assert applied == names[:33]
