"""Laws of store upkeep: withdrawn batches, merged files and folded commit records."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ridecell.operators.commits import folded_commits
from ridecell.plans import upkeep
from ridecell.plans.batch_job import StorePaths, apply_landed_batches, pending_batches, process_batch
from ridecell.plans.storage import SILVER_PARTITION_COUNTS_SQL, applied_stores
from ridecell.schemas import BATCH_ID, BRONZE_COLUMNS, BRONZE_SCHEMA
from ridecell.sources.bronze import by_batch_file, landing_order
from ridecell.sources.catalog import register_tables
from ridecell.sources.silver_store import append_silver, read_silver, silver_months
from ridecell.sources.tables import read_table, read_trip_records
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_jobs_match_expected_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(upkeep.withdraw_batch(spark, folder), folder, upkeep.WITHDRAW_BATCH_SQL)
    months = upkeep.compact_silver_files(spark, folder)
    assert rows_of_spark(months.drop("files_before", "files_after")) == rows_of_duck(duck(folder), SILVER_PARTITION_COUNTS_SQL)
    assert all(row.files_after == 1 <= row.files_before for row in months.collect())


def test_commit_records_match_expected_sql(spark, tables_small):
    assert_same(upkeep.gold_commit_log_compaction(spark, tables_small), tables_small, upkeep.GOLD_COMMIT_LOG_COMPACTION_SQL)


def test_withdrawn_batches_leave_and_come_back(spark, tables_small):
    paths, name = applied_stores(spark, tables_small), upkeep.first_batch(spark, tables_small)
    gold = lambda: rows_of_spark(paths.gold_store(spark).read_gold())
    silver = lambda: rows_of_spark(read_silver(spark, paths.silver))
    landing, trips = read_table(spark, tables_small, "batch_files"), read_trip_records(spark, tables_small)
    batch = trips.where(F.col("batch_file") == name)
    before = gold(), silver()
    assert upkeep.withdraw(spark, paths, "never-applied") is None and (gold(), silver()) == before
    for _ in range(2):  # the second time a batch comes and goes is like the first
        assert upkeep.withdraw(spark, paths, name)
        without = gold(), silver()
        own = read_silver(spark, paths.silver, with_batch_id=True).where(F.col(BATCH_ID).startswith(name))
        assert not own.head(1) and sum(without[1].values()) < sum(before[1].values())
        assert upkeep.withdraw(spark, paths, name) is None and (gold(), silver()) == without
        # the landing log doesn't bring it back, only an explicit run does
        assert pending_batches(spark, landing, paths) == []
        register_tables(spark, "withdrawn_test", paths.silver, paths.gold_store(spark).snapshot_path())
        assert spark.table("withdrawn_test.silver_rides").count() == sum(without[1].values())
        process_batch(spark, batch, paths, name)
        assert (gold(), silver()) == before
        assert process_batch(spark, batch, paths, name) is None


def test_withdrawing_leaves_null_or_zero_totals(spark, tmp_path):
    paths = StorePaths.under(str(tmp_path))
    row = read_trips(spark, "2009-01-05 08:15:00", None)
    process_batch(spark, row, paths, "no fare")
    alone = rows_of_spark(paths.gold_store(spark).read_gold())
    process_batch(spark, read_trips(spark, "2009-01-05 08:20:00", 7.5), paths, "fare")
    process_batch(spark, read_trips(spark, "2009-01-05 09:20:00", 7.5), paths, "other hour")
    upkeep.withdraw(spark, paths, "fare")
    upkeep.withdraw(spark, paths, "other hour")
    assert rows_of_spark(paths.gold_store(spark).read_gold()) == alone
    process_batch(spark, read_trips(spark, "2009-01-05 08:20:00", 0.0), paths, "free")
    free = rows_of_spark(paths.gold_store(spark).read_gold())
    process_batch(spark, read_trips(spark, "2009-01-05 08:20:00", 7.5), paths, "fare")
    upkeep.withdraw(spark, paths, "fare")
    assert rows_of_spark(paths.gold_store(spark).read_gold()) == free != alone


def read_trips(spark, pickup, fare):
    """One made-up raw trip."""
    values = {
        "Trip_Pickup_DateTime": pickup, "Trip_Dropoff_DateTime": pickup, "Passenger_Count": 1, "Trip_Distance": 2.5,
        "Start_Lon": -73.98, "Start_Lat": 40.75, "End_Lon": -73.97, "End_Lat": 40.76, "Fare_Amt": fare,
    }
    return spark.createDataFrame([tuple(values.get(name) for name in BRONZE_COLUMNS)], BRONZE_SCHEMA)


def test_merged_files_hold_the_same_rows(spark, tables_small):
    paths, name = applied_stores(spark, tables_small), upkeep.first_batch(spark, tables_small)
    rows = lambda: rows_of_spark(read_silver(spark, paths.silver))
    files = lambda: {(m.year, m.month): m.files for m in silver_months(spark, paths.silver)}
    silver = read_silver(spark, paths.silver).persist()
    append_silver(silver.where("pickup_month = 1").limit(5), paths.silver, "stopped before its Gold commit")
    before, many = rows(), files()
    upkeep.compact_silver(spark, paths)
    assert rows() == before
    once = files()
    assert once[2009, 1] == 2 and once[2009, 2] == 1 and all(once[m] <= n for m, n in many.items())
    upkeep.compact_silver(spark, paths)
    assert (rows(), files()) == (before, once)
    trips = read_trip_records(spark, tables_small).where(F.col("batch_file") == name)
    assert process_batch(spark, trips, paths, name) is None and rows() == before
    # a batch inside merged files can be withdrawn, and later batches are merged with them
    upkeep.withdraw(spark, paths, name)
    assert sum(rows().values()) < sum(before.values())
    process_batch(spark, trips, paths, name)
    assert rows() == before and files() != once
    upkeep.compact_silver(spark, paths)
    assert (rows(), files()) == (before, once)


def test_checkpoints_fold_like_all_commits(spark):
    rng = random.Random(2)
    schema = "version long, snapshot string, batch_files array<string>, withdrawn array<string>"
    names = ["é", "Z", "a", "b#1", None]
    rows = [(v, f"s{v}", rng.choice([None, [], [rng.choice(names)], ["b", "z"]]), [rng.choice("abz")] if v % 7 == 3 else None) for v in range(3, 40) if v % 5]
    commits = spark.createDataFrame(rng.sample(rows + rows[:9], len(rows) + 9), schema)
    whole = rows_of_spark(folded_commits(commits))
    for middle in (0, 3, 20, 99):
        earlier = folded_commits(commits.where(F.col("version") <= middle))
        assert rows_of_spark(folded_commits(commits, earlier)) == whole
    assert folded_commits(commits.limit(0)).count() == 0
    plain = folded_commits(commits.drop("withdrawn")).first()
    assert plain.applied_batches == sorted({name for row in rows for name in row[2] or [] if name})
    assert (plain.version, plain.snapshot, plain.commits) == (39, "s39", len(rows))


def test_a_folded_store_goes_on(spark, tables_small):
    paths, name = applied_stores(spark, tables_small), upkeep.first_batch(spark, tables_small)
    store = paths.gold_store(spark)
    assert store.fold_commits() == store.fold_commits() == store.latest_version()
    before, version = rows_of_spark(store.read_gold()), store.latest_version()
    trips = read_trip_records(spark, tables_small).where(F.col("batch_file") == name)
    assert process_batch(spark, trips, paths, name) is None
    upkeep.withdraw(spark, paths, name)
    assert store.versions() == [version, version + 1] and rows_of_spark(store.read_gold(version)) == before
    assert store.fold_commits() == version + 1 and store.history(name) == (False, 1)
    assert store.known_batches().where(F.col("batch") == name).count() == 1
    process_batch(spark, trips, paths, name)
    assert rows_of_spark(store.read_gold()) == before and rows_of_spark(store.read_gold(1)) != before
    store.fold_commits()
    assert store.history(name) == (True, 1)


def test_a_large_batch_file_is_spread_over_tasks(spark, tables_mid, tmp_path):
    trips = read_trip_records(spark, tables_mid).withColumn("batch_file", F.lit("large.parquet"))
    trips.repartition(8).write.parquet(str(tmp_path / "trips"))
    trips = spark.read.parquet(str(tmp_path / "trips"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        with by_batch_file(trips) as files:
            assert len(files.inputFiles()) > 3 and files.count() == trips.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_groups_apply_withdrawn_batches_again(spark, tables_small):
    paths, landing = applied_stores(spark, tables_small), read_table(spark, tables_small, "batch_files")
    before = rows_of_spark(read_silver(spark, paths.silver))
    names = landing_order(landing)
    upkeep.withdraw(spark, paths, names[0])
    trips = read_trip_records(spark, tables_small)
    apply_landed_batches(spark, landing, trips, paths, batches=names, group_size=3)
    assert rows_of_spark(read_silver(spark, paths.silver)) == before
