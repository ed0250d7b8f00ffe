"""The inbox stream: old files, files that land again, failures and stops."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from ridecell.plans.batch_job import StorePaths, process_batch
from ridecell.sources import fs
from ridecell.streaming.gold_stream import apply_files, file_batch_id, stream_to_gold, unreadable_files
from ridecell.streaming.ingest import ingest_stream, read_landed
from tests.oracle import rows_of_spark

DAY = 86_400


def land(tables, inbox, name, low, high, age_days=0.0):
    """Put some trips into the inbox as one file, made the given number of days ago."""
    os.makedirs(inbox, exist_ok=True)
    rows = pq.read_table(f"{tables}/trip_records.parquet").slice(low, high - low + 1)
    path = os.path.join(inbox, name)
    pq.write_table(rows, path)
    then = time.time() - age_days * DAY
    os.utime(path, (then, then))
    return rows.num_rows


@pytest.fixture
def folders(tmp_path):
    return tuple(str(tmp_path / name) for name in ("inbox", "bronze", "checkpoint"))


def test_old_and_relanded_files_land_once(spark, tables_small, folders):
    inbox, bronze, checkpoint = folders
    run = lambda: ingest_stream(spark, inbox, bronze, checkpoint).awaitTermination()
    total = land(tables_small, inbox, "batch_0000001.parquet", 0, 99, age_days=30)
    run()
    total += land(tables_small, inbox, "batch_0000002.parquet", 100, 199)
    run()
    # older than anything the file source would look at by default
    total += land(tables_small, inbox, "batch_0000003.parquet", 200, 299, age_days=20)
    land(tables_small, inbox, "batch_0000001.parquet", 0, 99)
    run()
    assert read_landed(spark, bronze).count() == total


def test_replay_after_a_stop_between_files_counts_each_once(spark, tables_small, tmp_path, folders):
    inbox, _, _ = folders
    names = [f"batch_000000{i}.parquet" for i in range(3)]
    for i, name in enumerate(names):
        land(tables_small, inbox, name, i * 100, i * 100 + 99)
    files = [os.path.join(inbox, name) for name in names]
    once, stopped = (StorePaths.under(str(tmp_path / name)) for name in ("once", "stopped"))
    quarantine = str(tmp_path / "held")

    def failing(spark, rows, paths, batch_id):
        if batch_id == file_batch_id("s", files[1]) or batch_id == "s-0":
            raise RuntimeError("made to fail")
        return process_batch(spark, rows, paths, batch_id)

    apply_files(spark, files, "s", 0, once, failing, quarantine, retries=0)
    held = spark.read.parquet(quarantine).count()
    # the first two files were handled before the stop
    apply_files(spark, files[:1], "s", 0, stopped, failing, quarantine, retries=0)
    apply_files(spark, files, "s", 0, stopped, failing, quarantine, retries=0)
    assert rows_of_spark(stopped.gold_store(spark).read_gold()) == rows_of_spark(once.gold_store(spark).read_gold())
    assert spark.read.parquet(quarantine).count() == held > 0


def test_one_bad_file_does_not_make_all_others_come_singly(spark, tables_small, tmp_path, folders):
    inbox, _, _ = folders
    files = [os.path.join(inbox, f"batch_{i:07d}.parquet") for i in range(18)]
    for i, path in enumerate(files):
        land(tables_small, inbox, os.path.basename(path), i * 20, i * 20 + 19)
    calls = []

    def failing(spark, rows, paths, batch_id):
        calls.append(batch_id)
        if len(calls) == stop_at:
            raise KeyboardInterrupt("a stop made up for this test")
        if any(name.endswith("batch_0000001.parquet") for name in rows.inputFiles()):
            raise RuntimeError("made to fail")
        return process_batch(spark, rows, paths, batch_id)

    whole = StorePaths.under(str(tmp_path / "whole"))
    process_batch(spark, spark.read.parquet(*files[:1], *files[2:]), whole, "all but one")
    expected = rows_of_spark(whole.gold_store(spark).read_gold())
    paths, quarantine, stop_at = StorePaths.under(str(tmp_path / "store")), str(tmp_path / "held"), 9
    with pytest.raises(KeyboardInterrupt):
        apply_files(spark, files, "s", 0, paths, failing, quarantine, retries=0)
    stop_at = None
    apply_files(spark, files, "s", 0, paths, failing, quarantine, retries=0)
    assert rows_of_spark(paths.gold_store(spark).read_gold()) == expected
    assert spark.read.parquet(quarantine).count() == 20
    assert len(calls) < len(files)


def test_unreadable_file_is_noted_and_the_next_are_applied(spark, tables_small, tmp_path, folders):
    inbox, _, checkpoint = folders
    land(tables_small, inbox, "batch_0000001.parquet", 0, 99)
    with open(os.path.join(inbox, "batch_0000002.parquet"), "wb") as file:
        file.write(b"PAR1 cut short on purpose for this test")
    land(tables_small, inbox, "batch_0000003.parquet", 100, 199)
    paths, quarantine = StorePaths.under(str(tmp_path / "store")), str(tmp_path / "held")
    stream_to_gold(spark, inbox, paths, checkpoint, quarantine=quarantine, retries=0).awaitTermination()
    noted = spark.read.parquet(unreadable_files(quarantine)).collect()
    assert [os.path.basename(row.source_file) for row in noted] == ["batch_0000002.parquet"]
    assert noted[0].error
    assert paths.gold_store(spark).read_gold().selectExpr("sum(total_trips)").first()[0] > 100


def test_missing_snapshot_is_an_error(spark, tables_small, tmp_path):
    paths = StorePaths.under(str(tmp_path / "store"))
    trips = spark.read.parquet(f"{tables_small}/trip_records.parquet")
    process_batch(spark, trips.limit(100), paths, "first")
    store = paths.gold_store(spark)
    fs.delete_tree(spark, store.snapshot_path())
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        process_batch(spark, trips, paths, "second")
