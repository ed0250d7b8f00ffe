"""Hand-computed Gold cases and the laws of the incremental batch job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridecell.operators import gold
from ridecell.operators.exploratory import hotspot_summary, with_running_mean_of_means
from ridecell.operators.silver import to_silver
from ridecell.plans.batch_job import StorePaths, apply_landed_batches, pending_batches, process_batch
from ridecell.plans.summary import cell_hour_fares, normalised_gold_state
from ridecell.schemas import GOLD_COLUMNS
from ridecell.sources import fs
from ridecell.sources.bronze import landing_order
from ridecell.sources.gold_store import GoldStore
from ridecell.sources.tables import read_table, read_trip_records, table_path
from tests.oracle import rows_of_spark

CELL = "x8:0:0"


def _silver_rows(spark, rows):
    """Minimal Silver rows: (hour, fare) at one cell on 2009-01-05."""
    data = [(f"2009-01-05 {h:02d}:15:00", fare, 1.0, 1.0, CELL) for h, fare in rows]
    df = spark.createDataFrame(
        data, "t string, Fare_Amt double, Trip_Distance double, haversine_miles double, start_geo_hash string"
    )
    return df.withColumn("start_time", F.to_timestamp("t")).drop("t")


def test_merge_and_running_averages_by_hand(spark):
    batch1 = gold.batch_units(_silver_rows(spark, [(8, 10.0), (8, 20.0), (9, 100.0)]))
    batch2 = gold.batch_units(_silver_rows(spark, [(8, 30.0), (11, 10.0), (11, None)]))
    rows = gold.gold_from_units(gold.merge_units(batch1, batch2)).orderBy("pickup_hour").collect()
    assert [(r.pickup_hour, r.total_trips, r.total_fare, r.avg_fare, r.running_avg_fare) for r in rows] == [
        (8, 3, 60.0, 20.0, 20.0),
        (9, 1, 100.0, 100.0, 40.0),
        (11, 2, 10.0, 5.0, 28.33),
    ]


def test_sums_keep_every_decimal_and_survive_large_values(spark):
    # Made-up fares: eighths of a dollar, and one that no meter would show.
    rows = gold.aggregate_batch(_silver_rows(spark, [(8, 0.125)] * 4 + [(9, 1e17), (9, 1.5)])).orderBy("pickup_hour")
    assert [r.total_fare for r in rows.collect()] == [0.5, 1e17]
    merged = gold.merge_gold_state(rows, rows).orderBy("pickup_hour").first()
    assert (merged.total_trips, merged.total_fare) == (8, 1.0)


def test_exploratory_average_rounds_only_the_mean(spark):
    rows = _silver_rows(spark, [(8, 0.125), (8, 0.125), (8, 0.124)])
    rows = rows.withColumn("h3_index", F.col("start_geo_hash")).withColumn("pickup_hour", F.hour("start_time"))
    assert hotspot_summary(rows).first().avg_fare == 0.12


def test_exploratory_averages_by_hand(spark):
    rows = _silver_rows(spark, [(8, 10.0), (8, 20.0), (8, 30.0), (9, 100.0), (11, 10.0), (11, None)])
    rows = rows.withColumn("h3_index", F.col("start_geo_hash")).withColumn("pickup_hour", F.hour("start_time"))
    out = with_running_mean_of_means(hotspot_summary(rows)).orderBy("pickup_hour").collect()
    assert [(r.pickup_hour, r.avg_fare, r.running_avg_fare) for r in out] == [
        (8, 20.0, 20.0),
        (9, 100.0, 60.0),
        (11, 10.0, 43.33),
    ]


def test_all_null_fares_give_null_totals(spark):
    units = gold.batch_units(_silver_rows(spark, [(3, None), (3, None)]))
    row = gold.gold_from_units(units).first()
    assert row.total_trips == 2 and row.total_fare is None and row.avg_fare is None
    assert row.running_avg_fare is None


def test_rounding_ties_go_up(spark):
    # 0.01 + 0.02 over 2 trips is exactly 0.015: half up gives 0.02.
    units = gold.batch_units(_silver_rows(spark, [(1, 0.01), (1, 0.02)]))
    assert gold.gold_from_units(units).first().avg_fare == 0.02


def test_batches_written_together_get_a_version_each(spark, tmp_path):
    batches = [[(8, 10.0), (9, 100.0)], [], [(8, 30.0), (11, None)], [(11, 2.5)]]
    units = [gold.batch_units(_silver_rows(spark, rows)) if rows else None for rows in batches]
    start = gold.batch_units(_silver_rows(spark, [(8, 5.0), (3, None)]))
    marked = [u.withColumn("turn", F.lit(i).cast("long")) for i, u in enumerate(units, 1) if u is not None]
    states = gold.states_in_turn(start, marked[0].unionByName(marked[1]).unionByName(marked[2]), len(batches))
    store = GoldStore(spark, str(tmp_path / "gold"))
    assert store.publish_in_turn(gold.gold_from_units(states, ["turn"]), list("abcd")) == 4
    assert store.versions() == [1, 2, 3, 4] and all(map(store.is_applied, "abcd"))
    assert len(fs.list_names(spark, f"{store.root}/snapshots")) == 1
    for version in store.versions():
        so_far = gold.merge_units(start, *[u for u in units[:version] if u is not None])
        assert rows_of_spark(store.read_gold(version)) == rows_of_spark(gold.gold_from_units(so_far)), version


def test_rows_that_batches_leave_alone_are_stored_once(spark, tmp_path):
    columns = "start_geo_hash string, pickup_hour int, total_trips long, total_fare double, " + (
        "total_recorded_distance double, total_haversine_distance double"
    )
    start = gold.state_units(spark.createDataFrame([(f"cell{i}", 1, 1, 2.0, 3.0, 4.0) for i in range(50)], columns))
    turn = F.substring("start_geo_hash", 5, 2).cast("long")
    units = start.withColumn("turn", turn).where("turn BETWEEN 1 AND 40")  # one cell in each batch
    store = GoldStore(spark, str(tmp_path / "gold"))
    states = gold.units_to_state(gold.states_by_turns(start, units, 40), ["first", "last"])
    assert store.publish_in_turn(states, [f"batch{i}" for i in range(40)]) == 40
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(store.root)
    assert files.count() < 50 + 40 + 50 + 1
    for version in (1, 17, 40):
        so_far = gold.merge_units(start, units.where(F.col("turn") <= version))
        assert rows_of_spark(store.read_gold(version)) == rows_of_spark(gold.gold_from_units(so_far))
    folder = spark.read.parquet(store.snapshot_path(17))
    assert rows_of_spark(folder) == rows_of_spark(store.read_gold(17))


def test_versions_written_together_may_be_empty(spark, tmp_path):
    nothing = gold.batch_units(_silver_rows(spark, [(8, 1.0)])).where("false")
    states = gold.states_in_turn(nothing, nothing.withColumn("turn", F.lit(1).cast("long")), 2)
    store = GoldStore(spark, str(tmp_path / "gold"))
    store.publish_in_turn(gold.gold_from_units(states, ["turn"]), ["a", "b"])
    assert store.versions() == [1, 2] and store.read_gold().count() == 0


def _gold_rows(store):
    return rows_of_spark(store.read_gold())


@pytest.fixture(scope="module")
def landing(spark, tables_small):
    return read_table(spark, tables_small, "batch_files"), read_trip_records(spark, tables_small)


def test_batched_gold_equals_one_shot_whatever_the_order(spark, tables_small, tmp_path, landing):
    log, bronze = landing
    order = landing_order(log)
    forward = StorePaths.under(str(tmp_path / "a"))
    backward = StorePaths.under(str(tmp_path / "b"))
    apply_landed_batches(spark, log, bronze, forward, batches=order)
    apply_landed_batches(spark, log, bronze, backward, batches=list(reversed(order)))
    one_shot = rows_of_spark(cell_hour_fares(spark, tables_small))
    assert _gold_rows(forward.gold_store(spark)) == one_shot
    assert _gold_rows(backward.gold_store(spark)) == one_shot


def test_grouping_of_batches_does_not_matter(spark, tables_small, tmp_path, landing):
    log, bronze = landing
    order = landing_order(log)
    paths = StorePaths.under(str(tmp_path / "grouped"))
    half = len(order) // 2
    for i, group in enumerate((order[:half], order[half:])):
        rows = bronze.where(F.col("batch_file").isin(group))
        process_batch(spark, rows, paths, f"group-{i}")
    assert _gold_rows(paths.gold_store(spark)) == rows_of_spark(cell_hour_fares(spark, tables_small))


def test_grouped_commits_equal_one_shot_and_skip_applied_files(spark, tables_small, tmp_path, landing):
    log, bronze = landing
    order = landing_order(log)
    paths = StorePaths.under(str(tmp_path / "groups"))
    apply_landed_batches(spark, log, bronze, paths, batches=order[:1])
    gold_rows = apply_landed_batches(spark, log, bronze, paths, batches=order + order[:2], group_size=2)
    assert rows_of_spark(gold_rows) == rows_of_spark(cell_hour_fares(spark, tables_small))
    assert spark.read.parquet(paths.silver).count() == to_silver(bronze).count()
    assert all(paths.gold_store(spark).is_applied(n) for n in order)


def test_replay_changes_nothing(spark, tables_small, tmp_path, landing):
    log, bronze = landing
    name = landing_order(log)[0]
    paths = StorePaths.under(str(tmp_path / "replay"), table_path(tables_small, "summary_state"))
    batch = bronze.where(F.col("batch_file") == name)
    assert process_batch(spark, batch, paths, name) == 1
    store = paths.gold_store(spark)
    before = _gold_rows(store)
    silver_before = spark.read.parquet(paths.silver).count()
    assert process_batch(spark, batch, paths, name) is None
    assert store.latest_version() == 1
    assert _gold_rows(store) == before
    assert spark.read.parquet(paths.silver).count() == silver_before


def test_rewriting_a_batch_replaces_its_silver_rows(spark, tables_small, tmp_path, landing):
    log, bronze = landing
    name = landing_order(log)[0]
    paths = StorePaths.under(str(tmp_path / "rewrite"))
    batch = bronze.where(F.col("batch_file") == name)
    process_batch(spark, batch, paths, name, check_applied=False)
    process_batch(spark, batch, paths, name, check_applied=False)
    assert spark.read.parquet(paths.silver).count() == to_silver(batch).count()


def test_crash_before_commit_leaves_old_gold(spark, tables_small, tmp_path, landing, monkeypatch):
    log, bronze = landing
    first, second = landing_order(log)[:2]
    paths = StorePaths.under(str(tmp_path / "crash"), table_path(tables_small, "summary_state"))
    process_batch(spark, bronze.where(F.col("batch_file") == first), paths, first)
    store = paths.gold_store(spark)
    before = _gold_rows(store)

    def fail(*args, **kwargs):
        raise OSError("simulated crash before the commit record is written")

    monkeypatch.setattr(fs, "write_text_atomically", fail)
    with pytest.raises(OSError):
        process_batch(spark, bronze.where(F.col("batch_file") == second), paths, second)
    monkeypatch.undo()
    assert store.latest_version() == 1
    assert _gold_rows(store) == before
    assert process_batch(spark, bronze.where(F.col("batch_file") == second), paths, second) == 2


def test_a_crashed_batch_is_not_taken_as_applied_by_the_next_commit(spark, tables_small, tmp_path, landing, monkeypatch):
    log, bronze = landing
    first, second = landing_order(log)[:2]
    paths = StorePaths.under(str(tmp_path / "crash2"))
    monkeypatch.setattr(fs, "write_text_atomically", lambda *a, **k: (_ for _ in ()).throw(OSError("crash")))
    with pytest.raises(OSError):
        process_batch(spark, bronze.where(F.col("batch_file") == first), paths, first)
    monkeypatch.undo()
    process_batch(spark, bronze.where(F.col("batch_file") == second), paths, second)
    store = paths.gold_store(spark)
    assert store.is_applied(second) and not store.is_applied(first)
    assert process_batch(spark, bronze.where(F.col("batch_file") == first), paths, first) == 2


def test_missing_or_empty_state_is_empty(spark, tmp_path):
    store = GoldStore(spark, str(tmp_path / "nothing"), str(tmp_path / "absent"))
    assert store.read_state().count() == 0
    (tmp_path / "empty").mkdir()
    store = GoldStore(spark, str(tmp_path / "nothing"), str(tmp_path / "empty"))
    assert store.read_state().count() == 0
    assert store.read_gold().columns == GOLD_COLUMNS


def test_empty_batch_commits_unchanged_state(spark, tables_small, tmp_path, landing):
    _, bronze = landing
    paths = StorePaths.under(str(tmp_path / "empty-batch"), table_path(tables_small, "summary_state"))
    process_batch(spark, bronze.where(F.lit(False)), paths, "empty")
    assert _gold_rows(paths.gold_store(spark)) == rows_of_spark(normalised_gold_state(spark, tables_small))


def test_a_stopped_run_resumes_with_the_next_unapplied_batch(spark, tables_small, tmp_path, landing):
    log, bronze = landing
    order = landing_order(log)
    paths = StorePaths.under(str(tmp_path / "resume"))
    apply_landed_batches(spark, log, bronze, paths, batches=order[:2])
    assert pending_batches(spark, log, paths) == order[2:]
    apply_landed_batches(spark, log, bronze, paths)
    assert pending_batches(spark, log, paths) == []
    assert _gold_rows(paths.gold_store(spark)) == rows_of_spark(cell_hour_fares(spark, tables_small))
