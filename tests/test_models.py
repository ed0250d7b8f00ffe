"""Training, saving, evaluating and scoring on trips built by the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ridecell.operators.features import InvalidModelInput, check_trip_table, prepare_rows
from ridecell.plans.modelling import validate_trip_table
from ridecell.plans import training
from ridecell.plans.training import evaluate, fit_layout, predict, select_model, train
from ridecell.schemas import FEATURE_COLUMNS, POST_TRIP_COLUMNS, SILVER_SCHEMA

SMALL = {
    "gbt": {"maxIter": 10, "maxDepth": 4},
    "rf": {"numTrees": 10, "maxDepth": 5},
    "lr": {},
}


@pytest.fixture(scope="module")
def silver(spark):
    """Made-up Silver trips whose fare and duration grow with distance."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        lat1, lon1 = 40.70 + rng.random() * 0.1, -74.02 + rng.random() * 0.1
        lat2, lon2 = 40.70 + rng.random() * 0.1, -74.02 + rng.random() * 0.1
        miles = round(((lat2 - lat1) ** 2 * 4761 + (lon2 - lon1) ** 2 * 2704) ** 0.5, 2)
        start = 1230768000 + i * 600
        duration = int(120 + 200 * miles + rng.random() * 60)
        fare = round(2.5 + 2.5 * miles + rng.random(), 2)
        rows.append(
            (f"t{i:05d}", start, start + duration, lat1, lon1, lat2, lon2, 1 + i % 4, miles * 1.2, fare, duration,
             1, 0, None, None, miles, 2009, 1)
        )
    df = spark.createDataFrame(rows, SILVER_SCHEMA.simpleString().replace("start_time:timestamp", "start_time:bigint")
                               .replace("end_time:timestamp", "end_time:bigint"))
    return df.withColumns({"start_time": F.timestamp_seconds("start_time"), "end_time": F.timestamp_seconds("end_time")})


@pytest.mark.parametrize("algorithm", ["lr", "rf", "gbt"])
@pytest.mark.parametrize("target", ["fare", "duration"])
def test_models_beat_the_mean_baseline(spark, silver, tmp_path, algorithm, target):
    run = train(spark, silver, target, str(tmp_path), algorithm=algorithm, run_id=f"r_{algorithm}", **SMALL[algorithm])
    assert run.metrics["test"]["rmse"] < run.metrics["test_baseline"]["rmse"]
    assert run.metrics["test"]["rows"] == run.record["split"]["test_rows"]
    assert (run.metrics["test"]["mape_percent"] is None) == (target == "duration")
    assert os.path.isdir(os.path.join(run.path, "run_metadata"))


def test_post_trip_columns_do_not_influence_predictions(spark, silver, tmp_path):
    assert not set(FEATURE_COLUMNS) & set(POST_TRIP_COLUMNS)
    run = train(spark, silver, "fare", str(tmp_path), algorithm="lr", run_id="lr")
    changed = silver.withColumns({"Trip_Distance": F.lit(999.0), "end_time": F.col("start_time")})
    a = run.model.transform(prepare_rows(silver, None)).select("trip_id", F.col("prediction").alias("a"))
    b = run.model.transform(prepare_rows(changed, None)).select("trip_id", F.col("prediction").alias("b"))
    assert a.join(b, "trip_id").where(F.col("a") != F.col("b")).count() == 0


def test_evaluate_and_predict_check_the_model_target(spark, silver, tmp_path):
    run = train(spark, silver, "fare", str(tmp_path), algorithm="lr", run_id="x")
    with pytest.raises(ValueError):
        evaluate(spark, silver, run.path, "duration")
    m = evaluate(spark, silver, run.path, "fare")
    assert m["rows"] == 3000
    out = str(tmp_path / "pred")
    scored = predict(spark, silver, run.path, "fare", out, by_month=True)
    assert scored.count() == 3000 and "pickup_month=1" in os.listdir(os.path.join(out, "pickup_year=2009"))
    assert scored.where(~F.isnan("prediction")).count() == 3000
    with pytest.raises(Exception):
        predict(spark, silver, run.path, "fare", out)


def test_training_needs_only_the_chosen_label(spark, silver, tmp_path):
    run = train(spark, silver.drop("Fare_Amt"), "duration", str(tmp_path), algorithm="lr", run_id="d")
    assert run.record["label_column"] == "trip_duration_sec"
    with pytest.raises(InvalidModelInput):
        prepare_rows(silver.drop("Fare_Amt"), "fare")


def test_time_column_checks(spark):
    base = spark.createDataFrame(
        [(40.7, -74.0, 40.8, -73.9, 1, 1.0, "2009-01-01 10:00:00", 1)],
        "Start_Lat double, Start_Lon double, End_Lat double, End_Lon double, Passenger_Count long, "
        "haversine_miles double, start_time string, pickup_month int",
    )
    assert check_trip_table(base).ok
    bad = base.union(base.withColumn("start_time", F.lit("not a time")))
    assert not check_trip_table(bad).ok
    ntz = base.withColumn("start_time", F.to_timestamp_ntz("start_time"))
    assert check_trip_table(ntz).ok
    assert check_trip_table(base.drop("pickup_month"), "Fare_Amt").missing_columns == ["Fare_Amt", "pickup_month"]


def test_validate_report(spark, tables_mid):
    got = {r.input: (r.ok, r.missing_columns) for r in validate_trip_table(spark, tables_mid).collect()}
    assert got["silver_fare"] == (True, []) and got["silver_duration"] == (True, [])
    assert got["pending"] == (True, [])
    assert got["pending_fare"] == (False, ["Fare_Amt"])
    assert got["raw"] == (False, ["haversine_miles", "pickup_month", "start_time"])


def test_each_core_gets_as_many_parts_of_the_training_rows(spark, monkeypatch):
    monkeypatch.setattr("ridecell.operators.ranking.ROWS_PER_PARTITION", 10)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(10 * cores + 1).withColumnRenamed("id", "row_number")
    assert fit_layout(rows).rdd.getNumPartitions() == 2 * cores


def test_candidate_models_share_one_split(spark, silver, tmp_path, monkeypatch):
    splits = []
    split = training.chronological_split
    monkeypatch.setattr(training, "chronological_split", lambda *args: splits.append(args) or split(*args))
    small = {name: {**training.DEFAULT_PARAMS[name], **SMALL[name]} for name in ("rf", "lr")}
    monkeypatch.setattr(training, "DEFAULT_PARAMS", small)
    found = select_model(spark, silver, "fare", str(tmp_path), "best")
    assert [chosen for *_, chosen in found].count(True) == 1
    alone = train(spark, silver, "fare", str(tmp_path), "lr", "alone")
    assert found[1][1] == pytest.approx(alone.metrics["validation"]["rmse"])
    assert len(splits) == 2
