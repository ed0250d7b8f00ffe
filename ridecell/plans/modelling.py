"""Model jobs over the input tables: preparation, split, metrics, training and scoring.

Training jobs save their models in a registry under the session's shared
root, one folder per input-table folder, so that the evaluation and scoring
jobs use the most recent model trained on the same input.
"""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.functions.geo import AIRPORTS
from ridecell.operators import features as feat
from ridecell.operators.metrics import (
    label_mean,
    mape as mape_of,
    median_absolute_error as median_of,
    metric_set,
    regression_metrics as metrics_of,
)
from ridecell.operators.ranking import chronological_split as split_rows
from ridecell.operators.ranking import split_audit as audit_of
from ridecell.operators.silver import to_silver
from ridecell.plans import sqlparts as q
from ridecell.plans.training import METRIC_KEYS, build_pipeline, evaluate, fit_layout, predict, select_model, train
from ridecell.schemas import FEATURE_COLUMNS
from ridecell.session import run_folder, shared_root, use_utc
from ridecell.sources.models import default_run_id, latest_run, load_model, read_run_metadata
from ridecell.sources.tables import PENDING_TRIPS, read_table, read_trip_records

TARGET_ORDER = ("fare", "duration")


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return to_silver(read_trip_records(spark, tables, balance=True))


def _pending(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, PENDING_TRIPS)


def validate_trip_table(spark: SparkSession, tables: str) -> DataFrame:
    """Column and pickup-time checks of each model input, one row per case."""
    cases = [
        ("silver_fare", _silver(spark, tables), "Fare_Amt"),
        ("silver_duration", _silver(spark, tables), "trip_duration_sec"),
        ("pending", _pending(spark, tables), None),
        ("pending_fare", _pending(spark, tables), "Fare_Amt"),
        ("raw", read_trip_records(spark, tables), None),
    ]
    rows = []
    for name, df, label in cases:
        check = feat.check_trip_table(df, label)
        rows.append((name, check.ok, check.missing_columns))
    return spark.createDataFrame(rows, "input string, ok boolean, missing_columns array<string>")


def filter_model_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Silver trips usable for modelling, with the labels unchanged."""
    rows = feat.filter_model_rows(_silver(spark, tables))
    return rows.select(
        "trip_id", "start_time", "Start_Lat", "Start_Lon", "End_Lat", "End_Lon",
        "Passenger_Count", "haversine_miles", "Fare_Amt", "trip_duration_sec",
    )


def filter_label(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with a valid label per target, stacked: positive durations and finite fares >= 0."""
    rows = feat.filter_model_rows(_silver(spark, tables))
    parts = [
        feat.filter_label(rows, t).select(F.lit(t).alias("target"), "trip_id", "start_time", "label")
        for t in ("duration", "fare")
    ]
    return parts[0].unionByName(parts[1])


def with_time_features(spark: SparkSession, tables: str) -> DataFrame:
    """Time features of each usable Silver trip, including the rush-hour flag."""
    rows = feat.with_time_features(feat.filter_model_rows(_silver(spark, tables)))
    return rows.select(
        "trip_id", "start_time", "pickup_hour", "day_of_week", "is_weekend", "pickup_month",
        "is_rush_hour", "pickup_year",
    )


LANDMARK_COLUMNS = [f"{end}_dist_{name}" for name in ("jfk", "lga", "ewr") for end in ("pickup", "dropoff")]


def with_landmark_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Unrounded miles from each usable trip's pickup and drop-off to the three airports."""
    rows = feat.with_landmark_distances(feat.filter_model_rows(_silver(spark, tables)))
    return rows.select("trip_id", "start_time", *LANDMARK_COLUMNS)


def prepare_fare_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The fare model's rows: valid trips, 17 pre-trip features, fare label."""
    return feat.prepare_rows(_silver(spark, tables), "fare")


def prepare_duration_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The duration model's rows: valid trips, 17 pre-trip features, duration label."""
    return feat.prepare_rows(_silver(spark, tables), "duration")


def prepare_pending_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Unlabelled pending trips prepared for scoring; fails when none survives."""
    rows = feat.prepare_rows(_pending(spark, tables), None)
    if rows.isEmpty():
        raise ValueError("no pending trip survives preparation")
    return rows


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each prepared fare row's 17 features as one ordered array beside its label."""
    return feat.assemble_features(prepare_fare_rows(spark, tables))


def _prepared(spark: SparkSession, tables: str, target: str, silver: DataFrame | None = None) -> DataFrame:
    return feat.prepare_rows(silver if silver is not None else _silver(spark, tables), target)


@contextmanager
def _shared_silver(spark: SparkSession, tables: str):
    """Silver kept for the duration of a job that prepares rows for both targets."""
    silver = _silver(spark, tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield silver
    finally:
        silver.unpersist()


def chronological_split(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared fare rows cut into train, validation and test by pickup-time order."""
    split, _ = split_rows(_prepared(spark, tables, "fare"))
    return split.select("trip_id", "start_time", "row_number", "split")


def split_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and time bounds per split of the fare rows; fails on small or overlapping splits."""
    split, _ = split_rows(_prepared(spark, tables, "fare"))
    return audit_of(split)


def _train_rows(spark: SparkSession, tables: str, target: str, silver: DataFrame | None = None) -> DataFrame:
    split, _ = split_rows(_prepared(spark, tables, target, silver))
    return split


def train_label_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean training label per target: the constant baseline prediction."""
    rows = []
    with _shared_silver(spark, tables) as silver:
        for target in TARGET_ORDER:
            train_part = _train_rows(spark, tables, target, silver).where(F.col("split") == "train")
            rows.append((target, train_part.count(), label_mean(train_part)))
    return spark.createDataFrame(rows, "target string, train_rows bigint, train_mean double")


def baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Test-split metrics of predicting the training mean, per target (exact median)."""
    rows = []
    with _shared_silver(spark, tables) as silver:
        for target in TARGET_ORDER:
            split = _train_rows(spark, tables, target, silver)
            mean = label_mean(split.where(F.col("split") == "train"))
            test = split.where(F.col("split") == "test").withColumn("prediction", F.lit(mean))
            m = metric_set(test, with_mape=(target == "fare"), rel_error=0.0)
            rows.append((target, *[m[k] for k in METRIC_KEYS]))
    schema = "target string, rows bigint, rmse double, mae double, r2 double, median_absolute_error double, mape_percent double"
    return spark.createDataFrame(rows, schema)


# Stand-in predictions used to check the metric jobs on every prepared row.
STAND_IN = {"fare": (2.5, 2.5), "duration": (120.0, 200.0)}


def _stand_in(spark: SparkSession, tables: str, target: str, silver: DataFrame | None = None) -> DataFrame:
    base, per_mile = STAND_IN[target]
    rows = _prepared(spark, tables, target, silver)
    return rows.withColumn("prediction", F.lit(base) + F.lit(per_mile) * F.col("haversine_miles"))


def _measure_per_target(spark: SparkSession, tables: str, measure, schema: str) -> DataFrame:
    """One row per target of ``measure(scored rows)``, computed over one shared Silver."""
    rows = []
    with _shared_silver(spark, tables) as silver:
        for target in TARGET_ORDER:
            rows.append((target, *measure(_stand_in(spark, tables, target, silver)).first()))
    return spark.createDataFrame(rows, schema)


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE, MAE and R-squared of the stand-in predictions per target, over all prepared rows."""
    return _measure_per_target(
        spark, tables, metrics_of, "target string, rows bigint, rmse double, mae double, r2 double"
    )


def median_absolute_error(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate (1% of rank) median absolute error of the stand-in predictions per target."""
    return _measure_per_target(
        spark,
        tables,
        lambda scored: median_of(scored, rel_error=0.01),
        "target string, rows bigint, median_absolute_error double",
    )


def mape(spark: SparkSession, tables: str) -> DataFrame:
    """Mean absolute percentage error of the stand-in fare predictions over fares above $1."""
    return mape_of(_stand_in(spark, tables, "fare"), threshold=1.0)


def _linear_fit(spark: SparkSession, tables: str, target: str) -> DataFrame:
    split = _train_rows(spark, tables, target)
    train_part = fit_layout(split.where(F.col("split") == "train"))
    pipeline, _ = build_pipeline("lr", spark)
    model = pipeline.fit(train_part)
    train_m = metrics_of(model.transform(train_part)).first()
    test_m = metrics_of(model.transform(split.where(F.col("split") == "test"))).first()
    return spark.createDataFrame(
        [(train_m.rows, train_m.rmse, test_m.rmse)], "train_rows bigint, train_rmse double, test_rmse double"
    )


def linear_fare_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares fare model on the training split: training and test error."""
    return _linear_fit(spark, tables, "fare")


def linear_duration_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares duration model on the training split: training and test error."""
    return _linear_fit(spark, tables, "duration")


# Training, saved models and scoring.


def models_root(spark: SparkSession, tables: str) -> str:
    """Model registry for one input folder under the session's shared root."""
    key = hashlib.sha1(tables.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/ridecell/models/{key}"


def _run_id(algorithm: str) -> str:
    return f"{default_run_id()}_{algorithm}_{uuid.uuid4().hex[:6]}"


def _train(spark: SparkSession, tables: str, target: str, algorithm: str):
    return train(
        spark,
        _silver(spark, tables),
        target,
        models_root(spark, tables),
        algorithm=algorithm,
        run_id=_run_id(algorithm),
        input_path=tables.rstrip("/"),
    )


def _train_report(spark: SparkSession, tables: str, target: str, algorithm: str) -> DataFrame:
    return _train(spark, tables, target, algorithm).metrics_table(spark)


def train_fare_gbt(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient-boosted fare model: validation, test and mean-baseline metrics."""
    return _train_report(spark, tables, "fare", "gbt")


def train_fare_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Random-forest fare model: validation, test and mean-baseline metrics."""
    return _train_report(spark, tables, "fare", "rf")


def train_fare_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Linear fare model: validation, test and mean-baseline metrics."""
    return _train_report(spark, tables, "fare", "lr")


def train_duration_gbt(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient-boosted duration model: validation, test and mean-baseline metrics."""
    return _train_report(spark, tables, "duration", "gbt")


def train_duration_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Random-forest duration model: validation, test and mean-baseline metrics."""
    return _train_report(spark, tables, "duration", "rf")


def train_duration_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Linear duration model: validation, test and mean-baseline metrics."""
    return _train_report(spark, tables, "duration", "lr")


def saved_model(spark: SparkSession, tables: str, target: str, algorithm: str = "gbt") -> str:
    """Folder of the newest model for this input, training one when there is none."""
    found = latest_run(spark, models_root(spark, tables), target, algorithm, tables.rstrip("/"))
    return found or _train(spark, tables, target, algorithm).path


def evaluate_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics of the saved gradient-boosted fare model over all prepared fare rows (no split)."""
    path = saved_model(spark, tables, "fare")
    m = evaluate(spark, _silver(spark, tables), path, "fare")
    schema = "rows bigint, rmse double, mae double, r2 double, median_absolute_error double, mape_percent double"
    return spark.createDataFrame([tuple(m[k] for k in METRIC_KEYS)], schema)


def _predict_pending(spark: SparkSession, tables: str, target: str) -> DataFrame:
    path = saved_model(spark, tables, target)
    output = run_folder(spark, f"predictions_{target}")
    return predict(spark, _pending(spark, tables), path, target, output)


def predict_pending_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Fare predictions for the pending trips, written as Parquet and read back."""
    return _predict_pending(spark, tables, "fare")


def predict_pending_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Duration predictions (seconds) for the pending trips, written as Parquet and read back."""
    return _predict_pending(spark, tables, "duration")


SCORED_TRIP_COLUMNS = [
    "trip_id", "start_time", "end_time", "Passenger_Count", "Start_Lat", "Start_Lon", "End_Lat", "End_Lon",
    "haversine_miles", "Fare_Amt", "pickup_year", "pickup_month", "pickup_hour", "day_of_week", "is_weekend",
    "is_rush_hour", "prediction",
]


def score_labelled_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Fare predictions for past trips, each beside its known fare and drop-off time."""
    path = saved_model(spark, tables, "fare")
    scored = predict(spark, _silver(spark, tables), path, "fare", run_folder(spark, "scored_trips"))
    return scored.select(*SCORED_TRIP_COLUMNS)


def train_without_trip_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Fare model trained on trips without ids, with the split and prediction of every prepared row."""
    run_id = _run_id("gbt")
    root = f"{models_root(spark, tables)}/without_ids"
    run = train(spark, _silver(spark, tables).drop("trip_id"), "fare", root, run_id=run_id, input_path=tables.rstrip("/"))
    return run.model.transform(run.split).select(
        "row_number", "split", "start_time", "Start_Lat", "Start_Lon", "End_Lat", "End_Lon", "Passenger_Count", "prediction"
    )


def select_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Validation and test error of the three fare models; the one with the lowest validation error is saved."""
    runs = select_model(spark, _silver(spark, tables), "fare", f"{models_root(spark, tables)}/selected", _run_id("best"))
    schema = "algorithm string, validation_rmse double, test_rmse double, chosen boolean"
    return spark.createDataFrame(runs, schema)


def reload_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions of a freshly fitted and of the same model reloaded from storage, on the test rows."""
    run = _train(spark, tables, "fare", "gbt")
    test = run.split.where(F.col("split") == "test")
    fitted = run.model.transform(test).withColumnRenamed("prediction", "prediction_fitted").drop("features")
    both = load_model(run.path).transform(fitted).withColumnRenamed("prediction", "prediction_reloaded")
    return both.select("trip_id", "start_time", "prediction_fitted", "prediction_reloaded")


def training_run_record(spark: SparkSession, tables: str) -> DataFrame:
    """The run record written beside the saved gradient-boosted fare model, as one row."""
    record = read_run_metadata(spark, saved_model(spark, tables, "fare"))
    return record.select(
        "run_id",
        "target_alias",
        "label_column",
        "algorithm",
        "feature_columns",
        "excluded_post_trip_columns",
        F.col("split.train_rows").cast(T.LongType()).alias("train_rows"),
        F.col("split.validation_rows").cast(T.LongType()).alias("validation_rows"),
        F.col("split.test_rows").cast(T.LongType()).alias("test_rows"),
        F.col("train_mean").cast(T.DoubleType()).alias("train_mean"),
        F.col("test_metrics.rmse").cast(T.DoubleType()).alias("test_rmse"),
        F.col("test_mean_baseline_metrics.rmse").cast(T.DoubleType()).alias("baseline_test_rmse"),
    )


# Reference SQL.


def _model_filter() -> str:
    def within(c: str, lo: int, hi: int) -> str:
        return f"({q.finite(c)} AND {c} BETWEEN {lo} AND {hi})"

    return " AND ".join(
        [
            within("Start_Lat", -90, 90),
            within("End_Lat", -90, 90),
            within("Start_Lon", -180, 180),
            within("End_Lon", -180, 180),
            "Passenger_Count > 0",
            f"({q.finite('haversine_miles')} AND haversine_miles >= 0)",
            "start_time IS NOT NULL",
        ]
    )


MODEL_ROWS_CTE = f"""{q.SILVER_CTE},
model_rows AS (
  SELECT trip_id, start_time, Start_Lat, Start_Lon, End_Lat, End_Lon,
         CAST(Passenger_Count AS DOUBLE) AS Passenger_Count, haversine_miles, Fare_Amt, trip_duration_sec
  FROM silver WHERE {_model_filter()})"""

FILTER_MODEL_ROWS_SQL = f"WITH {MODEL_ROWS_CTE} SELECT * FROM model_rows"

FARE_LABEL = f"(Fare_Amt >= 0 AND {q.finite('Fare_Amt')})"
DURATION_LABEL = "(trip_duration_sec > 0)"

FILTER_LABEL_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT 'duration' AS target, trip_id, start_time, CAST(trip_duration_sec AS DOUBLE) AS label
FROM model_rows WHERE {DURATION_LABEL}
UNION ALL
SELECT 'fare', trip_id, start_time, Fare_Amt FROM model_rows WHERE {FARE_LABEL}"""

TIME_FEATURES = """CAST(hour(start_time) AS DOUBLE) AS pickup_hour,
       CAST(dayofweek(start_time) AS DOUBLE) AS day_of_week,
       CASE WHEN dayofweek(start_time) IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
       CAST(month(start_time) AS DOUBLE) AS pickup_month,
       CASE WHEN hour(start_time) IN (7, 8, 9, 10, 16, 17, 18, 19) THEN 1.0 ELSE 0.0 END AS is_rush_hour"""

WITH_TIME_FEATURES_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT trip_id, start_time, {TIME_FEATURES}, CAST(year(start_time) AS INTEGER) AS pickup_year
FROM model_rows"""


def _landmarks() -> str:
    cols = []
    for name, lat, lon in AIRPORTS:
        cols.append(f"{q.landmark_miles('Start_Lat', 'Start_Lon', lat, lon)} AS pickup_dist_{name}")
        cols.append(f"{q.landmark_miles('End_Lat', 'End_Lon', lat, lon)} AS dropoff_dist_{name}")
    return ",\n       ".join(cols)


WITH_LANDMARK_DISTANCES_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT trip_id, start_time, {_landmarks()} FROM model_rows"""

_FEATURES = ", ".join(FEATURE_COLUMNS)
_ALL_FINITE = " AND ".join(q.finite(c) for c in FEATURE_COLUMNS + ["label"])


def _prepared_cte(label_sql: str, label_where: str) -> str:
    return f"""{MODEL_ROWS_CTE},
featured AS (
  SELECT trip_id, start_time, Start_Lat, Start_Lon, End_Lat, End_Lon, haversine_miles, Passenger_Count,
         {TIME_FEATURES}, {_landmarks()}, {label_sql} AS label
  FROM model_rows WHERE {label_where}),
prepared AS (SELECT trip_id, start_time, {_FEATURES}, label FROM featured WHERE {_ALL_FINITE})"""


FARE_ROWS_CTE = _prepared_cte("Fare_Amt", FARE_LABEL)
DURATION_ROWS_CTE = _prepared_cte("CAST(trip_duration_sec AS DOUBLE)", DURATION_LABEL)

PREPARE_FARE_ROWS_SQL = f"WITH {FARE_ROWS_CTE} SELECT * FROM prepared"
PREPARE_DURATION_ROWS_SQL = f"WITH {DURATION_ROWS_CTE} SELECT * FROM prepared"

ASSEMBLE_FEATURES_SQL = f"""
WITH {FARE_ROWS_CTE}
SELECT trip_id, start_time, [{_FEATURES}] AS features, label FROM prepared"""

PREPARE_PENDING_ROWS_SQL = f"""
WITH model_rows AS (
  SELECT trip_id, CAST(start_time AS TIMESTAMP) AS start_time, Start_Lat, Start_Lon, End_Lat, End_Lon,
         CAST(Passenger_Count AS DOUBLE) AS Passenger_Count, haversine_miles
  FROM pending_trips),
featured AS (
  SELECT trip_id, start_time, Start_Lat, Start_Lon, End_Lat, End_Lon, haversine_miles, Passenger_Count,
         {TIME_FEATURES}, {_landmarks()}, CAST(year(start_time) AS INTEGER) AS pickup_year
  FROM model_rows WHERE {_model_filter()})
SELECT trip_id, start_time, {_FEATURES}, pickup_year FROM featured
WHERE {" AND ".join(q.finite(c) for c in FEATURE_COLUMNS)}"""


def _split_cte(rows_cte: str) -> str:
    return f"""{rows_cte},
numbered AS (
  SELECT *, row_number() OVER (ORDER BY start_time ASC NULLS LAST, trip_id ASC NULLS LAST) AS row_number,
         count(*) OVER () AS n
  FROM prepared),
cut AS (
  SELECT *, greatest(1, least(CAST(floor(n * 0.7) AS BIGINT), n - 2)) AS train_end FROM numbered),
cut2 AS (
  SELECT *, greatest(train_end + 1, least(CAST(floor(n * (0.7 + 0.15)) AS BIGINT), n - 1)) AS val_end FROM cut),
split AS (
  SELECT *, CASE WHEN row_number <= train_end THEN 'train' WHEN row_number <= val_end THEN 'validation'
                 ELSE 'test' END AS split FROM cut2)"""


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_split_cte(FARE_ROWS_CTE)}
SELECT trip_id, start_time, row_number, split FROM split"""

SPLIT_AUDIT_SQL = f"""
WITH {_split_cte(FARE_ROWS_CTE)}
SELECT split, count(*) AS rows, min(start_time) AS min_start_time, max(start_time) AS max_start_time
FROM split GROUP BY split"""


def _per_target(body) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT * FROM (WITH {_split_cte(cte)} {body(t)})"
        for t, cte in (("fare", FARE_ROWS_CTE), ("duration", DURATION_ROWS_CTE))
    )


TRAIN_LABEL_MEAN_SQL = _per_target(
    lambda t: f"SELECT '{t}' AS target, count(*) AS train_rows, avg(label) AS train_mean FROM split WHERE split = 'train'"
)


def _baseline(t: str) -> str:
    mape = (
        "100 * avg(CASE WHEN label > 1.0 THEN abs(label - p) / label END)" if t == "fare" else "CAST(NULL AS DOUBLE)"
    )
    return f""",
m AS (SELECT avg(label) AS p FROM split WHERE split = 'train'),
t AS (SELECT label, p, abs(label - p) AS e, row_number() OVER (ORDER BY abs(label - p)) AS r,
             count(*) OVER () AS n FROM split, m WHERE split = 'test')
SELECT '{t}' AS target, count(*) AS rows, sqrt(avg((label - p) * (label - p))) AS rmse, avg(e) AS mae,
       CASE WHEN var_pop(label) > 0 THEN 1 - sum((label - p) * (label - p)) / (var_pop(label) * count(*)) END AS r2,
       max(CASE WHEN r = CAST(ceil(n / 2.0) AS BIGINT) THEN e END) AS median_absolute_error,
       {mape} AS mape_percent
FROM t"""


BASELINE_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH {_split_cte(cte)}{_baseline(t)})"
    for t, cte in (("fare", FARE_ROWS_CTE), ("duration", DURATION_ROWS_CTE))
)


def _stand_in_sql(t: str, cte: str, body: str) -> str:
    base, per_mile = STAND_IN[t]
    return f"SELECT * FROM (WITH {cte}, s AS (SELECT label, {base} + {per_mile} * haversine_miles AS p FROM prepared) {body})"


REGRESSION_METRICS_SQL = "\nUNION ALL\n".join(
    _stand_in_sql(
        t,
        cte,
        f"""SELECT '{t}' AS target, count(*) AS rows, sqrt(avg((label - p) * (label - p))) AS rmse,
       avg(abs(label - p)) AS mae,
       CASE WHEN var_pop(label) > 0 THEN 1 - sum((label - p) * (label - p)) / (var_pop(label) * count(*)) END AS r2
FROM s""",
    )
    for t, cte in (("fare", FARE_ROWS_CTE), ("duration", DURATION_ROWS_CTE))
)

MAPE_SQL = _stand_in_sql(
    "fare",
    FARE_ROWS_CTE,
    "SELECT count(*) AS rows_used, 100 * avg(abs(label - p) / label) AS mape_percent FROM s WHERE label > 1.0",
)
