"""Training, evaluation and scoring jobs for the fare and duration regressors.

A training run prepares the Silver rows, splits them chronologically (exact
distributed ranking, checkpointed), audits the split, fits the pipeline on
the training rows only, measures validation, test and the mean baseline in
one aggregation each, saves the model and writes the run record.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyspark
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.operators.features import assembler, label_column, prepare_rows
from ridecell.operators.metrics import label_mean, metric_set
from ridecell.operators.ranking import SplitBounds, chronological_split, partitions_for, split_audit
from ridecell.schemas import FEATURE_COLUMNS, POST_TRIP_COLUMNS, PREDICTION_COLUMNS
from ridecell.sources.models import (
    check_model_target,
    default_run_id,
    load_model,
    model_path,
    save_model,
    write_predictions,
    write_run_metadata,
)

# Default hyperparameters per algorithm.  Leaves of few trips would follow single
# outliers.  The memory for split statistics is fixed, since the order in which
# nodes are split, and with it a forest's random choices, depends on it.
DEFAULT_PARAMS = {
    "gbt": {
        "maxDepth": 8,
        "maxIter": 100,
        "maxBins": 64,
        "minInstancesPerNode": 200,
        "maxMemoryInMB": 64,
        "subsamplingRate": 0.8,
        "seed": 42,
        "lossType": "squared",
        "stepSize": 0.1,
    },
    "rf": {
        "numTrees": 80,
        "maxDepth": 10,
        "maxBins": 64,
        "minInstancesPerNode": 100,
        "maxMemoryInMB": 64,
        "subsamplingRate": 0.8,
        "seed": 42,
    },
    "lr": {"maxIter": 100, "regParam": 0.0, "elasticNetParam": 0.0},
}
_ESTIMATORS = {"gbt": GBTRegressor, "rf": RandomForestRegressor, "lr": LinearRegression}
METRIC_KEYS = ["rows", "rmse", "mae", "r2", "median_absolute_error", "mape_percent"]


def regressor(algorithm: str, spark: SparkSession | None = None, **params):
    if algorithm not in _ESTIMATORS:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {sorted(_ESTIMATORS)}")
    merged = {**DEFAULT_PARAMS[algorithm], **params}
    return _ESTIMATORS[algorithm](featuresCol="features", labelCol="label", **merged), merged


def build_pipeline(algorithm: str, spark: SparkSession | None = None, **params) -> tuple[Pipeline, dict]:
    est, merged = regressor(algorithm, spark, **params)
    return Pipeline(stages=[assembler(), est]), merged


@dataclass
class TrainingRun:
    run_id: str
    path: str
    model: PipelineModel
    split: DataFrame
    bounds: SplitBounds
    train_mean: float
    metrics: dict = field(default_factory=dict)
    record: dict = field(default_factory=dict)

    def metrics_table(self, spark: SparkSession) -> DataFrame:
        """One row per measured set: ``validation``, ``test``, ``test_baseline``."""
        rows = [(name, *[m.get(k) for k in METRIC_KEYS]) for name, m in self.metrics.items()]
        schema = "split string, rows bigint, rmse double, mae double, r2 double, median_absolute_error double, mape_percent double"
        return spark.createDataFrame(rows, schema)


def fit_layout(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows in a layout fixed by their row numbers.

    Tree ensembles subsample per partition, so the same rows must arrive in
    the same partitions and order for a refit with the same seed to repeat
    its predictions; range-partition boundaries, being sampled, do not
    guarantee that, a hash of the row number plus a sort does.  Partitions are
    as many as the cores, or a multiple of them when the rows need more: a fit
    passes over the rows hundreds of times, and each pass would wait for a few left-over tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n = partitions or cores * math.ceil(partitions_for(rows.count(), cores) / cores)
    return rows.repartition(n, "row_number").sortWithinPartitions("row_number")


def _metrics(scored: DataFrame, target: str, rel_error: float = 0.01) -> dict:
    return metric_set(scored, with_mape=(target == "fare"), rel_error=rel_error)


def _iso(ts) -> str | None:
    return ts.isoformat() if ts is not None else None


def train(
    spark: SparkSession,
    silver: DataFrame,
    target: str,
    models_root: str,
    algorithm: str = "gbt",
    run_id: str | None = None,
    overwrite: bool = False,
    input_path: str | None = None,
    train_fraction: float = 0.70,
    validation_fraction: float = 0.15,
    min_rows: int = 100,
    ranked: tuple[DataFrame, SplitBounds] | None = None,
    **params,
) -> TrainingRun:
    """Fit ``algorithm`` for ``target`` on the chronological training rows and record the run.

    ``ranked`` is the split of an earlier run on the same trips, target and fractions, if there is one.
    """
    run_id = run_id or default_run_id()
    path = model_path(models_root, target, run_id)
    label = label_column(target)
    split, bounds = ranked or chronological_split(prepare_rows(silver, target), train_fraction, validation_fraction)
    audit = {r.split: r for r in split_audit(split, min_rows).collect()}
    train_rows = fit_layout(split.where(F.col("split") == "train"))
    mean = label_mean(train_rows)
    pipeline, used = build_pipeline(algorithm, spark, **params)
    model = pipeline.fit(train_rows)
    metrics = {
        "validation": _metrics(model.transform(split.where(F.col("split") == "validation")), target),
        "test": _metrics(model.transform(split.where(F.col("split") == "test")), target),
    }
    baseline = split.where(F.col("split") == "test").withColumn("prediction", F.lit(mean))
    metrics["test_baseline"] = _metrics(baseline, target, rel_error=0.0)
    save_model(model, path, overwrite)
    record = {
        "run_id": run_id,
        "created_at_utc": datetime.now(timezone.utc).isoformat(),
        "spark_version": pyspark.__version__,
        "target_alias": target,
        "label_column": label,
        "algorithm": algorithm,
        "input_path": input_path,
        "model_path": path,
        "feature_columns": FEATURE_COLUMNS,
        "excluded_post_trip_columns": POST_TRIP_COLUMNS,
        "split": {
            "strategy": "chronological",
            "train_fraction": train_fraction,
            "validation_fraction": validation_fraction,
            "total_rows": bounds.rows,
            "train_end_row": bounds.train_end,
            "validation_end_row": bounds.validation_end,
            "train_rows": audit["train"].rows,
            "validation_rows": audit["validation"].rows,
            "test_rows": audit["test"].rows,
            "train_min_start_time": _iso(audit["train"].min_start_time),
            "train_max_start_time": _iso(audit["train"].max_start_time),
            "validation_min_start_time": _iso(audit["validation"].min_start_time),
            "test_min_start_time": _iso(audit["test"].min_start_time),
        },
        "train_mean": mean,
        "validation_metrics": metrics["validation"],
        "test_metrics": metrics["test"],
        "test_mean_baseline_metrics": metrics["test_baseline"],
        "hyperparameters": used,
    }
    write_run_metadata(spark, path, record, overwrite)
    return TrainingRun(run_id, path, model, split, bounds, mean, metrics, record)


def select_model(
    spark: SparkSession, silver: DataFrame, target: str, models_root: str, run_id: str
) -> list[tuple[str, float, float, bool]]:
    """Train every algorithm and keep the one with the lowest validation error.

    Each candidate is saved as ``<run_id>_<algorithm>`` below ``candidates``; the
    chosen one's model and run record are saved again as ``run_id``.  All candidates
    share one split, so the trips are prepared and ranked once.  Returns
    (algorithm, validation RMSE, test RMSE, chosen) per candidate.
    """
    ranked = chronological_split(prepare_rows(silver, target))
    runs = {
        name: train(spark, silver, target, f"{models_root}/candidates", name, f"{run_id}_{name}", ranked=ranked)
        for name in DEFAULT_PARAMS
    }
    best = min(runs, key=lambda name: runs[name].metrics["validation"]["rmse"])
    path = model_path(models_root, target, run_id)
    save_model(runs[best].model, path, False)
    write_run_metadata(spark, path, {**runs[best].record, "run_id": run_id, "model_path": path}, False)
    return [
        (name, run.metrics["validation"]["rmse"], run.metrics["test"]["rmse"], name == best) for name, run in runs.items()
    ]


def evaluate(spark: SparkSession, silver: DataFrame, path: str, target: str, min_rows: int = 100) -> dict:
    """Score every prepared labelled row with a saved model (no split) and measure it."""
    check_model_target(spark, path, target)
    prepared = prepare_rows(silver, target)
    n = prepared.count()
    if n < min_rows:
        raise ValueError(f"{n} prepared rows, fewer than {min_rows}")
    return _metrics(load_model(path).transform(prepared), target)


def predict(
    spark: SparkSession,
    trips: DataFrame,
    path: str,
    target: str,
    output: str,
    overwrite: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Score trips with a saved model and write the predictions; returns them read back.

    Known fares, durations and drop-off times stay beside the predictions.
    """
    check_model_target(spark, path, target)
    prepared = prepare_rows(trips, None)
    if prepared.isEmpty():
        raise ValueError("no trip survives preparation")
    scored = load_model(path).transform(prepared)
    write_predictions(scored, output, overwrite, by_month)
    written = spark.read.parquet(output)
    order = [c for c in PREDICTION_COLUMNS if c in written.columns]
    return written.select(*order, "prediction")
