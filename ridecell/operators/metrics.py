"""Regression metrics as single aggregations over scored rows.

All metrics of one set are computed in one pass over the rows (one ``agg``),
instead of one action per metric.  The median absolute error uses Spark's
mergeable quantile sketch at the requested relative error; with relative error
0 it is the exact order statistic, found with the distributed global ranking.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecell.functions.numbers import is_finite
from ridecell.operators.ranking import global_row_number


class MetricError(ValueError):
    """No row to measure, or a metric that is not finite."""


def _scored(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    rows = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.select(F.col(label).alias("__y"), F.col(prediction).alias("__p"))


def regression_metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", mape_threshold: float | None = None
) -> DataFrame:
    """One row: ``rows``, ``rmse``, ``mae``, ``r2`` over rows with a label and a prediction.

    ``r2`` is null when the labels have no spread; a non-finite value shows as
    null.  With ``mape_threshold`` the same pass adds ``mape_percent`` (see ``mape``).
    """
    rows = _scored(scored, label, prediction)
    err = F.col("__y") - F.col("__p")
    extra = []
    if mape_threshold is not None:
        pct = F.when(F.col("__y") > mape_threshold, F.abs(err) / F.col("__y"))
        extra = [(F.avg(pct) * 100).alias("mape_percent")]
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("__y") * F.count(F.lit(1))).alias("sst"),
        *extra,
    )
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
    return agg.select(
        "rows",
        F.when(is_finite(F.sqrt("mse")), F.sqrt("mse")).alias("rmse"),
        F.when(is_finite(F.col("mae")), F.col("mae")).alias("mae"),
        F.when(is_finite(r2), r2).alias("r2"),
        *(["mape_percent"] if extra else []),
    )


def median_absolute_error(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", rel_error: float = 0.01
) -> DataFrame:
    """One row: ``rows`` and ``median_absolute_error``, an observed absolute error.

    With ``rel_error > 0`` the value's rank is within ``rel_error * rows`` of
    the middle position ``ceil(rows / 2)``; with 0 it is exactly the value there.
    """
    errors = _scored(scored, label, prediction).select(F.abs(F.col("__y") - F.col("__p")).alias("e"))
    if rel_error > 0:
        accuracy = max(1, math.ceil(1.0 / rel_error))
        return errors.agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("e", 0.5, accuracy).alias("median_absolute_error"),
        )
    n = errors.count()
    if n == 0:
        return errors.sparkSession.createDataFrame([(0, None)], "rows bigint, median_absolute_error double")
    ranked = global_row_number(errors, [F.col("e").asc()])
    middle = ranked.where(F.col("row_number") == (n + 1) // 2)
    return middle.select(F.lit(n).cast("long").alias("rows"), F.col("e").alias("median_absolute_error"))


def mape(scored: DataFrame, label: str = "label", prediction: str = "prediction", threshold: float = 1.0) -> DataFrame:
    """One row: ``rows_used`` (labels above ``threshold``) and their mean absolute percentage error."""
    rows = _scored(scored, label, prediction).where(F.col("__y") > threshold)
    pct = F.abs(F.col("__y") - F.col("__p")) / F.col("__y")
    return rows.agg(
        F.count(F.lit(1)).alias("rows_used"),
        (F.avg(pct) * 100).alias("mape_percent"),
    )


def label_mean(train: DataFrame, label: str = "label") -> float:
    """Mean training label; fails when it is null or not finite."""
    value = train.agg(F.avg(label)).first()[0]
    if value is None or not math.isfinite(value):
        raise MetricError(f"training label mean is {value}")
    return float(value)


def metric_set(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    with_mape: bool = False,
    rel_error: float = 0.01,
) -> dict:
    """All metrics of one scored set as a dict; fails on no rows or a non-finite metric."""
    base = regression_metrics(scored, label, prediction, mape_threshold=1.0 if with_mape else None).first().asDict()
    if not base["rows"]:
        raise MetricError("no rows with both a label and a prediction")
    for k in ("rmse", "mae", "r2"):
        if base[k] is None:
            raise MetricError(f"{k} is not finite")
    med = median_absolute_error(scored, label, prediction, rel_error).first()
    base["median_absolute_error"] = med.median_absolute_error
    base.setdefault("mape_percent", None)
    return base
