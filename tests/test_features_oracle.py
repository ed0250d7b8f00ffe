"""Model preparation, split and metric jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from ridecell.plans import modelling as m
from tests.oracle import assert_same

EXACT = [
    (m.filter_model_rows, m.FILTER_MODEL_ROWS_SQL),
    (m.filter_label, m.FILTER_LABEL_SQL),
    (m.with_time_features, m.WITH_TIME_FEATURES_SQL),
    (m.chronological_split, m.CHRONOLOGICAL_SPLIT_SQL),
    (m.split_audit, m.SPLIT_AUDIT_SQL),
]
# Unrounded trigonometry and means: compared to 9 decimals.
CLOSE = [
    (m.with_landmark_distances, m.WITH_LANDMARK_DISTANCES_SQL),
    (m.prepare_fare_rows, m.PREPARE_FARE_ROWS_SQL),
    (m.prepare_duration_rows, m.PREPARE_DURATION_ROWS_SQL),
    (m.prepare_pending_rows, m.PREPARE_PENDING_ROWS_SQL),
    (m.assemble_features, m.ASSEMBLE_FEATURES_SQL),
    (m.train_label_mean, m.TRAIN_LABEL_MEAN_SQL),
    (m.baseline_metrics, m.BASELINE_METRICS_SQL),
    (m.regression_metrics, m.REGRESSION_METRICS_SQL),
    (m.mape, m.MAPE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)


@pytest.mark.parametrize("job,sql", CLOSE, ids=[c[0].__name__ for c in CLOSE])
def test_close(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql, digits=9)


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_on_odd_rows(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), tables_odd, sql)


@pytest.mark.parametrize("job,sql", CLOSE, ids=[c[0].__name__ for c in CLOSE])
def test_close_on_odd_rows(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), tables_odd, sql, digits=9)
