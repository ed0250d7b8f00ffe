"""Testing the features' inputs drops exactly the rows whose features are not all finite."""

from __future__ import annotations

import pytest

from ridecell.operators import features as feat
from ridecell.operators.silver import to_silver
from ridecell.schemas import FEATURE_COLUMNS
from ridecell.sources.tables import read_table, read_trip_records
from tests.oracle import rows_of_spark


def _by_derived_features(df, target):
    rows = feat.filter_model_rows(feat.validate_trip_table(df, feat.label_column(target) if target else None))
    if target:
        rows = feat.filter_label(rows, target)
    rows = feat.with_landmark_distances(feat.with_time_features(rows))
    rows = feat.drop_invalid_features(rows, ("label",) if target else ())
    return rows.select("trip_id", "start_time", *FEATURE_COLUMNS, "label" if target else "pickup_year")


@pytest.mark.parametrize("target", ["fare", "duration"])
def test_prepared_rows_equal_the_derived_feature_test(spark, tables_odd, target):
    silver = to_silver(read_trip_records(spark, tables_odd))
    assert rows_of_spark(feat.prepare_rows(silver, target)) == rows_of_spark(_by_derived_features(silver, target))


def test_pending_rows_equal_the_derived_feature_test(spark, tables_odd):
    pending = read_table(spark, tables_odd, "pending_trips")
    assert rows_of_spark(feat.prepare_rows(pending, None)) == rows_of_spark(_by_derived_features(pending, None))
