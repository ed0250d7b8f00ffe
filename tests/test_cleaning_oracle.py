"""Cleaning, enrichment and summary jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from ridecell.plans import cleaning, summary
from tests.oracle import assert_same

CASES = [
    (cleaning.clean_trips, cleaning.CLEAN_TRIPS_SQL, None),
    (cleaning.clean_trips_loose, cleaning.CLEAN_TRIPS_LOOSE_SQL, None),
    (cleaning.parse_trip_times, cleaning.PARSED_TIMES_SQL, None),
    (cleaning.with_duration, cleaning.TRIP_DURATIONS_SQL, None),
    (cleaning.with_calendar, cleaning.PICKUP_CALENDAR_SQL, None),
    (cleaning.with_cells, cleaning.TRIP_CELLS_SQL, None),
    (cleaning.with_haversine, cleaning.TRIP_MILES_SQL, None),
    (cleaning.with_trip_id, cleaning.TRIP_IDS_SQL, None),
    (cleaning.silver_rows, cleaning.SILVER_ROWS_SQL, None),
    (cleaning.batch_quality, cleaning.BATCH_QUALITY_SQL, None),
    (summary.cell_hour_fares, summary.CELL_HOUR_FARES_SQL, None),
    (summary.busiest_pickup_hour, summary.BUSIEST_PICKUP_HOUR_SQL, None),
    (summary.batch_cell_hour_totals, summary.BATCH_CELL_HOUR_TOTALS_SQL, None),
    (summary.merge_gold_state, summary.MERGE_GOLD_STATE_SQL, None),
    (summary.normalised_gold_state, summary.NORMALISED_GOLD_STATE_SQL, None),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables_mid, job, sql, digits):
    assert_same(job(spark, tables_mid), tables_mid, sql, digits)


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, tables_odd, job, sql, digits):
    assert_same(job(spark, tables_odd), tables_odd, sql, digits)
