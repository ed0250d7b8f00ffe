"""Dashboard jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from ridecell.plans import dashboard
from tests.oracle import assert_same

CASES = [
    (dashboard.cell_centres, dashboard.CELL_CENTRES_SQL),
    (dashboard.export_map_extract, dashboard.MAP_EXTRACT_SQL),
    (dashboard.dashboard_pickup_density, dashboard.PICKUP_DENSITY_SQL),
    (dashboard.dashboard_trips_by_hour, dashboard.TRIPS_BY_HOUR_SQL),
    (dashboard.dashboard_fare_vs_distance, dashboard.FARE_VS_DISTANCE_SQL),
    (dashboard.dashboard_kpi_total_trips, dashboard.KPI_TOTAL_TRIPS_SQL),
    (dashboard.dashboard_kpi_total_fare, dashboard.KPI_TOTAL_FARE_SQL),
    (dashboard.dashboard_kpi_average_fare, dashboard.KPI_AVERAGE_FARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), tables_odd, sql)


def test_hours_sum_to_total(spark, tables_mid):
    by_hour = dashboard.dashboard_trips_by_hour(spark, tables_mid).collect()
    total = dashboard.dashboard_kpi_total_trips(spark, tables_mid).first()[0]
    assert sum(r.total_trips for r in by_hour) == total
    assert [r.pickup_hour for r in by_hour] == sorted(r.pickup_hour for r in by_hour)
