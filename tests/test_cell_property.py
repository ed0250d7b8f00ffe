"""Hexagon cells against a brute-force nearest-centre search."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridecell.functions.geo import DEFAULT_GRID as G


def _nearest(lat: float, lon: float) -> tuple[float, tuple[int, int]]:
    """Smallest grid distance to any centre of either lattice, and the doubled centre it belongs to."""
    u = (lon - G.origin_lon) * G.km_per_deg_lon / G.col_km
    v = (lat - G.origin_lat) * G.km_per_deg_lat / G.row_km
    best = None
    for i in range(math.floor(u) - 2, math.floor(u) + 3):
        for j in range(math.floor(v) - 2, math.floor(v) + 3):
            for cu, cv, ids in ((i, j, (2 * i, 2 * j)), (i + 0.5, j + 0.5, (2 * i + 1, 2 * j + 1))):
                d = (u - cu) ** 2 + 3 * (v - cv) ** 2
                if best is None or d < best[0]:
                    best = (d, ids)
    return best


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.floats(40.4, 41.1), st.floats(-74.4, -73.5)), min_size=1, max_size=50))
def test_cells_are_the_nearest_centre(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r.c for r in df.select(G.cell(F.col("lat"), F.col("lon")).alias("c")).collect()]
    for (lat, lon), cell in zip(points, got):
        a_id, b_id = (int(x) for x in cell.split(":")[1:])
        best_d, _ = _nearest(lat, lon)
        u = (lon - G.origin_lon) * G.km_per_deg_lon / G.col_km
        v = (lat - G.origin_lat) * G.km_per_deg_lat / G.row_km
        mine = (u - a_id / 2) ** 2 + 3 * (v - b_id / 2) ** 2
        assert math.isclose(mine, best_d, rel_tol=1e-9, abs_tol=1e-12)
