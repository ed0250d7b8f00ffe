"""Hexagon cells and great-circle distances as plain column arithmetic.

The default grid is a planar hexagon grid centred on the city, with cells of
about 0.53 km edge (the size of a resolution-8 cell of the common global
hexagon index).  Its ids have the form ``x8:<a>:<b>``, where ``(a/2, b/2)`` is
the cell centre in grid units.  Everything is column arithmetic, so cell
assignment runs inside generated code with no Python in the loop.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.functions.numbers import is_finite

# Mean Earth radius in miles used for trip distances, and the one used for
# distances to landmarks (two published values, both kept as given).
TRIP_EARTH_RADIUS_MILES = 3958.8
LANDMARK_EARTH_RADIUS_MILES = 3958.7613

# Airports used as distance features: name, latitude, longitude.
AIRPORTS = (
    ("jfk", 40.6413, -73.7781),
    ("lga", 40.7769, -73.8740),
    ("ewr", 40.6895, -74.1745),
)


@dataclass(frozen=True)
class HexGrid:
    """A flat hexagon grid over a small area around ``(origin_lat, origin_lon)``.

    Grid coordinates are ``u = (lon - origin_lon) * km_per_deg_lon / col_km`` and
    ``v = (lat - origin_lat) * km_per_deg_lat / row_km``, where ``col_km`` is
    sqrt(3) times the edge and ``row_km`` three times the edge.  Cell centres
    sit on the integer lattice and on the lattice shifted by one half in both
    directions; a point belongs to the nearer centre under the metric
    ``du**2 + 3 dv**2`` (the integer-lattice centre on a tie).
    """

    origin_lat: float = 40.75
    origin_lon: float = -74.0
    km_per_deg_lat: float = 111.195
    km_per_deg_lon: float = 84.237
    col_km: float = 0.9204
    row_km: float = 1.5942
    prefix: str = "x8"

    def _grid_u(self, lon: Column) -> Column:
        return (lon - F.lit(self.origin_lon)) * F.lit(self.km_per_deg_lon) / F.lit(self.col_km)

    def _grid_v(self, lat: Column) -> Column:
        return (lat - F.lit(self.origin_lat)) * F.lit(self.km_per_deg_lat) / F.lit(self.row_km)

    def _choose(self, u: Column, v: Column, au: Column, av: Column, fu: Column, fv: Column) -> tuple:
        dau, dav = u - au, v - av
        dbu, dbv = u - (fu + F.lit(0.5)), v - (fv + F.lit(0.5))
        take_a = dau * dau + F.lit(3.0) * (dav * dav) <= dbu * dbu + F.lit(3.0) * (dbv * dbv)
        return take_a, F.when(take_a, au * 2).otherwise(fu * 2 + 1), F.when(take_a, av * 2).otherwise(fv * 2 + 1)

    def _label(self, a: Column, b: Column) -> Column:
        return F.concat(F.lit(self.prefix + ":"), a.cast("string"), F.lit(":"), b.cast("string"))

    def cell(self, lat: Column, lon: Column) -> Column:
        """Cell id of a point; null when either coordinate is null, NaN or infinite.

        A single expression, convenient for small tables; ``with_cell`` is the
        same rule staged as projections for large ones.
        """
        u, v = self._grid_u(lon), self._grid_v(lat)
        au, av = F.floor(u + F.lit(0.5)), F.floor(v + F.lit(0.5))
        _, a, b = self._choose(u, v, au, av, F.floor(u), F.floor(v))
        return F.when(is_finite(lat) & is_finite(lon), self._label(a, b))

    def with_cell(self, df: DataFrame, lat: str, lon: str, out: str) -> DataFrame:
        """Adds column ``out``, the cell of ``(lat, lon)`` (same rule as ``cell``).

        Grid coordinates and their floors are materialised as projections of
        their own, so each is computed once per row instead of once per use.
        """
        t = {k: f"__{out}_{k}" for k in ("u", "v", "au", "av", "fu", "fv", "a", "b")}
        c = {k: F.col(n) for k, n in t.items()}
        staged = df.withColumns({t["u"]: self._grid_u(F.col(lon)), t["v"]: self._grid_v(F.col(lat))})
        staged = staged.withColumns(
            {
                t["au"]: F.floor(c["u"] + F.lit(0.5)),
                t["av"]: F.floor(c["v"] + F.lit(0.5)),
                t["fu"]: F.floor(c["u"]),
                t["fv"]: F.floor(c["v"]),
            }
        )
        _, a, b = self._choose(c["u"], c["v"], c["au"], c["av"], c["fu"], c["fv"])
        staged = staged.withColumns({t["a"]: a, t["b"]: b})
        staged = staged.withColumn(
            out, F.when(is_finite(F.col(lat)) & is_finite(F.col(lon)), self._label(c["a"], c["b"]))
        )
        return staged.drop(*t.values())

    def _parts(self, cell_id: Column) -> tuple[Column, Column]:
        parts = F.split(cell_id, ":")
        return parts.getItem(1).cast(T.LongType()), parts.getItem(2).cast(T.LongType())

    def centre_lat(self, cell_id: Column) -> Column:
        """Latitude of a cell's centre (inverse of ``cell``)."""
        _, b = self._parts(cell_id)
        return F.lit(self.origin_lat) + (b.cast("double") / F.lit(2.0)) * F.lit(self.row_km) / F.lit(
            self.km_per_deg_lat
        )

    def centre_lon(self, cell_id: Column) -> Column:
        """Longitude of a cell's centre (inverse of ``cell``)."""
        a, _ = self._parts(cell_id)
        return F.lit(self.origin_lon) + (a.cast("double") / F.lit(2.0)) * F.lit(self.col_km) / F.lit(
            self.km_per_deg_lon
        )

    @property
    def inner_radius_km(self) -> float:
        """Radius of the largest circle inside every cell."""
        return self.row_km / 3.0 * math.sqrt(3.0) / 2.0


DEFAULT_GRID = HexGrid()


def _haversine_a(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    l1, l2 = F.radians(lon1), F.radians(lon2)
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin((l2 - l1) / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * (s_lon * s_lon)
    return F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))


def _all_finite(*cols: Column) -> Column:
    cond = is_finite(cols[0])
    for c in cols[1:]:
        cond = cond & is_finite(c)
    return cond


def trip_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle miles between two points, rounded half up to 2 decimals.

    ``2 R atan2(sqrt(a), sqrt(1 - a))`` with ``a`` clamped to [0, 1]; null when a
    coordinate is null, NaN or infinite (the clamp would otherwise turn NaN into
    a finite distance).
    """
    a = _haversine_a(lat1, lon1, lat2, lon2)
    d = F.lit(2 * TRIP_EARTH_RADIUS_MILES) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.when(_all_finite(lat1, lon1, lat2, lon2), F.round(d, 2))


def landmark_miles(lat: Column, lon: Column, lm_lat: float, lm_lon: float) -> Column:
    """Unrounded great-circle miles from a point to a fixed landmark, ``2 R asin(sqrt(a))``."""
    a = _haversine_a(lat, lon, F.lit(lm_lat), F.lit(lm_lon))
    d = F.lit(2 * LANDMARK_EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return F.when(_all_finite(lat, lon), d)
