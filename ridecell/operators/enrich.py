"""Per-trip derived columns: duration, calendar parts, cells, distance and content id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.functions.geo import DEFAULT_GRID, HexGrid, trip_miles
from ridecell.functions.times import format_wallclock

# Values hashed into a trip id, in this order.
TRIP_ID_FIELDS = (
    "start_time",
    "end_time",
    "Start_Lat",
    "Start_Lon",
    "End_Lat",
    "End_Lon",
    "Passenger_Count",
    "Trip_Distance",
    "Fare_Amt",
)


def with_duration(df: DataFrame) -> DataFrame:
    """``trip_duration_sec``: whole epoch seconds of ``end_time`` minus those of ``start_time``.

    May be zero or negative; nothing is clipped here.
    """
    return df.withColumn(
        "trip_duration_sec", F.unix_seconds("end_time") - F.unix_seconds("start_time")
    )


def _weekend(day_of_week: Column) -> Column:
    return F.when(day_of_week.isin(1, 7), 1).otherwise(0)


def with_calendar(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Year, month, hour, ``day_of_week`` (1 = Sunday ... 7 = Saturday) and ``is_weekend``."""
    dow = F.dayofweek(ts)
    return df.withColumns(
        {
            "pickup_year": F.year(ts),
            "pickup_month": F.month(ts),
            "pickup_hour": F.hour(ts),
            "day_of_week": dow,
            "is_weekend": _weekend(dow),
        }
    )


def with_cells(df: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """``start_geo_hash`` and ``end_geo_hash``: the hexagon cells of pickup and drop-off."""
    with_start = grid.with_cell(df, "Start_Lat", "Start_Lon", "start_geo_hash")
    return grid.with_cell(with_start, "End_Lat", "End_Lon", "end_geo_hash")


def with_haversine(df: DataFrame) -> DataFrame:
    """``haversine_miles`` from pickup to drop-off, two decimals; null on a missing or NaN point."""
    return df.withColumn(
        "haversine_miles",
        trip_miles(F.col("Start_Lat"), F.col("Start_Lon"), F.col("End_Lat"), F.col("End_Lon")),
    )


def _hash_text(name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return format_wallclock(F.col(name))
    return F.col(name).cast(T.StringType())


def with_trip_id(df: DataFrame) -> DataFrame:
    """``trip_id``: SHA-256 of the trip's times, points, passengers, distance and fare.

    Values are joined with ``||``; a null value is left out with its separator.
    Times print in UTC as ``yyyy-MM-dd HH:mm:ss``, doubles as their shortest
    round-trip text.  Ids are content hashes, so re-sent trips share one.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_hash_text(n, types[n]) for n in TRIP_ID_FIELDS]
    return df.withColumn("trip_id", F.sha2(F.concat_ws("||", *parts), 256))
