"""The dashboard's sheets as aggregate queries over Gold or the map extract.

Each sheet is one grouping of the summary.  Where a sheet labels a sum of
per-row averages as an "average", the result names it ``sum_avg_fare`` and,
where useful, shows the true trip-weighted ``avg_fare`` beside it.  Gold is
bounded by cells x 24 rows, so these are small aggregations whatever the trip
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.functions.geo import DEFAULT_GRID, HexGrid
from ridecell.functions.numbers import LARGEST_TOTAL, exact, rounded_ratio


def cell_centres(gold: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """One row per pickup cell with the latitude and longitude of its centre."""
    cells = gold.select("start_geo_hash").where(F.col("start_geo_hash").isNotNull()).distinct()
    return with_cell_centres(cells, grid)


def with_cell_centres(df: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Adds ``start_lat`` and ``start_lon``, the centre of each row's pickup cell."""
    cell = F.col("start_geo_hash")
    return df.withColumns({"start_lat": grid.centre_lat(cell), "start_lon": grid.centre_lon(cell)})


def _exact_sum(col: str) -> F.Column:
    return F.sum(exact(F.col(col), LARGEST_TOTAL)).cast("double")


def pickup_density(extract: DataFrame) -> DataFrame:
    """Map sheet: per (cell, hour, centre) trips, fare total and summed average fare."""
    return extract.groupBy("start_geo_hash", "pickup_hour", "start_lat", "start_lon").agg(
        F.sum("total_trips").alias("total_trips"),
        _exact_sum("total_fare").alias("total_fare"),
        _exact_sum("avg_fare").alias("sum_avg_fare"),
    )


def trips_by_hour(gold: DataFrame) -> DataFrame:
    """Bar sheet: total trips per hour of day, in hour order."""
    return (
        gold.groupBy("pickup_hour")
        .agg(F.sum("total_trips").alias("total_trips"))
        .orderBy("pickup_hour")
    )


def fare_vs_distance(gold: DataFrame) -> DataFrame:
    """Scatter sheet: per cell, fare total, summed average fare, distance and trips.

    ``avg_fare`` is the true average, fare total over trips, rounded half up.
    """
    per_cell = gold.groupBy("start_geo_hash").agg(
        F.sum(exact(F.col("total_fare"), LARGEST_TOTAL)).alias("fare_sum"),
        F.sum(exact(F.col("avg_fare"), LARGEST_TOTAL)).alias("avg_sum"),
        F.sum(exact(F.col("total_recorded_distance"), LARGEST_TOTAL)).alias("distance_sum"),
        F.sum("total_trips").alias("total_trips"),
    )
    return per_cell.select(
        "start_geo_hash",
        F.col("fare_sum").cast("double").alias("total_fare"),
        F.col("avg_sum").cast("double").alias("sum_avg_fare"),
        F.col("distance_sum").cast("double").alias("total_recorded_distance"),
        "total_trips",
        rounded_ratio(F.col("fare_sum"), F.col("total_trips")).alias("avg_fare"),
    )


def kpi_total_trips(gold: DataFrame) -> DataFrame:
    """KPI tile: grand total of trips (0 on an empty Gold)."""
    return gold.agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast(T.LongType()).alias("total_trips"))


def kpi_total_fare(gold: DataFrame) -> DataFrame:
    """KPI tile: exact grand total of fares, null when no fare total exists."""
    return gold.agg(_exact_sum("total_fare").alias("total_fare"))


def kpi_average_fare(gold: DataFrame) -> DataFrame:
    """KPI tile "average fare": the sheet's sum of averages beside the true average fare."""
    totals = gold.agg(
        F.sum(exact(F.col("avg_fare"), LARGEST_TOTAL)).alias("avg_sum"),
        F.sum(exact(F.col("total_fare"), LARGEST_TOTAL)).alias("fare_sum"),
        F.sum("total_trips").alias("trips"),
    )
    return totals.select(
        F.col("avg_sum").cast("double").alias("sum_avg_fare"),
        rounded_ratio(F.col("fare_sum"), F.col("trips")).alias("avg_fare"),
    )
