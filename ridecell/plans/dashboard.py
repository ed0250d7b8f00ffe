"""Dashboard jobs over the Gold summary made from the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecell.operators import dashboard as sheets
from ridecell.plans import sqlparts as q
from ridecell.plans.summary import NORMALISED_GOLD_CTE, normalised_gold
from ridecell.session import run_folder
from ridecell.sources.extract import read_map_extract, write_map_extract
from ridecell.sources.tables import SUMMARY_STATE, table_path


def _gold(spark: SparkSession, tables: str) -> DataFrame:
    return normalised_gold(spark, table_path(tables, SUMMARY_STATE))


def _centre(col: str, axis: str) -> str:
    part = 3 if axis == "lat" else 2
    n = f"CAST(split_part({col}, ':', {part}) AS BIGINT)"
    if axis == "lat":
        return f"(40.75 + (CAST({n} AS DOUBLE) / 2.0) * 1.5942 / 111.195)"
    return f"(-74.0 + (CAST({n} AS DOUBLE) / 2.0) * 0.9204 / 84.237)"


def cell_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Centre latitude and longitude of every pickup cell in Gold."""
    return sheets.cell_centres(_gold(spark, tables))


CELL_CENTRES_SQL = f"""
WITH {NORMALISED_GOLD_CTE}
SELECT start_geo_hash, {_centre('start_geo_hash', 'lat')} AS start_lat,
       {_centre('start_geo_hash', 'lon')} AS start_lon
FROM (SELECT DISTINCT start_geo_hash FROM gold)"""


def export_map_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Write Gold plus cell centres as a CSV extract in its own folder, and read it back."""
    path = run_folder(spark, "map_extract")
    write_map_extract(sheets.with_cell_centres(_gold(spark, tables)), path)
    return read_map_extract(spark, path)


MAP_EXTRACT_CTE = f"""{NORMALISED_GOLD_CTE},
extract AS (SELECT *, {_centre('start_geo_hash', 'lat')} AS start_lat,
                   {_centre('start_geo_hash', 'lon')} AS start_lon FROM gold)"""

MAP_EXTRACT_SQL = f"WITH {MAP_EXTRACT_CTE} SELECT * FROM extract"


def dashboard_pickup_density(spark: SparkSession, tables: str) -> DataFrame:
    """Map sheet over the CSV extract: trips, fares and summed average fare per cell and hour."""
    return sheets.pickup_density(export_map_extract(spark, tables))


PICKUP_DENSITY_SQL = f"""
WITH {MAP_EXTRACT_CTE}
SELECT start_geo_hash, pickup_hour, start_lat, start_lon, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       sum({q.cents('total_fare')}) / 100.0 AS total_fare, sum({q.cents('avg_fare')}) / 100.0 AS sum_avg_fare
FROM extract GROUP BY ALL"""


def dashboard_trips_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Bar sheet: total trips per hour of day, in hour order."""
    return sheets.trips_by_hour(_gold(spark, tables))


TRIPS_BY_HOUR_SQL = f"""
WITH {NORMALISED_GOLD_CTE}
SELECT pickup_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM gold GROUP BY 1 ORDER BY 1"""


def dashboard_fare_vs_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Scatter sheet: per cell, fare total against summed average fare, distance and trips."""
    return sheets.fare_vs_distance(_gold(spark, tables))


FARE_VS_DISTANCE_SQL = f"""
WITH {NORMALISED_GOLD_CTE},
cells AS (
  SELECT start_geo_hash, CAST(sum({q.cents('total_fare')}) AS BIGINT) AS fare_c,
         CAST(sum({q.cents('avg_fare')}) AS BIGINT) AS avg_c,
         CAST(sum({q.cents('total_recorded_distance')}) AS BIGINT) AS dist_c,
         CAST(sum(total_trips) AS BIGINT) AS total_trips
  FROM gold GROUP BY 1)
SELECT start_geo_hash, fare_c / 100.0 AS total_fare, avg_c / 100.0 AS sum_avg_fare,
       dist_c / 100.0 AS total_recorded_distance, total_trips, {q.ratio('fare_c', 'total_trips')} AS avg_fare
FROM cells"""


def dashboard_kpi_total_trips(spark: SparkSession, tables: str) -> DataFrame:
    """KPI tile: grand total of trips in Gold."""
    return sheets.kpi_total_trips(_gold(spark, tables))


KPI_TOTAL_TRIPS_SQL = f"WITH {NORMALISED_GOLD_CTE} SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips FROM gold"


def dashboard_kpi_total_fare(spark: SparkSession, tables: str) -> DataFrame:
    """KPI tile: exact grand total of fares in Gold."""
    return sheets.kpi_total_fare(_gold(spark, tables))


KPI_TOTAL_FARE_SQL = f"WITH {NORMALISED_GOLD_CTE} SELECT sum({q.cents('total_fare')}) / 100.0 AS total_fare FROM gold"


def dashboard_kpi_average_fare(spark: SparkSession, tables: str) -> DataFrame:
    """KPI tile labelled average fare: sum of averages, and the true average fare."""
    return sheets.kpi_average_fare(_gold(spark, tables))


KPI_AVERAGE_FARE_SQL = f"""
WITH {NORMALISED_GOLD_CTE},
t AS (SELECT CAST(sum({q.cents('avg_fare')}) AS BIGINT) AS avg_c, CAST(sum({q.cents('total_fare')}) AS BIGINT) AS fare_c,
             CAST(sum(total_trips) AS BIGINT) AS trips FROM gold)
SELECT avg_c / 100.0 AS sum_avg_fare, {q.ratio('fare_c', 'trips')} AS avg_fare FROM t"""
