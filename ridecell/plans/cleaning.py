"""Jobs that clean and enrich raw trips, each shown on all of ``trip_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.functions.geo import DEFAULT_GRID
from ridecell.functions.times import parse_wallclock
from ridecell.operators import enrich, quality
from ridecell.operators.silver import to_silver
from ridecell.plans import sqlparts as q
from ridecell.schemas import BRONZE_COLUMNS
from ridecell.session import use_utc
from ridecell.sources.tables import read_trip_records


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_trip_records(spark, tables, balance=True)


def clean_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows passing the batch job's filter on coordinates, passengers and distance."""
    return quality.clean_trips(_raw(spark, tables)).select(*BRONZE_COLUMNS)


CLEAN_TRIPS_SQL = f"SELECT {q.RAW_COLUMNS} FROM trip_records WHERE {q.CLEAN_WHERE}"


def clean_trips_loose(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows passing the exploratory filter, which accepts zero drop-off coordinates."""
    return quality.clean_trips_loose(_raw(spark, tables)).select(*BRONZE_COLUMNS)


CLEAN_TRIPS_LOOSE_SQL = f"SELECT {q.RAW_COLUMNS} FROM trip_records WHERE {q.LOOSE_WHERE}"


def parse_trip_times(spark: SparkSession, tables: str) -> DataFrame:
    """``record_id``, ``start_time``, ``end_time`` of rows whose two time strings parse."""
    return quality.parse_trip_times(_raw(spark, tables)).select("record_id", "start_time", "end_time")


PARSED_TIMES_SQL = f"""
SELECT record_id, start_time, end_time FROM (
  SELECT record_id, {q.parse_time('Trip_Pickup_DateTime')} AS start_time,
         {q.parse_time('Trip_Dropoff_DateTime')} AS end_time FROM trip_records)
WHERE start_time IS NOT NULL AND end_time IS NOT NULL"""


def with_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-second duration of every trip whose two times parse."""
    parsed = quality.parse_trip_times(_raw(spark, tables))
    return enrich.with_duration(parsed).select("record_id", "trip_duration_sec")


TRIP_DURATIONS_SQL = f"""
SELECT record_id, CAST(epoch(end_time) AS BIGINT) - CAST(epoch(start_time) AS BIGINT) AS trip_duration_sec
FROM ({PARSED_TIMES_SQL})"""


def with_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar parts of every parsable pickup time (the drop-off may be unusable)."""
    raw = _raw(spark, tables).withColumn("start_time", parse_wallclock(F.col("Trip_Pickup_DateTime")))
    return enrich.with_calendar(raw.where(F.col("start_time").isNotNull())).select(
        "record_id", "pickup_year", "pickup_month", "pickup_hour", "day_of_week", "is_weekend"
    )


PICKUP_CALENDAR_SQL = f"""
SELECT record_id, CAST(year(t) AS INTEGER) AS pickup_year, CAST(month(t) AS INTEGER) AS pickup_month,
       CAST(hour(t) AS INTEGER) AS pickup_hour, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT record_id, {q.parse_time('Trip_Pickup_DateTime')} AS t FROM trip_records)
WHERE t IS NOT NULL"""


def with_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Pickup and drop-off hexagon cells of every raw row."""
    return enrich.with_cells(_raw(spark, tables)).select("record_id", "start_geo_hash", "end_geo_hash")


TRIP_CELLS_SQL = f"""
SELECT record_id, {q.cell('Start_Lat', 'Start_Lon')} AS start_geo_hash,
       {q.cell('End_Lat', 'End_Lon')} AS end_geo_hash
FROM trip_records"""


def with_haversine(spark: SparkSession, tables: str) -> DataFrame:
    """Great-circle pickup-to-drop-off miles of every raw row."""
    return enrich.with_haversine(_raw(spark, tables)).select("record_id", "haversine_miles")


TRIP_MILES_SQL = f"""
SELECT record_id, {q.trip_miles('Start_Lat', 'Start_Lon', 'End_Lat', 'End_Lon')} AS haversine_miles
FROM trip_records"""


def with_trip_id(spark: SparkSession, tables: str) -> DataFrame:
    """Content-hash trip id of every row whose two times parse."""
    parsed = quality.parse_trip_times(_raw(spark, tables))
    return enrich.with_trip_id(parsed).select("record_id", "trip_id")


TRIP_IDS_SQL = f"""
SELECT record_id, {q.trip_id()} AS trip_id FROM (
  SELECT *, {q.parse_time('Trip_Pickup_DateTime')} AS start_time,
         {q.parse_time('Trip_Dropoff_DateTime')} AS end_time FROM trip_records)
WHERE start_time IS NOT NULL AND end_time IS NOT NULL"""


def silver_rows(spark: SparkSession, tables: str) -> DataFrame:
    """All raw trips as Silver rows (18 columns)."""
    return to_silver(_raw(spark, tables))


SILVER_ROWS_SQL = f"WITH {q.SILVER_CTE} SELECT {q.SILVER_SELECT} FROM silver"



def batch_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch file, how its raw rows fare through the batch job's cleaning.

    ``rows`` raw rows; ``exact_repeats`` rows beyond the first of each record
    id; ``clean_rows`` rows passing the quality filter; ``silver_rows`` those
    that also have two usable times; ``silver_rows_without_cell`` Silver rows
    whose pickup point has no cell and so stay out of Gold.  One aggregation
    over the raw rows, grouped by file (map-side partial counts first).
    """
    rows = quality.with_trip_times(_raw(spark, tables))
    clean = quality.clean_condition()
    silver = clean & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    no_cell = silver & DEFAULT_GRID.cell(F.col("Start_Lat"), F.col("Start_Lon")).isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("record_id")).alias("exact_repeats"),
        count_if(clean).alias("clean_rows"),
        count_if(silver).alias("silver_rows"),
        count_if(no_cell).alias("silver_rows_without_cell"),
    )


BATCH_QUALITY_SQL = f"""
WITH p AS (
  SELECT *, {q.parse_time('Trip_Pickup_DateTime')} AS start_time, {q.parse_time('Trip_Dropoff_DateTime')} AS end_time,
         ({q.CLEAN_WHERE}) AS clean
  FROM trip_records),
f AS (SELECT *, coalesce(clean, false) AND start_time IS NOT NULL AND end_time IS NOT NULL AS silver FROM p)
SELECT batch_file, count(*) AS rows, count(*) - count(DISTINCT record_id) AS exact_repeats,
       CAST(sum(CASE WHEN clean THEN 1 ELSE 0 END) AS BIGINT) AS clean_rows,
       CAST(sum(CASE WHEN silver THEN 1 ELSE 0 END) AS BIGINT) AS silver_rows,
       CAST(sum(CASE WHEN silver AND {q.cell('Start_Lat', 'Start_Lon')} IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS silver_rows_without_cell
FROM f GROUP BY batch_file"""
