"""The exploratory rebuild over all raw trips, or over a 5% sample of them.

It writes to its own folders, apart from the batch job's Silver and Gold: the
exploratory trip table is overwritten as a whole, partitioned by pickup year
and month, and the hotspot summary is written as its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridecell.operators import exploratory as ex
from ridecell.operators.quality import clean_trips_loose
from ridecell.plans import sqlparts as q
from ridecell.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from ridecell.session import run_folder, use_utc
from ridecell.sources.silver_store import overwrite_silver
from ridecell.sources.tables import read_trip_records

EXPLORATORY_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("h3_index", T.StringType()),
        T.StructField("haversine_miles", T.DoubleType()),
        T.StructField("pickup_year", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
    ]
)
EXPLORATORY_COLUMNS = [f.name for f in EXPLORATORY_SCHEMA.fields]
HOTSPOT_COLUMNS = [
    "h3_index",
    "pickup_hour",
    "total_trips",
    "avg_fare",
    "avg_recorded_distance",
    "avg_haversine_distance",
    "running_avg_fare",
]


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_trip_records(spark, tables, balance=True)


def sample_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The 5% Bernoulli sample (seed 42, 10 partitions) of loosely filtered raw trips."""
    return ex.sample_trips(clean_trips_loose(_raw(spark, tables))).select(*BRONZE_COLUMNS)


def write_exploratory_silver(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Overwrite the exploratory table at ``root`` with ``rows`` and read it back."""
    overwrite_silver(rows.select(*EXPLORATORY_COLUMNS), root)
    return spark.read.schema(EXPLORATORY_SCHEMA).parquet(root).select(*EXPLORATORY_COLUMNS)


def rebuild(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Exploratory table and hotspot summary under ``root``; returns the summary read back."""
    silver = write_exploratory_silver(spark, ex.exploratory_silver(bronze, loose=False), f"{root}/silver")
    summary = ex.with_running_mean_of_means(ex.hotspot_summary(silver)).select(*HOTSPOT_COLUMNS)
    summary.write.mode("errorifexists").parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold").select(*HOTSPOT_COLUMNS)


def exploratory_silver(spark: SparkSession, tables: str) -> DataFrame:
    """The exploratory trip table over all loosely filtered raw trips, written and read back."""
    root = run_folder(spark, "exploratory")
    return write_exploratory_silver(spark, ex.exploratory_silver(_raw(spark, tables)), f"{root}/silver")


def exploratory_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Hotspot summary over all loosely filtered raw trips: true averages, unweighted running mean."""
    return rebuild(spark, clean_trips_loose(_raw(spark, tables)), run_folder(spark, "exploratory"))


def exploratory_rebuild_sampled(spark: SparkSession, tables: str) -> DataFrame:
    """Hotspot summary over the 5% sample of loosely filtered raw trips."""
    sample = ex.sample_trips(clean_trips_loose(_raw(spark, tables)))
    return rebuild(spark, sample, run_folder(spark, "exploratory_sampled"))


EXPLORATORY_CTE = f"""
ex0 AS (
  SELECT {q.RAW_COLUMNS}, {q.parse_time('Trip_Pickup_DateTime')} AS pickup_datetime
  FROM trip_records WHERE {q.LOOSE_WHERE}),
ex AS (
  SELECT *, {q.cell('Start_Lat', 'Start_Lon')} AS h3_index,
         {q.trip_miles('Start_Lat', 'Start_Lon', 'End_Lat', 'End_Lon')} AS haversine_miles,
         CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM ex0)"""

EXPLORATORY_SILVER_SQL = f"WITH {EXPLORATORY_CTE} SELECT * FROM ex"


def _avg(col: str) -> str:
    c = q.cents(col)
    return q.ratio(f"sum({c})", f"count({c})")


EXPLORATORY_REBUILD_SQL = f"""
WITH {EXPLORATORY_CTE},
hot AS (
  SELECT h3_index, pickup_hour, count(*) AS total_trips, {_avg('Fare_Amt')} AS avg_fare,
         {_avg('Trip_Distance')} AS avg_recorded_distance, {_avg('haversine_miles')} AS avg_haversine_distance
  FROM ex GROUP BY h3_index, pickup_hour)
SELECT *, {q.ratio(f"sum({q.cents('avg_fare')}) OVER w", f"count({q.cents('avg_fare')}) OVER w")} AS running_avg_fare
FROM hot WINDOW w AS (PARTITION BY h3_index ORDER BY pickup_hour ASC NULLS FIRST
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
