"""Cell-by-hour summary jobs over all raw trips and over the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.operators import gold, occupancy
from ridecell.operators.silver import distinct_trips, to_silver
from ridecell.plans import sqlparts as q
from ridecell.session import use_utc
from ridecell.sources.gold_store import read_state
from ridecell.sources.tables import SUMMARY_STATE, read_trip_records, table_path


def _silver(spark: SparkSession, tables: str, carry: tuple[str, ...] = ()) -> DataFrame:
    use_utc(spark)
    return to_silver(read_trip_records(spark, tables, balance=True), carry=carry)


def cell_hour_fares(spark: SparkSession, tables: str) -> DataFrame:
    """For each pickup cell and hour of day: trips, totals, average and running average fare.

    A one-shot Gold over every raw trip, with no prior state: Silver rows are
    aggregated per (cell, hour) with exact cent sums, then the Gold rule adds
    the rounded averages and the trip-weighted running average within a cell.
    """
    return gold.gold_from_units(gold.batch_units(_silver(spark, tables)))


CELL_HOUR_FARES_SQL = f"""
WITH {q.SILVER_CTE}, {q.BATCH_UNITS_CTE}, {q.merged_cte('state', ['batch_units'])}
{q.gold_select('state')}"""


def busiest_pickup_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The hour of day with the most trips (smallest hour on a tie), and that count."""
    by_hour = cell_hour_fares(spark, tables).groupBy("pickup_hour").agg(
        F.sum("total_trips").alias("total_trips")
    )
    return by_hour.orderBy(F.desc("total_trips"), F.asc("pickup_hour")).limit(1)


BUSIEST_PICKUP_HOUR_SQL = f"""
WITH {q.SILVER_CTE}
SELECT CAST(hour(start_time) AS INTEGER) AS pickup_hour, count(*) AS total_trips
FROM silver WHERE start_geo_hash IS NOT NULL
GROUP BY 1 ORDER BY total_trips DESC, pickup_hour ASC LIMIT 1"""


def batch_cell_hour_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and exact totals per (batch file, pickup cell, hour of day) of all Silver rows."""
    return gold.aggregate_batch(_silver(spark, tables, carry=("batch_file",)), by=("batch_file",))


BATCH_CELL_HOUR_TOTALS_SQL = f"""
WITH {q.SILVER_CTE}, {q.BATCH_UNITS_CTE}
SELECT batch_file, start_geo_hash, pickup_hour, total_trips,
       fare_c / 100.0 AS total_fare, rec_c / 100.0 AS total_recorded_distance,
       hav_c / 100.0 AS total_haversine_distance
FROM batch_units"""


def merge_gold_state(spark: SparkSession, tables: str) -> DataFrame:
    """Stored state merged with the per-batch totals of all raw trips: new additive state."""
    batches = gold.batch_units(_silver(spark, tables))
    stored = gold.state_units(read_state(spark, table_path(tables, SUMMARY_STATE)))
    return gold.units_to_state(gold.merge_units(stored, batches))


MERGE_GOLD_STATE_SQL = f"""
WITH {q.SILVER_CTE}, {q.BATCH_UNITS_CTE}, {q.STATE_UNITS_CTE},
{q.merged_cte('state', ['state_units', 'batch_units'])}
SELECT start_geo_hash, pickup_hour, total_trips, fare_c / 100.0 AS total_fare,
       rec_c / 100.0 AS total_recorded_distance, hav_c / 100.0 AS total_haversine_distance
FROM state"""


def normalised_gold(spark: SparkSession, state_path: str) -> DataFrame:
    """Gold from a stored summary: null cells dropped, keys re-summed, averages recomputed."""
    use_utc(spark)
    return gold.gold_from_units(gold.merge_units(gold.state_units(read_state(spark, state_path))))


def normalised_gold_state(spark: SparkSession, tables: str) -> DataFrame:
    """The stored cell-by-hour summary as clean Gold (one row per key, stored averages ignored)."""
    return normalised_gold(spark, table_path(tables, SUMMARY_STATE))


NORMALISED_GOLD_CTE = f"""{q.STATE_UNITS_CTE}, {q.merged_cte('state', ['state_units'])},
gold AS ({q.gold_select('state')})"""

NORMALISED_GOLD_STATE_SQL = f"WITH {NORMALISED_GOLD_CTE} SELECT * FROM gold"


def cell_to_cell_trips(spark: SparkSession, tables: str) -> DataFrame:
    """For each (pickup cell, drop-off cell): trips, exact fare total, average fare and median duration."""
    return gold.cell_pairs(_silver(spark, tables))


CELL_TO_CELL_TRIPS_SQL = f"""
WITH {q.SILVER_CTE},
pairs AS (
  SELECT start_geo_hash, end_geo_hash, count(*) AS total_trips, CAST(sum({q.cents('Fare_Amt')}) AS BIGINT) AS fare_c,
         list_sort(list(trip_duration_sec) FILTER (trip_duration_sec > 0)) AS durations
  FROM silver WHERE start_geo_hash IS NOT NULL AND end_geo_hash IS NOT NULL GROUP BY ALL)
SELECT start_geo_hash, end_geo_hash, total_trips, fare_c / 100.0 AS total_fare,
       {q.ratio('fare_c', 'total_trips')} AS avg_fare, durations[(len(durations) + 1) // 2] AS median_duration_sec
FROM pairs"""


def deduplicated_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Each trip once, with the number of its deliveries and of the batch files they came in."""
    return distinct_trips(_silver(spark, tables, carry=("batch_file",)))


DEDUPLICATED_SILVER_SQL = f"""
WITH {q.SILVER_CTE}
SELECT {q.SILVER_SELECT}, count(*) AS deliveries, count(DISTINCT batch_file) AS files
FROM silver GROUP BY ALL"""


def trips_under_way(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of time with an unchanged number of trips under way from a pickup cell; each trip counts once."""
    return occupancy.trips_under_way(deduplicated_silver(spark, tables))


TRIPS_UNDER_WAY_SQL = f"""
WITH {q.SILVER_CTE},
trips AS (
  SELECT DISTINCT trip_id, start_geo_hash, start_time, end_time
  FROM silver WHERE start_geo_hash IS NOT NULL AND end_time > start_time),
instants AS (SELECT start_geo_hash, start_time AS time FROM trips UNION SELECT start_geo_hash, end_time FROM trips),
counted AS (
  SELECT i.start_geo_hash, time, count(trip_id) AS trips_under_way
  FROM instants i LEFT JOIN trips t ON t.start_geo_hash = i.start_geo_hash AND start_time <= time AND end_time > time
  GROUP BY ALL),
changes AS (
  SELECT * FROM counted
  QUALIFY trips_under_way IS DISTINCT FROM lag(trips_under_way) OVER (PARTITION BY start_geo_hash ORDER BY time)),
stretches AS (
  SELECT start_geo_hash, time AS from_time, lead(time) OVER (PARTITION BY start_geo_hash ORDER BY time) AS to_time,
         trips_under_way
  FROM changes)
SELECT * FROM stretches WHERE trips_under_way > 0"""
