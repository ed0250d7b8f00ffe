"""Raw trips to Silver: the cleaned, typed and enriched trip table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecell.functions.geo import DEFAULT_GRID, HexGrid
from ridecell.operators.enrich import (
    with_calendar,
    with_cells,
    with_duration,
    with_haversine,
    with_trip_id,
)
from ridecell.operators.quality import clean_trips, parse_trip_times
from ridecell.schemas import SILVER_COLUMNS


def to_silver(bronze: DataFrame, grid: HexGrid = DEFAULT_GRID, carry: Sequence[str] = ()) -> DataFrame:
    """Silver rows in the fixed 18-column layout, plus any ``carry`` columns at the end.

    Keeps the rows that pass ``clean_trips`` and whose two times parse.  Null or
    negative fares and non-positive durations stay; repeated rows stay.  All
    steps are narrow column expressions, so the plan is one scan-filter-project
    stage with no Python in it.
    """
    rows = parse_trip_times(clean_trips(bronze))
    rows = with_trip_id(rows)
    rows = with_duration(rows)
    rows = with_calendar(rows)
    rows = with_cells(rows, grid)
    rows = with_haversine(rows)
    return rows.select(*SILVER_COLUMNS, *carry)


def with_pickup_hour(silver: DataFrame) -> DataFrame:
    return silver.withColumn("pickup_hour", F.hour("start_time"))


def distinct_trips(silver: DataFrame) -> DataFrame:
    """One row per trip id, with ``deliveries`` (its rows) and ``files`` (its distinct batch files).

    A trip id is a hash of the values Silver rows derive from, so any of its
    rows stands for all.  Rows are counted per trip and file before trips meet.
    """
    rest = [c for c in SILVER_COLUMNS if c != "trip_id"]
    per_file = silver.groupBy("trip_id", "batch_file").agg(
        F.first(F.struct(*rest)).alias("trip"), F.count(F.lit(1)).alias("deliveries")
    )
    trips = per_file.groupBy("trip_id").agg(
        F.first("trip").alias("trip"), F.sum("deliveries").alias("deliveries"), F.count("batch_file").alias("files")
    )
    return trips.select("trip_id", "trip.*", "deliveries", "files")
