"""Row filters of the batch job and of the exploratory rebuild, and time parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecell.functions.times import with_parsed_times

COORDINATES = ("Start_Lat", "Start_Lon", "End_Lat", "End_Lon")


def _present_and_nonzero(name: str) -> Column:
    # NaN passes both tests, as Spark compares it unequal to 0 and above every number.
    return F.col(name).isNotNull() & (F.col(name) != 0)


def _positive_trip() -> Column:
    return (F.col("Passenger_Count") > 0) & (F.col("Trip_Distance") > 0)


def _clean_conjunction() -> Column:
    # A plain conjunction of simple comparisons, so the scan can take each part.
    cond = _positive_trip()
    for c in COORDINATES:
        cond = cond & _present_and_nonzero(c)
    return cond


def clean_condition() -> Column:
    """The batch job's row test (see ``clean_trips``) as a flag: false, never null, when a row fails."""
    return F.coalesce(_clean_conjunction(), F.lit(False))


def clean_trips(bronze: DataFrame) -> DataFrame:
    """Rows with all four coordinates present and non-zero, passengers and distance positive.

    Fares, times and the other columns are not tested here.  Null fails every
    test; NaN passes (it is unequal to 0 and compares above every number).
    Each comparison is pushed into the Parquet scan.
    """
    return bronze.where(_clean_conjunction())


def clean_trips_loose(bronze: DataFrame) -> DataFrame:
    """The exploratory filter: like ``clean_trips`` but zero drop-off coordinates pass."""
    cond = _positive_trip()
    for c in COORDINATES:
        cond = cond & F.col(c).isNotNull()
    cond = cond & (F.col("Start_Lat") != 0) & (F.col("Start_Lon") != 0)
    return bronze.where(cond)


def with_trip_times(df: DataFrame) -> DataFrame:
    """Adds ``start_time`` and ``end_time`` parsed from the raw meter strings (null if unusable)."""
    return with_parsed_times(
        df, {"start_time": "Trip_Pickup_DateTime", "end_time": "Trip_Dropoff_DateTime"}
    )


def parse_trip_times(df: DataFrame, drop_invalid: bool = True) -> DataFrame:
    """``with_trip_times``, keeping only rows where both times parse unless told otherwise."""
    parsed = with_trip_times(df)
    if drop_invalid:
        parsed = parsed.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return parsed
