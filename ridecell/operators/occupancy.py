"""How many trips are under way at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Trips under way from each pickup cell, for every longest stretch of time in which their number stays the same.

    A trip counts from its start until just before its end, and must be in
    ``trips`` once.  Times without a trip under way give no row.

    The number changes by one with every start and end.  Changes are summed per
    cell and second first, so a cell's day has a bounded number of rows.  Only
    the sum of each day is carried on to the next, so a busy cell's days are
    worked on apart from each other, and long trips cost no more than short ones.
    """
    ways = trips.where(F.col("start_geo_hash").isNotNull() & (F.col("end_time") > F.col("start_time")))
    turns = F.array(
        F.struct(F.col("start_time").alias("time"), F.lit(1).alias("step")),
        F.struct(F.col("end_time").alias("time"), F.lit(-1).alias("step")),
    )
    steps = ways.select("start_geo_hash", F.inline(turns)).groupBy("start_geo_hash", "time").agg(F.sum("step").alias("step"))
    steps = steps.where("step != 0").withColumn("day", F.to_date("time"))

    days = steps.groupBy("start_geo_hash", "day").agg(F.sum("step").alias("step"), F.min("time").alias("opens"))
    by_day = Window.partitionBy("start_geo_hash").orderBy("day")
    before = F.coalesce(F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("start_geo_hash", "day", before.alias("before"), F.lead("opens").over(by_day).alias("next_day"))

    in_day = Window.partitionBy("start_geo_hash", "day").orderBy("time")
    stretches = steps.join(days, ["start_geo_hash", "day"]).select(
        "start_geo_hash",
        F.col("time").alias("from_time"),
        F.coalesce(F.lead("time").over(in_day), "next_day").alias("to_time"),
        (F.col("before") + F.sum("step").over(in_day)).alias("trips_under_way"),
    )
    return stretches.where("trips_under_way > 0")
