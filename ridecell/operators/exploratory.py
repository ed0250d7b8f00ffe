"""The exploratory rebuild: a loosely filtered trip table and its hotspot summary.

Unlike the batch job this path keeps every raw column, parses only the pickup
time (an unparsable time keeps its row), assigns only the pickup cell, and
summarises with true averages over non-null values and an unweighted running
mean of the hourly averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecell.functions.geo import DEFAULT_GRID, HexGrid
from ridecell.functions.numbers import exact, rounded_ratio
from ridecell.functions.times import with_parsed_times
from ridecell.operators.enrich import with_haversine
from ridecell.operators.quality import clean_trips_loose
from ridecell.schemas import BRONZE_COLUMNS


def sample_trips(df: DataFrame, fraction: float = 0.05, seed: int = 42, partitions: int = 10) -> DataFrame:
    """Bernoulli sample without replacement, then a round-robin spread over ``partitions``.

    Repeatable for the same seed and the same input partitioning.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed).repartition(partitions)


def exploratory_silver(bronze: DataFrame, grid: HexGrid = DEFAULT_GRID, loose: bool = True) -> DataFrame:
    """Raw columns plus ``pickup_datetime``, ``h3_index``, ``haversine_miles`` and calendar parts.

    Calendar parts are null when the pickup time does not parse; ``is_weekend``
    is then 0.
    """
    rows = clean_trips_loose(bronze) if loose else bronze
    rows = with_parsed_times(rows.select(*BRONZE_COLUMNS), {"pickup_datetime": "Trip_Pickup_DateTime"})
    rows = grid.with_cell(rows, "Start_Lat", "Start_Lon", "h3_index")
    rows = with_haversine(rows)
    dow = F.dayofweek("pickup_datetime")
    return rows.withColumns(
        {
            "pickup_year": F.year("pickup_datetime"),
            "pickup_month": F.month("pickup_datetime"),
            "pickup_hour": F.hour("pickup_datetime"),
            "day_of_week": dow,
            "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0),
        }
    )


def _sum_and_count(col: str):
    values = exact(F.col(col))
    return F.sum(values), F.count(values)


def hotspot_summary(silver: DataFrame) -> DataFrame:
    """Per (``h3_index``, ``pickup_hour``), nulls forming their own groups: trips and true averages.

    Each average is over the non-null, finite values only, rounded half up to
    2 decimals from the exact quotient; null when there is no such value.
    """
    aggs = [F.count(F.lit(1)).alias("total_trips")]
    names = {"avg_fare": "Fare_Amt", "avg_recorded_distance": "Trip_Distance", "avg_haversine_distance": "haversine_miles"}
    for out, col in names.items():
        s, n = _sum_and_count(col)
        aggs += [s.alias(f"__{out}_s"), n.alias(f"__{out}_n")]
    grouped = silver.groupBy("h3_index", "pickup_hour").agg(*aggs)
    return grouped.select(
        "h3_index",
        "pickup_hour",
        "total_trips",
        *[rounded_ratio(F.col(f"__{o}_s"), F.col(f"__{o}_n")).alias(o) for o in names],
    )


def with_running_mean_of_means(summary: DataFrame) -> DataFrame:
    """``running_avg_fare``: within a cell, the mean of ``avg_fare`` over hours up to this one.

    Hours are ordered with null first, and rows of equal hour are taken
    together (the default range frame).  The mean is unweighted, skips null
    averages and is rounded half up to 2 decimals.
    """
    w = Window.partitionBy("h3_index").orderBy(F.col("pickup_hour").asc_nulls_first())
    averages = exact(F.col("avg_fare"))
    return summary.withColumn(
        "running_avg_fare", rounded_ratio(F.sum(averages).over(w), F.count(averages).over(w))
    )
