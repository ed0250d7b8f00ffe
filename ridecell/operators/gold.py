"""The cell-by-hour summary (Gold): additive state, merging and the derived averages.

State is kept additive - trips and three totals per (pickup cell, hour of day)
- so that any batching of the input, merged in any order, gives the same
state.  Inside a job the totals are exact decimals (``*_exact`` columns); they
are shown as doubles only on the way out.

Scale notes: the batch aggregate is a plain ``groupBy`` whose partial
aggregation combines rows map-side, so a hot cell (one taxi rank can hold a
tenth of all pickups) reaches the shuffle as one row per task and hour.  The
state itself is bounded by cells x 24, independent of the trip count, which is
why the running-average window partitions by cell without a skew concern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.functions.numbers import EXACT, LARGEST_TOTAL, exact, rounded_ratio
from ridecell.schemas import GOLD_COLUMNS, GOLD_KEY, STATE_TOTALS

# Silver column summed into each state total.
TOTAL_SOURCES = {
    "total_fare": "Fare_Amt",
    "total_recorded_distance": "Trip_Distance",
    "total_haversine_distance": "haversine_miles",
}
AVERAGES = {
    "avg_fare": "total_fare",
    "avg_recorded_distance": "total_recorded_distance",
    "avg_haversine_distance": "total_haversine_distance",
}
UNITS = {t: t + "_exact" for t in STATE_TOTALS}
UNIT_STATE_COLUMNS = GOLD_KEY + ["total_trips"] + list(UNITS.values())


def batch_units(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact per-(``by``, cell, hour) trips and totals of Silver rows.

    Rows without a pickup cell are dropped.  Every remaining row counts as a
    trip, including repeats and rows with a null fare; null, NaN and infinite
    values are left out of the sums, and a sum with no value left is null.
    """
    rows = silver.where(F.col("start_geo_hash").isNotNull()).withColumn(
        "pickup_hour", F.hour("start_time")
    )
    aggs = [F.count(F.lit(1)).alias("total_trips")]
    aggs += [F.sum(exact(F.col(src))).alias(UNITS[t]) for t, src in TOTAL_SOURCES.items()]
    return rows.groupBy(*by, *GOLD_KEY).agg(*aggs)


def state_units(state: DataFrame) -> DataFrame:
    """Stored state (six columns, doubles) as exact unit state; null cells are dropped."""
    return state.where(F.col("start_geo_hash").isNotNull()).select(
        F.col("start_geo_hash"),
        F.col("pickup_hour").cast(T.IntegerType()).alias("pickup_hour"),
        F.col("total_trips").cast(T.LongType()).alias("total_trips"),
        *[exact(F.col(t), LARGEST_TOTAL).alias(u) for t, u in UNITS.items()],
    )


def merge_units(*states: DataFrame) -> DataFrame:
    """Bag union of unit states, re-summed per key (rows sharing a key are summed too)."""
    union = states[0].select(*UNIT_STATE_COLUMNS)
    for s in states[1:]:
        union = union.unionByName(s.select(*UNIT_STATE_COLUMNS))
    return union.groupBy(*GOLD_KEY).agg(
        F.sum("total_trips").alias("total_trips"), *[F.sum(u).alias(u) for u in UNITS.values()]
    )


def states_by_turns(state: DataFrame, units: DataFrame, turns: int) -> DataFrame:
    """Unit state after each of several batches, as rows that hold from turn ``first`` to ``last``.

    ``units`` has the ``turn`` (1 to ``turns``) of each batch; the state of a turn
    holds the batches up to it.  A key has one row for each batch that changes it,
    so the rows grow with the batches' own totals and not with the whole state.
    They are dealt out by cell over all cores, and no later step on a cell has to move them again.
    """
    columns = ["turn", *UNIT_STATE_COLUMNS]
    both = state.withColumn("turn", F.lit(0).cast("long")).select(*columns).unionByName(units.select(*columns))
    both = both.repartition(both.sparkSession.sparkContext.defaultParallelism, "start_geo_hash")
    totals = ["total_trips", *UNITS.values()]
    summed = both.groupBy("turn", *GOLD_KEY).agg(*[F.sum(c).alias(c) for c in totals])
    by_turn = Window.partitionBy(*GOLD_KEY).orderBy("turn")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = F.greatest("turn", F.lit(1)), F.lead("turn", 1, turns + 1).over(by_turn) - 1
    running = summed.select(*GOLD_KEY, first.alias("first"), last.alias("last"), *[F.sum(c).over(so_far).alias(c) for c in totals])
    return running.where("first <= last").select("first", "last", *UNIT_STATE_COLUMNS)


def states_in_turn(state: DataFrame, units: DataFrame, turns: int) -> DataFrame:
    """The states of ``states_by_turns`` in full: every key once for each ``turn``."""
    rows = states_by_turns(state, units, turns).withColumn("turn", F.explode(F.sequence("first", "last")))
    return rows.select("turn", *UNIT_STATE_COLUMNS)


def without_units(state: DataFrame, removed: DataFrame) -> DataFrame:
    """Unit state after taking out the units of rows that it contains (one row per key on both sides).

    A key without trips left disappears.  ``unsure`` marks rows in which a total
    came to 0: it can't tell whether values are left that add up to 0, or none.
    """
    taken = removed.select(*GOLD_KEY, F.struct("total_trips", *UNITS.values()).alias("taken"))
    less = {
        u: F.when(F.col(f"taken.{u}").isNull(), F.col(u)).otherwise((F.col(u) - F.col(f"taken.{u}")).cast(EXACT))
        for u in UNITS.values()
    }
    unsure = [F.col(f"taken.{u}").isNotNull() & (less[u] == 0) for u in UNITS.values()]
    trips = F.col("total_trips") - F.coalesce("taken.total_trips", F.lit(0))
    rows = state.join(taken, GOLD_KEY, "left").where(F.col("taken").isNull() | (trips > 0))
    return rows.select(*GOLD_KEY, trips.alias("total_trips"), *[x.alias(u) for u, x in less.items()], F.greatest(*unsure).alias("unsure"))


def units_to_state(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unit state shown as ``by`` and the six stored state columns (totals as doubles)."""
    return units.select(
        *by,
        *GOLD_KEY,
        "total_trips",
        *[F.col(u).cast(T.DoubleType()).alias(t) for t, u in UNITS.items()],
    )


def gold_from_units(units: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The Gold rule: the state plus rounded averages and the running average fare.

    Each average is its total divided by ``total_trips`` (null fares count in
    the divisor), rounded half up to 2 decimals from the exact quotient.  The
    running average of a row is, within its cell and over hours up to its own,
    the sum of fare totals divided by the sum of trips: a trip-weighted average
    that is null while every fare total so far is null.  With ``by``, each of its
    values marks a state of its own.
    """
    by_cell = (
        Window.partitionBy(*by, "start_geo_hash")
        .orderBy("pickup_hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fare_units = UNITS["total_fare"]
    return units.select(
        *by,
        *GOLD_KEY,
        "total_trips",
        *[F.col(u).cast(T.DoubleType()).alias(t) for t, u in UNITS.items()],
        *[
            rounded_ratio(F.col(UNITS[total]), F.col("total_trips")).alias(avg)
            for avg, total in AVERAGES.items()
        ],
        rounded_ratio(F.sum(fare_units).over(by_cell), F.sum("total_trips").over(by_cell)).alias("running_avg_fare"),
    ).select(*by, *GOLD_COLUMNS)


# Public operators in the stored (double) layout.


def aggregate_batch(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips and totals per (``by``, cell, hour) as doubles: exact decimal sums."""
    units = batch_units(silver, by)
    return units.select(
        *by,
        *GOLD_KEY,
        "total_trips",
        *[F.col(u).cast(T.DoubleType()).alias(t) for t, u in UNITS.items()],
    )


def merge_gold_state(existing: DataFrame | None, *batches: DataFrame) -> DataFrame:
    """New additive state from stored state and batch totals (all in the six-column layout).

    With no prior state the batches alone are the state; averages are never
    merged, only recomputed by ``with_averages``.
    """
    parts = [state_units(b) for b in batches]
    if existing is not None:
        parts.insert(0, state_units(existing))
    if not parts:
        raise ValueError("nothing to merge")
    return units_to_state(merge_units(*parts))


def with_averages(state: DataFrame) -> DataFrame:
    """Gold rows (ten columns) from six-column state: averages and running average."""
    return gold_from_units(merge_units(state_units(state)))


def cell_pairs(silver: DataFrame) -> DataFrame:
    """Trips, fares and median positive duration per (pickup cell, drop-off cell).

    Trips are first counted per pair and duration, which combines a busy pair's
    rows before the shuffle.  The median is the lower middle value: the first
    duration at which the running count reaches half of the pair's trips.
    """
    pair = ["start_geo_hash", "end_geo_hash"]
    seconds = F.when(F.col("trip_duration_sec") > 0, F.col("trip_duration_sec"))
    by_duration = (
        silver.where(F.col("start_geo_hash").isNotNull() & F.col("end_geo_hash").isNotNull())
        .groupBy(*pair, seconds.alias("seconds"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(exact(F.col("Fare_Amt"))).alias("fare"))
    )
    timed = F.when(F.col("seconds").isNotNull(), F.col("trips")).otherwise(0)
    within = Window.partitionBy(*pair)
    up_to = within.orderBy(F.col("seconds").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = by_duration.withColumns({"seen": F.sum(timed).over(up_to), "timed": F.sum(timed).over(within)})
    return counted.groupBy(*pair).agg(
        F.sum("trips").alias("total_trips"),
        F.sum("fare").cast(T.DoubleType()).alias("total_fare"),
        rounded_ratio(F.sum("fare"), F.sum("trips")).alias("avg_fare"),
        F.min(F.when(F.col("seen") * 2 >= F.col("timed"), F.col("seconds"))).alias("median_duration_sec"),
    )
