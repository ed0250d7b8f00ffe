"""Exact global row numbers and the chronological train/validation/test split.

A window ordered over the whole table runs in a single task.  Here rows are
range-partitioned on the sort key instead, numbered inside each partition,
and shifted by the row counts of all earlier partitions.  Rows that are equal
in the sort key get a tie-breaker drawn from their position in the input, so
even a group of identical copies holding a third of the table is spread over
many range partitions.  The per-partition counts form a table with one row per
partition, a size fixed by the partition count; its running sum gives each
partition's first row number, which is broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import StorageLevel

from ridecell.session import run_folder

SPLITS = ("train", "validation", "test")
# Rows that one task sorts and numbers: some 100 MB of model rows.
ROWS_PER_PARTITION = 500_000
_TIE, _PART, _POS = "__tie", "__part", "__pos"


class SplitError(ValueError):
    """A split is too small, or its time bounds overlap."""


def partitions_for(rows: int, cores: int) -> int:
    """Partitions that keep every core busy and hold at most ``ROWS_PER_PARTITION`` rows each."""
    return max(cores, math.ceil(rows / ROWS_PER_PARTITION))


def global_row_number(
    df: DataFrame, order: Sequence[Column], out: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``out``, the 1-based position of each row in ``order``.

    ``order`` holds sort expressions (with their null ordering).  Rows equal in
    ``order`` are numbered in an arbitrary but fixed way.  The numbered rows are
    written as a Parquet table below the session's shared root, which makes
    the numbering fixed for every later action and cuts the lineage.
    """
    spark = df.sparkSession
    # The input is read several times (count, range boundaries, shuffle); keep
    # it for the later passes.  Ids before any shuffle are fixed by the input split.
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_parts = partitions or partitions_for(keyed.count(), spark.sparkContext.defaultParallelism)
        sort = [*order, F.col(_TIE).asc()]
        ranged = keyed.repartitionByRange(n_parts, *sort).sortWithinPartitions(*sort)
        # Directly above the sort, the id counter follows the sorted order.
        local = ranged.withColumn(_POS, F.monotonically_increasing_id()).withColumn(
            _PART, F.spark_partition_id()
        )
        local = local.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PART).cast(T.LongType()), 33))
        path = run_folder(spark, "ranked")
        local.write.parquet(path)
    finally:
        keyed.unpersist()
    local = spark.read.parquet(path)
    # One count per range partition: a table whose size is the partition count.
    sizes = sorted((r[0], r[1]) for r in local.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    starts, total = [], 0
    for part, n in sizes:
        starts.append((part, total))
        total += n
    offsets = spark.createDataFrame(starts, f"{_PART} int, __offset long")
    numbered = local.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(out, F.col("__offset") + F.col(_POS) + 1).drop(_TIE, _PART, _POS, "__offset")


@dataclass(frozen=True)
class SplitBounds:
    rows: int
    train_end: int
    validation_end: int

    @classmethod
    def of(cls, n: int, train: float = 0.70, validation: float = 0.15) -> SplitBounds:
        """Cut points by row count, computed in binary double arithmetic."""
        if n < 3:
            raise SplitError(f"need at least 3 rows to split, got {n}")
        if not (0 < train < 1 and 0 < validation < 1 and train + validation < 1):
            raise ValueError("fractions must lie in (0, 1) and sum to less than 1")
        train_end = max(1, min(math.floor(n * train), n - 2))
        validation_end = max(train_end + 1, min(math.floor(n * (train + validation)), n - 1))
        return cls(n, train_end, validation_end)

    def label(self, row_number: Column) -> Column:
        return (
            F.when(row_number <= self.train_end, "train")
            .when(row_number <= self.validation_end, "validation")
            .otherwise("test")
        )


def chronological_order(columns: Sequence[str]) -> list[Column]:
    """Pickup time, then trip id, nulls last; without trip ids, then the points and passengers."""
    ties = ["trip_id"] if "trip_id" in columns else ["Start_Lat", "Start_Lon", "End_Lat", "End_Lon", "Passenger_Count"]
    return [F.col(c).asc_nulls_last() for c in ["start_time", *ties]]


def chronological_split(
    df: DataFrame, train: float = 0.70, validation: float = 0.15, partitions: int | None = None
) -> tuple[DataFrame, SplitBounds]:
    """Rows with ``row_number`` and ``split``, cut by row count in pickup-time order.

    Fails on fewer than 3 rows.  The numbered rows are a written table, so the
    several actions of a training run read them back instead of ranking again.
    """
    numbered = global_row_number(df, chronological_order(df.columns), partitions=partitions)
    n = numbered.count()
    bounds = SplitBounds.of(n, train, validation)
    return numbered.withColumn("split", bounds.label(F.col("row_number"))), bounds


def split_audit(split: DataFrame, min_rows: int = 100) -> DataFrame:
    """Row count and pickup-time bounds per split; fails on small or out-of-order splits.

    Equal times across a boundary are allowed: train max <= validation min,
    validation max <= test min.
    """
    audit = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("start_time").alias("min_start_time"),
        F.max("start_time").alias("max_start_time"),
    )
    found = {r.split: r for r in audit.collect()}
    for name in SPLITS:
        rows = found[name].rows if name in found else 0
        if rows < min_rows:
            raise SplitError(f"split {name!r} has {rows} rows, fewer than {min_rows}")
    tr, va, te = (found[s] for s in SPLITS)
    if not (tr.max_start_time <= va.min_start_time <= va.max_start_time <= te.min_start_time):
        raise SplitError("split time bounds overlap")
    return audit
