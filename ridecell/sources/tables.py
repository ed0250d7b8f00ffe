"""The input tables of a deployment, one Parquet dataset per name in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.schemas import BRONZE_COLUMNS
from ridecell.sources.fs import files_and_bytes

TRIP_RECORDS = "trip_records"
BATCH_FILES = "batch_files"
PENDING_TRIPS = "pending_trips"
SUMMARY_STATE = "summary_state"
INBOX_FILES = "inbox_files"
GOLD_COMMITS = "gold_commits"
# Compressed input that one task of a spread table gets: some 300,000 trips.
TASK_BYTES = 16 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _is_uneven(df: DataFrame, cores: int, size: int) -> bool:
    """Whether one split holds over twice a core's share of the rows, or over eight tasks' worth of ``size``.

    Counting rows reads no column, only the files' footers.
    """
    counts = df.groupBy(F.spark_partition_id().alias("split")).count()
    most, rows = counts.agg(F.max("count"), F.sum("count")).first()
    return bool(rows) and (most * cores > 2 * rows or most * size > 8 * TASK_BYTES * rows)


def spread(df: DataFrame, size: int = 0) -> DataFrame:
    """``df`` with its rows over at least the session's default parallelism.

    A Parquet row group cannot be split: however many splits a scan has, a table of a few
    large row groups runs its per-row work (parsing, hashing, trigonometry) in a few tasks.
    Only then are the rows spread round-robin; inputs of many row groups are returned
    unchanged, without a shuffle.  With the input's ``size`` in bytes, a task gets
    ``TASK_BYTES`` at most, however large the input is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target or _is_uneven(df, target, size):
        return df.repartition(max(target, -(-size // TASK_BYTES)))
    return df


def read_trip_records(spark: SparkSession, folder: str, balance: bool = False) -> DataFrame:
    """All raw trip rows (Bronze), in the 20-column raw layout.

    ``balance`` spreads an input of too few splits over the cores (``spread``)
    for jobs with heavy per-row work.
    """
    df = read_table(spark, folder, TRIP_RECORDS).select(*BRONZE_COLUMNS)
    return spread(df, files_and_bytes(spark, table_path(folder, TRIP_RECORDS))[1]) if balance else df
