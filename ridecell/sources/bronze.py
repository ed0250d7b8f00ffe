"""Raw trip batches (Bronze) and the inbox's landing log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from ridecell.session import run_folder
from ridecell.sources.fs import delete_tree

# A landed name is a batch file when it ends in .parquet and is neither hidden
# ('.' prefix, e.g. checksum files) nor a marker ('_' prefix, e.g. _SUCCESS).
BATCH_FILE_GLOB = "*.parquet"


def is_batch_file(name: Column) -> Column:
    return name.endswith(".parquet") & ~name.startswith(".") & ~name.startswith("_")


def read_batch(spark: SparkSession, source: str, batch_file: str | None = None) -> DataFrame:
    """Raw rows of one batch.

    With ``batch_file`` the rows of that file are taken from a Bronze dataset
    that carries a ``batch_file`` column; the equality filter is pushed into
    the Parquet scan, so only row groups that can hold the file are read.
    Without it ``source`` is the batch file itself.
    """
    df = spark.read.schema(BRONZE_SCHEMA).parquet(source)
    if batch_file is not None:
        df = df.where(F.col("batch_file") == F.lit(batch_file))
    return df.select(*BRONZE_COLUMNS)


def read_bronze(spark: SparkSession, pattern: str) -> DataFrame:
    """All raw rows of every Parquet file matching ``pattern`` (a path or glob)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(pattern).select(*BRONZE_COLUMNS)


@contextmanager
def by_batch_file(bronze: DataFrame) -> Iterator[DataFrame]:
    """``bronze`` written once with a folder for each batch file, for jobs that take it batch by batch.

    A filter on ``batch_file`` then opens that batch's files only.  Rows are
    dealt out by batch file, but Spark splits a large one over several tasks.
    The copy lies below the session's shared root and is deleted at the end.
    """
    spark = bronze.sparkSession
    path = run_folder(spark, "bronze_by_file")
    bronze.hint("rebalance", "batch_file").write.partitionBy("batch_file").parquet(path)
    try:
        yield spark.read.schema(bronze.schema).parquet(path)
    finally:
        delete_tree(spark, path)


def landed_batches(landing_log: DataFrame) -> DataFrame:
    """One row per batch file name of the landing log, at its first landing.

    Temporary, checksum and marker entries are left out.  Columns:
    ``batch_file``, ``landed_at``, ``landing_id`` of the first appearance.
    """
    files = landing_log.where(is_batch_file(F.col("batch_file")))
    first = files.groupBy("batch_file").agg(
        F.min(F.struct("landed_at", "landing_id")).alias("first")
    )
    return first.select("batch_file", "first.landed_at", "first.landing_id")


def landing_order(landing_log: DataFrame) -> list[str]:
    """Batch file names in order of first landing (a list of file names, not rows)."""
    first = landed_batches(landing_log).orderBy("landed_at", "landing_id", "batch_file")
    return [r.batch_file for r in first.select("batch_file").collect()]


def count_rows_per_file(landing_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Raw rows per landed batch file (0 for an empty file), however often it landed.

    Rows are counted per file first, so the join sees one row per file on each
    side; both sides are bounded by the number of files.
    """
    names = landed_batches(landing_log).select("batch_file")
    counts = bronze.groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "batch_file", "left").select(
        "batch_file", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
