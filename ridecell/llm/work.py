"""Intermediate tables of one run, in the folder the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ridecell.session import run_folder
from ridecell.sources.fs import delete_tree
from ridecell.sources.tables import read_table

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_A_TASK = 100_000


@contextmanager
def job_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for a job that writes documents, put back afterwards.

    Shuffle files go as soon as the job ends.  Python workers get at most some 4 MB at a
    time, since Spark's own limit of 10,000 long texts takes many times that in each task.
    """
    wanted = {_CLEAN_SHUFFLES: "true", _BATCH_BYTES: "4m"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Workspace:
    """Written tables of one run.

    A saved table cuts the lineage: what follows survives lost executors
    without repeating earlier steps, and reads finished files.  The shuffle
    files of the step that wrote it are released at once.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = run_folder(spark, job)

    def save(self, df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
        """Write ``df`` as the table ``name`` of this run and read it back.

        For short rows whose number is known (at most ``rows``), the last step
        takes as many tasks as they need, instead of a task and a file for each
        shuffle partition.
        """
        if rows is not None:
            df = df.coalesce(rows // _ROWS_A_TASK + 1)
        with job_settings(self.spark):
            df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables this run saved and no longer reads."""
        for name in names:
            delete_tree(self.spark, f"{self.root}/{name}")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text and its attributes."""
    return read_table(spark, folder, "documents")


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` (text) holds at most ``limit`` bytes in each.

    A longer text comes alone; it is never cut.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        low = size = 0
        for i, n in enumerate(lengths):
            if i > low and size + n > limit:
                yield batch.slice(low, i - low)
                low, size = i, 0
            size += n
        if batch.num_rows > low:
            yield batch.slice(low)
