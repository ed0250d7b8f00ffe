"""Files as they arrive, byte for byte: each is read to the end before any of its trips count.

A damaged file often looks whole.  Its footer may be fine while the data of a
column that no job needs is not, or the damage shows only after most rows were
used.  So every row and column is read first.  A file that can't be read is
noted with its path and the reason, and the stream goes on with the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from ridecell.plans.batch_job import StorePaths, process_batch
from ridecell.schemas import BRONZE_SCHEMA
from ridecell.sources.bronze import BATCH_FILE_GLOB
from ridecell.streaming.gold_stream import stream_id
from ridecell.streaming.ingest import inbox_contents

VERDICT = "file_id string, path string, quarantined boolean, rows bigint, error string"
_TRIPS = to_arrow_schema(BRONZE_SCHEMA)


def _trips(content: bytes | None) -> pa.Table:
    """All rows of a Parquet file in the raw trip columns; any damage is an error."""
    table = pq.read_table(pa.BufferReader(content or b""), page_checksum_verification=True)
    table.validate(full=True)
    missing = [name for name in _TRIPS.names if name not in table.column_names]
    if missing:
        raise ValueError(f"columns missing: {', '.join(missing)}")
    return table.select(_TRIPS.names).cast(_TRIPS)


def check_files(files: DataFrame) -> DataFrame:
    """One row for each file (file_id, path, content): whether every row and column of it can be read.

    rows counts its trips, repeats included, and is null for an unreadable file;
    error says why it can't be read.  The verdict depends on the content alone.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, errors = [], []
            for content in batch.column("content"):
                try:
                    counts.append(_trips(content.as_py()).num_rows)
                    errors.append(None)
                except (pa.ArrowException, OSError, ValueError) as error:
                    counts.append(None)
                    errors.append(f"{type(error).__name__}: {error}")
            columns = [batch.column("file_id"), batch.column("path"), [e is not None for e in errors], counts, errors]
            kinds = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.string()]
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.record_batch(arrays, ["file_id", "path", "quarantined", "rows", "error"])

    return files.select(F.col("file_id").cast("string"), "path", "content").mapInArrow(check, VERDICT)


def read_trips(files: DataFrame) -> DataFrame:
    """Raw trip rows of readable files (content)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _trips(content.as_py()).to_batches()

    return files.select("content").mapInArrow(read, BRONZE_SCHEMA)


def arriving_files(spark: SparkSession, inbox: str, glob: str = BATCH_FILE_GLOB, max_files: int = 200) -> DataFrame:
    """The stream of files landing in a folder; a file's path is also its id."""
    return inbox_contents(spark, inbox, glob, max_files).select(F.col("path").alias("file_id"), "path", "content")


def apply_arrivals(
    arrivals: DataFrame, paths: StorePaths, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that checks files (file_id, path, content) and brings the readable ones to Silver and Gold.

    ``log`` becomes a table of one row per file (see ``check_files``); its
    quarantined rows are the files to ask for again.  A micro-batch that is
    repeated after a stop replaces its own rows, and Gold skips it, so no file
    counts or is noted twice.  No part of an unreadable file reaches Silver.
    """
    stream = stream_id(checkpoint)

    def each(files: DataFrame, epoch: int) -> None:
        spark = files.sparkSession
        verdicts = check_files(files).withColumn("epoch", F.lit(epoch))
        verdicts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(log)
        readable = read_verdicts(spark, log).where((F.col("epoch") == epoch) & ~F.col("quarantined")).select("file_id")
        good = files.withColumn("file_id", F.col("file_id").cast("string")).join(readable, "file_id", "left_semi")
        process_batch(spark, read_trips(good), paths, f"{stream}-{epoch}")

    writer = arrivals.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_verdicts(spark: SparkSession, log: str) -> DataFrame:
    """The log of ``apply_arrivals``, with the micro-batch (epoch) of each file."""
    return spark.read.schema(f"{VERDICT}, epoch bigint").parquet(log)
