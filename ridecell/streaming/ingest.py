"""Landing new batch files into Bronze exactly once, as a restartable file stream.

The inbox is read with Spark's file source: only names matching the batch
glob are picked up (hidden ``.`` files and ``_`` markers are never listed, and
the glob leaves out ``*.parquet.tmp`` files still being written), at most
``max_files`` per trigger, which is the back-pressure bound.  Progress lives in
the checkpoint and the Parquet file sink commits through its own log, so a
stop at any point and a restart land every file once.  A file name seen
before is not read again, however long ago that was, so a re-landed file adds
nothing, and a file counts as new whatever its modification time.  The sink only
adds files; Bronze files are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ridecell.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from ridecell.sources.bronze import BATCH_FILE_GLOB

# By default the file source forgets, and skips, files a week older than the newest.
_ANY_AGE = "36500d"


def inbox_stream(
    spark: SparkSession,
    inbox: str,
    glob: str = BATCH_FILE_GLOB,
    max_files: int = 200,
    schema: StructType = BRONZE_SCHEMA,
) -> DataFrame:
    """The stream of raw rows of newly landed batch files in ``inbox``."""
    rows = _inbox_files(spark.readStream.schema(schema), glob, max_files).parquet(inbox)
    return rows.select(*BRONZE_COLUMNS)


def inbox_paths(spark: SparkSession, inbox: str, glob: str = BATCH_FILE_GLOB, max_files: int = 200) -> DataFrame:
    """The stream of ``path`` of newly landed batch files; the files themselves are not opened."""
    return inbox_contents(spark, inbox, glob, max_files).select("path")


def inbox_contents(spark: SparkSession, inbox: str, glob: str = BATCH_FILE_GLOB, max_files: int = 200) -> DataFrame:
    """The stream of ``path`` and ``content`` of newly landed batch files."""
    files = _inbox_files(spark.readStream.format("binaryFile"), glob, max_files)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return files.schema(schema).load(inbox).select("path", "content")


def _inbox_files(reader: DataStreamReader, glob: str, max_files: int) -> DataStreamReader:
    return (
        reader.option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", _ANY_AGE)
    )


def ingest_stream(
    spark: SparkSession,
    inbox: str,
    bronze: str,
    checkpoint: str,
    glob: str = BATCH_FILE_GLOB,
    max_files: int = 200,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing ``inbox`` into the Bronze folder ``bronze``.

    With ``available_now`` the query processes everything present (in
    triggers of at most ``max_files`` files) and stops; otherwise it keeps
    running with the default trigger.
    """
    writer = (
        inbox_stream(spark, inbox, glob, max_files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed(spark: SparkSession, bronze: str) -> DataFrame:
    """Bronze as committed by the stream (files listed in the sink's log only)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze).select(*BRONZE_COLUMNS)
