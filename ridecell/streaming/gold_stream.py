"""The batch-to-Gold job run on every micro-batch of landed files.

Each micro-batch goes through ``process_batch`` under the id
``<stream id>-<micro-batch id>``.  The stream id is derived from the
checkpoint folder, so it is the same after a restart from that checkpoint and
different for a new one (whose micro-batch ids restart at 0).  A micro-batch
that was committed to Gold but not yet to the checkpoint is replayed after a
restart with the same id, which ``process_batch`` skips.  There is no
watermark: the summary is by hour of day over all dates, so late rows are
always accepted and the state stays bounded by cells x 24.

With a quarantine folder, a failing micro-batch is halved until few files are left
around the failing one, so that one bad file among hundreds costs some twenty
commits instead of one for each file.  These few are applied singly.  Parts and files
have ids of their own that do not depend on the micro-batch.  A single file is
retried, and one that still fails has its rows stored with the error text
in the quarantine table, its Silver rows removed, and the stream goes on with
the next files.  A file that cannot be read at all leaves its path and error in
a table beside it (``unreadable_files``).  After a stop between two parts, the
replay goes on with the next and repeats neither Gold totals nor quarantined rows.
"""

from __future__ import annotations

import hashlib
import json
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridecell.plans.batch_job import StorePaths, process_batch
from ridecell.schemas import BRONZE_SCHEMA
from ridecell.sources.bronze import BATCH_FILE_GLOB
from ridecell.sources.silver_store import remove_batch
from ridecell.streaming.ingest import inbox_paths

Process = Callable[[SparkSession, DataFrame, StorePaths, str], object]

# A failing group of at most this many files is applied file by file.
FEW_FILES = 8


def stream_id(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _attempt(run: Callable[[], object], retries: int) -> tuple[bool, str, int]:
    """Runs ``run`` up to ``1 + retries`` times; returns (succeeded, last error, attempts)."""
    error = ""
    for attempt in range(1, retries + 2):
        try:
            run()
            return True, "", attempt
        except Exception:
            error = traceback.format_exc(limit=5)
    return False, error, retries + 1


def unreadable_files(quarantine: str) -> str:
    """Table of quarantined files whose rows could not be read: batch_id, source_file, error, attempts."""
    return f"{quarantine.rstrip('/')}_unreadable"


def _quarantine(rows: DataFrame, quarantine: str, batch_id: str, source: str, error: str, attempts: int) -> None:
    """Store the rows of a failed file, or its path if they can't be read; a replay replaces what it stored."""
    notes = {
        "batch_id": F.lit(batch_id),
        "source_file": F.lit(source),
        "error": F.lit(error),
        "attempts": F.lit(attempts),
        "quarantined_at": F.current_timestamp(),
    }

    def store(held: DataFrame, path: str) -> None:
        writer = held.withColumns(notes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(path)

    readable, _, _ = _attempt(lambda: store(rows, quarantine), 0)
    if not readable:
        store(rows.sparkSession.range(1).select(), unreadable_files(quarantine))


def file_batch_id(stream: str, source: str) -> str:
    """Id under which one landed file of a stream is applied, in whichever micro-batch it comes."""
    return f"{stream}-file-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"


def part_batch_id(stream: str, files: list[str]) -> str:
    """Id under which some landed files of a stream are applied together, or that of a single file."""
    if len(files) == 1:
        return file_batch_id(stream, files[0])
    return f"{stream}-files-{hashlib.sha1(json.dumps(files).encode('utf-8')).hexdigest()[:16]}"


def smaller_parts(files: list[str]) -> list[list[str]]:
    """What a failing group of files is split into: its halves, or single files if there are few."""
    if len(files) <= FEW_FILES:
        return [[source] for source in files]
    middle = len(files) // 2
    return [files[:middle], files[middle:]]


def _all_parts(files: list[str]) -> list[list[str]]:
    """Every part that splitting ``files`` again and again can give."""
    parts = smaller_parts(files) if len(files) > 1 else []
    return parts + [smaller for part in parts for smaller in _all_parts(part)]


def apply_files(
    spark: SparkSession,
    files: list[str],
    stream: str,
    epoch: int,
    paths: StorePaths,
    process: Process = process_batch,
    quarantine: str | None = None,
    retries: int = 3,
) -> None:
    """Apply the files of one micro-batch; with ``quarantine``, isolate and quarantine failing files."""
    if not files:
        return
    read = lambda *names: spark.read.schema(BRONZE_SCHEMA).parquet(*names)
    together = f"{stream}-{epoch}"
    if quarantine is None:
        process(spark, read(*files), paths, together)
        return
    store = paths.gold_store(spark)
    if store.is_applied(together):
        return
    ids = {part_batch_id(stream, part) for part in [files, *_all_parts(files)]}
    done = {part_id for part_id in ids if store.is_applied(part_id)}

    def apply(part: list[str], part_id: str) -> None:
        if part_id in done:
            return
        if len(part) == 1:
            ok, error, attempts = _attempt(lambda: process(spark, read(*part), paths, part_id), retries)
            if not ok:
                remove_batch(spark, paths.silver, part_id)
                _quarantine(read(*part), quarantine, part_id, part[0], error, attempts)
            return
        # What was applied in smaller parts before a stop must not be counted again with the others.
        if not any(part_batch_id(stream, smaller) in done for smaller in _all_parts(part)):
            ok, _, _ = _attempt(lambda: process(spark, read(*part), paths, part_id), 0)
            if ok:
                return
            remove_batch(spark, paths.silver, part_id)
        for smaller in smaller_parts(part):
            apply(smaller, part_batch_id(stream, smaller))

    apply(files, together if len(files) > 1 else part_batch_id(stream, files))


def stream_to_gold(
    spark: SparkSession,
    inbox: str,
    paths: StorePaths,
    checkpoint: str,
    max_files: int = 200,
    glob: str = BATCH_FILE_GLOB,
    process: Process = process_batch,
    quarantine: str | None = None,
    retries: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming Gold job over ``inbox``; Gold is committed once per micro-batch."""
    sid = stream_id(checkpoint)

    def each(batch: DataFrame, epoch: int) -> None:
        files = sorted(row.path for row in batch.collect())  # at most max_files
        apply_files(batch.sparkSession, files, sid, epoch, paths, process, quarantine, retries)

    writer = (
        inbox_paths(spark, inbox, glob, max_files)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
