"""Token ids of a corpus as compact binary files, in document order.

A file is a row of records, one per document: a header of document id, number
of ids, blocks and words, then the number of words of each block, the coded
words (see ``simple8b``) and a line end.  Spark's own writer commits the
files, so a lost or repeated task leaves nothing behind, on any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecell.llm import simple8b
from ridecell.llm.vocabulary import chunk_ids, tokenizer_file
from ridecell.llm.work import Workspace, documents, job_settings, pieces

HEADER = np.dtype([("doc_id", "<i8"), ("ids", "<u4"), ("blocks", "<u4"), ("words", "<u4")])


#: documents in a file at most, as readers take a file whole
FILE_DOCUMENTS = 4096


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending doc_id order.

    A null or empty text has the end id alone.  Rows of equal doc_id are each
    written.  ``docs`` may have further columns; they are not read.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = chunk_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in pieces(batches, "text", 1 << 20):
            ids = [known.encode(text) + end for text in batch.column("text").to_pylist()]
            lengths = np.array([len(x) // 4 for x in ids])
            words, sizes, blocks = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"), lengths)
            ends, stops = np.cumsum(blocks), np.concatenate(([0], np.cumsum(sizes)))
            rows = []
            for doc_id, n, low, high in zip(batch.column("doc_id").to_pylist(), lengths, ends - blocks, ends, strict=True):
                head = np.array([(doc_id, n, high - low, stops[high] - stops[low])], HEADER)
                rows.append(
                    head.tobytes() + sizes[low:high].astype("<u2").tobytes() + words[stops[low] : stops[high]].astype("<u8").tobytes()
                )
            yield pa.record_batch({"record": pa.array(rows, pa.binary())})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with job_settings(docs.sparkSession):
        coded = ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
        coded.write.option("maxRecordsPerFile", FILE_DOCUMENTS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, file, place in the file, n_tokens, and ids (little-endian uint32)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                yield from _documents(file, content.as_buffer())

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, "doc_id bigint, file string, place bigint, n_tokens bigint, ids binary")


def _documents(file: str, content: pa.Buffer, group: int = 1024) -> Iterator[pa.RecordBatch]:
    at, place = 0, 0
    while at < content.size:
        heads, parts = [], []
        while at < content.size and len(heads) < group and sum(map(len, parts)) < 1 << 19:
            head = np.frombuffer(content, HEADER, 1, at)[0]
            at += HEADER.itemsize + 2 * int(head["blocks"])
            parts.append(np.frombuffer(content, "<u8", int(head["words"]), at))
            at += 8 * int(head["words"]) + 1
            heads.append(head)
        heads = np.array(heads, HEADER)
        ids = simple8b.decode(np.concatenate(parts)).astype("<u4").tobytes()
        stops = 4 * np.concatenate(([0], np.cumsum(heads["ids"], dtype=np.int64)))
        yield pa.record_batch(
            {
                "doc_id": pa.array(heads["doc_id"]),
                "file": pa.array([file] * len(heads)),
                "place": pa.array(np.arange(place, place + len(heads))),
                "n_tokens": pa.array(heads["ids"].astype(np.int64)),
                "ids": pa.array([ids[a:b] for a, b in zip(stops, stops[1:])], pa.binary()),
            }
        )
        place += len(heads)


def with_starts(docs: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids of all documents before this one, over all files in order."""
    files = docs.groupBy("file").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("low", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    here = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(here), F.lit(0))
    return docs.withColumn("start", inside).join(offsets, "file").withColumn("start", F.col("start") + F.col("offset"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read them back: each document's place, length and checksum."""
    work = Workspace(spark, "token-files")
    path = f"{work.root}/ids"
    write_token_files(documents(spark, folder), path, tokenizer_file(), end_id=2)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column("ids")], pa.int64())
            yield pa.record_batch([*batch.columns[:4], crc], ["doc_id", "file", "place", "n_tokens", "ids_crc32"])

    schema = "doc_id bigint, file string, place bigint, n_tokens bigint, ids_crc32 bigint"
    found = work.save(read_token_files(spark, path).mapInArrow(checksums, schema), "checksums")
    return with_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
