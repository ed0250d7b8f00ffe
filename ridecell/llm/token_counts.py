"""Token counts of documents from the counts of their pre-tokens."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.vocabulary import chunk_counts, chunks, tokenizer_file
from ridecell.llm.work import documents, pieces


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text; a null text counts as empty.

    A worker splits each distinct pre-token (what lies between blanks) into
    pieces once, and a document's count is the sum of its pre-tokens'
    frequencies times their pieces.  No ids are kept and nothing is shuffled.
    Special strings inside a text count as the tokenizer's default has them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_counts(tokenizer)
        for batch in pieces(batches, "text"):
            totals = []
            for text in batch.column("text"):
                frequencies = Counter(chunks(text.as_py()))
                totals.append(sum(map(mul, frequencies.values(), map(known.__getitem__, frequencies))))
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.record_batch([batch.column("doc_id"), size, pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_lengths(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counts = count_tokens(documents(spark, folder), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
