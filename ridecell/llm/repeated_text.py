"""Removes text that an earlier document already has, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.repeats import Search, Surroundings, bits_of, stretch_keys, without_repeats
from ridecell.llm.suffix_order import sorted_windows
from ridecell.llm.words import text_bytes
from ridecell.llm.work import documents

_SORTED_ROWS = 8192


def remove_repeated_text(docs: DataFrame, length: int = 50, seed: int = 20) -> DataFrame:
    """doc_id, n_bytes, spans (start and stop of removed bytes) and kept (the bytes left) of every document.

    Removes each byte covered by a string of ``length`` bytes that also starts
    in a document with a smaller doc_id.  Strings are judged on the whole input
    texts, in UTF-8, and never cross documents.  A null text is empty.  Rows of
    one doc_id are no copies of each other.  ``seed`` (at least length - 63) only
    moves work between steps.
    """

    def finish(table: pa.Table, covered: Iterator[np.ndarray]) -> pa.Table:
        data, offsets = text_bytes(table.column("text"))
        spans, kept = [], []
        for low, high, gone in zip(offsets, offsets[1:], covered):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            spans.append([{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)])
            kept.append(data[low:high][~gone].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        sizes = pa.array(np.diff(offsets))
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": sizes, "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    search = Search(length, min(seed, length), _bytes, _in_earlier_documents, across=True, kind="u1")
    return without_repeats(docs.select("doc_id", "text"), search, finish, schema, "repeated-text")


def _bytes(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(column)
    return (data[a:b] for a, b in zip(offsets, offsets[1:]))


def _in_earlier_documents(search: Search, found: Surroundings) -> np.ndarray:
    """Windows whose text a smaller doc_id of the bucket has, by sorting the windows."""
    valid = search.valid(found.left, found.right)
    out = bits_of(valid)
    order = np.lexsort((found.docs, stretch_keys(found.values, found.left, found.right)))
    keys = stretch_keys(found.values[order], found.left[order], found.right[order])
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    least = np.repeat(found.docs[order][first], np.diff(np.append(first, len(order))))
    rest = np.zeros(len(out), bool)
    rest[order[first]] = True  # equal stretches: the others lose every window
    out[order[found.docs[order] == least]] = 0
    core = np.ascontiguousarray(found.values[:, search.run - 1 : search.run - 1 + search.seed])
    none = np.zeros(len(core), np.uint8)
    _, group, sizes = np.unique(stretch_keys(core, none, none)[rest], return_inverse=True, return_counts=True)
    turn = np.argsort(group, kind="stable")
    turn = turn[sizes[group[turn]] > 1]
    rows, group = np.flatnonzero(rest)[turn], group[turn]
    borders = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))) if len(rows) else np.zeros(1, np.int64)
    low = 0
    while low < len(rows):  # whole groups of equal anchors at a time, to bound the sorted windows
        high = int(borders[max(np.searchsorted(borders, low + _SORTED_ROWS, "right") - 1, np.searchsorted(borders, low, "right"))])
        part = rows[low:high]
        out[part] |= _earlier_windows(search, found, valid[part], part)
        low = high
    return out


def _earlier_windows(search: Search, found: Surroundings, valid: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of some rows, the windows that a smaller doc_id among these rows has."""
    row, start = np.nonzero(valid)
    windows = np.lib.stride_tricks.sliding_window_view(found.values[rows], search.window, axis=1)[row, start]
    order, fresh = sorted_windows(windows)
    docs = found.docs[rows][row]
    least = np.minimum.reduceat(docs[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    gone = np.zeros(valid.shape, bool)
    gone[row[order], start[order]] = least < docs[order]
    return bits_of(gone)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without text of 50 bytes or more that an earlier one has."""
    sizes = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return remove_repeated_text(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        sizes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
