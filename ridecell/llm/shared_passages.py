"""Removes passages that documents share, by parsing them against reference blocks.

A block holds the stretches of text around equal anchors and an index of their
windows.  Every stretch is factored greedily from left to right: the window at
hand is looked up in the block and the match is extended as far as both texts
agree.  The next lookup is the first window that crosses the factor's end, so
repeats that straddle two factors are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.repeats import Search, Surroundings, bits_of, stretch_keys, without_repeats
from ridecell.llm.words import mix, split_words, text_bytes, window_hashes
from ridecell.llm.work import documents


def remove_shared_passages(docs: DataFrame, length: int = 35, seed: int = 8) -> DataFrame:
    """``docs`` with the words that repeated passages cover cut out of ``text``, and n_words and n_removed.

    A word goes if a run of ``length`` words that covers it also starts anywhere
    else, in the same document or another; all copies go, the first included.
    Runs are judged on the whole input texts.  The white space between the
    words left stays as it is; texts without a repeat are unchanged, and nulls stay null.
    Columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns

    def finish(table: pa.Table, covered: Iterator[np.ndarray]) -> pa.Table:
        data, offsets = text_bytes(table.column("text"))
        words = split_words(data, offsets)
        texts, sizes, removed = [], np.diff(words.first), []
        for i, gone in enumerate(covered):
            removed.append(int(gone.sum()))
            if not removed[-1]:
                texts.append(table.column("text")[i].as_py())
                continue
            low, high = offsets[i], offsets[i + 1]
            starts = words.starts[words.first[i] : words.first[i + 1]] - low
            keep = np.repeat(np.concatenate(([True], ~gone)), np.diff(np.concatenate(([0], starts, [high - low]))))
            texts.append(data[low:high][keep].tobytes().decode())
        columns = {name: table.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
        return pa.table(columns | {"n_words": pa.array(sizes), "n_removed": pa.array(removed, pa.int64())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words bigint, n_removed bigint"
    search = Search(length, min(seed, length), _word_values, _in_reference_block, across=False, kind="u4")
    return without_repeats(docs, search, finish, schema, "shared-passages")


def _word_values(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    words = split_words(*text_bytes(column))
    values = (words.hashes() >> np.uint64(32)).astype(np.uint32)
    return (values[a:b] for a, b in zip(words.first, words.first[1:]))


def _in_reference_block(search: Search, found: Surroundings) -> np.ndarray:
    """Windows that the block has at another place, by greedy factors."""
    valid = search.valid(found.left, found.right)
    row, start = np.nonzero(valid)
    if not len(row):
        return np.zeros(len(valid), np.uint64)
    # the same window of a document may lie in stretches around other anchors, which are no copies
    anchor = np.ascontiguousarray(found.values[:, search.run - 1 : search.run - 1 + search.seed])
    anchor = stretch_keys(anchor, np.zeros(len(anchor)), np.zeros(len(anchor)))
    hashes = mix(window_hashes(found.values, search.window) ^ anchor[:, None])
    flat = hashes[row, start]
    order = np.argsort(flat, kind="stable")
    flat, row, start = flat[order], row[order], start[order]
    equal = flat[1:] == flat[:-1]
    # another place with the same window: the next in the index, or the one before
    partner = np.full(valid.shape, -1)
    partner[row[1:][equal], start[1:][equal]] = np.flatnonzero(equal)
    partner[row[:-1][equal], start[:-1][equal]] = np.flatnonzero(equal) + 1
    stop = search.run - 1 + found.right.astype(np.int64)
    gone = np.zeros(valid.shape, bool)
    rows, at = np.arange(len(valid)), search.run - 1 - found.left.astype(np.int64)
    column = np.arange(found.values.shape[1])
    while len(rows):
        inside = at + search.window <= np.minimum(stop[rows], search.run - 1 + search.window)
        inside &= at < search.run
        rows, at = rows[inside], at[inside]
        other = partner[rows, at]
        hit = np.flatnonzero(other >= 0)
        step = np.ones(len(rows), np.int64)
        if len(hit):
            mine, theirs, here, there = rows[hit], row[other[hit]], at[hit], start[other[hit]]
            shift = np.minimum(column + (there - here)[:, None], found.values.shape[1] - 1)
            agree = found.values[mine] == np.take_along_axis(found.values[theirs], np.maximum(shift, 0), 1)
            agree |= column < here[:, None] + search.window
            agree &= column < np.minimum(stop[mine], stop[theirs] - there + here)[:, None]
            step[hit] = np.where(agree.all(1), len(column), agree.argmin(1)) - search.window + 1 - here
            factor = (np.arange(search.run) >= here[:, None]) & (np.arange(search.run) < (here + step[hit])[:, None])
            gone[mine] |= factor
        at = at + np.maximum(step, 1)
    return bits_of(gone & valid)


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many shared passages cover, and a digest of the rest."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    kept = F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256")
    return remove_shared_passages(documents(spark, folder)).select("doc_id", "n_words", "n_removed", kept)
