"""Finds benchmark items inside documents, also with some words changed.

Words are compared without case and punctuation.  The allowed edits leave some
short run of an item's words whole, so only stretches around such runs can hold
the item.  Those that also have enough of the item's words are checked by their
exact edit distance.  Neither step loses an item, whatever its length.  Items of
few words are only looked for unchanged.  Chinese and Japanese characters count
as words, as their texts have no blanks between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.words import split_words, text_bytes, window_hashes
from ridecell.llm.work import documents, pieces
from ridecell.sources.tables import read_table

#: ASCII letters in lower case, digits as they are, other ASCII as blanks; bytes of other characters stay
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_COMPARED = 1 << 19  # words of stretches compared at a time


def _characters_apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with blanks around each character from U+3000 to U+9FFF, which UTF-8 begins with the bytes E3 to E9."""
    at = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if not len(at):
        return data, offsets
    return np.insert(data, np.concatenate([at, at + 3]), 32), offsets + 2 * np.searchsorted(at, offsets)


def folded_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text without case and punctuation, and each text's first word."""
    data, offsets = _characters_apart(*text_bytes(column))
    folded = _FOLD[data]
    accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3) & (data[1:] != 0x97)
    folded[1:][accented] += 32
    words = split_words(folded, offsets)
    return words.hashes(), words.first


@dataclass(frozen=True)
class Items:
    """A block of benchmark items, indexed by their short word runs."""

    ids: list[int]
    words: list[np.ndarray]
    edits: np.ndarray
    seed: int  # words of a run that survives the allowed edits
    runs: np.ndarray  # sorted hashes of all runs
    at: np.ndarray  # (item, place) of each
    maybe: np.ndarray  # flags by the low bits of the runs' hashes


def index_items(rows: list[tuple[int, str]], distance: float, exact_below: int) -> list[Items]:
    """Indexes of all items with a word: one for those that may be edited, one for each length below ``exact_below``."""
    hashes, first = folded_words(pa.array([text for _, text in rows], pa.string()))
    lengths: dict[int, list[tuple[int, np.ndarray]]] = {}
    for row, a, b in zip(rows, first, first[1:]):
        if b > a:
            lengths.setdefault(min(int(b - a), exact_below), []).append((row[0], hashes[a:b]))
    return [_index(kept, distance if length == exact_below else 0.0) for length, kept in lengths.items()]


def _index(kept: list[tuple[int, np.ndarray]], distance: float) -> Items:
    ids, words = zip(*kept, strict=True)
    sizes = np.array([len(x) for x in words])
    edits = np.floor(sizes * distance + 1e-9).astype(np.int64)
    # e edits leave e + 1 runs, of which one has at least this many words
    seed = int(min(4, np.min(-(-(sizes - edits) // (edits + 1)))))
    runs = [window_hashes(x, seed) for x in words]
    at = np.array([(i, k) for i, x in enumerate(runs) for k in range(len(x))])
    runs = np.concatenate(runs)
    order = np.argsort(runs, kind="stable")
    maybe = np.zeros(1 << 20, bool)
    maybe[runs & np.uint64((1 << 20) - 1)] = True
    return Items(list(ids), list(words), edits, seed, runs[order], at[order], maybe)


def _padded(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of words from each start on, with zeros after ``sizes`` words."""
    column = np.arange(sizes.max(initial=0) + 1)
    rows = words[np.minimum(starts[:, None] + column, len(words) - 1)]
    return np.where(column < sizes[:, None], rows, np.uint64(0))


def _enough_words(items: Items, item: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether words[low:high] has as many of the item's words as the allowed edits leave, for each candidate."""
    all_sizes = np.array([len(x) for x in items.words])
    flat, begin = np.concatenate(items.words), np.cumsum(all_sizes) - all_sizes
    enough, step = np.zeros(len(item), bool), max(1, _COMPARED // int((high - low).max(initial=1)))
    for at in range(0, len(item), step):
        part = slice(at, at + step)
        sizes = all_sizes[item[part]]
        # words of different candidates get different keys
        own = np.arange(len(sizes), dtype=np.uint64)[:, None] * _STEP
        wanted = _padded(flat, begin[item[part]], sizes) + own
        found = np.isin(wanted, _padded(words, low[part], high[part] - low[part]) + own)
        found &= np.arange(found.shape[1]) < sizes[:, None]
        enough[part] = found.sum(1) >= sizes - items.edits[item[part]]
    return enough


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least number of word edits between the item and any stretch of the text, and where that stretch stops."""
    column = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        new = np.concatenate(([i + 1], np.minimum(row[1:] + 1, row[:-1] + (text != word))))
        row = np.minimum.accumulate(new - column) + column
    return int(row.min()), int(row.argmin())


def _matches(items: Items, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
    """(text, item) of every item that a text has, with its edits and last word."""
    runs = window_hashes(words, items.seed)
    near = np.flatnonzero(items.maybe[runs & np.uint64((1 << 20) - 1)])
    text = np.searchsorted(first, near, "right") - 1
    whole = near + items.seed <= first[text + 1]
    near, text = near[whole], text[whole]
    low, high = (np.searchsorted(items.runs, runs[near], side) for side in ("left", "right"))
    count = high - low
    item, place = items.at[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)].T
    text = np.repeat(text, count)
    starts = np.maximum(np.repeat(near, count) - place, first[text])
    text, item, starts = np.unique(np.stack([text, item, starts]), axis=1)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    if not len(text):
        return best
    sizes = np.array([len(x) for x in items.words])[item]
    low = np.maximum(first[text], starts - items.edits[item])
    high = np.minimum(first[text + 1], starts + sizes + items.edits[item])
    agree = _enough_words(items, item, words, low, high)
    for t, i, start in zip(text[agree].tolist(), item[agree].tolist(), starts[agree].tolist()):
        if best.get((t, i), (1, 0))[0] == 0:
            continue
        low = max(first[t], start - items.edits[i])
        edits, stop = edit_distance(items.words[i], words[low : min(first[t + 1], start + len(items.words[i]) + items.edits[i])])
        if edits <= items.edits[i] and edits < best.get((t, i), (edits + 1, 0))[0]:
            best[t, i] = edits, int(low + stop - first[t])
    return best


def find_leaks(
    docs: DataFrame, items: DataFrame, distance: float = 0.2, exact_below: int = 8, block: int = 20_000, block_bytes: int = 16 << 20
) -> DataFrame:
    """doc_id, item_id, edits and last_word for each benchmark item (item_id, text) that a document contains.

    An item is contained if a stretch of the document's words is at most
    ``distance`` of the item's length away from it in word edits.  Items of fewer
    than ``exact_below`` words must be there unchanged.  Items are taken in
    blocks of about ``block`` items or ``block_bytes`` of text, each against all
    whole documents, so the index in a task stays bounded.  Null texts and texts
    without a word match nothing.  Repeated rows give repeated results.
    """
    schema = "doc_id bigint, item_id bigint, edits bigint, last_word bigint"
    size = items.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(size.rows // block, size.bytes // block_bytes) + 1
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).where("text IS NOT NULL")
        index = index_items([(x.item_id, x.text) for x in part.select("item_id", "text").collect()], distance, exact_below)
        if not index:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                hashes, first = folded_words(batch.column("text"))
                ids = batch.column("doc_id").to_pylist()
                rows = [
                    {"doc_id": ids[t], "item_id": items.ids[i], "edits": edits, "last_word": stop}
                    for items in shared.value
                    for (t, i), (edits, stop) in _matches(items, hashes, first).items()
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([(x, pa.int64()) for x in ("doc_id", "item_id", "edits", "last_word")]))

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
