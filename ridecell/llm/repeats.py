"""Finds every repeated window of a corpus, without comparing documents in pairs.

Documents are sequences (bytes or words).  Each window of fixed length has an
anchor, chosen by its content, so equal windows meet at equal anchors.  Three
steps follow: anchors that occur once drop out; the surroundings of the others
are sent to the bucket of their anchor, where equal windows are found; and the
answers return to the documents.  Documents are handled in shards of bounded
size.  A shard sends equal surroundings once, so a passage that fills a third
of the corpus costs a row per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecell.llm.words import anchors, mix, window_hashes
from ridecell.llm.work import Workspace

SHARD_BYTES = 4 << 20
_SEGMENT = 1 << 20


@dataclass(frozen=True)
class Surroundings:
    """Stretches of documents around equal anchors: all windows that have the anchor lie in its row."""

    values: np.ndarray  # a row for each stretch, padded where a document ends
    left: np.ndarray  # values of the document before the anchor, up to run - 1
    right: np.ndarray  # values from the anchor on, up to window
    docs: np.ndarray  # the smallest doc_id that has the stretch, of one shard
    many: np.ndarray  # whether it occurs more than once in the shard


@dataclass(frozen=True)
class Search:
    """What is compared, and what counts as a repeat.

    ``read`` turns a text column into the value sequences of its rows.  ``judge`` gets
    the surroundings of a bucket and returns, for each row, the windows to
    remove as bits (bit i: the window that starts at column i).
    """

    window: int
    seed: int
    read: Callable[[pa.ChunkedArray], Iterator[np.ndarray]]
    judge: Callable[["Search", Surroundings], np.ndarray]
    across: bool  # only copies in documents of other ids count
    kind: str  # numpy type of the values

    @property
    def run(self) -> int:
        """Places of a window that its anchor may take (64 at most)."""
        return self.window - self.seed + 1

    def places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors of all windows of one document: positions and hashes."""
        found, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for low in range(0, len(values) - self.window + 1, _SEGMENT):
            own = window_hashes(values[low : low + _SEGMENT + self.window - 1], self.seed)
            at = anchors(own, self.run)
            found.append(at + low)
            hashes.append(own[at])
        if len(found) == 2:
            return found[1], hashes[1]
        at, first = np.unique(np.concatenate(found), return_index=True)
        return at, np.concatenate(hashes)[first]

    def around(self, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``Surroundings`` for some anchors of one document: values, left and right."""
        before = self.run - 1
        padded = np.concatenate([np.zeros(before, values.dtype), values, np.zeros(self.window, values.dtype)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, before + self.window)[at]
        return rows, np.minimum(at, before), np.minimum(len(values) - at, self.window)

    def valid(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each row and window start, whether the document has the whole window."""
        start = np.arange(self.run)
        return (start >= self.run - 1 - left[:, None]) & (start + self.window <= self.run - 1 + right[:, None])


def stretch_keys(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each stretch and its limits."""
    rest = -rows.shape[1] * rows.itemsize % 8 // rows.itemsize
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, rest)))).view(np.uint64)
    limits = left.astype(np.uint64) * np.uint64(1 << 32) + right.astype(np.uint64)
    return window_hashes(np.column_stack([words, limits]), words.shape[1] + 1)[:, 0]


def _buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _by_bucket(buckets: np.ndarray, shard: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """A row per bucket, with each column's values as bytes."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(order) else order
    stops = np.append(starts, len(order))
    out = {"bucket": pa.array(buckets[starts]), "shard": pa.array(np.full(len(starts), shard))}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(stops, stops[1:])], pa.binary())
    return pa.table(out)


def bits_of(windows: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit values, the first flag in the lowest bit."""
    return (windows.astype(np.uint64) << np.arange(windows.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64)


def _joined(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def without_repeats(
    docs: DataFrame, search: Search, finish: Callable[[pa.Table, Iterator[np.ndarray]], pa.Table], schema: str, job: str
) -> DataFrame:
    """Judge every window of ``docs`` (doc_id, text, others) and return what ``finish`` makes of each shard.

    ``finish`` gets the shard's rows and, for each, which values the repeated
    windows cover.
    """
    work = Workspace(docs.sparkSession, job)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // SHARD_BYTES + 1
    # places of one document stay together; the name can't clash with a column of the rows
    shard = "shard_" + "_".join(docs.columns)
    rows = docs.withColumn(shard, F.pmod(F.xxhash64("doc_id"), F.lit(count)))
    texts = rows.select(F.col(shard).alias("shard"), "doc_id", "text")

    def known(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for doc_id, values in zip(table.column("doc_id").to_pylist(), search.read(table.column("text")), strict=True):
            yield doc_id, values, *search.places(values)

    def list_anchors(table: pa.Table) -> pa.Table:
        owners, found = [], [np.zeros(0, np.uint64)]
        for doc_id, _, _, hashes in known(table):
            found.append(np.unique(hashes) if search.across else hashes)
            owners.append(np.full(len(found[-1]), doc_id))
        hashes = np.concatenate(found)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], np.concatenate([np.zeros(0, np.int64), *owners])[order]
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(order) else order
        many = np.diff(np.append(starts, len(order))) > 1
        if search.across and len(starts):
            many = np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts)
        columns = {"hashes": hashes[starts], "many": many}
        return _by_bucket(_buckets(hashes[starts], count), table.column("shard")[0].as_py(), columns)

    def repeated(table: pa.Table) -> pa.Table:
        hashes, many = _joined(table, "hashes", np.uint64), _joined(table, "many", bool)
        values, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = (times + np.bincount(place, many, len(values)) > 1)[place]
        sizes = np.array([len(x) // 8 for x in table.column("hashes").to_pylist()])
        stops = np.concatenate(([0], np.cumsum(sizes)))
        kept = [hashes[a:b][again[a:b]].tobytes() for a, b in zip(stops, stops[1:])]
        return pa.table({"shard": table.column("shard"), "hashes": pa.array(kept, pa.binary())}).filter(
            pa.array([len(x) > 0 for x in kept])
        )

    listed = texts.groupBy("shard").applyInArrow(list_anchors, "bucket long, shard long, hashes binary, many binary")
    again = work.save(listed.groupBy("bucket").applyInArrow(repeated, "shard long, hashes binary"), "anchors")

    def surroundings(table: pa.Table, hashes: np.ndarray):
        """Of each document: its anchors that repeat, their hashes, and the rows around them."""
        hashes, found = np.sort(hashes), []
        for doc_id, values, at, own in known(table):
            some = np.zeros(len(own), bool)
            if len(hashes) and len(own):
                some = hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own
            at, own = at[some], own[some]
            around, left, right = search.around(values, at)
            # a window with the same hash twice belongs to the first place alone
            order = np.argsort(own, kind="stable")
            twins = np.flatnonzero(own[order][1:] == own[order][:-1])
            later, earlier = order[twins + 1], order[twins]
            left[later] = np.minimum(left[later], at[later] - at[earlier] - 1)
            found.append((doc_id, values, at, own, around, left, right))
        keys = stretch_keys(*(np.concatenate([x[i] for x in found]) for i in (4, 5, 6))) if found else None
        high = 0
        for row in found:
            low, high = high, high + len(row[2])
            yield *row, keys[low:high]

    def first_of(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys in order, the place of each one's smallest document, and whether it occurs again."""
        order = np.lexsort((owner, keys))
        starts = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1]))) if len(order) else order
        return keys[order][starts], order[starts], np.diff(np.append(starts, len(order))) > 1

    def ask(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not table.num_rows or not marks.num_rows:
            return _ASKED.empty_table()
        parts = []
        for doc_id, _, _, own, around, left, right, keys in surroundings(table, _joined(marks, "hashes", np.uint64)):
            if len(own):
                parts.append((np.full(len(own), doc_id), own, around, left, right, keys))
        if not parts:
            return _ASKED.empty_table()
        owner, own, around, left, right, keys = map(np.concatenate, zip(*parts, strict=True))
        keys, at, many = first_of(keys, owner)
        columns = {"docs": owner[at], "many": many, "left": left[at].astype(np.uint8)}
        columns |= {"right": right[at].astype(np.uint8), "around": around[at]}
        asked = _by_bucket(_buckets(own[at], count), table.column("shard")[0].as_py(), columns)
        packed = [pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in asked.column("around")]
        return asked.set_column(asked.num_columns - 1, "around", pa.array(packed, pa.binary()))

    def answer(table: pa.Table) -> pa.Table:
        width = search.run - 1 + search.window
        sizes = [len(x) for x in table.column("left").to_pylist()]
        unit = width * np.dtype(search.kind).itemsize
        packed = zip(table.column("around"), sizes, strict=True)
        raw = b"".join(pa.decompress(x.as_buffer(), size * unit, "zstd", asbytes=True) for x, size in packed)
        around, left = np.frombuffer(raw, search.kind).reshape(-1, width), _joined(table, "left", np.uint8)
        found = Surroundings(around, left, _joined(table, "right", np.uint8), _joined(table, "docs", np.int64), _joined(table, "many", bool))
        bits, keys = search.judge(search, found), stretch_keys(around, found.left, found.right)
        shards = np.repeat(table.column("shard").to_numpy(), sizes)
        some = bits > 0
        out = _by_bucket(shards[some], 0, {"keys": keys[some], "bits": bits[some]})
        return out.select(["bucket", "keys", "bits"]).rename_columns(["shard", "keys", "bits"])

    asked = texts.groupBy("shard").cogroup(again.groupBy("shard")).applyInArrow(ask, _ASKED_SQL)
    answers = work.save(asked.groupBy("bucket").applyInArrow(answer, "shard long, keys binary, bits binary"), "answers")

    def apply(table: pa.Table, marks: pa.Table, replies: pa.Table) -> pa.Table:
        keys, bits = _joined(replies, "keys", np.uint64), _joined(replies, "bits", np.uint64)
        order = np.argsort(keys)
        keys, bits = keys[order], bits[order]
        own = list(surroundings(table, _joined(marks, "hashes", np.uint64)))
        every = np.concatenate([np.zeros(0, np.uint64), *(x[7] for x in own)])
        owner = np.concatenate([np.zeros(0, np.int64), *(np.full(len(x[7]), x[0]) for x in own)])
        distinct, at, many = first_of(every, owner)

        def covered() -> Iterator[np.ndarray]:
            for doc_id, values, places, _, _, left, right, mine in own:
                spans = np.zeros(len(values) + 1, np.int64)
                if len(places):
                    take = np.zeros(len(mine), np.uint64)
                    if len(keys):
                        near = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
                        take = np.where(keys[near] == mine, bits[near], take)
                    here = np.searchsorted(distinct, mine)
                    whole = owner[at][here] < doc_id if search.across else many[here]
                    remove = (take[:, None] >> np.arange(search.run, dtype=np.uint64)) & np.uint64(1) > 0
                    remove = (remove | whole[:, None]) & search.valid(left, right)
                    row, start = np.nonzero(remove)
                    start = np.unique(places[row] - (search.run - 1) + start)
                    np.add.at(spans, start, 1)
                    np.subtract.at(spans, start + search.window, 1)
                yield np.cumsum(spans[:-1]) > 0

        return finish(table, covered())

    return _finished(rows, shard, again, answers, apply, schema)


_ASKED_SQL = "bucket long, shard long, docs binary, many binary, left binary, right binary, around binary"
_ASKED = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.binary()) for x in _ASKED_SQL.split(", ")])


def _finished(rows: DataFrame, shard: str, again: DataFrame, answers: DataFrame, apply, schema: str) -> DataFrame:
    """Bring each shard's rows, repeated anchors and answers together."""
    marks = again.withColumn("kind", F.lit(0)).withColumn("bits", F.lit(None).cast("binary"))
    replies = answers.select("shard", F.col("keys").alias("hashes"), F.lit(1).alias("kind"), "bits")
    both = marks.select("shard", "hashes", "kind", "bits").union(replies)

    def act(table: pa.Table, notes: pa.Table) -> pa.Table:
        kind = notes.column("kind").to_numpy()
        replied = notes.filter(pa.array(kind == 1)).select(["hashes", "bits"]).rename_columns(["keys", "bits"])
        return apply(table.drop_columns([shard]), notes.filter(pa.array(kind == 0)), replied)

    return rows.groupBy(shard).cogroup(both.groupBy("shard")).applyInArrow(act, schema)
