"""The documents that match each query text best, by weighted terms, without scoring every document.

Documents are searched in small shards that a task takes one after the other.
In a shard, each term's posting list is clustered by the similarity of its
documents, and each cluster is summarised by the highest share that any of its
documents gets from each term.  What a query could score with these shares is
an upper bound for the whole cluster, so clusters below the query's current
last place are skipped, and nothing that belongs in the result is lost.
Rare terms come first.  Once what is left of a query's terms can't reach its
last place together, their lists are not opened at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecell.llm.words import Words, split_words, text_bytes
from ridecell.llm.work import Workspace, documents, pieces
from ridecell.sources.tables import read_table

#: different terms that are searched together, and bytes of one shard's table of shares
TERMS, SHARD_BYTES = 8192, 1 << 26
_LEADERS = 32
_SHARE = 1_000_000_000

# Terms are runs of ASCII letters, digits and everything beyond ASCII; only A to Z are folded.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128][[not chr(i).isalnum() for i in range(128)]] = 32
_FOLDED[65:91] += 32


def terms_of(column: pa.Array) -> Words:
    """The terms of each text, folded."""
    data, offsets = text_bytes(column)
    return split_words(_FOLDED[data], offsets)


@dataclass
class Queries:
    """Query texts as sets of terms: ``terms`` are sorted hashes, ``uses[t, q]`` whether query q has term t."""

    ids: list[int | None]
    terms: np.ndarray
    uses: np.ndarray


def _queries(items: DataFrame, most: int) -> Iterator[Queries]:
    """All items with a term, taken in groups of about ``most`` different terms."""
    ids, own, seen = [], [], set()
    merged = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))

    def packed() -> Queries:
        terms = np.array(sorted(seen), np.uint64)
        uses = np.zeros((len(terms), len(ids)), bool)
        for query, hashes in enumerate(own):
            uses[np.searchsorted(terms, hashes), query] = True
        return Queries(list(ids), terms, uses)

    for row in merged.toLocalIterator():
        hashes = np.unique(terms_of(pa.array([row.text])).hashes())
        if len(hashes):
            ids.append(row.item_id)
            own.append(hashes)
            seen.update(hashes.tolist())
        if len(seen) >= most:
            yield packed()
            ids, own, seen = [], [], set()
    if ids:
        yield packed()


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, size (all terms of the document), and places in ``terms`` with their counts, of documents with a term."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = terms_of(batch.column("text"))
            hashes, sizes = words.hashes(), np.diff(words.first)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            some = terms[at] == hashes
            keys = np.repeat(np.arange(len(sizes)), sizes)[some] * len(terms) + at[some]
            keys, counts = np.unique(keys, return_counts=True)
            owner = keys // len(terms)
            stops = np.searchsorted(owner, np.arange(len(sizes) + 1))
            lists = [pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(x, pa.int32())) for x in (keys % len(terms), counts)]
            table = pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])
            yield table.filter(pa.array(sizes > 0))

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, size bigint, terms array<int>, counts array<int>")


def _holders(vectors: DataFrame, size: int) -> np.ndarray:
    """For each of ``size`` terms, the number of documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["term", "docs"])

    found = vectors.select("terms").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    holders = np.zeros(size, np.int64)
    for row in found.collect():  # one row for each term of the queries at most
        holders[row.term] = row.docs
    return holders


class Ranking:
    """The best documents so far for each query, and the score that a further one needs."""

    def __init__(self, queries: Queries, weights: np.ndarray, most: int) -> None:
        self.queries, self.most = queries, most
        self.weights = weights.astype(np.float64)
        self.order = [t for t in np.argsort(-weights, kind="stable").tolist() if weights[t] > 0]
        self.users = [np.flatnonzero(row) for row in queries.uses]
        self.needed = np.ones(len(queries.ids))
        self.docs = [np.zeros(0, np.int64) for _ in queries.ids]
        self.scores = [np.zeros(0) for _ in queries.ids]

    def add(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents, which may be known already."""
        good = scores >= self.needed[query]
        docs, at = np.unique(np.concatenate([self.docs[query], docs[good]]), return_index=True)
        scores = np.concatenate([self.scores[query], scores[good]])[at]
        best = np.lexsort((docs, -scores))[: self.most]
        self.docs[query], self.scores[query] = docs[best], scores[best]
        if len(best) == self.most:
            self.needed[query] = max(1.0, scores[best[-1]])

    def search(self, docs: np.ndarray, shares: np.ndarray) -> None:
        """Take in one shard: ``shares[d, t]`` is the share of a term's weight that document d gets."""
        highest = shares.max(0) * self.weights
        left = highest @ self.queries.uses  # what the terms not yet searched can add up to
        for term in self.order:
            users = self.users[term]
            open_ = users[left[users] >= self.needed[users]]
            if highest[term] and len(open_):
                self._search_list(term, open_, docs, shares)
            left[users] -= highest[term]
            if not (left >= self.needed).any():
                return

    def _search_list(self, term: int, users: np.ndarray, docs: np.ndarray, shares: np.ndarray) -> None:
        columns = np.flatnonzero(self.queries.uses[:, users].any(1))
        wanted = self.queries.uses[np.ix_(columns, users)] * self.weights[columns, None]
        members = np.flatnonzero(shares[:, term])
        vectors = shares[np.ix_(members, columns)]
        order, starts = clusters(vectors)
        members, vectors = members[order], vectors[order]
        summaries = np.maximum.reduceat(vectors, starts, axis=0)
        bounds = summaries.astype(np.float64) @ wanted
        sizes = np.diff(np.append(starts, len(members)))
        for column, query in enumerate(users.tolist()):
            rows = np.repeat(bounds[:, column] >= self.needed[query], sizes)
            if rows.any():
                # whole numbers below 2**53, so sums are exact
                self.add(query, docs[members[rows]], vectors[rows].astype(np.float64) @ wanted[:, column])

    def rows(self) -> pa.RecordBatch:
        sizes = [len(x) for x in self.docs]
        ids = [x for x, n in zip(self.queries.ids, sizes, strict=True) for _ in range(n)]
        columns = [pa.array(ids, pa.int64()), np.concatenate(self.docs), np.concatenate(self.scores).astype(np.int64)]
        return pa.record_batch([pa.array(x) for x in columns], ["item_id", "doc_id", "score"])


def clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows that brings similar ones together, and where each cluster starts in it."""
    if len(vectors) <= _LEADERS:
        return np.arange(len(vectors)), np.arange(len(vectors))
    leaders = vectors[:: -(-len(vectors) // _LEADERS)]
    lengths = np.sqrt((leaders * leaders).sum(1))
    nearest = (vectors @ leaders.T / np.maximum(lengths, 1)).argmax(1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` documents that match each item (item_id, text) best.

    A document scores for each of the item's terms that it has: the term's
    weight, floor(1000 ln((2N + 2) / (2 df + 1))), times a share that grows with
    the term's count and falls with the document's length.  Only scores above 0
    count; equal ones rank by doc_id.

    Null and empty texts have no term and never match.  Rows of equal item_id
    are one item with the terms of all; a doc_id that occurs more than once
    ranks once, by its best row.  Items are taken in groups of bounded size, each
    against all whole documents.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "ranked-search")
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for number, queries in enumerate(_queries(items, TERMS)):
        vectors = work.save(_vectors(docs, queries.terms), f"vectors{number}")
        count, total = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if count:
            weights = [math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in _holders(vectors, len(queries.terms)).tolist()]
            found = found.union(_best(vectors, queries, np.array(weights), count, total, most))
    best = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def _best(vectors: DataFrame, queries: Queries, weights: np.ndarray, count: int, total: int, most: int) -> DataFrame:
    """The best documents of each task; ``count`` documents have ``total`` terms."""
    width = len(queries.terms)
    size = max(16, SHARD_BYTES // (4 * width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, weights, most)
        for whole in batches:
            for low in range(0, whole.num_rows, size):
                batch = whole.slice(low, size)
                lengths = batch.column("size").to_numpy()
                damping = 20 * (100 - 50 + 50 * lengths * count // total)
                owner = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
                times = batch.column("counts").flatten().to_numpy().astype(np.int64)
                shares = np.zeros((batch.num_rows, width), np.float32)  # below 2**24, so exact
                shares[owner, batch.column("terms").flatten().to_numpy()] = _SHARE * times // (1000 * times + damping[owner])
                ranking.search(batch.column("doc_id").to_numpy(), shares)
        yield ranking.rows()

    return vectors.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
