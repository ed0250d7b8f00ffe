"""Document quality by the votes of similar labelled documents.

Texts are weighted term vectors (hashed pairs of adjacent characters and the
shape of word sequences), projected onto the main directions of a bounded
sample of labelled documents.  Every document is compared with every labelled
vector by blocked matrix products, exactly, and its nearest ones vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.words import split_words, text_bytes
from ridecell.llm.work import documents, pieces
from ridecell.sources.tables import read_table

TERMS = 2048
_PAIRS = TERMS - 4
#: bytes folded into classes: letters by lower case with a mark for capitals, digits as one
_FOLD = np.arange(256, dtype=np.int64)
_FOLD[48:58] = 48


@dataclass(frozen=True)
class Voters:
    """Labelled documents as unit vectors of the latent space, and the map into it."""

    weights: np.ndarray  # of each term
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # documents x dimensions
    labels: np.ndarray
    prior: float


def term_vectors(column: pa.Array) -> np.ndarray:
    """A row of damped term counts for each text (null or empty: zeros)."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, TERMS), np.float32)
    words = split_words(data, offsets)
    hashes = words.hashes()
    folded = _FOLD[data]
    for i, (low, high) in enumerate(zip(offsets, offsets[1:])):
        if high > low + 1:
            pairs = (folded[low : high - 1] * 257 + folded[low + 1 : high]) * 2654435761 % (1 << 32) % _PAIRS
            out[i, :_PAIRS] = np.bincount(pairs, minlength=_PAIRS)
        own = hashes[words.first[i] : words.first[i + 1]]
        if len(own):
            again = np.count_nonzero(own[1:] == own[:-1])
            out[i, _PAIRS:] = len(own) - len(np.unique(own)), again, len(own) - again, 1
    lengths = np.maximum(offsets[1:] - offsets[:-1], 1)[:, None].astype(np.float32)
    return np.sqrt(out / lengths)


def fit_voters(labelled: DataFrame, most: int = 4096, dimensions: int = 48) -> Voters | None:
    """Vectors of at most ``most`` labelled documents (text, label 0 or 1), chosen by a hash of doc_id.

    The bound holds what every task receives: ``most`` x ``dimensions`` numbers.
    Without labelled rows there are no voters.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = term_vectors(batch.column("text")).astype(np.float16)
            yield pa.record_batch([pa.array([x.tobytes() for x in rows], pa.binary()), batch.column("label")], ["terms", "label"])

    known = labelled.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("int"))
    chosen = known.select("doc_id", F.xxhash64("doc_id").alias("at")).orderBy("at", "doc_id").limit(most)
    rows = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("text", "label")
    found = rows.mapInArrow(vectors, "terms binary, label int").toArrow()
    if not found.num_rows:
        return None
    terms = np.frombuffer(b"".join(found.column("terms").to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    labels = found.column("label").to_numpy().astype(np.float32)
    order = np.lexsort((*terms[:, :64].T, labels))  # rows arrive in any order; sums shall not depend on it
    terms, labels = terms[order], labels[order]
    weights = np.log((len(terms) + 1) / (np.count_nonzero(terms, axis=0) + 1)).astype(np.float32) + 1
    _, directions = np.linalg.eigh((scaled := _unit(terms * weights)).T @ scaled)
    directions = np.ascontiguousarray(directions[:, -dimensions:])
    return Voters(weights, directions, _unit(scaled @ directions), labels, float(labels.mean()))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vote(docs: DataFrame, voters: Voters | None, neighbours: int = 15, sharpness: float = 32.0) -> DataFrame:
    """doc_id and score of every document: the weighted share of its nearest labelled documents with label 1.

    A neighbour weighs its cosine to the power of ``sharpness``.  An empty or
    null text has no direction and scores the voters' mean label; so does every
    text when there are no voters (then 0.5).
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in pieces(batches, "text", 2 << 20):
            if known is None:
                scores = np.full(batch.num_rows, 0.5)
            else:
                scores = np.full(batch.num_rows, known.prior)
                rows = _unit(_unit(term_vectors(batch.column("text")) * known.weights) @ known.directions)
                k = min(neighbours, len(known.labels))
                for low in range(0, len(rows), 512):
                    cosines = rows[low : low + 512] @ known.vectors.T
                    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                    weight = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** sharpness
                    total = weight.sum(1)
                    share = (weight * known.labels[near]).sum(1) / np.maximum(total, 1e-300)
                    scores[low : low + 512] = np.where(total > 0, share, known.prior)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def chosen_labels(docs: DataFrame, labels: DataFrame, most: int = 4096) -> DataFrame:
    """At most ``most`` rows (doc_id, label) of documents, chosen by a hash of doc_id; no text is read."""
    known = labels.where(F.col("label").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
    return known.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score every document for quality with voters from the labelled documents outside the held-out quarter."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    chosen = chosen_labels(docs, labels.select("doc_id", F.col("quality").alias("label")))
    voters = fit_voters(docs.join(F.broadcast(chosen), "doc_id"))  # few labels go to the texts, which stay in place
    scores = vote(docs, voters).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
