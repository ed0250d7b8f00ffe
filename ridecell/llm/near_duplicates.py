"""Near-duplicate documents by weighted similarity of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecell.llm.bag_minhash import band_keys, shingles, signatures
from ridecell.llm.words import mix, split_words, text_bytes
from ridecell.llm.work import Workspace, documents, pieces


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 28, rows: int = 5
) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its group) and links of every document.

    Two texts are linked when the weighted Jaccard similarity of their runs of
    ``width`` words, repeats counted, is at least ``similarity``; classes are
    the connected texts.  ``links`` counts the texts it was found to match.
    Candidates share a band of ``rows`` signature registers (a pair at 0.8
    does with probability 0.99998).  Every such pair is checked on the whole
    texts, unless other links already put both in one class or the order of
    their shingles rules it out.  So a group of thousands that resemble one text
    costs as many comparisons, not their square.

    Equal texts are one text.  Null texts and texts without a word are alone in
    their class.  Rows of equal doc_id and text give one row.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            data, offsets = text_bytes(batch.column("text"))
            words = split_words(data, offsets)
            owner, runs = shingles(words.hashes(), words.first, width)
            keys = band_keys(signatures(owner, runs, batch.num_rows, bands * rows), rows).astype(np.int64)
            copies = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(offsets, offsets[1:])]
            some = np.diff(words.first) > 0
            keys = pa.array([row if has else None for row, has in zip(keys, some)], pa.list_(pa.int64()))
            sizes = pa.array(np.bincount(owner, minlength=batch.num_rows))
            yield pa.record_batch([batch.column("doc_id"), pa.array(copies), keys, sizes], ["doc_id", "copy", "bands", "size"])

    signed = work.save(texts.mapInArrow(sign, "doc_id bigint, copy binary, bands array<bigint>, size bigint"), "signed")
    worded = signed.where("bands IS NOT NULL").groupBy("copy")
    distinct = worded.agg(F.min_by("bands", "doc_id").alias("bands"), F.min("size").alias("size"), F.min("doc_id").alias("first"))
    distinct = work.save(distinct, "distinct")

    edges, classes = _linked(distinct, texts, similarity, width, work)
    counts = edges.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("links"))
    firsts = distinct.select("copy", "first").join(classes.withColumnRenamed("node", "first"), "first", "left").join(counts, "first", "left")
    groups = work.save(firsts.select("copy", F.coalesce("class", "first").alias("class"), "links"), "groups")
    found = signed.join(groups, "copy", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
    result = work.save(found.distinct(), "classes")
    work.drop("signed", "distinct", "groups")
    return result


def _linked(distinct: DataFrame, texts: DataFrame, similarity: float, width: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) and classes (node, class) of distinct texts (first, size, bands).

    First, every band that has texts of several classes elects a leader, and each
    text is compared with the leader it meets in most bands: one comparison for a
    text, however large its group.  Texts that share most with others lead, as
    they link most.  This goes on while it pays.  Texts whose bands still hold
    several classes are then compared with all that can be similar enough by
    their rarest shingles (``_remaining_links``), whether they have led or not.
    """
    members = distinct.select("first", "size", F.posexplode("bands").alias("band", "key"))
    crowds = members.groupBy("band", "key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = work.save(members.join(crowds, ["band", "key"]), "crowds")
    rows = members.count()
    standing = members.groupBy("first").agg(F.sum("crowd").alias("standing"))
    members = members.drop("crowd").join(standing, "first").withColumn("class", F.col("first")).withColumn("led", F.lit(False))
    edges = work.spark.createDataFrame([], "a bigint, b bigint")
    classes, number, pays = edges.toDF("node", "class"), 0, True
    while True:
        mixed = members.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
        members = work.save(members.join(mixed.select("band", "key"), ["band", "key"]), f"members{number}", rows)
        rows = members.count()
        if not rows:
            return edges, classes
        if not pays:
            found = work.save(_remaining_links(members, texts, similarity, width, work), f"edges{number}")
            edges = edges.union(found)
            return edges, components(edges, work, f"classes{number}") if found.head(1) else classes
        leader = F.max(F.struct("standing", "first", "size", "class")).alias("leader")
        leaders = work.save(members.where("NOT led").groupBy("band", "key").agg(leader), f"leaders{number}", rows)
        members = members.join(leaders, ["band", "key"], "left")
        # bags of too different sizes can't be similar enough
        close = F.least("size", "leader.size") / F.greatest("size", "leader.size") >= similarity
        met = members.where((F.col("class") != F.col("leader.class")) & close).groupBy("first", F.col("leader.first").alias("other"))
        best = met.agg(F.count("*").alias("bands")).groupBy("first").agg(F.max_by("other", F.struct("bands", "other")).alias("other"))
        members = members.withColumn("led", F.col("led") | F.coalesce(F.col("first") == F.col("leader.first"), F.lit(False))).drop("leader")
        # no pair comes twice: two texts that have not led yet can't both rank above the other
        pairs = work.save(best.toDF("a", "b"), f"pairs{number}", rows)
        found = work.save(_similar(pairs, texts, similarity, width), f"edges{number}")
        edges, links = edges.union(found), found.count()
        if links:
            classes = components(edges, work, f"classes{number}")
            known = classes.toDF("first", "now")
            members = members.join(known, "first", "left").withColumn("class", F.coalesce("now", "class")).drop("now")
        number, pays = number + 1, links * 10 > pairs.count()


def _remaining_links(members: DataFrame, texts: DataFrame, similarity: float, width: int, work: Workspace) -> DataFrame:
    """All pairs (a, b) of the members' texts that are similar enough and not in one class yet.

    Let all texts list their shingles in one order, rare ones first.  Bags of
    ``m`` and ``n`` shingles at the limit have ``similarity / (1 + similarity) *
    (m + n)`` in common.  So after the first one they share, both lists must be
    long enough to hold the rest.  Texts that differ in more places than that
    meet nowhere, even if thousands share all their common shingles.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(*text_bytes(batch.column("text")))
            owner, runs = shingles(words.hashes(), words.first, width)
            order = np.lexsort((runs, owner))
            owner, runs = owner[order], runs[order]
            new = np.ones(len(runs), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
            # repeats in a text are shingles of their own
            repeat = np.arange(len(runs)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            keys = mix(runs + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(ends, keys)], ["first", "keys"])

    left = work.save(members.select("first", "size", "class").distinct(), "left")
    known = texts.join(left.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    bags = work.save(known.select("doc_id", "text").mapInArrow(number, "first bigint, keys array<bigint>"), "bags")
    runs = bags.select("first", F.explode("keys").alias("key"))
    common = runs.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("first")
    shared = runs.join(common, "key").join(left, "first")
    after = F.count("*").over(own) - F.row_number().over(own.orderBy("texts", "key"))
    # a partner may be larger, and then must share more, or as small as the limit allows
    shared = shared.withColumn("after", after).where(F.col("after") + 1 >= F.ceil(F.col("size") * similarity - 1e-9))
    shared = work.save(shared.select("key", "first", "size", "class", "after"), "rare")
    share = similarity / (1 + similarity)
    small = shared.where(F.col("after") + 1 >= F.ceil(F.col("size") * (2 * share) - 1e-9))
    small = small.select("key", F.struct("size", "first").alias("low"), F.col("class").alias("other"), F.col("after").alias("rest"))
    pairs = shared.join(small, "key").where(F.col("class") != F.col("other")).where(F.col("low") < F.struct("size", "first"))
    enough = F.least("after", "rest") + 1 >= F.ceil((F.col("size") + F.col("low.size")) * share - 1e-9)
    pairs = pairs.where(enough).select(F.least("first", "low.first").alias("a"), F.greatest("first", "low.first").alias("b"))
    pairs = work.save(pairs.distinct(), "possible")
    both = pairs.join(bags.toDF("a", "x"), "a").join(bags.toDF("b", "y"), "b")
    both = both.select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), F.size(F.array_intersect("x", "y")).alias("common"))
    return both.where(F.col("common") / (F.col("m") + F.col("n") - F.col("common")) >= similarity).select("a", "b")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole texts are similar enough; each ``a`` has one pair, ``b`` may have many."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces([whole], "text_a"):
                left, right = (_bags(batch.column(name), width) for name in ("text_a", "text_b"))
                keep = [weighted_jaccard(x, y) >= similarity for x, y in zip(left, right, strict=True)]
                yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").dropDuplicates(["a"])
    leaders = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(pairs.select("b").distinct(), "b")
    joined = one.join(leaders.dropDuplicates(["b"]), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a bigint, b bigint")


def _bags(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted shingles of each text, repeats included; equal neighbours are worked out once."""
    last, bag = None, None
    for text in column:
        if last is None or not text.equals(last):
            words = split_words(*text_bytes(pa.array([text.as_py()])))
            last, bag = text, np.sort(shingles(words.hashes(), words.first, width)[1])
        yield bag


def weighted_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Common share of two sorted multisets."""
    if not len(x) or not len(y):
        return 0.0
    both = np.concatenate([x, y])
    values, places = np.unique(both, return_inverse=True)
    a, b = np.bincount(places[: len(x)], minlength=len(values)), np.bincount(places[len(x) :], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, class): the smallest node each node of the edges (a, b) is connected with.

    Labels spread to neighbours and then jump to their own label's label, so
    long chains take few rounds.  Each round is written to the shared folder,
    as a table whose name begins with ``name``.
    """
    rows = 2 * edges.count()
    both = work.save(edges.union(edges.select("b", "a")).toDF("node", "near").distinct(), f"{name}-both", rows)
    labels, count, changed = both.groupBy("node").agg(F.least("node", F.min("near")).alias("class")), 0, True
    labels = work.save(labels, f"{name}-0", rows)
    while changed:
        near = both.join(labels.toDF("near", "class"), "near").groupBy("node").agg(F.min("class").alias("least"))
        step = labels.join(near, "node").withColumn("least", F.least("least", "class"))
        target = labels.toDF("least", "further")
        step = step.join(target, "least", "left").select("node", F.col("class").alias("old"), F.least("least", "further").alias("class"))
        step = work.save(step, f"{name}-{count + 1}", rows)
        changed = bool(step.where("old != class").head(1))
        work.drop(f"{name}-{count}")
        labels, count = step.drop("old"), count + 1
    work.drop(f"{name}-both")
    return labels


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(documents(spark, folder))
