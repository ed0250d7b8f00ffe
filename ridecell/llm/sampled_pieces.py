"""Sampled segmentations into SentencePiece pieces, and their exact decoding.

All ways to cut a word into pieces form a lattice.  A forward pass sums the
weights of the ways to each place; a backward pass then draws one way, piece by
piece, with exactly its share of the total weight.  Draws depend on the seed,
the document's key and the word's place alone, so they repeat on any cluster.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.vocabulary import tokenizer_file
from ridecell.llm.words import mix
from ridecell.llm.work import documents, pieces

_MARK = "▁"  # stands for a space in pieces
#: parts that no piece crosses: line ends, and words with the spaces before them
_UNITS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
_KEPT_UNITS = 1 << 17
#: in units of up to this length no weight of a way gets too small for a double
_SHORT_UNIT = 20


class PieceTexts(list):
    """The bytes that each piece of a model stands for."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.append(b"")
            else:
                self.append(piece.replace(_MARK, " ").encode())

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids were drawn for."""
        return b"".join(map(self.__getitem__, ids.tolist())).decode()[1:]


class Lattices:
    """The lattices of all units of text met so far, in common tables.

    A unit has a place before each character and one at its end.  Each place has the
    edges that lead to it: their summed shares, pieces and lengths.  The lattices of a
    batch's new units are made together.
    """

    def __init__(self, path: str, evenness: float) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces: dict[str, tuple[int, float]] = {}
        self.bytes = {}
        ranked = all(model.get_score(i) == round(model.get_score(i)) for i in range(0, len(model), 97))
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                # merge ranks are no probabilities: by Zipf's law the r-th piece has about 1/r
                weight = 1 / (2 - model.get_score(i)) if ranked else np.exp(model.get_score(i))
                pieces[piece.replace(_MARK, " ")] = i, float(weight) ** evenness
        if len(self.bytes) < 256:
            raise ValueError(f"{path}: without byte pieces some texts can't be decoded again")
        self.longest = max(map(len, pieces))
        self.least = min(weight for _, weight in pieces.values())
        self._grow_tree(pieces)
        self._forget()

    def _grow_tree(self, pieces: dict[str, tuple[int, float]]) -> None:
        """All beginnings of pieces as a tree: a node is found by its parent and its last character."""
        nodes = {"": 0}
        for piece in pieces:
            for stop in range(1, len(piece) + 1):
                nodes.setdefault(piece[:stop], len(nodes))
        keys = np.array([-1] + [nodes[x[:-1]] << 21 | ord(x[-1]) for x in nodes if x])
        found = [pieces.get(x, (0, 0.0)) for x in nodes]
        self.piece, self.weight = np.array([x for x, _ in found], np.int32), np.array([x for _, x in found])
        self.nodes = np.argsort(keys)
        self.keys = np.append(keys[self.nodes], np.iinfo(np.int64).max)

    def _forget(self) -> None:
        self.codes: defaultdict[str, int] = defaultdict(count().__next__)
        self.shares, self.ids, self.backs = array("d"), array("i"), array("h")
        self.places, self.edges = array("q", [0]), array("q", [0])  # first place of each lattice, first edge of each place
        self.lattice = array("q")  # lattice of each unit

    def _add(self, units: list[str]) -> None:
        """Append the lattices of new units to the tables, those of short units first."""
        order = sorted(range(len(units)), key=lambda i: len(units[i]) > _SHORT_UNIT)
        self.lattice.frombytes((len(self.lattice) + np.argsort(order)).astype(np.int64).tobytes())
        for long, run in groupby((units[i] for i in order), lambda unit: len(unit) > _SHORT_UNIT):
            for made in map(self._long_lattice, run) if long else [self._short_lattices(list(run))]:
                sizes, counts, shares, ids, backs = made
                self.places.frombytes((self.places[-1] + np.cumsum(sizes + 1)).tobytes())
                self.edges.frombytes((self.edges[-1] + np.cumsum(counts)).tobytes())
                self.shares.frombytes(shares.tobytes())
                self.ids.frombytes(ids.astype(np.int32).tobytes())
                self.backs.frombytes(backs.astype(np.int16).tobytes())

    def _matches(self, units: list[str], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece at every character of the units: character's number, length, piece and weight."""
        text = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.int64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        at, node, length, found = np.arange(len(text)), np.zeros(len(text), np.int64), 0, []
        alone = np.ones(len(text), bool)
        while len(at):
            key = node << 21 | text[at + length]
            spot = np.searchsorted(self.keys, key)
            known = self.keys[spot] == key
            at, node, length = at[known], self.nodes[spot[known]], length + 1
            whole = self.weight[node] > 0
            start, piece = at[whole], node[whole]
            found.append((start, np.full(len(start), length), self.piece[piece], self.weight[piece]))
            if length == 1:
                alone[start] = False
            more = left[at] > length
            at, node = at[more], node[more]
        alone = np.flatnonzero(alone)  # a character without a piece is its bytes
        codes = [self.bytes[x] if x < 128 else -x for x in text[alone].tolist()]
        found.append((alone, np.ones(len(alone), np.int64), np.array(codes, np.int32), np.full(len(alone), self.least)))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _short_lattices(self, units: list[str]) -> tuple[np.ndarray, ...]:
        sizes = np.array(list(map(len, units)))
        start, length, piece, weight = self._matches(units, sizes)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.argsort(within[start].astype(np.int8), kind="stable")
        start, length, piece, weight = start[order], length[order], piece[order], weight[order]
        source = start + np.repeat(np.arange(len(units)), sizes)[start]
        target = source + length
        reach, upto = np.zeros(sizes.sum() + len(units)), np.empty(len(start))
        reach[np.cumsum(sizes + 1) - sizes - 1] = 1
        stops = np.cumsum(np.bincount(within[start]))
        for low, high in zip([0, *stops], stops):  # all edges that leave the units' n-th places
            stop = target[low:high]
            reach[stop] += reach[source[low:high]] * weight[low:high]
            upto[low:high] = reach[stop]
        order = np.argsort(target, kind="stable")
        shares = (upto / reach[target])[order]
        return sizes, np.bincount(target, minlength=len(reach)), shares, piece[order], length[order]

    def _long_lattice(self, unit: str) -> tuple[np.ndarray, ...]:
        size = len(unit)
        reach, into = [1.0] + [0.0] * size, [[] for _ in range(size + 1)]
        start, *found = self._matches([unit], np.array([size]))
        order = np.argsort(start, kind="stable")
        for start, length, piece, weight in zip(start[order].tolist(), *(x[order].tolist() for x in found)):
            if reach[start] < 1e-200:  # only shares matter, and only within reach of a piece
                scale = 1 / reach[start]
                for stop in range(start, min(size, start + self.longest) + 1):
                    reach[stop] *= scale
                    into[stop] = [(way * scale, *edge) for way, *edge in into[stop]]
            way = reach[start] * weight
            reach[start + length] += way
            into[start + length].append((way, piece, length))
        shares = [x / total for total, own in zip(reach, into) for x in accumulate(way for way, _, _ in own)]
        edges = np.array([edge for own in into for _, *edge in own])
        return np.array([size]), np.array(list(map(len, into))), np.array(shares), edges[:, 0], edges[:, 1]

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text; ``keys`` seed the draws of their texts."""
        if len(self.codes) >= _KEPT_UNITS:
            self._forget()
        known = len(self.codes)
        units = [_UNITS.findall(" " + text) for text in texts]
        sizes = np.array(list(map(len, units)))
        unit = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(units)), np.int64, sizes.sum())
        self._add(list(islice(reversed(self.codes), len(self.codes) - known))[::-1])
        within = np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        state = mix(np.repeat(keys, sizes) + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        shares, ids, backs, places, edges = map(np.asarray, (self.shares, self.ids, self.backs, self.places, self.edges))
        unit = np.asarray(self.lattice)[unit]
        first, at = places[unit], places[unit + 1] - 1
        active, drawn, owner = np.arange(len(unit)), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        while len(active):
            state = mix(state + np.uint64(0xD6E8FEB86659FD93))
            draw = (state >> np.uint64(12)) * 2.0**-52
            edge, last = edges[at], edges[at + 1] - 1
            beyond = np.flatnonzero((edge < last) & (shares[edge] <= draw))
            while len(beyond):
                edge[beyond] += 1
                here = edge[beyond]
                beyond = beyond[(here < last[beyond]) & (shares[here] <= draw[beyond])]
            drawn.append(ids[edge])
            owner.append(active)
            at = at - backs[edge]
            more = at > first
            active, at, first, state = active[more], at[more], first[more], state[more]
        drawn, owner = np.concatenate(drawn)[::-1], np.concatenate(owner)[::-1]
        order = np.argsort(owner, kind="stable")
        drawn, owner = drawn[order], np.repeat(np.arange(len(texts)), sizes)[owner[order]]
        stops = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [self._with_bytes(drawn[a:b]) for a, b in zip(stops, stops[1:])]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        if not len(ids) or ids.min() >= 0:
            return ids
        parts = [[x] if x >= 0 else [self.bytes[b] for b in chr(-x).encode()] for x in ids.tolist()]
        return np.array([x for part in parts for x in part], np.int32)


@lru_cache(maxsize=1)
def lattices(path: str, evenness: float) -> Lattices:
    """The worker's lattices for one model."""
    return Lattices(path, evenness)


@lru_cache(maxsize=1)
def piece_texts(path: str) -> PieceTexts:
    """The worker's piece texts for one model."""
    return PieceTexts(path)


def sample_pieces(docs: DataFrame, model: str, seed: int = 0, evenness: float = 2.0) -> DataFrame:
    """doc_id and pieces (ids) of every whole text, one segmentation drawn for each row.

    A segmentation's weight is the product of its pieces' weights to the power
    of ``evenness``; near 0 all are equally likely.  Rows of equal doc_id and text
    get equal pieces.  A null text has null pieces, an empty one none but
    the leading space that the model puts before every text.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lattices(model, evenness)
        for batch in pieces(batches, "text", 1 << 19):
            texts = batch.column("text").to_pylist()
            keys = np.array([zlib.crc32(f"{seed} {x}".encode()) for x in batch.column("doc_id").to_pylist()], np.uint64)
            drawn = known.sample([text or "" for text in texts], mix(keys + np.uint64(1)))
            ids = pa.array([None if text is None else x for text, x in zip(texts, drawn)], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), ids], ["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(sample, "doc_id bigint, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, pieces and the text they stand for (null for null)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_texts(model)
        for batch in batches:
            texts = [known.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column("pieces")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id bigint, pieces array<int>, text string")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Sample pieces for every document, decode them, and describe both: counts and digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(sample_pieces(documents(spark, folder), model), model)
    return decoded.select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"),
        F.xxhash64("pieces").alias("pieces_hash"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
    )
