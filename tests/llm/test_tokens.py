"""Token files, counts and sampled pieces: exact against the tokenizer libraries."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridecell.llm import sampled_pieces, simple8b
from ridecell.llm.sampled_pieces import decode_pieces, sample_pieces
from ridecell.llm.token_counts import count_tokens
from ridecell.llm.token_files import read_token_files, with_starts, write_token_files
from ridecell.llm.vocabulary import ChunkIds, tokenizer_file
from ridecell.llm.work import Workspace
from tests.llm.rows import frame, made_documents


def test_packed_integers_round_trip():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(0, 700, rng.integers(1, 6))
        values = rng.integers(0, 1 << 63, int(lengths.sum())).astype(np.uint64) >> rng.integers(0, 64, int(lengths.sum())).astype(np.uint64)
        words, sizes, _ = simple8b.encode(values, lengths)
        assert sizes.sum() == len(words)
        assert (simple8b.decode(words) == values).all()


def test_files_and_counts_match_the_library(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_file())
    ids = {doc_id: library.encode(text or "", add_special_tokens=False).ids for doc_id, text, _ in made_documents()}
    counts = {row.doc_id: row.n_tokens for row in count_tokens(frame(spark), tokenizer_file()).collect()}
    assert counts == {doc_id: len(own) for doc_id, own in ids.items()}
    write_token_files(frame(spark), str(tmp_path / "ids"), tokenizer_file(), end_id=2)
    start = 0
    found = {row.doc_id: row for row in with_starts(read_token_files(spark, str(tmp_path / "ids"))).collect()}
    for doc_id in sorted(ids):
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == [*ids[doc_id], 2]
        assert found[doc_id].start == start
        start += len(ids[doc_id]) + 1
    assert found.keys() == ids.keys()


def test_python_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 1000) AS text")
    found = Workspace(spark, "batches").save(texts.mapInArrow(sizes, "bytes bigint"), "sizes")
    assert found.agg({"bytes": "max"}).first()[0] < 6 << 20


def test_sampled_pieces_decode_and_repeat(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    pieces = sample_pieces(frame(spark), model)
    texts = {row.doc_id: row.text for row in decode_pieces(pieces, model).collect()}
    assert texts == {doc_id: text for doc_id, text, _ in made_documents()}
    first = {row.doc_id: row.pieces for row in pieces.collect()}
    again = {row.doc_id: row.pieces for row in sample_pieces(frame(spark).repartition(5), model).collect()}
    other = {row.doc_id: row.pieces for row in sample_pieces(frame(spark), model, seed=1).collect()}
    assert first == again != other
    assert sample_pieces(frame(spark, []), model).count() == 0


def test_pieces_do_not_depend_on_how_a_word_was_prepared(monkeypatch):
    # made-up words, short and long, some with characters that have no piece
    texts = [text or "" for _, text, _ in made_documents()] + ["ab " + "unbelievably," * 9 + " \U0001f600x the. end"]
    keys = np.arange(1, len(texts) + 1).astype(np.uint64)
    model = tokenizer_file("piece_bpe_32k.model")
    together = sampled_pieces.Lattices(model, 0.5).sample(texts, keys)
    monkeypatch.setattr(sampled_pieces, "_SHORT_UNIT", 0)
    singly = sampled_pieces.Lattices(model, 0.5).sample(texts, keys)
    assert [x.tolist() for x in together] == [x.tolist() for x in singly]
    assert [sampled_pieces.PieceTexts(model).decode(x) for x in together] == texts


def test_full_chunk_cache_has_not_doubled_its_places():
    full = {i: None for i in range(ChunkIds.kept)}
    assert sys.getsizeof(full) < 24 << 20
