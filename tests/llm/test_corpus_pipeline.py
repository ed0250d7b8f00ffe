"""The corpus pipeline on made-up copies, passages and benchmark items, and on a whole small corpus."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import prose

WORDS = 400


@pytest.fixture
def corpus(spark, tmp_path):
    """Folder of tables made up for the test; each document shows what one stage does."""
    passage, item = prose(900, 60), prose(901, 30)
    near = prose(3, WORDS).split(" ")
    texts = {
        1: prose(1, WORDS),
        2: prose(1, WORDS),  # an exact copy
        3: " ".join(near),
        4: " ".join([*near[:200], "changed", *near[201:]]),  # a near copy
        5: f"{prose(5, WORDS)} {passage}",
        6: f"{passage} {prose(6, WORDS)}",
        7: f"{prose(7, WORDS)} {item} {prose(8, 50)}",
        8: "too short",
        9: None,
    }
    # labels of no document here: only the fixed limits reject
    tables = {
        "documents": spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"),
        "labels": spark.createDataFrame([], "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), texts


def test_each_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    found = {row.doc_id: row.text for row in corpus_pipeline.run(spark, folder).collect()}
    assert found.keys() == {1, 3, 5, 6}
    assert (found[1], found[3]) == (texts[1], texts[3])
    # blanks beside the cut passage stay
    assert (found[5].strip(), found[6].strip()) == (prose(5, WORDS), prose(6, WORDS))


def test_whole_corpus_keeps_unique_documents(spark, tables_small):
    before = {row.doc_id: row.text for row in corpus_pipeline.documents(spark, tables_small).collect()}
    after = corpus_pipeline.run(spark, tables_small).collect()
    kept = {row.doc_id: row.text for row in after}
    assert len(kept) == len(after) < len(before)
    assert len(kept) > len(before) / 2
    for doc_id, text in kept.items():
        rest = iter((before[doc_id] or "").split())
        assert all(word in rest for word in text.split())  # the same words in the same order, some cut
