"""Ranked search against scoring every document, with exact whole numbers."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from ridecell.llm import ranked_search
from ridecell.llm.ranked_search import rank_documents
from tests.llm.rows import frame, made_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLDED = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(FOLDED))


def every_score(docs, items, most):
    bags = {doc_id: Counter(terms(text)) for doc_id, text in docs}
    bags = {doc_id: bag for doc_id, bag in bags.items() if bag}
    total, holders = sum(sum(bag.values()) for bag in bags.values()), Counter(t for bag in bags.values() for t in bag)
    count, found = len(bags), []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags.items():
            m = 100 - 50 + (50 * sum(bag.values()) * count) // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in set(terms(text)) & set(bag)
            )
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:most])]
    return sorted(found)


ITEMS = [(5, prose(1, 30)), (6, "the river"), (7, None), (8, "  "), (9, prose(77, 12)), (10, "absent"), (11, "日本 ÉTÉ Über x")]


@pytest.mark.parametrize("most,shard_bytes", [(50, 1 << 26), (3, 1), (3, 1 << 26)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, most, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    rows = made_documents() + [(1000 + i, prose(200 + i % 90, 20 + i % 50), "x") for i in range(400)]
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string").selectExpr("*", "1 AS doc_id", "2 AS score")
    found = rank_documents(frame(spark, rows).coalesce(2), items, most)
    assert sorted(map(tuple, found.collect())) == every_score([row[:2] for row in rows], ITEMS, most)


def test_groups_of_items_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS", 5)
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id bigint, text string")
    rows = made_documents()
    found = rank_documents(frame(spark, rows), items, 4)
    assert sorted(map(tuple, found.collect())) == every_score([row[:2] for row in rows], ITEMS, 4)
    twice = rank_documents(frame(spark, rows + rows), items, 4).collect()
    assert len({(row.item_id, row.doc_id) for row in twice}) == len(twice)


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert rank_documents(frame(spark, []), items).count() == 0
    assert rank_documents(frame(spark), items.limit(0)).count() == 0
