"""Near-duplicate classes against brute force, and planted benchmark items."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ridecell.llm.bag_minhash import signatures
from ridecell.llm.benchmark_leaks import find_leaks
from ridecell.llm.near_duplicates import near_duplicates
from tests.llm.rows import frame, made_documents, prose


def test_registers_agree_as_often_as_bags_are_similar():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    one = rng.integers(0, 6, 300)
    other = np.where(rng.random(300) < 0.7, one, rng.integers(0, 6, 300))
    owner = np.repeat([0, 1], [one.sum(), other.sum()])
    found = signatures(owner, np.concatenate([np.repeat(elements, one), np.repeat(elements, other)]), 2, 20_000)
    assert abs((found[0] == found[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.015


def test_copies_meet_through_their_original(spark):
    words, rng, rows = prose(7, 200).split(" "), np.random.default_rng(7), []
    for i in range(300):
        copy = list(words)
        for at in rng.integers(0, len(copy), 4 if i else 0):
            copy[at] = f"made{rng.integers(10**6)}"
        rows.append((1000 - i, " ".join(copy), "x"))
    found = Counter(row.class_id for row in near_duplicates(frame(spark, rows)).collect())
    like = sum(similarity(text, rows[0][1]) >= 0.8 for _, text, _ in rows)
    assert max(found.values()) >= like > 200


def similarity(one, other):
    x, y = (Counter(zip(*(text.split(" ")[i:] for i in range(5)))) for text in (one, other))
    return sum((x & y).values()) / sum((x | y).values())


def test_classes_equal_brute_force(spark):
    bags = {}
    for doc_id, text, _ in made_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        bags[doc_id] = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    least = {doc_id: doc_id for doc_id in bags}
    for _ in bags:
        for a, x in bags.items():
            for b, y in bags.items():
                if a < b and x and sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                    least[a] = least[b] = min(least[a], least[b])
    found = {row.doc_id: row.class_id for row in near_duplicates(frame(spark)).collect()}
    assert found == least
    assert near_duplicates(frame(spark, [])).count() == 0


def test_copies_that_resemble_only_their_original_join_its_class(spark):
    # made up for the test: 300 copies at about 0.82 of one text, and mostly below 0.8 to each other
    original = [f"w{i}" for i in range(300)]
    rng = np.random.default_rng(5)
    rows = [(0, " ".join(original), "")]
    for doc_id in range(1, 301):
        words = list(original)
        for place in rng.choice(50, 6, replace=False) * 6:
            words[place] = f"new{doc_id}"
        rows.append((doc_id, " ".join(words), ""))
    assert {row.class_id for row in near_duplicates(frame(spark, rows)).collect()} == {0}


def test_planted_items_are_found_and_others_left_alone(spark):
    items = [(i, prose(500 + i, 25 + i)) for i in range(6)] + [(90, None), (91, ""), (92, "!?")]
    changed = items[3][1].split(" ")
    changed[4] = "another"
    del changed[17]
    docs = [(1, f"{prose(7, 80)} {items[0][1].upper()} {prose(8, 50)}", ""), (2, f"{prose(9, 10)}\n{' '.join(changed)}!", "")]
    docs += [(3, items[5][1], ""), (4, prose(10, 3000), ""), (5, None, ""), (6, "", "")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(row.doc_id, row.item_id): row.edits for row in find_leaks(frame(spark, docs), table).collect()}
    assert found == {(1, 0): 0, (2, 3): 2, (3, 5): 0}
    assert find_leaks(frame(spark, docs), table.limit(0)).count() == 0


def test_items_of_any_length_are_found_at_the_edit_limit(spark):
    # made up for the test: items of 50 to 300 words, a fifth of them replaced
    rng = np.random.default_rng(11)
    items, docs = [], []
    for i, size in enumerate([50, 100, 200, 300] * 15):
        words = [f"w{x}" for x in rng.integers(0, 3000, size)]
        items.append((i, " ".join(words)))
        for place in rng.choice(size, size // 5, replace=False):
            words[place] = "changed"
        docs.append((i, f"{prose(i, 40)} {' '.join(words)} {prose(i + 100, 40)}", ""))
    found = find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, i) for i in range(60)]


def test_short_items_and_scripts_without_blanks_are_found(spark):
    # made up for the test
    items = [(1, "Yes"), (2, "capital of France?"), (3, "水は何度で沸騰しますか"), (4, "七つの海"), (5, "one two three four five six seven")]
    docs = [
        (1, "the CAPITAL of france is", ""),
        (2, "the capital of all France", ""),
        (3, "問題：水は何度で沸騰しましたか。", ""),
        (4, "彼は七つの海を渡った。yes", ""),
        (5, "彼は七つの山を渡った", ""),
        (6, "one two three four 5 six seven", ""),
        (7, "zero one two three four five six seven eight. one two three four five six seven", ""),
    ]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for block_bytes in (1 << 20, 20):
        found = find_leaks(frame(spark, docs), table, block_bytes=block_bytes).collect()
        assert sorted((row.doc_id, row.item_id, row.edits) for row in found) == [(1, 2, 0), (3, 3, 2), (4, 1, 0), (4, 4, 0), (7, 5, 0)]
