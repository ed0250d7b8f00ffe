"""Repeated text and shared passages against brute force over every window."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ridecell.llm.repeated_text import remove_repeated_text
from ridecell.llm.shared_passages import remove_shared_passages
from ridecell.llm.suffix_order import sorted_windows
from ridecell.llm.words import window_hashes
from tests.llm.rows import frame, made_documents


def _covered(size, starts, length):
    return {i for start in starts for i in range(start, min(size, start + length))}


def test_windows_are_sorted_and_ties_marked():
    rng = np.random.default_rng(0)
    for shallow in (8, 16):
        windows = rng.integers(0, 2, (300, 24)).astype(np.uint8)
        windows[:, :18] = windows[rng.integers(0, 4, 300), :18]
        order, fresh = sorted_windows(windows, shallow)
        found = [row.tobytes() for row in windows[order]]
        assert found == sorted(found)
        assert fresh.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def test_repeated_text_equals_brute_force(spark):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in made_documents()]
    least: dict[bytes, int] = {}
    for doc_id, text in texts:
        for i in range(len(text) - 49):
            least.setdefault(text[i : i + 50], doc_id)
    found = {row.doc_id: row for row in remove_repeated_text(frame(spark)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        gone = _covered(len(text), [i for i in range(len(text) - 49) if least[text[i : i + 50]] < doc_id], 50)
        assert bytes(found[doc_id].kept) == bytes(b for i, b in enumerate(text) if i not in gone), doc_id
        assert sum(span.stop - span.start for span in found[doc_id].spans) == len(gone)


def test_shared_passages_equal_brute_force(spark):
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text, _ in made_documents()}
    seen = Counter(tuple(own[i : i + 35]) for own in words.values() for i in range(len(own) - 34))
    found = {row.doc_id: row for row in remove_shared_passages(frame(spark)).collect()}
    texts = {doc_id: text for doc_id, text, _ in made_documents()}
    assert found.keys() == words.keys()
    for doc_id, own in words.items():
        gone = _covered(len(own), [i for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1], 35)
        kept = re.findall(r"[^\x20\x09-\x0D]+", found[doc_id].text or "")
        assert kept == [word for i, word in enumerate(own) if i not in gone], doc_id
        assert found[doc_id].n_removed == len(gone)
        assert gone or found[doc_id].text == texts[doc_id]
        assert found[doc_id].shard == "clash"


def test_windows_that_differ_in_order_have_different_hashes():
    for width in range(2, 65):
        values = np.arange(width, dtype=np.uint32)
        rows = np.array([values, *(np.roll(values, i) for i in range(1, width)), *(_swapped(values, i) for i in range(width - 1))])
        distinct = len(np.unique(rows, axis=0))
        assert len(np.unique(window_hashes(rows, width))) == distinct, width


def _swapped(values, i):
    out = values.copy()
    out[[i, i + 1]] = out[[i + 1, i]]
    return out


def test_passages_that_start_with_two_words_in_another_order_are_no_copies(spark):
    words = [f"word{i}" for i in range(35)]
    texts = [" ".join(words), " ".join([words[1], words[0], *words[2:]])]
    found = remove_shared_passages(frame(spark, [(i, text, "x") for i, text in enumerate(texts)])).collect()
    assert sorted((row.doc_id, row.text, row.n_removed) for row in found) == [(0, texts[0], 0), (1, texts[1], 0)]


def test_empty_tables(spark):
    assert remove_repeated_text(frame(spark, [])).count() == 0
    assert remove_shared_passages(frame(spark, [])).count() == 0
