"""Quality rules and votes on labelled texts, and web archives read back."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from ridecell.llm.capture_index import find_captures, read_records, write_archives, write_index
from ridecell.llm.quality_rules import judged, with_text_statistics
from ridecell.llm.semantic_vote import fit_voters, held_out, vote
from tests.llm.rows import frame, made_documents, prose


def labelled(spark, count=600):
    """Made-up texts: a third is junk with a symbol after every word."""
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "## "), "") for i in range(count)]
    return frame(spark, rows), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(count)], "doc_id bigint, quality int")


def test_statistics_equal_brute_force(spark):
    found = {row.doc_id: row for row in with_text_statistics(frame(spark)).collect()}
    for doc_id, text, _ in made_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again)), doc_id
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_rules_learn_junk_and_keep_the_rest(spark):
    docs, labels = labelled(spark)
    verdict = judged(docs, labels.where("doc_id < 400")).join(labels, "doc_id").where("doc_id >= 400")
    assert verdict.where(F.col("kept") != (F.col("quality") == 1)).count() == 0
    assert judged(docs, labels.limit(0)).where("kept").count() == 600


def test_votes_on_held_out_texts(spark):
    docs, labels = labelled(spark)
    known = labels.where(~held_out(F.col("doc_id"))).withColumnRenamed("quality", "label")
    voters = fit_voters(docs.select("doc_id", "text").join(known, "doc_id"))
    scores = vote(docs, voters).join(labels.where(held_out(F.col("doc_id"))), "doc_id")
    assert scores.where((F.col("score") >= 0.7) != (F.col("quality") == 1)).count() == 0
    odd = [row.score for row in vote(frame(spark), voters).collect()]
    assert len(odd) == len(made_documents()) and all(0 <= score <= 1 for score in odd)
    assert fit_voters(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label"))) is None


def test_archived_pages_are_found_by_url(spark, tmp_path):
    pages = [(doc_id, f"http://www.site{doc_id % 4}.example.org/p?i={doc_id % 9}#top", text) for doc_id, text, _ in made_documents()]
    pages += [(900, None, "x"), (901, "not a url", "x\r\n\r\nWARC/1.1"), (902, "http://site1.example.org/p?i=1", "last")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives, index = f"{tmp_path}/archives", f"{tmp_path}/index"
    files = write_index(write_archives(table, archives), index)
    found = {row.page_id: row for row in read_records(find_captures(table, index, files), archives).collect()}
    assert found.keys() == {page_id for page_id, _, _ in pages}
    first: dict[str, int] = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        html = html or ""
        copy_of = first.setdefault(html, page_id)
        assert found[page_id].refers_to == (None if copy_of == page_id else copy_of)
        assert found[copy_of].payload == html.encode()
        assert found[page_id].payload_bytes == len(html.encode())
    one = find_captures(spark.createDataFrame([("https://site1.example.org/p?i=1",), ("http://none.org",)], "url string"), index, files)
    assert {row.page_id for row in one.collect()} == {p for p, url, _ in pages if url and re.search(r"site1\.\S*i=1(#|$)", url)}
