"""Personal data against plain patterns, and words that give it away.  All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ridecell.llm.personal_data import KINDS, find_personal_data, personal_data_report, sanitised
from tests.llm.rows import frame, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def allowed(kind, found):
    digits = [int(x) for x in found if x.isascii() and x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        doubled = [x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    spans = [
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if allowed(kind, m.group())
    ]
    return sorted(spans)


ODD = [
    None, "", "a@b.c", "a@b.c_x@d.e", "x@y", "é\U0001f600a.b@mail.example.com, é", "1.2.3.4.5.6.7.8", "256.1.1.1 001.02.3.255", "1.2.3",
    "4539 1488 0343 6467 4539-1488-0343-6467", "79927398713", "0000000000000 12", "+1 (017) 555-7713.", "+12 34", "+1 2 3 4 5 6 7 8 9 +",
    "\x01 a@b.c \x01\x01 1.1.1.1\n+4420 7946 0958", "a@b.c@d.e.f", "1" * 5000, "a" * 60_000 + "@", "a." * 30_000, "a@" + "b." * 20_000 + "c", "7 " * 9000,
]


def test_identifiers_equal_plain_patterns(spark):
    rng = random.Random(5)
    made = ["".join(rng.choice("0123456789..@@ab-+ ()_\n") for _ in range(60)) for _ in range(1500)]
    rows = [(i, text, "x") for i, text in enumerate(ODD + made)]
    found = find_personal_data(frame(spark, rows), support=10**6)
    spans = {row.doc_id: [(x.start, x.kind, x.end) for x in row.spans] for row in found.select("doc_id", "spans").collect()}
    assert spans == {doc_id: plain_spans(text) for doc_id, text, _ in rows}


def test_report_counts_identifiers_by_kind(spark, tmp_path):
    texts = ["1.2.3.4 and 5.6.7.8", "a@b.c, 4539 1488 0343 6467", "+1 (017) 555-7713 x@y.z 10.0.0.1 q@y.z", *ODD]
    frame(spark, [(i, text, "x") for i, text in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data_report(spark, str(tmp_path)).collect():
        kinds = [kind for _, kind, _ in plain_spans(texts[row.doc_id])]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(i) for i in range(4)], row.doc_id


def test_words_that_give_an_identifier_away(spark):
    mail = "q.finch@mail.example.com"
    texts = [f"{prose(i, 30)} Write to Quillfeather {prose(i + 50, 2)} {mail} the river {prose(i, 9)}" for i in range(4)]
    texts += [f"Nobody knows Quillfeather. {prose(9, 20)}", f"Quillfeathers {prose(8, 20)}"]
    texts += [f"Write to the river. {prose(i, 20)}" for i in range(20, 40)]
    copied = f"Halewood 10.0.0.7 {prose(3, 40)}"  # copies are one surrounding
    rows = [(i, text, "x") for i, text in enumerate([*texts, *[copied] * 6])]
    found = find_personal_data(frame(spark, rows)).withColumn("clean", sanitised(F.col("text"), F.col("spans"))).collect()
    words = {row.doc_id: {(KINDS[x.kind], x.value) for x in row.spans if x.kind > 3} for row in found}
    assert all(words[i] == {("hinting", "Quillfeather")} for i in range(5))
    assert not any(words[i] for i in range(5, len(rows)))
    clean = {row.doc_id: row.clean for row in found}
    assert clean[4].startswith("Nobody knows [hinting]. ") and clean[5] == texts[5]
    assert "[email] the river" in clean[0] and "Write to [hinting]" in clean[0]
    assert clean[len(texts)].startswith("Halewood [ip] ")


def test_empty_table(spark):
    assert find_personal_data(frame(spark, [])).count() == 0
