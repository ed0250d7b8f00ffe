"""Small documents made up for the tests: copies, near copies, odd and empty texts."""

from __future__ import annotations

import random

WORDS = ["river", "Stone", "under", "a", "the", "of", "light,", "green.", "Über", "été", "niño", "it's", "42", "x#y", "—", "日本"]


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", str(rng.randrange(90))]) for _ in range(count))


def made_documents() -> list[tuple[int, str | None, str]]:
    passage = prose(1, 60)
    near = prose(2, 120).split(" ")
    texts = [prose(i, 40 + 7 * i) for i in range(3, 18)]
    texts += [f"{prose(i, 30)}\n{passage}\t{prose(i + 50, 25)}" for i in range(20, 26)]
    texts += [" ".join(near), " ".join([*near[:50], "changed", *near[51:]]), " ".join([*near[:90], "other", *near[91:]])]
    texts += [texts[0], texts[0], None, None, "", " \n\t ", "word", "a b c", "same line\nsame line\n\nsame line", "tick " * 300]
    texts += ["x" * 5000, "\x00\x1f  odd blank", "▁ kept ▁▁", "<|endoftext|> A. B,", prose(99, 6000), "é É ﬁ ς Σ İ"]
    return [(i * 3 + 1, text, "clash") for i, text in enumerate(texts)]


def frame(spark, rows=None):
    """The rows with further columns whose names operators use for their own."""
    schema = "doc_id bigint, text string, shard string"
    return spark.createDataFrame(made_documents() if rows is None else rows, schema).selectExpr(
        "*", "shard AS bucket", "1 AS n_words", "'k' AS key", "0 AS n_removed", "'c' AS copy"
    )
