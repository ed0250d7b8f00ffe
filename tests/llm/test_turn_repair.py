"""Repair of conversations against all ways to edit them."""

from __future__ import annotations

import itertools
import random

import pytest

from ridecell.llm.turn_repair import Lattice, audit_turns, cheapest_edits, repair_report, repair_turns

STATES = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, from the last turn to the first; ties by letters."""

    def with_inserts(ways: dict) -> dict:
        for _ in range(4):
            for said in ways:
                cost, letters = ways["a" if said == "u" else "u"]
                ways[said] = min(ways[said], (cost + 2, "I" + letters))
        return ways

    ways = with_inserts({"": (0, ""), "a": (0, ""), "s": (99, ""), "u": (99, "")})
    for code in reversed(codes):
        now = {}
        for said in ways:
            options = [(ways[said][0] + 3, "D" + ways[said][1])]
            if code != "-":
                cut, follows = int(code.isupper()), STATES.get((said, code.lower()))
                if follows:
                    options.append((ways[follows][0] + cut, "K" + ways[follows][1]))
                cost, letters = ways["a" if said == "u" else "u"]
                options.append((cost + 2 + cut, "R" + letters))
            now[said] = min(options)
        ways = with_inserts(now)
    return ways[""]


def test_edits_equal_the_plain_search():
    for size in range(5):
        for codes in itertools.product("suaxUA-", repeat=size):
            assert Lattice("".join(codes)).cheapest() == plain_edits("".join(codes))
    rng = random.Random(4)
    for size in (15, 16, 17, 33, 400):
        codes = "".join(rng.choice("suauauaUA-x") for _ in range(size))
        assert cheapest_edits(codes) == plain_edits(codes)


TURNS = [  # made-up chat turns with faults
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "What is a hexagon?"),
    (1, 2, "assistant", "A shape with six sides."),
    (2, 5, "user", "Hello."),
    (2, 7, "user", "Hello."),
    (2, 8, "assistant", " \t"),
    (2, 9, "assistant", "And so it"),
    (3, None, None, None),
    (3, 4, "User", "Why?"),
    (4, None, "assistant", "Yes!"),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    turns = turns.selectExpr("*", "'clash' AS audit", "'x' AS digest", "0 AS place")
    audits = {row.conv_id: tuple(row)[1:] for row in audit_turns(turns).collect()}
    assert audits == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 2, 7, "KDDK"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 2, "IK"),
    }
    rows = [tuple(row) for row in repair_turns(turns, audit_turns(turns)).orderBy("conv_id", "place").collect()]
    assert rows == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "What is a hexagon?"), (1, 2, "assistant", "A shape with six sides."),
        (2, 0, "user", "Hello."), (2, 1, "assistant", "And so it"),
        (4, 0, "user", ""), (4, 1, "assistant", "Yes!"),
    ]


@pytest.mark.parametrize("copies", [1, 3])
def test_long_and_repeated_conversations(spark, copies):
    rows = [(9, i, "assistant" if i % 2 else "user", f"Line {i}.") for i in range(3000) for _ in range(copies)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    audit = audit_turns(turns).first()
    assert (audit.duplicate, audit.cost) == (3000 * (copies - 1), 9000 * (copies - 1))
    assert repair_turns(turns, audit_turns(turns)).count() == 3000


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    row = repair_report(turns, spark.createDataFrame([(7,)], "conv_id bigint")).first()
    assert tuple(row)[:8] == (7, 0, 0, 0, 0, 0, 0, "")
    assert row.repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair_report(turns, turns).count() == 0
