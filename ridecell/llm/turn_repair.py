"""Conversations whose turns don't alternate, with the cheapest edits that repair them.

A good conversation is empty, or has turns of user and assistant in alternation,
perhaps after one system turn.  Every turn is kept, given another role or
deleted, and empty turns may be inserted.  The ways to do so form a lattice of
places and roles, and each edit has a whole-number cost.

The cheapest way is found by an auction: a path grows along the cheapest edit
as long as the place it has reached is worth its price; otherwise that price
rises and the path gives the place up.  Prices never exceed the true remaining
cost, and equal it where a path has got through.  So an edit lies on a cheapest
way exactly when it costs the difference of two such prices.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecell.llm.work import Workspace

DELETE, INSERT, KEEP, RENAME = "DIKR"
_BLANKS = " \t\n\x0b\x0c\r"
# what was said last: nothing, system, user or assistant
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {
    (_NOTHING, "s"): _SYSTEM,
    (_NOTHING, "u"): _USER,
    (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT,
    (_ASSISTANT, "u"): _USER,
}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_ALTERNATE = {"su", "ua", "au"}
#: turns priced together; prices behind them are final by then, which keeps long conversations linear
_STRETCH = 16
_SHORT = 64


def _needed(state: int) -> int:
    """The speaker an inserted or renamed turn must have."""
    return _ASSISTANT if state == _USER else _USER


class Lattice:
    """Edits of one conversation, given as a code for each turn.

    A code is the role's initial, in upper case if the text breaks off, or
    ``-`` for a turn that must go.
    """

    def __init__(self, codes: str) -> None:
        self.codes = codes
        self.size = len(codes)
        self.prices = array("q", bytes(32 * (self.size + 2)))
        self.final = self.size + 1  # the end, which costs nothing
        for low in [self.size, *range((self.size - 1) // _STRETCH * _STRETCH, -1, -_STRETCH)]:
            least = min(self.prices[4 * self.final : 4 * self.final + 4])
            for place in range(4 * low, 4 * self.final):
                self.prices[place] = least
            for state in range(4):
                self._settle(low, state)
            self.final = low

    def _edits(self, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, cost, next row, next state) of each edit at a place, in the order of their letters."""
        if row == self.size:
            yield INSERT, 2, row, _needed(state)
            if state in (_NOTHING, _ASSISTANT):
                yield "", 0, row + 1, _NOTHING
            return
        code = self.codes[row]
        yield DELETE, 3, row + 1, state
        yield INSERT, 2, row, _needed(state)
        if code != "-":
            cut = int(code.isupper())
            if (state, code.lower()) in _FOLLOWS:
                yield KEEP, cut, row + 1, _FOLLOWS[state, code.lower()]
            yield RENAME, 2 + cut, row + 1, _needed(state)

    def _settle(self, row: int, state: int, final: int | None = None) -> int:
        """Run the auction from one place until its path reaches rows with final prices; returns its price."""
        final = self.final if final is None else final
        prices, path = self.prices, [(row, state)]
        while path[-1][0] < final:
            here, there = path[-1]
            worth, *target = min((cost + prices[4 * r + s], r, s) for _, cost, r, s in self._edits(here, there))
            if prices[4 * here + there] < worth:
                prices[4 * here + there] = worth
                if len(path) > 1:
                    path.pop()
            else:
                path.append(tuple(target))
        return prices[4 * row + state]

    def cheapest(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits; of several ways, the first in the order of letters."""
        row, state, letters = 0, _NOTHING, []
        while row <= self.size:
            final = self.size + 1 if row == self.size else min(self.size, row // _STRETCH * _STRETCH + _STRETCH)
            price = self.prices[4 * row + state]
            for letter, cost, r, s in self._edits(row, state):
                # a place no path went through may still be priced too low
                if price == cost + (self._settle(r, s, final) if r < final else self.prices[4 * r + s]):
                    letters.append(letter)
                    row, state = r, s
                    break
        return self.prices[_NOTHING], "".join(letters)


@lru_cache(maxsize=1 << 16)
def _known_edits(codes: str) -> tuple[int, str]:
    return Lattice(codes).cheapest()


def cheapest_edits(codes: str) -> tuple[int, str]:
    """``Lattice(codes).cheapest()``; short conversations repeat a few patterns, which are worked out once."""
    return _known_edits(codes) if len(codes) <= _SHORT else Lattice(codes).cheapest()


@dataclass
class _Tally:
    """What is known of a conversation while its turns pass by: a letter for each turn, and counts."""

    conv_id: int
    codes: list[str] = field(default_factory=list)
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    first: int | None = None
    last: int | None = None
    different: int = 0
    illegal: int = 0
    initial: str | None = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.different = turn, self.different + 1
        if self.initial is not None and self.initial + initial not in _ALTERNATE:
            self.illegal += 1
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        kept = initial if initial in ("s", "u", "a") else "x"
        self.codes.append("-" if fault in ("blank", "duplicate") else kept.upper() if fault else kept)

    def row(self) -> dict:
        cost, letters = cheapest_edits("".join(self.codes))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": letters}


_AUDIT = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
)
_AUDIT_SQL = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _said(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text (one space for null), and a digest of both that orders and compares turns."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    return filled.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def audit_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    gaps: turn numbers missing between the first and the last.  blank, duplicate,
    truncated: turns without a character other than white space, with role and
    text of an earlier one, and without a final ``.``, ``!`` or ``?``; each turn
    counts for the first that holds.  illegal: neighbours whose roles don't
    follow one another.  cost and audit: the cheapest edits, as a sum and as letters.

    Deleting costs 3 and must happen to blank and duplicate turns; renaming and
    inserting cost 2; a truncated turn that stays costs 1.  Null roles and texts
    count as one space, null turns come first, and turns of equal number are taken
    by role and then by a digest of the text.  Texts aren't read here; a long
    conversation passes through its task and leaves a letter for each turn.
    """
    said = _said(turns)
    solid = F.rtrim("text", F.lit(_BLANKS))
    light = said.select(
        "conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"),
        F.when(solid == "", "blank").when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    ).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    judged = light.withColumn("again", again).withColumn(
        "fault", F.when(F.col("again") & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    )

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if tally is None or tally.conv_id != conv_id:
                    done += [tally.row()] if tally else []
                    tally = _Tally(conv_id)
                tally.add(turn, initial, fault)
            yield pa.RecordBatch.from_pylist(done, _AUDIT)
        if tally:
            yield pa.RecordBatch.from_pylist([tally.row()], _AUDIT)

    ordered = judged.sortWithinPartitions("conv_id", *_in_order()).select("conv_id", "turn", "initial", "fault")
    return ordered.mapInArrow(audit, _AUDIT_SQL)


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audits``: conv_id, place (from 0), role and text.

    Each conversation's rows come out together and in order.  Inserted turns
    have empty texts.  Conversations without a turn left have no row.
    """
    said = _said(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", "audit")
    both = said.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, at, place, state = "", 0, 0, _NOTHING
        for batch in batches:
            out = []
            for conv_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if audit is not None:
                    letters, at, place, state = audit, 0, 0, _NOTHING
                else:
                    letter, at = letters[at], at + 1
                    if letter != DELETE:
                        state = _needed(state) if letter == RENAME else _FOLLOWS[state, role[:1]]
                        out.append((conv_id, place, _ROLES[state] if letter == RENAME else role, text))
                        place += 1
                while at < len(letters) and letters[at] == INSERT:
                    state = _needed(state)
                    out.append((conv_id, place, _ROLES[state], ""))
                    at, place = at + 1, place + 1
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["conv_id", "place", "role", "text"])

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repair, "conv_id bigint, place bigint, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of its lines ``role:text``, read as ``repair_turns`` gives them out."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for batch in batches:
            ids, sums = [], []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if total:
                        ids.append(last)
                        sums.append(total.hexdigest())
                    last, total = conv_id, hashlib.sha256()
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])
        if total:
            yield pa.record_batch([pa.array([last], pa.int64()), pa.array([total.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conv_id of ``conversations``, and a digest of its repaired turns.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    work = Workspace(turns.sparkSession, "turn-repair")
    audits = work.save(audit_turns(turns), "audits")
    digests = _digests(repair_turns(turns, audits))
    every = conversations.select("conv_id").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    zeros = {name: 0 for name in _AUDIT.names[1:-1]}
    return every.fillna(zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
