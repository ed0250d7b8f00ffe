"""Text quality rules: fixed limits first, then a decision list learned from labelled documents.

Statistics and rules are built-in column expressions throughout.  Learning is
sequential covering: a rule grows condition by condition on two thirds of the
labelled documents, is pruned on the rest, and the documents it covers leave
before the next rule is sought.  Each step is one grouped count over the
labelled statistics, whose result is a few hundred rows however many
documents there are.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.work import Workspace, documents
from ridecell.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLANKS = " \t\n\x0b\x0c\r"
_WINDOW = 8
_GOOD_COST = 20  # documents of label 0 that must go for each good one lost

#: what the learned conditions compare, from the statistics of ``with_text_statistics``
FEATURES = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows of eight that occur more than once in the array of word hashes."""
    count = F.size(hashes) - (_WINDOW - 1)
    windows = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(hashes, i, _WINDOW)))

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        same = lambda a, i, j: F.coalesce(F.get(a, j)["x"] == F.get(a, i)["x"], F.lit(False))
        pick = lambda a: F.filter(
            F.transform(a, lambda w, i: F.when(same(a, i, i - 1) | same(a, i, i + 1), w["i"])), lambda i: i.isNotNull()
        )
        starts = _let(placed, lambda a: F.array_sort(pick(a)))
        gaps = lambda s: F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(_WINDOW)), F.lit(_WINDOW)))
        return _let(starts, lambda s: F.aggregate(gaps(s), F.lit(0), lambda total, n: total + n))

    repeats = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(count > 1, repeats).otherwise(0).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text; a null text counts as empty.

    n_words, word_chars (code points), n_symbols, n_exclamations, n_capitals
    (A to Z), n_dup_lines (lines with a word that equal an earlier line), and
    n_repeat_words (words in windows of eight that occur twice or more).
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = _without(text, _BLANKS)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, _BLANKS)) > 0)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    counts = _let(
        hashes, lambda h: F.struct(F.size(h).cast("long").alias("n_words"), _repeated_words(h).alias("n_repeat_words"))
    )
    plain = _let(
        solid,
        lambda s: F.struct(
            F.length(s).cast("long").alias("word_chars"),
            (F.length(s) - F.length(_without(s, SYMBOLS))).cast("long").alias("n_symbols"),
            (F.length(s) - F.length(_without(s, "!"))).cast("long").alias("n_exclamations"),
            (F.length(s) - F.length(_without(s, CAPITALS))).cast("long").alias("n_capitals"),
        ),
    )
    repeated_lines = _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    names = ["word_chars", "n_symbols", "n_exclamations", "n_capitals"]
    return (
        docs.withColumns({"_counts": counts, "_plain": plain, "n_dup_lines": repeated_lines})
        .withColumns({name: F.col("_plain")[name] for name in names})
        .withColumns({name: F.col("_counts")[name] for name in ("n_words", "n_repeat_words")})
        .drop("_counts", "_plain")
    )


def base_failed(least_words: int = 20, most_repeated: int = 30) -> Column:
    """Fixed limits: too few words, or too large a percentage of repeated ones."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """One threshold: the feature is at least (or below) the value."""

    feature: str
    at_least: bool
    value: float

    def column(self) -> Column:
        feature = F.expr(FEATURES[self.feature])
        return feature >= self.value if self.at_least else feature < self.value


def conjunction(conditions: list[Condition]) -> Column:
    return reduce(operator.and_, (c.column() for c in conditions))


def decision(rules: list[list[Condition]]) -> Column:
    """True where the first rules that match, in order, reject nothing (no rules: always)."""
    if not rules:
        return F.lit(True)
    chain = F.when(conjunction(rules[0]), False)
    for rule in rules[1:]:
        chain = chain.when(conjunction(rule), False)
    return chain.otherwise(True)


def learn_rules(
    labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, cuts: int = 24, least_precision: float = 0.97, least_share: float = 0.02
) -> list[list[Condition]]:
    """Ordered rules that recognise documents labelled 0 in column ``quality``.

    ``labelled`` has doc_id, quality and the text statistics; rows without a
    label don't count.  A rule is kept only while ``least_precision`` of what
    it newly covers, in the part held back for pruning, is labelled 0.  No
    labels, or labels of one kind, give no rules.
    """
    rows = labelled.where(F.col("quality").isin(0, 1)).withColumn("pruning", F.crc32(F.col("doc_id").cast("string")) % 3 == 0)
    share = [i / cuts for i in range(cuts + 1)]
    held_back = F.count_if("pruning").alias("held_back")
    bounds = rows.groupBy("quality").agg(held_back, *(F.percentile_approx(F.expr(x), share, 1000).alias(name) for name, x in FEATURES.items()))
    found = [row.asDict() for row in bounds.collect()]
    if len(found) < 2:
        return []
    edges = {name: sorted({value for row in found for value in row[name]}) for name in FEATURES}
    least = max(1, least_share * min(found, key=lambda row: row["quality"])["held_back"])
    rules: list[list[Condition]] = []
    while len(rules) < most_rules:
        rest = rows.where(decision(rules))
        rule: list[Condition] = []
        while len(rule) < most_conditions:
            part = rest.where(~F.col("pruning"))
            best, pure = _best_condition(part.where(conjunction(rule)) if rule else part, edges)
            if best is None:
                break
            rule.append(best)
            if pure:
                break
        rule = _pruned(rest.where("pruning"), rule, least_precision, least)
        if not rule:
            break
        rules.append(rule)
    return rules


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[Condition | None, bool]:
    """The condition that rejects the most label 0 at little cost, else that of the largest information gain.

    Also tells whether it covers label 0 alone.
    """

    def binned(name: str, values: list[float]) -> Column:
        reached = F.filter(F.lit(values), lambda value: value <= F.expr(FEATURES[name]))
        return F.struct(F.lit(name).alias("feature"), F.size(reached).alias("bin"))

    bins = [binned(name, values) for name, values in edges.items()]
    counts = rows.select("quality", F.explode(F.array(*bins)).alias("at")).groupBy("at.feature", "at.bin")
    table: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in edges}
    for row in counts.agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good")).collect():
        table[row.feature][row.bin] = row.bad, row.good
    options = []
    for name, values in edges.items():
        bad, good = (sum(x[i] for x in table[name].values()) for i in (0, 1))
        low_bad = low_good = 0
        for i, value in enumerate(values):
            low = table[name].get(i, (0, 0))
            low_bad, low_good = low_bad + low[0], low_good + low[1]
            for at_least, b, g in ((True, bad - low_bad, good - low_good), (False, low_bad, low_good)):
                if b and b + g < bad + good:
                    worth = max(0, b - _GOOD_COST * g), _gain(b, g, bad, good)
                    options.append((worth, g == 0, Condition(name, at_least, value)))
    worth, pure, condition = max(options, key=lambda x: (x[0], x[1], x[2].feature), default=((0, 0), False, None))
    return (condition, pure) if max(worth) > 0 else (None, False)


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _pruned(held_back: DataFrame, rule: list[Condition], least_precision: float, least: float) -> list[Condition]:
    """The leading conditions that do best on rows held back, or none if they reject too many good documents."""
    if not rule:
        return []
    sums = []
    for n in range(1, len(rule) + 1):
        sums += [F.count_if(conjunction(rule[:n]) & (F.col("quality") == label)).alias(f"l{label}_{n}") for label in (0, 1)]
    row = held_back.agg(*sums).first()
    worth = lambda n: (row[f"l0_{n}"] - row[f"l1_{n}"]) / max(1, row[f"l0_{n}"] + row[f"l1_{n}"])
    n = max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))
    bad, good = row[f"l0_{n}"], row[f"l1_{n}"]
    return rule[:n] if bad >= least and bad >= least_precision * (bad + good) else []


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics, base_failed and kept of every document (doc_id, text).

    Rules are learned from the documents that ``labels`` (doc_id, quality) covers.
    """
    work = Workspace(docs.sparkSession, "quality-rules")
    stats = work.save(with_text_statistics(docs.select("doc_id", "text")).drop("text"), "statistics")
    rules = learn_rules(work.save(stats.join(labels.select("doc_id", "quality"), "doc_id"), "labelled"))
    return stats.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & decision(rules))


def rejected_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id of the documents that are not kept."""
    return judged(docs, labels).where("NOT kept").select("doc_id").distinct()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labelled ones."""
    verdict = judged(documents(spark, folder), read_table(spark, folder, "labels"))
    names = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdict.select("doc_id", "n_words", *names, "base_failed", "kept", "n_exclamations", "n_capitals")
