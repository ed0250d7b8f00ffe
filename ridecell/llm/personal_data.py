"""Personal data in texts: identifiers found by their form, and words that give an identifier away.

Removing an address isn't enough where a name beside it still tells whose it
was.  How much a word tells of an identifier is read from the corpus: the
pointwise mutual information of the two, set against all the information that
the identifier holds.  What is missing between them, log2 of (documents with the
word / documents with the word near the identifier), are the bits still needed to
guess the identifier from the word.  Words that leave too few are treated as
personal data wherever they occur.

All work is done by column expressions; offsets are counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.work import Workspace, documents

#: identifiers by their form.  Possessive runs, which start where nothing of their
#: kind stands before them, find the same as plain ones but never go back over a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: order of spans that start together; the last two are words that give identifiers away
KINDS = [*PATTERNS, "revealing", "hinting"]
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MARK, _OTHER = "\x01", "\x02"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
_NEAR = 60


def _holds(kind: str, found: Column) -> Column:
    """Whether a match has the numbers that its kind allows."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: Column | str, kind: str) -> Column:
    """Spans of a pattern's matches in ``text``, from the lengths of what lies between and in them."""
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}"), _MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(_SPANS).alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(seen["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part.alias("value"))
        spans = F.when(seen["inside"] & _holds(kind, part), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"), spans.alias("spans"))

    return F.aggregate(parts, start, step, lambda seen: seen["spans"])


def identifiers(text: Column) -> Column:
    """Spans (start, kind, end, value) of all identifiers in a text, in order; kinds may overlap."""
    none = F.array().cast(_SPANS)
    signs = {"email": text.contains("@"), "phone": text.contains("+")}
    found = [F.when(signs.get(kind, text.rlike("[0-9]")), _matches(text, pattern, kind)).otherwise(none) for kind, pattern in PATTERNS.items()]
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, r"\P{L}+"), lambda word: word != ""))


def revealing_words(docs: DataFrame, work: Workspace, support: int = 3, bits: float = 1.0) -> DataFrame:
    """(doc_id, word, bits) of words in any document that tell of an identifier in the corpus.

    ``bits`` is what remains unknown of the identifier that the word tells most of.
    A pair counts only if the two stand near each other in ``support`` different
    surroundings, so the copies of one text prove nothing.
    """
    text = F.coalesce("text", F.lit(""))
    spans = docs.select("doc_id", text.alias("text"), F.explode(identifiers(text)).alias("span"))
    low = F.greatest(F.col("span.start") - _NEAR, F.lit(0))
    # words cut by the border of the stretch are left out
    before = F.regexp_replace(F.substring("text", low + 1, F.col("span.start") - low), F.when(low > 0, r"^\S+").otherwise("^$"), "")
    after = F.regexp_replace(F.substring("text", F.col("span.end") + 1, F.lit(_NEAR)), F.when(F.length("text") > F.col("span.end") + _NEAR, r"\S+$").otherwise("^$"), "")
    around = F.concat(before, F.lit("\n"), after)
    near = spans.select("doc_id", F.col("span.value").alias("value"), F.xxhash64(around).alias("around"), F.explode(_words(around)).alias("word"))
    near = work.save(near, "near")
    counts = near.groupBy("value", "word").agg(F.count_distinct("around").alias("places"), F.count_distinct("doc_id").alias("together"))
    pairs = counts.where(F.col("places") >= support)
    # words near many identifiers can't tell of one, wherever else they occur
    least = near.groupBy("word").agg(F.count_distinct("doc_id").alias("least"))
    known = pairs.groupBy("word").agg(F.max("together").alias("together")).join(least, "word")
    known = work.save(known.where(F.log2(F.col("least") / F.col("together")) <= bits).drop("least"), "words")
    # a saved table has a known size, so Spark sends it to the texts only while it is small
    holders = work.save(docs.select("doc_id", F.explode(_words(text)).alias("word")).join(known, "word"), "holders")
    left = F.log2(F.count("*") / F.first("together")).alias("bits")
    told = holders.groupBy("word").agg(left).where(F.col("bits") <= bits)
    return holders.select("doc_id", "word").join(told, "word")


def find_personal_data(docs: DataFrame, support: int = 3, hint_bits: float = 1.0, reveal_bits: float = 0.15) -> DataFrame:
    """doc_id, text and spans of the personal data in every whole text.

    Spans are (start, kind, end, value) in order of start and kind, where kind is a
    place in ``KINDS``.  Identifiers are emails, IP addresses, card numbers with a
    right check digit, and phone numbers.  Words that leave at most ``hint_bits``
    unknown of an identifier are hinting, at most ``reveal_bits`` revealing; see
    ``revealing_words`` for ``support``.  Words inside identifiers aren't listed again.

    A null text counts as empty.  Rows of equal doc_id are each searched.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    text = F.coalesce("text", F.lit(""))
    told = revealing_words(docs, work, support, hint_bits)
    sure = F.col("bits") <= reveal_bits
    listed = told.groupBy("doc_id").agg(
        F.collect_set(F.when(sure, F.col("word"))).alias("revealing"), F.collect_set(F.when(~sure, F.col("word"))).alias("hinting")
    )
    rows = docs.select("doc_id", text.alias("text")).join(work.save(listed, "listed"), "doc_id", "left")
    rows = rows.withColumn("spans", identifiers(F.col("text")))

    def words(kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(kind, "|"), F.lit(r")(?!\p{L})"))
        return F.when(F.size(kind) > 0, _matches(F.col("text"), pattern, kind)).otherwise(F.array().cast(_SPANS))

    free = F.filter(
        F.concat(words("revealing"), words("hinting")),
        lambda word: ~F.exists("spans", lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"])),
    )
    spans = F.when(F.col("revealing").isNotNull(), F.array_sort(F.concat("spans", free))).otherwise(F.col("spans"))
    return rows.select("doc_id", "text", spans.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text without its personal data: revealing words go, the rest is replaced by its kind in brackets."""
    labels = F.array(*(F.lit("" if kind == "revealing" else f"[{kind}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, span: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        gone = F.struct(span["end"].alias("at"), F.concat(seen["out"], kept, F.get(labels, span["kind"])).alias("out"))
        longer = F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["out"].alias("out"))
        return F.when(span["start"] >= seen["at"], gone).otherwise(longer)

    return F.aggregate(spans, start, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers of every document by kind, a digest of where they lie, and all spans of personal data."""
    found = find_personal_data(documents(spark, folder))

    def count(kind: str) -> Column:
        # a second parameter of the function, even one with a default, would get the span's place in the list
        return F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
