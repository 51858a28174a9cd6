"""Benchmark questions in documents, also when their numbers, names or units were changed.

Numbers, quantities with a unit and names become typed placeholders. Templates of the
questions and of the documents meet on hashes of word windows; where they meet, the
documents' words are compared with the whole question, and the values in the
placeholders must stand for those of the question one to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 6
#: Typed marks that stand before a value: a name, a number, a number with a unit.
NAME, NUMBER, QUANTITY = "\u0001", "\u0002", "\u0003"
UNITS = "|".join([
    "(?:kilo|centi|milli|micro|nano)?met(?:er|re)s?|[kcmn]?m|miles?|mi|yards?|yd|inch(?:es)?|foot|feet|ft|acres?|hectares?|ha",
    "(?:kilo|milli|micro)?gram(?:me)?s?|[km]?g|kilos?|pounds?|lbs?|ounces?|oz|tons?|tonnes?|(?:centi|milli)?lit(?:er|re)s?|[cm]?l|gallons?|pints?|cups?",
    "hours?|hrs?|h|minutes?|mins?|(?:milli)?seconds?|secs?|ms|s|days?|weeks?|months?|years?|decades?|kmh|kph|mph",
    "dollars?|euros?|pounds?|cents?|usd|eur|percent|degrees?|(?:kilo|mega)?watts?|k?w|kwh|volts?|v|amperes?|amps?|(?:kilo|mega)?hertz|[kmg]?hz",
    "(?:kilo)?joules?|k?j|(?:kilo)?calories?|k?cal|newtons?|pascals?|(?:kilo|mega|giga|tera)?bytes?|[kmgt]b",
])
#: By how many words, added or missing, parts of a question may lie apart.
SHIFTS = (1, -1, 2, -2, 3, -3, 4, -4)


def marked_text(text: Column) -> Column:
    """Lower-case text in which every value has a typed mark before it.

    A name is a run of capitalised words after a lower-case one; it becomes one word. `3.5`, `1,000` and `12:30` are one number each.
    The patterns test the rare character first and look back only there.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), "[\u0001-\u0003]", " ")
    text = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=\p{Ll},? )", NAME)
    text = F.lower(F.regexp_replace(text, rf" {NAME}(?<={NAME}[\p{{L}}\p{{M}}]{{1,40}} {NAME})", ""))
    text = F.regexp_replace(text, r"[.,:](?<=\d.)(?=\d)", "")
    text = F.regexp_replace(text, rf"(?=\d)(?<!\d)(\d+) ?({UNITS})(?![\p{{L}}\d])", f" {QUANTITY}$1$2 ")
    return F.regexp_replace(text, rf"(?=\d)(?<![\d{QUANTITY}])", f" {NUMBER}")


def words_of(text: Column) -> Column:
    """Words of a marked text; values keep their marks."""
    return F.array_remove(F.split(text, "[^\\p{L}\\p{M}\\p{N}\u0001-\u0003]+"), "")


def template_text(marked: Column) -> Column:
    """A marked text without the values after the marks."""
    return F.regexp_replace(marked, "([\u0001-\u0003])[\\p{L}\\p{M}\\p{N}]+", "$1")


def _template_word(word: Column) -> Column:
    return F.when(word < "\u0004", F.substring(word, 1, 1)).otherwise(word)


def leaked_questions(
    documents: DataFrame,
    questions: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    question_key: str = "item_id",
    question_text: str = "text",
    share: float = 0.75,
) -> DataFrame:
    """The questions that stand in each document.

    Returns a row per document and question found: both keys, `place` (the word of the
    document where the question begins, from 0; a value is one word), `matched` (share of the
    question's template words that agree there, at least `share`) and `reworded` (some value was changed). Of
    several places the best and then the first counts. After a word that was added or left out,
    words also agree a few places further on or back, if a neighbour does so too. Documents are cut into adjoining
    windows and questions into overlapping ones, so that every run of 11 equal words is found;
    shorter questions, and null or empty texts, are never reported.
    """
    asked = questions.select(F.col(question_key).alias("question"), marked_text(F.col(question_text)).alias("marked"))
    asked = asked.select("question", words_of(F.col("marked")).alias("asked"), words_of(template_text(F.col("marked"))).alias("words"))
    asked = asked.where(F.size("words") >= 2 * WINDOW - 1).distinct()
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW), lambda at: F.xxhash64(F.slice("words", at + 1, WINDOW))
    )
    windows = asked.select("question", F.posexplode(windows).alias("at", "window"))

    read = documents.select(F.col(key).alias("document"), F.col(text).alias("body"))
    cut = read.select("document", words_of(template_text(marked_text(F.col("body")))).alias("words"))
    cut = cut.where(F.size("words") >= WINDOW)
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("words") / WINDOW).cast("int") - 1),
        lambda block: F.xxhash64(F.slice("words", block * WINDOW + 1, WINDOW)),
    )
    blocks = cut.select("document", F.posexplode(blocks).alias("block", "window"))
    met = blocks.join(windows, "window").select("document", "question", (F.col("block") * WINDOW - F.col("at")).alias("place"))
    met = met.distinct().join(asked.select("question", "asked"), "question")
    met = met.groupBy("document").agg(F.collect_set(F.struct("question", "place", "asked")).alias("met"))

    compared = read.join(met, "document").select("document", words_of(marked_text(F.col("body"))).alias("words"), "met")
    compared = compared.select("document", "words", F.explode("met").alias("m")).select("document", "words", "m.*")
    compared = compared.withColumn("read", F.transform("words", _template_word)).withColumn("sought", F.transform("asked", _template_word))

    def agrees(at: Column, shift: int) -> Column:
        return F.get("sought", at) == F.get("read", at + F.col("place") + shift)

    def shift_of(at: Column) -> Column:
        beside = [F.when(agrees(at, by) & (agrees(at - 1, by) | agrees(at + 1, by)), by) for by in (0, *SHIFTS)]
        return F.coalesce(*beside, F.when(agrees(at, 0), 0))

    shifts = F.transform("asked", lambda _, at: F.struct(at.alias("at"), (at + F.col("place") + shift_of(at)).alias("to")))
    compared = compared.withColumn("shifts", F.filter(shifts, lambda one: one["to"].isNotNull()))
    pairs = F.transform("shifts", lambda one: F.struct(F.get("asked", one["at"]).alias("asked"), F.get("words", one["to"]).alias("found")))
    begin = F.get("shifts", F.lit(0))
    compared = compared.select(
        "document", "question", (begin["to"] - begin["at"]).alias("place"), F.size("asked").alias("size"), pairs.alias("pairs")
    )
    compared = compared.withColumn("values", F.array_distinct(F.filter("pairs", lambda pair: pair["asked"] < "\u0004")))
    one_to_one = (F.size("values") == F.size(F.array_distinct("values.asked"))) & (
        F.size("values") == F.size(F.array_distinct("values.found"))
    )
    matched = F.size("pairs") / F.col("size")
    reworded = F.exists("values", lambda pair: pair["asked"] != pair["found"])
    best = F.max(F.struct(matched.alias("matched"), (-F.col("place")).alias("before"), reworded.alias("reworded"))).alias("best")
    found = compared.where(one_to_one & (matched >= share)).groupBy("document", "question").agg(best)
    return found.select(
        F.col("document").alias(key),
        F.col("question").alias(question_key),
        (-F.col("best.before")).alias("place"),
        "best.matched",
        "best.reworded",
    )


def document_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    return leaked_questions(documents, spark.read.parquet(f"{source}/benchmark.parquet"))
