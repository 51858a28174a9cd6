"""Licence notices in texts, exact or with a few edits.

A notice with up to k edits contains at least one of its k + 1 parts unchanged. Those
parts are searched exactly, and only around them the regex library looks for the whole
notice with at most k errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.words import utf8, words_of

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices that are also found with typing or scanning errors, in lower case without punctuation.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "licensed under a creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
}
LETTERS_PER_EDIT = 10


class Notice:
    """One notice, its exact parts with their places, and its pattern with bounded errors."""

    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.edits = len(text) // LETTERS_PER_EDIT
        bounds = [len(text) * part // (self.edits + 1) for part in range(self.edits + 2)]
        self.parts = [(self.text[a:b], a) for a, b in zip(bounds, bounds[1:], strict=False)]
        self.pattern = regex.compile(rb"(?:%s){e<=%d}" % (regex.escape(self.text), self.edits), regex.BESTMATCH)

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and edits of every place of the notice, which don't overlap."""
        near = set()
        for part, place in self.parts:
            at = text.find(part)
            while at >= 0:
                near.add(max(0, at - place - self.edits))
                at = text.find(part, at + 1)
        found: list[tuple[int, int, int]] = []
        for start in sorted(near):
            start = max(start, found[-1][1] if found else 0)
            match = self.pattern.search(text, start, start + len(self.text) + 3 * self.edits)
            if match:
                found.append((match.start(), match.end(), sum(match.fuzzy_counts)))
        return found


def phrase_places(text: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words, from 0, at which the phrase begins in a text of words joined by blanks."""
    padded, sought = b" %s " % text, b" %s " % phrase
    places, word, last = [], 0, 0
    at = padded.find(sought)
    while at >= 0:
        word += padded.count(b" ", last, at)
        last = at
        places.append(word)
        at = padded.find(sought, at + 1)
    return places


_RESULT = (
    "words long, phrases array<struct<label:string,word:long>>, "
    "notices array<struct<label:string,word:long,edits:int,likeness:double,found:string>>"
)


def licenses_in(text: Column, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> Column:
    """For each whole text its number of words, the places of all phrases, and all notices found.

    `phrases` and `notices` map words in lower case, joined by single blanks, to the label of their licence.
    A notice comes with the word it begins in, its edits, its likeness (1 without edits) and
    the words found. Null and empty texts have no words and no places.
    """

    @F.arrow_udf(_RESULT)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sought = [Notice(*one) for one in notices.items()]
        for texts in columns:
            rows = []
            for body in utf8(texts):
                words = words_of(body)
                joined = b" ".join(words)
                named = [
                    {"label": label, "word": word}
                    for phrase, label in phrases.items()
                    for word in phrase_places(joined, phrase.encode())
                ]
                found = [
                    {
                        "label": notice.label,
                        "word": joined.count(b" ", 0, start + 1),
                        "edits": edits,
                        "likeness": 1 - edits / len(notice.text),
                        "found": joined[start:end].decode(errors="replace"),
                    }
                    for notice in sought
                    for start, end, edits in notice.spans(joined)
                ]
                rows.append({"words": len(words), "phrases": named, "notices": found})
            yield pa.array(rows, _ARROW)

    return scan(text)


_ARROW = pa.struct(
    [
        ("words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        (
            "notices",
            pa.list_(
                pa.struct(
                    [
                        ("label", pa.string()),
                        ("word", pa.int64()),
                        ("edits", pa.int32()),
                        ("likeness", pa.float64()),
                        ("found", pa.string()),
                    ]
                )
            ),
        ),
    ]
)


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The licences that every document names or gives notice of."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    found = documents.select("doc_id", licenses_in(F.col("text")).alias("found")).select("doc_id", "found.*")
    named = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "notices.label"))
    likeness = F.greatest(F.array_max("notices.likeness"), F.when(F.size("phrases") > 0, 1.0), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        likeness.alias("score"),
        "notices",
    )
