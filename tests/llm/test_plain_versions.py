"""Text operators against plain versions of themselves, and the share of planted cases that they find."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadsight.llm import decontamination, fingerprints, license_scan, near_copies
from roadsight.llm.words import word_hashes
from tests.llm.test_text_operators import prose, table


def test_pairs_near_the_threshold_are_found(spark):
    dice, texts = random.Random(6), []
    for pair in range(250):
        words = prose(pair, 200).split()
        changed = list(words)
        for at in dice.sample(range(5, 195, 6), 4):  # a similarity of 0.8 or a little more
            changed[at] = "changed"
        texts += [" ".join(words), " ".join(changed)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    similar = [i for i in range(0, len(texts), 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])]
    found = {row["doc_id"]: row["class_id"] for row in near_copies.near_copies(table(spark, [(i, t, "xx") for i, t in enumerate(texts)])).collect()}
    assert len(similar) > 200 and sum(found[i + 1] == i for i in similar) >= 0.98 * len(similar)
    assert all(found[i] == i for i in range(0, len(texts), 2))


def test_most_questions_with_other_values_are_found(spark):
    # made-up questions of 18 to 40 words, in which every fifth word or so is a value
    dice = random.Random(9)
    names, units = ["Anna", "Boris", "Clara", "Denis", "Elena", "Fedor", "Greta", "Hanno"], ["km", "hours", "dollars", "kg"]
    asked, told = [], []
    for number in range(150):
        before, after = dice.sample(names, 4), dice.sample(names, 4)
        versions: tuple[list[str], list[str]] = ([], [])
        for word in prose(number, dice.randint(18, 40)).split():
            kind = dice.randrange(15) if versions[0] and versions[0][-1].islower() else 3
            values = (word, word)
            if kind == 0 and before:
                values = (before.pop(), after.pop())
            elif kind == 1:
                values = (f"{len(versions[0]) + 100}", f"{len(versions[0]) + 500}")
            elif kind == 2:
                unit = dice.choice(units)
                values = (f"{len(versions[0]) + 100} {unit}", f"{len(versions[0]) + 500} {unit}")
            for version, value in zip(versions, values, strict=True):
                version.append(value)
        asked.append(" ".join(versions[0]))
        told.append(" ".join(versions[1]))
    rows = [(i, f"{prose(i + 1000, 20 + i)}. {text}. {prose(i + 2000, 30)}", "en") for i, text in enumerate(told)]
    rows += [(i + 500, prose(i + 3000, 100), "en") for i in range(100)]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.leaked_questions(table(spark, rows), items).collect()}
    assert all(document == question for document, question in found)
    assert len(found) >= 0.9 * len(asked)


def fewest_edits(text: str, notice: str) -> int:
    """The smallest edit distance between the notice and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(notice, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_notices_are_found_up_to_their_number_of_edits(spark):
    dice, texts = random.Random(11), []
    for notice in license_scan.NOTICES:
        for edits in range(len(notice) // license_scan.LETTERS_PER_EDIT + 3):
            letters = list(notice)
            for at in dice.sample([i for i, letter in enumerate(notice) if letter != " "], edits):
                letters[at] = dice.choice(["", "q", letters[at] + "z"])
            texts.append(f"{prose(len(texts), 12)} {''.join(letters)} {prose(len(texts) + 500, 12)}")
    rows = table(spark, [(i, text, "en") for i, text in enumerate(texts)])
    found = {row[0]: {one["label"] for one in row[1]["notices"]} for row in rows.select("doc_id", license_scan.licenses_in(F.col("text"))).collect()}
    for i, text in enumerate(texts):
        near = {label for notice, label in license_scan.NOTICES.items() if fewest_edits(text, notice) <= len(notice) // license_scan.LETTERS_PER_EDIT}
        assert found[i] == near, text


def test_phrases_and_notices_can_be_chosen(spark):
    rows = table(spark, [(1, "Under the Blue Oak licence. Given to everybody for any purpose whatsoevr", "en")])
    scan = license_scan.licenses_in(F.col("text"), {"blue oak": "oak"}, {"given to everybody for any purpose whatsoever": "free"})
    (found,) = rows.select(scan.alias("f")).select("f.*").collect()
    assert [tuple(one) for one in found["phrases"]] == [("oak", 2)]
    assert [(one["label"], one["word"], one["edits"]) for one in found["notices"]] == [("free", 5, 1)]


def test_the_lexicon_holds_the_terms_within_the_band(spark):
    texts = [prose(i % 90, 60) for i in range(120)]  # a third of them are copies
    documents = table(spark, [(i, text, "xx") for i, text in enumerate(texts)])
    counts = Counter(word for text in set(texts) for word in set(text.split()))
    inside = [word for word, n in counts.items() if 2 <= n <= len(set(texts)) * fingerprints.MOST_FREQUENT]
    lexicon = fingerprints.term_lexicon(documents)
    assert lexicon.tolist() == np.unique(word_hashes([word.encode() for word in inside])).tolist()
    for row in fingerprints.edit_fingerprints(documents).collect():
        text, following = texts[row["doc_id"]], texts[row["doc_id"] - 1]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"], row["edited_fingerprint"]) == tuple(fingerprints.fingerprint(one, lexicon) for one in (text, edited))
