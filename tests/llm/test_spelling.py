"""Spelling variants in made-up texts, compared with all edits of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roadsight.llm import spelling


def expected(texts):
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    letters = {letter for word in counts for letter in word}
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = {word[:i] + word[i + 1 :] for i in range(len(word))}
        near |= {word[:i] + x + word[i + rest :] for i in range(len(word) + 1) for x in letters for rest in (0, 1)}
        near = (near & counts.keys()) - {word}
        near_counts[word] = len(near)
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    found = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, near_counts[word], counts.get(forms[word])))
    return sorted(found, key=lambda row: row[0])


def found_in(spark, texts):
    documents = spark.createDataFrame([(text, "x", "x") for text in texts], "text string, word string, n string")
    return sorted(map(tuple, spelling.spelling_variants(documents).collect()), key=lambda row: row[0])


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 3], ids=["one block", "many blocks"])
def test_variants_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    dice = random.Random(6)
    words = ["".join(dice.choices("aeirlnobéÉB", k=dice.randint(4, 7))) for _ in range(60)]
    for word in words[:60]:
        at = dice.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "e" + word[at + 1 :]]
    texts = [" ".join(dice.choices(words, weights=range(len(words), 0, -1), k=200)) for _ in range(15)]
    assert found_in(spark, texts) == expected(texts)


def test_pairs_do_not_depend_on_the_order_in_which_words_arrive(spark, monkeypatch):
    collect = spelling.F.collect_list

    @spelling.F.udf("array<struct<word string, n bigint>>")
    def in_any_order(words):
        return random.SystemRandom().sample(words, len(words))

    monkeypatch.setattr(spelling.F, "collect_list", lambda column: in_any_order(collect(column)))
    dice = random.Random(3)
    texts = [" ".join("".join(dice.choices("aeo", k=6)) for _ in range(300)) for _ in range(20)]
    assert found_in(spark, texts) == expected(texts)


def test_forms_lead_to_a_root_over_several_steps(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    texts = [" ".join([word] * (3 << i)) for i, word in enumerate(chain)]
    rows = found_in(spark, texts)
    assert rows == expected(texts) and {row[2] for row in rows} == {"bbbbb"}


@pytest.mark.parametrize("texts", [[], [None, "", "12 !?", "word"], ["x" * 100_000 + " " + "x" * 99_999] * 3], ids=["empty", "odd", "long"])
def test_odd_texts(spark, texts):
    found = found_in(spark, texts)
    assert [row[3:5] for row in found] == ([(3, 1)] * 2 if texts and texts[0] else [])
