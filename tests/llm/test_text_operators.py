"""Text operators on small made-up rows: brute-force versions, round trips, held-out rows and odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadsight.llm import (
    decontamination,
    fingerprints,
    language_id,
    language_model,
    license_scan,
    near_copies,
    neural,
    packing,
    quality,
    toxicity,
    url_filter,
)
from roadsight.llm.components import components
from roadsight.llm.language_model import FrequentWords

#: Columns whose names operators use inside; they must not get in the way.
CLASHING = ["id", "key", "node", "ids", "words", "place", "range", "hash", "row", "found", "language", "label"]
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"`{name}` string" for name in CLASHING)


def table(spark, rows):
    """Documents (doc_id, text, lang), with clashing columns beside them."""
    return spark.createDataFrame([(*row, *["x"] * len(CLASHING)) for row in rows], SCHEMA)


def prose(seed, words, syllables=("ka", "lo", "mi", "ru", "te", "vo", "sa")):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(syllables, k=dice.randint(1, 4))) for _ in range(words))


ODD = [(1, None, None), (2, "", "xx"), (3, "\t \n", "xx"), (4, "!!! ???", None), (5, "one", "xx"), (5, "one", "xx"), (None, "one two", "xx"), (6, prose(1, 30_000), "yy")]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, vocabulary, rows):
    docs = table(spark, rows)
    labels = spark.createDataFrame([(1, 1), (5, 0), (5, 0), (6, None), (None, 1)], "doc_id long, toxic int")
    labels = labels.withColumn("quality", F.col("toxic"))
    results = [
        docs.select(language_id.language_of(F.col("text"), language_id.fit_prototypes(docs))),
        docs.select(toxicity.toxicity_of(F.col("text"), toxicity.fit_toxicity(docs, labels))),
        docs.select(quality.quality_of(F.col("text"), quality.fit_quality(docs, labels))),
        docs.select(license_scan.licenses_in(F.col("text"))),
        near_copies.near_copies(docs),
        fingerprints.edit_fingerprints(docs),
        language_model.score_texts(docs, F.lit(True)),
    ]
    for result in results:
        assert len(result.collect()) == len(rows)
    pieces = packing.pack(docs, vocabulary).collect()
    assert len({(p["doc_id"], p["start"]) for p in pieces}) <= len(pieces)
    assert decontamination.leaked_questions(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("item_id < 6")).count() == 0


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": ("ka", "lo", "mi"), "bb": ("sch", "er", "ung"), "cc": ("é", "eau", "tion")}
    rows = [(i, prose(i, 20, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 20)]
    prototypes = language_id.fit_prototypes(table(spark, rows[:30]))
    found = table(spark, rows[30:]).select("lang", language_id.language_of(F.col("text"), prototypes)["language"].alias("found"))
    assert all(row["lang"] == row["found"] for row in found.collect())
    none = table(spark, ODD[:4]).select(language_id.language_of(F.col("text"), prototypes)["language"].alias("found"))
    assert {row["found"] for row in none.collect()} == {"und"}


def test_toxic_words_are_learned_and_weights_are_few(spark):
    # "grumbol" and "fizzwak" are made-up insults
    rows = [(i, prose(i, 40) + (" grumbol fizzwak" if i % 4 == 0 else ""), "xx") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, rows), labels)
    assert len(model.features) < 200
    scored = table(spark, rows[300:]).select("doc_id", toxicity.toxicity_of(F.col("text"), model).alias("score")).collect()
    assert all((row["score"] >= 0.5) == (row["doc_id"] % 4 == 0) for row in scored)


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i, 150) if i % 2 else prose(i, 150).upper().replace(" ", "!! "), "xx") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality.fit_quality(table(spark, rows), labels)
    scored = table(spark, rows[200:]).select("doc_id", quality.quality_of(F.col("text"), model).alias("score")).collect()
    assert all((row["score"] > 0.5) == (row["doc_id"] % 2 == 1) for row in scored)


def test_near_copies_match_brute_force(spark):
    texts = []
    for group in range(12):
        words = prose(group, 60).split()
        texts.append(" ".join(words))
        for copy in range(4):
            changed = list(words)
            for at in range(0, 12 * copy, 12):
                changed[at] = f"new{copy}"
            texts.append(" ".join(changed))
    rows = [(i, text, "xx") for i, text in enumerate(texts)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    linked = [[len(a & b) / len(a | b) >= 0.8 and a != b for b in sets] for a in sets]
    classes = list(range(len(texts)))
    for _ in classes:
        classes = [min([classes[j] for j in range(len(texts)) if linked[i][j] or sets[i] == sets[j]]) for i in range(len(texts))]
    found = {row["doc_id"]: row for row in near_copies.near_copies(table(spark, rows), recall=0.99999).collect()}
    assert [found[i]["class_id"] for i in range(len(texts))] == classes
    distinct = {frozenset(s): i for i, s in enumerate(sets)}.values()
    assert [found[i]["links"] for i in range(len(texts))] == [sum(linked[i][j] for j in distinct) for i in range(len(texts))]


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    words = prose(3, 200).split()
    rows = [(i, " ".join([*words[:50], f"only{i}", *words[50:]]), "xx") for i in range(30)]
    found = near_copies.near_copies(table(spark, rows)).collect()
    assert {(row["class_id"], row["links"]) for row in found} == {(0, 29)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {row["node"]: row["root"] for row in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_packed_tokens_make_up_the_texts_again(spark, vocabulary):
    texts = [prose(i, 10 * i) for i in range(60)] + ["a  b \n c", "x \t y ", "it's 12,5 km", None, " é 　z", "<|endoftext|> a", "x" + " \n" * 600_000 + "y"]
    rows = [(i, text, "xx") for i, text in enumerate(texts)]
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=200)
    docs = table(spark, rows).withColumn("question", F.when(F.col("doc_id") % 2 == 0, F.lit("what is this")))
    pieces = packing.pack(docs, vocabulary, prompt="question", limits=limits).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        own = sorted((p["start"], bytes(p["ids"]), p["doc_tokens"]) for p in pieces if p["doc_id"] == i)
        ids = np.frombuffer(b"".join(p[1] for p in own), "<u4").tolist()
        asked = tokenizer.encode("what is this", add_special_tokens=False).ids if i % 2 == 0 else []
        assert ids == [*asked, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p[0] for p in own] == np.cumsum([0, *[len(p[1]) // 4 for p in own[:-1]]]).tolist() and own[0][2] == len(ids)
    asked = len(tokenizer.encode("what is this", add_special_tokens=False).ids)
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        free = [min(p["length"], max(0, asked - p["start"])) if p["doc_id"] % 2 == 0 else 0 for p in own]
        assert [p["offset"] for p in own] == np.cumsum([0, *[p["length"] for p in own[:-1]]]).tolist()
        assert len(own) <= 5 and sum(p["length"] for p in own) <= 256 and sum(p["length"] for p in own) - sum(free) <= 200


def test_reworded_questions_are_found(spark):
    question = "A train leaves the old station at 9:30 and then travels 120 km to reach Boston before the 3 friends of Maria arrive there"
    reworded = question.replace("9:30", "7:15").replace("120 km", "95 km").replace("Boston", "Denver").replace("Maria", "Olga")
    twisted = question.replace("Boston", "Maria")
    rows = [
        (1, f"{prose(1, 80)}. {question}. {prose(2, 50)}", "en"),
        (2, f"{prose(3, 33)}. {reworded}. {prose(4, 50)}", "en"),
        (3, f"{prose(5, 33)}. {twisted}. {prose(6, 50)}", "en"),
        (4, prose(7, 300), "en"),
    ]
    items = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id long, text string")
    found = {row["doc_id"]: row for row in decontamination.leaked_questions(table(spark, rows), items).collect()}
    assert {key: row["reworded"] for key, row in found.items()} == {1: False, 2: True}
    assert found[1]["item_id"] == 7 and found[1]["place"] == 80


def test_url_verdicts(spark):
    urls = {
        "https://a.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/", "block"),
        "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://www.bad.net/x/#top": ("www.bad.net", "/x/", None, "block"),
        "http://bad.net/y": ("bad.net", "/y", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/", "block")], "host string, path string, verdict string")
    blocked = spark.createDataFrame([("https://bad.net/x?from=feed",), (None,)], "url string")
    found = url_filter.url_verdicts(pages, rules, blocked).orderBy("page_id").collect()
    assert [(row["host"], row["path"], row["rule"], row["verdict"]) for row in found] == list(urls.values())


def test_licence_notices_with_errors(spark):
    rows = [
        (1, "Foo. Released under the MIT License. The MIT-license!", "en"),
        (2, "Text. Licensed undr the Apache Licence, Version 2.0", "en"),
        (3, "An apache licensed under a tree", "en"),
    ]
    found = table(spark, rows).select("doc_id", license_scan.licenses_in(F.col("text")).alias("f")).select("doc_id", "f.*")
    one, two, three = found.orderBy("doc_id").collect()
    assert [(p["label"], p["word"]) for p in one["phrases"]] == [("mit", 4), ("mit", 7)] and one["words"] == 9
    assert two["phrases"] == [] and [(n["label"], n["word"], n["edits"]) for n in two["notices"]] == [("apache", 1, 2)]
    assert three["phrases"] == [] and three["notices"] == []


def test_fingerprints_of_edited_texts(spark):
    rows = [(i * 7, prose(i // 2 if i < 4 else i, 80), "xx") for i in range(40)]
    found = {row["doc_id"]: row for row in fingerprints.edit_fingerprints(table(spark, rows)).collect()}
    for at, (key, text, _) in enumerate(rows):
        following = rows[at - 1][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0]["fingerprint"] == found[7]["fingerprint"] != found[14]["fingerprint"]
    assert np.mean([row["near_edited"] for row in found.values()]) > np.mean([row["near_next"] for row in found.values()]) + 0.1


def test_probabilities_add_up_to_one():
    dice = np.random.default_rng(1)
    contexts, nexts = dice.integers(0, 6, (4000, 2)), None
    nexts = np.where(dice.random(4000) < 0.8, contexts[:, 0], dice.integers(0, 6, 4000))
    model = neural.train(contexts, nexts, 6, epochs=10)
    sums = sum(np.exp(model.log_probabilities(contexts[:50], np.full(50, symbol))) for symbol in range(6))
    assert np.allclose(sums, 1, atol=1e-4)
    assert model.log_probabilities(contexts, nexts).mean() > np.log(1 / 6) + 0.5


def test_scores_against_counts(spark):
    rows = [(i, prose(i, 50) + " The END", "xx") for i in range(30)]
    found = language_model.score_texts(table(spark, rows), F.col("doc_id") < 20).collect()
    tokens = {key: [*text.lower().split(), None] for key, text, _ in rows}
    learned = [token for key in range(20) for token in tokens[key]]
    kinds = len(set(learned))
    for row in found:
        counts = [learned.count(token) for token in tokens[row["doc_id"]]]
        assert (row["n_tokens"], row["n_known"]) == (len(counts), sum(n > 0 for n in counts))
        assert row["base_score"] == pytest.approx(sum(np.log10((n + 0.1) / (len(learned) + 0.1 * (kinds + 1))) for n in counts))
        assert row["score"] < 0


def test_documents_stay_when_there_is_nothing_to_learn_from(spark, tmp_path):
    docs = table(spark, [(i, prose(i, 30), None) for i in range(5)] + [(9, "12 !", None)])
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert {row["doc_id"] for row in kept.collect()} == set(range(5))
    assert corpus_pipeline.not_toxic(spark, docs, str(tmp_path)).count() == 6


def test_short_texts_fill_whole_sequences():
    packer = packing.Packer(packing.Limits(), 0)
    for key in range(2000):
        packer.add(key, bytes(4 * 10), 0)
    lengths = {}
    for _, _, ids, _, sequence, _ in packer.packed:
        lengths[sequence] = lengths.get(sequence, 0) + len(ids) // 4
    assert len(lengths) >= 8 and set(lengths.values()) == {2048}


def test_questions_with_longer_values_and_added_words_are_found(spark):
    question = "A train leaves the old station at 9:30 and then travels 120 km to reach Boston before the 3 friends of Maria arrive there"
    changed = [
        question.replace("Boston", "New York"),
        question.replace("120 km", "95 kilometers"),
        question.replace("then travels", "then slowly travels"),
        question.replace("to reach", "reach"),
    ]
    rows = [(i, f"{prose(i, 30 + i)}. {text}. {prose(i + 9, 50)}", "en") for i, text in enumerate(changed)]
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = {row["doc_id"]: row["place"] for row in decontamination.leaked_questions(table(spark, rows), items).collect()}
    assert found == {i: 30 + i for i in range(4)}


def test_fingerprints_of_a_text_with_many_copies(spark):
    rows = [(2 * i + 1, prose(99, 300), "xx") for i in range(40)] + [(2 * i, prose(i, 300), "xx") for i in range(80)]
    found = {row["doc_id"]: row["near_edited"] for row in fingerprints.edit_fingerprints(table(spark, rows)).collect()}
    assert np.mean([found[2 * i + 1] for i in range(40)]) > 0.1


def test_word_order_counts_for_words_of_every_frequency(spark):
    # each made-up word is always followed by the same one; 6,000 words are equally frequent
    dice = random.Random(4)
    pairs = [f"left{i} right{i}" for i in range(3000)]
    rows = [(i, " ".join(dice.choices(pairs, k=100)), "xx") for i in range(1500)]
    turned = [(i + 2000, " ".join(reversed(text.split())), "xx") for i, text, _ in rows[:50]]
    scored = language_model.score_texts(table(spark, rows + turned), F.col("doc_id") < 1400)
    found = {row["doc_id"]: row["score"] / row["n_tokens"] for row in scored.collect()}
    assert np.mean([found[i] for i in range(1400, 1500)]) > np.mean([found[i] for i in range(2000, 2050)]) + 0.3


def test_the_most_frequent_word_gets_a_place_that_two_words_share():
    table = FrequentWords(np.array([3, 11]), np.array([1, 100]))
    assert table.counts_of(np.array([11, 3]))[1].tolist() == [True, False]


def test_moved_vectors_take_half_a_byte_for_each_number():
    moved = np.random.default_rng(5).normal(0, 0.01, (40, 25)).astype(np.float32)
    moved[3] = 0
    dice = np.random.default_rng(6)
    sent = [language_model.rounded(moved, dice) for _ in range(2000)]
    assert sent[0][1].nbytes == 40 * 13
    found = np.mean([language_model.restored(*one, 25) for one in sent], axis=0)
    assert np.allclose(found, moved, atol=0.0005)


def test_groups_keep_the_products_of_a_probability_few():
    counts = 1e6 / np.arange(1, 20_001)
    model = neural.untrained(counts)
    sizes = np.diff(model.starts)
    assert sizes.sum() == len(counts)
    assert model.groups + (sizes[model.group_of] * model.share).sum() < 1.6 * len(counts) ** 0.5


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = [b"", b" The  END\x0b", b"the\x00end", "é the\x1cend ".encode(), b"a aa aaa aaaa THE", b"\n"]
    found = [(hashes, lengths) for hashes, lengths in language_model.text_hashes(texts)]
    hashes, lengths = (np.concatenate(part).tolist() for part in zip(*found, strict=True))
    tokens = [token for text in texts for token in [*text.lower().split(), None]]
    assert lengths == [len(text.split()) + 1 for text in texts]
    assert len(hashes) == len(tokens) and len(set(zip(tokens, hashes, strict=True))) == len(set(tokens)) == len(set(hashes))
