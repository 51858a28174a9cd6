"""The whole pipeline on small made-up documents: who stays, and that their tokens come out whole."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

QUESTION = "A train leaves the old station at 9:30 and then travels 120 km to reach Boston before the 3 friends of Maria arrive there"


def prose(seed, words):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(("ka", "lo", "mi", "ru", "te", "vo", "sa"), k=dice.randint(1, 4))) for _ in range(words))


def test_each_stage_drops_its_own_documents(spark, tmp_path):
    texts = {i: prose(i, 60) for i in range(200)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:  # made-up insults
        texts[i] += " grumbol fizzwak"
    texts[301] = "12 + 34 = !?"  # in no language
    texts[302] = texts[1]
    texts[303] = texts[5].replace(texts[5].split()[30], "other", 1)
    texts[304] = f"{prose(304, 40)}. {QUESTION.replace('Boston', 'New York').replace('120 km', '95 km')}. {prose(305, 40)}"
    rows = [(i, text, "xx", "web", len(text)) for i, text in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {piece["doc_id"] for piece in pieces}
    assert kept == {i for i in range(200) if i not in toxic}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in kept:
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids
        assert sum(piece["length"] for piece in pieces if piece["doc_id"] == i) == len(ids) + 1
