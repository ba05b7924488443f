"""Leak search against an alignment of every item with every whole document, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ridelake.llm import decontamination


def best_score(item: list[str], doc: list[str]) -> int:
    """Smith-Waterman score of two word lists: a match adds 1, an edit costs 1."""
    best, above = 0, [0] * (len(doc) + 1)
    for word in item:
        row = [0]
        for k, other in enumerate(doc):
            row.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        best, above = max(best, *row), row
    return best


def _edited(rng: random.Random, item: list[str], words: list[str]) -> list[str]:
    share, out = rng.choice([0.02, 0.1, 0.2]), []
    for word in item:
        kind = rng.random() / share
        out += [rng.choice(words)] if kind < 1 else [] if kind < 1.5 else [word, rng.choice(words)] if kind < 2.5 else [word]
    return out


def test_all_copies_are_found_that_alignment_of_everything_finds():
    rng, found = random.Random(1), 0
    for _ in range(400):
        words = [f"w{k}" for k in range(rng.choice([6, 30, 300]))]
        items = [[rng.choice(words) for _ in range(rng.randint(1, 25))] for _ in range(3)]
        around = [[rng.choice(words) for _ in range(rng.randint(0, 30))] for _ in range(2)]
        doc = around[0] + _edited(rng, items[0], words) + around[1]
        counts = {int(h): rng.randint(0, 9) for h in decontamination.pair_places(decontamination.Items([0], [" ".join(doc)]).words)[1].view(np.int64)}
        searched = decontamination.Items([0, 1, 2], [" ".join(i) for i in items], counts)
        got = {leak["item_id"]: leak["score"] for leak in searched.leaks(pa.array(["", " ".join(doc), None]))[1]}
        scores = {k: best_score(item, doc) for k, item in enumerate(items)}
        want = {k: s / len(items[k]) for k, s in scores.items() if s >= max(len(items[k]) / 2, min(len(items[k]), 4))}
        assert got == want
        found += len(want)
    assert found > 200


def test_short_and_edited_items_in_one_pass_or_many(spark):
    items = ["What is the capital of France?", "Blue whale", "Paris", "", None, "!?", "name the four largest moons"]
    texts = ["What is the largest capital city of France", "a blue, whale", "a whale, blue", "PARIS", None, "", "the four moons"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for chars in (1_000_000, 20):
        rows = decontamination.find_leaks(docs, benchmark, chars=chars)
        assert rows.count() == len(texts)
        pairs = rows.select("doc_id", F.explode("leaks.item_id").alias("item")).collect()
        assert sorted(map(tuple, pairs)) == [(0, 0), (1, 1), (3, 2)]
