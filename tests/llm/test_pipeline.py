"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, n: int, letters: str) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]


@pytest.mark.parametrize("labelled", [True, False])
def test_every_stage_takes_effect(spark, tmp_path, labelled):
    letters = {"en": "abcdefgh", "xy": "rstuvwyz"}
    texts = {i: " ".join(_words(i, 120, letters["en" if i % 2 else "xy"])) for i in range(60)}
    item, passage = " ".join(_words(900, 40, "abcdefgh")), " ".join(_words(901, 60, "abcdefgh"))
    texts[60] = texts[1]
    texts[61] = texts[3] + " abcd"
    texts[62] = texts[5][:200] + " " + item + " " + " ".join(_words(902, 100, "abcdefgh"))
    texts[63], texts[64] = (" ".join(_words(i, 90, "abcdefgh")) + " " + passage for i in (903, 904))
    texts[65] = "123 456 !"
    rows = [(i, text, ("en" if i % 2 else "xy") if labelled and i < 60 else None, "made up", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id: r.ids for r in rows}
    # Near copies, the benchmark's copy and, where languages are known, the text without letters are gone.
    assert set(found) == set(range(60)) | {63, 64} | (set() if labelled else {65})
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(list(found[i]) == known.encode(texts[i], add_special_tokens=False).ids for i in range(60))
    assert all(passage not in known.decode(list(found[i])) for i in (63, 64))
