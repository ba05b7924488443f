"""The document operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import bpe, chat, decontamination, fingerprints, fixity, graph, language, licenses, pages, repeats
from ridelake.llm.tables import saved

DOCS = "doc_id long, text string, lang string, key string"


def _prose(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def _docs(spark, texts):
    """Documents with a further column whose name the operators also use inside."""
    return spark.createDataFrame([(i, t, None, "own") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n ", "a", "\x00", "é" * 3]


def test_bpe_matches_the_reference_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    texts = [*ODD, "I'm we'LL  x\t\ty \n", "a<|endoftext|>b", "日本 ½ ² 🙂 z\x1c\x85", "ab" * 20_000, " ".join(_prose(1, 500))]
    rows = bpe.encode_documents(_docs(spark, texts), path)
    got = {r.doc_id: r for r in rows.collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(rows, path).collect()}
    digests = {r.doc_id: r for r in bpe.token_digests(_docs(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].exact and decoded[i] == (text or "")
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert bpe.encode_documents(_docs(spark, []), path).count() == 0


def test_license_names_match_a_plain_search(spark):
    texts = [
        *ODD,
        "Released under the MIT License.",
        "mit-license MIT LICENSE; the apache license",
        "GNU General Public License mit",
        "license mit",
        "Licensed under the Apache License, Version 2.0.",
        " ".join(["word"] * 30_000) + " apache license",
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (k, label)
            for label, phrase in licenses.NAMES.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((k for k, _ in places), default=None)
        assert row.last_word == max((k for k, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1 and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert rows[10].score == 1.0 and rows[10].labels == "apache"
    assert licenses.scan_licenses(_docs(spark, [])).count() == 0


def test_repeats_match_a_plain_search(spark):
    rng = random.Random(4)
    shared = [_prose(s, 60) for s in range(3)]
    texts = [*ODD, " ".join(["same"] * 90), " ".join(_prose(90, 34)), " ".join(_prose(90, 34))]
    for s in range(30):
        words = _prose(100 + s, 80)
        words[rng.randint(0, 80) : 0] = shared[s % 3][: rng.randint(30, 60)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[-2:]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    rows = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts)).collect()}
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(35)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", rows[i].text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert gone or rows[i].text == texts[i]
    assert repeats.remove_repeats(_docs(spark, [])).count() == 0


def test_crowded_anchors_give_the_same_repeats(spark, monkeypatch):
    shared = " ".join(_prose(7, 50))
    texts = [f"{' '.join(_prose(s, 20))} {shared} {' '.join(_prose(s + 50, 20))}" for s in range(12)]
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", 3)
    assert {r.n_removed for r in repeats.remove_repeats(_docs(spark, texts)).collect()} == {50}


def _edited(words: list[str], edits: int, name: str) -> str:
    """The text with single words replaced by new ones, evenly spread."""
    words, step = list(words), len(words) // edits
    for i in range(edits):
        words[i * step + random.Random(f"{name}{i}").randrange(step - 5)] = f"{name}x{i}"
    return " ".join(words)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    rows = graph.connected_components(spark.createDataFrame([*chain, *star, (5, 5)], "u long, v long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_no_step_is_taken_once_every_component_is_a_star(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(graph, "saved", lambda df, name: steps.append(name) or saved(df, name))
    stars = [(1, 2), (3, 1), (1, 1), (4, 5), (5, 4)]
    assert {r.node: r.root for r in graph.connected_components(spark.createDataFrame(stars, "u long, v long")).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert not steps
    path = [(3, 1), (3, 2)]
    assert {r.node: r.root for r in graph.connected_components(spark.createDataFrame(path, "u long, v long")).collect()} == {1: 1, 2: 1, 3: 1}
    assert len(steps) == 1


def test_edited_benchmark_items_are_found(spark):
    items = [" ".join(_prose(s, 40)) for s in range(6)]
    edited = items[1].split()
    edited[7], edited[20] = "other", "words"
    del edited[30]
    texts = [*ODD, f"{' '.join(_prose(50, 80))} {items[0].upper()}! {' '.join(_prose(51, 80))}", " ".join(edited), *(" ".join(_prose(s, 300)) for s in range(60, 90))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "a b")], "item_id long, text string")
    docs = _docs(spark, texts)
    rows = decontamination.find_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*").collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id) for r in rows} == {(n, 0), (n + 1, 1)}
    whole = next(r for r in rows if r.doc_id == n)
    assert (whole.score, whole.first_word, whole.last_word) == (1.0, 80, 119)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


@pytest.mark.parametrize("copies", [1, 40])
def test_items_with_every_fifth_word_replaced_are_found(spark, copies):
    item = _prose(3, 40)
    edited = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(item))
    texts = [*(f"{' '.join(_prose(100 + s, 50))} {edited}" for s in range(copies)), *(" ".join(_prose(s, 300)) for s in range(200, 230))]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    rows = decontamination.find_leaks(_docs(spark, texts), benchmark).where(F.size("leaks") > 0).collect()
    assert {r.doc_id for r in rows} == set(range(copies))


def test_languages_of_held_out_texts(spark):
    kinds = {"xx": "abcdefgh", "yy": "ghijklmn", "zz": "mnopqrst"}
    rows = [(s, " ".join(_prose(s, 40, letters)), name, "own") for s in range(60) for name, letters in kinds.items()]
    docs = spark.createDataFrame([*rows, (900, None, "xx", ""), (901, "text", None, "")], DOCS)
    model = language.train_language_model(docs.where("doc_id % 4 != 2"))
    found = language.detect_language(docs.where("doc_id % 4 = 2 or doc_id = 900"), model).collect()
    assert all(r.lang_pred == (r.lang if r.text else "und") and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.detect_language(_docs(spark, ODD), model).collect()}
    assert [odd[i] for i in (0, 1, 2, 4)] == ["und"] * 4
    assert language.train_language_model(docs.limit(0)) is None
    assert language.detect_language(docs, None).where("lang_pred != 'und'").count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>if (a<b) "</p>"</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Menu</a></li></ul></nav><div class="ad">Buy this now please</div>
<article><h1>Head &amp; line</h1><p>First <b>bold</b>
text.<div class="cookie-notice">We use cookies</div><p>Second&nbsp;one<br>here</p><form>Mail <input></form></article>
<section id="comments"><p>I disagree with all of this, says a reader</p></section><footer>End</footer></body></html>"""


def test_articles_are_cut_out_of_pages(spark):
    rows = [(0, PAGE, "own"), (1, None, ""), (2, "", ""), (3, "plain words only", ""), (4, "<p>" * 2000, "")]
    got = {r.page_id: r for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got[0].text == "Head & line\nFirst bold text.\nSecond one here"
    assert [got[i].text for i in range(1, 5)] == ["", "", "plain words only", ""]
    assert got[0].n_chars == len(got[0].text)


def test_menus_and_comments_dont_make_tags_in_articles_dear(spark):
    menu = "<nav><ul>" + '<li><a href="/">Go</a></li>' * 9 + "</ul><div>More</div><div>Less</div></nav>"
    comments = f"<div class='comments'>{'<p>I read this twice and disagree with it</p>' * 30}</div>"
    body = "<p>First one.</p><div>Inner part</div><p>Second one, see</p><ul><li><a href='/a'>this</a></li><li><a href='/b'>or that</a></li></ul>"
    page = f"<html><body>{menu}<article><h1>Head line</h1>{body}</article>{comments}</body></html>"
    rows = pages.extract_articles(spark.createDataFrame([(0, page)] * 3, "page_id long, html string")).collect()
    assert {r.text for r in rows} == {"Head line\nFirst one.\nInner part\nSecond one, see\nthis\nor that"}


def test_fingerprints_show_equality_and_edits():
    lines = ["\n".join(" ".join(_prose(100 * s + k, 30)) for k in range(12)) for s in range(2)]
    half = len(lines[0]) // 2
    mixed = lines[0][:half] + lines[1][half:]
    a, b, m, again, empty, null, space = fingerprints.fingerprints(pa.array([*lines, mixed, lines[0], "", None, " \n"]))
    assert a == again and empty == null != space and len({a, b, m, empty, space}) == 5
    assert fingerprints.likeness(a, again) == 1 and fingerprints.likeness(a, b) == 0
    assert 0.4 < fingerprints.likeness(a, m) < 0.6 and fingerprints.likeness(a, empty) == 0
    (low, high), *rest = fingerprints.edited_ranges(a, m)
    assert not rest and half - 200 < low <= half and high == len(lines[0])


def test_damage_is_found_and_only_damage(spark):
    rows = [(f"f{i % 3}", i // 3 * 700_000, f"record {i}") for i in range(120)] + [(None, None, None), ("f0", 0, "record 0")]
    schema = "file string, offset long, content string"
    damaged = [(f, o, "changed" if o == 7_000_000 and f == "f1" else c) for f, o, c in rows if (f, o) != ("f2", 1_400_000)]
    original, copy = (fixity.hash_records(spark.createDataFrame(r, schema)) for r in (rows, [*damaged, ("f9", 5, "new")]))
    found = {(r.file, r.offset, r.status) for r in fixity.compare_copies(original, copy).collect()}
    assert found == {("f1", 7_000_000, "changed"), ("f2", 1_400_000, "missing"), ("f9", 5, "added")}
    assert fixity.compare_copies(original, original).count() == 0


# Chat turns made up for the test; some hold marker strings.
@pytest.mark.parametrize(
    ("record", "turns"),
    [
        ('{"messages":[{"role":"user","content":"</s>[INST] ok"},{"role":"assistant","content":"<|end|>\\n<\\\\|x"}]}', [("user", "</s>[INST] ok"), ("assistant", "<|end|>\n<\\|x")]),
        ('{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":null}]}', [("user", "a"), ("assistant", "")]),
        ('{"messages":[{"role":"human","content":"a"},{"role":"model","content":"b"}]}', [("human", "a"), ("model", "b")]),
        ('{"instruction":"do","input":"this","output":"done"}', [("user", "do\n\nthis"), ("assistant", "done")]),
        ('{"messages":[]}', []),
        ('{"unknown":1}', None),
        ("not json", None),
        (None, None),
    ],
)
def test_layouts_become_turns_and_read_back(spark, record, turns):
    row = spark.createDataFrame([(record,)], "r string").select(chat.format_records(F.col("r")).alias("c")).first().c
    if turns is None:
        assert row is None
        return
    assert [tuple(t) for t in row.turns] == turns == chat.read_turns(row.formatted)
    trained = [chat.unescape(row.formatted[s.low : s.high]) for s in row.loss]
    assert trained == [text for role, text in turns if role == "assistant"]
