"""Find passages of benchmark items in training documents, edited copies included.

An item and a part of a document are aligned by the Smith-Waterman algorithm
over words; the score is the alignment's as a share of a verbatim copy's.
Only places that can reach the least score are aligned. Each edit breaks at
most as many of an item's word pairs as it costs in score (a replaced word
breaks two and loses two), so a copy with a score of s words keeps s - 1 pairs
or more. An item of n words therefore needs only its n - s + 1 rarest pairs as
seeds: any copy still has one of them, however often it is repeated in the
corpus. Seeds are joined to the documents, and what surrounds a hit is aligned
only if it has s - 1 pairs of the item.

Items are taken in blocks of a fixed size of text, one after the other, so what
is sent to the executors stays bounded however large the benchmark is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrow import bound_batches, map_blocks
from ridelake.llm.tables import saved
from ridelake.llm.words import ALPHANUMERIC, Words, mix, ngram_hashes, split_words, text_blocks

#: Least share of a verbatim copy's score that counts as a copy.
LEAST_SCORE = 0.5
#: Least score in words; shorter items must stand verbatim.
LEAST_WORDS = 4
#: Characters of benchmark text handled at once.
BLOCK_CHARS = 5_000_000
#: Alignments computed together.
TOGETHER = 256
#: Words around seeds that are looked at together.
WORDS_TOGETHER = 1 << 20

LEAKS = "array<struct<item_id: bigint, score: double, first_word: bigint, last_word: bigint>>"


class HashSet:
    """A sorted array of hashes with a small table that rules out most others at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[self.hashes & np.uint64(0xFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given hashes are members, and the first place of each in the array."""
        near = np.flatnonzero(self.likely[hashes & np.uint64(0xFFFF)])
        place = np.searchsorted(self.hashes, hashes[near])
        same = self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes[near] if len(near) else np.zeros(0, bool)
        return near[same], place[same]


def pair_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places at which two words of one text stand together, and the pairs' hashes."""
    at = words.ngram_starts(2)
    return at, ngram_hashes(words.hashes, 2)[at] if len(at) else np.zeros(0, np.uint64)


def _repeat(starts: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges that begin at ``starts``: the range of each member, and the member."""
    which = np.repeat(np.arange(len(starts)), times)
    return which, starts[which] + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)


class Items:
    """Benchmark items as word hashes, with their rarest word pairs as seeds."""

    def __init__(self, ids: list[int], texts: list[str], counts: dict[int, int] | None = None) -> None:
        """``counts`` tells how often the corpus has a pair, by its hash as a signed number."""
        self.ids = np.array(ids)
        self.words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.length = np.diff(self.words.first)
        self.least = np.maximum(np.ceil(LEAST_SCORE * self.length), np.minimum(self.length, LEAST_WORDS)).astype(np.int64)
        at, pairs = pair_places(self.words)
        item = np.searchsorted(self.words.first, at, side="right") - 1
        self.pairs = HashSet(pairs ^ mix(item.astype(np.uint64)))
        self.all_pairs = HashSet(np.unique(pairs))
        often = np.array([(counts or {}).get(h, 0) for h in pairs.view(np.int64).tolist()], dtype=np.int64)
        order = np.lexsort((pairs, often, item))
        rank = np.arange(len(order)) - np.searchsorted(item, item[order])
        seeds = order[rank <= (self.length - self.least)[item[order]]]
        single = np.flatnonzero(self.length == 1)
        hashes = np.concatenate([pairs[seeds], self.words.hashes[self.words.first[single]]])
        order = np.argsort(hashes, kind="stable")
        self.has_single = len(single) > 0
        self.seeds = HashSet(hashes)
        self.item = np.concatenate([item[seeds], single])[order]
        self.position = np.concatenate([(at - self.words.first[item])[seeds], np.zeros(len(single), np.int64)])[order]

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Parts of texts that may hold a copy of an item: text, item, and the first and last word but one.

        Seeds of one item that lie at about the same diagonal (place in the
        text less place in the item) share a window wide enough for any copy
        that they can belong to.
        """
        places, hashes = pair_places(words)
        if self.has_single:
            places, hashes = np.append(places, np.arange(len(words.hashes))), np.append(hashes, words.hashes)
        hit, posting = self.seeds.find(hashes)
        times = np.searchsorted(self.seeds.hashes, hashes[hit], side="right") - posting
        which, row = _repeat(posting, times)
        place, item = places[hit][which], self.item[row]
        text = np.searchsorted(words.first, place, side="right") - 1
        width = self.length[item] // 2 + 8
        step = (place - self.position[row]) // width
        order = np.lexsort((step, item, text))
        keys = np.stack([text, item, step])[:, order]
        text, item, step = keys[:, np.append(True, (np.diff(keys) != 0).any(axis=0))[: len(order)]]
        width, drift = self.length[item] // 2 + 8, self.length[item] - self.least[item]
        low = np.maximum(step * width - drift, words.first[text])
        high = np.minimum((step + 1) * width + self.length[item] + drift, words.first[text + 1])
        return text, item, low, high

    def enough_pairs(self, words: Words, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which windows have as many of their item's pairs as a copy must have."""
        pairs = ngram_hashes(words.hashes, 2)
        marks = mix(np.arange(len(self.ids), dtype=np.uint64))
        sizes = np.maximum(high - low - 1, 0)
        totals = np.cumsum(sizes)
        found, start = np.zeros(len(item), dtype=np.int64), 0
        while start < len(item):
            done = totals[start - 1] if start else 0
            stop = max(int(np.searchsorted(totals, done + WORDS_TOGETHER, side="right")), start + 1)
            which, place = _repeat(low[start:stop], sizes[start:stop])
            same, _ = self.pairs.find(pairs[place] ^ marks[item[start:stop]][which])
            found[start:stop] = np.bincount(which[same], minlength=stop - start)
            start = stop
        return found >= self.least[item] - 1

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items of which it has a copy, with the best copy's score and words."""
        words = split_words(texts, ALPHANUMERIC)
        out: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        if not len(words.hashes) or not len(self.seeds.hashes):
            return [[] for _ in out]
        text, item, low, high = self.windows(words)
        likely = np.flatnonzero(self.enough_pairs(words, item, low, high))
        likely = likely[np.argsort(self.length[item[likely]], kind="stable")]
        first = self.words.first
        for start in range(0, len(likely), TOGETHER):
            some = likely[start : start + TOGETHER]
            pieces = [words.hashes[a:b] for a, b in zip(low[some], high[some], strict=True)]
            items = [self.words.hashes[first[i] : first[i + 1]] for i in item[some]]
            score, end = align(items, pieces)
            good = np.flatnonzero(score >= self.least[item[some]])
            if not len(good):
                continue
            _, back = align([items[g][::-1] for g in good], [pieces[g][: end[g] + 1][::-1] for g in good])
            for g, b in zip(good.tolist(), back.tolist(), strict=True):
                k = some[g]
                t, i = int(text[k]), int(item[k])
                last = int(low[k] + end[g] - words.first[t])
                copy = {"item_id": int(self.ids[i]), "score": float(score[g] / self.length[i]), "first_word": last - b, "last_word": last}
                best = out[t].get(i)
                if best is None or (-copy["score"], copy["first_word"]) < (-best["score"], best["first_word"]):
                    out[t][i] = copy
        return [[found[i] for i in sorted(found)] for found in out]


def align(items: list[np.ndarray], pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each item in its piece, and the piece's word at which the best alignment ends.

    A match adds 1; a substitution, insertion or deletion costs 1. All pairs
    are computed together, one item word at a time.
    """
    rows, columns = max(map(len, items)), max(map(len, pieces))
    a, b = np.zeros((len(items), rows), np.uint64), np.zeros((len(items), columns), np.uint64)
    a_in, b_in = np.zeros(a.shape, bool), np.zeros(b.shape, bool)
    for k, (x, y) in enumerate(zip(items, pieces, strict=True)):
        a[k, : len(x)], a_in[k, : len(x)] = x, True
        b[k, : len(y)], b_in[k, : len(y)] = y, True
    steps = np.arange(columns)
    above = np.zeros((len(items), columns + 1), np.int64)
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for i in range(rows):
        match = (a[:, i : i + 1] == b) & a_in[:, i : i + 1] & b_in
        now = np.maximum(above[:, :-1] + np.where(match, 1, -1), above[:, 1:] - 1)
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + steps, axis=1) - steps, 0)
        top = now.argmax(axis=1)
        value = now[np.arange(len(items)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(value, best)
        above[:, 1:] = now
    return best, end


def item_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text", chars: int = BLOCK_CHARS):
    """The benchmark's distinct items with a text, about ``chars`` characters of them at a time."""
    items = benchmark.where(F.col(text).isNotNull()).select(
        F.col(item).cast("long").alias("item"), F.lower(text).alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // chars + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).distinct().collect()
        if rows:
            rows.sort(key=lambda r: (r.item is None, r.item, r.text))
            yield [-1 if r.item is None else r.item for r in rows], [r.text for r in rows]


def pair_counts(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often the corpus has each word pair of the items: one row per pair that it has reaches the driver."""
    known = items.all_pairs

    def count(block: pa.RecordBatch) -> dict:
        _, pairs = pair_places(split_words(block.column(0), ALPHANUMERIC))
        found, times = np.unique(pairs[known.find(pairs)[0]], return_counts=True)
        return {"pair": found.view(np.int64), "n": times}

    return dict(map_blocks(texts, "text", count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect())


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document has a copy of, with score and word range.

    Words are compared without case and punctuation. Items of up to four
    words must stand verbatim, longer ones with at least half of a verbatim
    copy's score. A NULL text has no leaks; an item without an id is reported
    as -1. All rows and other columns stay; a column already called ``leaks``
    is replaced. A benchmark of more than ``chars`` characters is searched in
    several passes, each of which writes its result to the shared folder.
    """
    bound_batches(documents.sparkSession)
    out, passes = documents.withColumn("leaks", F.array().cast(LEAKS)), 0
    for ids, texts in item_blocks(benchmark, item, item_text, chars):
        if passes:
            out = saved(out, "leaks")
        counts = pair_counts(documents.select(F.lower(text).alias("text")), Items(ids, texts))
        out = out.withColumn("leaks", F.concat("leaks", _leaks(Items(ids, texts, counts))(F.lower(text))))
        passes += 1
    return out


def _leaks(items: Items):
    kind = pa.list_(
        pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])
    )

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([x for a, n in text_blocks(texts) for x in items.leaks(texts.slice(a, n))], kind)

    return leaks
