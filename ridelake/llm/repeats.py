"""Remove long passages that stand more than once in a corpus.

A window is a run of 35 words. Every word of a window whose words also start
anywhere else, in the same document or another, is removed.

The corpus is its own reference, so it is cut into shards in which equal
windows always meet: a window belongs to the six-word sequence in it with the
smallest hash, its anchor. Only anchors that occur twice can hold repeats.
The passages around such an anchor form a shard, and a suffix automaton over
the shard counts how often each window occurs while its passages stream
through it. An automaton goes only to the task that has its passages, instead
of to every task, so no table that grows with the corpus is ever broadcast.
Anchors with very many different passages are counted window by window,
which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrow import map_blocks
from ridelake.llm.near_copies import text_key
from ridelake.llm.tables import saved
from ridelake.llm.words import Words, mix, ngram_hashes, sliding, split_words, text_blocks

WINDOW_WORDS = 35
ANCHOR_WORDS = 6
#: Different passages of one anchor that one automaton takes; larger shards are counted by window.
SHARD_PASSAGES = 2000

KEY = "struct<a: bigint, b: bigint>"
_PER_WINDOW = WINDOW_WORDS - ANCHOR_WORDS + 1


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows start, their anchors' hashes, and the hashes of all six-word sequences."""
    at = words.ngram_starts(WINDOW_WORDS)
    sequences = ngram_hashes(words.hashes, ANCHOR_WORDS)
    return at, sliding(sequences, _PER_WINDOW)[at] if len(at) else np.zeros(0, np.uint64), sequences


def anchor_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every place at which the anchor of some window stands, and its hash."""
    at, anchors, sequences = window_anchors(words)
    if not len(at):
        return at, anchors
    around = np.zeros(len(sequences) + _PER_WINDOW - 1, np.uint64)
    around[at + _PER_WINDOW - 1] = anchors
    places = np.flatnonzero((sliding(around, _PER_WINDOW, np.maximum) == sequences) & (sequences > 0))
    return places, sequences[places]


class SuffixAutomaton:
    """All substrings of the added sequences, with the number of places at which each starts."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, p: int, symbol: int, q: int) -> int:
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(symbol) == q:
            self.next[p][symbol] = clone
            p = self.link[p]
        return clone

    def add(self, sequence: list[int], times: int) -> None:
        last = 0
        for symbol in sequence:
            p, q = last, self.next[last].get(symbol)
            if q is not None:
                last = self._split(p, symbol, q)
            else:
                last = self._state(self.length[p] + 1, {}, 0)
                while p >= 0 and symbol not in self.next[p]:
                    self.next[p][symbol] = last
                    p = self.link[p]
                if p >= 0:
                    self.link[last] = self._split(p, symbol, self.next[p][symbol])
            self.count[last] += times

    def close(self) -> None:
        """Sum the counts up; no sequence may follow."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, sequence: list[int], size: int) -> list[bool]:
        """For every run of ``size`` symbols of a sequence that was added: does it occur twice or more?"""
        state, matched, out = 0, 0, []
        for symbol in sequence:
            state, matched = self.next[state][symbol], min(matched + 1, size)
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if matched == size:
                out.append(self.count[state] > 1)
        return out


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last place of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1], axis=1)


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (anchor, passage, times), sorted by anchor, to the repeated windows of each passage."""

    def match(rows: pa.Table) -> pa.RecordBatch:
        words = split_words(rows["passage"].combine_chunks().cast(pa.string()))
        symbols, first = words.hashes.tolist(), words.first.tolist()
        anchors, times = rows["anchor"].to_numpy(), rows["times"].to_pylist()
        of, spans = [], []
        heads = np.flatnonzero(np.append(True, np.diff(anchors) != 0)).tolist()
        for a, b in zip(heads, [*heads[1:], len(anchors)], strict=True):
            automaton = SuffixAutomaton()
            sequences = [symbols[first[k] : first[k + 1]] for k in range(a, b)]
            for sequence, n in zip(sequences, times[a:b], strict=True):
                automaton.add(sequence, n)
            automaton.close()
            for k, sequence in enumerate(sequences, a):
                for span in _runs(np.array(automaton.repeated(sequence, WINDOW_WORDS))).tolist():
                    of.append(k)
                    spans.append(span)
        low, high = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        passage = rows["passage"].combine_chunks().take(pa.array(of, pa.int64()))
        return pa.RecordBatch.from_arrays([passage, pa.array(low), pa.array(high)], ["passage", "low", "high"])

    waiting: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        anchors = waiting["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
        if whole:
            yield match(waiting.slice(0, whole))
            waiting = waiting.slice(whole)
    if waiting is not None:
        yield match(waiting)


def _windows(block: pa.RecordBatch) -> dict:
    """Every window of some passages by a 128-bit hash."""
    words = split_words(block.column(0).cast(pa.string()))
    at = words.ngram_starts(WINDOW_WORDS)
    of = np.searchsorted(words.first, at, side="right") - 1
    return {
        "passage": block.column(0).take(pa.array(of)),
        "place": at - words.first[of],
        "times": block.column(1).take(pa.array(of)),
        "a": ngram_hashes(words.hashes, WINDOW_WORDS)[at].view(np.int64),
        "b": ngram_hashes(mix(words.hashes + np.uint64(1)), WINDOW_WORDS)[at].view(np.int64),
    }


def _by_key(rows: DataFrame) -> DataFrame:
    """Name passages by 96 bits each, so that their texts needn't be shuffled again."""
    return rows.withColumn("passage", F.struct(F.xxhash64("passage").alias("a"), F.crc32("passage").alias("b")))


def _crowded_windows(passages: DataFrame) -> DataFrame:
    """The repeated windows of passages from crowded anchors, counted over all tasks."""
    schema = "passage binary, place long, times long, a long, b long"
    windows = _by_key(map_blocks(passages.select("passage", "times"), "passage", _windows, schema))
    often = windows.groupBy("a", "b").agg(F.sum("times").alias("total")).where("total > 1")
    return windows.join(often, ["a", "b"]).select("passage", F.col("place").alias("low"), F.col("place").alias("high"))


def _cut_passages(texts: DataFrame) -> DataFrame:
    """The passages around the given anchors of each text: runs of windows that share an anchor."""

    def cut(block: pa.RecordBatch) -> dict:
        words = split_words(block.column(1))
        at, anchors, _ = window_anchors(words)
        of = np.searchsorted(words.first, at, side="right") - 1
        lists = block.column(3)
        owner = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
        spread = np.uint64(0xA0761D6478BD642F)
        wanted = mix(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * spread)
        keep = np.isin(mix(anchors + of.astype(np.uint64) * spread), wanted)
        at, anchors, of = at[keep], anchors[keep], of[keep]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(at))[: len(heads)] - 1
        low, high = words.starts[at[heads]].tolist(), words.ends[at[tails] + WINDOW_WORDS - 1].tolist()
        data = words.data.tobytes()
        rows = pa.array(of[heads])
        return {
            "key": block.column(0).take(rows),
            "copies": block.column(2).take(rows),
            "anchor": anchors[heads].view(np.int64),
            "start": at[heads] - words.first[of[heads]],
            "passage": pa.array([data[a:b] for a, b in zip(low, high, strict=True)], pa.binary()),
        }

    schema = f"key {KEY}, copies long, anchor long, start long, passage binary"
    return map_blocks(texts.select("key", "text", "copies", "anchors"), "text", cut, schema)


def repeated_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``key`` (``text_key`` of a text) and ``spans``, the ranges of its words that stand in repeated windows."""
    rows = documents.select(text_key(F.col(text)).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def anchors(block: pa.RecordBatch) -> dict:
        words = split_words(block.column(1))
        places, hashes = anchor_places(words)
        of = np.searchsorted(words.first, places, side="right") - 1
        return {"key": block.column(0).take(pa.array(of)), "anchor": hashes.view(np.int64)}

    found = map_blocks(rows, "text", anchors, f"key {KEY}, anchor long")
    found = saved(found.groupBy("key", "anchor").agg(F.count(F.lit(1)).alias("n")), "anchors")
    twice = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    wanted = found.join(twice, "anchor").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    texts = rows.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    passages = saved(_cut_passages(texts.join(wanted, "key")), "passages")

    reference = passages.groupBy("anchor", "passage").agg(F.sum("copies").alias("times"))
    sizes = passages.groupBy("anchor").agg(F.approx_count_distinct("passage").alias("different"))
    crowded = sizes.where(F.col("different") > SHARD_PASSAGES).select("anchor")
    shards = reference.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    matched = shards.select("anchor", "passage", "times").mapInArrow(_match_shards, "passage binary, low long, high long")
    matched = _by_key(matched).union(_crowded_windows(reference.join(crowded, "anchor", "left_semi")))
    spans = _by_key(passages.select("passage", "key", "start")).join(matched, "passage")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + WINDOW_WORDS).alias("high"))
    return spans.groupBy("key").agg(F.collect_list(span).alias("spans"))


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Cut repeated passages out of every text and add ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space. What is left of a text keeps
    its white space; a text without repeats stays as it is, NULL included.
    Texts that stand in several rows are repeats of each other. All rows and
    other columns stay; columns already called like the new ones are replaced.
    """
    names = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    rows = documents.select(F.struct(*names).alias("row"), text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    rows = rows.join(saved(repeated_spans(documents, text), "spans"), "key", "left")
    cut = F.arrow_udf(_cut, "text string, n_words long, n_removed long")
    cut = cut(F.col("text"), F.col("spans.low"), F.col("spans.high"))
    rows = rows.select("row", cut.alias("cut"))
    kept = [F.col("cut.text").alias(text) if c == text else F.col("row")[c].alias(c) for c in names]
    return rows.select(*kept, "cut.n_words", "cut.n_removed")


def _cut(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    out, total, removed = [], [], []
    for start, length in text_blocks(texts):
        words = split_words(texts.slice(start, length))
        total += np.diff(words.first).tolist()
        for k in range(length):
            low, whole = lows[start + k], texts[start + k]
            if not low.is_valid or not len(low):
                out.append(whole.as_py())
                removed.append(0)
                continue
            a, b = words.first[k], words.first[k + 1]
            change = np.zeros(b - a + 1, np.int64)
            np.add.at(change, low.values.to_numpy(), 1)
            np.add.at(change, highs[start + k].values.to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            stops = np.append(words.starts[a:b], words.ends[b - 1])
            kept = [words.data[stops[i] : stops[j + 1]].tobytes() for i, j in _runs(~gone).tolist()]
            out.append(b"".join(kept).decode())
            removed.append(int(gone.sum()))
    return pa.StructArray.from_arrays(
        [pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
        ["text", "n_words", "n_removed"],
    )
