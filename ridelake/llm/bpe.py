"""Byte-level BPE: texts to token ids and back, with a given public vocabulary.

A piece of text (a word with its leading space, a number, a run of marks)
starts as a doubly linked list of single-byte symbols. A priority queue holds
the ranks of all merges possible between neighbours; the lowest rank is merged
first, and entries whose symbols have since been merged are skipped. Pieces
recur, so each task remembers the ids of those it has met.

Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrow import map_blocks
from ridelake.llm.words import kept

#: How byte-level vocabularies cut text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Unicode white space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Cuts text between words only. Each cut is also one of PIECES, and this pattern is much faster to run.
WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Pieces that a task remembers before it starts afresh.
REMEMBERED = 250_000

#: A queue entry holds a merge's rank above the place of its left symbol.
PLACE_BITS = 40
PLACES = (1 << PLACE_BITS) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes get
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Strings:
    """A table of byte strings that are concatenated by number, without a Python loop."""

    def __init__(self, strings: Iterable[bytes]) -> None:
        strings = list(strings)
        self.sizes = np.array([len(s) for s in strings], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def concatenate(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self.data[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()


class BytePairs(dict):
    """Encoder and decoder for one vocabulary file; as a mapping, the ids of each piece met so far."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.task: int | None = None
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.single = [vocabulary[symbol] for symbol in byte_symbols()]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}.get
        strings = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        strings |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(strings) + 1
        self.vocabulary = Strings(strings.get(i, b"") for i in range(self.size))
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece, lowest rank first, leftmost first among equals."""
        ids = [self.single[b] for b in piece]
        if len(ids) == 1:
            return ids
        rank_of, merges = self.rank_of, self.merges
        queue = [
            rank << PLACE_BITS | i for i, pair in enumerate(pairwise(ids)) if (rank := rank_of(pair)) is not None
        ]
        heapify(queue)
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        while queue:
            entry = heappop(queue)
            i = entry & PLACES
            left, right, merged = merges[entry >> PLACE_BITS]
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one of the two symbols has been merged since
            ids[i], ids[j] = merged, -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if (rank := rank_of((merged, ids[k]))) is not None:
                    heappush(queue, rank << PLACE_BITS | i)
            h = before[i]
            if h >= 0 and (rank := rank_of((ids[h], merged))) is not None:
                heappush(queue, rank << PLACE_BITS | h)
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        pieces = PIECES.findall(word)
        if len(pieces) == 1:
            ids = array("i", self.merge(word.encode())).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids; strings of special tokens in the text become those tokens."""
        out = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out.extend(map(self.__getitem__, WORDS.findall(part)))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids; bytes that form no character become U+FFFD."""
        return self.vocabulary.concatenate(ids).decode("utf-8", errors="replace")


def byte_pairs(path: str) -> BytePairs:
    """One encoder per vocabulary file and Python process; each task starts without remembered words."""
    pairs = kept(f"byte pairs {path}", lambda: BytePairs(path))
    if (task := TaskContext.get()) is not None and pairs.task != task.taskAttemptId():
        pairs.clear()
        pairs.task = task.taskAttemptId()
    return pairs


def _decimals(size: int) -> Strings:
    return kept(f"decimals {size}", lambda: Strings(b"%d," % i for i in range(size)))


def encode_documents(documents: DataFrame, vocabulary: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document: the id, ``ids array<int>`` and whether they decode to the ``exact`` text.

    ``vocabulary`` is a tokenizer's JSON file that every executor can read.
    A NULL or empty text has an empty array. Repeated rows are encoded each;
    other columns are ignored.
    """

    def encode(block: pa.RecordBatch) -> dict:
        pairs = byte_pairs(vocabulary)
        texts = [t or "" for t in block.column(1).to_pylist()]
        ids = [pairs.encode(t) for t in texts]
        ends = np.cumsum([0, *map(len, ids)])
        values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return {
            "doc": block.column(0),
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
            "exact": [pairs.decode(i) == t for i, t in zip(ids, texts, strict=True)],
        }

    rows = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    return map_blocks(rows, "text", encode, "doc long, ids array<int>, exact boolean").withColumnRenamed("doc", doc)


def decode_documents(encoded: DataFrame, vocabulary: str, doc: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts of token ids: the id column and ``text``. NULL ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        pairs = byte_pairs(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [
                    pairs.decode(np.array(x.values.to_numpy() if x.is_valid else [], dtype=np.int64))
                    for x in part.column(1)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc", "text"])

    rows = encoded.select(F.col(doc).cast("long").alias("doc"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, "doc long, text string").withColumnRenamed("doc", doc)


def token_digests(documents: DataFrame, vocabulary: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every document and keep digests of both, to compare two runs or tokenizers.

    Columns: the id, ``n_tokens``, ``ids_sha256`` of the decimal ids joined by
    commas, ``decoded_sha256`` of the decoded text in UTF-8, and ``exact``,
    whether decoding gave the text back. Ids never leave the task.
    """

    def digest(block: pa.RecordBatch) -> dict:
        pairs = byte_pairs(vocabulary)
        decimals = _decimals(pairs.size)
        out: dict = {"doc": block.column(0), "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "exact": []}
        for t in block.column(1).to_pylist():
            ids = pairs.encode(t or "")
            decoded = pairs.decode(ids)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(decimals.concatenate(ids)[:-1]).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            out["exact"].append(decoded == (t or ""))
        return out

    rows = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    schema = "doc long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"
    return map_blocks(rows, "text", digest, schema).withColumnRenamed("doc", doc)
