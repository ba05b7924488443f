"""Words and word n-grams of whole text columns as NumPy arrays.

A block of texts is handled at once: its UTF-8 bytes are one array, words are
found by byte class, and every word gets a 64-bit hash. No Python code runs
per word, so a task's time goes into array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    member = np.zeros(256, dtype=bool)
    for low, high in ranges:
        member[low : high + 1] = True
    return member


#: Everything but ASCII white space.
PRINTED = ~byte_class((0x09, 0x0D), (0x20, 0x20))
#: Digits, letters a-z and all characters beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return (x ^ (x >> np.uint64(32))) * _STEP ^ x


def kept(key: str, make: Callable[[], Any], fits: Callable[[Any], bool] = lambda _: True) -> Any:
    """What ``make`` gives, kept for later tasks of this Python process while ``fits`` accepts it.

    Function code reaches the executors by value, so module globals would
    start afresh with every task.
    """
    store = sys.__dict__.setdefault("_ridelake_kept", {})
    if key not in store or not fits(store[key]):
        store[key] = make()
    return store[key]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def make() -> tuple[np.ndarray, np.ndarray]:
        steps = np.full((2, max(n, BLOCK_BYTES * 3 // 2)), [[_ODD], [_ODD_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        return tuple(np.multiply.accumulate(steps, axis=1))

    forward, inverse = kept("powers", make, lambda p: len(p[0]) >= n)
    return forward[:n], inverse[:n]


@dataclass
class Words:
    """The words of a block of texts.

    ``data`` are the texts' bytes; word i is ``data[starts[i]:ends[i]]`` and
    has hash ``hashes[i]``; the words of text t are ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def ngram_starts(self, n: int) -> np.ndarray:
        """Words at which a run of n words of one text starts."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        return np.flatnonzero(room >= n)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Slices (start, length) of a text column of about BLOCK_BYTES each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    totals = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = int(np.searchsorted(totals, totals[start] + BLOCK_BYTES, side="right")) - 1
        stop = max(stop, start + 1)
        yield start, stop - start
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, NULL being empty, and where each text starts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, member: np.ndarray = PRINTED, lower: bool = False) -> Words:
    """Words are the longest runs of bytes in ``member``; ``lower`` first lower-cases A-Z."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = member[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``split_words`` gives to these words."""
    return np.concatenate([split_words(pa.array([w]), np.ones(256, dtype=bool)).hashes for w in words])


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _ODD + right)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every n consecutive words, in ``len(hashes) - n + 1`` places (none if there are fewer words).

    Runs of 1, 2, 4, ... words are joined, so the cost grows with log n.
    """
    places = len(hashes) - n + 1
    if places <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, done, run, size = None, 0, hashes, 1
    while True:
        if n & size:
            part = run[done : done + places]
            out = part if out is None else _join(out, part)
            done += size
        if done == n:
            return out
        run = _join(run[:-size], run[size:])
        size *= 2


def sliding(values: np.ndarray, n: int, best: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or by ``best`` another extreme) of every n consecutive values."""
    places = len(values) - n + 1
    if places <= 0:
        return values[:0]
    run, size = values, 1
    while size * 2 <= n:
        run = best(run[:-size], run[size:])
        size *= 2
    return best(run[:places], run[n - size : n - size + places])
