"""Fingerprints of documents that tell equal texts and show where others differ.

A text is a Merkle tree: sections hold paragraphs, and paragraphs hold pieces
of some words. Every node's hash covers all bytes below it, so two texts are
equal if their roots are, and an edit changes only the branch above it.
Pieces and sections end where their own content says so, which keeps those
after an insertion as they were.

A fingerprint writes the tree as text: the root's hash, then the sections
separated by "/", their paragraphs by ";" and their pieces by ",", each piece
as eight hex digits of its hash and its length in bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.words import split_words, text_blocks

#: Words in a piece, on average.
PIECE_WORDS = 16
#: Paragraphs in a section, on average, where no blank line ends one.
SECTION_PARAGRAPHS = 8


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text, NULL being empty."""
    words = split_words(texts)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    breaks = np.zeros(len(words.hashes), np.int64)  # line breaks before each word
    if len(breaks):
        breaks[1:] = lines[words.starts[1:]] - lines[words.ends[:-1]]
    cut = np.flatnonzero((np.roll(words.hashes, 1) % np.uint64(PIECE_WORDS) == 0) | (breaks > 0))
    bounds = np.searchsorted(cut, words.first)
    out = []
    for t, text in enumerate(texts.to_pylist()):
        data = (text or "").encode()
        base = int(words.starts[words.first[t]]) if words.first[t] < words.first[t + 1] else 0
        lead = len(data) - len(data.lstrip(b"\t\n\v\f\r "))
        heads = cut[bounds[t] : bounds[t + 1]]
        heads = heads[heads > words.first[t]]
        places = [0, *(words.starts[heads] - base + lead).tolist(), len(data)]
        ends = [0, *breaks[heads].tolist()]
        sections: list[list[list[str]]] = [[[]]]
        hashes: list[list[list[bytes]]] = [[[]]]
        for k, gap in enumerate(ends):
            if gap:
                whole = _digest(b"".join(hashes[-1][-1]))
                if gap > 1 or whole[0] % SECTION_PARAGRAPHS == 0:
                    sections.append([])
                    hashes.append([])
                sections[-1].append([])
                hashes[-1].append([])
            piece = data[places[k] : places[k + 1]]
            own = _digest(piece)
            hashes[-1][-1].append(own)
            sections[-1][-1].append(f"{own[:4].hex()}{len(piece)}")
        root = _digest(b"".join(_digest(b"".join(_digest(b"".join(p)) for p in s)) for s in hashes))
        out.append(root.hex() + "=" + "/".join(";".join(",".join(p) for p in s) for s in sections))
    return out


def likeness(left: str, right: str) -> float:
    """The share of the longer text that stands in pieces common to both, 1 for equal roots.

    Sections that both have are settled at once; only the others are opened.
    """
    if left.split("=", 1)[0] == right.split("=", 1)[0]:
        return 1.0
    a, b = (Counter(x.split("=", 1)[1].split("/")) for x in (left, right))
    same = a & b
    common = sum(_size(section) * n for section, n in same.items())
    opened = [Counter(re.split("[,;]", "/".join((x - same).elements()).replace("/", ";"))) for x in (a, b)]
    total = max(sum(_size(p) * n for p, n in x.items()) for x in opened) + common
    common += sum(_size(piece) * n for piece, n in (opened[0] & opened[1]).items())
    return common / total if total else 0.0


def _size(branch: str) -> int:
    return sum(int(piece[8:]) for piece in re.split("[,;]", branch) if piece)


def edited_ranges(left: str, right: str) -> list[tuple[int, int]]:
    """Byte ranges of the left text whose pieces the right one lacks."""
    if left.split("=", 1)[0] == right.split("=", 1)[0]:
        return []
    there = set(re.split("[,;/]", right.split("=", 1)[1]))
    out, at = [], 0
    for piece in re.split("[,;/]", left.split("=", 1)[1]):
        end = at + int(piece[8:])
        if piece not in there:
            if out and out[-1][1] == at:
                out[-1] = (out[-1][0], end)
            else:
                out.append((at, end))
        at = end
    return out


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; NULL is fingerprinted as the empty text."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([f for a, n in text_blocks(texts) for f in fingerprints(texts.slice(a, n))], pa.string())

    return of(text)


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """``likeness`` of two fingerprint columns; NULL if either is."""

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())

    return of(left, right)
