"""Repair the order of turns in conversations by the cheapest edits.

A sound conversation is empty, or alternates user and assistant turns from a
user to an assistant, with or without a system turn in front. Its turns are
aligned with that pattern at every length it can have, and the cheapest
alignment says which turns to keep, relabel, delete or insert.

Conversations pass through tasks as sorted rows. Of each one only a few bytes
a turn are held, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved

DELETE, INSERT, RELABEL, TRUNCATED = 2, 5, 1, 5
#: Faults of a turn; a blank or repeated one is always deleted.
SOUND, CUT, REPEATED, BLANK = range(4)
FAR = 1 << 28
#: Columns of costs that are held at once; those between are worked out again when the alignment is read back.
STRIDE = 256

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
AUDIT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class _Alignment:
    """Costs of aligning the turns from each one on with the last ``r`` symbols of the pattern.

    All lengths of the pattern end alike, so one table serves them all. Only
    lengths within ``fewer`` and ``more`` of the turns left are filled in.
    ``plain`` is for a pattern that starts with a user, or in its midst;
    ``led`` for one that still has its system turn to come.
    """

    def __init__(self, initials: str, faults: bytes, fewer: int, more: int):
        self.initials, self.faults, self.fewer, self.width = initials, faults, fewer, fewer + more + 1
        free = np.array([f < REPEATED for f in faults], np.int64)
        self.left = np.append(np.cumsum(free[::-1])[::-1], 0)
        lengths = np.arange(self.width) - fewer
        plain = self._with_inserts(np.where(lengths == 0, 0, FAR), lengths)
        self.held = {len(faults): (plain, np.full(self.width, FAR))}
        self.block: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        costs = self.held[len(faults)]
        for turn in range(len(faults) - 1, -1, -1):
            costs = self._before(turn, costs)
            if turn % STRIDE == 0:
                self.held[turn] = costs

    def lengths(self, turn: int) -> np.ndarray:
        return np.arange(self.width) + int(self.left[turn]) - self.fewer

    @staticmethod
    def _with_inserts(costs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        costs = np.where(lengths < 0, FAR, costs)
        return np.minimum(np.minimum.accumulate(costs - INSERT * lengths) + INSERT * lengths, FAR)

    def match(self, turn: int, lengths: np.ndarray) -> np.ndarray:
        """The cost of turning this turn into the next symbol of a pattern with so many left."""
        wanted = np.where(lengths % 2 == 0, "u", "a")
        return (wanted != self.initials[turn]) * RELABEL + TRUNCATED * (self.faults[turn] == CUT)

    def _before(self, turn: int, after: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        plain, led = after
        if self.faults[turn] >= REPEATED:
            return np.minimum(plain + DELETE, FAR), np.minimum(led + DELETE, FAR)
        lengths = self.lengths(turn)
        shifted, led = np.append(plain[1:], FAR), np.append(led[1:], FAR) + DELETE
        if self.initials[turn] == "s":
            starts = (lengths >= 2) & (lengths % 2 == 0)
            led = np.minimum(led, np.where(starts, shifted + TRUNCATED * (self.faults[turn] == CUT), FAR))
        plain = np.minimum(shifted + DELETE, np.where(lengths > 0, plain + self.match(turn, lengths), FAR))
        return self._with_inserts(plain, lengths), np.minimum(led, FAR)

    def costs(self, turn: int) -> tuple[np.ndarray, np.ndarray]:
        if turn in self.held:
            return self.held[turn]
        if turn not in self.block:
            first = turn // STRIDE * STRIDE
            last = min(first + STRIDE, len(self.faults))
            self.block, costs = {}, self.held[last]
            for k in range(last - 1, first, -1):
                costs = self.block[k] = self._before(k, costs)
        return self.block[turn]

    def best(self) -> int:
        plain, led = self.costs(0)
        return int(min(plain[self.lengths(0) % 2 == 0].min(), led.min()))

    def audit(self) -> str:
        """The edits of the cheapest alignments over all lengths, least in ASCII order."""
        best, turn, letters = self.best(), 0, []
        plain, led = self.costs(0)
        even = self.lengths(0) % 2 == 0
        # Pattern lengths that still share the least edits so far, as places in the table.
        open_plain, open_led = np.flatnonzero((plain == best) & even), np.flatnonzero(led == best)
        while True:
            plain, led = self.costs(turn)
            lengths = self.lengths(turn)
            if turn == len(self.faults):
                remaining = int(lengths[open_plain].min())
                return "".join(letters) + "I" * remaining
            following, following_led = self.costs(turn + 1)
            forced = self.faults[turn] >= REPEATED
            step = 0 if forced else 1

            def reaches(places: np.ndarray, table: np.ndarray, costs: np.ndarray, move: int, price) -> np.ndarray:
                inside = (places + move >= 0) & (places + move < self.width)
                ahead = np.where(inside, table[np.clip(places + move, 0, self.width - 1)], FAR)
                return (ahead < FAR) & (ahead + price == costs[places])

            gone = reaches(open_plain, following, plain, step, DELETE)
            gone_led = reaches(open_led, following_led, led, step, DELETE)
            if gone.any() or gone_led.any():
                letters.append("D")
                open_plain, open_led, turn = open_plain[gone] + step, open_led[gone_led] + step, turn + 1
                continue
            added = (lengths[open_plain] > 0) & reaches(open_plain, plain, plain, -1, INSERT)
            if added.any():
                letters.append("I")
                open_plain, open_led = open_plain[added] - 1, open_led[:0]
                continue
            price = self.match(turn, lengths[open_plain])
            matched = (lengths[open_plain] > 0) & reaches(open_plain, following, plain, 0, price)
            kept = matched & (price % TRUNCATED == 0)
            kept_led = np.zeros(len(open_led), bool)
            if self.initials[turn] == "s":
                kept_led = reaches(open_led, following, led, 1, TRUNCATED * (self.faults[turn] == CUT))
            if kept.any() or kept_led.any():
                letters.append("K")
                open_plain = np.union1d(open_plain[kept], open_led[kept_led] + 1)
            else:
                letters.append("R")
                open_plain = open_plain[matched]
            open_led, turn = open_led[:0], turn + 1


def align(initials: str, faults: bytes) -> tuple[int, str]:
    """The least cost of repairing turns with these role initials and faults, and the edits that do it.

    A first alignment stays near equal lengths. Its cost bounds how far the
    length of a cheaper one can differ, and the band is widened to that.
    """
    unavoidable = DELETE * sum(f >= REPEATED for f in faults)
    free = sum(f < REPEATED for f in faults)
    fewer, more = 4, 2
    while True:
        table = _Alignment(initials, faults, fewer, more)
        spare = table.best() - unavoidable
        # A system turn has no symbol among those counted, hence one more.
        need = min(spare // DELETE + 1, free), spare // INSERT + 1
        if fewer >= need[0] and more >= need[1]:
            return table.best(), table.audit()
        fewer, more = max(fewer, need[0]), max(more, need[1])


def edit_turns(audit: str, roles: Iterator[tuple[str, object]]) -> Iterator[tuple[str, object | None]]:
    """Apply edits to (role, content) pairs; an inserted turn has no content."""
    started = assistant = False
    for letter in audit:
        role, content = next(roles) if letter != "I" else ("", None)
        if letter == "D":
            continue
        if letter == "K" and not started and role[:1] == "s":
            started = True
            yield role, content
            continue
        yield (role if letter == "K" else "assistant" if assistant else "user"), content
        started, assistant = True, not assistant


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _audit(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its sorted turns (conv_id, turn, initial, fault, digest)."""
    align_short = lru_cache(maxsize=1 << 16)(align)
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        seen, initials, faults = set(), [], bytearray()
        first = last = None
        different = 0
        for _, turn, initial, fault, digest in turns:
            if fault != BLANK and digest in seen:
                fault = REPEATED
            seen.add(digest)
            initials.append(initial or " ")
            faults.append(fault)
            if turn is not None and turn != last:
                first, last, different = turn if first is None else first, turn, different + 1
        text = "".join(initials)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(text, text[1:])))
        cost, audit = (align_short if len(text) <= 64 else align)(text, bytes(faults))
        gaps = last - first + 1 - different if different else 0
        yield conversation, gaps, faults.count(BLANK), faults.count(REPEATED), faults.count(CUT), illegal, cost, audit


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)


def _fault(text: Column) -> Column:
    bare = F.rtrim(text, F.lit(SPACE))
    return F.when(bare == "", BLANK).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` (conv_id, turn, role, text), and the cheapest edits that mend it.

    Turns stand in the order of ``turn`` (missing ones first), then role and
    text. Returns one row per conversation:
    - ``gaps``: turn numbers missing between the first and the last.
    - ``blank``, ``duplicate``, ``truncated``: turns without text, turns that
      repeat an earlier one, and turns that don't end in ``.``, ``!`` or
      ``?``. Each turn counts for the first fault it has.
    - ``illegal``: neighbours whose roles may not follow each other.
    - ``cost`` and ``audit``: the cheapest edits, a letter each (Keep, Relabel,
      Delete, Insert); of equally cheap ones the first in ASCII order.

    A missing role or text reads as one space. Turns without a conv_id form a
    conversation of their own. Other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = _sorted(_turns(turns), "turn", "role", "text")
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))
    rows = rows.select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), _fault(F.col("text")).alias("fault"), digest.alias("digest")
    )
    schema = pa.schema(
        [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string())]
    )
    return rows.mapInArrow(lambda batches: _batches(_audit(_rows(batches)), schema), AUDIT)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        audit = next(group)[4]
        edited = edit_turns(audit, ((role, text) for _, _, role, text, _ in group))
        for position, (role, text) in enumerate(edited):
            yield conversation, position, role, text or ""


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended turns: ``conv_id, position, role, text``, by the edits that ``audit_conversations`` found.

    The turns of a conversation come out one after the other in one
    partition, so that they can be written or hashed as a stream.
    """
    marks = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(marks)
    rows = _sorted(rows.withColumn("is_turn", F.col("audit").isNull()), "is_turn", "turn", "role", "text").drop("is_turn")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return rows.mapInArrow(
        lambda batches: _batches(_repair(_rows(batches)), schema), "conv_id bigint, position bigint, role string, text string"
    )


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, position, role, text in turns:
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of the ``role:text`` lines of each conversation that ``repair_conversations`` gave."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return repaired.mapInArrow(lambda batches: _batches(_digest(_rows(batches)), schema), "conv_id bigint, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation in ``conversations`` (conv_id) and a digest of its mended turns.

    One without turns counts as empty: no faults, no edits.
    """
    audits = saved(audit_conversations(turns), "conversation-audits")
    digests = conversation_digests(repair_conversations(turns, audits))
    report = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (audits, digests):
        part = part.withColumnRenamed("conv_id", "id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
