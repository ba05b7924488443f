"""Bring conversations of different layouts into one chat format for training.

A record is a JSON object. The set of its nested field paths is hashed, and
the hash selects a declarative mapping from that layout to turns of a role
and a text. Turns are then written with markers, and the places of the
assistant's texts are returned as the loss mask.

A text may itself contain marker strings. Each gets one more backslash after
its first character, which reading back takes away again, so every text can
be restored exactly and none can forge a turn.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
END = "<|end|>\n"
#: A marker of this or another common chat format, with the backslashes that escape it.
MARKER = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
TURN = re.compile(r"<\|turn ([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

FORMATTED = (
    "struct<turns: array<struct<role: string, text: string>>, formatted: string, loss: array<struct<low: int, high: int>>>"
)


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    Either ``turns`` names a list, whose items hold ``role`` and ``text``, or
    ``fields`` gives the role of each field in order. Fields of one role that
    follow each other are one turn, joined by a blank line.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: dict[str, str] = field(default_factory=dict)

    def paths(self) -> frozenset[str]:
        if self.turns:
            return frozenset({self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"})
        return frozenset(self.fields)

    def read(self, record: dict[str, Any]) -> list[tuple[str, str]]:
        if self.turns:
            # Where the field is called role, it holds role names already, and any name is kept.
            role = _text if self.role == "role" else _role
            return [(role(t.get(self.role)), _text(t.get(self.text))) for t in record[self.turns]]
        out: list[tuple[str, str]] = []
        for name, role in self.fields.items():
            text = _text(record.get(name))
            if out and out[-1][0] == role:
                if text:
                    out[-1] = (role, f"{out[-1][1]}\n\n{text}")
            else:
                out.append((role, text))
        return out


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout("turns", "speaker", "text"),
    Layout(fields={"prompt": "user", "completion": "assistant"}),
    Layout(fields={"prompt": "user", "response": "assistant"}),
    Layout(fields={"question": "user", "answer": "assistant"}),
    Layout(fields={"instruction": "user", "output": "assistant"}),
    Layout(fields={"instruction": "user", "input": "user", "output": "assistant"}),
    Layout(fields={"system": "system", "prompt": "user", "response": "assistant"}),
)


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _role(value: Any) -> str:
    return ROLES.get(_text(value), _text(value))


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """The paths of all fields of a JSON value, list items being written as []."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{prefix}.{k}".lstrip("."), *field_paths(v, f"{prefix}.{k}".lstrip("."))}}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{prefix}[]")}
    return set()


def schema_fingerprint(paths: set[str] | frozenset[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def escape(text: str) -> str:
    return MARKER.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return MARKER.sub(lambda m: m[1] + m[2][:-1], text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the assistant's texts stand in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"<|turn {quote(role, safe=' ')}|>\n", escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``write_turns`` was given."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_records(records: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns, formatted text and loss mask (character ranges) of JSON records.

    NULL for a record that is NULL, is no JSON object or has an unknown
    layout. A list without turns gives an empty text.
    """
    known = {schema_fingerprint(layout.paths()): layout for layout in layouts}
    known |= {schema_fingerprint({layout.turns}): layout for layout in layouts if layout.turns}

    def convert(record: str | None) -> dict | None:
        try:
            value = json.loads(record or "null")
        except ValueError:
            return None
        layout = known.get(schema_fingerprint(field_paths(value))) if isinstance(value, dict) else None
        if layout is None or layout.turns and not isinstance(value[layout.turns], list):
            return None
        turns = layout.read(value)
        formatted, loss = write_turns(turns)
        return {
            "turns": [{"role": r, "text": t} for r, t in turns],
            "formatted": formatted,
            "loss": [{"low": a, "high": b} for a, b in loss],
        }

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    span = pa.struct([("low", pa.int32()), ("high", pa.int32())])
    kind = pa.struct([("turns", pa.list_(turn)), ("formatted", pa.string()), ("loss", pa.list_(span))])

    @F.arrow_udf(FORMATTED)
    def of(column: pa.Array) -> pa.Array:
        return pa.array([convert(r) for r in column.to_pylist()], kind)

    return of(records)


def read_back(formatted: Column, loss: Column) -> Column:
    """Restore turns and trained-on text from the formatted text alone, as digests.

    A struct of ``n_turns``, ``turns_sha256`` (role, line break, text and line
    break of each turn), ``loss_chars`` and ``loss_sha256`` (all text under
    the mask, unescaped) and ``formatted_chars``.
    """

    def digest(text: str | None, spans: list[dict] | None) -> dict:
        turns = read_turns(text or "")
        trained = "".join(unescape((text or "")[s["low"] : s["high"]]) for s in spans or [])
        return {
            "n_turns": len(turns),
            "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            "loss_chars": len(trained),
            "loss_sha256": sha256(trained.encode()).hexdigest(),
            "formatted_chars": len(text or ""),
        }

    names = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def of(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), masks.to_pylist(), strict=True)
        return pa.array([digest(t, m) for t, m in rows], pa.struct(list(names.items())))

    return of(formatted, loss)
