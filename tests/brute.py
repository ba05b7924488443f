"""Plain-Python decoders written from the payload rules, one message at a time.

They are deliberately simple and independent of Spark, to check the Spark
jobs against on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import struct

import numpy as np

RIDE_TEXT = ("ride_id", "city", "ride_type", "driver_id", "rider_id")
RIDE_ORDER = (
    "ride_id", "city", "ride_type", "start_time", "end_time", "duration_minutes",
    "distance_miles", "fare_usd", "driver_id", "rider_id",
)
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
JSON_WS = " \t\n\r"
EPOCH = dt.datetime(1970, 1, 1)


class _Num:
    def __init__(self, kind: str, text: str):
        self.kind, self.text = kind, text


def _first_value(text: str):
    """The first JSON value of the text (trailing text ignored), or raise."""
    dec = json.JSONDecoder(
        parse_int=lambda s: _Num("int", s),
        parse_float=lambda s: _Num("float", s),
        parse_constant=lambda s: _Num("const", s),
    )
    body = text.lstrip(JSON_WS)
    value, _ = dec.raw_decode(body)
    return value


def _to_text(v, numbers=True):
    if isinstance(v, str):
        return v
    if isinstance(v, _Num) and numbers and v.kind != "const":
        return v.text
    raise ValueError("not text")


def _to_int(v, bounds):
    if isinstance(v, _Num) and v.kind == "int":
        n = int(v.text)
        if bounds[0] <= n <= bounds[1]:
            return n
    raise ValueError("not an integer in range")


def _to_float32(v):
    if isinstance(v, _Num) and v.kind in ("int", "float"):
        return float(np.float32(float(v.text)))
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
        return float(np.float32(float(v)))
    raise ValueError("not a number")


def decode_ride(value: bytes | None):
    """The ten ride fields as a tuple (times as epoch ms), or None when rejected."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        doc = _first_value(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    try:
        for name in RIDE_ORDER:
            v = doc.get(name)
            if v is None:
                out[name] = None
            elif name in RIDE_TEXT:
                out[name] = _to_text(v)
            elif name in ("start_time", "end_time"):
                out[name] = _to_int(v, INT64)
            elif name == "duration_minutes":
                out[name] = _to_int(v, INT32)
            else:
                out[name] = _to_float32(v)
    except ValueError:
        return None
    return tuple(out[n] for n in RIDE_ORDER)


MAX_EPOCH_MS = (2**63 - 1) // 1000


def ms_to_datetime(ms: int | None):
    """Epoch ms as a naive UTC datetime; beyond the timestamp range, None."""
    if ms is None or abs(ms) > MAX_EPOCH_MS:
        return None
    return EPOCH + dt.timedelta(milliseconds=ms)


def ride_row(decoded: tuple) -> tuple:
    """A decoded ride with times as naive UTC datetimes, as Spark returns them."""
    d = list(decoded)
    d[3], d[4] = ms_to_datetime(d[3]), ms_to_datetime(d[4])
    return tuple(d)


_LIFECYCLE_SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}$")


def decode_lifecycle(value: bytes | None):
    """(event_id, event_datetime, event_type) or None when rejected."""
    if value is None:
        return None
    try:
        doc = _first_value(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    try:
        eid = doc.get("event_id")
        eid = None if eid is None else _to_int(eid, INT32)
        dts = doc.get("event_datetime")
        dts = None if dts is None else _to_text(dts, numbers=False)
        etype = doc.get("event_type")
        etype = None if etype is None else _to_text(etype, numbers=False)
    except ValueError:
        return None
    parsed = None
    if dts is not None and _LIFECYCLE_SHAPE.match(dts):
        try:
            parsed = dt.datetime.strptime(dts, "%Y-%m-%d-%H-%M-%S")
        except ValueError:
            parsed = None
    return (eid, parsed, etype)


def single_document(value: bytes | None):
    """The payload parsed strictly as one JSON document, or a sentinel when it is not."""
    if value is None:
        return _INVALID
    try:
        return json.loads(bytes(value).decode("utf-8"), parse_int=lambda s: _Num("int", s),
                          parse_float=lambda s: _Num("float", s),
                          object_pairs_hook=_no_duplicates)
    except (UnicodeDecodeError, ValueError):
        return _INVALID


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


_INVALID = object()


def is_invalid(doc) -> bool:
    return doc is _INVALID


def f32(x: float) -> float:
    return float(np.float32(x))


def avro_zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_ride_bytes(ride: tuple) -> bytes:
    """A bare Avro record of the ride schema (times as epoch ms)."""
    out = bytearray()
    for name, v in zip(RIDE_ORDER, ride):
        if name in RIDE_TEXT:
            raw = v.encode("utf-8")
            out += avro_zigzag(len(raw)) + raw
        elif name in ("start_time", "end_time", "duration_minutes"):
            out += avro_zigzag(v)
        else:
            out += struct.pack("<f", v)
    return bytes(out)


def isnan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
