"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("bronze_rides", "ride_messages", "avro_ride_messages", "lifecycle_messages", "ride_status_messages")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, round_floats: bool = True):
    """A hashable form of one value; floats rounded to 9 digits unless asked not to."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value) or not round_floats:
            return value
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return norm(float(value), round_floats)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, round_floats) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, round_floats) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, round_floats) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _coarse(value):
    """A sort key that ignores the last digits of floats."""
    if isinstance(value, float) and not math.isnan(value) and not math.isinf(value):
        return ("f", float(f"{value:.5g}"))
    if isinstance(value, tuple):
        return ("t", tuple(_coarse(v) for v in value))
    return ("v", repr(value))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), floats within a relative 1e-9.

    Sums and means may differ in their last digits when rows are added in
    another order, so floats are compared with a tolerance.
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_norm = [tuple(norm(v, round_floats=False) for v in r) for r in s_rows]
    d_norm = [tuple(norm(v, round_floats=False) for v in r) for r in d_rows]
    assert len(s_norm) == len(d_norm), f"{len(s_norm)} vs {len(d_norm)} rows"
    if not ordered:
        s_norm = sorted(s_norm, key=lambda r: tuple(_coarse(v) for v in r))
        d_norm = sorted(d_norm, key=lambda r: tuple(_coarse(v) for v in r))
    bad = [(a, b) for a, b in zip(s_norm, d_norm) if not _close(a, b)]
    if bad and not ordered:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        missing = list((d_count - s_count).elements())[:5]
        extra = list((s_count - d_count).elements())[:5]
        assert not bad, f"{len(bad)} rows differ; missing {missing}; extra {extra}"
    assert not bad, f"{len(bad)} rows differ, first {bad[:3]}"
