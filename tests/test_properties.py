"""Property tests: aggregates agree with plain Python on generated rides."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.operators import metrics
from ridelake.schemas import RIDE_SCHEMA

CITIES = st.sampled_from(["Utica", "utica", " Utica", "Albany", None])
FARES = st.one_of(st.none(), st.floats(min_value=5, max_value=80, width=32), st.just(float("nan")))
RIDES = st.lists(st.tuples(CITIES, FARES, st.one_of(st.none(), st.integers(-5, 300))), max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=RIDES)
def test_city_metrics_match_python(spark, rows):
    names = RIDE_SCHEMA.fieldNames()
    data = [tuple({"city": c, "fare_usd": f, "duration_minutes": m}.get(n) for n in names) for c, f, m in rows]
    got = {r.city: r for r in metrics.city_metrics(spark.createDataFrame(data, RIDE_SCHEMA)).collect()}
    groups: dict = {}
    for c, f, m in rows:
        groups.setdefault(c, []).append((f, m))
    assert set(got) == set(groups)
    for city, members in groups.items():
        r = got[city]
        assert r.total_rides == len(members)
        fares = [f for f, _ in members if f is not None]
        if not fares:
            assert r.avg_fare is None
        elif any(math.isnan(f) for f in fares):
            assert math.isnan(r.avg_fare)
        else:
            assert math.isclose(r.avg_fare, sum(fares) / len(fares), rel_tol=1e-12)
        minutes = [m for _, m in members if m is not None]
        assert (r.avg_duration is None) if not minutes else math.isclose(r.avg_duration, sum(minutes) / len(minutes))


def test_counts_sum_to_the_row_count(spark, sf001):
    rides = spark.read.parquet(os.path.join(sf001, "bronze_rides.parquet"))
    n = rides.count()
    assert metrics.city_metrics(rides).agg(F.sum("total_rides")).first()[0] == n
    assert metrics.hourly_patterns(rides).agg(F.sum("rides_per_hour")).first()[0] == n
    assert metrics.driver_metrics(rides).agg(F.sum("total_rides")).first()[0] == n
    assert metrics.weekday_hour_patterns(rides).agg(F.sum("rides")).first()[0] == n
    mix = metrics.ride_type_mix_by_city(rides).groupBy("city").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in mix)


FIELDS = ["ride_id", "city", "ride_type", "start_time", "end_time", "duration_minutes", "distance_miles",
          "fare_usd", "driver_id", "rider_id", "tip_usd", "RIDE_ID"]
SCALARS = st.one_of(
    st.none(), st.booleans(), st.text(max_size=8),
    st.integers(-(2**40), 2**40), st.sampled_from([2**31, -(2**31) - 1, 2**63 - 1, 2**64, 10**16]),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.sampled_from(["NaN", "1.5", "2024-01-01T00:00:00Z"]),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.text(max_size=3), SCALARS, max_size=2))
TEXT_FIELDS = {"ride_id", "city", "ride_type", "driver_id", "rider_id"}
TEXT_VALUES = st.one_of(st.none(), st.booleans(), st.text(max_size=8), st.integers(-(2**70), 2**70))


@st.composite
def objects(draw):
    """Ride-like objects. Text fields get strings, integers, booleans or null: the text a fractional
    number or a nested value would become is left open."""
    keys = draw(st.lists(st.sampled_from(FIELDS), max_size=6, unique=True))
    return {k: draw(TEXT_VALUES if k in TEXT_FIELDS else VALUES) for k in keys}


@st.composite
def payloads(draw):
    """Payloads made up for the test: JSON objects with fitting or unfitting fields, or random bytes."""
    import json

    kind = draw(st.integers(0, 3))
    if kind == 0:
        return draw(st.one_of(st.none(), st.binary(max_size=40)))
    text = json.dumps(draw(objects()))
    if kind == 2:
        text = text + draw(st.sampled_from([" trailing", "}", "", " "]))
    if kind == 3:
        text = text[: draw(st.integers(0, len(text)))]
    return text.encode("utf-8")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads(), min_size=1, max_size=30))
def test_json_decode_never_fails_and_matches_python(spark, batch):
    from collections import Counter

    from ridelake.functions.json_codec import decode_rides, rejected_messages
    from ridelake.schemas import ENVELOPE_SCHEMA
    from tests import brute
    from tests.compare import norm

    rows = [(None, p, "t", 0, i, None, 0, None) for i, p in enumerate(batch)]
    msgs = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    accepted = decode_rides(msgs).collect()
    rejected = rejected_messages(msgs).count()
    assert len(accepted) + rejected == len(batch)
    want = Counter()
    for p in batch:
        d = brute.decode_ride(p)
        if d is not None:
            want[tuple(norm(v) for v in brute.ride_row(d))] += 1
    assert Counter(tuple(norm(v) for v in r) for r in accepted) == want
