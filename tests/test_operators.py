"""Operators on small made-up rows and against plain Python on whole tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.functions.calendar import with_calendar_columns
from ridelake.operators import metrics
from ridelake.plans import jobs
from ridelake.schemas import RIDE_SCHEMA
from tests.compare import norm

UTC = dt.timezone.utc


def _ms(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _rides(spark, rows):
    """Rides from (field: value) dicts, made up for the tests; missing fields are NULL."""
    names = RIDE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RIDE_SCHEMA)


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "bronze_rides.parquet"))


def test_calendar_edges(spark):
    cases = [
        (1704067199999, (23, 1, 12, 2023)),
        (1704067200000, (0, 2, 1, 2024)),
        (1704542400000, (12, 7, 1, 2024)),
        (1709164800000, (0, 5, 2, 2024)),
        (None, (None, None, None, None)),
    ]
    df = _rides(spark, [{"ride_id": str(i), "start_time": None if ms is None else _ms(ms)} for i, (ms, _) in enumerate(cases)])
    got = {r.ride_id: (r.hour, r.day_of_week, r.month, r.year) for r in with_calendar_columns(df).collect()}
    assert [got[str(i)] for i in range(len(cases))] == [want for _, want in cases]


def test_city_metrics_worked_example(spark):
    df = _rides(spark, [
        {"city": "Utica", "fare_usd": 10.0}, {"city": "Utica", "fare_usd": 20.0},
        {"city": "Utica"}, {"city": None, "fare_usd": 30.0},
    ])
    got = {r.city: (r.avg_fare, r.total_rides) for r in metrics.city_metrics(df).collect()}
    assert got == {"Utica": (15.0, 3), None: (30.0, 1)}
    assert metrics.city_metrics(df.limit(0)).count() == 0


def test_hourly_total_across_days(spark):
    df = _rides(spark, [
        {"city": "Utica", "start_time": dt.datetime(2024, 1, 1, 8)},
        {"city": "Utica", "start_time": dt.datetime(2024, 1, 2, 8, 30)},
        {"city": None, "start_time": None},
    ])
    rows = [tuple(r) for r in metrics.hourly_patterns(df).collect()]
    assert rows == [(None, None, 1), ("Utica", 8, 2)]


def test_nan_fare_spreads_into_means(spark):
    df = _rides(spark, [{"city": "A", "fare_usd": float("nan")}, {"city": "A", "fare_usd": 5.0}])
    r = metrics.city_metrics(df).first()
    assert math.isnan(r.avg_fare)
    s = metrics.slice_metrics(df, ["city"], metrics.STANDARD_SLICE).first()
    assert s.fare_min == 5.0 and math.isnan(s.fare_max) and math.isnan(s.fare_sum)


def test_approx_distinct_within_bounds(spark, bronze):
    got = {r.city: r.distinct_riders for r in metrics.approx_distinct_riders_by_city(bronze).collect()}
    exact = {r.city: r.n for r in bronze.groupBy("city").agg(F.countDistinct("rider_id").alias("n")).collect()}
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * max(n, 1), city


def test_approx_quantiles_are_fares_of_the_city_near_exact_rank(spark, bronze):
    got = {r.city: (r.p50, r.p90, r.p99) for r in metrics.approx_fare_quantiles_by_city(bronze).collect()}
    fares: dict = {}
    for r in bronze.select("city", "fare_usd").collect():
        fares.setdefault(r.city, [])
        if r.fare_usd is not None and not math.isnan(r.fare_usd):
            fares[r.city].append(float(r.fare_usd))
    for city, values in fares.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[city]):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, v)
            assert min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_top_drivers_order(spark):
    df = _rides(spark, [{"driver_id": d} for d in ["b", "a", "b", "a", "c", None, None, None]])
    rows = [tuple(r) for r in metrics.top_drivers_by_rides(df, k=2).collect()]
    assert rows == [(1, "a", 2), (2, "b", 2)]


def test_refresh_twice_same_tables_and_sorted_hours(spark, sf001, tmp_path):
    from ridelake.plans.refresh import DERIVED_TABLES, RefreshPaths, refresh_ride_metrics

    paths = RefreshPaths(rides=os.path.join(sf001, "bronze_rides.parquet"), output_root=str(tmp_path))
    first = {r.table_name: r.row_count for r in refresh_ride_metrics(spark, paths).collect()}
    snap = {t: Counter(tuple(norm(v) for v in r) for r in spark.read.parquet(paths.table(t)).collect()) for t in DERIVED_TABLES}
    second = {r.table_name: r.row_count for r in refresh_ride_metrics(spark, paths).collect()}
    assert first == second
    for t in DERIVED_TABLES:
        assert Counter(tuple(norm(v) for v in r) for r in spark.read.parquet(paths.table(t)).collect()) == snap[t]
    files = glob.glob(os.path.join(paths.table("hourly_patterns"), "*.parquet"))
    import pyarrow.parquet as pq

    rows = pq.read_table(files[0]).to_pylist()
    keys = [((r["city"] is not None, r["city"] or ""), (r["hour"] is not None, r["hour"] or 0)) for r in rows]
    assert len(files) == 1 and keys == sorted(keys)


def test_publish_json_law(spark, sf001):
    from ridelake.functions.json_codec import decode_rides

    published = jobs.publish_rides_json(spark, sf001)
    assert published.where(F.col("key").isNotNull()).count() == 0
    env = published.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    back = decode_rides(env)
    rides = spark.read.parquet(os.path.join(sf001, "bronze_rides.parquet"))
    cols = back.columns
    want = rides.select(*[F.timestamp_millis(F.unix_millis(c)).alias(c) if c.endswith("_time") else F.col(c) for c in cols])
    assert Counter(tuple(norm(v) for v in r) for r in back.collect()) == Counter(tuple(norm(v) for v in r) for r in want.collect())


def test_formatted_ids_match_python(spark, sf001):
    got = jobs.format_ride_ids(spark, sf001).collect()
    assert got
    for r in got:
        number = None
        if r.ride_id is not None:
            tail = r.ride_id.rsplit("-", 1)[-1]
            number = int(tail) if tail.lstrip("-").isdigit() and "-" in r.ride_id else None
        if r.start_time is None or number is None:
            assert r.formatted_ride_id is None
        else:
            assert r.formatted_ride_id == f"RIDE-{r.start_time.strftime('%Y%m%d%H%M%S')}-{number}"
        if r.driver_id is not None and r.driver_id.rsplit("-", 1)[-1].isdigit():
            assert r.formatted_driver_id == "DRIVER-" + str(int(r.driver_id.rsplit("-", 1)[-1]))
    matches = sum(1 for r in got if r.ride_id_matches)
    assert matches > 0.9 * len(got)


def test_stream_dedup_drops_only_repeats_near_in_time(spark, sf001):
    from ridelake.functions.json_codec import decode_rides
    from ridelake.sources.topics import read_topic

    got = [tuple(norm(v) for v in r) for r in jobs.dedup_rides_by_id_stream(spark, sf001).collect()]
    topic = read_topic(spark, os.path.join(sf001, "ride_messages.parquet"))
    rides = decode_rides(topic, keep=["timestamp", "partition", "offset"]).orderBy("timestamp", "partition", "offset")
    seen, want = {}, Counter()
    for ride in rides.collect():
        starts = seen.setdefault(ride.ride_id, [])
        known = ride.ride_id is not None and ride.start_time is not None
        if not known or all(abs(ride.start_time - s) > dt.timedelta(hours=1) for s in starts):
            want[ride.ride_id] += 1
        if known:
            starts.append(ride.start_time)
    assert Counter(r[0] for r in got) == want


def test_adhoc_sql_over_derived_tables(spark, sf001, tmp_path):
    from ridelake.plans.refresh import RefreshPaths, refresh_ride_metrics

    refresh_ride_metrics(spark, RefreshPaths(rides=os.path.join(sf001, "bronze_rides.parquet"), output_root=str(tmp_path)))
    got = jobs.adhoc_ride_sql(
        spark, sf001,
        query="SELECT sum(total_rides) AS n FROM city_metrics UNION ALL SELECT count(*) FROM bronze_rides",
        derived_root=str(tmp_path),
    ).collect()
    assert got[0].n == got[1].n > 0
