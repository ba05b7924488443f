"""Recovered rides, backfilled tips and the demand forecast."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from ridelake.operators.reports import forecast_city_demand
from ridelake.schemas import ENVELOPE_SCHEMA


def envelopes(spark, payloads):
    arrived = dt.datetime(2025, 1, 1)
    rows = [(None, None if p is None else p.encode(), "t", 0, i, arrived, 0, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    cutoff = dt.date(2025, 6, 1)
    rides = spark.read.parquet(os.path.join(data_root, "sf0.01", "bronze_rides.parquet"))
    daily = rides.where("city IS NOT NULL").groupBy("city", F.to_date("start_time").alias("day")).count().collect()
    count = {(r.city, r.day): r["count"] for r in daily}
    forecast = forecast_city_demand(rides, cutoff).collect()
    assert len(forecast) == 30 * len({city for city, day in count if day and day < cutoff})
    ours = naive = 0.0
    for row in forecast:
        actual = count.get((row.city, row.ride_date), 0)
        week_before = cutoff - dt.timedelta(7 - (row.ride_date - cutoff).days % 7)
        ours += (row.predicted_rides - actual) ** 2
        naive += (count.get((row.city, week_before), 0) - actual) ** 2
    assert ours <= naive
    unseen = forecast_city_demand(rides.where(F.col("start_time") < F.lit(cutoff)), cutoff)
    assert sorted(unseen.collect()) == sorted(forecast)


def test_forecast_of_a_young_city_counts_its_own_days_only(spark):
    cutoff = dt.date(2025, 6, 1)
    starts = [dt.datetime(2025, 5, 31) - dt.timedelta(days=d) for d in range(14) for _ in range(10)]
    rides = spark.createDataFrame([("New", s) for s in starts] + [("Newest", starts[0])], "city string, start_time timestamp")
    found = {(r.city, r.ride_date): r.predicted_rides for r in forecast_city_demand(rides, cutoff).collect()}
    assert len(found) == 60
    assert all(abs(rides - (10 if city == "New" else 1)) < 1e-9 for (city, _), rides in found.items())
