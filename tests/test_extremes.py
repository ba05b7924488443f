"""Payloads and rides at the edge of what ingest accepts must pass through every job."""

from __future__ import annotations

import datetime as dt
import json
import zlib

import pytest
from pyspark.sql import functions as F
from ridelake.functions.calendar import derive_end_time
from ridelake.functions.json_codec import decode_rides
from ridelake.operators.metrics import tip_metrics_by_city
from ridelake.operators.monitoring import ingest_latency_by_day, late_arrivals
from ridelake.schemas import ENVELOPE_SCHEMA
from ridelake.streaming.live import drop_repeated_rides, hourly_windows, use_rocksdb_state

LAST_MS = (2**63 - 1) // 1000


def _messages(spark, payloads):
    arrived = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(None, p, "t", 0, i, arrived, 0, None) for i, p in enumerate(payloads)], ENVELOPE_SCHEMA)


def test_extreme_times_stop_no_job(spark):
    times = [LAST_MS, -LAST_MS, 0]
    msgs = _messages(spark, [json.dumps({"start_time": t, "end_time": t, "duration_minutes": 60}).encode() for t in times])
    rides = decode_rides(msgs)
    ends = rides.select(derive_end_time().alias("e"))
    assert ends.where("e IS NULL").count() == 1 and ends.count() == 3
    assert hourly_windows(rides).count() == 3
    assert late_arrivals(msgs).count() == 2
    stamped = rides.withColumn("ingestion_time", F.lit(dt.datetime(2025, 1, 1)))
    assert ingest_latency_by_day(stamped).first().rides == 3


def test_zero_fares_give_no_tip_share(spark):
    rides = spark.createDataFrame([("A", 1.0, 0.0), ("B", 1.0, 4.0)], "city string, tip_usd float, fare_usd float")
    assert {r.city: r.tip_share for r in tip_metrics_by_city(rides).collect()} == {"A": None, "B": 0.25}


def _long(n: int) -> bytes:
    n, out = n << 1 if n >= 0 else (-n << 1) - 1, b""
    while n > 0x7F:
        out += bytes([n & 0x7F | 0x80])
        n >>= 7
    return out + bytes([n])


def test_long_whole_numbers_keep_their_digits_as_text(spark):
    digits = "12345678901234567890" * 3
    payloads = [f'{{"ride_id": {digits}}}', f'{{"ride_id": {digits}, "city": "{{", "fare_usd": "NaN"}}', f'{{"ride_id": {digits}, "city": {{}}}}']
    assert [r.ride_id for r in decode_rides(_messages(spark, [p.encode() for p in payloads])).collect()] == [digits] * 2


@pytest.mark.parametrize("files", [1, 5])
def test_stream_dedup_follows_event_time(spark, tmp_path, files):
    """However the rides are split: repeats within the hour go, later ones stay, and late rides are kept."""
    # Rides made up for the test, in the order in which they arrive: (ride id, start in minutes).
    sent = [("a", 9000), ("a", 9000), ("b", 9000), ("a", 9059), ("a", 9180), ("a", 10), ("a", 70), ("a", 131), (None, 5), (None, 5), ("c", None)]
    start = dt.datetime(2024, 1, 1)
    rows = [
        (ride, None if minute is None else start + dt.timedelta(minutes=minute), start + dt.timedelta(days=30, seconds=k), 0, k)
        for k, (ride, minute) in enumerate(sent)
    ]
    schema = "ride_id string, start_time timestamp, timestamp timestamp, partition int, offset long"
    source = str(tmp_path / "rides")
    for k in range(files):
        size = -(-len(rows) // files)
        spark.createDataFrame(rows[k * size : (k + 1) * size], schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    use_rocksdb_state(spark)
    query = (
        drop_repeated_rides(stream, id_groups=2).writeStream.format("parquet").trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "checkpoint")).start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    left = [(r.ride_id, r.start_time and (r.start_time - start) // dt.timedelta(minutes=1)) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    want = [("a", 9000), ("b", 9000), ("a", 9180), ("a", 10), ("a", 131), (None, 5), (None, 5), ("c", None)]
    assert sorted(left, key=str) == sorted(want, key=str)


def test_stream_dedup_looks_at_its_state_a_bounded_number_of_times():
    """However many rides a micro-batch brings."""
    import pandas as pd

    from ridelake.streaming.live import SHELVES, SeenRides

    class State(dict):
        calls = 0

        def getValue(self, name):
            self.calls += 1
            return self.get(name)

        def updateValue(self, name, value):
            self.calls += 1
            self[name] = value

    state = State()
    handle = type("Handle", (), {"getMapState": lambda *_: state, "registerTimer": lambda *_: None})()
    seen = SeenRides(dt.timedelta(hours=1))
    seen.init(handle)
    n = 5000
    rides = pd.DataFrame({"ride_id": [f"r{k}" for k in range(n)], "start_micros": range(n), "shelf": [k % SHELVES for k in range(n)]})
    rides = rides.assign(id_group=0, read_at=pd.Timestamp("2024-01-01"), timestamp=pd.Timestamp("2024-01-01"), partition=0, offset=range(n))
    assert [len(next(seen.handleInputRows((0,), iter([rides.assign(start_micros=rides.start_micros + k)]), None))) for k in (0, 1)] == [n, 0]
    assert state.calls <= 4 * SHELVES
