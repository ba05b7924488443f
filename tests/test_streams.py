"""Streaming jobs agree with their batch forms however the input is split."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.functions.json_codec import decode_rides, rejected_messages
from ridelake.plans import jobs
from ridelake.schemas import ENVELOPE_COLUMNS, RIDE_COLUMNS
from ridelake.sources import topics
from ridelake.streaming import live
from tests.compare import norm


def _bag(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def ride_topic(sf001):
    return os.path.join(sf001, "ride_messages.parquet")


@pytest.fixture(scope="module")
def split_topic(spark, ride_topic, tmp_path_factory):
    """The ride topic copied unchanged into five files, for multi-batch runs."""
    path = str(tmp_path_factory.mktemp("split") / "ride-events")
    spark.read.parquet(ride_topic).repartition(5).write.parquet(path)
    return path


def test_ingest_outputs_partition_the_input(spark, sf001, ride_topic):
    msgs = topics.read_topic(spark, ride_topic)
    rides = jobs.ingest_ride_json(spark, sf001)
    assert _bag(rides) == _bag(decode_rides(msgs))
    dead = jobs.quarantine_ride_messages(spark, sf001)
    assert _bag(dead) == _bag(rejected_messages(msgs))
    assert rides.count() + dead.count() == msgs.count()
    assert set(r.error for r in dead.select("error").distinct().collect()) == {"Malformed record"}


@pytest.mark.parametrize("name", ["city_metrics", "hourly_patterns", "driver_metrics"])
def test_standing_aggregates_ignore_batch_split(spark, split_topic, tmp_path, name):
    aggregate, keys = live.LIVE_AGGREGATES[name]
    stream = decode_rides(topics.stream_topic(spark, split_topic, max_per_trigger=1))
    q = live.start_standing_aggregate(aggregate(stream), str(tmp_path / name), str(tmp_path / "cp"))
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2
    standing = live.read_standing(spark, str(tmp_path / name), keys)
    batch = aggregate(decode_rides(topics.read_topic(spark, split_topic)))
    assert _bag(standing) == _bag(batch.select(*standing.columns))


def test_hourly_windows_match_batch(spark, sf001, ride_topic):
    got = jobs.windowed_rides_per_city(spark, sf001)
    rides = decode_rides(topics.read_topic(spark, ride_topic)).where(F.col("start_time").isNotNull())
    want = rides.groupBy(F.date_trunc("hour", "start_time").alias("window_start"), "city").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(F.col("fare_usd").cast("double")).alias("avg_fare")
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "city", "rides", "avg_fare")
    assert _bag(got) == _bag(want)


def test_start_positions_survive_restart(spark, ride_topic, tmp_path):
    msgs = topics.read_topic(spark, ride_topic)
    first_start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    store = str(tmp_path / "positions")
    saved = _bag(topics.saved_start_positions(spark, msgs, first_start, store))
    later = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    assert _bag(topics.saved_start_positions(spark, msgs, later, store)) == saved
    assert saved == _bag(topics.start_positions(msgs, first_start))


def test_topic_writer_numbers_offsets_per_partition(spark, ride_topic, tmp_path):
    msgs = topics.read_topic(spark, ride_topic).select("key", "value", "headers")
    out = str(tmp_path / "topic")
    topics.write_topic(msgs, out, "copy", num_partitions=4)
    topics.write_topic(msgs, out, "copy", num_partitions=4)
    back = topics.read_topic(spark, out)
    assert back.count() == 2 * msgs.count()
    assert back.select("partition", "offset").distinct().count() == back.count()
    assert _bag(back.select("value")) == _bag(msgs.unionAll(msgs).select("value"))
    keyed = back.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert keyed.where("n > 1").count() == 0


def test_envelopes_stream_through_unchanged(spark, sf001, ride_topic):
    got = jobs.ride_topic_from_earliest(spark, sf001, max_per_trigger=1)
    assert _bag(got) == _bag(topics.read_topic(spark, ride_topic).select(*ENVELOPE_COLUMNS))


def test_compaction_then_more_batches(spark, ride_topic, tmp_path):
    aggregate, keys = live.LIVE_AGGREGATES["driver_metrics"]
    topic, out, cp = str(tmp_path / "topic"), str(tmp_path / "drivers"), str(tmp_path / "cp")
    msgs = spark.read.parquet(ride_topic)
    early, late = msgs.where("partition < 4"), msgs.where("partition >= 4")
    early.repartition(2).write.parquet(topic)

    def run():
        stream = decode_rides(topics.stream_topic(spark, topic, max_per_trigger=1))
        live.start_standing_aggregate(aggregate(stream), out, cp).awaitTermination()

    run()
    assert live.compact_standing(spark, out, keys) == 2
    assert _bag(live.read_standing(spark, out, keys)) == _bag(aggregate(decode_rides(topics.read_topic(spark, topic))))
    late.repartition(2).write.mode("append").parquet(topic)
    run()
    # The compacted part and the two later batches are all that readers open.
    assert live.compact_standing(spark, out, keys) == 3
    want = aggregate(decode_rides(topics.read_topic(spark, topic)))
    assert _bag(live.read_standing(spark, out, keys)) == _bag(want.select(*live.read_standing(spark, out, keys).columns))


def test_stream_publish_then_decode(spark, sf001, tmp_path):
    from ridelake.plans.publish import publish_stream, replay_messages

    rides_dir = str(tmp_path / "rides")
    spark.read.parquet(os.path.join(sf001, "bronze_rides.parquet")).repartition(3).write.parquet(rides_dir)
    stream = spark.readStream.schema(spark.read.parquet(rides_dir).schema).option("maxFilesPerTrigger", 1).parquet(rides_dir)
    out = str(tmp_path / "topic")
    publish_stream(replay_messages(stream), out, "ride-events", str(tmp_path / "cp")).awaitTermination()
    back = decode_rides(topics.read_topic(spark, out))
    rides = spark.read.parquet(rides_dir)
    want = rides.select(*[F.timestamp_millis(F.unix_millis(c)).alias(c) if c.endswith("_time") and c != "ingestion_time" else F.col(c) for c in RIDE_COLUMNS])
    assert _bag(back) == _bag(want)
    offsets = topics.read_topic(spark, out)
    assert offsets.select("partition", "offset").distinct().count() == offsets.count()


def test_a_failing_sink_stops_both(spark, tmp_path):
    from ridelake.streaming.runner import StreamGroup

    def fail(batch, batch_id):
        if batch_id >= 1:
            raise RuntimeError("sink failure made up for the test")

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    group = StreamGroup()
    group.add(ticks.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "a"))
              .trigger(processingTime="1 second").start())
    group.add(ticks.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "b"))
              .trigger(processingTime="1 second").start())
    with pytest.raises(Exception, match="made up for the test"):
        group.await_termination(timeout_seconds=120)
    assert not any(q.isActive for q in group.queries)


def test_byte_cap_splits_a_folder_into_batches(spark, split_topic, tmp_path):
    stream = topics.stream_topic(spark, split_topic, max_bytes_per_trigger=1)
    q = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    q.awaitTermination()
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(sizes) == 5 and sum(sizes) == spark.read.parquet(split_topic).count()


def test_standing_slices_match_batch(spark, split_topic, tmp_path):
    aggregate, keys = live.LIVE_AGGREGATES["slice_metrics"]
    stream = decode_rides(topics.stream_topic(spark, split_topic, max_per_trigger=2))
    live.start_standing_aggregate(aggregate(stream), str(tmp_path / "s"), str(tmp_path / "cp")).awaitTermination()
    standing = live.read_standing(spark, str(tmp_path / "s"), keys)
    batch = aggregate(decode_rides(topics.read_topic(spark, split_topic)))
    assert _bag(standing) == _bag(batch.select(*standing.columns))
