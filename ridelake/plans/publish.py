"""Publish rides to a topic and replay stored payloads.

Offline the topic is an envelope folder (see ``ridelake.sources.topics``);
with the Kafka connector the same messages go to ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.json_codec import encode_ride_json
from ridelake.sources.topics import TopicSource, write_kafka, write_topic


def ride_json_messages(rides: DataFrame) -> DataFrame:
    """One keyless message per ride: UTF-8 JSON of the ten ride fields."""
    return rides.select(F.lit(None).cast("binary").alias("key"), encode_ride_json(rides).alias("value"))


def replay_messages(stored: DataFrame) -> DataFrame:
    """Each stored message's payload byte for byte, without a key.

    A table without a ``value`` column (a rides table) is encoded as JSON
    rides instead.
    """
    if "value" not in stored.columns:
        return ride_json_messages(stored)
    return stored.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, target: TopicSource | str, topic: str, num_partitions: int | None = None) -> None:
    """Send messages in one batch: to Kafka if the target says so, else to an offline topic folder."""
    target = TopicSource(target) if isinstance(target, str) else target
    if target.fmt == "kafka":
        write_kafka(messages, topic, target.options)
    else:
        write_topic(messages, target.path, topic, num_partitions=num_partitions)


def publish_stream(
    messages: DataFrame, target: TopicSource | str, topic: str, checkpoint: str, num_partitions: int | None = None, trigger=None
):
    """Publish a stream of messages: each micro-batch is appended as a batch.

    A micro-batch replayed after a crash is appended again (at-least-once),
    as with Kafka's own sink.
    """
    from ridelake.streaming.runner import trigger_options

    def write(batch: DataFrame, _batch_id: int) -> None:
        publish(batch, target, topic, num_partitions)

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def publish_avro(
    rides: DataFrame, target: TopicSource | str, topic: str, framing: str = "bare", num_partitions: int | None = None
) -> int:
    """Publish every complete ride as Avro; return how many rows could not be encoded.

    A ride with a NULL field cannot be encoded (no Avro field is nullable).
    Such rows are counted by an observed metric of the same write, so no
    second pass over the rides is needed, and the count is logged.
    """
    import logging

    from pyspark.sql import Observation

    from ridelake.functions.avro_codec import complete_ride, encode_rides

    seen = Observation("avro_publish")
    observed = rides.observe(seen, F.count_if(~complete_ride()).alias("not_encodable"))
    messages = observed.where(complete_ride()).select(
        F.lit(None).cast("binary").alias("key"), encode_rides(framing).alias("value")
    )
    publish(messages, target, topic, num_partitions)
    skipped = int(seen.get.get("not_encodable", 0))
    if skipped:
        logging.getLogger(__name__).warning("%d rides with NULL fields were not published to %s", skipped, topic)
    return skipped
