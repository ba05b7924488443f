"""Stream-health reports over topic envelopes and the rides table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.calendar import from_epoch_millis
from ridelake.functions.json_codec import decode_envelopes, ride_columns_from, single_json_text
from ridelake.schemas import RIDE_COLUMNS


def arrival_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per UTC arrival minute."""
    return (
        messages.select(F.date_trunc("minute", "timestamp").alias("minute"), F.octet_length("value").alias("_bytes"))
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
        )
    )


def partition_offsets_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, offset range, gaps, arrival range, NULL payloads."""
    return (
        messages.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
        .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .select(
            "partition", "rows", "distinct_offsets", "min_offset", "max_offset", "gaps",
            "first_arrival", "last_arrival", "null_values",
        )
    )


def batch_sizes(rides: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Rows per micro-batch of the rides table, its ingestion range and late rows."""
    late = F.col("end_time") < F.col("ingestion_time") - F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    return rides.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def late_arrivals(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Accepted ride messages that arrived more than the threshold after the ride ended."""
    decoded = decode_envelopes(messages).where(F.col("_accepted"))
    end_time = from_epoch_millis(F.col("_ride.end_time"))
    # As decimals, times at the ends of the timestamp range can't overflow.
    lateness = F.unix_micros("timestamp").cast("decimal(20,0)") - F.unix_micros(end_time).cast("decimal(20,0)")
    rows = decoded.select(
        "partition",
        "offset",
        F.col("_ride.ride_id").alias("ride_id"),
        F.col("_ride.city").alias("city"),
        end_time.alias("end_time"),
        F.col("timestamp").alias("arrived_at"),
        (lateness / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )
    return rows.where(F.col("end_time").isNotNull() & (F.col("lateness_seconds") > threshold_seconds))


def _blank(value_col) -> F.Column:
    return value_col.isNull() | value_col.cast("string").rlike(r"^\s*$")


def dead_letter_daily_counts(messages: DataFrame) -> DataFrame:
    """Messages, rejections and NULL-or-blank rejections per arrival day and partition."""
    decoded = decode_envelopes(messages)
    rejected = ~F.col("_accepted")
    return (
        decoded.select(
            F.to_date("timestamp").alias("arrival_date"),
            "partition",
            rejected.alias("_rejected"),
            (rejected & _blank(F.col("value"))).alias("_blank"),
        )
        .groupBy("arrival_date", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("_rejected").alias("rejected"),
            F.count_if("_blank").alias("null_or_blank"),
        )
    )


def reconcile_ingest_counts(messages: DataFrame) -> DataFrame:
    """Per partition: messages read, rides accepted, messages rejected, max offset."""
    decoded = decode_envelopes(messages)
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_accepted")).alias("accepted"),
        F.count_if(~F.col("_accepted")).alias("rejected"),
        F.max("offset").alias("max_offset"),
    )


def unknown_payload_fields(messages: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Top-level payload fields outside the ride schema, with counts and arrival range.

    Only payloads that are exactly one JSON object are considered; names
    are compared case-sensitively.
    """
    known_names = F.array(*[F.lit(n) for n in (known or RIDE_COLUMNS)])
    # json_object_keys is NULL unless the document is an object.
    keys = F.json_object_keys(single_json_text(F.col("value")))
    return (
        messages.select("timestamp", F.explode(F.array_except(keys, known_names)).alias("field_name"))
        .groupBy("field_name")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def stamp_ingestion_time(messages: DataFrame) -> DataFrame:
    """Accepted rides plus the arrival time as whole epoch milliseconds."""
    decoded = decode_envelopes(messages).where(F.col("_accepted"))
    return decoded.select(*ride_columns_from(), F.unix_millis("timestamp").alias("ingestion_time"))


def ingest_latency_by_day(rides: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC ingestion day: rows, and the lag from ride end to ingestion.

    Lag statistics cover rows with an end time; ``late_rides`` counts lags
    above ``late_after_seconds``.
    """
    lag = (F.unix_micros("ingestion_time").cast("double") - F.unix_micros("end_time")) / F.lit(1_000_000.0)
    return (
        rides.select(F.to_date("ingestion_time").alias("ingest_date"), lag.alias("_lag"))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg("_lag").alias("avg_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > late_after_seconds).alias("late_rides"),
        )
    )
