"""Each query as a job over the tables of one data folder.

A data folder holds ``bronze_rides``, ``ride_messages``,
``avro_ride_messages``, ``lifecycle_messages`` and ``ride_status_messages`` as
``<name>.parquet``.
Every function here takes a session and that folder, runs one job over the
whole tables with the example parameters shown in its signature, and
returns the result as a DataFrame. Jobs that write tables or run streams do
so in a fresh folder under the session's checkpoint folder and return what
they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import ids, lifecycle
from ridelake.functions.avro_codec import is_container
from ridelake.functions.calendar import epoch_millis, with_calendar_columns
from ridelake.functions.json_codec import decode_rides
from ridelake.operators import metrics, monitoring, quality, repair, reports, ride_status, serving
from ridelake.plans import refresh, upkeep
from ridelake.plans.adhoc import derived_tables, run_sql
from ridelake.plans.publish import publish, publish_avro, replay_messages, ride_json_messages
from ridelake.schemas import BRONZE_COLUMNS, ENVELOPE_COLUMNS, RIDE_COLUMNS
from ridelake.session import configure, new_work_dir
from ridelake.sources import tables, topics
from ridelake.sources.shared_table import commit, merge_parts
from ridelake.streaming import live
from ridelake.streaming.avro_ingest import AvroIngestPaths, decode_avro_messages, start_avro_ingest
from ridelake.streaming.ingest import (
    IngestPaths,
    read_dead_letters,
    read_ingested,
    run_ride_json_ingest,
    start_lifecycle_ingest,
)
from ridelake.streaming.shared_ingest import decode_any, decode_json, read_shared_rides, rides_table, start_shared_ingest

UTC = dt.timezone.utc


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rides table of a data folder."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, "bronze_rides"))


def messages(spark: SparkSession, data_dir: str, name: str = "ride_messages") -> DataFrame:
    """A topic of a data folder as message envelopes."""
    configure(spark)
    return topics.read_topic(spark, table_path(data_dir, name))


# --- aggregates -------------------------------------------------------------


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """City metrics, written as the city_metrics table and read back."""
    out = new_work_dir(spark, "city_metrics")
    tables.overwrite_table(metrics.city_metrics(rides(spark, data_dir)), out)
    return spark.read.parquet(out)


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per city and hour, stored sorted by city then hour, read back."""
    out = new_work_dir(spark, "hourly_patterns")
    tables.overwrite_table(metrics.hourly_patterns(rides(spark, data_dir)).coalesce(1), out)
    return spark.read.parquet(out)


def driver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver metrics, written as the driver_metrics table and read back."""
    out = new_work_dir(spark, "driver_metrics")
    tables.overwrite_table(metrics.driver_metrics(rides(spark, data_dir)), out)
    return spark.read.parquet(out)


def ride_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride count and mean fare, distance and duration per ride type, to compare products."""
    return metrics.ride_type_metrics(rides(spark, data_dir))


def rider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride count, total spend and mean distance per rider."""
    return metrics.rider_metrics(rides(spark, data_dir))


def weekday_hour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per city, day of week and hour, for demand heat maps."""
    return metrics.weekday_hour_patterns(rides(spark, data_dir))


def monthly_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride count and mean fare per city and calendar month of the start."""
    return metrics.monthly_city_metrics(rides(spark, data_dir))


def city_metrics_as_of_batch(spark: SparkSession, data_dir: str, batch_id: int = 3162239) -> DataFrame:
    """City metrics as they stood after micro-batch ``batch_id`` (time travel)."""
    return metrics.city_metrics(tables.table_as_of_batch(rides(spark, data_dir), batch_id))


def recent_city_metrics(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 6, 30, tzinfo=UTC)
) -> DataFrame:
    """City metrics over rides ingested in the seven days before ``as_of``."""
    return metrics.city_metrics(serving.retain_recent(rides(spark, data_dir), as_of, days=7))


def daily_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drivers and rides per UTC start day and city."""
    return metrics.daily_active_drivers(rides(spark, data_dir))


def ride_type_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride type's share of its city's rides."""
    return metrics.ride_type_mix_by_city(rides(spark, data_dir))


def slice_ride_metrics(
    spark: SparkSession, data_dir: str, dimensions: tuple[str, ...] = ("city", "ride_type")
) -> DataFrame:
    """Fare, distance and duration aggregates sliced by the chosen dimensions."""
    return metrics.slice_metrics(rides(spark, data_dir), list(dimensions), metrics.STANDARD_SLICE)


def metrics_over_time(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Ride count and mean fare per city per time bucket of the start."""
    return metrics.metrics_over_time(rides(spark, data_dir), grain=grain, time_col="start_time", dimensions=("city",))


def null_aware_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rides, present and missing fares, mean fare and missing starts."""
    return metrics.null_aware_ride_counts(rides(spark, data_dir))


def top_drivers_by_rides(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most rides, for a leaderboard."""
    return metrics.top_drivers_by_rides(rides(spark, data_dir), k)


def approx_distinct_riders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct riders per city (HyperLogLog++), with exact ride counts."""
    return metrics.approx_distinct_riders_by_city(rides(spark, data_dir))


def approx_fare_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per city."""
    return metrics.approx_fare_quantiles_by_city(rides(spark, data_dir))


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ingestion range and late rows per micro-batch of the rides table."""
    return monitoring.batch_sizes(rides(spark, data_dir))


# --- serving ----------------------------------------------------------------


def scan_ride_table(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The current snapshot of the rides table, every row as stored."""
    configure(spark)
    return tables.read_table(spark, table_path(data_dir, "bronze_rides"), fmt)


def rides_as_of_batch(spark: SparkSession, data_dir: str, batch_id: int = 3162239) -> DataFrame:
    """The rides table as it stood after micro-batch ``batch_id``."""
    return tables.table_as_of_batch(rides(spark, data_dir), batch_id)


def filter_rides_by_dimension(
    spark: SparkSession,
    data_dir: str,
    cities: tuple[str, ...] = ("Kessick", "Orrindale"),
    ride_type: str = "premium",
) -> DataFrame:
    """Rides of the given cities and ride type, matched exactly."""
    return serving.filter_by_dimension(rides(spark, data_dir), list(cities), ride_type)


def filter_rides_by_metric_range(
    spark: SparkSession,
    data_dir: str,
    fare_range: tuple[float, float] = (20.5, 30.25),
    distance_range: tuple[float, float] = (5.0, 10.0),
) -> DataFrame:
    """Rides whose fare and distance fall in inclusive 32-bit ranges."""
    return serving.filter_by_metric_range(rides(spark, data_dir), fare_range, distance_range)


def filter_rides_by_time(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2024, 11, 1, tzinfo=UTC),
    until: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Rides starting in the half-open interval [start, until)."""
    return serving.filter_by_time(rides(spark, data_dir), start, until)


def lookup_ride_by_id(spark: SparkSession, data_dir: str, ride_id: str | None = None) -> DataFrame:
    """Every row carrying ``ride_id``; without one, the id carried by most rows.

    The id is applied as a literal, so the lookup is pushed to the Parquet
    scan (and to its bloom filters on a clustered table).
    """
    table = rides(spark, data_dir)
    if ride_id is None:
        ride_id = serving.most_repeated_ride_id(table)
    return serving.lookup_ride_by_id(table, ride_id)


def search_ride_id_tokens(spark: SparkSession, data_dir: str, token: str = "40417") -> DataFrame:
    """Rides whose ride, driver or rider id has ``token`` as a dash-separated part, any case."""
    return serving.search_id_tokens(rides(spark, data_dir), token)


def retain_recent_rides(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 6, 30, tzinfo=UTC)
) -> DataFrame:
    """Rides ingested within the seven days before ``as_of``, as a retention rule."""
    return serving.retain_recent(rides(spark, data_dir), as_of, days=7)


# --- row-level derivations and quality ----------------------------------------


def enrich_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides plus calendar columns, written as enriched_rides and read back."""
    out = new_work_dir(spark, "enriched_rides")
    tables.overwrite_table(with_calendar_columns(rides(spark, data_dir)), out)
    return spark.read.parquet(out)


def derive_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start plus duration next to the stored end time, and whether they agree."""
    return quality.derive_end_times(rides(spark, data_dir))


def price_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's stored fare next to the fare the tariff gives."""
    return quality.price_rides(rides(spark, data_dir), base=5, per_mile=2, per_minute=0.5)


def ride_times_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end times as epoch milliseconds, as the wire format carries them."""
    r = rides(spark, data_dir)
    return r.select("ride_id", epoch_millis("start_time").alias("start_ms"), epoch_millis("end_time").alias("end_ms"))


def format_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids rebuilt from each ride's start time and the numbers in its ids."""
    r = rides(spark, data_dir)
    ride_no, driver_no, rider_no = (ids.id_number(F.col(c)) for c in ("ride_id", "driver_id", "rider_id"))
    built = ids.ride_id(F.col("start_time"), ride_no)
    return r.select(
        "ride_id",
        "start_time",
        ride_no.alias("ride_number"),
        built.alias("formatted_ride_id"),
        (built == F.col("ride_id")).alias("ride_id_matches"),
        "driver_id",
        ids.driver_id(driver_no).alias("formatted_driver_id"),
        "rider_id",
        ids.rider_id(rider_no).alias("formatted_rider_id"),
    )


def out_of_range_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides breaking the producer's ranges, with the broken rules named."""
    return quality.out_of_range_rides(rides(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings that differ only in case, outer spaces or Unicode form."""
    return quality.city_name_variants(rides(spark, data_dir))


def dedup_exact_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ride record, removing exact copies."""
    return quality.dedup_exact_rides(rides(spark, data_dir))


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids on several rows, with how many distinct records share each."""
    return quality.duplicate_ride_ids(rides(spark, data_dir))


def latest_ride_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ride id, the most recently ingested row (an upsert by id)."""
    return quality.latest_ride_per_id(rides(spark, data_dir).select(*BRONZE_COLUMNS))


def cluster_rides_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides table rewritten in time order by ride date, read back."""
    out = new_work_dir(spark, "clustered_rides")
    source = rides(spark, data_dir)
    tables.cluster_rides_by_time(source, out)
    # Without a schema, ride_date would be guessed from folder names, and void if all are NULL.
    return spark.read.schema(source.schema.add("ride_date", "date")).parquet(out)


# --- message monitoring -------------------------------------------------------


def arrival_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes arriving per minute, for throughput sizing."""
    return monitoring.arrival_rate_per_minute(messages(spark, data_dir))


def partition_offsets_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, offset range, gaps, arrival range, NULL payloads."""
    return monitoring.partition_offsets_summary(messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Accepted ride messages that arrived more than ``threshold_seconds`` after the ride ended."""
    return monitoring.late_arrivals(messages(spark, data_dir), threshold_seconds)


def dead_letter_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected ride messages per arrival day and partition, for producer health."""
    return monitoring.dead_letter_daily_counts(messages(spark, data_dir))


def reconcile_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages read, accepted and rejected per partition, to check ingest completeness."""
    return monitoring.reconcile_ingest_counts(messages(spark, data_dir))


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields outside the ride schema, to watch for schema drift."""
    return monitoring.unknown_payload_fields(messages(spark, data_dir))


def stamp_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rides with the arrival time as epoch milliseconds."""
    return monitoring.stamp_ingestion_time(messages(spark, data_dir))


def drop_null_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages that carry a payload, envelopes unchanged."""
    return messages(spark, data_dir).where(F.col("value").isNotNull())


# --- lifecycle ------------------------------------------------------------------


def decode_lifecycle_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle payloads decoded without a fixed schema."""
    return lifecycle.decode_lifecycle_dynamic(messages(spark, data_dir, "lifecycle_messages"))


def lifecycle_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle events per arrival day with the lag from their stated time to arrival."""
    return lifecycle.lifecycle_arrival_lag(messages(spark, data_dir, "lifecycle_messages"))


def lifecycle_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle events per wall-clock day and exact event type."""
    return lifecycle.lifecycle_type_counts(
        lifecycle.lifecycle_events(messages(spark, data_dir, "lifecycle_messages"))
    )


# --- streams ------------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str, name: str = "ride_ingest"):
    """Run the JSON ride ingest over the ride topic into a fresh folder; return its paths."""
    root = new_work_dir(spark, name)
    paths = IngestPaths(table=f"{root}/rides", dead_letters=f"{root}/dead_letters")
    topic = table_path(data_dir, "ride_messages")
    run_ride_json_ingest(spark, topic, paths)
    return paths


def ingest_ride_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON topic into a rides table and dead letters; rides read back."""
    paths = _ingest(spark, data_dir)
    return read_ingested(spark, paths.table).select(*RIDE_COLUMNS)


def quarantine_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter folder of the JSON ingest, read back."""
    paths = _ingest(spark, data_dir, "ride_quarantine")
    return read_dead_letters(spark, paths.dead_letters)


def ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available JSON rides, refresh the derived tables, return city_metrics."""
    paths = _ingest(spark, data_dir, "ingest_and_refresh")
    derived = refresh.RefreshPaths(rides=paths.table, output_root=f"{paths.table}_derived")
    refresh.refresh_ride_metrics(spark, derived)
    return spark.read.parquet(derived.table("city_metrics"))


def refresh_ride_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four derived tables from the rides table; rows per table."""
    root = new_work_dir(spark, "refresh")
    return refresh.refresh_ride_metrics(
        spark, refresh.RefreshPaths(rides=table_path(data_dir, "bronze_rides"), output_root=root)
    )


def ride_topic_from_earliest(spark: SparkSession, data_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """The ride topic streamed from its oldest message into a raw envelope table."""
    configure(spark)
    root = new_work_dir(spark, "topic_earliest")
    stream = topics.stream_topic(spark, table_path(data_dir, "ride_messages"), max_per_trigger=max_per_trigger)
    q = (
        stream.writeStream.format("parquet").option("path", f"{root}/envelopes")
        .option("checkpointLocation", f"{root}/envelopes_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/envelopes").select(*ENVELOPE_COLUMNS)


def ride_topic_from_latest(
    spark: SparkSession, data_dir: str, first_start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """The ride topic streamed from the positions it had at the first start."""
    configure(spark)
    root = new_work_dir(spark, "topic_latest")
    path = table_path(data_dir, "ride_messages")
    stream = topics.stream_from_first_start(spark, path, first_start, f"{root}/envelopes_checkpoint/start_positions")
    q = (
        stream.writeStream.format("parquet").option("path", f"{root}/envelopes")
        .option("checkpointLocation", f"{root}/envelopes_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/envelopes").select(*ENVELOPE_COLUMNS)


def _ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride topic as a stream."""
    topic = table_path(data_dir, "ride_messages")
    return topics.stream_topic(spark, topic)


def _standing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run one standing aggregate over the ride topic and read its result."""
    configure(spark)
    live.use_rocksdb_state(spark)
    root = new_work_dir(spark, f"live_{name}")
    aggregate, keys = live.LIVE_AGGREGATES[name]
    stream = decode_rides(_ride_stream(spark, data_dir))
    q = live.start_standing_aggregate(aggregate(stream), f"{root}/{name}", f"{root}/{name}_checkpoint")
    q.awaitTermination()
    return live.read_standing(spark, f"{root}/{name}", keys)


def live_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """City metrics kept up to date from the ride topic stream."""
    return _standing(spark, data_dir, "city_metrics")


def live_hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per city and hour kept up to date from the ride topic stream."""
    return _standing(spark, data_dir, "hourly_patterns")


def live_driver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver metrics kept up to date from the ride topic stream, changed drivers only per batch."""
    return _standing(spark, data_dir, "driver_metrics")


def windowed_rides_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per city per one-hour window of start time, late rides kept."""
    configure(spark)
    live.use_rocksdb_state(spark)
    root = new_work_dir(spark, "windowed_rides")
    stream = decode_rides(_ride_stream(spark, data_dir))
    q = live.start_standing_aggregate(live.hourly_windows(stream), f"{root}/windows", f"{root}/windows_checkpoint")
    q.awaitTermination()
    return live.read_standing(spark, f"{root}/windows", ["window_start", "city"])


def dedup_rides_by_id_stream(spark: SparkSession, data_dir: str, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Rides streamed without those whose id was already seen within ``delay`` of their start time."""
    configure(spark)
    live.use_rocksdb_state(spark)
    root = new_work_dir(spark, "dedup_stream")
    arrived = decode_rides(_ride_stream(spark, data_dir), keep=["timestamp", "partition", "offset"])
    stream = live.drop_repeated_rides(arrived, delay)
    q = (
        stream.writeStream.format("parquet").option("path", f"{root}/rides")
        .option("checkpointLocation", f"{root}/rides_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/rides")


def ingest_lifecycle_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lifecycle events from the oldest offset into their table; read back."""
    root = new_work_dir(spark, "lifecycle_ingest")
    paths = IngestPaths(table=f"{root}/lifecycle_events", dead_letters=f"{root}/dead_letters")
    start_lifecycle_ingest(spark, table_path(data_dir, "lifecycle_messages"), paths).await_termination()
    return read_ingested(spark, paths.table).select("event_id", "event_datetime", "event_type")


# --- publishing ---------------------------------------------------------------


def publish_rides_json(spark: SparkSession, data_dir: str, topic: str = "ride-events") -> DataFrame:
    """Every ride as a JSON message on an offline topic; the topic read back."""
    out = f"{new_work_dir(spark, 'publish_json')}/topic"
    publish(ride_json_messages(rides(spark, data_dir)), out, topic)
    return topics.read_topic(spark, out).select("key", "value", "topic")


def replay_rides_to_topic(spark: SparkSession, data_dir: str, topic: str = "ride-replay") -> DataFrame:
    """Every stored payload sent again in one batch; the topic read back."""
    out = f"{new_work_dir(spark, 'replay')}/topic"
    publish(replay_messages(messages(spark, data_dir)), out, topic)
    return topics.read_topic(spark, out).select("key", "value", "topic")


def adhoc_ride_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = (
        "SELECT 'bronze_rides' AS table_name, count(*) AS row_count FROM bronze_rides "
        "UNION ALL SELECT 'ride_messages', count(*) FROM ride_messages "
        "UNION ALL SELECT 'lifecycle_messages', count(*) FROM lifecycle_messages"
    ),
    derived_root: str | None = None,
) -> DataFrame:
    """Run SQL over the raw tables, and over the derived tables when a refresh output is given."""
    names = ("bronze_rides", "ride_messages", "lifecycle_messages")
    registered = {n: table_path(data_dir, n) for n in names}
    if derived_root is not None:
        registered.update(derived_tables(derived_root))
    return run_sql(spark, registered, query)


# --- Avro ---------------------------------------------------------------------


def decode_ride_avro_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Avro message decoded as a bare ride record, NULL fields when it is not one.

    The Python decode runs once: its result is written to a table in the
    shared checkpoint folder, from which undecoded messages (envelope and
    error) go to a dead-letter table and the answer is read.
    """
    root = new_work_dir(spark, "avro_permissive")
    msgs = messages(spark, data_dir, "avro_ride_messages")
    decode_avro_messages(msgs, "bare").write.parquet(f"{root}/decoded")
    decoded = spark.read.parquet(f"{root}/decoded")
    decoded.where(~F.col("accepted")).select(*ENVELOPE_COLUMNS, "error").write.parquet(f"{root}/dead_letters")
    return decoded.select("partition", "offset", F.col("accepted").alias("decoded"), *RIDE_COLUMNS)


def decode_avro_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every container-framed Avro message.

    Containers that cannot be read yield no rows; they are written with
    their error to a report table beside the decoded records.
    """
    root = new_work_dir(spark, "avro_containers")
    msgs = messages(spark, data_dir, "avro_ride_messages").where(is_container(F.col("value")))
    decode_avro_messages(msgs, "container").write.parquet(f"{root}/decoded")
    decoded = spark.read.parquet(f"{root}/decoded")
    decoded.where(~F.col("accepted")).select("partition", "offset", "error").write.parquet(f"{root}/unreadable")
    return decoded.where("accepted").select(
        "partition", "offset", F.col("record_index").cast("int").alias("record_index"), *RIDE_COLUMNS
    )


def ingest_ride_avro(
    spark: SparkSession, data_dir: str, first_start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Stream the Avro topic from the positions held at the first start; rides read back."""
    root = new_work_dir(spark, "avro_ingest")
    paths = AvroIngestPaths(table=f"{root}/rides", dead_letters=f"{root}/dead_letters")
    topic = table_path(data_dir, "avro_ride_messages")
    group = start_avro_ingest(spark, topic, paths, first_start, trigger=None)
    group.await_termination()
    return spark.read.parquet(paths.table).select(*RIDE_COLUMNS)


def publish_rides_avro(spark: SparkSession, data_dir: str, topic: str = "ride-events-avro") -> DataFrame:
    """Every complete ride as a bare Avro record on an offline topic; the topic read back."""
    out = f"{new_work_dir(spark, 'publish_avro')}/topic"
    publish_avro(rides(spark, data_dir), out, topic)
    return topics.read_topic(spark, out).select("key", "value", "topic")


# --- further ride reports ----------------------------------------------------------


def tip_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, tipped rides, mean tip and tip share of fares per city."""
    return metrics.tip_metrics_by_city(rides(spark, data_dir))


def driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, fares, tips and minutes driven per driver and UTC day."""
    return metrics.driver_daily_earnings(rides(spark, data_dir))


def canonical_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """City metrics with spelling variants merged under one canonical name."""
    return metrics.canonical_city_metrics(rides(spark, data_dir))


def ingest_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and ride-end-to-ingestion lag per ingestion day."""
    return monitoring.ingest_latency_by_day(rides(spark, data_dir))


def revenue_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per city with its seven-day mean and that of the week before."""
    return reports.revenue_trend_by_city(rides(spark, data_dir))


def rider_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new riders who ride again in later months."""
    return reports.rider_retention_cohorts(rides(spark, data_dir))


def overlapping_driver_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that overlap another ride of their driver, a sign of shared accounts."""
    return reports.overlapping_driver_rides(rides(spark, data_dir))


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, implausible and repeated rows per ingestion day."""
    return reports.ride_quality_report(rides(spark, data_dir))


def forecast_city_demand(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 6, 1), horizon: int = 30
) -> DataFrame:
    """Expected rides per city for each of the days from ``cutoff`` on."""
    return reports.forecast_city_demand(rides(spark, data_dir), cutoff, horizon)


def chosen_metrics_over_time(
    spark: SparkSession, data_dir: str, time_col: str = "end_time", grain: str = "hour"
) -> DataFrame:
    """Fares, distance and longest ride per ride type and hour in which rides end."""
    chosen = [
        ("fare_sum", "sum", "fare_usd"),
        ("distance_avg", "avg", "distance_miles"),
        ("duration_max", "max", "duration_minutes"),
    ]
    return metrics.chosen_metrics_over_time(rides(spark, data_dir), time_col, grain, ["ride_type"], chosen)


def person_ride_history(
    spark: SparkSession,
    data_dir: str,
    driver_ids: tuple[str, ...] = ("DRIVER-40417",),
    rider_ids: tuple[str, ...] = ("RIDER-100000",),
) -> DataFrame:
    """Every ride in which any of the given people took part."""
    return serving.person_ride_history(rides(spark, data_dir), list(driver_ids), list(rider_ids))


def ride_lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides requested, accepted, started, ended and cancelled per city and day."""
    events = messages(spark, data_dir, "ride_status_messages")
    return ride_status.ride_lifecycle_funnel(events, rides(spark, data_dir))


def pickup_wait_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long riders of each city wait from request to start."""
    events = messages(spark, data_dir, "ride_status_messages")
    return ride_status.pickup_wait_by_city(events, rides(spark, data_dir))


def live_ride_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current status of every ride, kept up to date from the stream of its events."""
    configure(spark)
    live.use_rocksdb_state(spark)
    root = new_work_dir(spark, "live_ride_status")
    events = topics.stream_topic(spark, table_path(data_dir, "ride_status_messages"))
    live.start_standing_aggregate(ride_status.ride_status(events), f"{root}/status", f"{root}/checkpoint").awaitTermination()
    return live.read_standing(spark, f"{root}/status", ["ride_id"])


def erase_rider_data(
    spark: SparkSession, data_dir: str, rider_ids: tuple[str, ...] = ("RIDER-100000", "RIDER-204729")
) -> DataFrame:
    """Erase all rides of the given riders from the rides table, then rebuild the derived tables from the rest.

    The number of erased rides per given id is written beside the table.
    """
    root, given = new_work_dir(spark, "erase_riders"), rides(spark, data_dir)
    table = rides_table(root)
    commit(spark, [(table, table.write(given))])
    tables.overwrite_table(upkeep.erase_riders(spark, root, list(rider_ids)), f"{root}/erased_counts")
    left = read_shared_rides(spark, root).select(*BRONZE_COLUMNS)
    refresh.refresh_ride_metrics(spark, refresh.RefreshPaths(rides=root, output_root=f"{root}/derived"), left)
    return left


def _shared_ingest(spark: SparkSession, data_dir: str, root: str, decode, trigger: str | None = None):
    """Ingest the ride topic into the shared rides table under ``root``."""
    stream = topics.stream_topic(spark, table_path(data_dir, "ride_messages"))
    return start_shared_ingest(stream, root, decode, trigger)


def backfill_ride_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rides without their tips, then add the tips from the topic; later ingest stores them at once."""
    root = new_work_dir(spark, "tip_backfill")
    _shared_ingest(spark, data_dir, root, decode_json).awaitTermination()
    upkeep.backfill_tips(spark, root, messages(spark, data_dir))
    _shared_ingest(spark, data_dir, root, repair.decode_with_tips).awaitTermination()
    return read_shared_rides(spark, root).select(*RIDE_COLUMNS, "tip_usd")


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ride topic, then move repairable dead letters into the rides table; returns those rides."""
    root = new_work_dir(spark, "repair_dead_letters")
    _shared_ingest(spark, data_dir, root, repair.decode_with_tips).awaitTermination()
    upkeep.repair_letters(spark, root)
    recovered = read_shared_rides(spark, root).where(F.col("part").startswith(upkeep.RECOVERED))
    return recovered.select("partition", "offset", *RIDE_COLUMNS)


def maintain_rides_table(
    spark: SparkSession, data_dir: str, rider_ids: tuple[str, ...] = ("RIDER-100000", "RIDER-204729")
) -> DataFrame:
    """Repair, tip backfill and erasure on the rides table while ingest appends to it; the table read back.

    The jobs run once beside the stream and once more when it has caught up.
    """
    root = new_work_dir(spark, "maintain_rides")
    ingest = _shared_ingest(spark, data_dir, root, decode_json, trigger="1 second")
    try:
        for _ in range(2):
            upkeep.erase_riders(spark, root, list(rider_ids))
            upkeep.repair_letters(spark, root)
            upkeep.backfill_tips(spark, root, messages(spark, data_dir))
            ingest.processAllAvailable()
    finally:
        ingest.stop()
    merge_parts(spark, rides_table(root))
    return read_shared_rides(spark, root).select(*RIDE_COLUMNS, "tip_usd")


def ingest_mixed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON and Avro rides sent to one topic, each by the format its bytes show."""
    root = new_work_dir(spark, "mixed_ingest")
    sent = [topics.stream_topic(spark, table_path(data_dir, n)) for n in ("ride_messages", "avro_ride_messages")]
    start_shared_ingest(sent[0].union(sent[1]), root, decode_any, trigger=None).awaitTermination()
    return read_shared_rides(spark, root).select("topic", "partition", "offset", "format", *RIDE_COLUMNS)
