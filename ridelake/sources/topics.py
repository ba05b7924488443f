"""Topics as message envelopes.

With the Kafka connector a topic is read with ``format("kafka")``. Offline,
a topic is a folder of Parquet files with the envelope schema (key, value,
topic, partition, offset, timestamp, timestampType, headers); a single file
works as well. Both give the same envelope columns, so everything
downstream is shared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

# Offsets occupy the low 33 bits of monotonically_increasing_id().
_LOCAL_INDEX_MASK = (1 << 33) - 1


@dataclass
class TopicSource:
    """Where a topic lives and how to read it.

    ``fmt`` is ``"parquet"`` for an envelope folder or file, or ``"kafka"``
    (``options`` then carries ``kafka.bootstrap.servers`` and ``subscribe``).
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file, in whatever store, becomes a glob."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target) and store.getFileStatus(target).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: TopicSource | str) -> DataFrame:
    """The whole topic as a batch DataFrame of envelopes."""
    src = TopicSource(source) if isinstance(source, str) else source
    if src.fmt == "kafka":
        return (
            spark.read.format("kafka").options(**src.options).option("includeHeaders", "true")
            .option("startingOffsets", "earliest").load().select(*ENVELOPE_COLUMNS)
        )
    return spark.read.schema(ENVELOPE_SCHEMA).format(src.fmt).load(src.path).select(*ENVELOPE_COLUMNS)


def stream_topic(
    spark: SparkSession,
    source: TopicSource | str,
    max_per_trigger: int | None = None,
    starting: str = "earliest",
    max_bytes_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream of envelopes, from its oldest message, headers included.

    ``max_per_trigger`` caps each micro-batch: offsets (messages) for Kafka,
    files for an envelope folder. ``max_bytes_per_trigger`` caps an
    envelope folder's micro-batches by file bytes instead. ``min_partitions``
    spreads each micro-batch over at least that many tasks: Kafka splits its
    offset ranges (no shuffle); an envelope folder is shuffled round-robin.
    """
    src = TopicSource(source) if isinstance(source, str) else source
    if src.fmt == "kafka":
        reader = (
            spark.readStream.format("kafka").options(**src.options)
            .option("includeHeaders", "true").option("startingOffsets", starting)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(src.fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    stream = reader.load(_stream_path(spark, src.path)).select(*ENVELOPE_COLUMNS)
    return stream.repartition(min_partitions) if min_partitions else stream


def start_positions(messages: DataFrame, first_start) -> DataFrame:
    """Per partition, the greatest offset that had arrived by ``first_start``.

    This is where a reader that starts at the latest offset begins: only
    greater offsets are read. Partitions with no such message are absent and
    are read from their beginning. One row per topic partition.
    """
    return (
        messages.where(F.col("timestamp") <= F.lit(first_start))
        .groupBy("partition")
        .agg(F.max("offset").alias("start_offset"))
    )


def saved_start_positions(spark: SparkSession, messages: DataFrame, first_start, store_path: str) -> DataFrame:
    """Start positions computed at the first start and reused afterwards.

    The first call writes them to ``store_path``; later calls (restarts)
    read them back, so newly arrived messages are never skipped.
    """
    saved = try_read_parquet(spark, store_path)
    if saved is None:
        start_positions(messages, first_start).coalesce(1).write.mode("errorifexists").parquet(store_path)
        saved = spark.read.parquet(store_path)
    return saved


def after_positions(messages: DataFrame, positions: DataFrame, max_partitions: int = 100_000) -> DataFrame:
    """Messages past their partition's start position.

    ``positions`` holds one row per topic partition. Its size is checked
    before it is broadcast; past ``max_partitions`` the join shuffles.
    """
    n = positions.count()
    right = F.broadcast(positions) if n <= max_partitions else positions
    joined = messages.join(right, on="partition", how="left")
    keep = F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))
    return joined.where(keep).select(*messages.columns)


def try_read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there."""
    from pyspark.errors import AnalysisException

    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None


def stream_from_first_start(
    spark: SparkSession,
    source: TopicSource | str,
    first_start,
    store_path: str,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream skipping what was present at ``first_start``.

    Kafka finds the first offset after that instant itself
    (``startingTimestamp``) and keeps the position in the query's
    checkpoint. An envelope folder has no such index, so the start
    positions are computed once, saved at ``store_path`` and applied as a
    filter on every restart.
    """
    src = TopicSource(source) if isinstance(source, str) else source
    if src.fmt == "kafka":
        import datetime as dt

        instant = first_start if first_start.tzinfo else first_start.replace(tzinfo=dt.timezone.utc)
        after_ms = int(instant.timestamp() * 1000) + 1
        reader = (
            spark.readStream.format("kafka").options(**src.options)
            .option("includeHeaders", "true").option("startingTimestamp", str(after_ms))
            .option("startingOffsetsByTimestampStrategy", "latest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load().select(*ENVELOPE_COLUMNS)
    positions = saved_start_positions(spark, read_topic(spark, src), first_start, store_path)
    stream = stream_topic(spark, src, max_per_trigger=max_per_trigger, min_partitions=min_partitions)
    return after_positions(stream, positions)


def _next_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    existing = try_read_parquet(spark, path)
    if existing is None:
        return None
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))


def write_topic(
    messages: DataFrame,
    path: str,
    topic: str,
    num_partitions: int | None = None,
    key_col: str = "key",
) -> None:
    """Append messages (``key``, ``value`` and optional ``headers``) to an envelope folder.

    Each task writes its rows as one topic partition, without a shuffle, and
    numbers them itself. With ``num_partitions`` messages are first dealt out
    by key, so that those of one key stay in order; keyless ones are spread
    evenly. Offsets continue after those already in the folder; the timestamp
    is the write time, as a broker would stamp it.
    """
    spark = messages.sparkSession
    cols = set(messages.columns)
    headers = F.col("headers") if "headers" in cols else F.lit(None).cast(ENVELOPE_SCHEMA["headers"].dataType)
    key = F.col(key_col).cast("binary") if key_col in cols else F.lit(None).cast("binary")
    placed = messages.select(key.alias("key"), F.col("value").cast("binary").alias("value"), headers.alias("headers"))
    if num_partitions:
        # The row's place in its task spreads keyless messages, and gives the same again if the task is run anew.
        route = F.when(F.col("key").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("key"))
        placed = placed.repartition(num_partitions, route)
    placed = placed.select(
        "*",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK)).alias("_local"),
    )
    bases = _next_offsets(spark, path)
    if bases is not None:
        placed = placed.join(bases, on="partition", how="left")
        offset = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_local")
    else:
        offset = F.col("_local")
    out = placed.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "headers",
    )
    out.write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Publish ``key`` and ``value`` with Spark's Kafka sink (needs the connector)."""
    messages.select("key", "value").write.format("kafka").options(**options).option("topic", topic).save()
