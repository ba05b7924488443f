"""Standing aggregates over a ride stream.

A streaming ``groupBy`` keeps one state row per group in the state store;
each micro-batch emits only the groups it changed (update mode). The
changed rows are written as a changelog, one part of a shared table per batch,
and a batch that runs again is left out. The standing result is the newest row
per key, read while the stream runs or after it stops. Compaction replaces the
parts so far by one with the newest rows, in one step. Nothing is dropped for lateness: there is no
watermark unless one is asked for, so the result does not depend on how
the input is split into micro-batches.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ridelake.operators import metrics
from ridelake.sources.shared_table import SharedTable, commit, once_per_batch
from ridelake.streaming.runner import trigger_options

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LIVE_AGGREGATES: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "city_metrics": (metrics.city_metrics, ["city"]),
    "hourly_patterns": (lambda r: metrics.hourly_patterns(r, sort=False), ["city", "hour"]),
    "driver_metrics": (metrics.driver_metrics, ["driver_id"]),
    "slice_metrics": (
        lambda r: metrics.slice_metrics(r, ["city", "ride_type"], metrics.STANDARD_SLICE),
        ["city", "ride_type"],
    ),
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB, off the JVM heap.

    Applies to queries whose checkpoint is new; existing checkpoints keep
    the provider they started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def hourly_windows(rides: DataFrame) -> DataFrame:
    """Rides and mean fare per city and hour of start time.

    Hours are cut from the microseconds, as ``window`` and ``date_trunc``
    fail on times at the ends of the timestamp range. There the first hour
    starts with the ride itself, and the last hour's end is NULL.
    """
    micros = F.unix_micros("start_time")
    start = F.coalesce(F.try_subtract(micros, F.pmod(micros, F.lit(3_600_000_000))), micros)
    grouped = rides.where(F.col("start_time").isNotNull()).groupBy(
        F.timestamp_micros(start).alias("window_start"), "city"
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("rides"), F.avg(F.col("fare_usd").cast("double")).alias("avg_fare")
    ).select(
        "window_start",
        F.try_add("window_start", F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "city",
        "rides",
        "avg_fare",
    )


def _changelog(path: str) -> SharedTable:
    return SharedTable(path, "changes")


def start_standing_aggregate(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    query_name: str | None = None,
):
    """Run a streaming aggregate in update mode into the changelog at ``path``."""
    log = _changelog(path)

    def write(batch: DataFrame, part: str) -> None:
        number = F.lit(int(part.rsplit("-", 1)[1]))
        commit(batch.sparkSession, [(log, log.write(batch.withColumn("_batch", number.cast("long")), part))])

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(once_per_batch("batch", [log], write))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key, ``_batch`` included.

    ``max_by`` keeps one candidate per key in each task before the shuffle,
    so a hot key costs no more than a cold one.
    """
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*log.columns), "_batch").alias("_row"))
    return newest.select(*[F.col(f"_row.{c}").alias(c) for c in log.columns])


def read_standing(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key, from the parts that make up the changelog now."""
    return _newest(_changelog(path).read(spark).drop("part"), keys).drop("_batch")


def compact_standing(spark: SparkSession, path: str, keys: list[str]) -> int:
    """Replace the changelog so far by the newest row per key; returns how many parts that took in.

    Readers then open one part plus those of newer batches, however long the
    stream has run. If it breaks off, nothing has changed.
    """
    log = _changelog(path)
    parts = log.parts(spark)
    if len(parts) > 1:
        merged = log.write(_newest(log.read(spark, parts).drop("part"), keys))
        commit(spark, [(log, merged)], [(log, part) for part in parts])
    return len(parts)


DAY_MS = 86_400_000


#: The seen ids of a group are remembered on so many shelves, each read and written as a whole.
SHELVES = 64


class SeenRides(StatefulProcessor):
    """Lets a ride pass unless its id was seen within ``delay`` of its start time.

    Start times are remembered as the first and last one of every stretch of
    ``delay`` length, so a much used id costs one entry a stretch. Ids are
    handled in groups, and a micro-batch reads and writes each shelf of a group
    once at most, as every call from Spark and every look at its state costs
    more than the comparison itself.
    """

    def __init__(self, delay: dt.timedelta):
        self.delay = delay // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # JSON: ride id to stretch to first start, last start and time of reading.
        self.seen = handle.getMapState("seen_rides", "shelf int", "rides string")

    def _is_repeat(self, stretches: dict[str, list[int]], start: int, read_at: int) -> bool:
        stretch = start // self.delay
        here = stretches.get(str(stretch))
        if here:
            stretches[str(stretch)] = [min(start, here[0]), max(start, here[1]), read_at]
            return True
        before, after = stretches.get(str(stretch - 1)), stretches.get(str(stretch + 1))
        stretches[str(stretch)] = [start, start, read_at]
        return bool(before and start - before[1] <= self.delay or after and after[0] - start <= self.delay)

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        arrived = pd.concat(list(rows)).sort_values(["timestamp", "partition", "offset"])
        # Of rides alike in id and start time only the first can be new.
        arrived = arrived.drop_duplicates(["ride_id", "start_micros"]).reset_index(drop=True)
        read_at = int(arrived["read_at"].max().timestamp() * 1000)
        fresh = [False] * len(arrived)
        for shelf, places in arrived.groupby("shelf").indices.items():
            name = (int(shelf),)
            known = self.seen.getValue(name)
            rides = json.loads(known[0]) if known else {}
            some = arrived.iloc[places]
            for place, ride_id, start in zip(places, some["ride_id"], some["start_micros"].tolist()):
                fresh[place] = not self._is_repeat(rides.setdefault(ride_id, {}), start, read_at)
            self.seen.updateValue(name, (json.dumps(rides),))
        self.handle.registerTimer((read_at // DAY_MS + 1) * DAY_MS)
        yield arrived[fresh].drop(columns=["id_group", "shelf", "start_micros", "read_at", "timestamp", "partition", "offset"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        """Forget what was last seen before the end of the day for which the timer was set."""
        expired = expiredTimerInfo.getExpiryTimeInMs()
        for name in list(self.seen.keys()):
            rides = json.loads(self.seen.getValue(name)[0])
            left = {i: {s: v for s, v in stretches.items() if v[2] >= expired} for i, stretches in rides.items()}
            left = {i: stretches for i, stretches in left.items() if stretches}
            if left:
                self.seen.updateValue(name, (json.dumps(left),))
            else:
                self.seen.removeKey(name)
        return iter([])

    def close(self) -> None:
        pass


def drop_repeated_rides(
    rides: DataFrame,
    delay: dt.timedelta = dt.timedelta(hours=1),
    memory: dt.timedelta = dt.timedelta(days=30),
    id_groups: int = 512,
) -> DataFrame:
    """Drop a ride from a stream if one with its ride id, starting within ``delay`` of it, arrived before.

    ``rides`` carry the ``timestamp``, ``partition`` and ``offset`` of their
    messages, which tell what arrived first; they are left out of the result.
    The watermark follows the time of reading and only decides when an id is
    forgotten, ``memory`` after it was last read. So a late ride stays unless
    it is a repeat. Rides without an id or a start time always stay.

    ``id_groups`` bounds how many tasks share the work, and must stay the same
    for a checkpoint. The rides of one group and micro-batch are held at once.
    """
    order = ["timestamp", "partition", "offset"]
    kept = [c for c in rides.columns if c not in order]
    known = F.col("ride_id").isNotNull() & F.col("start_time").isNotNull()
    timed = rides.where(known).withColumns(
        {
            "id_group": F.pmod(F.xxhash64("ride_id"), F.lit(id_groups)),
            "shelf": F.pmod(F.hash("ride_id"), F.lit(SHELVES)),
            "start_micros": F.unix_micros("start_time"),
            "read_at": F.current_timestamp(),
        }
    )
    timed = timed.withWatermark("read_at", f"{int(memory.total_seconds())} seconds")
    output = T.StructType([rides.schema[c] for c in kept])
    fresh = timed.groupBy("id_group").transformWithStateInPandas(SeenRides(delay), output, "Append", "EventTime")
    return fresh.union(rides.where(~known).select(*kept))
