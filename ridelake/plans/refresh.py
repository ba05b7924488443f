"""Rebuild the four derived ride tables from the rides table in one run.

``enriched_rides`` is the rides table plus hour, day_of_week, month and
year. ``city_metrics``, ``hourly_patterns`` and ``driver_metrics`` are its
aggregates. Each table is overwritten in full, so a second run over the same
input gives the same tables.

The three aggregates are computed in one pass: a single scan feeds one
hash aggregate over three grouping sets, whose partial step collapses each
task's rows to one state per (set, key) before the shuffle. The result has
one row per city, per (city, hour) and per driver -- small next to the
rides -- and is persisted while the three tables are written from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.calendar import with_calendar_columns
from ridelake.session import configure
from ridelake.sources.tables import overwrite_table, read_table

DERIVED_TABLES = ("enriched_rides", "city_metrics", "hourly_patterns", "driver_metrics")


@dataclass
class RefreshPaths:
    """Input rides table and the folder receiving the derived tables."""

    rides: str
    output_root: str
    input_format: str = "parquet"
    output_format: str = "parquet"

    def table(self, name: str) -> str:
        return f"{self.output_root}/{name}"


MEASURES = {"fare": "fare_usd", "distance": "distance_miles", "duration": "duration_minutes"}
GROUP = ["_set", "city", "hour", "driver_id"]


def partial_aggregates(rides: DataFrame) -> DataFrame:
    """Counts and sums per city, (city, hour) and driver from one scan, which can be added up with those of other rides.

    ``_set`` tells the grouping sets apart: 0 city, 1 (city, hour), 2 driver.
    """
    measures = [F.col(column).cast("double").alias(name) for name, column in MEASURES.items()]
    keyed = rides.select("city", F.hour("start_time").alias("hour"), "driver_id", *measures)
    sets = [("city",), ("city", "hour"), ("driver_id",)]
    gid = F.grouping_id("city", "hour", "driver_id")
    return keyed.groupingSets(sets, "city", "hour", "driver_id").agg(
        # grouping_id bits: 011 -> (city), 001 -> (city, hour), 110 -> (driver_id).
        F.when(gid == 3, 0).when(gid == 1, 1).otherwise(2).alias("_set"),
        *[F.sum(name).alias(f"{name}_sum") for name in MEASURES],
        *[F.count(name).alias(f"{name}_n") for name in MEASURES],
        F.count(F.lit(1)).alias("n"),
    )


def add_partials(partials: DataFrame) -> DataFrame:
    """One row per group from partial aggregates of several sets of rides."""
    values = [c for c in partials.columns if c not in GROUP]
    return partials.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in values])


def combined_aggregates(partials: DataFrame) -> DataFrame:
    """The means of each group from its counts and sums."""
    means = [F.try_divide(f"{name}_sum", f"{name}_n").alias(f"avg_{name}") for name in MEASURES]
    return partials.select(*GROUP, *means, "n")


def split_aggregates(combined: DataFrame) -> dict[str, DataFrame]:
    """The three metric tables from the combined aggregate."""
    s = F.col("_set")
    return {
        "city_metrics": combined.where(s == 0).select(
            "city", "avg_fare", "avg_distance", "avg_duration", F.col("n").alias("total_rides")
        ),
        "hourly_patterns": combined.where(s == 1)
        .select("city", F.col("hour").cast("int").alias("hour"), F.col("n").alias("rides_per_hour"))
        .orderBy(F.col("city").asc_nulls_first(), F.col("hour").asc_nulls_first()),
        "driver_metrics": combined.where(s == 2).select(
            "driver_id", F.col("n").alias("total_rides"), "avg_fare", "avg_distance"
        ),
    }


def refresh_ride_metrics(spark: SparkSession, paths: RefreshPaths, rides: DataFrame | None = None) -> DataFrame:
    """Overwrite the four derived tables; return (table_name, row_count) per table.

    They are built from ``rides`` if given, else from the table that ``paths`` names.
    ``hourly_patterns`` is written as one sorted file (it holds at most 24
    rows per city) so its stored order is city then hour.
    """
    configure(spark)
    if rides is None:
        rides = read_table(spark, paths.rides, paths.input_format, merge_schema=paths.input_format == "parquet")
    overwrite_table(with_calendar_columns(rides), paths.table("enriched_rides"), paths.output_format)

    combined = combined_aggregates(partial_aggregates(rides)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = split_aggregates(combined)
        overwrite_table(tables["city_metrics"], paths.table("city_metrics"), paths.output_format)
        overwrite_table(tables["hourly_patterns"].coalesce(1), paths.table("hourly_patterns"), paths.output_format)
        overwrite_table(tables["driver_metrics"], paths.table("driver_metrics"), paths.output_format)
    finally:
        combined.unpersist()
    return refresh_summary(spark, paths)


def refresh_summary(spark: SparkSession, paths: RefreshPaths) -> DataFrame:
    """Rows each derived table holds, read back from storage."""
    parts = [
        read_table(spark, paths.table(name), paths.output_format).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in DERIVED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
