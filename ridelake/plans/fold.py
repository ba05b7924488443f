"""Bring the clustered rides table and the derived tables up to date with newly ingested rides only.

Rides are clustered by date, one folder each. A run rewrites the folders of
dates that got new rides, adds these to the enriched rides, and adds their
counts and sums to stored ones, from which the three metric tables follow.
Everything changes at once, when the run is complete, so one that broke off
is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.calendar import ride_date, with_calendar_columns
from ridelake.plans.refresh import add_partials, combined_aggregates, partial_aggregates, split_aggregates
from ridelake.schemas import BRONZE_EXTRA_FIELDS, RIDE_SCHEMA
from ridelake.sources.shared_table import SharedTable, commit
from ridelake.sources.tables import cluster_rides_by_time

BRONZE_SCHEMA = T.StructType([*RIDE_SCHEMA.fields, *[T.StructField(n, t) for n, t in BRONZE_EXTRA_FIELDS]])
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def clustered_table(root: str) -> SharedTable:
    """Rides by ``ride_date``; a part is the folder of one date."""
    return SharedTable(root, "clustered_rides", T.StructType([*BRONZE_SCHEMA.fields, T.StructField("ride_date", T.DateType())]))


def derived_table(spark: SparkSession, root: str, name: str) -> SharedTable:
    """One of the four derived tables, the stored ``partials``, or ``folded``, the last batch folded in."""
    none = spark.createDataFrame([], BRONZE_SCHEMA)
    if name == "folded":
        return SharedTable(root, name, T.StructType([T.StructField("batch_id", T.LongType())]))
    if name == "enriched_rides":
        return SharedTable(root, name, with_calendar_columns(none).schema)
    partials = partial_aggregates(none)
    shape = partials if name == "partials" else split_aggregates(combined_aggregates(partials))[name]
    return SharedTable(root, name, shape.schema)


def _date_folder(date) -> str:
    return f"ride_date={NO_DATE if date is None else date.isoformat()}"


def fold_in_rides(spark: SparkSession, root: str, rides: DataFrame) -> DataFrame:
    """Fold in the rides of batches after the last one folded in; returns ``ride_date, new_rides`` of the dates rewritten."""
    clustered = clustered_table(root)
    tables = {name: derived_table(spark, root, name) for name in ("folded", "enriched_rides", "partials")}
    last = tables["folded"].read(spark).agg(F.max("batch_id")).first()[0]
    new = rides.select(*BRONZE_SCHEMA.names)
    new = new if last is None else new.where(F.col("batch_id") > last)

    per_date = new.groupBy(ride_date("start_time").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("new_rides"), F.max("batch_id").alias("batch_id")
    )
    dates = per_date.collect()
    if dates:
        run = uuid.uuid4().hex
        folders = {_date_folder(r.ride_date) for r in dates}
        outdated = [part for part in clustered.parts(spark) if part.split("/")[1] in folders]
        merged = new.union(clustered.read(spark, outdated).select(*BRONZE_SCHEMA.names))
        cluster_rides_by_time(merged, clustered.folder(run))
        added = [(clustered, f"{run}/{folder}") for folder in sorted(folders)]
        replaced = [(clustered, part) for part in outdated]

        def add(name: str, rows: DataFrame, replace: bool = True) -> SharedTable:
            table = tables.get(name) or derived_table(spark, root, name)
            replaced.extend((table, part) for part in (table.parts(spark) if replace else []))
            added.append((table, table.write(rows, run)))
            return table

        add("enriched_rides", with_calendar_columns(new), replace=False)
        known = tables["partials"].read(spark).drop("part")
        partials = add("partials", add_partials(known.unionByName(partial_aggregates(new)))).read(spark, [run])
        for name, metrics in split_aggregates(combined_aggregates(partials)).items():
            add(name, metrics.coalesce(1) if name == "hourly_patterns" else metrics)
        add("folded", spark.createDataFrame([(max(r.batch_id for r in dates),)], tables["folded"].schema))
        commit(spark, added, replaced)
    return spark.createDataFrame([(r.ride_date, r.new_rides) for r in dates], "ride_date date, new_rides bigint")


def folded_dates(spark: SparkSession, root: str, run: DataFrame) -> DataFrame:
    """Every date of the clustered table with its rides, those that ``run`` added, and whether it was rewritten."""
    rides = clustered_table(root).read(spark).groupBy("ride_date").agg(F.count(F.lit(1)).alias("rides"))
    run = run.withColumnRenamed("ride_date", "new_date")
    joined = rides.join(run, F.col("ride_date").eqNullSafe(F.col("new_date")), "left")
    return joined.select(
        "ride_date", "rides", F.coalesce("new_rides", F.lit(0)).alias("new_rides"), F.col("new_rides").isNotNull().alias("rewritten")
    )
