"""Ride aggregates.

Every aggregate here is a hash aggregate with a map-side partial step, so a
key holding a third of all rows (one city, one driver) costs one small
partial state per task rather than a hot reducer. Means are unrounded
doubles over non-NULL values: NULL when a group has none, NaN when any value
is NaN. ``count("*")`` counts every row, NULL metrics included, and a NULL
key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import calendar_columns, ride_date, truncate_time


def _mean(name: str) -> Column:
    return F.avg(F.col(name).cast("double"))


def city_metrics(rides: DataFrame) -> DataFrame:
    """Mean fare, distance and duration and the ride count per city."""
    return rides.groupBy("city").agg(
        _mean("fare_usd").alias("avg_fare"),
        _mean("distance_miles").alias("avg_distance"),
        _mean("duration_minutes").alias("avg_duration"),
        F.count(F.lit(1)).alias("total_rides"),
    )


def hourly_patterns(rides: DataFrame, sort: bool = True) -> DataFrame:
    """Rides per city and UTC hour of day, summed over all days.

    With ``sort`` the rows are ordered by city then hour, NULLs first; the
    result has at most (cities x 24) rows, so the range sort is cheap.
    """
    out = (
        rides.select("city", F.hour("start_time").alias("hour"))
        .groupBy("city", "hour")
        .agg(F.count(F.lit(1)).alias("rides_per_hour"))
    )
    return out.orderBy(F.col("city").asc_nulls_first(), F.col("hour").asc_nulls_first()) if sort else out


def driver_metrics(rides: DataFrame) -> DataFrame:
    """Ride count, mean fare and mean distance per driver."""
    return rides.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("total_rides"),
        _mean("fare_usd").alias("avg_fare"),
        _mean("distance_miles").alias("avg_distance"),
    )


def ride_type_metrics(rides: DataFrame) -> DataFrame:
    """Ride count and mean fare, distance and duration per ride type."""
    return rides.groupBy("ride_type").agg(
        F.count(F.lit(1)).alias("total_rides"),
        _mean("fare_usd").alias("avg_fare"),
        _mean("distance_miles").alias("avg_distance"),
        _mean("duration_minutes").alias("avg_duration"),
    )


def rider_metrics(rides: DataFrame) -> DataFrame:
    """Ride count, total spend and mean distance per rider."""
    return rides.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.sum(F.col("fare_usd").cast("double")).alias("total_fare"),
        _mean("distance_miles").alias("avg_distance"),
    )


def weekday_hour_patterns(rides: DataFrame) -> DataFrame:
    """Rides per city, day of week (1 is Sunday) and hour, for heat maps."""
    cal = calendar_columns("start_time")
    return (
        rides.select("city", cal["day_of_week"].alias("day_of_week"), cal["hour"].alias("hour"))
        .groupBy("city", "day_of_week", "hour")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def monthly_city_metrics(rides: DataFrame) -> DataFrame:
    """Ride count and mean fare per city and calendar month of the start."""
    return (
        rides.select(
            F.year("start_time").alias("year"), F.month("start_time").alias("month"), "city", "fare_usd"
        )
        .groupBy("year", "month", "city")
        .agg(F.count(F.lit(1)).alias("total_rides"), _mean("fare_usd").alias("avg_fare"))
    )


def daily_active_drivers(rides: DataFrame) -> DataFrame:
    """Distinct drivers and rides per UTC start day and city.

    Spark rewrites the distinct count into two aggregation levels keyed by
    (day, city, driver) first, so one hot city still spreads over tasks.
    """
    return (
        rides.where(F.col("start_time").isNotNull() & F.col("driver_id").isNotNull())
        .select(ride_date("start_time").alias("ride_date"), "city", "driver_id")
        .groupBy("ride_date", "city")
        .agg(F.count_distinct("driver_id").alias("active_drivers"), F.count(F.lit(1)).alias("rides"))
    )


def ride_type_mix_by_city(rides: DataFrame) -> DataFrame:
    """Each ride type's share of its city's rides.

    City totals come from a window over the already aggregated (city, type)
    rows, which number at most cities x types, so no second scan is needed.
    """
    by_type = rides.groupBy("city", "ride_type").agg(F.count(F.lit(1)).alias("rides"))
    city_window = Window.partitionBy("city")
    return by_type.withColumn("city_rides", F.sum("rides").over(city_window)).withColumn(
        "share", F.col("rides") / F.col("city_rides")
    )


AGGREGATES = {
    "count": lambda c: F.count(F.lit(1)),
    "sum": lambda c: F.sum(F.col(c).cast("double")),
    "avg": lambda c: F.avg(F.col(c).cast("double")),
    "min": lambda c: F.min(F.col(c).cast("double")),
    "max": lambda c: F.max(F.col(c).cast("double")),
}


def slice_metrics(
    rides: DataFrame,
    dimensions: list[str],
    metrics: list[tuple[str, str, str]],
    where: Column | None = None,
) -> DataFrame:
    """Aggregate chosen metrics by chosen dimensions after an optional filter.

    ``metrics`` lists (output name, function, column) with function one of
    count, sum, avg, min or max. NaN orders above every number in Spark, so a
    NaN makes max, sum and avg NaN while min ignores it unless all are NaN.
    """
    source = rides.where(where) if where is not None else rides
    aggs = [AGGREGATES[fn](col).alias(name) for name, fn, col in metrics]
    return source.groupBy(*dimensions).agg(*aggs)


STANDARD_SLICE = [
    ("rides", "count", "*"),
    ("fare_sum", "sum", "fare_usd"),
    ("fare_avg", "avg", "fare_usd"),
    ("fare_min", "min", "fare_usd"),
    ("fare_max", "max", "fare_usd"),
    ("distance_sum", "sum", "distance_miles"),
    ("duration_avg", "avg", "duration_minutes"),
]


def metrics_over_time(
    rides: DataFrame,
    grain: str = "day",
    time_col: str = "start_time",
    dimensions: tuple[str, ...] = ("city",),
) -> DataFrame:
    """Ride count and mean fare per time bucket and dimensions."""
    return (
        rides.select(truncate_time(grain, time_col).alias("bucket"), *dimensions, "fare_usd")
        .groupBy("bucket", *dimensions)
        .agg(F.count(F.lit(1)).alias("rides"), _mean("fare_usd").alias("avg_fare"))
    )


def chosen_metrics_over_time(
    rides: DataFrame,
    time_col: str,
    grain: str,
    dimensions: list[str],
    metrics: list[tuple[str, str, str]],
) -> DataFrame:
    """Chosen metrics per time bucket and dimensions.

    ``metrics`` are as in ``slice_metrics``, but min and max keep their column's type.
    """
    kinds = AGGREGATES | {"min": F.min, "max": F.max}
    aggs = [kinds[fn](col).alias(name) for name, fn, col in metrics]
    return rides.groupBy(truncate_time(grain, time_col).alias("bucket"), *dimensions).agg(*aggs)


def null_aware_ride_counts(rides: DataFrame) -> DataFrame:
    """Per city: rides, present and missing fares, mean fare, missing starts."""
    return rides.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.count("fare_usd").alias("fares_present"),
        F.count_if(F.col("fare_usd").isNull()).alias("fares_missing"),
        _mean("fare_usd").alias("avg_fare"),
        F.count_if(F.col("start_time").isNull()).alias("missing_start"),
    )


def top_drivers_by_rides(rides: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most rides, ties broken by driver id.

    The per-driver counts are aggregated first; the top-k then runs as a
    bounded take-ordered over those counts, never a full sort.
    """
    counts = rides.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("total_rides")
    )
    top = counts.orderBy(F.col("total_rides").desc(), F.col("driver_id").asc()).limit(k)
    order = Window.orderBy(F.col("total_rides").desc(), F.col("driver_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "driver_id", "total_rides")


def approx_distinct_riders_by_city(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders per city, plus exact rides."""
    return rides.groupBy("city").agg(
        F.approx_count_distinct("rider_id", rsd).cast("double").alias("distinct_riders"),
        F.count(F.lit(1)).alias("rides"),
    )


def approx_fare_quantiles_by_city(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 fare per city from a mergeable sketch.

    NULL and NaN fares are left out; every returned value is a fare of the
    city, with rank error at most 1/accuracy of the city's count.
    """
    fare = F.when(~F.isnan("fare_usd"), F.col("fare_usd").cast("double"))
    q = F.percentile_approx(fare, [0.5, 0.9, 0.99], accuracy)
    return (
        rides.groupBy("city")
        .agg(q.alias("_q"))
        .select("city", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def tip_metrics_by_city(rides: DataFrame) -> DataFrame:
    """Per city: rides, rides with a positive tip, mean tip and tips as a share of fares.

    ``tip_share`` is total tips over total fares across rows carrying both,
    NULL where the fares sum to zero.
    """
    both = F.col("tip_usd").isNotNull() & F.col("fare_usd").isNotNull()
    return rides.groupBy("city").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("tip_usd") > 0).alias("tipped_rides"),
        _mean("tip_usd").alias("avg_tip"),
        F.try_divide(
            F.sum(F.when(both, F.col("tip_usd").cast("double"))), F.sum(F.when(both, F.col("fare_usd").cast("double")))
        ).alias("tip_share"),
    )


def driver_daily_earnings(rides: DataFrame) -> DataFrame:
    """Per driver and UTC start day: rides, fares, tips and minutes driven."""
    return (
        rides.select(
            "driver_id", ride_date("start_time").alias("ride_date"), "fare_usd", "tip_usd", "duration_minutes"
        )
        .groupBy("driver_id", "ride_date")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum(F.col("fare_usd").cast("double")).alias("fare_total"),
            F.sum(F.col("tip_usd").cast("double")).alias("tip_total"),
            F.sum(F.col("duration_minutes").cast("long")).alias("minutes_driven"),
        )
    )


def canonical_city_metrics(rides: DataFrame) -> DataFrame:
    """City metrics with spelling variants merged under their canonical form.

    Rides are first reduced to sums per stored spelling (a hash aggregate
    with a partial step), so the Python step that computes canonical forms
    sees only distinct spellings, and the merge re-aggregates those few
    rows. No join back to the rides is needed.
    """
    from ridelake.operators.quality import canonical_city

    per_spelling = rides.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("fare_usd").cast("double")).alias("fare_sum"),
        F.count("fare_usd").alias("fare_n"),
        F.sum(F.col("distance_miles").cast("double")).alias("distance_sum"),
        F.count("distance_miles").alias("distance_n"),
        F.sum(F.col("duration_minutes").cast("double")).alias("duration_sum"),
        F.count("duration_minutes").alias("duration_n"),
    )
    return (
        per_spelling.withColumn("canonical", canonical_city(F.col("city")))
        .groupBy("canonical")
        .agg(
            F.count("city").alias("spellings"),
            F.sum("n").alias("total_rides"),
            (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare"),
            (F.sum("distance_sum") / F.sum("distance_n")).alias("avg_distance"),
            (F.sum("duration_sum") / F.sum("duration_n")).alias("avg_duration"),
        )
    )
