"""Reports over the rides table: revenue trends, rider retention, overlapping rides, load quality, demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.calendar import ride_date
from ridelake.operators.quality import dedup_exact_rides, range_rules
from ridelake.schemas import RIDE_COLUMNS

DAY_MICROS = 24 * 3_600_000_000


def revenue_trend_by_city(rides: DataFrame) -> DataFrame:
    """Daily revenue per city, its mean over the seven days up to that day, and over the seven before those.

    Days without rides count as 0. Rides are summed per day first, so a city's
    window holds one row per calendar day. NULL and NaN fares add nothing.
    """
    fare = F.when(~F.isnan("fare_usd"), F.col("fare_usd").cast("double"))
    daily = (
        rides.where(F.col("start_time").isNotNull())
        .groupBy(ride_date("start_time").alias("ride_date"), "city")
        .agg(F.coalesce(F.sum(fare), F.lit(0.0)).alias("revenue"))
    )
    by_day = Window.partitionBy("city").orderBy(F.unix_date("ride_date"))
    return daily.select(
        "ride_date",
        "city",
        "revenue",
        (F.sum("revenue").over(by_day.rangeBetween(-6, 0)) / 7).alias("avg_7_days"),
        (F.coalesce(F.sum("revenue").over(by_day.rangeBetween(-13, -7)), F.lit(0.0)) / 7).alias("avg_7_days_before"),
    )


def rider_retention_cohorts(rides: DataFrame) -> DataFrame:
    """Of the riders who first rode in a month, how many ride in each later month.

    A rider is reduced to the set of months with a ride, partly in every task
    before the shuffle, so no rider's rides gather in one place.
    """
    day = ride_date("start_time")
    month = F.year(day) * 12 + F.month(day)
    riders = (
        rides.where(F.col("rider_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("rider_id")
        .agg(F.min(F.trunc(day, "month")).alias("cohort_month"), F.collect_set(month).alias("months"))
    )
    first = F.year("cohort_month") * 12 + F.month("cohort_month")
    active = (
        riders.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", (F.col("month") - first).cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_riders"))
    )
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_riders"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_riders", everyone).withColumn(
        "retention", F.col("active_riders") / F.col("cohort_riders")
    )


def overlapping_driver_rides(rides: DataFrame) -> DataFrame:
    """Rides during which their driver is on other rides too, and on how many.

    Exact copies count as one ride. Only rides that end after they start, by
    at most 24 hours, take part. A ride overlaps the driver's rides that start
    before its end, less those that end by its start. Both are running counts,
    so no pairs are formed. They are taken within a driver's day and added to
    the count of the days before, so a busy driver's rides spread over tasks.
    """
    length = F.try_subtract(F.unix_micros("end_time"), F.unix_micros("start_time"))
    distinct = dedup_exact_rides(rides.where(F.col("driver_id").isNotNull() & length.between(1, DAY_MICROS)))
    moments = distinct.select(
        "driver_id",
        F.struct(*RIDE_COLUMNS).alias("ride"),
        F.explode(
            F.array(
                F.struct(F.col("start_time").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                F.struct(F.col("end_time").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
            )
        ).alias("moment"),
    ).select("driver_id", "ride", "moment.*", F.to_date("moment.at").alias("day"))

    earlier = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("driver_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    days = days.select(
        "driver_id",
        "day",
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("started_before"),
        F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("ended_before"),
    )
    within = Window.partitionBy("driver_id", "day").orderBy(F.unix_micros("at"))
    started = F.coalesce(F.sum("starts").over(within.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = F.sum("ends").over(within.rangeBetween(Window.unboundedPreceding, 0))
    counted = moments.withColumns({"started": started, "ended": ended}).join(days, ["driver_id", "day"])
    change = F.when(F.col("ends") == 1, F.col("started") + F.col("started_before")).otherwise(
        -F.col("ended") - F.col("ended_before")
    )
    return (
        counted.groupBy("ride")
        .agg((F.sum(change) - 1).alias("overlaps"))
        .where("overlaps > 0")
        .select("ride.driver_id", "ride.ride_id", "ride.start_time", "ride.end_time", "overlaps")
    )


def ride_quality_report(rides: DataFrame) -> DataFrame:
    """Per ingestion day and check: the rows loaded, those failing, and their share.

    The checks are a missing value in each ride column, the four range rules,
    and ``repeated``: the table holds another row with the same ride. Equal
    rides are first counted per day, so repeats meet as one row per day.
    """
    per_day = rides.groupBy(*RIDE_COLUMNS, F.to_date("ingestion_time").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    distinct = per_day.groupBy(*RIDE_COLUMNS).agg(
        F.sum("n").alias("copies"), F.collect_list(F.struct("ingestion_date", "n")).alias("days")
    )
    checks = [(f"missing:{c}", F.col(c).isNull()) for c in RIDE_COLUMNS] + range_rules()
    checks.append(("repeated", F.col("copies") > 1))
    flags = distinct.select(F.explode("days").alias("day"), *[broken.alias(name) for name, broken in checks])
    totals = flags.groupBy("day.ingestion_date").agg(
        F.sum("day.n").alias("rows"),
        *[F.sum(F.when(F.col(f"`{name}`"), F.col("day.n")).otherwise(0)).alias(name) for name, _ in checks],
    )
    failed = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"`{name}`").alias("failed")) for name, _ in checks])
    return totals.select("ingestion_date", "rows", F.explode(failed).alias("f")).select(
        "ingestion_date", "f.check", "rows", "f.failed", (F.col("f.failed") / F.col("rows")).alias("failed_share")
    )


def forecast_city_demand(rides: DataFrame, cutoff: dt.date, horizon: int = 30, weeks: int = 8) -> DataFrame:
    """Expected rides per city for each of the ``horizon`` days from ``cutoff`` on.

    The forecast is halfway between the city's mean for that weekday and its
    mean for all days, over the last ``weeks`` weeks or since the city's first
    ride. The overall mean steadies cities with few rides. Rides from the
    cutoff on are not looked at.
    """
    day, end = ride_date("start_time"), F.lit(cutoff)
    past = rides.where(F.col("city").isNotNull() & (day < end)).select("city", day.alias("day"))
    recent = F.col("day") >= F.date_sub(end, 7 * weeks)
    counts = [F.count_if(recent & (F.weekday("day") == k)) for k in range(7)]
    known = F.least(F.date_diff(end, F.min("day")), F.lit(7 * weeks)).alias("days")
    cities = past.groupBy("city").agg(F.array(*counts).alias("by_weekday"), known)
    total = F.aggregate("by_weekday", F.lit(0).cast("long"), lambda a, b: a + b)
    ahead = F.explode(F.sequence(end, F.date_add(end, horizon - 1))).alias("ride_date")
    # Days from the last such weekday to the cutoff, and how many of them the city has seen.
    since = F.pmod(F.weekday(end) - F.weekday("ride_date") - 1, F.lit(7)) + 1
    seen = F.floor((F.col("days") - since) / 7) + 1
    weekday_mean = F.when(seen > 0, F.get("by_weekday", F.weekday("ride_date")) / seen).otherwise(F.col("mean"))
    return cities.select("city", "by_weekday", "days", (total / F.col("days")).alias("mean"), ahead).select(
        "ride_date", "city", ((weekday_mean + F.col("mean")) / 2).alias("predicted_rides")
    )
