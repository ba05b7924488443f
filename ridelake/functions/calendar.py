"""Calendar and epoch expressions over ride times, all read in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_columns(time_col: ColumnOrName = "start_time") -> dict[str, Column]:
    """hour (0-23), day_of_week (1 is Sunday), month (1-12) and year of a time."""
    t = _col(time_col)
    return {
        "hour": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def with_calendar_columns(df: DataFrame, time_col: ColumnOrName = "start_time") -> DataFrame:
    """Append the four calendar columns in one projection."""
    return df.withColumns(calendar_columns(time_col))


def epoch_millis(time_col: ColumnOrName) -> Column:
    """Milliseconds since the epoch, truncated toward negative infinity."""
    return F.unix_millis(_col(time_col))


def from_epoch_millis(ms_col: ColumnOrName) -> Column:
    """A timestamp from epoch milliseconds, exactly.

    Values beyond the timestamp range give NULL instead of an overflow
    error, so one absurd payload cannot stop a job or a stream.
    """
    return F.timestamp_micros(F.try_multiply(_col(ms_col), F.lit(1000)))


def ride_date(time_col: ColumnOrName = "start_time") -> Column:
    """UTC calendar date of a time; NULL stays NULL."""
    return F.to_date(_col(time_col))


def derive_end_time(start_col: ColumnOrName = "start_time", minutes_col: ColumnOrName = "duration_minutes") -> Column:
    """Start plus a whole number of minutes; negative minutes go back in time.

    NULL where the end lies beyond the timestamp range.
    """
    minutes = F.make_dt_interval(F.lit(0), F.lit(0), _col(minutes_col).cast("int"))
    return F.try_add(_col(start_col), minutes)


def truncate_time(grain: str, time_col: ColumnOrName) -> Column:
    """Start of the ``grain`` bucket (second .. year) holding the time."""
    return F.date_trunc(grain, _col(time_col))
