"""Ride, driver and rider identifiers and their token search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_COLUMNS = ("ride_id", "driver_id", "rider_id")


def ride_id(start_col: Column, number_col: Column) -> Column:
    """``RIDE-<yyyyMMddHHmmss of start, UTC>-<number>``."""
    return F.concat(F.lit("RIDE-"), F.date_format(start_col, "yyyyMMddHHmmss"), F.lit("-"), number_col.cast("string"))


def driver_id(number_col: Column) -> Column:
    """``DRIVER-<number>``."""
    return F.concat(F.lit("DRIVER-"), number_col.cast("string"))


def rider_id(number_col: Column) -> Column:
    """``RIDER-<number>``."""
    return F.concat(F.lit("RIDER-"), number_col.cast("string"))


def id_number(id_col: Column) -> Column:
    """The number after the last dash of an id; NULL when it is not a number."""
    return F.substring_index(id_col, "-", -1).try_cast("bigint")


def has_id_token(token: str, columns: tuple[str, ...] = ID_COLUMNS) -> Column:
    """True when the lower-cased token equals a dash-separated token of any id.

    NULL ids contribute no tokens, so the result is never NULL.
    """
    wanted = F.lit(token.lower())
    result = F.lit(False)
    for c in columns:
        result = result | F.coalesce(F.array_contains(F.split(F.lower(F.col(c)), "-"), wanted), F.lit(False))
    return result
