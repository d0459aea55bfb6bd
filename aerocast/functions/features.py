"""Feature expressions shared by the live, history and audit paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerocast.functions import calendar
from aerocast.schemas import INTERACTIONS


def interaction_columns(prefix: str = "") -> list[Column]:
    """The four interaction products in double precision; a null factor
    gives null and a NaN factor gives NaN."""
    return [
        (F.col(prefix + a).cast("double") * F.col(prefix + b).cast("double")).alias(name)
        for name, a, b in INTERACTIONS
    ]


def live_calendar_columns(date: Column) -> list[Column]:
    """Calendar fields with the live weekday convention (Sunday = 1)."""
    return [
        calendar.hour_of(date).alias("hour"),
        calendar.weekday_sunday1(date).alias("day_of_week"),
        calendar.month_of(date).alias("month"),
        calendar.weekend_flag(date).alias("is_weekend"),
    ]


def history_calendar_columns(date: Column) -> list[Column]:
    """Calendar fields with the history convention (Monday = 0) and the
    weekend flag as 0/1."""
    return [
        calendar.hour_of(date).alias("hour"),
        calendar.weekday_monday0(date).alias("day_of_week"),
        calendar.month_of(date).alias("month"),
        calendar.weekend_flag(date).cast("int").alias("is_weekend"),
    ]


def is_missing(c: Column) -> Column:
    """True when a value is null, or NaN for floating-point values."""
    return c.isNull() | F.isnan(c)


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is null or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.coalesce(is_missing(F.col(c).cast("double")), F.lit(True))
    return cond
