"""Error margins of stored forecasts, from the errors known when they were made."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.features import is_missing
from aerocast.operators.ordering import following_values, time_bucket
from aerocast.operators.predictions import latest_prediction
from aerocast.operators.recent import look_back, micros, preceding_day
from aerocast.operators.training import STATION_BUCKET_SECONDS
from aerocast.schemas import FORECAST_COLUMNS, HORIZONS

_RESULT = "location_id string, date timestamp_ntz, horizon int, forecast double, known long, margin double, held boolean"


def forecast_errors(log: DataFrame, store: DataFrame) -> DataFrame:
    """Each latest forecast by horizon, with its absolute error and the date of
    the reading that showed it (``known_at``); both null without a truth."""
    rows = store.filter("location_id is not null and date is not null").select(
        "id", "location_id", "date", F.struct("date", "pm25").alias("_reading")
    )
    day = time_bucket(F.col("date"), STATION_BUCKET_SECONDS)
    ahead = following_values(rows, ["location_id"], ["date", "id"], day, "_reading", len(HORIZONS), "_next_{}")
    readings = F.array(*(F.col(f"_next_{h}") for h in HORIZONS))
    truths = ahead.groupBy("location_id", "date").agg(F.min_by(readings, "id").alias("_next"))
    by_horizon = F.array(*(
        F.struct(F.lit(h).alias("horizon"), F.col(c).alias("forecast"), F.get("_next", h - 1).alias("_truth"))
        for h, c in zip(HORIZONS, FORECAST_COLUMNS)
    ))
    long = latest_prediction(log).join(truths, ["location_id", "date"], "left").select("location_id", "date", F.inline(by_horizon))
    truth = F.col("_truth.pm25")
    judged = ~is_missing(truth) & ~is_missing(F.col("forecast"))
    return long.select(
        "location_id", "date", "horizon", "forecast",
        F.when(judged, F.abs(truth - F.col("forecast"))).alias("error"),
        F.when(judged, F.col("_truth.date")).alias("known_at"),
    )


def running_margins(dates: np.ndarray, known_at: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, list[float | None]]:
    """For each date the number of errors that became known in the 24 hours
    before it, and the smallest one that nine in ten of them don't exceed.  The
    errors in reach are kept sorted while the dates move on."""
    order = np.argsort(known_at, kind="stable")
    values = errors[order].tolist()
    first, end = preceding_day(dates, known_at[order])
    margins: list[float | None] = [None] * len(dates)
    window: list[float] = []
    left = taken = 0
    for k in np.argsort(dates, kind="stable").tolist():
        for value in values[taken:end[k]]:
            insort(window, value)
        for value in values[left:first[k]]:
            del window[bisect_left(window, value)]
        left, taken = first[k], end[k]
        if window:
            margins[k] = window[(9 * len(window) + 9) // 10 - 1]
    return end - first, margins


def _day_margins(forecasts: pa.Table, past: pa.Table) -> pa.Table:
    parts = []
    for horizon in HORIZONS:
        own = forecasts.filter(pc.equal(forecasts["horizon"], horizon))
        before = past.filter(pc.equal(past["horizon"], horizon))
        known, margins = running_margins(micros(own["date"]), micros(before["known_at"]), before["error"].to_numpy())
        margin = pa.array(margins, pa.float64())
        parts.append(pa.table({
            **{name: own[name] for name in ("location_id", "date", "horizon", "forecast")},
            "known": pa.array(known, pa.int64()), "margin": margin, "held": pc.less_equal(own["error"], margin),
        }))
    return pa.concat_tables(parts)


def forecast_margins(log: DataFrame, store: DataFrame) -> DataFrame:
    """For every latest forecast and horizon, the margin that nine in ten of the
    station's errors known from the 24 hours before it kept, how many errors
    those are, and whether the forecast's own error kept it too.

    Only errors known before the forecast's date count, so later readings never
    change a margin.  Without such errors the margin is null.
    """
    errors = forecast_errors(log, store)
    past = errors.select("location_id", "horizon", "error", "known_at")
    return look_back(errors, past, "known_at", _day_margins, _RESULT)


def held_shares(margins: DataFrame) -> DataFrame:
    """Share of the judged margins that held, per horizon."""
    return margins.groupBy("horizon").agg(
        F.count("held").alias("judged"), F.avg(F.col("held").cast("int")).alias("held_share")
    )
