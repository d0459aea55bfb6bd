"""PM2.5 readings far from their station's preceding 24 hours."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.recent import look_back, micros, preceding_day
from aerocast.schemas import TOPIC_KEY

FACTOR = 3.0
MIN_READINGS = 12

ALERT_SCHEMA = "location_id string, date timestamp_ntz, pm25 double, readings long, mean double, sd double"


def latest_readings(readings: DataFrame) -> DataFrame:
    """One PM2.5 value per station and date: the one sent last, by offset."""
    return readings.groupBy("location_id", "date").agg(F.max_by("pm25", F.struct(*TOPIC_KEY)).alias("pm25"))


def window_statistics(dates: np.ndarray, times: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, mean and population standard deviation of the ``values`` (sorted
    by ``times``) in the 24 hours before each date; NaN where there are none or
    one is infinite.  Equal values have a deviation of exactly 0."""
    first, end = preceding_day(dates, times)
    count = end - first
    finite = np.isfinite(values)
    centre = values[finite].mean() if finite.any() else 0.0
    # running sums of centred values in extended precision: their differences stay exact enough
    shifted = np.where(finite, values - centre, 0.0).astype(np.longdouble)
    total, squares, odd, changes = (
        np.concatenate([[0], np.cumsum(part)]) for part in (shifted, shifted**2, ~finite, np.diff(values, prepend=0.0) != 0)
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        shift = (total[end] - total[first]) / count
        spread = np.sqrt(np.maximum((squares[end] - squares[first]) / count - shift**2, 0))
    mean, sd = (shift + centre).astype(float), spread.astype(float)
    some = count > 0
    start = np.minimum(first, max(len(values) - 1, 0))
    equal = some & (changes[end] == changes[np.minimum(first + 1, len(values))])
    if len(values):
        mean, sd = np.where(equal, values[start], mean), np.where(equal, 0.0, sd)
    unusable = ~some | (odd[end] > odd[first])
    return count, np.where(unusable, np.nan, mean), np.where(unusable, np.nan, sd)


def _day_alerts(factor: float, readings: pa.Table, past: pa.Table) -> pa.Table:
    times = micros(past["seen_at"])
    order = np.argsort(times, kind="stable")
    count, mean, sd = window_statistics(micros(readings["date"]), times[order], past["pm25"].to_numpy()[order])
    with np.errstate(invalid="ignore"):
        found = (count >= MIN_READINGS) & (np.abs(readings["pm25"].to_numpy() - mean) > factor * sd)
    result = readings.select(["location_id", "date", "pm25"])
    for name, column in (("readings", count.astype(np.int64)), ("mean", mean), ("sd", sd)):
        result = result.append_column(name, pa.array(column))
    return result.filter(pa.array(found))


def alerts(readings: DataFrame, past: DataFrame, factor: float = FACTOR) -> DataFrame:
    """The ``readings`` whose PM2.5 lies more than ``factor`` standard
    deviations from the mean of the station's ``past`` readings in the 24 hours
    before, of which there must be ``MIN_READINGS``.  Both sides have one row
    for each station and date."""
    seen = past.select("location_id", F.col("date").alias("seen_at"), "pm25")
    return look_back(readings, seen, "seen_at", partial(_day_alerts, factor), ALERT_SCHEMA)
