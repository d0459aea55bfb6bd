"""Episodes of high PM2.5: unbroken runs of high readings at one station.

Runs are found inside (station, day) groups.  Only the runs that touch another
day's readings are joined over midnight, at most two a station and day, so no
task sorts all readings of a station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.features import is_missing
from aerocast.operators.ordering import time_bucket
from aerocast.operators.predictions import latest_prediction
from aerocast.schemas import FORECAST_COLUMNS

THRESHOLD = 100.0
LONGEST_GAP = dt.timedelta(minutes=30)

_DAY = 86400


def _distinct_readings(store: DataFrame) -> DataFrame:
    """Each reading once, with its highest PM2.5."""
    valid = F.col("location_id").isNotNull() & F.col("date").isNotNull() & ~is_missing(F.col("pm25"))
    return store.filter(valid).groupBy("location_id", "date").agg(F.max("pm25").alias("pm25"))


def high_episodes(store: DataFrame, threshold: float = THRESHOLD, longest_gap: dt.timedelta = LONGEST_GAP) -> DataFrame:
    """``location_id``, ``start_date``, ``end_date``, ``readings`` and ``peak``
    of every longest run of readings at or above ``threshold``, each at most
    ``longest_gap`` after the one before."""
    readings = _distinct_readings(store).select(
        "*", (F.col("pm25") >= threshold).alias("high"), time_bucket(F.col("date"), _DAY).alias("day")
    )
    station, day = Window.partitionBy("location_id").orderBy("day"), Window.partitionBy("location_id", "day").orderBy("date")

    def goes_on(before: Column, date: Column) -> Column:
        """Whether a high reading at ``date`` continues a run after ``before``,
        the reading before it."""
        return F.coalesce(before.getField("high") & (date - before.getField("date") <= F.lit(longest_gap)), F.lit(False))

    reading = F.struct("date", "high")
    starts = ~goes_on(F.lag(reading).over(day), F.col("date"))
    numbered = readings.select("*", F.when(F.col("high"), starts).alias("starts"), F.lead("date").over(day).isNull().alias("last"))
    runs = (
        numbered.withColumn("run", F.count_if("starts").over(day))
        .filter("high").groupBy("location_id", "day", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("readings"),
             F.max("pm25").alias("peak"), F.max("last").alias("at_end"))
    )
    # the first and last reading of each day tell which runs go on over midnight
    borders = readings.groupBy("location_id", "day").agg(F.min_by(reading, "date").alias("first"), F.max_by(reading, "date").alias("final"))
    borders = borders.select(
        "location_id", "day", F.col("first.date").alias("first_date"),
        (F.col("first.high") & goes_on(F.lag("final").over(station), F.col("first.date"))).alias("continues"),
        F.coalesce(F.lead("first.high").over(station) & (F.lead("first.date").over(station) - F.col("final.date") <= F.lit(longest_gap)), F.lit(False)).alias("continued"),
    )
    placed = runs.join(borders, ["location_id", "day"]).select(
        "location_id", "start_date", "end_date", "readings", "peak",
        (F.col("continues") & (F.col("start_date") == F.col("first_date"))).alias("continues"),
        (F.col("continued") & F.col("at_end")).alias("continued"),
    )
    columns = ["location_id", "start_date", "end_date", "readings", "peak"]
    whole = placed.filter("not continues and not continued").select(*columns)
    by_start = Window.partitionBy("location_id").orderBy("start_date")
    joined = (
        placed.filter("continues or continued").withColumn("run", F.count_if(~F.col("continues")).over(by_start))
        .groupBy("location_id", "run")
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
             F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
    )
    return whole.unionByName(joined.select(*columns))


def warned_episodes(
    store: DataFrame, log: DataFrame, threshold: float = THRESHOLD, longest_gap: dt.timedelta = LONGEST_GAP
) -> DataFrame:
    """High episodes with ``warned``: whether the latest forecast of a reading
    up to ``longest_gap`` before the start reached the threshold."""
    width = int(longest_gap.total_seconds())
    reached = F.greatest(*(F.when(~is_missing(F.col(c)), F.col(c)) for c in FORECAST_COLUMNS)) >= threshold
    warnings = latest_prediction(log).filter(reached).select(
        "location_id", F.col("date").alias("warning_date"), time_bucket(F.col("date"), width).alias("slot")
    )
    episodes = high_episodes(store, threshold, longest_gap)
    slot = time_bucket(F.col("start_date"), width)
    # a warning lies in the slot of the start or in the one before
    asked = episodes.select("location_id", "start_date", F.explode(F.array(slot, slot - 1)).alias("slot"))
    in_time = (F.col("warning_date") < F.col("start_date")) & (F.col("start_date") - F.col("warning_date") <= F.lit(longest_gap))
    warned = asked.join(warnings, ["location_id", "slot"]).filter(in_time).select("location_id", "start_date").distinct()
    return episodes.join(warned.withColumn("warned", F.lit(True)), ["location_id", "start_date"], "left").select(
        *episodes.columns, F.coalesce("warned", F.lit(False)).alias("warned")
    )
