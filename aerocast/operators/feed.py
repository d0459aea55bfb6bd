"""Feed documents: decide which polls carry a reading and flatten them.

A poll result is (poll_id, station_key, polled_at, http_status, body).
Only status-200 responses whose body is a JSON object with a JSON-object
``data`` member are usable; the rest are kept with the first check they
fail.  Flattening reads twelve fields by path and never drops a row for a
missing sensor or a short ``geo`` array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions import calendar
from aerocast.functions.json_text import is_json_object
from aerocast.functions.once import with_computed_once
from aerocast.operators.messages import encode_reading
from aerocast.schemas import READING_COLUMNS

_RAW_MAP = T.MapType(T.StringType(), T.StringType())

# Sensor key in the feed -> flat reading field.
SENSOR_FIELDS = [("h", "iaqi_h"), ("t", "iaqi_t"), ("pm1", "iaqi_pm1"), ("pm10", "iaqi_pm10"), ("pm25", "iaqi_pm25")]

# Each sensor is a field and each coordinate a text of its own, so that a
# malformed one leaves its neighbours alone.
_SENSOR = T.StructType([T.StructField("v", T.DoubleType())])
_DOCUMENT = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("aqi", T.IntegerType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("dominentpol", T.StringType()),
        T.StructField("iaqi", T.StructType([T.StructField(key, _SENSOR) for key, _ in SENSOR_FIELDS])),
        T.StructField("city", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("geo", T.ArrayType(T.StringType())),
        ])),
        T.StructField("time", T.StructType([T.StructField("s", T.StringType())])),
    ])),
])
_DATA_AS_MAP = T.StructType([T.StructField("data", _RAW_MAP)])


def _finite(number: Column) -> Column:
    """The number, or null for NaN and infinities, which JSON lacks."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def classify_polls(responses: DataFrame) -> DataFrame:
    """Every poll with ``kept`` and the first failing check as ``reason``:
    'http_status', 'not_json', 'no_data' or 'error_data'."""
    has_data = F.try_element_at(F.col("_raw"), F.lit("data")).isNotNull()
    data_is_object = F.col("_data").getField("data").isNotNull()
    reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(F.col("_raw").isNull() | ~is_json_object(F.col("body")), F.lit("not_json"))
        .when(~has_data, F.lit("no_data"))
        .when(~data_is_object, F.lit("error_data"))
    )
    parsed = with_computed_once(
        responses,
        responses.columns,
        _raw=F.from_json(F.col("body"), _RAW_MAP),
        _data=F.from_json(F.col("body"), _DATA_AS_MAP),
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("kept", F.col("reason").isNull())
        .drop("_raw", "_data")
    )


def feed_filter(responses: DataFrame) -> DataFrame:
    """poll_id, kept and reason for every poll."""
    return classify_polls(responses).select("poll_id", "kept", "reason")


def flatten(kept: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The twelve flat reading fields of each usable document."""
    keep = ["poll_id"] if keep is None else keep
    doc = F.from_json(F.col("body"), _DOCUMENT).getField("data")
    kept = with_computed_once(kept, kept.columns, _d=doc)
    d = F.col("_d")
    sensors = [
        _finite(d.getField("iaqi").getField(key).getField("v")).alias(name)
        for key, name in SENSOR_FIELDS
    ]
    geo = d.getField("city").getField("geo")
    fields = {
        "aqi": d.getField("aqi"),
        "idx": d.getField("idx"),
        "dominentpol": d.getField("dominentpol"),
        "station": d.getField("city").getField("name"),
        "station_coords_lat": _finite(F.get(geo, 0).try_cast("double")),
        "station_coords_lon": _finite(F.get(geo, 1).try_cast("double")),
        "time": calendar.parse_clock_text(d.getField("time").getField("s"), plain_space=True),
    }
    cols = []
    sensor_cols = {name: col for (key, name), col in zip(SENSOR_FIELDS, sensors)}
    for name in READING_COLUMNS:
        cols.append(sensor_cols[name] if name in sensor_cols else fields[name].alias(name))
    return kept.select(*keep, *cols)


def feed_flatten(responses: DataFrame) -> DataFrame:
    """Flat readings of the polls that carry one."""
    return flatten(classify_polls(responses).filter(F.col("kept")))


def message_encode(responses: DataFrame) -> DataFrame:
    """poll_id and the UTF-8 JSON message bytes of each flat reading."""
    flat = feed_flatten(responses)
    return flat.select("poll_id", F.encode(encode_reading(), "UTF-8").alias("value"))


def poll_coverage(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station: polls, kept and failed polls, distinct
    reading times among kept polls, and the first and last poll time.

    Polls are aggregated per station key first (combined map-side), then
    joined to the station list, which is at most one row per station.
    """
    polls = classify_polls(responses)
    flat = flatten(polls, keep=["station_key", "polled_at", "kept"])
    per_key = flat.groupBy("station_key").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if("kept").alias("kept"),
        F.count_distinct(F.when(F.col("kept"), F.col("time"))).alias("distinct_readings"),
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
    )
    joined = stations.join(per_key, stations["feed_key"] == per_key["station_key"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "station_idx",
        "feed_key",
        "active",
        F.coalesce("polls", zero).alias("polls"),
        F.coalesce("kept", zero).alias("kept"),
        (F.coalesce("polls", zero) - F.coalesce("kept", zero)).alias("failed"),
        F.coalesce("distinct_readings", zero).alias("distinct_readings"),
        "first_poll",
        "last_poll",
    )
