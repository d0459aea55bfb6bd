"""Column lists and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five measures a station reports, in model order.
MEASURES = ["pm1", "pm10", "pm25", "rh", "temp"]

# Interaction features: (name, left factor, right factor).
INTERACTIONS = [
    ("temp_x_rh", "temp", "rh"),
    ("pm1_x_pm10", "pm1", "pm10"),
    ("pm1_x_pm25", "pm1", "pm25"),
    ("pm10_x_pm25", "pm10", "pm25"),
]

CALENDAR = ["hour", "day_of_week", "month", "is_weekend"]

# The 13 model inputs, in the fixed order the forecaster expects.
FEATURES = MEASURES + CALENDAR + [name for name, _, _ in INTERACTIONS]

# Forecast horizons in readings ahead, and their prediction-table names
# (one reading every five minutes).
HORIZONS = [1, 2, 3, 4, 5, 6]
TARGETS = [f"pm25_t_{h}" for h in HORIZONS]
FORECAST_COLUMNS = [f"pm25_t_{5 * h}min" for h in HORIZONS]

# Fields of a flat reading message, in message order, with their types.
READING_FIELDS = [
    ("aqi", T.IntegerType()),
    ("idx", T.IntegerType()),
    ("dominentpol", T.StringType()),
    ("iaqi_h", T.DoubleType()),
    ("iaqi_t", T.DoubleType()),
    ("iaqi_pm1", T.DoubleType()),
    ("iaqi_pm10", T.DoubleType()),
    ("iaqi_pm25", T.DoubleType()),
    ("station", T.StringType()),
    ("station_coords_lat", T.DoubleType()),
    ("station_coords_lon", T.DoubleType()),
    ("time", T.TimestampNTZType()),
]
READING_COLUMNS = [name for name, _ in READING_FIELDS]

# Message field -> feature-store column.
READING_TO_FEATURE = {
    "station": "location_id",
    "time": "date",
    "iaqi_pm1": "pm1",
    "iaqi_pm10": "pm10",
    "iaqi_pm25": "pm25",
    "iaqi_h": "rh",
    "iaqi_t": "temp",
}

# Raw-table columns stored as integers (rounded half to even).
RAW_INTEGER_COLUMNS = ["iaqi_h", "iaqi_pm1", "iaqi_pm10", "iaqi_pm25"]

# Text length limits of the stored tables, in characters.
STATION_MAX_CHARS = 255
POLLUTANT_MAX_CHARS = 10
LOCATION_MAX_CHARS = 50

# Landed topic offset key.
TOPIC_KEY = ["kafka_partition", "kafka_offset"]

# Schema of the topic as landed from the broker.
LANDED_TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampNTZType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# History export, as written to and read from CSV.
HISTORY_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("date", T.StringType()),
] + [T.StructField(m, T.DoubleType()) for m in MEASURES])
