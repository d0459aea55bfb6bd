"""Live data quality: gaps, repeated and late readings, per-station
summaries and readings from stations the poll list does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.features import is_missing
from aerocast.operators.ordering import following_values, prior_max, time_bucket

# Per-station ordered work is split into slices of this many seconds.
BUCKET_SECONDS = 3600


def reading_gaps(features: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Consecutive distinct reading times of a station more than 1.5 steps
    apart, with the number of missing slots.  Repeated readings do not
    create gaps; arrival order does not matter."""
    dates = (
        features.select("location_id", "date").filter(F.col("date").isNotNull()).distinct()
        .withColumn("_d", F.col("date"))
    )
    nxt = following_values(
        dates, ["location_id"], ["date"], time_bucket(F.col("date"), BUCKET_SECONDS), "_d", 1, "_next{}"
    )
    seconds = (F.unix_micros(F.col("_next1").cast("timestamp")) - F.unix_micros(F.col("date").cast("timestamp"))) / 1_000_000
    gaps = nxt.filter(F.col("_next1").isNotNull()).withColumn("seconds", seconds.cast("long"))
    return gaps.filter(F.col("seconds") > 1.5 * step_seconds).select(
        "location_id",
        F.col("date").alias("gap_start"),
        F.col("_next1").alias("gap_end"),
        "seconds",
        (F.round(F.col("seconds") / F.lit(step_seconds)) - 1).cast("long").alias("missing_slots"),
    )


def duplicate_readings(features: DataFrame) -> DataFrame:
    """Station readings delivered two or more times, how many distinct
    measure tuples they carried (nulls equal, NaN equal) and the first
    delivery's partition and offset."""
    measures = F.struct("pm1", "pm10", "pm25", "rh", "temp")
    first = F.min(F.struct("kafka_partition", "kafka_offset"))
    return (
        features.groupBy("location_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(measures).alias("distinct_values"),
            first.alias("_first"),
        )
        .filter(F.col("n") >= 2)
        .select(
            "location_id", "date", "n", "distinct_values",
            F.col("_first.kafka_partition").alias("first_partition"),
            F.col("_first.kafka_offset").alias("first_offset"),
        )
    )


def late_messages(features: DataFrame) -> DataFrame:
    """Readings that arrived after a reading of the same station with a
    strictly later time.  Arrival order is (broker_time, partition,
    offset); the newest earlier-arrived time comes from per-hour maxima and
    a running maximum inside each hour, so no station is sorted whole."""
    order = ["broker_time", "kafka_partition", "kafka_offset"]
    seen = prior_max(
        features.select("kafka_partition", "kafka_offset", "location_id", "date", "broker_time"),
        ["location_id"],
        order,
        time_bucket(F.col("broker_time"), BUCKET_SECONDS),
        "date",
        "newest_before",
    )
    behind = (F.unix_micros(F.col("newest_before").cast("timestamp")) - F.unix_micros(F.col("date").cast("timestamp"))) / 1_000_000
    return seen.filter(F.col("newest_before") > F.col("date")).select(
        "kafka_partition", "kafka_offset", "location_id", "date", "newest_before",
        F.floor(behind).cast("long").alias("behind_seconds"),
    )


def station_quality(validated: DataFrame, features: DataFrame, late: DataFrame) -> DataFrame:
    """Per station as parsed (null is one group): messages, malformed,
    rejected, not stored, null PM2.5, repeated stored readings, late
    readings and the reading-time range."""
    per_message = validated.groupBy("station").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("malformed").alias("malformed"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(~F.col("store_ok")).alias("not_stored"),
        F.count_if(is_missing(F.col("iaqi_pm25"))).alias("null_pm25"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    stored = features.groupBy(F.col("location_id").alias("_s")).agg(
        (F.count(F.lit(1)) - F.count_distinct("date")).alias("repeats")
    )
    late_n = late.groupBy(F.col("location_id").alias("_l")).agg(F.count(F.lit(1)).alias("late"))
    joined = per_message.join(stored, per_message["station"].eqNullSafe(stored["_s"]), "left").join(
        late_n, per_message["station"].eqNullSafe(late_n["_l"]), "left"
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "station", "messages", "malformed", "rejected", "not_stored", "null_pm25",
        F.coalesce("repeats", zero).alias("repeats"),
        F.coalesce("late", zero).alias("late"),
        "first_time", "last_time",
    )


def unregistered_stations(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """(idx, station) pairs of live messages whose number is not on the poll
    list, or whose name differs from the listed one.  Messages are counted
    per pair first, so the join sees one row per pair."""
    pairs = (
        parsed.filter(F.col("idx").isNotNull() | F.col("station").isNotNull())
        .groupBy("idx", "station")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    listed = stations.select(F.col("station_idx").alias("_idx"), F.col("name").alias("_name"))
    joined = pairs.join(listed, pairs["idx"].cast("long") == listed["_idx"], "left")
    known = F.col("_idx").isNotNull()
    matches = F.when(known, F.coalesce(F.col("station") == F.col("_name"), F.lit(False)))
    out = joined.select(
        "idx", "station", known.alias("idx_known"), matches.alias("name_matches"), "messages"
    )
    return out.filter(~F.col("idx_known") | ~F.coalesce(F.col("name_matches"), F.lit(False)))
