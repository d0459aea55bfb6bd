"""Filling the gaps that failed writes left in the live tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators import messages as M
from aerocast.operators.store_ids import live_store_id
from aerocast.plans.live import parsed_once
from aerocast.schemas import TOPIC_KEY
from aerocast.streaming.sinks import BATCH_COLUMN, FileTable, write_pending

# Recovered rows go into batches numbered down from here, which no stream uses.
FIRST_RECOVERY_BATCH = -2

_STORED = f"kafka_partition int, kafka_offset long, {BATCH_COLUMN} long"


def append_missing(rows: DataFrame, table: FileTable) -> DataFrame:
    """Append the ``rows`` whose offset ``table`` lacks, as a batch of its own,
    and return them.  Batches already there are not rewritten."""
    spark = rows.sparkSession
    write_pending(spark, table)  # or the stream would write these batches later as well
    stored = table.read(spark, _STORED)
    missing = parsed_once(rows.join(stored.select(*TOPIC_KEY), TOPIC_KEY, "left_anti"))
    if not missing.isEmpty():
        lowest = stored.agg(F.min(BATCH_COLUMN)).first()[0]
        batch = FIRST_RECOVERY_BATCH if lowest is None else min(FIRST_RECOVERY_BATCH, lowest - 1)
        table.write_batch(missing, batch)
    return missing


def recover_missed_writes(topic: DataFrame, raw: FileTable, features: FileTable, clock: dt.datetime | None = None) -> DataFrame:
    """Compare the raw and the feature table of the live job with the landed
    topic, append what they lack and return the appended rows' keys.

    What is missing is found in the tables themselves, so running the job
    again, also after an interrupted run, appends nothing twice.  Run it while
    the live stream is stopped: messages that the stream is still to take would
    count as missing.
    """
    stamp = F.lit(clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    checked = parsed_once(M.validate(M.parse_messages(M.decode_messages(topic), keep=TOPIC_KEY)).drop("text", "reasons"))
    raw_added = append_missing(M.raw_rows(checked).withColumn("insert_time", stamp), raw)
    stored = M.feature_rows(checked).withColumns({"id": live_store_id(), "created_at": stamp})
    features_added = append_missing(stored, features)
    return raw_added.select(
        F.lit("raw").alias("sink"), *TOPIC_KEY, F.col("station").alias("location_id"), F.col("time").alias("date")
    ).unionByName(features_added.select(F.lit("feature").alias("sink"), *TOPIC_KEY, "location_id", "date"))
