"""Feed jobs: which polls carry readings, flat readings, topic messages,
poll coverage and publishing to the reading topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import feed as FD
from aerocast.operators.messages import encode_reading
from aerocast.schemas import READING_COLUMNS
from aerocast.session import read_table, work_dir
from aerocast.sources.topic import TopicSink


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_responses")


def feed_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each poll carries a usable reading, and why not."""
    return FD.feed_filter(responses(spark, tables))


def feed_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve reading fields of every usable poll."""
    return FD.feed_flatten(responses(spark, tables))


def message_encode(spark: SparkSession, tables: str) -> DataFrame:
    """UTF-8 JSON message bytes of every flat reading."""
    return FD.message_encode(responses(spark, tables))


def poll_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per registered station: polls, failures and distinct readings."""
    return FD.poll_coverage(responses(spark, tables), read_table(spark, tables, "stations"))


def outgoing_messages(polls: DataFrame) -> DataFrame:
    """Flat readings of the kept polls with their JSON message text."""
    flat = FD.feed_flatten(polls)
    return flat.select("poll_id", *READING_COLUMNS, encode_reading().alias("message"))


def publish(messages: DataFrame, sink: TopicSink) -> None:
    """Publish each message unkeyed."""
    sink.write(messages.select(F.lit(None).cast("binary").alias("key"), F.encode("message", "UTF-8").alias("value")))


def feed_poll_publish(spark: SparkSession, tables: str, sink: TopicSink | None = None) -> DataFrame:
    """Filter, flatten and encode the polls, publish them to the reading
    topic and return the published rows; a failed publish is an error."""
    sink = sink or TopicSink.files(work_dir(spark, "reading-topic"))
    out = outgoing_messages(responses(spark, tables))
    publish(out, sink)
    return out


# Reference SQL (DuckDB) for the poll classification.
FEED_FILTER_SQL = """
SELECT poll_id, reason IS NULL AS kept, reason
FROM (SELECT poll_id,
             CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
                  WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                  WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
                  WHEN json_type(body, '$.data') IS NULL OR json_type(body, '$.data') = 'NULL' THEN 'no_data'
                  WHEN json_type(body, '$.data') <> 'OBJECT' THEN 'error_data' END AS reason
      FROM feed_responses)
"""
