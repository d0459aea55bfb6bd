"""Jobs over the landed reading topic: decode, parse, validate, the three
table shapes and live data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import messages as M
from aerocast.operators import quality as Q
from aerocast.operators.ordering import global_rank
from aerocast.schemas import READING_COLUMNS, TOPIC_KEY
from aerocast.session import cut_lineage, read_table

# Offsets are numbered within blocks of this size when ranking the topic.
OFFSET_BLOCK = 1 << 20


def landed_topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reading_messages")


def decoded(spark: SparkSession, tables: str) -> DataFrame:
    return M.decode_messages(landed_topic(spark, tables))


def validated(spark: SparkSession, tables: str, keep: list[str] | None = None) -> DataFrame:
    """Parsed and validated messages, read anew from the topic by each job."""
    return M.validate(M.parse_messages(decoded(spark, tables), keep=keep or TOPIC_KEY))


def parsed_once(rows: DataFrame) -> DataFrame:
    """Rows derived from a parse, written to the checkpoint folder for this call:
    reports that need them in several places read them there instead of parsing
    each message again."""
    return cut_lineage(rows)


def topic_read(spark: SparkSession, tables: str) -> DataFrame:
    """Every message of the topic from its earliest offsets, once, as text."""
    return decoded(spark, tables)


def message_parse(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve typed fields of every message, and whether it was malformed."""
    return M.parse_messages(decoded(spark, tables)).drop("text")


def reading_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Constraint check of every parsed message."""
    return validated(spark, tables).select(*TOPIC_KEY, "reasons", "accepted", "store_ok")


def raw_table_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw-table rows of the accepted messages."""
    return M.raw_rows(validated(spark, tables))


def with_surrogate_ids(raw: DataFrame, start: int = 0) -> DataFrame:
    """Ids start+1, start+2, ... in (partition, offset) order; the rank is
    computed per offset block, so no task sorts the whole topic."""
    block = (F.col("kafka_offset") / F.lit(OFFSET_BLOCK)).cast("long")
    bucket = F.struct(F.col("kafka_partition"), block)
    ranked = global_rank(raw, TOPIC_KEY, bucket, rank_col="_rank")
    return ranked.withColumn("id", (F.lit(start) + F.col("_rank")).cast("long")).drop("_rank")


def surrogate_ids(spark: SparkSession, tables: str, start: int = 0) -> DataFrame:
    """Ids for the raw rows above the table's current maximum ``start``."""
    raw = parsed_once(M.raw_rows(validated(spark, tables)).select(*TOPIC_KEY))
    return with_surrogate_ids(raw, start).select(*TOPIC_KEY, "id")


def feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Feature-store rows of every storable message."""
    return M.feature_rows(validated(spark, tables))


def dead_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that could not be stored fully, with text and reasons."""
    return M.dead_letters(validated(spark, tables, keep=TOPIC_KEY))


def _features_with_arrival(spark: SparkSession, tables: str) -> DataFrame:
    keep = [*TOPIC_KEY, "broker_time"]
    return M.feature_rows(validated(spark, tables, keep=keep), keep=keep)


def reading_gaps(spark: SparkSession, tables: str, step_seconds: int = 300) -> DataFrame:
    """Gaps in each station's live five-minute series."""
    return Q.reading_gaps(parsed_once(M.feature_rows(validated(spark, tables)).select("location_id", "date").distinct()), step_seconds)


def duplicate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Live readings delivered more than once."""
    return Q.duplicate_readings(feature_rows(spark, tables))


def late_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Live readings that arrived after a newer reading of their station."""
    arrived = _features_with_arrival(spark, tables).select(*TOPIC_KEY, "location_id", "date", "broker_time")
    return Q.late_messages(parsed_once(arrived))


def station_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-station counts of malformed, rejected, repeated and late messages."""
    keep = [*TOPIC_KEY, "broker_time"]
    v = parsed_once(validated(spark, tables, keep=keep).drop("text", "reasons"))
    feats = M.feature_rows(v, keep=keep)
    return Q.station_quality(v, feats, Q.late_messages(feats))


def unregistered_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Live stations whose number or name the poll list does not know."""
    parsed = M.parse_messages(decoded(spark, tables)).select(*READING_COLUMNS)
    return Q.unregistered_stations(parsed, read_table(spark, tables, "stations"))


# Reference SQL (DuckDB) for reading the topic.
TOPIC_READ_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, broker_time, decode(value) AS text
FROM reading_messages
"""
