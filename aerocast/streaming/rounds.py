"""Polling in rounds: every active station's feed once a round, round after
round, until the feeds have nothing more to give.

The stream's source counts the rounds, so its checkpoint holds the last round
done.  A round that was cut short runs again under its own number and replaces
what it had written; none is repeated or skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators.feed import classify_polls, flatten
from aerocast.operators.messages import encode_reading
from aerocast.operators.ordering import global_rank
from aerocast.session import size_by_data
from aerocast.sources.feed import poll_stations
from aerocast.streaming.feed import POLL_INTERVAL
from aerocast.streaming.sinks import FileTable


class Feed(Protocol):
    def poll(self, keys: DataFrame, rounds: DataFrame) -> DataFrame:
        """``round``, ``feed_key``, ``http_status`` and ``body`` of each
        ``feed_key`` in each ``round``; keys with nothing left give no row."""


@dataclass
class UrlFeed:
    """The feed as it stands: one request for each station and round."""

    url_template: str
    timeout: float = 30.0

    def poll(self, keys: DataFrame, rounds: DataFrame) -> DataFrame:
        polled = poll_stations(keys.withColumn("active", F.lit(True)), self.url_template, self.timeout)
        latest = rounds.agg(F.max("round").alias("round"))  # rounds missed while away can't be asked for any more
        return polled.join(F.broadcast(latest)).select("round", F.col("station_key").alias("feed_key"), "http_status", "body")


class RecordedFeed:
    """Recorded poll results (station_key, polled_at, poll_id, http_status,
    body) given out again: in round r each station's r-th.  They are laid out
    in the new folder ``path`` in portions of ``rounds_at_once`` rounds, which
    one micro-batch can take together: a longer recording has larger portions,
    not more of them, and each batch reads only its own."""

    PORTIONS = 8

    def __init__(self, responses: DataFrame, path: str):
        longest = responses.groupBy("station_key").count().agg(F.max("count")).first()[0] or 0
        self.rounds_at_once = max(4, -(-longest // self.PORTIONS))
        day = F.struct(F.to_date("polled_at"))
        numbered = global_rank(responses, ["polled_at", "poll_id"], day, ["station_key"], rank_col="round")
        laid_out = numbered.select("round", F.col("station_key").alias("feed_key"), "http_status", "body", self._portion())
        laid_out.hint("rebalance", "portion").write.partitionBy("portion").parquet(path)
        self.responses = responses.sparkSession.read.schema(laid_out.schema).parquet(path)

    def _portion(self) -> Column:
        return F.floor((F.col("round") - 1) / self.rounds_at_once).alias("portion")

    def poll(self, keys: DataFrame, rounds: DataFrame) -> DataFrame:
        asked = rounds.select("round", self._portion())
        return self.responses.join(F.broadcast(asked), ["portion", "round"]).join(keys, "feed_key", "left_semi").select(
            "round", "feed_key", "http_status", "body"
        )


@dataclass
class PollRounds:
    """The work of one micro-batch: poll, keep the results, publish readings.

    Results, kept or not, go to ``polled``; the messages of usable ones go to
    ``topic``.  ``finished`` turns true with the first batch that brings none.
    """

    stations: DataFrame
    feed: Feed
    polled: FileTable
    topic: FileTable
    finished: bool = field(default=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        size_by_data(batch)
        if batch.isEmpty():
            return
        rounds = batch.select((F.col("value") + 1).alias("round"))
        keys = self.stations.filter("active").select("feed_key").distinct()
        # a live feed is asked once: what it said is stored before it is used
        said = self.feed.poll(keys, rounds).withColumn("poll_id", F.xxhash64("round", "feed_key"))
        checked = classify_polls(said).drop("reason")
        self.polled.write_batch(checked, batch_id)
        stored = self.polled.read(batch.sparkSession, checked.withColumn("batch_id", F.lit(0)).schema).filter(F.col("batch_id") == batch_id)
        if stored.isEmpty():
            self.finished = True
            return
        messages = flatten(stored.filter("kept")).select(
            F.lit(None).cast("binary").alias("key"), F.encode(encode_reading(), "UTF-8").alias("value")
        )
        self.topic.write_batch(messages, batch_id)


def run_rounds(
    spark: SparkSession, job: PollRounds, checkpoint: str, interval: str = POLL_INTERVAL,
    rounds_per_batch: int = 1, wait: float | None = None,
) -> None:
    """Start a batch of rounds every ``interval`` until the feeds run dry, or
    for ``wait`` seconds.  More than one round a batch only makes sense for
    recorded feeds."""
    clock = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rounds_per_batch).option("numPartitions", 1).load()
    )
    query = (
        clock.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    )
    waited = 0.0
    try:
        while not job.finished and (wait is None or waited < wait):
            if query.awaitTermination(0.5):  # raises the stream's error, if any
                break
            waited += 0.5
    finally:
        query.stop()
