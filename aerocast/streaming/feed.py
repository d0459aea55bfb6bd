"""The poll-and-publish stream: poll results arrive as a stream; every
micro-batch (by default one every 300 seconds) is filtered, flattened and
encoded exactly as the batch job does, published to the reading topic and
recorded in a published-rows table.  Both writes replace only their own
batch, so a restart from the checkpoint neither repeats nor skips a poll
in file tables.  (A Kafka topic sink is at-least-once: a replayed batch
publishes again.)"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.plans.feed import outgoing_messages
from aerocast.session import size_by_data
from aerocast.sources.topic import TopicSink
from aerocast.streaming.sinks import FileTable

POLL_INTERVAL = "300 seconds"


@dataclass
class PollPublishJob:
    published: FileTable
    topic: TopicSink | FileTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        size_by_data(batch)
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            out = outgoing_messages(batch).persist()
            messages = out.select(F.lit(None).cast("binary").alias("key"), F.encode("message", "UTF-8").alias("value"))
            # rows count as published only once they are: a failure stops the
            # stream, and after a restart the same batch is published again
            if isinstance(self.topic, FileTable):
                self.topic.write_batch(messages, batch_id)
            else:
                self.topic.write(messages)
            self.published.write_batch(out, batch_id)
            out.unpersist()
        finally:
            batch.unpersist()


def run_poll_stream(source: DataFrame, job: PollPublishJob, checkpoint: str, trigger: dict | None = None):
    """Start the poll-and-publish stream; the trigger defaults to one
    micro-batch every 300 seconds."""
    writer = source.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": POLL_INTERVAL})).start()


def run_poller(
    spark,
    stations: DataFrame,
    url_template: str,
    landed_path: str,
    checkpoint: str,
    interval: str = POLL_INTERVAL,
):
    """Poll every active station once per ``interval`` and land each round
    as its own batch folder of poll results (which the poll-and-publish
    stream then reads).  A rate source serves only as the clock; a replayed
    round replaces its own folder."""
    from aerocast.sources.feed import poll_stations

    landed = FileTable(landed_path)

    def poll_round(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        landed.write_batch(poll_stations(stations, url_template), batch_id)

    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (
        clock.writeStream.foreachBatch(poll_round)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
