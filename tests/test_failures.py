"""Nothing is lost or left out: new files, failing sinks and publishes, bad
rows of a request, and topics without rejects."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from aerocast.models import forecaster
from aerocast.models.forecaster import ForecasterParams
from aerocast.operators import feed as FO
from aerocast.operators import messages as M
from aerocast.plans import live
from aerocast.schemas import FEATURES, TARGETS
from aerocast.session import work_dir
from aerocast.sources.files import read_history_csv, write_history_csv
from tests.conftest import tables


def topic_halves(spark):
    topic = spark.read.parquet(f"{tables('odd')}/reading_messages.parquet")
    return topic, [topic.where(F.col("kafka_offset") % 2 == k) for k in (0, 1)]


def test_jobs_see_files_landed_since_the_last_call(spark):
    root = work_dir(spark, "landed")
    _, halves = topic_halves(spark)
    halves[0].write.parquet(f"{root}/reading_messages.parquet")
    jobs = [live.surrogate_ids, live.raw_table_rows, live.reading_gaps, live.late_messages, live.station_quality_report]
    before = [sorted(map(repr, job(spark, root).collect())) for job in jobs]
    halves[1].write.mode("append").parquet(f"{root}/reading_messages.parquet")
    after = [sorted(map(repr, job(spark, root).collect())) for job in jobs]
    assert all(a != b for a, b in zip(after, before))
    whole = [sorted(map(repr, job(spark, tables("odd")).collect())) for job in jobs]
    assert after == whole


def test_only_whole_json_objects_are_accepted(spark):
    reading = '{"idx": 1, "station": "a } { b"}'
    texts = {reading: True, f"\n\t{reading}\r\n": True, f"{reading} x": False, f"{reading} {reading}": False,
             f"[{reading}]": False, "{'idx': 1}": False}
    landed = spark.createDataFrame(
        [("t", 0, k, None, text.encode()) for k, text in enumerate(texts)],
        "topic string, kafka_partition int, kafka_offset long, broker_time timestamp_ntz, value binary",
    )
    found = {row.kafka_offset: row.malformed for row in M.parse_messages(M.decode_messages(landed)).collect()}
    assert [not found[k] for k in range(len(texts))] == list(texts.values())
    polls = spark.createDataFrame([(1, 200, '{"data": {"idx": 1}} tail')], "poll_id long, http_status int, body string")
    assert FO.feed_filter(polls).first().reason == "not_json"


def test_text_with_backslashes_survives_csv(spark):
    path = f"{work_dir(spark, 'csv')}/history"
    texts = ["\\N", "\\", "\\\\N", "a\\N", "", None]
    rows = spark.createDataFrame([(t, "d", None, 1.0, None, None, None) for t in texts],
                                 "location_id string, date string, pm1 double, pm10 double, pm25 double, rh double, temp double")
    write_history_csv(rows, path)
    assert sorted(map(repr, (r.location_id for r in read_history_csv(spark, path).collect()))) == sorted(map(repr, texts))


def test_refitting_reordered_rows_gives_the_same_model(spark):
    """Over 10,000 rows, from where on split candidates come from a sample."""
    columns = [(F.hash("id", F.lit(k)) % 1000 / 7).alias(name) for k, name in enumerate([*FEATURES, *TARGETS])]
    rows = spark.range(12_000).select("id", *columns).withColumn("is_weekend", F.col("id") % 2 == 0)
    small = ForecasterParams(n_trees=2, max_depth=3)
    forecasts = [
        forecaster.score(forecaster.fit(given, small), rows.limit(200), ["id"]).orderBy("id").collect()
        for given in (rows, rows.orderBy(F.rand(3)).repartition(5))
    ]
    assert forecasts[0] == forecasts[1]
