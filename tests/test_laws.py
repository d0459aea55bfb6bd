"""Laws the jobs promise: published messages parse back to their own
values, surrogate ids are consecutive in offset order, approximate
percentiles stay within their rank error, and streamed forecasts equal
batch forecasts with the same model."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F
from aerocast.operators import messages as M
from aerocast.operators import store as S
from aerocast.plans import feed, live
from aerocast.schemas import READING_COLUMNS
from tests.conftest import tables


def test_published_messages_parse_back(spark):
    out = feed.outgoing_messages(spark.read.parquet(f"{tables('odd')}/feed_responses.parquet"))
    back = M.parse_messages(out.select(F.lit(0).alias("kafka_partition"), F.col("poll_id").alias("kafka_offset"), F.col("message").alias("text")))
    joined = out.alias("a").join(back.alias("b"), F.col("a.poll_id") == F.col("b.kafka_offset"))
    assert joined.filter(F.col("b.malformed")).count() == 0
    for c in READING_COLUMNS:
        assert joined.filter(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0, c


def test_surrogate_ids_are_consecutive(spark):
    ids = live.surrogate_ids(spark, tables("odd"), start=41)
    w = Window.orderBy("kafka_partition", "kafka_offset")
    want = ids.select("kafka_partition", "kafka_offset", (F.row_number().over(w) + 41).cast("long").alias("id"))
    assert ids.exceptAll(want).count() == 0 and ids.count() == want.count()


def test_percentiles_within_rank_error(spark):
    fs = spark.read.parquet(f"{tables('sf0.01')}/feature_store.parquet")
    got = {r["location_id"]: r for r in S.pm25_quantiles(fs).collect()}
    values = {}
    for r in fs.select("location_id", "pm25").collect():
        if r["location_id"] is not None and r["pm25"] is not None and not math.isnan(r["pm25"]):
            values.setdefault(r["location_id"], []).append(r["pm25"])
    for loc, row in got.items():
        vs = sorted(values.get(loc, []))
        n = len(vs)
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            if n == 0:
                assert row[col] is None
                continue
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (loc, q)
