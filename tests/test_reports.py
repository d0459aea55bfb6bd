"""Reports without reference SQL, checked against plain-Python versions
over the odd tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from aerocast.plans import feed, history, live
from tests import rules as R
from tests.conftest import tables


def _messages(spark):
    rows = spark.read.parquet(f"{tables('odd')}/reading_messages.parquet").collect()
    seen = {}
    for r in rows:
        seen[(r["kafka_partition"], r["kafka_offset"])] = r
    out = []
    for key, r in seen.items():
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8")
        values, malformed = R.parse_message(text)
        out.append((key, r["broker_time"], values, malformed))
    return out


def test_station_quality_report(spark):
    got = {r["station"]: r for r in live.station_quality_report(spark, tables("odd")).collect()}
    late = {(r["kafka_partition"], r["kafka_offset"]) for r in live.late_messages(spark, tables("odd")).collect()}
    want = defaultdict(lambda: defaultdict(int))
    stored_dates = defaultdict(set)
    for key, _, v, malformed in _messages(spark):
        w = want[v["station"]]
        reasons = R.reasons(v)
        w["messages"] += 1
        w["malformed"] += malformed
        w["rejected"] += not all(x == "location_too_long" for x in reasons)
        w["not_stored"] += bool(reasons)
        p = v["iaqi_pm25"]
        w["null_pm25"] += p is None or math.isnan(p)
        if not reasons:
            w["stored"] += 1
            stored_dates[v["station"]].add(v["time"])
            w["late"] += key in late
    assert set(got) == set(want)
    for st, w in want.items():
        g = got[st]
        for c in ["messages", "malformed", "rejected", "not_stored", "null_pm25", "late"]:
            assert g[c] == w[c], (st, c)
        assert g["repeats"] == w["stored"] - len(stored_dates[st])


def test_unregistered_stations(spark):
    stations = {r["station_idx"]: r["name"] for r in spark.read.parquet(f"{tables('odd')}/stations.parquet").collect()}
    counts = defaultdict(int)
    for _, _, v, _ in _messages(spark):
        if v["idx"] is not None or v["station"] is not None:
            counts[(v["idx"], v["station"])] += 1
    want = {}
    for (idx, st), n in counts.items():
        known = idx is not None and idx in stations
        match = (st == stations[idx]) if known else None
        if not known or match is not True:
            want[(idx, st)] = (known, match, n)
    got = {(r["idx"], r["station"]): (r["idx_known"], r["name_matches"], r["messages"])
           for r in live.unregistered_stations(spark, tables("odd")).collect()}
    assert got == want


def test_poll_coverage(spark):
    polls = spark.read.parquet(f"{tables('odd')}/feed_responses.parquet").collect()
    kept = {r["poll_id"]: r["kept"] for r in feed.feed_filter(spark, tables("odd")).collect()}
    times = {r["poll_id"]: r["time"] for r in feed.feed_flatten(spark, tables("odd")).collect()}
    got = {r["feed_key"]: r for r in feed.poll_coverage(spark, tables("odd")).collect()}
    for key, row in got.items():
        mine = [p for p in polls if p["station_key"] == key]
        assert row["polls"] == len(mine)
        assert row["kept"] == sum(kept[p["poll_id"]] for p in mine)
        assert row["failed"] == row["polls"] - row["kept"]
        distinct = {times[p["poll_id"]] for p in mine if kept[p["poll_id"]] and times.get(p["poll_id"]) is not None}
        assert row["distinct_readings"] == len(distinct)
        assert row["first_poll"] == (min(p["polled_at"] for p in mine) if mine else None)


def test_union_weekdays_agree_with_dates(spark):
    union = history.history_live_union(spark, tables("odd"))
    bad = union.filter(F.col("date").isNotNull() & (
        (F.col("day_of_week") != F.dayofweek("date")) | (F.col("is_weekend") != F.dayofweek("date").isin(1, 7))
    ))
    assert bad.count() == 0
    assert set(r[0] for r in union.select("source").distinct().collect()) == {"history", "live"}
