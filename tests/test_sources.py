"""Feed polling from file URLs, table set-up, and the feed operators on
built documents."""

from __future__ import annotations

import json
import os

from aerocast.operators import feed as FD
from aerocast.session import work_dir
from aerocast.sources.feed import poll_stations


def _local(p):
    return p[5:] if p.startswith("file:") else p


def _doc(idx, **data):
    # Made-up feed document.
    base = {
        "aqi": 15, "idx": idx, "dominentpol": "pm25",
        "iaqi": {"h": {"v": 84.9}, "t": {"v": 5.0}, "pm10": {"v": 21.0}, "pm25": {"v": 14.9}, "pm1": {"v": 9.8}},
        "city": {"geo": [12.0, 117.5], "name": f"Station {idx}"},
        "time": {"s": "2024-05-12 12:00:00", "tz": "-04:00"},
    }
    base.update(data)
    return json.dumps({"status": "ok", "data": base})


def test_poll_then_filter_and_flatten(spark):
    folder = _local(work_dir(spark, "feed-docs"))
    docs = {
        "@1": _doc(1),
        "@2": _doc(2, aqi="-", iaqi={"h": {"v": 50}}, city={"geo": [1.5], "name": "Ç"}),
        "@3": '{"status":"error","data":"Over quota"}',
        "@4": '{"status":"ok"}',
        "@5": "<html>upstream failure</html>",
    }
    for key, text in docs.items():
        with open(os.path.join(folder, f"{key}.json"), "w", encoding="utf-8") as fh:
            fh.write(text)
    stations = spark.createDataFrame(
        [(k, True) for k in list(docs) + ["@6"]] + [("@7", False)], "feed_key string, active boolean"
    )
    landed = f"{work_dir(spark, 'polls')}/round"
    poll_stations(stations, f"file://{folder}/{{feed_key}}.json", tasks=3).write.parquet(landed)
    polls = spark.read.parquet(landed)
    rows = {r["station_key"]: r for r in polls.collect()}
    assert set(rows) == {"@1", "@2", "@3", "@4", "@5", "@6"}
    assert rows["@6"]["http_status"] is None and rows["@1"]["http_status"] == 200
    verdict = {r["poll_id"]: r["reason"] for r in FD.feed_filter(polls).collect()}
    by_key = {rows[k]["poll_id"]: k for k in rows}
    reasons = {by_key[p]: r for p, r in verdict.items()}
    assert reasons == {"@1": None, "@2": None, "@3": "error_data", "@4": "no_data", "@5": "not_json", "@6": "http_status"}
    flat = {r["station"]: r for r in FD.feed_flatten(polls).collect()}
    assert flat["Station 1"]["iaqi_pm1"] == 9.8 and flat["Station 1"]["time"].hour == 12
    assert flat["Ç"]["aqi"] is None and flat["Ç"]["iaqi_pm25"] is None and flat["Ç"]["station_coords_lon"] is None
    assert flat["Ç"]["station_coords_lat"] == 1.5 and flat["Ç"]["iaqi_h"] == 50.0


def test_malformed_sensors_and_coordinates_leave_their_neighbours(spark):
    # invented documents with one malformed value each
    docs = [
        _doc(1, iaqi={"h": 5, "t": {"v": 21.5}, "pm1": {"v": "NaN"}, "pm10": {"v": "high"}, "pm25": {"v": 7}}),
        _doc(2, city={"name": "Two", "geo": ["north", 2.5]}),
        _doc(3, iaqi=[1, 2]),
    ]
    polls = spark.createDataFrame([(k, 200, body) for k, body in enumerate(docs)], "poll_id long, http_status int, body string")
    one, two, three = FD.feed_flatten(polls).orderBy("poll_id").collect()
    assert (one.iaqi_h, one.iaqi_t, one.iaqi_pm1, one.iaqi_pm10, one.iaqi_pm25) == (None, 21.5, None, None, 7.0)
    assert (two.station, two.station_coords_lat, two.station_coords_lon) == ("Two", None, 2.5)
    assert three.iaqi_h is None and three.station == "Station 3" and three.time is not None
