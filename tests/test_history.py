"""History: grid, jitter, CSV round trip and bootstrap."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from aerocast.plans.history import bootstrap
from aerocast.schemas import HISTORY_SCHEMA
from aerocast.session import work_dir
from aerocast.sources import files
from tests.conftest import tables


def _baseline(spark):
    rows = [
        ("S1", dt.datetime(2024, 1, 3), 1.0, 10.0, 20.0, 50.0, 5.0),
        ("S1", dt.datetime(2024, 1, 4), None, 12.0, 21.0, 51.0, 6.0),
        ("S1", dt.datetime(2024, 1, 4), 0.5, 11.0, 21.0, 51.0, 6.0),
        ("s1", dt.datetime(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("S2 ", dt.datetime(2024, 1, 7, 13, 0), 2.0, None, 3.0, 4.0, 5.0),
    ]
    return spark.createDataFrame(rows, "location_id string, date timestamp_ntz, pm1 double, pm10 double, pm25 double, rh double, temp double")


def test_csv_round_trip_keeps_text_and_doubles(spark):
    # Made-up station names with the characters CSV writers mangle.
    names = ['a,b', 'say "hi"', "", None, "  padded ", "Çian ü ł", "back\\slash", "tab\there", "\\N-like"]
    vals = [0.1 + 0.2, -0.0, 1e-300, float("nan"), None, 123456789.123456789, math.pi, 5e-324, 2.5]
    df = spark.createDataFrame(
        [(n, d, v, v, v, v, v) for n, d, v in zip(names, ["2024-01-01 00:00:00+00:00"] * 9, vals)] * 2, HISTORY_SCHEMA
    )
    path = work_dir(spark, "csv-test")
    files.write_history_csv(df, path)
    back = files.read_history_csv(spark, path)
    assert back.count() == df.count()
    got = sorted((r["location_id"] is None, r["location_id"] or "", repr(r["pm1"])) for r in back.collect())
    want = sorted((r["location_id"] is None, r["location_id"] or "", repr(r["pm1"])) for r in df.collect())
    assert got == want


def test_csv_round_trip_of_odd_export(spark):
    path = work_dir(spark, "csv-odd")
    src = spark.read.parquet(f"{tables('odd')}/history_rows.parquet")
    files.write_history_csv(src, path)
    back = files.read_history_csv(spark, path)
    assert back.count() == src.count()
    key = lambda r: tuple(repr(x) for x in r)
    assert sorted(map(key, back.collect())) == sorted(map(key, src.collect()))


def test_bootstrap_appends_ids_above_the_store(spark):
    root = work_dir(spark, "bootstrap-test")
    store = spark.read.parquet(f"{tables('odd')}/feature_store.parquet")
    out = bootstrap(_baseline(spark), store, f"{root}/csv", f"{root}/store", dt.date(2024, 1, 7)).collect()
    top = store.agg(F.max("id")).first()[0]
    assert len(out) == 5 * 288
    ids = [r["id"] for r in out]
    assert len(set(ids)) == len(ids) and min(ids) == top + 1 and max(ids) == top + len(ids)
    for r in out:
        assert r["hour"] == r["date"].hour and r["day_of_week"] == r["date"].weekday()
        assert r["is_weekend"] == (r["date"].weekday() >= 5)
        if r["temp"] is not None and r["rh"] is not None:
            assert r["temp_x_rh"] == r["temp"] * r["rh"]
