"""Message parsing, validation and the three table shapes against the
plain-Python rules, on rows built here and on the odd tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from aerocast.operators import messages as M
from aerocast.schemas import LANDED_TOPIC_SCHEMA
from tests import rules as R
from tests.conftest import tables

# Made-up messages covering the odd shapes a topic can carry.
ODD_MESSAGES = [
    '{"aqi": 16, "idx": 1652, "dominentpol": "pm25", "iaqi_h": 48.8, "iaqi_t": 24.3, "iaqi_pm1": 9.3, "iaqi_pm10": 18.2, '
    '"iaqi_pm25": 15.6, "station": "A", "station_coords_lat": 7.7, "station_coords_lon": 63.7, "time": "2024-01-01 05:30:00"}',
    '{"aqi": "-", "idx": 7, "station": "B", "time": "2024-01-06 10:00:00"}',
    '{"aqi": 1.5, "idx": 7, "iaqi_pm25": "35.5", "station": "B", "time": "2024-01-07 10:00:00"}',
    '{"aqi": 3, "idx": 3000000000, "iaqi_pm10": NaN, "station": "C", "time": "2024-04-05T10:00:00+05:30"}',
    '{"aqi": 3, "idx": 4, "iaqi_pm10": "NaN", "station": "C", "time": "2024-04-05T10:00:00Z"}',
    '{"aqi": 3, "idx": 4, "station": "C", "time": "yesterday"}',
    '{"aqi": 3, "idx": 4, "station": "C", "time": "2024-02-30 10:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "C", "time": null, "extra": {"x": 1}}',
    '{"aqi": 3, "idx": null, "station": null, "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "' + "x" * 51 + '", "dominentpol": "pm25_corrected", "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "' + "y" * 256 + '", "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "\\u00c7ian Yard é", "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "  padded  ", "iaqi_h": 2.5, "iaqi_pm1": 3.5, "iaqi_pm10": -1, "iaqi_pm25": 999, "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "big", "iaqi_h": 1e300, "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": 17, "dominentpol": true, "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": "5th Gate", "dominentpol": "pm10", "iaqi_t": NaN, "time": "2024-01-01 00:00:00"}',
    '{"aqi": 3, "idx": 4, "station": {"n": 1}, "time": 20240101}',
    "{}", "null", "", "[1, 2]", '{"aqi": 3, "idx"', "5",
]


def _landed(spark, texts):
    rows = [
        ("aq", 0, i, dt.datetime(2024, 1, 1, 0, 0, i % 60), None, None if t is None else t.encode("utf-8"))
        for i, t in enumerate(texts)
    ]
    rows.append(("aq", 0, len(texts), dt.datetime(2024, 1, 1), None, None))
    rows.append(rows[0])  # landed twice verbatim
    return spark.createDataFrame(rows, LANDED_TOPIC_SCHEMA)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _check_parse(spark, landed):
    parsed = M.parse_messages(M.decode_messages(landed)).collect()
    keys = {(r["kafka_partition"], r["kafka_offset"]) for r in landed.collect()}
    assert len(parsed) == len(keys)
    for row in parsed:
        values, malformed = R.parse_message(row["text"])
        for f in R.FIELDS:
            assert _same(row[f], values[f]), (row["text"], f, row[f], values[f])
        assert row["malformed"] == malformed, row["text"]
    return parsed


def test_parse_matches_rules_on_built_rows(spark):
    _check_parse(spark, _landed(spark, ODD_MESSAGES))


def test_parse_matches_rules_on_odd_table(spark):
    landed = spark.read.parquet(f"{tables('odd')}/reading_messages.parquet")
    _check_parse(spark, landed)


def test_validation_and_table_rows(spark):
    landed = spark.read.parquet(f"{tables('odd')}/reading_messages.parquet")
    validated = M.validate(M.parse_messages(M.decode_messages(landed))).collect()
    raw = {(r["kafka_partition"], r["kafka_offset"]): r for r in M.raw_rows(M.validate(M.parse_messages(M.decode_messages(landed)))).collect()}
    feats = {(r["kafka_partition"], r["kafka_offset"]): r for r in M.feature_rows(M.validate(M.parse_messages(M.decode_messages(landed)))).collect()}
    for row in validated:
        key = (row["kafka_partition"], row["kafka_offset"])
        values, _ = R.parse_message(row["text"])
        expected = R.reasons(values)
        assert row["reasons"] == expected
        assert row["accepted"] == all(r == "location_too_long" for r in expected)
        assert row["store_ok"] == (not expected)
        assert (key in raw) == row["accepted"]
        assert (key in feats) == row["store_ok"]
        if key in raw:
            for c in ["iaqi_h", "iaqi_pm1", "iaqi_pm10", "iaqi_pm25"]:
                assert raw[key][c] == R.to_int(values[c])
        if key in feats:
            f = feats[key]
            d = values["time"]
            assert (f["hour"], f["month"], f["day_of_week"]) == (d.hour, d.month, R.sunday1(d))
            assert f["is_weekend"] == (d.isoweekday() >= 6)
            for name, a, b in [("temp_x_rh", "iaqi_t", "iaqi_h"), ("pm1_x_pm10", "iaqi_pm1", "iaqi_pm10")]:
                x, y = values[a], values[b]
                want = None if x is None or y is None else x * y
                assert _same(f[name], want)


def test_half_even_rounding_and_time_forms(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (float("nan"),), (None,), (1e12,)], "v double")
    got = [r[0] for r in df.select(M.to_int_half_even(F.col("v"))).collect()]
    assert got == [2, 4, -2, None, None, None]
    t = spark.createDataFrame([("2025-04-05T10:00:00+05:30",), ("2025-04-05 10:00:00",), ("2025-04-05 10:00:00+05:30",)], "t string")
    got = [r[0] for r in t.select(M.reading_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 4, 5, 4, 30), dt.datetime(2025, 4, 5, 10, 0), None]


def test_encode_then_parse_returns_the_values(spark):
    landed = _landed(spark, ODD_MESSAGES)
    parsed = M.parse_messages(M.decode_messages(landed)).filter(~F.col("malformed"))
    encoded = parsed.select("kafka_partition", "kafka_offset", M.encode_reading().alias("text"))
    again = M.parse_messages(encoded)
    joined = parsed.alias("a").join(again.alias("b"), ["kafka_partition", "kafka_offset"])
    for row in joined.select("a.*", *[F.col(f"b.{c}").alias(f"_b_{c}") for c in R.FIELDS], F.col("b.malformed").alias("_bm")).collect():
        assert row["_bm"] is False
        for c in R.FIELDS:
            assert _same(row[c], row[f"_b_{c}"]), c


def test_filters_build_no_list_of_reasons(spark):
    """Storable messages are picked by plain conditions."""
    stored = M.feature_rows(M.validate(M.parse_messages(M.decode_messages(_landed(spark, ODD_MESSAGES)))))
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("array_sort" in line for line in filters)
