"""Error margins, feature skew, alerts and recovered writes against plain
Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from aerocast.operators.anomalies import window_statistics
from aerocast.operators.skew import feature_skew
from aerocast.plans import live, store
from aerocast.schemas import FEATURES
from tests.conftest import tables

DAY = dt.timedelta(hours=24)


def missing(value):
    return value is None or math.isnan(value)


def distance(a, b):
    share = lambda side, x: sum(v <= x for v in side) / len(side)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_feature_skew(spark):
    split = spark.createDataFrame(store.ordered_split(spark, tables("odd")).collect(), "id long, rank long, split string")
    train = store.training_frame(spark, tables("odd")).join(split.filter("split = 'train'"), "id").collect()
    scored = [r for r in live.feature_rows(spark, tables("odd")).collect() if not any(missing(r[c]) for c in FEATURES)]
    found = {row.feature: row for row in store.training_serving_skew(spark, tables("odd")).collect()}
    assert set(found) == set(FEATURES)
    for name, row in found.items():
        a, b = [float(r[name]) for r in train], [float(r[name]) for r in scored]
        assert (row.n_train, row.n_live) == (len(a), len(b))
        assert math.isclose(row.mean_train, sum(a) / len(a)) and math.isclose(row.mean_live, sum(b) / len(b))
        assert math.isclose(row.distance, distance(a, b), abs_tol=1e-12)


def test_skew_of_equal_and_empty_sides(spark):
    rows = store.training_frame(spark, tables("odd"))
    assert {row.distance for row in feature_skew(rows, rows.union(rows)).collect()} == {0.0}
    for row in feature_skew(rows, rows.limit(0)).collect():
        assert row.n_train > 0 and (row.n_live, row.mean_live, row.distance) == (0, None, None)


def test_window_statistics():
    hour = 3_600_000_000
    times = np.arange(6) * hour
    values = np.array([0.1, 0.1, 0.1, 7.0, np.inf, 2.0])
    count, mean, sd = window_statistics(np.array([0, 3, 4, 5, 28, 29, 40]) * hour, times, values)
    assert count.tolist() == [0, 3, 4, 5, 2, 1, 0]
    assert (mean[1], sd[1], mean[5], sd[5]) == (0.1, 0.0, 2.0, 0.0)
    assert math.isclose(sd[2], np.std(values[:4])) and np.isnan(mean[[0, 3, 4, 6]]).all()
