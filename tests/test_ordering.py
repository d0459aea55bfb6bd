"""The bucketed ordering helpers equal plain window functions, also when
one key holds most rows and buckets are tiny or sparse."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerocast.operators.ordering import following_values, global_rank, prior_max, time_bucket


def _series(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    rid = 0
    base = dt.datetime(2024, 1, 1)
    for key, n in [("hot", 600), ("cold", 7), ("one", 1), (None, 5), ("sparse", 30)]:
        for _ in range(n):
            step = rnd.choice([0, 1, 2, 30, 4000]) if key != "sparse" else rnd.randint(0, 200000)
            base += dt.timedelta(seconds=step)
            rid += 1
            value = None if rnd.random() < 0.05 else float(rnd.randint(0, 50))
            rows.append((rid, key, base - dt.timedelta(seconds=rnd.randint(0, 90000)), value))
    return spark.createDataFrame(rows, "id long, k string, t timestamp_ntz, v double").repartition(5)


def test_following_values_equals_lead(spark):
    df = _series(spark)
    for width in (1, 60, 86400):
        got = following_values(df, ["k"], ["t", "id"], time_bucket(F.col("t"), width), "v", 3, "v{}")
        w = Window.partitionBy("k").orderBy("t", "id")
        want = df.select("*", *[F.lead("v", i).over(w).alias(f"v{i}") for i in (1, 2, 3)])
        assert got.select(*want.columns).exceptAll(want).count() == 0
        assert got.count() == df.count()


def test_global_rank_equals_row_number(spark):
    df = _series(spark)
    for keys in ([], ["k"]):
        got = global_rank(df, ["t", "id"], time_bucket(F.col("t"), 60), keys, total_col="n")
        w = (Window.partitionBy(*keys) if keys else Window).orderBy("t", "id")
        want = df.select("*", F.row_number().over(w).cast("long").alias("rank"))
        assert got.select(*want.columns).exceptAll(want).count() == 0
        counts = got.groupBy(*keys).agg(F.max("n").alias("n"), F.count("*").alias("c")).collect()
        assert all(r["n"] == r["c"] for r in counts)


def test_prior_max_equals_running_max(spark):
    df = _series(spark)
    got = prior_max(df, ["k"], ["t", "id"], time_bucket(F.col("t"), 60), "v", "m")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.max("v").over(w).alias("m"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
