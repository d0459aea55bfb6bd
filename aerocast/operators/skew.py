"""How far two sets of feature rows differ, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.features import all_present
from aerocast.operators.ordering import running_sums
from aerocast.schemas import FEATURES


def _values(rows: DataFrame, train: int) -> DataFrame:
    """One row for each feature value, counted for its side."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES]
    return rows.select(F.inline(F.array(*entries)), F.lit(train).alias("train"), F.lit(1 - train).alias("live"))


def feature_skew(train: DataFrame, live: DataFrame) -> DataFrame:
    """Per feature the row counts and means of both sides, and the largest
    difference between the shares of rows at or below any value (the two-sample
    Kolmogorov-Smirnov distance, 0 to 1).

    Live rows with a missing feature are left out, since they aren't scored.
    Rows are counted by distinct value before anything is sorted.  A side
    without rows has a null mean, and there is no distance then.
    """
    complete = live.filter(all_present(FEATURES))
    counted = _values(train, 1).unionByName(_values(complete, 0)).groupBy("feature", "value").agg(
        F.sum("train").alias("train"), F.sum("live").alias("live")
    )
    running = running_sums(counted, ["feature"], "value", ["train", "live"])
    totals = running.groupBy("feature").agg(
        F.sum("train").alias("n_train"), F.sum("live").alias("n_live"),
        *(F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side))).alias(f"sum_{side}") for side in ("train", "live")),
    )
    share = lambda side: F.col(f"{side}_so_far") / F.nullif(F.col(f"n_{side}"), F.lit(0))
    # one row a feature on the right
    distances = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(F.abs(share("train") - share("live"))).alias("distance")
    )
    names = train.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    count = lambda side: F.coalesce(f"n_{side}", F.lit(0)).cast("long").alias(f"n_{side}")
    mean = lambda side: (F.col(f"sum_{side}") / F.nullif(F.col(f"n_{side}"), F.lit(0))).alias(f"mean_{side}")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", count("train"), count("live"), mean("train"), mean("live"), "distance"
    )
