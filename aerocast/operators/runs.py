"""The run table: scores, selection, leaderboard and long metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.schemas import HORIZONS


class NoRunsError(RuntimeError):
    """Raised when a job needs a logged run and the run table is empty."""


def run_score(prefix: str = "mae_t_") -> Column:
    """Mean of ``<prefix>1`` ... ``<prefix>6``; null when any is missing or NaN."""
    values = [F.try_element_at(F.col("metrics"), F.lit(f"{prefix}{h}")) for h in HORIZONS]
    bad = F.lit(False)
    for v in values:
        bad = bad | v.isNull() | F.isnan(v)
    mean = sum(values[1:], values[0]) / F.lit(float(len(values)))
    return F.when(F.coalesce(bad, F.lit(True)), F.lit(None).cast("double")).otherwise(mean)


def selection_order() -> list[Column]:
    """Best first: lowest score (missing last), newest, then run id."""
    return [F.col("score").asc_nulls_last(), F.col("start_time").desc(), F.col("run_id").asc()]


def scored_runs(runs: DataFrame, prefix: str = "mae_t_") -> DataFrame:
    return runs.withColumn("score", run_score(prefix))


def best_run(runs: DataFrame, prefix: str = "mae_t_") -> DataFrame:
    """The one run whose model should serve.  Runs of any status compete;
    other metric keys are ignored.  Fails when there are no runs."""
    ranked = scored_runs(runs, prefix).orderBy(*selection_order()).limit(1)
    if ranked.isEmpty():
        raise NoRunsError("the run table holds no runs; train a forecaster first")
    return ranked.select("run_id", "start_time", "status", "score", "model_path")


def run_leaderboard(runs: DataFrame, prefix: str = "mae_t_") -> DataFrame:
    """Every run with its score, metric count and 1-based position in the
    selection order.  The run table holds one row per training run, so a
    single ordered window over it stays small."""
    w = Window.orderBy(*selection_order())
    return scored_runs(runs, prefix).select(
        "run_id",
        "status",
        "start_time",
        "score",
        F.coalesce(F.size("metrics"), F.lit(0)).cast("int").alias("n_metrics"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def run_metrics_long(runs: DataFrame) -> DataFrame:
    """One row per (run, metric key); ``kind`` and ``horizon`` parsed from
    keys like ``mae_t_3``, null for other keys."""
    pattern = r"^(mae|mse|r2)_t_(\d+)$"
    exploded = runs.select("run_id", F.explode("metrics").alias("metric", "value"))
    matched = F.col("metric").rlike(pattern)
    return exploded.select(
        "run_id",
        "metric",
        F.when(matched, F.regexp_extract("metric", pattern, 1)).alias("kind"),
        F.when(matched, F.regexp_extract("metric", pattern, 2).try_cast("int")).alias("horizon"),
        "value",
    )


def serving_periods(runs: DataFrame) -> DataFrame:
    """Which run serves from when: ``run_id``, ``model_path``, ``serves_from``
    and ``serves_until`` (null for the last), without overlap.

    A run can serve from its end on if it has a model; of these the first in
    the selection order serves.  The run table holds one row per training run,
    so the ordered windows over it stay small.
    """
    ready = scored_runs(runs).filter(F.col("model_path").isNotNull() & F.col("end_time").isNotNull())
    # the smallest of these structs is the best run
    place = F.struct(F.col("score").isNull().alias("unscored"), "score", (-F.unix_micros(F.col("start_time").cast("timestamp"))).alias("age"), "run_id", "model_path")
    best = ready.select("end_time", F.min(place).over(Window.orderBy("end_time")).alias("best")).distinct()
    by_time = Window.orderBy("end_time")
    changes = best.withColumn("previous", F.lag("best.run_id").over(by_time)).filter(
        ~F.col("previous").eqNullSafe(F.col("best.run_id"))
    )
    return changes.select(
        "best.run_id", "best.model_path", F.col("end_time").alias("serves_from"),
        F.lead("end_time").over(by_time).alias("serves_until"),
    )


def with_serving_run(rows: DataFrame, time: str, periods: DataFrame) -> DataFrame:
    """``rows`` with the ``run_id`` serving at their ``time``; rows before the
    first run are left out.

    Rows meet only the periods of their own day: the periods are laid out as
    one row a day, and days after the last change count as its day.
    """
    last = periods.agg(F.max("serves_from")).first()[0]
    day = F.least(F.to_date(time), F.lit(last).cast("date"))
    until = F.coalesce("serves_until", "serves_from")
    days = periods.select(
        F.col("run_id").alias("_run"), "serves_from", "serves_until",
        F.explode(F.sequence(F.to_date("serves_from"), F.to_date(until))).alias("_day"),
    )
    serving = (F.col(time) >= F.col("serves_from")) & F.coalesce(F.col(time) < F.col("serves_until"), F.lit(True))
    joined = rows.withColumn("_on", day).join(days, (F.col("_on") == F.col("_day")) & serving)
    return joined.select(*rows.columns, F.col("_run").alias("run_id"))
