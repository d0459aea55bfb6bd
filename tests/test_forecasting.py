"""The forecaster on a learnable series: it beats the current-value
forecast, survives save and reload, and serves requests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math

import pytest
from pyspark.sql import functions as F

from aerocast.functions.features import interaction_columns, live_calendar_columns
from aerocast.models import forecaster, registry
from aerocast.models.forecaster import EmptyTrainingSetError, ForecasterParams
from aerocast.plans import training as PT
from aerocast.schemas import FEATURES, HORIZONS, TARGETS
from aerocast.session import work_dir

# Small boosting settings keep the test quick; the production defaults are
# exercised by the registered jobs.
SMALL = ForecasterParams(n_trees=8, max_depth=5, learning_rate=0.3)


def learnable_store(spark, days=14, stations=3):
    n = days * 288
    df = spark.range(n * stations).select(
        (F.col("id") % n).alias("slot"), F.floor(F.col("id") / n).alias("station")
    )
    phase = 2 * math.pi * F.col("slot") / 48
    date = (F.lit("2024-03-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("slot") * 5).cast("int")))
    base = df.select(
        (F.col("station") * n + F.col("slot")).alias("id"),
        F.concat(F.lit("station_"), F.col("station").cast("string")).alias("location_id"),
        date.alias("date"),
        F.lit(5.0).alias("pm1"),
        (30 + 20 * F.cos(phase) + F.rand(1)).alias("pm10"),
        (40 + 10 * F.col("station") + 20 * F.sin(phase) + F.rand(2)).alias("pm25"),
        F.lit(60.0).alias("rh"),
        F.lit(20.0).alias("temp"),
    )
    return base.select("*", *live_calendar_columns(F.col("date")), *interaction_columns())


@pytest.fixture(scope="module")
def fitted(spark):
    split = PT.split_frame(learnable_store(spark))
    return split, PT.fit_on_split(split, SMALL)


def test_model_beats_persistence_at_long_horizons(fitted):
    split, model = fitted
    rows = {r["horizon"]: r for r in PT.skill_vs_persistence(split, model).collect()}
    assert rows[6]["model_mae"] < rows[6]["persistence_mae"]
    assert rows[3]["model_mae"] < rows[3]["persistence_mae"]


def test_fit_report_and_train_error(fitted):
    split, model = fitted
    rep = PT.fit_report(split, model, SMALL).collect()
    train = PT.train_rows(split)
    for r in rep:
        t = f"pm25_t_{r['horizon']}"
        mean = train.agg(F.avg(t)).first()[0]
        base = train.agg(F.avg(F.abs(F.col(t) - F.lit(mean)))).first()[0]
        assert r["train_mae"] < base and r["n_trees"] == SMALL.n_trees


def test_save_reload_scores_identically(spark, fitted):
    split, model = fitted
    diffs = PT.save_reload_check(split, model, work_dir(spark, "models-test")).collect()
    assert len(diffs) == 6 and all(r["max_abs_diff"] == 0.0 for r in diffs)


def test_scores_do_not_depend_on_companions(spark, fitted):
    split, model = fitted
    all_rows = PT.score_test(split, model)
    some = PT.score_test(split.filter((F.col("split") == "train") | (F.col("id") % 7 == 0)), model)
    joined = some.join(all_rows.select("id", F.col("pm25_t_30min").alias("o")), "id")
    assert joined.filter(F.col("pm25_t_30min") != F.col("o")).count() == 0


def test_empty_training_split_is_an_error(spark, fitted):
    split, _ = fitted
    with pytest.raises(EmptyTrainingSetError):
        forecaster.fit(split.limit(0), SMALL)


def test_pinned_and_best_model_loading(spark, fitted):
    _, model = fitted
    root = work_dir(spark, "registry-test")
    registry.save_model(model, "abc", root)
    runs = spark.createDataFrame(
        [("abc", "runs:/abc/model"), ("zzz", "runs:/zzz/model")], "run_id string, model_path string"
    )
    assert registry.load_pinned_model(runs, "abc", root) is not None
    with pytest.raises(registry.ModelUnavailableError):
        registry.load_pinned_model(runs, "zzz", root)
    with pytest.raises(registry.ModelUnavailableError):
        registry.load_pinned_model(runs, "nope", root)


def test_refit_gives_the_same_model(spark, fitted):
    split, model = fitted
    again = PT.fit_on_split(split, SMALL)
    a = PT.score_test(split, model)
    b = PT.score_test(split, again).select("id", *[F.col(c).alias(f"b_{c}") for c in ["pm25_t_5min", "pm25_t_30min"]])
    joined = a.join(b, "id")
    assert joined.filter((F.col("pm25_t_5min") != F.col("b_pm25_t_5min")) | (F.col("pm25_t_30min") != F.col("b_pm25_t_30min"))).count() == 0


def test_daily_retrain_logs_a_loadable_run(spark):
    from aerocast.operators.runs import best_run

    root = work_dir(spark, "retrain-test")
    store = learnable_store(spark, days=3, stations=2)
    run = PT.daily_retrain(store, None, f"{root}/runs", f"{root}/models", base=SMALL).first()
    assert run["status"] == "FINISHED" and run["experiment"] == "aq_forecasting"
    assert run["params"]["model_type"] and len(run["metrics"]) == 18
    assert all(run["metrics"][f"mae_t_{h}"] >= 0 and run["metrics"][f"r2_t_{h}"] <= 1 for h in range(1, 7))
    runs = spark.read.parquet(f"{root}/runs")
    assert best_run(runs).first()["run_id"] == run["run_id"]
    model = registry.load_run_model(run["run_id"], run["model_path"], f"{root}/models")
    assert model is not None
    with pytest.raises(EmptyTrainingSetError):
        PT.daily_retrain(store.limit(0), runs, f"{root}/runs", f"{root}/models", base=SMALL)
    assert spark.read.parquet(f"{root}/runs").count() == 1


def test_fits_are_not_tied_to_cached_rows(spark, monkeypatch):
    """Each horizon's fit may run on any executor."""
    given, fit = [], forecaster.GBTRegressor.fit
    monkeypatch.setattr(forecaster.GBTRegressor, "fit", lambda self, rows: given.append(rows) or fit(self, rows))
    train = spark.range(40).select(*[(F.col("id") % (k + 2)).alias(c) for k, c in enumerate([*FEATURES, *TARGETS])])
    forecaster.fit(train, ForecasterParams(n_trees=1, max_depth=2))
    assert len(given) == len(HORIZONS)
    assert not any(rows.storageLevel.useMemory for rows in given)


def test_blocks_of_rows_get_the_forecasts_of_the_trees(spark, fitted):
    split, model = fitted
    rows = PT.test_rows(split).select("id", *FEATURES)
    alone = model.transform(forecaster._model_inputs(rows)).select("id", *[f"_pred_{h}" for h in HORIZONS])
    joined = forecaster.score(model, rows, ["id"]).join(alone, "id").collect()
    assert len(joined) == rows.count() > 0
    for row in joined:
        assert row["forecast"] == pytest.approx([row[f"_pred_{h}"] for h in HORIZONS], rel=1e-12, abs=1e-9)


def test_row_without_an_input_is_not_scored(spark, fitted):
    split, model = fitted
    rows = split.limit(3).withColumn("pm10", F.lit(None).cast("double"))
    with pytest.raises(Exception, match="missing or NaN"):
        forecaster.score(model, rows, ["id"]).collect()
