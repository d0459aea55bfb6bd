"""Forecaster training jobs: fit on the training split, evaluate on the
held-out tail, and the daily retrain that logs a run."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.models import forecaster, registry
from aerocast.models.forecaster import ForecasterParams
from aerocast.operators.metrics import horizon_pairs, regression_metrics
from aerocast.operators.runs import NoRunsError, best_run
from aerocast.operators.store_ids import is_live
from aerocast.operators.training import ordered_split, training_frame
from aerocast.schemas import FORECAST_COLUMNS, HORIZONS, TARGETS
from aerocast.session import cut_lineage

EXPERIMENT = "aq_forecasting"
MODEL_TYPE = "GBTRegressor"


def split_frame(store: DataFrame) -> DataFrame:
    """Training frame with its ordered split, materialised once in the
    shared checkpoint folder: fitting, scoring and evaluation all read it."""
    return cut_lineage(ordered_split(training_frame(store)))


def train_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test")


def fit_on_split(split: DataFrame, params: ForecasterParams = ForecasterParams()) -> PipelineModel:
    return forecaster.fit(train_rows(split), params)


def fit_report(split: DataFrame, model: PipelineModel, params: ForecasterParams) -> DataFrame:
    """Per horizon: training rows, tree settings and the model's training MAE."""
    train = train_rows(split)
    scored = forecaster.score(model, train, ["id", *TARGETS])
    pairs = horizon_pairs(
        scored.select("id", *TARGETS, *[F.get("forecast", i).alias(f"_p{i}") for i in range(len(HORIZONS))]),
        TARGETS,
        [f"_p{i}" for i in range(len(HORIZONS))],
    )
    mae = regression_metrics(pairs).select("horizon", F.col("n").alias("n_train"), F.col("mae").alias("train_mae"))
    return mae.select(
        "horizon",
        "n_train",
        F.lit(params.n_trees).cast("int").alias("n_trees"),
        F.lit(params.max_depth).cast("int").alias("max_depth"),
        "train_mae",
    )


def score_test(split: DataFrame, model: PipelineModel) -> DataFrame:
    """Six forecasts for every test row, from each row's own features."""
    scored = forecaster.score(model, test_rows(split), ["id"])
    return forecaster.forecast_columns(scored, ["id"])


def persistence_pairs(split: DataFrame) -> DataFrame:
    """(horizon, y, p) on the test rows with the current PM2.5 as forecast."""
    test = test_rows(split)
    return horizon_pairs(test, TARGETS, ["pm25"] * len(HORIZONS))


def persistence_metrics(split: DataFrame) -> DataFrame:
    """The current-value forecast's MAE, MSE and R² per horizon."""
    return regression_metrics(persistence_pairs(split))


def model_metrics(split: DataFrame, model: PipelineModel) -> DataFrame:
    """The model's MAE, MSE and R² per horizon on the test rows."""
    forecasts = score_test(split, model)
    joined = test_rows(split).select("id", *TARGETS).join(forecasts, "id")
    return regression_metrics(horizon_pairs(joined, TARGETS, FORECAST_COLUMNS))


def skill_vs_persistence(split: DataFrame, model: PipelineModel) -> DataFrame:
    """Model MAE against the current-value forecast's per horizon, with
    skill = 1 - model / persistence."""
    base = persistence_metrics(split).select("horizon", "n", F.col("mae").alias("persistence_mae"))
    mod = model_metrics(split, model).select("horizon", F.col("mae").alias("model_mae"))
    skill = F.when(
        F.col("persistence_mae").isNull() | (F.col("persistence_mae") == 0), F.lit(None).cast("double")
    ).otherwise(1 - F.col("model_mae") / F.col("persistence_mae"))
    return base.join(mod, "horizon").select("horizon", "n", "persistence_mae", "model_mae", skill.alias("skill"))


def save_reload_check(split: DataFrame, model: PipelineModel, models_root: str) -> DataFrame:
    """Save the model under a new run id, load it back and compare both
    models' test forecasts: the largest absolute difference per horizon."""
    run_id = registry.new_run_id()
    registry.save_model(model, run_id, models_root)
    reloaded = registry.load_run_model(run_id, registry.model_uri(run_id), models_root)
    a = score_test(split, model)
    b = score_test(split, reloaded).select("id", *[F.col(c).alias(f"_b_{c}") for c in FORECAST_COLUMNS])
    joined = a.join(b, "id")
    diffs = horizon_pairs(joined, FORECAST_COLUMNS, [f"_b_{c}" for c in FORECAST_COLUMNS])
    return diffs.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("y") - F.col("p"))).alias("max_abs_diff")
    ).select(F.col("horizon").cast("int"), "n", "max_abs_diff")


def retrain_params(runs: DataFrame | None, base: ForecasterParams = ForecasterParams()) -> ForecasterParams:
    """Production settings, overridden by the best run's parameters where it
    has them."""
    if runs is None:
        return base
    try:
        best = best_run(runs).first()
    except NoRunsError:
        return base
    params = runs.filter(F.col("run_id") == best["run_id"]).select("params").first()
    return ForecasterParams.from_params(params["params"] if params else None, base)


def fit_and_log(
    split: DataFrame, params: ForecasterParams, runs_path: str, models_root: str, experiment: str = EXPERIMENT
) -> tuple[DataFrame, dict[str, float]]:
    """Fit on the training rows of ``split``, evaluate on its test rows, save
    the model and then append its run row.  Returns the run and its metrics;
    an empty training split raises and logs nothing."""
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    model = fit_on_split(split, params)
    metrics = {}
    for row in model_metrics(split, model).collect():
        h = row["horizon"]
        for kind in ("mae", "mse", "r2"):
            value = row[kind]
            metrics[f"{kind}_t_{h}"] = float("nan") if value is None else float(value)
    run_id = registry.new_run_id()
    registry.save_model(model, run_id, models_root)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = registry.run_row(
        split.sparkSession, run_id, experiment, "FINISHED", start, end,
        {"model_type": MODEL_TYPE, **params.as_params()}, metrics, registry.model_uri(run_id),
    )
    registry.append_run(run, runs_path)
    return run, metrics


def daily_retrain(
    store: DataFrame,
    runs: DataFrame | None,
    runs_path: str,
    models_root: str,
    base: ForecasterParams = ForecasterParams(),
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Refit the forecaster from scratch on the whole store, evaluate it on
    the held-out tail, save the model, then append its run row.

    There is no quality gate: the run-selection rule decides what serves.
    An empty training split raises and logs nothing.
    """
    run, _ = fit_and_log(split_frame(store), retrain_params(runs, base), runs_path, models_root, experiment)
    return run.select("run_id", "experiment", "status", "start_time", "params", "metrics", "model_path")


def retrain_on_history_and_live(
    store: DataFrame, runs_path: str, models_root: str, params: ForecasterParams = ForecasterParams()
) -> DataFrame:
    """Retrain on a store that holds backfilled history and streamed readings,
    log the run, and report per horizon how many rows came from each, the sizes
    of the split, and the new model's test error next to the current value's."""
    split = split_frame(store)
    _, metrics = fit_and_log(split, params, runs_path, models_root)
    model = split.sparkSession.createDataFrame(
        [(h, metrics[f"mae_t_{h}"]) for h in HORIZONS], "horizon int, model_mae double"
    )
    sizes = split.agg(
        F.count_if(~is_live(F.col("id"))).alias("n_history"), F.count_if(is_live(F.col("id"))).alias("n_live"),
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
    )
    base = persistence_metrics(split).select("horizon", F.col("mae").alias("persistence_mae"))
    # one row of sizes
    return base.join(model, "horizon").join(F.broadcast(sizes)).select(
        "horizon", "n_history", "n_live", "n_train", "n_test", "persistence_mae",
        F.when(~F.isnan("model_mae"), F.col("model_mae")).alias("model_mae"),
    )


def fold_edges(n: int, folds: int) -> list[tuple[int, int]]:
    """Last training rank and last test rank of each fold."""
    return [(k * n // (folds + 1), (k + 1) * n // (folds + 1)) for k in range(1, folds + 1)]


def rolling_backtest(store: DataFrame, folds: int = 4, params: ForecasterParams = ForecasterParams()) -> DataFrame:
    """Test the forecaster over ``folds`` successive periods, each time fitted
    on all earlier readings only; one row per fold and horizon.

    All folds are ranges of rank in one stored table.  Their forecasters are
    fitted at the same time, since each fit leaves most of a cluster idle.
    """
    ranked = split_frame(store).drop("split")
    edges = fold_edges(ranked.count(), folds)

    def one(fold: int) -> DataFrame:
        trained, tested = edges[fold]
        test = ranked.filter((F.col("rank") > trained) & (F.col("rank") <= tested))
        forecasts = [F.lit(None).cast("double")] * len(HORIZONS)
        if trained:
            model = forecaster.fit(ranked.filter(F.col("rank") <= trained), params)
            test = forecaster.score(model, test, ["date", "pm25", *TARGETS])
            forecasts = [F.get("forecast", k) for k in range(len(HORIZONS))]
        errors = F.inline(F.array(*(
            F.struct(F.lit(h).alias("horizon"), F.abs(F.col(target) - F.col("pm25")).alias("persistence"), F.abs(F.col(target) - forecast).alias("model"))
            for h, target, forecast in zip(HORIZONS, TARGETS, forecasts)
        )))
        found = test.select("date", errors).groupBy("horizon").agg(
            F.count(F.lit(1)).alias("n_test"), F.min("date").alias("test_from"), F.max("date").alias("test_to"),
            F.avg("persistence").alias("persistence_mae"), F.avg("model").alias("model_mae"),
        )
        horizons = store.sparkSession.createDataFrame([(fold + 1, h, trained) for h in HORIZONS], "fold int, horizon int, n_train long")
        return horizons.join(found, "horizon", "left").select(
            "fold", "horizon", "n_train", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"),
            "test_from", "test_to", "persistence_mae", "model_mae",
        )

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, range(folds)))
