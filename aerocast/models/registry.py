"""Training runs and their models.

The run table is a Parquet table with one row per run: run_id, experiment,
status, start_time, end_time, params (map of text), metrics (map of
doubles) and model_path.  A model is saved under ``<models_root>/<run_id>/
model`` before its run row is appended, so a reader never sees a run whose
model is missing.  ``runs:/<run_id>/model`` paths resolve against the same
root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerocast.models import forecaster
from aerocast.operators.runs import best_run

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_path", T.StringType()),
])


class ModelUnavailableError(RuntimeError):
    """Raised when a run's model cannot be loaded."""


def new_run_id() -> str:
    return uuid.uuid4().hex


def model_uri(run_id: str) -> str:
    return f"runs:/{run_id}/model"


def resolve(model_path: str | None, models_root: str) -> str | None:
    """Storage path of a run's model."""
    if model_path is None:
        return None
    if model_path.startswith("runs:/"):
        return f"{models_root.rstrip('/')}/{model_path[len('runs:/'):]}"
    return model_path


def save_model(model: PipelineModel, run_id: str, models_root: str) -> str:
    return forecaster.save(model, resolve(model_uri(run_id), models_root))


def load_run_model(run_id: str, model_path: str | None, models_root: str) -> PipelineModel:
    """Load the model of one run, or fail with a clear error; never returns
    an unfitted model."""
    path = resolve(model_path, models_root)
    if path is None:
        raise ModelUnavailableError(f"run {run_id} has no model")
    try:
        return forecaster.load(path)
    except Exception as exc:
        raise ModelUnavailableError(f"the model of run {run_id} cannot be loaded from {path}: {exc}") from exc


def load_best_model(runs: DataFrame, models_root: str, prefix: str = "mae_t_") -> tuple[str, PipelineModel]:
    """The best run's id and model."""
    row = best_run(runs, prefix).first()
    return row["run_id"], load_run_model(row["run_id"], row["model_path"], models_root)


def load_pinned_model(runs: DataFrame, run_id: str, models_root: str) -> PipelineModel:
    """The model of a named run; an unknown run id is a clear error."""
    rows = runs.filter(runs["run_id"] == run_id).select("run_id", "model_path").take(1)
    if not rows:
        raise ModelUnavailableError(f"no run with id {run_id}")
    return load_run_model(run_id, rows[0]["model_path"], models_root)


def run_row(
    spark: SparkSession,
    run_id: str,
    experiment: str,
    status: str,
    start_time: dt.datetime,
    end_time: dt.datetime | None,
    params: dict[str, str],
    metrics: dict[str, float],
    model_path: str | None,
) -> DataFrame:
    """One run as a one-row DataFrame in the run-table layout."""
    return spark.createDataFrame(
        [(run_id, experiment, status, start_time, end_time, params, metrics, model_path)], RUN_SCHEMA
    )


def append_run(run: DataFrame, runs_path: str) -> None:
    """Append run rows to the run table at ``runs_path``."""
    run.write.mode("append").parquet(runs_path)
