"""Six-horizon boosted-tree forecaster on MLlib.

One ``GBTRegressor`` per horizon (squared error), all reading the same
assembled feature vector, combined into one ``PipelineModel``.  Training is
distributed by MLlib; the six fits are independent and are submitted as
concurrent Spark jobs so the cluster stays busy.

Learning rate: MLlib fits each tree to the negative gradient of squared
error, 2 (y - F), so its ``stepSize`` acts twice as strongly as the
learning rate of a second-order booster with unit hessian.  The
``learning_rate`` parameter is therefore passed to MLlib as
``stepSize = learning_rate / 2``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.models.trees import TreeTable
from aerocast.schemas import FEATURES, FORECAST_COLUMNS, HORIZONS, TARGETS
from aerocast.session import cut_lineage

VECTOR = "_features"

# Training rows in one partition (about 50 MB of vectors).  The number of
# partitions follows from the row count alone, since the candidate splits of
# the trees depend on it: the same rows give the same model on any cluster.
ROWS_PER_PARTITION = 200_000


class EmptyTrainingSetError(ValueError):
    """Raised when there is nothing to train on."""


@dataclass(frozen=True)
class ForecasterParams:
    """Boosting settings; the defaults are the production settings."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 32

    def as_params(self) -> dict[str, str]:
        return {k: str(v) for k, v in asdict(self).items()}

    @classmethod
    def from_params(cls, params: dict[str, str] | None, base: "ForecasterParams | None" = None) -> "ForecasterParams":
        """Settings from a run's parameter map; known keys (also the
        ``n_estimators`` spelling) override ``base``."""
        base = base or cls()
        params = params or {}
        aliases = {"n_estimators": "n_trees"}
        values = asdict(base)
        for key, raw in params.items():
            name = aliases.get(key, key)
            if name in values and raw is not None:
                kind = type(values[name])
                try:
                    values[name] = kind(float(raw)) if kind is int else kind(raw)
                except ValueError:
                    continue
        return cls(**values)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol=VECTOR, handleInvalid="error")


def _model_inputs(df: DataFrame) -> DataFrame:
    """The 13 inputs as doubles (the weekend flag as 0/1)."""
    return df.withColumns({c: F.col(c).cast("int").cast("double") if c == "is_weekend" else F.col(c).cast("double") for c in FEATURES})


def fit(train: DataFrame, params: ForecasterParams = ForecasterParams(),
        rows_per_partition: int = ROWS_PER_PARTITION) -> PipelineModel:
    """Fit one regressor per horizon on complete training rows (the 13
    features and targets ``pm25_t_1`` ... ``pm25_t_6``).  Rows are dealt out
    and sorted by their values, so their order doesn't matter."""
    values = [*FEATURES, *TARGETS]
    partitions = -(-train.count() // rows_per_partition) or 1
    ordered = _model_inputs(train).select(*values).repartition(partitions, *values).sortWithinPartitions(*values)
    # Stored, not cached: cached rows would tie all six fits to the executors
    # that hold them, where their short tasks wait for each other.
    assembled = cut_lineage(assembler().transform(ordered).select(VECTOR, *TARGETS))
    if assembled.isEmpty():
        raise EmptyTrainingSetError("the training split is empty: no complete rows to fit")

    def fit_one(h: int):
        gbt = GBTRegressor(
            featuresCol=VECTOR,
            labelCol=f"pm25_t_{h}",
            predictionCol=f"_pred_{h}",
            lossType="squared",
            maxIter=params.n_trees,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate / 2.0,
            maxBins=params.max_bins,
            seed=params.seed,
        )
        return gbt.fit(assembled)

    with ThreadPoolExecutor(max_workers=len(HORIZONS)) as pool:
        models = list(pool.map(fit_one, HORIZONS))
    return PipelineModel(stages=[assembler(), *models])


@lru_cache(maxsize=16)
def _tree_table(model: PipelineModel) -> TreeTable:
    return TreeTable.of(model.stages[1:])


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``forecast``, the array of six forecasts, for
    complete rows.  Each row is scored from its own features only."""
    trees = _tree_table(model)

    @F.pandas_udf("array<double>")
    def forecast(inputs: pd.DataFrame) -> pd.Series:
        values = inputs.to_numpy(dtype=float)
        if np.isnan(values).any():
            raise ValueError("a model input is missing or NaN")
        return pd.Series(list(trees.predict(values)))

    return _model_inputs(rows).select(*keep, forecast(F.struct(*FEATURES)).alias("forecast"))


def forecast_columns(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Spread the ``forecast`` array into pm25_t_5min ... pm25_t_30min."""
    return scored.select(*keep, *[F.get("forecast", i).alias(c) for i, c in enumerate(FORECAST_COLUMNS)])


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
