"""The training table: forward targets, incomplete rows and the ordered split.

Targets are rows ahead, not minutes ahead: a station's readings are ordered
by (date, id), gaps and repeated readings included, and the k-th following
reading's PM2.5 is the k-step target.  Targets never cross stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.features import all_present, is_missing
from aerocast.operators.ordering import following_values, global_rank, time_bucket
from aerocast.schemas import FEATURES, HORIZONS, TARGETS

# Width of the time slices that ordered work is split into: per-station
# work by the day, work across all stations by the minute.
STATION_BUCKET_SECONDS = 86400
GLOBAL_BUCKET_SECONDS = 60

TRAIN_FRACTION_NUM, TRAIN_FRACTION_DEN = 4, 5


def _with_targets(store: DataFrame, horizon: int, columns: list) -> DataFrame:
    """Keys, ``columns`` and targets of every stored row with a station and a date."""
    rows = store.filter(F.col("location_id").isNotNull() & F.col("date").isNotNull()).select(
        "id", "location_id", "date", *columns
    )
    return following_values(
        rows,
        ["location_id"],
        ["date", "id"],
        time_bucket(F.col("date"), STATION_BUCKET_SECONDS),
        "pm25",
        horizon,
        "pm25_t_{}",
    )


def lead_targets(store: DataFrame, horizon: int = len(HORIZONS)) -> DataFrame:
    """PM2.5 one to ``horizon`` readings later at the same station, for every
    stored row with a station and a date."""
    return _with_targets(store, horizon, ["pm25"])


def usability(store: DataFrame) -> DataFrame:
    """Every dated, named row with its features, targets and ``reason``:
    'feature' when a model input is null or NaN, else 'target' when a target
    is, else null (usable for training)."""
    features = [F.col(c).cast("int").alias(c) if c == "is_weekend" else F.col(c) for c in FEATURES]
    rows = _with_targets(store, len(HORIZONS), features)
    feature_bad = ~all_present(FEATURES)
    target_bad = ~all_present(TARGETS)
    reason = F.when(feature_bad, F.lit("feature")).when(target_bad, F.lit("target"))
    return rows.withColumn("reason", reason)


def drop_incomplete(store: DataFrame) -> DataFrame:
    """Stored readings that cannot be used for training, and why.  Every
    station's last six rows are among them, and a null PM2.5 also drops the
    six rows before it."""
    return usability(store).filter(F.col("reason").isNotNull()).select("id", "location_id", "reason")


def training_frame(store: DataFrame) -> DataFrame:
    """Keys, the 13 features in model order (weekend as 0/1) and the six
    targets, complete rows only."""
    return usability(store).filter(F.col("reason").isNull()).select(
        "id", "location_id", "date", *FEATURES, *TARGETS
    )


def ordered_split(frame: DataFrame) -> DataFrame:
    """Label the first floor(0.8 n) rows in (date, id) order 'train' and the
    rest 'test', across stations, unshuffled.

    The exact global rank comes from row counts, summed up by day and by
    minute within each day, and a ``row_number`` inside each minute, so no
    task sorts the whole table.  No gap is left between the parts, so the last
    training rows take their targets from the test period.
    """
    day, minute = (time_bucket(F.col("date"), width) for width in (STATION_BUCKET_SECONDS, GLOBAL_BUCKET_SECONDS))
    ranked = global_rank(frame, ["date", "id"], [day, minute], total_col="_total")
    train = F.col("rank") * TRAIN_FRACTION_DEN <= F.col("_total") * TRAIN_FRACTION_NUM
    return ranked.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop("_total")


def missing_count(c: str):
    return F.count_if(is_missing(F.col(c)))
