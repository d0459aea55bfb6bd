"""History jobs: audit, features, CSV round trip, grid extension and the
bootstrap that backfills the feature store."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import history as H
from aerocast.operators import messages as M
from aerocast.operators.ordering import global_rank, time_bucket
from aerocast.plans.live import validated
from aerocast.schemas import FEATURES, MEASURES
from aerocast.session import read_table, work_dir
from aerocast.sources import files


def history_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "history_rows")


def baseline(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "baseline_readings")


def null_count(spark: SparkSession, tables: str) -> DataFrame:
    """Missing cells per column of the history export, and in total."""
    return H.null_count(history_rows(spark, tables))


def history_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features of every history line, history weekday convention."""
    return H.history_features(history_rows(spark, tables))


def history_live_union(spark: SparkSession, tables: str) -> DataFrame:
    """History and live feature rows as one training population."""
    live = M.feature_rows(validated(spark, tables))
    return H.history_live_union(H.history_features(history_rows(spark, tables)), live)


def history_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the history export as header CSV and read it back."""
    path = work_dir(spark, "history-csv")
    files.write_history_csv(history_rows(spark, tables), path)
    return files.read_history_csv(spark, path)


def last_observation(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's most recent baseline observation."""
    return H.last_observation(baseline(spark, tables))


def extend_days(spark: SparkSession, tables: str, end_day: dt.date = H.DEFAULT_END_DAY) -> DataFrame:
    """The days each station's history must cover up to ``end_day``."""
    return H.extend_days(baseline(spark, tables), end_day)


def history_grid(spark: SparkSession, tables: str, end_day: dt.date = H.DEFAULT_END_DAY, seed: int = 42) -> DataFrame:
    """Last observations carried onto a jittered five-minute grid."""
    return H.history_grid(baseline(spark, tables), end_day, seed)


def bootstrap(
    baseline_rows: DataFrame,
    current_store: DataFrame,
    csv_path: str,
    store_path: str,
    end_day: dt.date = H.DEFAULT_END_DAY,
    seed: int = 42,
) -> DataFrame:
    """Grid, CSV round trip, history features and new ids above the store's
    maximum, appended to the store at ``store_path`` as one new load folder
    written by a single job, so its files are committed together or not at
    all.  Returns the appended rows as read back from the store."""
    spark = baseline_rows.sparkSession
    files.write_history_csv(H.history_export(H.history_grid(baseline_rows, end_day, seed)), csv_path)
    feats = H.history_features(files.read_history_csv(spark, csv_path))
    start = current_store.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    keyed = feats.filter(F.col("location_id").isNotNull() & F.col("date").isNotNull())
    ranked = global_rank(keyed, ["location_id", "date"], F.struct("location_id", time_bucket(F.col("date"), 86400)), rank_col="_rank")
    rows = ranked.select(
        (F.lit(start) + F.col("_rank")).cast("long").alias("id"),
        "location_id",
        "date",
        *MEASURES,
        "hour",
        "day_of_week",
        "month",
        (F.col("is_weekend") == 1).alias("is_weekend"),
        *[c for c in FEATURES[-4:]],
    )
    stored = rows.withColumn("created_at", F.current_timestamp().cast("timestamp_ntz"))
    load = f"{store_path.rstrip('/')}/load_id={uuid.uuid4().hex}"
    stored.write.mode("errorifexists").parquet(load)
    return spark.read.parquet(load).drop("created_at")


def history_bootstrap(spark: SparkSession, tables: str, end_day: dt.date = H.DEFAULT_END_DAY, seed: int = 42) -> DataFrame:
    """Build history from the baseline readings and backfill it into a
    feature store table in a new working folder."""
    root = work_dir(spark, "history-bootstrap")
    return bootstrap(
        baseline(spark, tables),
        read_table(spark, tables, "feature_store"),
        f"{root}/history_csv",
        f"{root}/feature_store",
        end_day,
        seed,
    )


# Reference SQL (DuckDB) for the history queries.
_HISTORY_DATE = r"""
CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
       OR regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$')
     THEN try_strptime(substr(date, 1, 10) || ' ' || substr(date, 12, 8), '%Y-%m-%d %H:%M:%S')
          - CASE WHEN right(date, 1) = 'Z' THEN INTERVAL 0 MINUTE
                 ELSE (CASE WHEN substr(date, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(date, 21, 2) AS INTEGER) * 60 + CAST(substr(date, 24, 2) AS INTEGER)) * INTERVAL 1 MINUTE
            END
END
"""

NULL_COUNT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL{'' if c in ('location_id', 'date') else f' OR isnan({c})'}) AS BIGINT) AS missing FROM history_rows"
        for c in ["location_id", "date", "pm1", "pm10", "pm25", "rh", "temp"]
    ]
    + [
        "SELECT '*' AS column_name, CAST(count(*) FILTER (WHERE location_id IS NULL) + count(*) FILTER (WHERE date IS NULL)"
        + "".join(f" + count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" for c in ["pm1", "pm10", "pm25", "rh", "temp"])
        + " AS BIGINT) AS missing FROM history_rows"
    ]
)

HISTORY_FEATURES_SQL = f"""
SELECT location_id, d AS date, pm1, pm10, pm25, rh, temp,
       CAST(hour(d) AS INTEGER) AS hour, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(month(d) AS INTEGER) AS month,
       CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       temp * rh AS temp_x_rh, pm1 * pm10 AS pm1_x_pm10, pm1 * pm25 AS pm1_x_pm25, pm10 * pm25 AS pm10_x_pm25
FROM (SELECT *, {_HISTORY_DATE} AS d FROM history_rows)
"""

HISTORY_CSV_ROUNDTRIP_SQL = "SELECT location_id, date, pm1, pm10, pm25, rh, temp FROM history_rows"

LAST_OBSERVATION_SQL = """
SELECT location_id, date, pm1, pm10, pm25, rh, temp
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC, pm1 DESC NULLS LAST,
             pm10 DESC NULLS LAST, pm25 DESC NULLS LAST, rh DESC NULLS LAST, temp DESC NULLS LAST) AS rn
      FROM baseline_readings)
WHERE rn = 1
"""

EXTEND_DAYS_SQL = f"""
SELECT location_id, CAST(d AS TIMESTAMP) AS day
FROM ({LAST_OBSERVATION_SQL}) l,
     LATERAL unnest(generate_series(CAST(CAST(l.date AS DATE) AS TIMESTAMP), TIMESTAMP '2024-01-07 00:00:00', INTERVAL 1 DAY)) AS g(d)
WHERE CAST(l.date AS DATE) <= DATE '2024-01-07'
"""
