"""Jobs over the feature store: reports, the training table and its split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import predictions as P
from aerocast.operators import requests as RQ
from aerocast.operators import store as S
from aerocast.operators import training as TR
from aerocast.operators.skew import feature_skew
from aerocast.plans import live
from aerocast.plans import training as PT
from aerocast.session import read_table, work_dir
from aerocast.sources.versions import VersionedTable


def feature_store(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feature_store")


def feature_store_repair(spark: SparkSession, tables: str, target: VersionedTable | None = None) -> DataFrame:
    """Write the repaired feature store as the first version of a new table,
    with the rows that name no reading in quarantine beside it."""
    target = target or VersionedTable(f"{work_dir(spark, 'store-repair')}/feature_store")
    store = feature_store(spark, tables)
    target.replace(rows=S.repaired(store), quarantine=S.without_key(store))
    return target.read(spark)


def repair_again(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Repair a table's current version; what is in quarantine stays there."""
    store, quarantine = table.read(spark), table.read(spark, "quarantine")
    table.replace(rows=S.repaired(store), quarantine=quarantine.unionByName(S.without_key(store.drop("changed"))))
    return table.read(spark)


def rolling_backtest(spark: SparkSession, tables: str, folds: int = 4) -> DataFrame:
    """Forecast error over successive periods, trained on earlier readings."""
    return PT.rolling_backtest(feature_store(spark, tables), folds)


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Stored readings per station."""
    return S.row_count(feature_store(spark, tables))


def latest_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's newest stored reading time."""
    return S.latest_timestamp(feature_store(spark, tables))


def series_head(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """First readings of each station's series."""
    return S.series_head(feature_store(spark, tables), n)


def series_tail(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Last readings of each station's series, oldest first."""
    return S.series_tail(feature_store(spark, tables), n)


def feature_store_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The whole store with keys and the 13 model inputs."""
    return S.feature_scan(feature_store(spark, tables))


def feature_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows whose calendar fields or products disagree with their data."""
    return S.feature_audit(feature_store(spark, tables))


def pm25_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Per-station PM2.5 median, 90th and 99th percentile."""
    return S.pm25_quantiles(feature_store(spark, tables))


def daily_station_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily readings, slot coverage and PM2.5 range per station."""
    return S.daily_station_summary(feature_store(spark, tables))


def hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean PM2.5 per station and hour of day."""
    return S.hourly_profile(feature_store(spark, tables))


def request_pack(spark: SparkSession, tables: str) -> DataFrame:
    """One forecast-request document per station and day."""
    return RQ.pack_requests(feature_store(spark, tables))


def lead_targets(spark: SparkSession, tables: str) -> DataFrame:
    """PM2.5 one to six readings later at the same station."""
    return TR.lead_targets(feature_store(spark, tables))


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Stored readings unusable for training, and why."""
    return TR.drop_incomplete(feature_store(spark, tables))


def training_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Keys, 13 features and six targets of every complete row."""
    return TR.training_frame(feature_store(spark, tables))


def ordered_split(spark: SparkSession, tables: str) -> DataFrame:
    """First 80 percent in time order for training, the rest for testing."""
    return TR.ordered_split(TR.training_frame(feature_store(spark, tables))).select("id", "rank", "split")


def persistence_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Current-value forecast error on the test split per horizon."""
    return PT.persistence_metrics(TR.ordered_split(TR.training_frame(feature_store(spark, tables))))


def training_serving_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Difference between the forecaster's training rows and the live readings
    it scores, per feature."""
    split = TR.ordered_split(TR.training_frame(feature_store(spark, tables)))
    return feature_skew(split.filter("split = 'train'"), live.feature_rows(spark, tables))


def prediction_rows(spark: SparkSession, tables: str, clock: dt.datetime = P.DEFAULT_CLOCK) -> DataFrame:
    """Prediction-table rows shaped from training rows, with their own
    targets standing in for the forecast."""
    return P.stand_in_prediction_rows(TR.training_frame(feature_store(spark, tables)), clock)


# Reference SQL (DuckDB) for the store queries; each reads the tables as
# views named after them.
_DATED = "SELECT * FROM feature_store WHERE location_id IS NOT NULL AND date IS NOT NULL"
_FEATURE_LIST = "pm1, pm10, pm25, rh, temp, hour, day_of_week, month, is_weekend, temp_x_rh, pm1_x_pm10, pm1_x_pm25, pm10_x_pm25"
_FEATURE_MISSING = " OR ".join(
    [f"{c} IS NULL OR isnan(CAST({c} AS DOUBLE))" for c in _FEATURE_LIST.split(", ") if c != "is_weekend"]
    + ["is_weekend IS NULL"]
)
_TARGET_MISSING = " OR ".join(f"pm25_t_{h} IS NULL OR isnan(pm25_t_{h})" for h in range(1, 7))

ROW_COUNT_SQL = """
SELECT location_id, count(*) AS rows, count(date) AS dated_rows, count(DISTINCT date) AS distinct_dates,
       min(date) AS first_date, max(date) AS last_date
FROM feature_store GROUP BY location_id
"""

LATEST_TIMESTAMP_SQL = """
SELECT location_id, max(date) AS latest, CAST(date_trunc('day', max(date)) AS TIMESTAMP) AS latest_day
FROM feature_store WHERE location_id IS NOT NULL GROUP BY location_id
"""

SERIES_HEAD_SQL = f"""
SELECT location_id, CAST(position AS INTEGER) AS position, id, date, pm1, pm10, pm25, rh, temp
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date, id) AS position FROM ({_DATED}))
WHERE position <= 5
"""

SERIES_TAIL_SQL = f"""
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY date, id) AS INTEGER) AS position,
       id, date, pm1, pm10, pm25, rh, temp
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC, id DESC) AS from_end FROM ({_DATED}))
WHERE from_end <= 5
"""

FEATURE_STORE_SCAN_SQL = """
SELECT id, location_id, date, pm1, pm10, pm25, rh, temp, hour, day_of_week, month,
       CAST(is_weekend AS INTEGER) AS is_weekend, temp_x_rh, pm1_x_pm10, pm1_x_pm25, pm10_x_pm25
FROM feature_store
"""


def _product_ok_sql(stored: str, a: str, b: str) -> str:
    exp = f"({a} * {b})"
    got_miss = f"({stored} IS NULL OR isnan({stored}))"
    exp_miss = f"({exp} IS NULL OR isnan({exp}))"
    return (
        f"(CASE WHEN {got_miss} OR {exp_miss} THEN {got_miss} AND {exp_miss} "
        f"ELSE abs({stored} - {exp}) <= 1e-9 * greatest(abs({stored}), abs({exp})) END)"
    )


FEATURE_AUDIT_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN day_of_week = dayofweek(date) + 1 THEN 'sunday1'
                 WHEN day_of_week = isodow(date) - 1 THEN 'monday0' END AS weekday_convention
  FROM feature_store)
SELECT id, weekday_convention,
       coalesce(date IS NOT NULL AND hour = hour(date) AND month = month(date)
                AND weekday_convention IS NOT NULL AND is_weekend = (dayofweek(date) IN (0, 6)), false) AS calendar_ok,
       {" AND ".join(_product_ok_sql(n, x, y) for n, x, y in [("temp_x_rh", "temp", "rh"), ("pm1_x_pm10", "pm1", "pm10"), ("pm1_x_pm25", "pm1", "pm25"), ("pm10_x_pm25", "pm10", "pm25")])} AS products_ok
FROM a
"""

LEAD_TARGETS_SQL = f"""
SELECT id, location_id, date, pm25,
       {", ".join(f"lead(pm25, {h}) OVER w AS pm25_t_{h}" for h in range(1, 7))}
FROM ({_DATED})
WINDOW w AS (PARTITION BY location_id ORDER BY date, id)
"""

_USABILITY = f"""
SELECT *, CASE WHEN {_FEATURE_MISSING} THEN 'feature' WHEN {_TARGET_MISSING} THEN 'target' END AS reason
FROM (SELECT f.id, f.location_id, f.date, {", ".join("f." + c for c in _FEATURE_LIST.split(", "))},
             {", ".join(f"t.pm25_t_{h}" for h in range(1, 7))}
      FROM feature_store f JOIN ({LEAD_TARGETS_SQL}) t USING (id))
"""

DROP_INCOMPLETE_SQL = f"""
SELECT id, location_id, reason FROM ({_USABILITY}) WHERE reason IS NOT NULL
"""

TRAINING_FRAME_SQL = f"""
SELECT id, location_id, date, pm1, pm10, pm25, rh, temp, hour, day_of_week, month,
       CAST(is_weekend AS INTEGER) AS is_weekend, temp_x_rh, pm1_x_pm10, pm1_x_pm25, pm10_x_pm25,
       {", ".join(f"pm25_t_{h}" for h in range(1, 7))}
FROM ({_USABILITY}) WHERE reason IS NULL
"""

_SPLIT = f"""
SELECT *, CASE WHEN rank * 5 <= n * 4 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY date, id) AS rank, count(*) OVER () AS n FROM ({TRAINING_FRAME_SQL}))
"""

ORDERED_SPLIT_SQL = f"SELECT id, rank, split FROM ({_SPLIT})"


def metrics_sql(pairs: str) -> str:
    """Per-horizon n, MAE, MSE and R² of a (horizon, y, p) relation."""
    return f"""
WITH agg AS (
  SELECT horizon, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
         sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst
  FROM ({pairs}) GROUP BY horizon)
SELECT CAST(h.horizon AS INTEGER) AS horizon, CAST(coalesce(agg.n, 0) AS BIGINT) AS n, mae, mse,
       CASE WHEN coalesce(agg.n, 0) < 2 THEN NULL
            WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM (SELECT unnest(range(1, 7)) AS horizon) h LEFT JOIN agg USING (horizon)
"""


PERSISTENCE_METRICS_SQL = metrics_sql(
    " UNION ALL ".join(
        f"SELECT {h} AS horizon, pm25_t_{h} AS y, pm25 AS p FROM ({_SPLIT}) WHERE split = 'test'" for h in range(1, 7)
    )
)

PREDICTION_ROWS_SQL = f"""
SELECT id, location_id, date, TIMESTAMP '2024-06-01 00:00:00' AS predicted_at,
       {", ".join(f"pm25_t_{h} AS pm25_t_{5 * h}min" for h in range(1, 7))}
FROM ({TRAINING_FRAME_SQL})
"""

DAILY_STATION_SUMMARY_SQL = f"""
SELECT location_id, CAST(CAST(date AS DATE) AS TIMESTAMP) AS day, count(*) AS readings,
       count(DISTINCT hour(date) * 12 + minute(date) // 5) AS slots_covered,
       count(DISTINCT hour(date) * 12 + minute(date) // 5) / 288.0 AS coverage,
       avg(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25)) AS pm25_mean,
       min(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25)) AS pm25_min,
       max(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25)) AS pm25_max
FROM ({_DATED}) GROUP BY location_id, CAST(CAST(date AS DATE) AS TIMESTAMP)
"""

HOURLY_PROFILE_SQL = f"""
SELECT location_id, CAST(hour(date) AS INTEGER) AS hour_of_day, count(*) AS n, avg(pm25) AS pm25_mean
FROM ({_DATED}) WHERE pm25 IS NOT NULL AND NOT isnan(pm25)
GROUP BY location_id, hour(date)
"""
