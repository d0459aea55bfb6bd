"""Alerts on unusual PM2.5 readings, kept current while readings stream in.

A reading can only change the alerts of its own day and the next.  Each
micro-batch adds its readings to a table kept by day, then works out the alerts
of the days it touched anew and replaces them.  So a late reading adds or
withdraws alerts as if it had come in time, and a batch that runs again leaves
the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import messages as M
from aerocast.operators.anomalies import ALERT_SCHEMA, FACTOR, alerts, latest_readings
from aerocast.functions.features import is_missing
from aerocast.schemas import TOPIC_KEY
from aerocast.session import size_by_data


def _replace_parts(rows: DataFrame, path: str, *parts: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


class AlertJob:
    """The per-batch work of the alert stream, with its tables under ``root``."""

    def __init__(self, root: str, factor: float = FACTOR):
        self.readings_path = f"{root}/readings"
        self.alerts_path = f"{root}/alerts"
        self.factor = factor

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        size_by_data(batch)
        checked = M.validate(M.parse_messages(M.decode_messages(batch), keep=TOPIC_KEY))
        usable = M.feature_rows(checked).filter(~is_missing(F.col("pm25")))
        rows = usable.select(
            "location_id", "date", "pm25", *TOPIC_KEY, F.to_date("date").alias("day"), F.lit(batch_id).alias("batch_id")
        ).persist()
        try:
            touched = rows.select(F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct()
            days = [row.day for row in touched.collect()]  # calendar days of one batch
            if not days:
                return
            _replace_parts(rows.repartition("day"), self.readings_path, "day", "batch_id")
        finally:
            rows.unpersist()
        self.check(batch.sparkSession, days)

    def check(self, spark: SparkSession, days: list) -> None:
        """Replace the alerts of the given days."""
        wanted = spark.createDataFrame([(day,) for day in days], "day date")
        needed = wanted.select(F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
        stored = spark.read.parquet(self.readings_path).join(F.broadcast(needed), "day")
        past = latest_readings(stored)
        judged = past.withColumn("day", F.to_date("date")).join(F.broadcast(wanted), "day").select("location_id", "date", "pm25")
        found = alerts(judged, past, self.factor).withColumn("day", F.to_date("date"))
        # a row without a station for each day, so that a day left without alerts is replaced too
        _replace_parts(found.unionByName(wanted, allowMissingColumns=True).repartition("day"), self.alerts_path, "day")

    def current(self, spark: SparkSession) -> DataFrame:
        """The alert table as it stands."""
        try:
            table = spark.read.parquet(self.alerts_path)
        except AnalysisException:  # no reading has come yet
            return spark.createDataFrame([], ALERT_SCHEMA)
        return table.filter("location_id is not null").drop("day")


def run_alert_stream(source: DataFrame, job: AlertJob, checkpoint: str, trigger: dict | None = None):
    """Start the alert stream over ``source`` (landed-topic layout).  By default
    it takes what is there and stops."""
    writer = source.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
