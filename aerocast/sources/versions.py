"""Tables that are replaced as a whole, in one step.

Each version lies in a folder of its own.  Readers follow a small log of
versions, and a new version counts from the moment its one log row is there, so
a job that dies while it writes leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table of named parts under ``path``, such as rows and quarantine."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _latest(self, spark: SparkSession):
        try:
            log = spark.read.schema("version long, folder string").parquet(f"{self.path}/log")
        except AnalysisException:  # no version yet
            return None
        return log.orderBy(F.desc("version"), "folder").first()

    def read(self, spark: SparkSession, part: str = "rows") -> DataFrame:
        """The part as of now; a frame read before a replacement stays valid."""
        latest = self._latest(spark)
        if latest is None:
            raise FileNotFoundError(f"{self.path} has no version yet")
        return spark.read.parquet(f"{self.path}/{latest['folder']}/{part}")

    def replace(self, **parts: DataFrame) -> int:
        """Write all parts, then switch to them; returns the new version."""
        spark = next(iter(parts.values())).sparkSession
        latest = self._latest(spark)
        version = 1 if latest is None else latest["version"] + 1
        folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
        for name, rows in parts.items():
            rows.write.parquet(f"{self.path}/{folder}/{name}")
        entry = spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1)
        entry.write.mode("append").parquet(f"{self.path}/log")
        return version
