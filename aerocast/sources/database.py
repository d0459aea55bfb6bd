"""Database tables over JDBC.

The feature store may live in a relational database.  Reading it splits
the id range into ``partitions`` ranges read in parallel by the executors;
writing appends with batched inserts, one transaction per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.schemas import FEATURES


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest id of the table, read by the database itself."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_feature_store(
    spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 64
) -> DataFrame:
    """The whole feature store, read in ``partitions`` parallel id ranges,
    with keys and the 13 model inputs (weekend flag as 0/1)."""
    props = {"preferTimestampNTZ": "true", **properties}
    bounds = id_bounds(spark, url, table, props)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url, table, column="id", lowerBound=lo, upperBound=hi + 1,
            numPartitions=max(1, min(partitions, hi - lo + 1)), properties=props,
        )
    cols = [F.col(c).cast("int").alias(c) if c == "is_weekend" else F.col(c) for c in FEATURES]
    return df.select("id", "location_id", "date", *cols)


def append(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Append rows with batched inserts; each task commits its own rows."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)
