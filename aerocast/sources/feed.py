"""Polling the station feed.

The poll list is a DataFrame of stations; each executor task fetches the
current document of its share of the stations (``mapInPandas``), so a
round of polls is spread over the cluster and no station list passes
through the driver.  The result has the layout of the poll-results table:
(poll_id, station_key, polled_at, http_status, body).  A time-out or a
refused connection gives a null status and body; an error page keeps its
status and text.  The URL (which may carry an API token) is never stored.
A poll round reads the clock and the network, so land it once (write it)
before deriving anything from it.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLL_SCHEMA = "station_key string, polled_at timestamp_ntz, http_status int, body string"


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one GET; (None, None) when nothing came back."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None)
            return (200 if status is None else int(status)), body
    except urllib.error.HTTPError as err:
        text = err.read().decode("utf-8", errors="replace") if err.fp else None
        return int(err.code), text
    except (urllib.error.URLError, OSError, ValueError):
        return None, None


def _poller(url_template: str, timeout: float):
    def poll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch["feed_key"]:
                polled = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = fetch(url_template.format(feed_key=key), timeout)
                rows.append((key, polled, status, body))
            yield pd.DataFrame(rows, columns=["station_key", "polled_at", "http_status", "body"]).astype(
                {"http_status": "Int32"}
            )
    return poll


def poll_stations(stations: DataFrame, url_template: str, timeout: float = 30.0, tasks: int | None = None) -> DataFrame:
    """One poll of every active station: ``url_template`` is formatted with
    ``feed_key``.  ``tasks`` sets how many parallel fetch tasks share the
    list (default: the session's shuffle partitions)."""
    spark = stations.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    active = stations.filter(F.col("active")).select("feed_key").repartition(n)
    polled = active.mapInPandas(_poller(url_template, timeout), POLL_SCHEMA)
    return polled.select(
        F.xxhash64("station_key", "polled_at").alias("poll_id"), "station_key", "polled_at", "http_status", "body"
    )
