"""Looking back over the 24 hours before each row of a station.

Rows are handled by station and day.  What a day's rows look back on lies in
that day or the one before, so each past value goes to two groups, and no group
holds more than two days of one station.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def look_back(rows: DataFrame, past: DataFrame, time: str, summary: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``summary`` to the ``rows`` (with ``location_id`` and ``date``) of
    each station and day, and to its ``past`` values (with ``location_id`` and
    the time column ``time``) of that day and the day before."""
    day = F.to_date("date")
    known = F.to_date(time)
    own = rows.select("location_id", day.alias("_day"), F.struct(*rows.columns).alias("_row"))
    seen = past.filter(F.col(time).isNotNull()).select(
        "location_id", F.explode(F.array(known, F.date_add(known, 1))).alias("_day"),
        F.struct(*past.columns).alias("_past"),
    )

    def one_day(group: pa.Table) -> pa.Table:
        parts = []
        for name in ("_row", "_past"):
            column = group[name].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            parts.append(pa.Table.from_batches([pa.RecordBatch.from_struct_array(column.drop_null())]))
        return summary(*parts)

    together = own.unionByName(seen, allowMissingColumns=True)
    return together.groupBy("location_id", "_day").applyInArrow(one_day, schema)


def micros(times: pa.ChunkedArray) -> np.ndarray:
    """Timestamps as microseconds; a missing one lies before all others."""
    return times.cast(pa.timestamp("us")).cast(pa.int64()).fill_null(-(1 << 62)).to_numpy()


def preceding_day(dates: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each date the first and the end place in the sorted ``times`` of
    those before it by at most 24 hours."""
    return np.searchsorted(times, dates - DAY_MICROS, "left"), np.searchsorted(times, dates, "left")
