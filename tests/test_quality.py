"""Live quality reports against brute-force pandas versions over the odd
tables' feature rows."""

from __future__ import annotations

import math

import pandas as pd

from aerocast.operators import messages as M
from aerocast.operators import quality as Q
from aerocast.schemas import TOPIC_KEY
from tests.conftest import tables


def _features(spark):
    landed = spark.read.parquet(f"{tables('odd')}/reading_messages.parquet")
    keep = [*TOPIC_KEY, "broker_time"]
    return M.feature_rows(M.validate(M.parse_messages(M.decode_messages(landed), keep=keep)), keep=keep)


def test_reading_gaps(spark):
    feats = _features(spark)
    got = Q.reading_gaps(feats).toPandas().sort_values(["location_id", "gap_start"]).reset_index(drop=True)
    pdf = feats.select("location_id", "date").toPandas().drop_duplicates()
    rows = []
    for loc, g in pdf.groupby("location_id"):
        d = g["date"].sort_values().tolist()
        for a, b in zip(d, d[1:]):
            s = int((b - a).total_seconds())
            if s > 450:
                rows.append((loc, a, b, s, math.floor(s / 300 + 0.5) - 1))
    want = pd.DataFrame(rows, columns=["location_id", "gap_start", "gap_end", "seconds", "missing_slots"])
    want = want.sort_values(["location_id", "gap_start"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got[["location_id", "seconds", "missing_slots"]].values == want[["location_id", "seconds", "missing_slots"]].values).all()


def test_duplicates_and_late(spark):
    feats = _features(spark)
    pdf = feats.toPandas()
    dup = Q.duplicate_readings(feats).toPandas()
    sizes = pdf.groupby(["location_id", "date"]).size()
    assert len(dup) == int((sizes >= 2).sum())
    assert dup["n"].sum() == sizes[sizes >= 2].sum()

    late = Q.late_messages(feats).toPandas()
    pdf = pdf.sort_values(["broker_time", "kafka_partition", "kafka_offset"])
    expected = {}
    for loc, g in pdf.groupby("location_id"):
        newest = None
        for r in g.itertuples():
            if newest is not None and newest > r.date:
                expected[(r.kafka_partition, r.kafka_offset)] = newest
            newest = r.date if newest is None else max(newest, r.date)
    got = {(r.kafka_partition, r.kafka_offset): r.newest_before for r in late.itertuples()}
    assert got == expected
