"""Targets, balance and repeatability of the source mix."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from aerocast.llm import mixing
from aerocast.llm.queries import source_mix
from tests.conftest import tables


def test_targets_share_the_excess_again():
    assert mixing.targets([10, 80, 10], [5, 2, 1]) == [30, 140 / 3, 70 / 3]
    wanted = mixing.targets([1, 1000, 50, 0], [5, 2, 1, 5])
    assert wanted[0] == 3 and wanted[3] == 0 and abs(sum(wanted) - 1051) < 1e-9
    assert all(w <= 3 * s for w, s in zip(wanted, [1, 1000, 50, 0]))
    assert mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    size = np.r_[rng.integers(0, 5000, 2000), np.full(50, 7)]
    chance = np.full(len(size), 0.37)
    moved = mixing.flight(size, chance, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert abs(moved.sum() - chance.sum()) < 1e-6
    assert abs(moved @ size - chance @ size) < 1e-2


def test_draw_keeps_each_documents_chance():
    size, chance = np.array([5, 1, 9, 3, 3, 20, 7]), np.full(7, 0.4)
    taken = np.zeros(7)
    for seed in range(4000):
        rng = np.random.default_rng(seed)
        taken += mixing.land(mixing.flight(size, chance, rng), rng)
    assert np.abs(taken / 4000 - 0.4).max() < 0.04


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    folder = tables("sf0.1")
    rows = source_mix(spark, folder).collect()
    taken, wanted = defaultdict(int), {}
    for row in rows:
        key = (row.source_size, row.target)
        taken[key] += row.taken
        wanted[key] = row.target
        assert row.taken <= 3 * row.size
    assert len(wanted) == 20
    for key, target in wanted.items():
        assert abs(taken[key] - target) < 0.02 * target
    assert Counter(map(tuple, rows)) == Counter(map(tuple, source_mix(spark, folder).collect()))


def test_many_small_blocks_meet_again(spark):
    units = spark.range(3000).selectExpr("'s' source", "xxhash64(id) key", "1 + id % 97 size", "3000L source_docs", "1.3D ratio")
    rows = mixing.times_taken(units, block_rows=12).join(units, "key").collect()
    assert len(rows) == 3000 and {row.times for row in rows} == {1, 2}
    assert abs(sum(row.times for row in rows) - 3900) <= 1
    assert abs(sum(row.times * row["size"] for row in rows) - 1.3 * sum(row["size"] for row in rows)) < 200


def test_odd_rows(odd_docs, no_docs):
    plan = mixing.plan_mix(odd_docs).collect()
    assert len(plan) == odd_docs.count()
    assert mixing.plan_mix(no_docs).count() == 0
    clashing = odd_docs.withColumnsRenamed({"lang": "key", "n_chars": "times"})
    mixed = mixing.mix(clashing)
    assert mixed.columns == clashing.columns
    assert mixed.count() == sum(row.times for row in plan)
