"""Shard sizes, gapless places and uniformity of the shuffle."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from aerocast.llm import sharding


def test_hypergeometric_has_the_right_distribution():
    rng = np.random.default_rng(0)
    ours = [sharding.hypergeometric(rng, 30, 50, 20) for _ in range(20_000)]
    theirs = rng.hypergeometric(30, 50, 20, 20_000)
    assert np.abs(np.bincount(ours, minlength=21) - np.bincount(theirs, minlength=21)).max() < 350
    assert sharding.hypergeometric(rng, 0, 5, 3) == 0 and sharding.hypergeometric(rng, 5, 0, 3) == 3
    large = [sharding.hypergeometric(rng, 10**12, 3 * 10**12, 10**5) for _ in range(500)]
    assert abs(np.mean(large) - 25_000) < 50


def test_matrix_has_the_given_sums():
    rows = [0, 1, 100, 7, 12_345]
    matrix = np.array(sharding.communication_matrix(rows, 16))
    assert matrix.sum(axis=1).tolist() == rows
    assert matrix.min() >= 0 and np.ptp(matrix.sum(axis=0)) <= 1


@pytest.mark.parametrize("block_rows", [100_000, 50])
def test_exact_shards_without_gaps(spark, block_rows):
    rows = spark.range(5003).selectExpr("id", "'x' as shard", "map('a', id) as m").repartition(7)
    frame = sharding.shuffle_into_shards(rows, block_rows=block_rows)
    assert frame.columns == ["id", "m", "shard", "slot"]
    found = frame.collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert sorted(row.id for row in found) == list(range(5003))
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) and len(s) in (312, 313) for s in slots.values())
    again = sharding.shuffle_into_shards(rows.repartition(3), block_rows=block_rows).collect()
    assert {(r.id, r.shard, r.slot) for r in found} == {(r.id, r.shard, r.slot) for r in again}
    # neighbours are spread: first ids over all shards, and places don't follow ids
    assert max(Counter(r.shard for r in found if r.id < 800).values()) < 90
    order = np.corrcoef([r.id for r in found], [r.slot for r in found])[0, 1]
    assert abs(order) < 0.06


def test_odd_rows(odd_docs, no_docs):
    assert sharding.shuffle_into_shards(no_docs).count() == 0
    found = sharding.shuffle_into_shards(odd_docs).collect()
    assert len({(row.shard, row.slot) for row in found}) == odd_docs.count()
    assert Counter(row.text for row in found) == Counter(row.text for row in odd_docs.collect())
