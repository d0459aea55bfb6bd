"""Fingerprints and near-copy groups against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerocast.llm import simhash
from aerocast.llm.components import connected_components
from tests.conftest import tables
from aerocast.session import read_table


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_stored_table_equals_brute_force(spark):
    docs = read_table(spark, tables("sf0.001"), "documents")
    marks = {row.doc_id: plain_fingerprint(row.text) for row in docs.collect()}
    ids = sorted(marks)
    linked = [(a, b) for a in ids for b in ids if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    groups = plain_components(ids, linked)
    found = simhash.near_groups(docs).collect()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found} == {(i, marks[i], groups[i]) for i in ids}
    assert simhash.drop_near_copies(docs).count() == len(set(groups.values()))


@pytest.mark.parametrize("small_cell", [2, 32])
def test_links_connect_all_pairs_within_three_bits(spark, small_cell, monkeypatch):
    """A dense cloud around one fingerprint, a chain and random values."""
    rng = np.random.default_rng(5)
    flips = lambda: sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))
    values = {0, 2**64 - 1, 2**63} | {0x0123456789ABCDEF ^ flips() for _ in range(300)}
    values |= {(1 << 3 * k) - 1 for k in range(22)} | {int(x) for x in rng.integers(0, 2**63, 200)}
    values = np.array(sorted(values), np.uint64)
    want = plain_components(values.tolist(), [
        (int(a), int(b)) for k, a in enumerate(values)
        for b in values[k + 1:][np.bitwise_count(values[k + 1:] ^ a) <= 3]
    ])
    monkeypatch.setattr(simhash, "_SMALL_CELL", small_cell)
    cells = np.concatenate([(simhash.embed(values) & m) ^ np.uint64(k * 7919) for k, m in enumerate(simhash._cell_masks(3, 6))])
    order = np.argsort(cells, kind="stable")
    links = [(int(x), int(y)) for a, b in simhash._cell_links(cells[order], np.tile(values, 20)[order], 3) for x, y in zip(a, b)]
    assert plain_components(values.tolist(), links) == want
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long").repartition(5)
    roots = {r.u: r.root for r in connected_components(simhash.near_links(frame)).collect()}
    groups = {}
    for v, signed in zip(values.tolist(), values.view(np.int64).tolist()):
        groups.setdefault(roots.get(signed, signed), set()).add(v)
    expected = {}
    for v, g in want.items():
        expected.setdefault(g, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_odd_rows(odd_docs, no_docs):
    found = simhash.near_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    blank = [row for row in found if row.fingerprint == 0]
    assert len(blank) == 3 and {row.component_id for row in blank} == {1}
    assert simhash.near_groups(no_docs).count() == 0
    clashing = odd_docs.withColumnsRenamed({"lang": "fingerprint", "source": "component_id"})
    kept = simhash.drop_near_copies(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == len({row.component_id for row in simhash.near_groups(odd_docs.withColumn("doc_id", F.xxhash64("text"))).collect()})


def test_one_row_of_each_group_stays(spark):
    """Also where rows share an id or have none."""
    rows = [(1, "one text of some words"), (2, "one text of some words"), (2, "quite another thing to read"),
            (3, "the same id and text"), (3, "the same id and text"), (None, "no id at all here"), (None, "no id at all here")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[2], rows[3], rows[5]}, key=str)


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links).collect()
    assert len(found) == 300 and {row.root for row in found} == {0}
