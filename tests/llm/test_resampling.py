"""Importance resampling against the same sums in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from zlib import crc32

import pytest

from aerocast.llm.queries import drawn_documents
from aerocast.llm.resampling import Features, resample
from aerocast.session import read_table
from tests.conftest import tables
from tests.llm.test_repeated_lines import LOWER


def features(text, longest, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def expected(docs, target, percent=10, min_words=20, seed=2024, longest=1, buckets=10_000):
    of_docs = [features(row.text, longest, buckets) for row in docs]
    raw, wanted = [0] * buckets, [0] * buckets
    for counts, found in ((raw, of_docs), (wanted, [features(row.text, longest, buckets) for row in target])):
        for bucket in (b for _, some in found for b in some):
            counts[bucket] += 1
    n_raw, n_wanted = sum(raw) + buckets, sum(wanted) + buckets
    gain = [math.floor(1000 * math.log((t + 1) * n_raw / ((s + 1) * n_wanted))) for s, t in zip(raw, wanted)]
    out = []
    for row, (n_words, some) in zip(docs, of_docs):
        weight = sum(gain[b] for b in some) // len(some) if some else 0
        identity = "" if row.doc_id is None else row.doc_id
        share = (int(hashlib.sha256(f"{seed}:{identity}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        out.append([row.doc_id, len(some), weight, score, None, n_words])
    able = sorted((row for row in out if row[5] >= min_words), key=lambda row: (-row[3], -1 if row[0] is None else row[0], row[1:3]))
    for place, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = place
    return sorted((tuple(row[:5]) for row in out), key=repr)


def values(found):
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    return sorted(map(tuple, rows), key=repr)


def test_stored_table(spark):
    folder = tables("odd")
    given = [read_table(spark, folder, name).collect() for name in ("documents", "benchmark")]
    assert values(drawn_documents(spark, folder)) == expected(*given)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_odd_rows_and_longer_runs(odd_docs, no_docs, longest):
    target = odd_docs.where("doc_id % 2 = 1")
    made = resample(odd_docs, target, percent=50, min_words=1, features=Features(longest, 97))
    assert values(made) == expected(odd_docs.collect(), target.collect(), 50, 1, 2024, longest, 97)
    assert resample(no_docs, target).count() == 0
    assert resample(odd_docs, no_docs).count() == odd_docs.count()


def test_other_columns_stay(odd_docs):
    clashing = odd_docs.withColumnsRenamed({"lang": "made", "source": "score", "n_chars": "ahead"})
    found = resample(clashing, odd_docs)
    assert found.columns == ["doc_id", "made", "ahead", "n_words", "n_features", "weight", "score", "rank"]
    assert found.count() == odd_docs.count()
