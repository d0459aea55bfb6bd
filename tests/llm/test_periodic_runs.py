"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aerocast.llm.periodic_runs import collapse_runs, find_runs
from aerocast.llm.suffix_tree import CommonExtensions


def all_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            run = words[start:stop + period]
            shorter = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def with_repeats(rng, longest, different):
    """Random words in which some stretches were made periodic."""
    words = [rng.randrange(different) for _ in range(rng.randint(0, longest))]
    for _ in range(rng.randint(0, 3)):
        start, stop = sorted(rng.randint(0, len(words)) for _ in range(2))
        period = rng.randint(1, max(1, (stop - start) // 3))
        words[start:stop] = [words[start + k % period] for k in range(stop - start)]
    return words


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 3), min_size=2, max_size=40))
def test_common_extensions(codes):
    common = CommonExtensions(np.array(codes))
    for a in range(len(codes)):
        for b in range(a + 1, len(codes) + 1):
            same = next((k for k in range(len(codes) - b) if codes[a + k] != codes[b + k]), len(codes) - b)
            assert common(np.array([a]), np.array([b]))[0] == common(np.array([b]), np.array([a]))[0] == same


def test_all_runs_are_found():
    rng = random.Random(7)
    for _ in range(500):
        words = [0, *with_repeats(rng, 60, rng.randint(1, 4))]
        codes = np.unique(words, return_inverse=True)[1]
        assert sorted(map(tuple, find_runs(codes).tolist()), key=lambda run: (run[0], run[2])) == all_runs(words)


def test_texts(spark, odd_docs, no_docs):
    rng = random.Random(11)
    texts = [" ".join(f"w{word}" for word in with_repeats(rng, 200, rng.choice([2, 5, 50]))) for _ in range(300)]
    texts += ["ha " * 5, "ha " * 6, "Ha ha " * 3, None, " \n", "a b\n" * 900 + "c", "naïve café\t" * 4]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string").repartition(4)
    for row in collapse_runs(docs.unionByName(odd_docs, allowMissingColumns=True)).collect():
        words = (row.text or "").encode().split()
        if len(words) > 5000:  # one word, over and over
            assert [tuple(run) for run in row.runs] == [(0, len(words), 1)] and row.collapsed == "word"
            continue
        runs = all_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for place, word in enumerate(words) if place not in dropped)
        strongest = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert row.strongest == strongest
    assert collapse_runs(no_docs).count() == 0


def test_other_columns_stay(odd_docs):
    clashing = odd_docs.withColumnsRenamed({"lang": "row", "source": "made", "n_chars": "runs"})
    found = collapse_runs(clashing)
    assert found.columns == ["doc_id", "text", "row", "made", "runs", "strongest", "collapsed"]
    assert found.count() == odd_docs.count()
