"""Scores against plain counting, and the model against the single-word base."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerocast.llm import scoring
from aerocast.llm.queries import document_scores
from aerocast.session import read_table
from tests.conftest import tables


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.translate({k: 32 for k in range(9, 14)}).split(" ") if w] + ["\n"]


def plain_counts(rows):
    single, pairs = Counter(), Counter()
    for row in rows:
        words = words_of(row.text)
        single.update(words)
        pairs.update(zip(["\n", *words], words))
    return single, pairs


@pytest.mark.parametrize("page_words", [1 << 20, 3])
def test_scores_equal_plain_counting(spark, odd_docs, monkeypatch, page_words):
    """With fixed weights the score is a sum over plainly counted estimates."""
    monkeypatch.setattr(scoring, "PAGE_WORDS", page_words)
    weights = np.tile([0.5, 0.3, 0.2], (65, 1))
    monkeypatch.setattr(scoring, "learn_weights", lambda rows: weights)
    docs = odd_docs.where("length(text) < 10000 or text is null")
    train = F.col("doc_id") % 3 != 1
    rows = docs.collect()
    single, pairs = plain_counts([row for row in rows if row.doc_id is not None and row.doc_id % 3 != 1])
    n, v = sum(single.values()), len(single)
    expected = []
    for row in rows:
        words = words_of(row.text)
        base = sum(math.log10((single[w] + 1) / (n + v + 1)) for w in words)
        own = sum(math.log10(
            0.5 * pairs[a, b] / max(single[a], 1) + 0.3 * single[b] / n + 0.2 / (v + 1)
        ) for a, b in zip(["\n", *words], words))
        known = sum(single[w] > 0 for w in words)
        expected.append((row.doc_id, row.doc_id is not None and row.doc_id % 3 != 1, len(words), known, n, base, own))
    found = list(map(tuple, scoring.score(docs, train).collect()))
    order = lambda row: (row[0] is not None, row[0] or 0, row[2:])
    assert len(found) == len(expected)
    for a, b in zip(sorted(found, key=order), sorted(expected, key=order)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_weights_are_those_that_made_the_words():
    """Words drawn from known mixtures give back the mixtures' weights."""
    rng = np.random.default_rng(0)
    true = np.array([0.6, 0.3, 0.1])
    estimates = np.array([[0.9, 0.05, 0.05], [0.1, 0.8, 0.1], [1 / 3, 1 / 3, 1 / 3]])  # of three words each
    drawn = np.bincount(rng.choice(3, 200_000, p=true @ estimates), minlength=3)
    rows = pd.DataFrame({"bucket": 4, "pair": estimates[0] * 3, "word": estimates[1] * 3, "n": drawn})
    weights = scoring.learn_weights(rows, 2000)
    assert weights[4] == pytest.approx(true, abs=0.03)
    assert weights[0, 0] == 0 and (weights[1:] > 0).all()


def test_held_out_documents_are_more_likely_than_by_single_words(spark):
    folder = tables("sf0.01")
    rows = document_scores(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "documents").count()
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.97 * sum(row.base_score for row in held_out)
    assert all(row.score <= 0 for row in rows)


def test_empty_table_and_no_training(odd_docs, no_docs):
    assert scoring.score(no_docs, F.lit(True)).count() == 0
    rows = scoring.score(odd_docs, F.lit(False)).collect()
    assert len(rows) == odd_docs.count()
    assert {(row.n_known, row.train_tokens, row.base_score) for row in rows} == {(0, 0, 0.0)}
