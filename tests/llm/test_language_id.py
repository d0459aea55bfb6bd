"""Language identification by held-out accuracy and on odd rows."""

from __future__ import annotations

import numpy as np

from aerocast.llm import language_id
from aerocast.llm.queries import document_languages
from aerocast.session import read_table
from tests.conftest import tables


def plain_ngrams(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    padded = f" {letters} "
    grams = []
    for k in range(1, len(padded) - 1):
        if padded[k] != " ":
            grams += [padded[k], padded[k:k + 2], padded[k - 1:k + 2]]
            grams += [padded[k - 1:k + 1]] if padded[k - 1] == " " else []
    return sorted(sum(ord(c) << 21 * p for p, c in enumerate(reversed(g))) for g in grams)


def test_ngrams_equal_a_plain_count_also_over_cuts(monkeypatch):
    text = "The naïve cat, 12 cats & a dog's tail. Ünïcode İ ß"
    want = plain_ngrams(text)
    for size in (1, 2, 3, 7, 1000):
        monkeypatch.setattr(language_id, "_PIECE", size)
        assert np.repeat(*language_id.count_ngrams(text)).tolist() == want


def test_held_out_documents_get_their_language(spark):
    folder = tables("sf0.01")
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id")
    held_out = found.where("held_out").collect()
    assert len(held_out) > 200
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_odd_rows_and_clashing_columns(odd_docs, no_docs):
    profiles = language_id.learn_profiles(odd_docs)
    found = language_id.identify(odd_docs.withColumnsRenamed({"n_chars": "score"}), profiles)
    assert found.columns == ["doc_id", "text", "lang", "source", "lang_pred", "score"]
    for row in found.collect():
        has_letter = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred == "und") == (not has_letter)
    assert language_id.identify(no_docs, profiles).count() == 0
    untaught = language_id.identify(odd_docs, language_id.learn_profiles(no_docs))
    assert {row.lang_pred for row in untaught.collect()} == {"und"}
