"""Small document tables built for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Invented texts: empty, blank, repeated, accented, very short and long ones.
TEXTS = [
    None, "", " \t\n ", "a", "a", "A b", "a b c", "The cat sat on the mat.", "The cat sat on the mat.",
    "the cat sat  on the   mat .\r\n\n  indented\tline", "naïve café — ça va? 123 + 45's", "日本語のテキスト、 と English",
    " no-break spaces \x1c here", "<|endoftext|> it's they'll   ", "x" * 5000, "word " * 30000, "1 2 3 !!! ???",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(k if k % 5 else None, text, ["en", None, "fr"][k % 3], [None, "a", "b"][k % 3], k) for k, text in enumerate(TEXTS)]
    rows += [(3, "a", "en", "a", 1), (3, "a", "en", "a", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
