"""Encoding against the tokeniser library and back to the same bytes."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from aerocast.llm import byte_bpe
from aerocast.session import read_table
from tests.conftest import tables
from tests.llm.conftest import TEXTS


@pytest.fixture(scope="module")
def library():
    with open(byte_bpe.default_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_random_texts_encode_as_by_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(content)
    draw = random.Random(3)
    alphabet = "aabcdeeeeiiinnoorrssttt   \n\t'é日ß😀0123.,!<|> ́"
    texts = TEXTS + ["".join(draw.choices(alphabet, k=draw.randrange(60))) for _ in range(4000)]
    texts += ["".join(draw.choices("aehinorst", k=draw.randrange(40))) for _ in range(2000)]
    for text in texts:
        ids = bpe.encode(text).tolist()
        assert ids == library.encode_ordinary(text or ""), repr(text)
        assert bpe.decode(ids) == (text or "").encode()


def test_stored_table(spark, library):
    docs = read_table(spark, tables("odd"), "documents").select("doc_id", "text")
    found = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_odd_rows_and_clashing_columns(odd_docs, no_docs, library):
    clashing = odd_docs.withColumnsRenamed({"lang": "ids", "source": "row"})
    found = byte_bpe.encode(clashing)
    assert found.columns == ["doc_id", "text", "row", "n_chars", "ids"]
    assert all(row.ids == library.encode_ordinary(row.text or "") for row in found.collect())
    assert byte_bpe.encode(no_docs).count() == 0
