"""Token files read back to the tokeniser's ids; the coder's round trip."""

from __future__ import annotations

import dataclasses
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerocast.llm import rans, token_files
from aerocast.llm.queries import token_file_contents
from aerocast.session import read_table, work_dir
from tests.conftest import tables


@pytest.mark.parametrize("n", [0, 1, 31, 33, 16_384, 16_385, 150_000])
def test_coder_round_trip_near_the_entropy(n):
    rng = np.random.default_rng(n)
    ids = np.minimum((rng.pareto(0.7, n) * 3).astype(np.int64), 50_256)
    symbols, counts = np.unique(ids, return_counts=True)
    table = rans.Frequencies.of(symbols, counts)
    block = rans.encode(ids, table)
    assert np.array_equal(rans.decode(block, table), ids)
    if n > 100_000:
        entropy = -(counts * np.log2(counts / n)).sum() / 8
        assert 4 * len(block.words) < 1.05 * entropy
    if n > 30:
        damaged = block.words.copy() if len(block.words) else None
        if damaged is not None:
            damaged[len(damaged) // 2] ^= 77
            with pytest.raises(rans.CorruptBlock):
                rans.decode(dataclasses.replace(block, words=damaged), table)


def expected(rows):
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    tokenizer.encode_special_tokens = True
    start, out = 0, []
    for row in sorted(rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        out.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_stored_table(spark):
    folder = tables("odd")
    found = sorted(map(tuple, token_file_contents(spark, folder).collect()))
    assert found == expected(read_table(spark, folder, "documents").collect())


def test_small_blocks_and_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    path = f"{work_dir(spark, 'test')}/tokens"
    token_files.write_tokens(odd_docs.dropDuplicates(["text"]).where("doc_id is not null"), path)
    rows = odd_docs.dropDuplicates(["text"]).where("doc_id is not null").collect()
    found = token_files.read_tokens(spark, path).selectExpr("doc_id", "start", "n_tokens", "crc32(ids)").collect()
    assert sorted(map(tuple, found)) == expected(rows)
    path = f"{work_dir(spark, 'test')}/all"
    token_files.write_tokens(odd_docs, path)
    found = token_files.read_tokens(spark, path).collect()
    assert len(found) == odd_docs.count()
    assert sorted(row.start for row in found) == np.cumsum([0] + [r.n_tokens for r in sorted(found, key=lambda r: r.start)])[:-1].tolist()
    path = f"{work_dir(spark, 'test')}/none"
    token_files.write_tokens(no_docs, path)
    assert token_files.read_tokens(spark, path).count() == 0
