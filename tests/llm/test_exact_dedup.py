"""Copy groups against a plain grouping of the same rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from aerocast.llm import exact_dedup
from aerocast.llm.queries import copy_groups
from aerocast.session import read_table
from tests.conftest import tables


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row.doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("filter_bits", [1 << 27, 64, 1])
def test_groups_equal_a_plain_grouping_at_any_filter_size(odd_docs, filter_bits):
    found = exact_dedup.copy_groups(odd_docs, filter_bits=filter_bits)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(odd_docs.collect())


def test_stored_table(spark):
    folder = tables("odd")
    found = copy_groups(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == expected(read_table(spark, folder, "documents").collect())


def test_one_row_of_each_text_stays_whole(odd_docs):
    clashing = odd_docs.withColumnsRenamed({"lang": "digest", "source": "bits"})
    kept = exact_dedup.drop_copies(clashing)
    assert kept.columns == clashing.columns
    rows = kept.collect()
    given = clashing.collect()
    assert len(rows) == len({row.text or "" for row in given})
    assert all(row in given for row in rows)


def test_empty_table(no_docs):
    assert exact_dedup.copy_groups(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_few_rows_move(spark):
    """Only rows with a position hit twice reach the grouping."""
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('text ', id div 10 * if(id < 100, 1, 0) + if(id < 100, 0, id)) as text")
    flagged = exact_dedup._with_repeat_flag(docs, "text", 1 << 27)
    assert 100 <= flagged.where("maybe_repeated").count() < 110


@pytest.mark.parametrize("rows", [1, 300, 40_000])
def test_filter_grows_with_the_rows(spark, rows):
    docs = spark.range(rows).selectExpr("id as doc_id", "concat('text ', id) as text")
    flagged = exact_dedup._with_repeat_flag(docs, "text", None)
    assert flagged.where("maybe_repeated").count() <= 0.1 * rows
    assert exact_dedup.filter_size(10**12) == exact_dedup.MOST_BITS
