"""Shared lines against a plain count of the same rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from aerocast.llm.queries import documents_without_shared_lines
from aerocast.llm.repeated_lines import drop_shared_lines
from aerocast.session import read_table
from tests.conftest import tables

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_chars=40, min_documents=5):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(list)
    for row in rows:
        for line in {key(line) for line in (row.text or "").split("\n")}:
            if len(line) >= min_chars:
                holders[line].append(row.doc_id)
    keeper = {line: max((i for i in ids if i is not None), default=None) for line, ids in holders.items() if len(ids) >= min_documents}
    out = []
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), row.doc_id) == row.doc_id]
        out.append((row.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def found(docs, **settings):
    rows = drop_shared_lines(docs, **settings).collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in rows), key=repr)


def test_stored_table(spark):
    folder = tables("odd")
    given = read_table(spark, folder, "documents").collect()
    rows = documents_without_shared_lines(spark, folder).collect()
    digests = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, n, dropped, text in expected(given)]
    assert sorted(map(tuple, rows), key=repr) == sorted(digests, key=repr)
    assert sum(r.n_dropped for r in rows) > 0


def test_white_space_case_and_letters_beyond_ascii(spark):
    """Made-up lines: only A-Z and white space at the ends are levelled."""
    line = "À propos de nous et de NOS partenaires, 2024"
    same, other = f"\t {line.replace('NOS', 'nos')}\r", line.replace("À", "à")
    texts = [line, same, f"own\n{line}\n{line}\nend", f"{same}\n", line, other, f"{other}\nx", None, "", "short", "short"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert found(docs) == expected(docs.collect())
    assert found(docs, min_chars=5, min_documents=2) == expected(docs.collect(), 5, 2)
    kept = {row.doc_id: row.text for row in drop_shared_lines(docs).collect()}
    assert kept[2] == "own\nend" and kept[4] == line and kept[5] == other and kept[7] is None


def test_odd_rows(odd_docs, no_docs):
    assert found(odd_docs, min_chars=1, min_documents=2) == expected(odd_docs.collect(), 1, 2)
    assert found(no_docs) == []


def test_extra_columns_stay(odd_docs):
    clashing = odd_docs.withColumnsRenamed({"lang": "key", "source": "n_lines", "n_chars": "dropped"})
    rows = drop_shared_lines(clashing)
    assert set(rows.columns) == {"doc_id", "text", "key", "dropped", "n_lines", "n_dropped"}
    assert rows.count() == odd_docs.count()
