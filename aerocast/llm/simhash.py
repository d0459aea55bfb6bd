"""SimHash near-duplicate detection.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles; near copies differ in few bits.  To find all pairs
within a few bits without comparing all, each fingerprint is embedded by the
number of ones in each of its 32 two-bit segments.  The Manhattan distance of
two embeddings never exceeds the number of differing bits, so a search in the
embedding misses nothing: vectors within distance d agree in all but d of any
groups of coordinates, and fingerprints are joined on the cells formed by
these groups.  Pairs of a cell pass the Manhattan bound first and are then
verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerocast.llm.components import connected_components
from aerocast.llm.text import full, small_batches
from aerocast.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Groups of segments.  A cell fixes all but ``max_bits`` of them; with six
#: groups 20 cells a fingerprint hold 23 bits of information each.  Add groups
#: beyond some 100 million different fingerprints, so that cells stay small.
GROUPS = 6

_SEGMENTS = 32
_SMALL_CELL = 32
_PIECE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned integer; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case; a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _PIECE):
        piece = hashes[start:start + _PIECE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``fingerprint``) of every document, the 64 bits as a long."""

    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint"))


def embed(values: np.ndarray) -> np.ndarray:
    """Ones of each two-bit segment, written as 00, 01 or 11, so that the bits
    in which two embeddings differ add up to their Manhattan distance."""
    low = np.uint64(0x5555555555555555)
    first, second = values & low, (values >> np.uint64(1)) & low
    return (first | second) | ((first & second) << np.uint64(1))


def _cell_masks(max_bits: int, groups: int) -> np.ndarray:
    """For each choice of groups that may agree, the bits of their segments."""
    bits = [sum(3 << 2 * k for k in range(_SEGMENTS) if k * groups // _SEGMENTS == g) for g in range(groups)]
    return np.array([sum(chosen) for chosen in combinations(bits, groups - max_bits)], np.uint64)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints lie within ``max_bits``: by the bound, then exactly."""
    near = np.bitwise_count(embed(a) ^ embed(b)) <= max_bits
    near[near] = np.bitwise_count(a[near] ^ np.broadcast_to(b, a.shape)[near]) <= max_bits
    return near


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``max_bits`` in a large cell, one for
    each fingerprint at most."""
    rest = values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            near = _near(rest, node, max_bits)
            if near.any():
                yield rest[near], np.full(near.sum(), node)
                reached.extend(rest[near])
                rest = rest[~near]


def _cell_links(cells: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each cell; rows of a cell stand together."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    small = np.repeat(sizes <= _SMALL_CELL, sizes)
    for apart in range(1, min(int(sizes.max()), _SMALL_CELL)):
        at = np.flatnonzero(small[:-apart] & (cells[apart:] == cells[:-apart]))
        near = at[_near(values[at], values[at + apart], max_bits)]
        yield values[near], values[near + apart]
    for k in np.flatnonzero(sizes > _SMALL_CELL):
        yield from _spanning_links(values[starts[k]:starts[k] + sizes[k]], max_bits)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, groups: int = GROUPS) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints that connect all
    pairs within ``max_bits``; ``distinct`` has one column of longs without
    repeats.  A large cell gives a spanning set of links, not all pairs."""
    masks = _cell_masks(max_bits, groups)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            vectors = embed(values)
            for k, mask in enumerate(masks):
                # the number of the choice goes to bits that the mask leaves free or mixes in
                cells = ((vectors & mask) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(k * 0xC2B2AE3D27D4EB4F % 2**64)
                yield pa.record_batch([cells.view(np.int64), values.view(np.int64)], ["cell", "value"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = values = np.empty(0, np.uint64)
        for batch in batches:
            cells = np.r_[cells, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)]
            values = np.r_[values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            whole = int(np.flatnonzero(cells == cells[-1])[0]) if len(cells) else 0  # the last cell may go on
            if whole:
                yield from found(cells[:whole], values[:whole])
                cells, values = cells[whole:], values[whole:]
        if len(cells):
            yield from found(cells, values)

    def found(cells: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in _cell_links(cells, values, max_bits):
            if len(a):
                yield pa.record_batch([a.view(np.int64), b.view(np.int64)], ["a", "b"])

    return (
        distinct.mapInArrow(to_cells, "cell long, value long")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(link, "a long, b long")
    )


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                groups: int = GROUPS) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest id reachable over links, null
    only if no row there has an id.  Texts without words share fingerprint 0,
    which is linked like any other.
    """
    marked = cut_lineage(fingerprints(docs, doc_id, text, shingle_words))
    first = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(first.select("fingerprint"), max_bits, groups))
    rooted = first.join(roots, F.col("fingerprint") == F.col("u"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(component, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Exactly one document of each group of near copies: one with the smallest
    id, or any if none has an id.  Rows that share an id are told apart by
    their texts, and of rows that share both one stays."""
    # rows without an id come last
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.sha2(full(text), 256).alias("text"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    found = near_groups(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text", **settings)
    copies = cut_lineage(
        found.groupBy(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("first")).count()
        .where("not first or count > 1").select("key", "first")
    )
    single = rows.join(copies, "key", "left_anti").select("row")
    repeated = rows.join(copies.where("first"), "key", "left_semi").groupBy("key").agg(F.any_value("row").alias("row"))
    return single.union(repeated.select("row")).select("row.*")
