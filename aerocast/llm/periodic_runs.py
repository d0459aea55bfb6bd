"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` that cannot be extended.
Each run contains the Lyndon word that starts at some place and is longest
there, in the usual order of words or in the reverse one; so the two longest
Lyndon words at each place give all candidate periods, and the common extensions
to the right and to the left (suffix trees of the words and of their reversal)
give the run.

Trees are built only for stretches in which every three words come again soon
enough for a run; outside them there is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.suffix_tree import CommonExtensions
from aerocast.llm.text import small_parts

#: A run has this many words at least, and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4

RUN = "struct<start: long, length: long, period: long>"
SCHEMA = f"struct<runs: array<{RUN}>, strongest: {RUN}, collapsed: string>"


def _next(rank: np.ndarray) -> list[int]:
    """For each place the next one of lower rank; the length if there is none."""
    ranks, found, open_places = rank.tolist(), [len(rank)] * len(rank), []
    for place, value in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > value:
            found[open_places.pop()] = place
        open_places.append(place)
    return found


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers from 0, as rows (start, length,
    period) in this order."""
    n = len(codes)
    ahead, behind = CommonExtensions(codes), CommonExtensions(codes[::-1])
    place = np.tile(np.arange(n), 2)
    # a longest Lyndon word ends where a smaller suffix starts
    after = np.concatenate([_next(ahead.rank)[:n], _next(-ahead.rank)[:n]]).astype(np.int64)
    place, after = place[after < n], after[after < n]
    period = after - place
    left = behind(n - place, n - after)
    length = period + left + ahead(place, after)
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.unique(np.stack([place - left, length, period], 1)[long], axis=0)


def _stretches(codes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Disjoint stretches that together hold all runs of a sequence of texts,
    and a word more on both sides where the text goes on.

    In a run of period ``q`` the same three words come again after ``q`` words,
    from at least ``3 q - 2`` places in a row (three if ``q`` is 1).
    """
    n = len(codes)
    if n < MIN_WORDS:
        return
    mixed = codes.astype(np.uint64)
    triples = (mixed[:-2] * np.uint64(0x9E3779B97F4A7C15) + mixed[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[2:]
    order = np.argsort(triples, kind="stable")
    again = np.full(n, n)
    same = triples[order[1:]] == triples[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    again[:-2][text[2:] != text[:-2]] = n
    starts, stops = [], []
    longest = int(np.bincount(text).max())
    for power in range(longest.bit_length()):
        least = 1 << power
        if MIN_PERIODS * least > longest:
            break
        near = np.concatenate([[False], again < 2 * least, [False]])
        edge = np.flatnonzero(near[1:] != near[:-1])
        start, stop = edge[::2], edge[1::2]
        enough = stop - start >= max(3, 3 * least - 2)
        starts.append(start[enough] - 1)
        stops.append(stop[enough] + 2 * least + 2)
    start, stop = np.concatenate(starts), np.concatenate(stops)
    if not len(start):
        return
    bounds = np.searchsorted(text, text[np.clip(start + 1, 0, n - 1)], "left"), np.searchsorted(text, text[np.clip(start + 1, 0, n - 1)], "right")
    start, stop = np.maximum(start, bounds[0]), np.minimum(stop, bounds[1])
    order = np.argsort(start)
    start, stop = start[order], np.maximum.accumulate(stop[order])
    fresh = np.concatenate([[True], start[1:] >= stop[:-1]])
    yield from zip(start[fresh].tolist(), stop[np.concatenate([fresh[1:], [True]])].tolist())


def _row(start: int, length: int, period: int) -> dict[str, int]:
    return {"start": start, "length": length, "period": period}


def _examine(texts: pa.Array) -> pa.Array:
    """Runs, strongest run and collapsed text of each text."""
    words = [(text.as_py() or "").encode("utf-8", "surrogatepass").split() for text in texts]
    sizes = np.array([len(some) for some in words], np.int64)
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for some in words for word in some], np.int64)
    text = np.repeat(np.arange(len(words)), sizes)
    first = np.cumsum(sizes) - sizes
    found: dict[int, list[np.ndarray]] = {}
    for start, stop in _stretches(codes, text):
        runs = find_runs(np.unique(codes[start:stop], return_inverse=True)[1])
        if len(runs):
            number = int(text[start])
            found.setdefault(number, []).append(runs + [start - first[number], 0, 0])
    out = []
    for number, some in enumerate(words):
        runs = np.concatenate(found[number]).tolist() if number in found else []
        runs.sort(key=lambda run: (run[0], run[2]))
        strongest = None
        for run in runs:  # in order, so the first of equals stays
            if strongest is None or run[1] * strongest[2] > strongest[1] * run[2]:
                strongest = run
        if runs:
            change = np.zeros(len(some) + 1, np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            some = [word for word, dropped in zip(some, np.cumsum(change).tolist()) if not dropped]
        out.append({
            "runs": [_row(*run) for run in runs], "strongest": strongest and _row(*strongest),
            "collapsed": b" ".join(some).decode("utf-8", "surrogatepass"),
        })
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.array(out, pa.struct([("runs", pa.list_(run_type)), ("strongest", run_type), ("collapsed", pa.string())]))


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, ``strongest`` and ``collapsed``; columns of these
    names are replaced.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` are the periodic runs (``start``, ``length`` and ``period`` in
    words) of at least six words and four periods, by start and period.
    ``strongest`` is the one of most periods, the first of equals, or null.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by one space.  Null and blank texts have no words; repeated rows are
    examined one by one.  A task's memory grows with the longest periodic
    stretch of a text: some 1,000 bytes a word.
    """

    def work(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for part in small_parts(batch):
                yield _examine(part)

    work.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    examine = F.arrow_udf(work, SCHEMA)
    made = ["runs", "strongest", "collapsed"]
    others = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in docs.columns if c not in made))
    return docs.select(others.alias("row"), examine(F.col(text)).alias("made")).select("row.*", "made.*").drop("_")
