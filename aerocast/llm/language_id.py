"""Language identification with rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, with word
edges) of a language or document by rank.  A document gets the language whose
profile has the smallest out-of-place distance: the sum, over the document's
n-grams, of how far each is from its rank in the language's profile, where an
absent n-gram counts as the whole profile length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.text import small_batches
from aerocast.session import cut_lineage

PROFILE_SIZE = 300
#: More labels than this are no languages; their profiles would not fit every task.
MAX_LANGUAGES = 2_000
UNDETERMINED = "und"

_SPACE = 32
_PIECE = 1 << 20  # characters worked on at once, so that long texts need no more memory
_FLUSH = 1 << 20  # n-grams gathered before they are added up


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The n-grams of a text as integers, 21 bits a character, repeats kept;
    those of a long text in several arrays."""
    text = (text or "").lower()
    for start in range(0, len(text), _PIECE):
        # two characters more on both sides keep n-grams over the cut
        piece = text[max(0, start - 1):start + _PIECE + 1]
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes[~_letters()[codes]] = _SPACE
        left, mid, right = codes[:-2], codes[1:-1], codes[2:]
        inside = mid != _SPACE
        if start:
            inside[0] = False
        if start + _PIECE < len(text):
            inside[-1] = False
        left, mid, right = left[inside], mid[inside], right[inside]
        yield np.concatenate([mid, mid << 21 | right, left << 42 | mid << 21 | right, (left << 21 | mid)[left == _SPACE]])


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams of a text in ascending order, and how often each
    occurs.  Counts are added up piece by piece, so memory is bounded by the
    number of different n-grams, not by the length of the text."""
    values, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for piece in ngrams(text):
        own = np.unique(piece, return_counts=True)
        values, counts = _add_up([values, own[0]], [counts, own[1]]) if len(values) else own
    return values, counts


def top_ngrams(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by value."""
    values, counts = count_ngrams(text)
    return values[np.argsort(-counts, kind="stable")[:size]]


def _add_up(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(values), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up over the whole task: a language has few different n-grams."""
    totals: dict[str, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = count_ngrams(text)
            waiting = totals.setdefault(lang, ([], []))
            for held, new in zip(waiting, own):
                held.append(new)
            if sum(map(len, waiting[0])) > _FLUSH or len(waiting[0]) > 500:
                totals[lang] = tuple([x] for x in _add_up(*waiting))
    for lang, waiting in totals.items():
        values, counts = _add_up(*waiting)
        yield pd.DataFrame({"lang": lang, "ngram": values, "n": counts})


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles (``lang``, ``ngram``, ``rank`` from 0) of every language named
    in ``docs``; rows without a language or text teach nothing."""
    small_batches(docs.sparkSession)
    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInPandas(_count_ngrams, "lang string, ngram long, n long")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return (
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_count) - 1)
        .where(F.col("rank") < size)
        .select("lang", "ngram", "rank")
    )


def detector(profiles: DataFrame, size: int = PROFILE_SIZE):
    """A function from a text column to a struct (``lang``, ``score``).

    ``score`` is 1 less the distance as a share of the largest possible one.
    The language is ``und`` with score 0 if the text is null or has no letter,
    or if there are no profiles; ties go to the first language by name.
    """
    small_batches(profiles.sparkSession)
    profiles = cut_lineage(profiles)
    languages = [row.lang for row in profiles.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} different language labels")
    languages.sort()
    rows = profiles.collect()  # at most MAX_LANGUAGES * size
    known = np.unique(np.array([row.ngram for row in rows], np.int64))
    ranks = np.full((len(known) + 1, len(languages)), size, np.int32)  # the last row: not in any profile
    place = {name: k for k, name in enumerate(languages)}
    for row in rows:
        ranks[np.searchsorted(known, row.ngram), place[row.lang]] = row.rank

    def nearest(text: str | None) -> tuple[str, float]:
        own = top_ngrams(text, size)
        if not len(own) or not len(known):
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, own).clip(max=len(known) - 1)
        theirs = ranks[np.where(known[at] == own, at, len(known))]
        apart = np.where(theirs == size, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return languages[best], 1 - float(apart[best]) / (size * len(own))

    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(text) for text in texts], columns=["lang", "score"])

    return detect.asNondeterministic()  # or Spark works it out again for each use of the result


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of
    these names.  See :func:`detector` for the values; repeated rows get the
    same ones.  Profiles of more than ``MAX_LANGUAGES`` languages are an error,
    since every task holds all profiles."""
    detect = detector(profiles)
    rows = docs.drop("lang_pred", "score")
    return rows.select(F.struct("*").alias("row"), detect(F.col(text)).alias("found")).select(
        "row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
