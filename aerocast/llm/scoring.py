"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: the pair's
share of what followed the first word, the word's share of all words, and a
uniform share.  The mixture depends on how often the first word was seen, in
buckets of doubling frequency.  Its weights are learned by expectation
maximisation on a part of the training documents that is deleted from the
counts; the final estimates count all of them.

Words and pairs of a large corpus fit no single machine, so documents are
packed into pages of about a million words.  Each page asks for the totals of
its own words and pairs: the requests are grouped by ranges of hashed keys,
added up there, and the totals go back to the pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerocast.llm.text import small_batches
from aerocast.session import work_dir

#: Words of a page.  Raise it with the corpus, as far as a task's memory goes:
#: requests are exchanged between all pages and all ranges of keys.
PAGE_WORDS = 1 << 20
#: One training document in so many is deleted to learn the weights.
DELETED = 10
COUNTED, LEFT_OUT, UNSEEN = 0, 1, 2

_END = b"\n"  # ends each document and comes before its first word
_STEPS = 8  # quantile steps a doubling when held-out words are added up
_PAGES = """page long, left_out boolean, doc_ids array<long>, roles array<int>, lengths array<long>,
    words binary, hashes binary"""


def _packed(values: np.ndarray) -> bytes:
    """An array's lowest bytes, then the next, and so on: high bytes are mostly
    0, and runs of them vanish when Spark compresses what it exchanges."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, len(data) // width).T.copy().view(kind).ravel()


class _Page:
    """Documents of a page: each word as a place in the page's vocabulary."""

    def __init__(self) -> None:
        self.doc_ids: list[int | None] = []
        self.roles: list[int] = []
        self.texts: list[np.ndarray] = []
        self.size = 0
        self.places: dict[bytes, int] = {_END: 0}

    def add(self, doc_id: int | None, role: int, text: str | None) -> None:
        place = self.places
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        self.texts.append(np.array([place.setdefault(word, len(place)) for word in words] + [0], np.int32))
        self.doc_ids.append(doc_id)
        self.roles.append(role)
        self.size += len(words) + 1

    def pack(self, page: int, left_out: bool) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh64_intdigest, self.places, repeat(0)), np.uint64, len(self.places))
        return pa.record_batch({
            "page": pa.array([page], pa.int64()), "left_out": [left_out], "doc_ids": pa.array([self.doc_ids], pa.list_(pa.int64())),
            "roles": pa.array([self.roles], pa.list_(pa.int32())), "lengths": pa.array([list(map(len, self.texts))], pa.list_(pa.int64())),
            "words": [_packed(np.concatenate(self.texts))], "hashes": [hashes.tobytes()],
        })


def _to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs documents; those left out get pages of their own."""
    number = TaskContext.get().partitionId() << 32
    open_pages = {False: _Page(), True: _Page()}
    for batch in batches:
        for doc_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            left_out = role == LEFT_OUT
            open_pages[left_out].add(doc_id, role, text)
            if open_pages[left_out].size >= PAGE_WORDS:
                yield open_pages[left_out].pack(number, left_out)
                number, open_pages[left_out] = number + 1, _Page()
    for left_out, page in open_pages.items():
        if page.doc_ids:
            yield page.pack(number, left_out)
            number += 1


def _keys(words: bytes, hashes: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different keys of a page in order, and for each of its words the places
    of the word, the word before it and the pair among them.  Keys of words
    are even, those of pairs odd."""
    word = _unpacked(words, np.int32)
    before = np.r_[np.int32(0), word[:-1]]  # the end of a document comes before the next
    single = np.frombuffer(hashes, np.uint64) & ~np.uint64(1)
    pair = single[before] * np.uint64(0x9E3779B97F4A7C15) + single[word]
    pair = ((pair ^ (pair >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
    keys, place = np.unique(np.r_[single, pair], return_inverse=True)
    place = place.astype(np.int32)
    return keys, place[word], place[before], place[len(single):]


def _requests(buckets: int):
    """From pages to the keys they need totals of, with the page's own counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                lengths = np.array(page["lengths"])
                role = np.repeat(page["roles"], lengths)
                keys, word, _, pair = _keys(page["words"], page["hashes"], lengths)
                own = [np.bincount(word[role == r], minlength=len(keys)) + np.bincount(pair[role == r], minlength=len(keys))
                       for r in (COUNTED, LEFT_OUT)]
                bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if a < b:
                        yield pa.record_batch({
                            "page": pa.array([page["page"]], pa.int64()), "left_out": [page["left_out"]], "bucket": pa.array([k], pa.int32()),
                            "keys": [_packed(np.diff(keys[a:b], prepend=np.uint64(0)))], "counted": [_packed(own[0][a:b].astype(np.uint32))],
                            "deleted": [_packed(own[1][a:b].astype(np.uint32))],
                        })

    return ask


def _add_up(requests: pd.DataFrame) -> pd.DataFrame:
    """Totals of a range of keys, returned in the form of each request.  The
    first row also has the number of words and of different words counted."""
    asked = [np.cumsum(_unpacked(steps, np.uint64)) for steps in requests["keys"]]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    ends = np.cumsum([len(x) for x in asked])[:-1]
    answers = requests[["page", "left_out", "bucket"]].copy()
    sums = []
    for name in ("counted", "deleted"):
        own = np.concatenate([_unpacked(n, np.uint32) for n in requests[name]])
        sums.append(np.bincount(place, own, len(keys)))
        answers[name] = [_packed(part.astype(np.uint64)) for part in np.split(sums[-1][place], ends)]
    words = (sums[0] + sums[1])[keys & np.uint64(1) == 0]
    answers["n_words"] = [int(words.sum())] + [0] * (len(answers) - 1)
    answers["n_types"] = [int((words > 0).sum())] + [0] * (len(answers) - 1)
    return answers


_ANSWERS = "page long, left_out boolean, bucket int, counted binary, deleted binary, n_words long, n_types long"


def _page_with_totals(page: pd.DataFrame, answers: pd.DataFrame) -> tuple:
    """A page's lengths, and for each word the places and totals of its keys."""
    row, answers = page.iloc[0], answers.sort_values("bucket")
    counted, deleted = (
        np.concatenate([_unpacked(part, np.uint64) for part in answers[name]]).astype(np.float64) for name in ("counted", "deleted")
    )
    lengths = np.asarray(row["lengths"])
    _, *places = _keys(row["words"], row["hashes"], lengths)
    return row, lengths, places, counted, deleted


def _estimates(totals: np.ndarray, places: list[np.ndarray], n_words: float, n_types: int) -> tuple[np.ndarray, ...]:
    """The bucket of the word before, and the three estimates, of each word."""
    word, before, pair = (totals[place] for place in places)
    bucket = np.frexp(before)[1]  # 0 if never seen, then one more a doubling
    return bucket, pair / np.maximum(before, 1), word / max(n_words, 1), np.full(len(word), 1 / (n_types + 1))


def learn_weights(rows: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Mixture weights (bucket, estimate) by expectation maximisation.

    ``rows`` adds up held-out words: ``bucket``, the estimates ``pair`` and
    ``word`` as multiples of the uniform one, and ``n``.  One more word for
    each estimate keeps every weight above 0, save that of pairs after a word
    never seen.
    """
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    bucket = rows["bucket"].to_numpy(int)
    odds = np.column_stack([rows["pair"], rows["word"], np.ones(len(rows))])
    n = rows["n"].to_numpy(float)
    for _ in range(rounds):
        share = weights[bucket] * odds
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(bucket, share[:, k], 65) for k in range(3)]) + 1
        sums[0, 0] = 0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores all documents with a model of those for which ``train`` holds.

    Words are runs without ASCII white space, A-Z in lower case; each text has
    an end mark after them that counts as a word.  Returns ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (words seen in training),
    ``train_tokens``, ``base_score`` (add-one single-word log10 probability)
    and ``score`` (log10 probability of the text).  A null text is empty.  The
    work tables stay in the checkpoint folder.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "scoring")
    small_batches(spark)
    left_out = F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(DELETED)) == 0
    role = F.when(~F.coalesce(train, F.lit(False)), UNSEEN).when(left_out, LEFT_OUT).otherwise(COUNTED)
    docs.select(F.col(doc_id).cast("long"), role, F.col(text)).mapInArrow(_to_pages, _PAGES).write.option(
        "compression", "zstd").parquet(f"{folder}/pages")
    pages = spark.read.schema(_PAGES).parquet(f"{folder}/pages")

    buckets = max(1, pages.count())  # a range of keys is about as large as a page
    pages.mapInArrow(
        _requests(buckets), "page long, left_out boolean, bucket int, keys binary, counted binary, deleted binary"
    ).groupBy("bucket").applyInPandas(_add_up, _ANSWERS).write.option("compression", "zstd").parquet(f"{folder}/totals")
    totals = spark.read.schema(_ANSWERS).parquet(f"{folder}/totals")
    n_words, n_types = (int(n or 0) for n in totals.agg(F.sum("n_words"), F.sum("n_types")).first())

    def held_out_words(page: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if page.empty:
            return pd.DataFrame({"bucket": [], "pair": [], "word": [], "n": []})
        _, _, places, counted, _ = _page_with_totals(page, answers)
        bucket, *estimates, uniform = _estimates(counted, places, n_words * (1 - 1 / DELETED), n_types)
        steps = [np.where(x > 0, np.rint(_STEPS * np.log2(np.maximum(x, 1e-300) / uniform)), -9999) for x in estimates]
        found = pd.DataFrame({"bucket": bucket, "pair": steps[0], "word": steps[1]})
        return found.groupby(["bucket", "pair", "word"]).size().reset_index(name="n")

    def scores(page: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, lengths, places, counted, deleted = _page_with_totals(page, answers)
        totals = counted + deleted
        bucket, *estimates = _estimates(totals, places, n_words, n_types)
        chance = sum(weights[bucket, k] * estimate for k, estimate in enumerate(estimates))
        seen, starts = totals[places[0]], np.cumsum(lengths) - lengths
        total = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64") if len(row["doc_ids"]) else [], "trained": np.asarray(row["roles"]) != UNSEEN,
            "n_tokens": lengths, "n_known": total((seen > 0).astype(np.int64)), "train_tokens": n_words,
            "base_score": total(np.log10((seen + 1) / (n_words + n_types + 1))), "score": total(np.log10(chance)),
        })

    deleted_pages = pages.where("left_out").groupBy("page").cogroup(totals.where("left_out").groupBy("page"))
    observed = deleted_pages.applyInPandas(held_out_words, "bucket int, pair int, word int, n long").groupBy(
        "bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()  # bounded by the steps, not by the corpus
    for name in ("pair", "word"):
        observed[name] = np.where(observed[name] == -9999, 0.0, np.exp2(observed[name].astype(float) / _STEPS))
    weights = learn_weights(observed)
    return pages.groupBy("page").cogroup(totals.groupBy("page")).applyInPandas(
        scores, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
