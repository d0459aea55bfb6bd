"""Target-distribution importance resampling: draws documents that look like
those of a target set.

The features of a text are its runs of one to ``words`` words, hashed into
buckets.  A bucket's gain says how much more common it is in the target set
than in the documents; a document's weight is the mean gain of its features.
Adding a Gumbel variate to each weight and taking the highest scores draws
without replacement, in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.text import small_parts
from aerocast.session import cut_lineage

#: What stands between words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Features:
    """How texts are turned into features."""

    words: int = 1
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text, and of every feature its text's number and its
        bucket.  A null text has none; A-Z counts as lower case."""
        split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
        word, text = pc.list_flatten(split), pc.list_parent_indices(split)
        filled = pc.not_equal(word, "")  # a separator at either end leaves an empty word
        coded = word.filter(filled).dictionary_encode()
        index = coded.indices.to_numpy().astype(np.int64)
        text = text.filter(filled).to_numpy().astype(np.int64)
        vocabulary = [entry.encode() for entry in coded.dictionary.to_pylist()]
        checksums = np.array([crc32(entry) for entry in vocabulary], np.int64)
        run, texts_of, buckets = index, [text], [checksums[index] % self.buckets]
        for longer in range(1, self.words):
            # runs that go on in the same text; each distinct pair of run and next word is hashed once
            inside = text[longer:] == text[:len(text) - longer]
            pairs = run[:len(index) - longer] * len(vocabulary) + index[longer:]
            distinct, number = np.unique(pairs[inside], return_inverse=True)
            start, last = np.divmod(distinct, max(1, len(vocabulary)))
            checksums = np.array([crc32(b" " + vocabulary[b], checksums[a]) for a, b in zip(start, last)], np.int64)
            run = np.zeros(len(inside), np.int64)
            run[inside] = number
            texts_of.append(text[longer:][inside])
            buckets.append(checksums[number] % self.buckets)
        return np.bincount(text, minlength=len(texts)), np.concatenate(texts_of), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, text: str = "text", features: Features = Features()) -> np.ndarray:
    """Features in each bucket over all texts.  Each task sends one number a
    bucket, and so many numbers reach the driver, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for part in small_parts(batch.column(0)):
                total += np.bincount(features.of(part)[2], minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(features.buckets, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target set to
    that in the raw documents, every bucket counted once more; rounded down."""
    ratios = (target + 1.0) * (raw.sum() + len(raw)) / ((raw + 1.0) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", features: Features = Features()) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the mean gain
    of the features rounded down (0 without any), in place of the text."""

    def work(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for part in small_parts(batch):
                words, text_of, bucket = features.of(part)
                n = np.bincount(text_of, minlength=len(part))
                total = np.bincount(text_of, gain[bucket], len(part)).astype(np.int64)  # exact below 2 ** 53
                yield pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (words, n, total // np.maximum(n, 1))],
                    ["n_words", "n_features", "weight"],
                )

    work.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    measure = F.arrow_udf(work, "n_words long, n_features long, weight long")
    made = ["n_words", "n_features", "weight"]
    others = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in docs.columns if c not in [text, *made]))
    found = docs.select(others.alias("row"), measure(F.col(text)).alias("made"))
    return found.select("row.*", "made.*").drop("_")


def gumbel(seed: int, identity: Column) -> Column:
    """Thousandths of a standard Gumbel variate that follows from the seed and
    the id (null: the empty text), rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.ln(-F.ln(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             doc_id: str = "doc_id", text: str = "text", features: Features = Features()) -> DataFrame:
    """``docs`` without their texts, with ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred
    are drawn: those with the highest scores, ties going to the smaller id.
    ``rank`` numbers them from 1, best first, and is null for all others.
    Columns of these names are replaced.  Repeated rows take part one by one; a
    null id is smaller than any other, and null texts have no words.  An empty
    target set gives all buckets their smoothed share alone.
    """
    gain = gains(bucket_counts(docs, text, features), bucket_counts(target, text, features))
    made = ["n_words", "n_features", "weight", "score", "rank"]
    others = F.struct(*(F.col(c) for c in docs.columns if c not in [text, *made]))
    rows = docs.select(others.alias("row"), F.col(doc_id).alias("identity"), F.col(text).alias("text"))
    scored = cut_lineage(weigh(rows, gain, "text", features).withColumn("score", F.col("weight") + gumbel(seed, F.col("identity"))))
    able = F.col("n_words") >= min_words
    # scores are whole numbers between about -50,000 and 70,000 for any input,
    # so one row a score is a small table: small enough to order in one task
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    ordered = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    ahead = levels.select("score", F.coalesce(F.sum("n").over(ordered), F.lit(0)).alias("ahead"), drawn.alias("drawn"))
    marked = scored.join(F.broadcast(ahead.where("ahead < drawn")), "score", "left").withColumn(
        "ahead", F.when(able, F.col("ahead"))
    )
    # the Gumbel variates spread equal weights over thousands of scores
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score", "ahead").orderBy("identity", "n_features", "weight"))
    ranked = marked.withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    return ranked.select("row.*", *made[:-1], F.col("rank").cast("long"))
