"""Mixing sources to target weights by cube-method balanced sampling.

Each source gets a share of all words by its weight.  A document of a source
whose target is r times its size is taken floor(r) times, and once more with
probability r - floor(r).  The cube method draws these last copies: within
blocks of documents it moves the probabilities along directions that change
neither the expected number of words nor of documents, until all but two of a
block are 0 or 1.  What is left over meets in ever larger blocks, and the one
or two documents of a source left at the end are drawn by their probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.text import count_words, full
from aerocast.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 42
BLOCK_ROWS = 5_000
_EPS = 1e-9


def targets(sizes: Sequence[int], weights: Sequence[float], max_copies: float = MAX_COPIES) -> list[float]:
    """Words wanted of each source: shares of the total by weight, where a
    source gives at most ``max_copies`` times its size and the excess is
    shared again by weight."""
    wanted = [0.0] * len(sizes)
    open_sources = [k for k, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_sources:
        unit = left / sum(weights[k] for k in open_sources)
        full_sources = [k for k in open_sources if weights[k] * unit > max_copies * sizes[k]]
        for k in full_sources or open_sources:
            wanted[k] = float(max_copies * sizes[k]) if full_sources else weights[k] * unit
            left -= wanted[k]
        open_sources = [k for k in open_sources if k not in set(full_sources)] if full_sources else []
    return wanted


def source_targets(docs: DataFrame, source: str = "source", text: str = "text",
                   weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(``source``, ``source_size``, ``source_docs``, ``target``) of each
    source; weights go round the sources by code point, null last."""
    totals = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(count_words(F.col(text))).alias("source_size"), F.count("*").alias("source_docs")
    ).orderBy(F.col("source").asc_nulls_last()).collect()  # a row for each source
    wanted = targets([t.source_size for t in totals],
                     [weights[k % len(weights)] for k in range(len(totals))], max_copies)
    return docs.sparkSession.createDataFrame(
        [(t.source, t.source_size, t.source_docs, w) for t, w in zip(totals, wanted)],
        "source string, source_size long, source_docs long, target double",
    )


def flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Moves chances until at most two lie between 0 and 1; the sums of
    ``chance`` and of ``chance * size`` stay."""
    chance = chance.copy()
    waiting = [k for k in rng.permutation(len(chance)).tolist() if _EPS < chance[k] < 1 - _EPS]
    draws = rng.random(len(waiting) + 1).tolist()
    held: list[list[float]] = []  # index, size, chance of those that move
    while waiting or len(held) == 3:
        if len(held) < 3:
            k = waiting.pop()
            held.append([k, float(size[k]), float(chance[k])])
            continue
        (_, s0, _), (_, s1, _), (_, s2, _) = held
        way = (s1 - s2, s2 - s0, s0 - s1)
        if not any(way):
            way = (1.0, -1.0, 0.0)
        ahead = min((1 - h[2]) / w if w > 0 else h[2] / -w for h, w in zip(held, way) if w)
        back = min(h[2] / w if w > 0 else (1 - h[2]) / -w for h, w in zip(held, way) if w)
        step = ahead if draws.pop() * (ahead + back) < back else -back
        for h, w in zip(held, way):
            h[2] += step * w
            chance[h[0]] = h[2] = 0.0 if h[2] < _EPS else 1.0 if h[2] > 1 - _EPS else h[2]
        held = [h for h in held if 0 < h[2] < 1]
    return np.where(chance < _EPS, 0.0, np.where(chance > 1 - _EPS, 1.0, chance))


def land(chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draws what the flight has left; the number taken differs from the sum
    of the chances by less than one."""
    steps = np.floor(np.cumsum(chance) + rng.random() - _EPS)
    return np.diff(steps, prepend=0.0).clip(0, 1)


def times_taken(units: DataFrame, seed: int = SEED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often each unit is taken.

    ``units`` has ``source``, ``key`` (long), ``size``, ``source_docs`` and
    ``ratio`` (target by size of the source).  Returns ``source``, ``key`` and
    ``times``.  The same units give the same result in any order.
    """
    schema = "source string, key long, size long, blocks long, whole long, chance double"

    def settle(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "size"], ignore_index=True)
        blocks, block = int(rows["blocks"].iloc[0]), group[-1]
        rng = np.random.default_rng([seed, blocks, int(block), int(rows["key"].iloc[0]) % 2**63])
        chance = flight(rows["size"].to_numpy(), rows["chance"].to_numpy(), rng)
        rows["chance"] = land(chance, rng) if blocks == 1 else chance
        return rows[["source", "key", "size", "blocks", "whole", "chance"]]

    rows = units.select(
        "source", "key", "size",
        F.ceil(F.col("source_docs") / block_rows).alias("blocks"),
        F.floor("ratio").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("chance"),
    )
    most = rows.agg(F.max("blocks")).first()[0] or 1
    settled = []
    for _ in range(1 + math.ceil(math.log(max(most, 1), block_rows // 4) + _EPS)):
        moved = cut_lineage(
            rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "key"), "blocks"))
            .groupBy("source", "blocks", "block").applyInPandas(settle, schema)
        )
        between = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(moved.where(~between))
        # two units a block are left at most
        rows = moved.where(between).withColumn("blocks", F.ceil(F.col("blocks") * 4 / block_rows))
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result.select("source", "key", (F.col("whole") + F.col("chance")).cast("long").alias("times"))


def plan_mix(docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text",
             weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often each document is taken.

    Returns ``key`` (a hash of source, id and text), ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``times``, one row for
    each document.  Rows with the same source, id and text are one unit of the
    draw and are taken equally often.  A source without words has target 0.
    """
    sources = source_targets(docs, source, text, weights, max_copies)
    narrow = cut_lineage(docs.select(
        document_key(source, doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
    ))
    sized = narrow.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    units = sized.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.first("source_docs").alias("source_docs"),
        F.first(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).alias("ratio"),
    )
    times = times_taken(units, seed).select("key", "times")
    return sized.join(times, "key").drop("source_docs")


def document_key(source: str, doc_id: str, text: str):
    """Hash that names a document in the draw."""
    return F.xxhash64(F.col(source), F.col(doc_id), full(text))


def mix(docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The mixed corpus: each document as many times as it is taken."""
    times = plan_mix(docs, source, doc_id, text, **settings).select("key", "times").where("times > 0").distinct()
    return (
        docs.select(F.struct("*").alias("row"), document_key(source, doc_id, text).alias("key"))
        .join(times, "key")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
        .select("row.*")
    )
