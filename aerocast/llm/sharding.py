"""A uniform shuffle of rows into shards of exact sizes.

Rows lie in blocks.  How many rows each block sends to each shard is drawn
first, as a random matrix with the given row and column sums (multivariate
hypergeometric), which is how a uniform shuffle would spread them.  Each block
then permutes its rows and sends the drawn numbers, and each shard permutes
what it gets.  All randomness comes from hashes of row contents and the seed,
so a task that runs again gives the same rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
SEED = 42
#: Rows that one task sorts at a time, on average.
BLOCK_ROWS = 100_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` from ``good + bad``, for totals of
    any size: by inversion, over all counts within 40 deviations of the mode."""
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    reach = 40 + int(40 * (draws * max(good, 1) / (good + bad or 1)) ** 0.5)
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.r_[0.0, np.cumsum(steps)]
    weights = np.exp(weights - weights.max())
    return low + int(np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), "right").clip(max=len(weights) - 1))


def communication_matrix(block_rows: list[int], shards: int, seed: int = SEED) -> list[list[int]]:
    """Rows that each block sends to each shard, drawn as by a uniform shuffle;
    the shards' totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for rows in block_rows:
        sent, left, after = [], rows, sum(room)
        for k in range(shards):
            after -= room[k]
            n = hypergeometric(rng, room[k], after, left)
            sent.append(n)
            left -= n
            room[k] -= n
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's
    place in its shard from 0 without gaps; both replace columns of that name.

    Shard sizes differ by one at most.  Equal rows get places of their own.
    Map columns are left out of the hash that orders the rows.
    """
    given = rows.drop("shard", "slot")
    hashed = [f.name for f in given.schema.fields if "map<" not in f.dataType.simpleString()]
    total = rows.count()
    blocks = max(1, -(-total // block_rows))
    own = [F.col(f"row.`{name}`") for name in hashed]
    keyed = given.select(F.struct("*").alias("row")).select(
        "row", F.xxhash64(F.lit(seed), *own).alias("first"), F.xxhash64(F.lit(seed + 1), *own).alias("second")
    ).withColumn("block", F.pmod("first", F.lit(blocks)))

    counts = {r.block: r["count"] for r in keyed.groupBy("block").count().collect()}  # a row a block
    matrix = communication_matrix([counts.get(k, 0) for k in range(blocks)], shards, seed)
    ends = rows.sparkSession.createDataFrame(
        [(k, np.cumsum(sent).tolist()) for k, sent in enumerate(matrix)], "block long, ends array<long>"
    )
    # permute each block, then send its first rows to shard 0, the next to shard 1, and so on
    order = Window.partitionBy("block").orderBy("first", "second")
    sent = (
        keyed.withColumn("place", F.row_number().over(order)).join(ends, "block")
        .select("row", "second", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"))
    )
    # permute each shard: by ranges of the second hash, so that no task sorts a whole shard
    parts = max(1, blocks // shards)
    sent = sent.withColumn("part", F.floor((F.shiftrightunsigned("second", 11) / 2.0**53) * parts))
    sizes = sent.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("second")
    return (
        sent.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["shard", "part"])
        .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
