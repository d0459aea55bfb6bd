"""Order-dependent operators that stay parallel when one key is hot.

A plain ``Window.partitionBy(station).orderBy(time)`` sends every reading
of a station to one task; a calibration site that reports every few
seconds can hold a large share of all rows.  These helpers split each
ordered series into time buckets, do the row-level work inside
(key, bucket) groups, and carry what crosses a bucket boundary through a
small per-bucket table:

* ``global_rank`` numbers rows 1..n in order: bucket counts, running sums
  over that small table (bucket by bucket inside coarser buckets, if given),
  then ``row_number`` inside each bucket.
* ``following_values`` gives the values 1..k rows ahead: each bucket
  borrows the first k rows of the buckets after it, then ``lead`` runs
  inside the bucket.
* ``prior_max`` gives the largest earlier value: bucket maxima, a running
  maximum over the bucket table, then a running maximum inside the bucket.
* ``running_sums`` adds up columns in value order, in ranges that Spark
  samples from the data, since plain values have no natural bucket.

The bucket must not decrease along the order within a key (a time bucket
of the leading order column does that).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.session import cut_lineage

_B = "_bucket"


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide slot holding a TIMESTAMP_NTZ, counted
    from 1970-01-01 in the timestamp's own clock (no zone conversion)."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor((days * 86400 + second_of_day) / F.lit(seconds)).cast("long")


def _join_bucket_table(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    other = table.select(*[F.col(c).alias(f"_r{c}") for c in keys], *[c for c in table.columns if c not in keys])
    renamed = {c: f"_r{c}" for c in keys}
    cond = reduce(lambda a, b: a & b, [df[c] == other[renamed[c]] for c in keys])
    return df.join(other, cond, "inner").drop(*renamed.values())


def _rows_before(counts: DataFrame, keys: list[str], levels: list[str]) -> DataFrame:
    """``counts`` (rows ``_n`` of each bucket) with ``_before``, the rows of all
    earlier buckets.  The running sum restarts in each coarser bucket, whose own
    rows before it are added; only the coarsest level is summed in one go."""
    *coarser, finest = levels
    group = keys + coarser
    inside = (Window.partitionBy(*group) if group else Window).orderBy(finest).rowsBetween(Window.unboundedPreceding, -1)
    own = counts.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    if not coarser:
        return own
    above = _rows_before(counts.groupBy(*group).agg(F.sum("_n").alias("_n")), keys, coarser)
    joined = _join_bucket_table(own, above.select(*group, F.col("_before").alias("_above")), group)
    return joined.withColumn("_before", F.col("_before") + F.col("_above")).drop("_above")


def global_rank(
    df: DataFrame,
    order_cols: list[str],
    buckets: Column | list[Column],
    partition_cols: list[str] | None = None,
    rank_col: str = "rank",
    total_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_cols``
    order within ``partition_cols`` (the whole frame when empty), and when
    ``total_col`` is given, the partition's row count.

    ``order_cols`` must be unique within a partition.  ``buckets`` are one or
    more levels, coarsest first, each of which must not decrease along the
    order inside the one before.  Equals a single ``row_number`` window, but no
    task holds more than one bucket of the finest level, or one row for each
    coarsest bucket.
    """
    keys = list(partition_cols or [])
    levels = {f"{_B}_{k}": b for k, b in enumerate(buckets if isinstance(buckets, list) else [buckets])}
    b = df.withColumns(levels)
    counts = b.groupBy(*keys, *levels).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _rows_before(counts, keys, list(levels)).drop("_n")
    if total_col:
        totals = counts.groupBy(*keys).agg(F.sum("_n").cast("long").alias(total_col))
        # without keys this is one row
        offsets = _join_bucket_table(offsets, totals, keys) if keys else offsets.join(F.broadcast(totals))
    joined = _join_bucket_table(b, offsets, [*keys, *levels])
    inner = Window.partitionBy(*keys, *levels).orderBy(*order_cols)
    return joined.withColumn(
        rank_col, (F.col("_before") + F.row_number().over(inner)).cast("long")
    ).drop(*levels, "_before")


def following_values(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    value_col: str,
    k: int,
    name: str,
) -> DataFrame:
    """Add ``name.format(i)`` for i = 1..k: ``value_col`` of the i-th
    following row in ``order_cols`` order within ``partition_cols``; null
    past the end.  ``order_cols`` must be unique within a partition.

    Equals ``lead(value_col, i)`` over the whole partition.  Each bucket
    borrows the first k rows that follow it (they are the first rows of the
    next non-empty buckets); the borrowed rows come from a small table of
    at most k rows per bucket.
    """
    b = df.withColumn(_B, bucket).withColumn("_borrowed", F.lit(False))
    by_bucket = Window.partitionBy(*partition_cols, _B).orderBy(*order_cols)
    heads = (
        b.withColumn("_rn", F.row_number().over(by_bucket))
        .filter(F.col("_rn") <= k)
        .select(*partition_cols, _B, *order_cols, value_col)
    )
    preceding = Window.partitionBy(*partition_cols).orderBy(_B, *order_cols).rowsBetween(-k, -1)
    borrowed = (
        heads.withColumn("_earlier", F.array_distinct(F.collect_list(_B).over(preceding)))
        .select(
            *partition_cols,
            F.explode(F.filter(F.col("_earlier"), lambda x: x < F.col(_B))).alias(_B),
            *order_cols,
            value_col,
            F.lit(True).alias("_borrowed"),
        )
    )
    both = b.unionByName(borrowed, allowMissingColumns=True)
    leads = [F.lead(value_col, i).over(by_bucket).alias(name.format(i)) for i in range(1, k + 1)]
    return both.select("*", *leads).filter(~F.col("_borrowed")).drop(_B, "_borrowed")


def prior_max(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest non-null ``value_col`` among the rows
    strictly before each row in ``order_cols`` order within
    ``partition_cols``; null for the first row."""
    b = df.withColumn(_B, bucket)
    per_bucket = b.groupBy(*partition_cols, _B).agg(F.max(value_col).alias("_bmax"))
    before = Window.partitionBy(*partition_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prev = per_bucket.select(*partition_cols, _B, F.max("_bmax").over(before).alias("_prev"))
    joined = _join_bucket_table(b, prev, partition_cols + [_B])
    inner = Window.partitionBy(*partition_cols, _B).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return joined.withColumn(
        name, F.greatest(F.col("_prev"), F.max(value_col).over(inner))
    ).drop(_B, "_prev")


def running_sums(df: DataFrame, partition_cols: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Add ``<value>_so_far`` for each of ``value_cols``: its sum over the rows
    up to and including this one in ``order_col`` order within
    ``partition_cols``.  ``order_col`` must be unique within a partition."""
    # written once, since sampling the ranges again could move their borders
    ranged = cut_lineage(df.repartitionByRange(*partition_cols, order_col).withColumn(_B, F.spark_partition_id()))
    sums = ranged.groupBy(*partition_cols, _B).agg(*(F.sum(c).alias(c) for c in value_cols))
    before = Window.partitionBy(*partition_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(*partition_cols, _B, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in value_cols))
    inside = Window.partitionBy(*partition_cols, _B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = _join_bucket_table(ranged, earlier, [*partition_cols, _B])
    return joined.withColumns(
        {f"{c}_so_far": F.col(f"_{c}_before") + F.sum(c).over(inside) for c in value_cols}
    ).drop(_B, *(f"_{c}_before" for c in value_cols))
