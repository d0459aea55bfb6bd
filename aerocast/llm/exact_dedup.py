"""Exact de-duplication that moves only rows which may have a copy.

The first pass counts how many rows fall on each position of a Bloom filter
and keeps the positions hit more than once as bitmaps.  The second pass looks
every row up in these bitmaps: a row with a position of its own has no copy
and passes straight through, the others are grouped by the SHA-256 digest of
their text.  A false hit costs one row's move, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.text import full

#: Positions of the filter for each row: about 6 % of the single rows move.
BITS_PER_ROW = 16
#: Most positions of a filter, since every executor holds its bitmaps: 256 MB.
#: Beyond 130 million rows more of the single rows move, and nothing else changes.
MOST_BITS = 1 << 31

#: Parts that the rows of a group of equal texts are dealt into.
GROUP_PARTS = 1024


def filter_size(rows: int) -> int:
    """Positions of the filter for a number of rows: the next power of two."""
    return min(1 << (BITS_PER_ROW * max(rows, 1) - 1).bit_length(), MOST_BITS)


def _position(text: Column, filter_bits: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(filter_bits))


def repeated_positions(texts: DataFrame, text: str, filter_bits: int) -> DataFrame:
    """Bitmaps (``bucket``, ``bits``) of the filter positions that two or more
    rows hit.  Only eight-byte positions move, added up before the shuffle."""
    hits = texts.select(_position(full(text), filter_bits).alias("position"))
    return (
        hits.groupBy("position").count().where("count > 1")
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits"))
    )


def _with_repeat_flag(docs: DataFrame, text: str, filter_bits: int | None) -> DataFrame:
    """Rows as (``row``, ``digest``, ``maybe_repeated``)."""
    filter_bits = filter_bits or filter_size(docs.count())
    bitmaps = repeated_positions(docs, text, filter_bits)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.sha2(full(text), 256).alias("digest"),
        _position(full(text), filter_bits).alias("position"),
    ).withColumn("bucket", F.bitmap_bucket_number("position"))
    hit = F.expr("""getbit(
        bigint(conv(hex(substring(bits, int(bitmap_bit_position(position) div 8) + 1, 1)), 16, 10)),
        int(bitmap_bit_position(position) % 8))""") == 1
    # filter_bits / 8 bytes bound the bitmaps, whatever the number of rows
    return rows.join(F.broadcast(bitmaps), "bucket", "left").select(
        "row", "digest", F.coalesce(hit, F.lit(False)).alias("maybe_repeated")
    )


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                filter_bits: int | None = None) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  A null text equals the empty text.  A null
    id is smaller than any other; rows that share the largest id, or a group
    without any id, are all marked kept.  ``filter_bits`` follows from the
    number of rows if not given; it never changes the result.
    """
    narrow = _with_repeat_flag(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", filter_bits
    ).select(F.col("row.doc_id").alias("doc_id"), "digest", "maybe_repeated")
    single = narrow.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    maybe = narrow.where("maybe_repeated").select(
        "doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(GROUP_PARTS)).alias("part")
    )
    # a group's parts are summed up first, so no task gets all rows of a large group
    whole = Window.partitionBy("digest")
    groups = maybe.groupBy("digest", "part").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).select(
        "digest", "part", F.max("keep_id").over(whole).alias("keep_id"), F.sum("n").over(whole).alias("group_size")
    )
    repeated = maybe.join(groups, ["digest", "part"]).select("doc_id", "keep_id", "group_size", "digest")
    return single.union(repeated).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                filter_bits: int | None = None) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the
    largest id stays, and exactly one row if several share that id."""
    flagged = _with_repeat_flag(docs, text, filter_bits)
    single = flagged.where(~F.col("maybe_repeated")).select("row")
    identity = F.col("row").getField(doc_id)
    kept = flagged.where("maybe_repeated").groupBy("digest").agg(
        F.max_by("row", F.struct(identity.isNotNull(), identity)).alias("row")
    ).select("row")
    return single.union(kept).select("row.*")
