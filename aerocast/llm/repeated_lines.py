"""Removal of lines that many documents share, such as menus and footers.

Lines are compared by key: white space at both ends stripped, A-Z in lower case.
The documents that hold each key are counted by its digest; a key of enough
length in enough documents keeps its lines only in the document with the
largest id.  What stays of a text is put together again by line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.once import with_computed_once
from aerocast.llm.text import BLANKS, lower_ascii
from aerocast.session import cut_lineage

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _line_keys(text: Column, min_chars: int) -> Column:
    """For each line of a text the MD5 digest of its key, or null if it is short."""
    # one step after the other, so that each is worked out once for a line
    stripped = F.transform(F.split(text, "\n"), lambda line: F.when(F.octet_length(line) >= min_chars, F.trim(line, F.lit(BLANKS))))
    return F.transform(stripped, lambda line: F.when(F.char_length(line) >= min_chars, F.md5(lower_ascii(line))))


def shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Digests (``key``) of the lines of at least ``min_chars`` characters that
    stand in at least ``min_documents`` rows, and the largest id among these
    (``keep_id``).

    Each row names a key once, and the counts are added up before the shuffle,
    so a line that stands everywhere costs no more than any other.
    """
    once = F.array_compact(F.array_distinct(_line_keys(F.col(text), min_chars)))
    held = docs.select(F.col(doc_id).alias("doc_id"), F.explode(once).alias("key"))
    counted = held.groupBy(F.unhex("key").alias("key")).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keep_id"))
    return counted.where(F.col("documents") >= min_documents).select("key", "keep_id")


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without their shared lines, and with ``n_lines``, the lines of
    each text before, and ``n_dropped``; columns of these names are replaced.

    A null text is one empty line and stays null; a text that loses all its
    lines is empty.  Repeated rows count as documents of their own, and those
    that share the largest id all keep the line.  A null id is smaller than any
    other.  Of a line that very many documents hold, the join deals out the
    rows over several tasks (adaptive skew joins).
    """
    shared = cut_lineage(shared_lines(docs, doc_id, text, min_chars, min_documents))
    # equal for rows that lose the same lines, so ids need not be unique
    identity = [F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias(f"row_{seed}") for seed in "ab"]
    lines = docs.select(
        *identity, F.col(doc_id).alias("doc_id"), F.posexplode(_line_keys(F.col(text), min_chars)).alias("line", "key")
    ).where("key is not null").withColumn("key", F.unhex("key"))
    dropped = (
        lines.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy("row_a", "row_b").agg(F.collect_set("line").alias("dropped"))
    )
    marked = docs.select(F.struct("*").alias("row"), *identity).join(dropped, ["row_a", "row_b"], "left")
    split = with_computed_once(marked, ["row", "dropped"], lines=F.split(F.coalesce(F.col("row").getField(text), F.lit("")), "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(kept, lambda line: F.get("lines", line)), "\n")
    made = {
        text: F.when(F.col("dropped").isNull(), F.col("row").getField(text)).otherwise(rest),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in made]
    return split.select(*others, *(value.alias(name) for name, value in made.items()))
