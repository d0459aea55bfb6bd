"""Prepares a corpus of documents for training: keeps what is text in some
language, drops exact and near copies, mixes the sources to their weights and
encodes the result as token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet in the session's checkpoint folder and read again as the
next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm import byte_bpe, exact_dedup, language_id, mixing, simhash
from aerocast.session import read_table, work_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language was found; it fills in a missing label.
    Null texts and those without a letter go; repeated rows stay repeated."""
    find = language_id.detector(language_id.learn_profiles(docs))
    found = docs.select(F.struct("*").alias("row"), find(F.col("text")).getField("lang").alias("found"))
    known = found.where(F.col("found") != language_id.UNDETERMINED)
    return known.select(*(
        F.coalesce("row.lang", "found").alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns
    ))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id;
    repeated rows are copies too."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; rows that share an id, or
    have none, are judged by their texts like any other."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is a
    source of its own."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of the documents with the ids of
    their byte-level BPE tokens."""
    return byte_bpe.encode(docs).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
