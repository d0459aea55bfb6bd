"""The corpus operators applied to a stored ``documents`` table, each with its
production parameters and over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm import byte_bpe, exact_dedup, language_id, licenses, mixing, periodic_runs, quality, repeated_lines, resampling, scoring, sharding, simhash, token_files
from aerocast.llm.text import full
from aerocast.session import read_table, work_dir


def _fold(folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with profiles learned from the
    labelled documents outside fold 1 of 3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    found = simhash.near_groups(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document and which of them stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest
    of the bytes decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, remember=128 << 20).drop("text"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    found = mixing.plan_mix(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document after a uniform shuffle into 16
    shards of equal row counts."""
    text = full("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = quality.judge(read_table(spark, folder, "documents"))
    failed = quality.fails_base_rules()
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"), "char_distance", "word_distance",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that every document is or names in a line of its own."""
    return licenses.scan(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids in token files, as
    read back from them."""
    path = f"{work_dir(spark, 'tokens')}/documents"
    token_files.write_tokens(read_table(spark, folder, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, by a model of the documents
    outside fold 2 of 7."""
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    return scoring.score(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document by its likeness to the ``benchmark``
    texts, and the rank of the tenth that is drawn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = resampling.resample(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines and of dropped lines of every document, and the digest
    of what stays of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(full("text"), 256).alias("kept_sha256")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its strongest run, and the
    digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    line = lambda run: F.concat_ws(",", run.start, run.length, run.period)
    runs = F.array_join(F.concat(F.transform("runs", line), F.array(F.lit(""))), "\n")  # each line ends in a line feed
    strongest = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.floor(1000 * strongest.length / strongest.period).alias("exponent_milli"),
        F.sha2(runs, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
