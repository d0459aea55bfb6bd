"""Token files: the ids of all documents in order of their id, compressed by a
static range coder and readable in parallel.

A token file set is a Parquet folder.  Each row is a block: the ids of some
documents, one after another, about two million in all, as rANS output with its
frequency table, checkpoints and checksums, and the documents' ids and lengths.
``part`` and ``block`` give the order of the blocks.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerocast.llm import rans
from aerocast.llm.text import Remembered, token_pieces

END_ID = 2
BLOCK_IDS = 1 << 21


def default_tokenizer() -> str:
    """The tokeniser file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class DocumentEncoder:
    """Ids of texts by a byte-level tokeniser, remembered by piece of text."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary text
        self.remembered = Remembered()

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for made in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield array("I", made.ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.remembered.encode(token_pieces(text or ""), self._encode_pieces), np.uint32)


@cache
def _loaded(content: bytes) -> DocumentEncoder:
    return DocumentEncoder(content)


SCHEMA = """part int, block int, n_ids long, doc_ids array<long>, lengths array<long>,
    symbols binary, shares binary, words binary, checksums binary, ends binary, states binary"""
_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())),
    *((name, pa.binary()) for name in ("symbols", "shares", "words", "checksums", "ends", "states")),
])


def _pack(part: int, block: int, doc_ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(texts)
    table = rans.Frequencies.of(*np.unique(ids, return_counts=True))
    made = rans.encode(ids, table)
    columns = [part, block, made.n, doc_ids, [len(text) for text in texts], table.symbols.tobytes(), table.shares.tobytes(),
               made.words.tobytes(), made.checksums.tobytes(), made.ends.tobytes(), made.states.tobytes()]
    return pa.record_batch([pa.array([value], field.type) for value, field in zip(columns, _ARROW)], schema=_ARROW)


def write_tokens(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Writes the ids of all texts to a new folder, by ascending document id,
    ``end_id`` after each.  A null text is empty; null ids come first, and rows
    with equal ids are ordered by text.

    ``tokenizer`` is the path of a byte-level tokeniser file that the driver
    can open; its few megabytes go to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer or default_tokenizer(), "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        encoder, part = _loaded(content.value), TaskContext.get().partitionId()
        block, size, doc_ids, texts = 0, 0, [], []
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for identity, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(identity)
                texts.append(np.r_[encoder.encode(value.as_py()), end])
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    yield _pack(part, block, doc_ids, texts)
                    block, size, doc_ids, texts = block + 1, 0, [], []
        if texts:
            yield _pack(part, block, doc_ids, texts)

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids``, the ids as little-endian
    unsigned 32-bit integers.  A damaged block raises an error."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, n, doc_ids, lengths, *packed, before = (column[row].as_py() for column in batch.columns)
                kinds = (np.uint32, np.uint32, np.uint32, np.uint32, np.int64, np.uint64)
                symbols, shares, words, checksums, ends, states = map(np.frombuffer, packed, kinds)
                coded = rans.Block(n, words, checksums, ends, states.reshape(-1, rans.LANES))
                ids = rans.decode(coded, rans.Frequencies(symbols, shares)).astype("<u4")
                stops = np.cumsum(lengths)
                for at in range(0, len(stops), 1000):
                    some = slice(at, at + 1000)
                    yield pa.record_batch([
                        pa.array(doc_ids[some], pa.int64()), pa.array(before + stops[some] - lengths[some]),
                        pa.array(lengths[some], pa.int64()),
                        pa.array([ids[stop - n:stop].tobytes() for stop, n in zip(stops[some], lengths[some])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    # files in order, then the blocks of each: no window holds more than a row a file, or a file's blocks
    earlier = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", earlier(Window.orderBy("part")).alias("file_start")
    )
    starts = sizes.withColumn("inside", earlier(Window.partitionBy("part").orderBy("block"))).join(files, "part").select(
        "part", "block", (F.col("file_start") + F.col("inside")).alias("before")
    )
    return blocks.join(starts, ["part", "block"]).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
