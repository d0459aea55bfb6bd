"""Byte-level BPE encoding in linear time, and decoding.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over
the vocabulary finds the longest token at each place of a text.  Encoding takes
it and turns to shorter ones, or steps back, where it doesn't fit the one
before it: two tokens fit if merging their joined bytes gives these two tokens
again.  A sequence whose neighbours all fit is exactly what the merges give.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.text import Remembered, small_parts, token_pieces

#: How the published rank files split text into pieces that are merged alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs of tokens whose fit a task remembers: about 25 MB.
FITS_REMEMBERED = 1 << 18


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class ByteBpe:
    """Encoder and decoder for a rank file: a line for each token with its
    bytes in base 64 and its id, which is also its merge rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.ranks = {token.decode("latin-1"): rank for rank, token in self.tokens.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(pattern).findall
        self.known_fits: dict[int, bool] = {}
        self.shorter = cache(self._shorter)
        self.remembered = Remembered()

    @cached_property
    def find(self) -> ahocorasick.Automaton:
        """All tokens in one automaton; only encoding needs it."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            found.add_word(token, rank)
        found.make_automaton()
        return found

    def merge(self, piece: str) -> list[str]:
        """The merges as defined: join the neighbours of lowest rank, over and over."""
        parts = list(piece)
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, k = min(ranked)
            if rank == len(self.ranks):
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side as they are."""
        pair = left << 32 | right
        known = self.known_fits.get(pair)
        if known is None:
            if len(self.known_fits) >= FITS_REMEMBERED:
                self.known_fits.clear()
            a, b = (self.tokens[token].decode("latin-1") for token in (left, right))
            known = self.known_fits[pair] = self.merge(a + b) == [a, b]
        return known

    def _shorter(self, token: int) -> int | None:
        """The longest token that ``token`` starts with, other than itself."""
        text = self.tokens[token].decode("latin-1")
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        chosen: list[int] = []
        at, tokens, known, find, longest = 0, self.tokens, self.known_fits.get, self.find.iter_long, self.longest
        while at < len(piece):
            end, token = next(find(piece[at:at + longest]), (0, None))
            if token is None or end + 1 != len(tokens[token]):
                raise ValueError("the vocabulary lacks a byte of the text")
            # only one sequence of fitting tokens leads to a place, so none is tried twice
            while token is None or chosen and not (known(chosen[-1] << 32 | token) or self.fits(chosen[-1], token)):
                if token is None:
                    token = chosen.pop()
                    at -= len(tokens[token])
                token = self.shorter(token)
            chosen.append(token)
            at += len(tokens[token])
        return chosen

    def _encode_part(self, part: str) -> bytes:
        pieces = (piece.encode("utf-8", "surrogatepass").decode("latin-1") for piece in self.split(part))
        return array("i", [token for piece in pieces for token in self.encode_piece(piece)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, without special tokens; none for null."""
        codes = self.remembered.encode(token_pieces(text or ""), lambda new: map(self._encode_part, new))
        return np.frombuffer(codes, np.int32)

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def _loaded(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *values]))


def _added(docs: DataFrame, source: str, name: str, kind: str, convert) -> DataFrame:
    """``docs`` with a column ``name`` made from ``source`` by a function of
    Arrow arrays; it replaces a column of that name."""
    made = F.arrow_udf(convert, kind)
    row = F.struct(*(F.col(c) for c in docs.columns if c != name))
    return docs.select(row.alias("row"), made(F.col(source)).alias("made")).select("row.*", F.col("made").alias(name))


def encode(docs: DataFrame, text: str = "text", ranks: str | None = None,
           pattern: str = SPLIT_PATTERN, ids: str = "ids", remember: int = 32 << 20) -> DataFrame:
    """``docs`` with the token ids of each text; null and empty texts have none.

    Each Python worker keeps about ``remember`` bytes of encoded pieces, several
    times that with Python's own cost: more saves time, less saves memory.

    ``ranks`` is the path of a rank file that the driver can open; its few
    hundred kilobytes go to the tasks.
    """
    with open(ranks or default_ranks(), "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    def convert(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(table.value, pattern)
        bpe.remembered.half = remember // 2
        for batch in texts:
            for part in small_parts(batch):
                yield _lists([bpe.encode(text.as_py()) for text in part])

    convert.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return _added(docs, text, ids, "array<int>", convert)


def decode(docs: DataFrame, ids: str = "ids", ranks: str | None = None, decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each list of ids stands for; null for null."""
    with open(ranks or default_ranks(), "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    def convert(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(table.value, SPLIT_PATTERN)
        for batch in lists:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                yield pa.array([bpe.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in part], pa.binary())

    convert.__annotations__ = {"lists": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return _added(docs, ids, decoded, "binary", convert)
