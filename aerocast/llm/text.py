"""Column expressions and helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"

_LONG_SPACE = re.compile(r"\s (?:\s|$)")
_LONG_SPACE_OR_MARKS = re.compile(r"\s\s|[.,](?<![^\W_].)|\0")


def full(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.octet_length(text) == F.char_length(text)  # all ASCII: the faster function does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, lower))


def split_words(text: Column) -> Column:
    """Words of a text: longest runs without ASCII white space."""
    trimmed = F.trim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\x0B\f\r]+")
    )


def count_words(text: Column) -> Column:
    """Number of words of a text, a long; null counts as no words."""
    return F.size(split_words(full(text))).cast("long")


def token_pieces(text: str) -> list[str]:
    """Cut ``text`` where byte-pair tokenisers that keep " word", punctuation
    and white space apart cut it as well, so that the ids of the pieces make up
    those of the text and can be remembered by piece.

    The cuts are before spaces, around line ends, and before a comma or full
    stop after a letter or digit.  Where such a mark stands elsewhere, or white
    space in a row, only spaces after other characters are sure cuts; a text
    with longer runs around spaces stays whole.
    """
    if not _LONG_SPACE_OR_MARKS.search(text):
        marked = text.replace(" ", "\0 ").replace(",", "\0,").replace(".", "\0.").replace("\n", "\0\n\0")
        return marked.split("\0")
    if _LONG_SPACE.search(text):
        return [text]
    first, *rest = text.split(" ")
    return [first, *(" " + piece for piece in rest)]


class Remembered:
    """Encoded pieces of text, the most recent ones: about ``size`` bytes."""

    #: Longer pieces seldom come again.
    LONGEST = 100

    def __init__(self, size: int = 128 << 20):
        self.half = size // 2
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.used = 0

    def encode(self, pieces: list[str], make: Callable[[list[str]], Iterable[bytes]]) -> bytes:
        """The codes of all pieces, one after another; ``make`` gives those of
        the distinct pieces that are not at hand."""
        found = list(map(self.recent.get, pieces))
        if None in found:
            missing = {piece: self.older.get(piece) for piece, codes in zip(pieces, found) if codes is None}
            new = [piece for piece, codes in missing.items() if codes is None]
            missing.update(zip(new, make(new)))
            found = [missing[piece] if codes is None else codes for piece, codes in zip(pieces, found)]
            for piece, codes in missing.items():
                if len(piece) < self.LONGEST:
                    self.recent[piece] = codes
                    self.used += len(piece) + len(codes) + 200  # two objects and an entry
            if self.used > self.half:
                self.recent, self.older, self.used = {}, self.recent, 0
        return b"".join(found)


def small_parts(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """The array in parts of about ``size`` bytes of text, each of one text at
    least, so that what is made of them stays small in memory."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(start, stop - start)


def small_batches(spark: SparkSession) -> None:
    """Let Python tasks get 1,000 rows at a time: texts are long, and the usual
    10,000 take hundreds of megabytes in each worker.  The setting holds for the
    session, since Spark reads it when a job runs."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
