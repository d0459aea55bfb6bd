"""A static range asymmetric numeral system (rANS) for token ids.

Ids are cut into sections of equal length that share one frequency table and
can be decoded alone.  Within a section symbols are dealt over interleaved
lanes, each a coder state of its own.  A section has a checkpoint, the states
and the place in the output from which it is decoded, and a checksum of its
symbols.  All sections of a block are coded side by side.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

PRECISION = 20  # bits of the frequencies' total
LANES = 32
SECTION = 1 << 14  # symbols between two checkpoints

_LOW = np.uint64(1 << 31)  # states stay from here up to 2^63; output goes in words of 32 bits
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


class CorruptBlock(ValueError):
    """Decoded symbols don't have the checksum they were written with."""


@dataclass(frozen=True)
class Frequencies:
    """Symbols in ascending order and their shares of 2^20, at least 1 each."""

    symbols: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, counts: np.ndarray) -> Frequencies:
        """A table for symbols (up to 2^19 different ones) by their counts."""
        room = (1 << PRECISION) - len(symbols)
        exact = counts.astype(np.float64) / max(1, counts.sum()) * room
        shares = np.floor(exact).astype(np.int64) + 1
        if len(symbols):
            shares[np.argmax(shares)] += (1 << PRECISION) - shares.sum()
        return cls(symbols.astype(np.uint32), shares.astype(np.uint32))

    def starts(self) -> np.ndarray:
        return np.r_[0, np.cumsum(self.shares, dtype=np.uint64)[:-1]].astype(np.uint64) if len(self.shares) else np.empty(0, np.uint64)


@dataclass(frozen=True)
class Block:
    """Encoded symbols: their number, the output words, and for each section
    its checksum, the end of its words and the states of its lanes."""

    n: int
    words: np.ndarray
    checksums: np.ndarray
    ends: np.ndarray
    states: np.ndarray


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[at:at + SECTION].astype("<u4").tobytes()) for at in range(0, len(ids), SECTION)], np.uint32)


def encode(ids: np.ndarray, table: Frequencies) -> Block:
    """Encodes ids, all of which the table holds."""
    sections = -(-len(ids) // SECTION)
    steps = min(SECTION, len(ids)) if sections < 2 else SECTION
    steps = -(-steps // LANES)
    place_of = np.zeros(int(table.symbols[-1]) + 1 if len(table.symbols) else 1, np.int32)
    place_of[table.symbols] = np.arange(len(table.symbols))
    padded = np.zeros(sections * steps * LANES, np.int32)  # the rest repeats the first symbol
    padded[:len(ids)] = place_of[ids]
    turns = padded.reshape(sections, steps, LANES)
    shares, starts = table.shares.astype(np.uint64), table.starts()
    states = np.full((sections, LANES), _LOW)
    out_words, out_sections = [], []
    number = np.broadcast_to(np.arange(sections, dtype=np.int32)[:, None], states.shape)
    for turn in range(steps - 1, -1, -1):
        symbol = turns[:, turn]
        share = shares[symbol]
        full = states >= share << np.uint64(63 - PRECISION)
        # later lanes first, as the decoder reads the words from the end
        out_words.append((states[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)[::-1])
        out_sections.append(number[full][::-1])
        states = np.where(full, states >> _WORD, states)
        whole = states // share
        states = (whole << _BITS) + (states - whole * share) + starts[symbol]
    words = np.concatenate([np.empty(0, np.uint32), *out_words])
    owner = np.concatenate([np.empty(0, np.int32), *out_sections])
    return Block(len(ids), words[np.argsort(owner, kind="stable")], _checksums(ids),
                 np.cumsum(np.bincount(owner, minlength=sections)).astype(np.int64), states)


def decode(block: Block, table: Frequencies) -> np.ndarray:
    """The ids of a block; raises :class:`CorruptBlock` if a checksum differs."""
    sections = len(block.checksums)
    steps = min(SECTION, block.n) if sections < 2 else SECTION
    steps = -(-steps // LANES)
    shares, starts = table.shares.astype(np.uint64), table.starts()
    slots = np.repeat(np.arange(len(shares), dtype=np.int32), table.shares)
    states, at = block.states.copy(), block.ends.copy()
    turns = np.empty((sections, steps, LANES), np.int32)
    words = block.words.astype(np.uint64)
    for turn in range(steps):
        slot = states & _MASK
        symbol = slots[slot.astype(np.int64)]
        turns[:, turn] = symbol
        states = shares[symbol] * (states >> _BITS) + slot - starts[symbol]
        empty = states < _LOW
        taken = np.cumsum(empty, axis=1)
        read = (at[:, None] - taken)[empty]
        if len(read) and (read.min() < 0):
            raise CorruptBlock("words are missing")
        states[empty] = (states[empty] << _WORD) | words[read]
        at -= taken[:, -1]
    ids = table.symbols[turns.reshape(-1)[:block.n]] if block.n else np.empty(0, np.uint32)
    if not np.array_equal(_checksums(ids), block.checksums):
        raise CorruptBlock("checksum differs")
    return ids
