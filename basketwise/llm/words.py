"""Words and word-sequence hashes of whole Arrow text columns.

Spark hands the tasks Arrow batches. The functions here work on the bytes of a
batch at once, so a task spends some tens of nanoseconds on a word. A word is a
run of bytes other than space and the control characters 9 to 13; those bytes
never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time, which bounds a task's memory (one text is never split).
BLOCK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLED = 64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_AT = mix((np.arange(_TABLED * 256, dtype=np.uint64) + np.uint64(1)) * _BASE)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts (one more entry than rows)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(at) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a block of texts, in order."""

    #: A 64-bit hash of each word.
    hashes: np.ndarray
    #: The first and the past-last byte of each word.
    starts: np.ndarray
    ends: np.ndarray
    #: The first word of each text, and at the end the number of words.
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_of(self) -> np.ndarray:
        """The row of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts; ``lower`` treats A-Z as a-z."""
    if lower:
        data = _LOWER[data]
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[1:-1] = space[1:]
    edge[offsets] = True
    ends = np.flatnonzero(~space & edge[1:]) + 1
    return Words(_hash_words(data[~space], ends - starts), starts, ends, np.searchsorted(starts, offsets))


def _hash_words(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of a random number for each byte at its place in the word."""
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    kind = np.int32 if len(letters) < 1 << 22 else np.int64
    place = np.arange(len(letters), dtype=kind) - np.repeat(first.astype(kind), lengths)
    key = (place << 8) + letters
    if lengths.max() <= _TABLED:
        values = _BYTE_AT[key]
    else:
        values = mix((key.astype(np.uint64) + np.uint64(1)) * _BASE)
    return np.add.reduceat(values, first)


class Sequences:
    """Hashes of any runs of consecutive words, in constant time each."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self._inverse = np.full(n + 1, _BASE_INVERSE)
        self._inverse[0] = 1
        np.cumprod(self._inverse, out=self._inverse)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers[:n], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal runs get equal hashes, wherever they stand."""
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + length)


def windows(words: Words, size: int) -> np.ndarray:
    """The first word of every run of ``size`` words that lies in one text."""
    first = np.arange(len(words.hashes))
    return first[first + size <= np.repeat(words.offsets[1:], words.counts)]


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's bigint."""
    return pa.array(x.view(np.int64))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column of that name."""
    return batch.column(batch.schema.get_field_index(name))
