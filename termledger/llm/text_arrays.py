"""Texts of an Arrow batch as numpy arrays: bytes, words, lines and their hashes.

Spark hands a task its rows in Arrow batches. The functions here look at all
texts of a slice of such a batch at once, so no Python runs per word.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). None of
these occurs inside a multi-byte UTF-8 character, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20
LONG_BYTES = 256

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result (a one-to-one function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2^64, grown when longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.ones(max(n, SLICE_BYTES + 1), dtype=np.uint64)
            steps[1:] = _BASE
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Texts:
    """Some texts: their UTF-8 bytes end to end, and where each begins and the last ends."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def count_bytes(self, chars: bytes) -> np.ndarray:
        table = np.zeros(256, dtype=bool)
        table[list(chars)] = True
        return self.per_text(table[self.data])

    @cached_property
    def is_word_byte(self) -> np.ndarray:
        return ~_IS_SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word, in order."""
        inside = np.concatenate([self.is_word_byte, [False]])
        before = np.concatenate([[False], self.is_word_byte])
        cuts = self.offsets[:-1]
        starts = inside & ~before
        starts[cuts] = inside[cuts]
        ends = before & ~inside
        ends[cuts] = before[cuts]
        return np.flatnonzero(starts[:-1]), np.flatnonzero(ends)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Where the words of each text begin in `words`."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _POWERS.upto(len(self.data))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[self.data] * up, dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes; equal stretches have equal hashes."""
        _, down = _POWERS.upto(len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def strong_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like `hashes`, but different stretches don't share one even where long patterns are made to do so.

        Sums of powers modulo 2^64 can be made equal for two patterns of about a
        thousand bytes. So long stretches are hashed one by one.
        """
        found = self.hashes(starts, ends)
        for k in np.flatnonzero(ends - starts > LONG_BYTES).tolist():
            found[k] = xxhash.xxh3_64_intdigest(self.data[starts[k] : ends[k]])
        return found

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.strong_hashes(*self.words)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text of every line; a text of n line feeds has n + 1 lines."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([feeds, self.offsets[1:]])
        of = np.concatenate([np.arange(len(self)), np.searchsorted(self.offsets, feeds, "right") - 1])
        order = np.lexsort((starts, of))
        of_end = np.concatenate([np.searchsorted(self.offsets, feeds, "right") - 1, np.arange(len(self))])
        return starts[order], ends[np.lexsort((ends, of_end))], of[order]


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of a string column; null counts as empty."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows of a batch whose texts together hold about `most` bytes, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        part = batch.slice(at, to - at)
        yield part, texts_of(part.column(column))
        at = to


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    if len(keys) < 2:
        return np.zeros(len(keys), dtype=bool)
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), dtype=bool)
    found = np.searchsorted(again, keys)
    return again[np.minimum(found, len(again) - 1)] == keys
