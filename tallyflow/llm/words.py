"""Words, lines and their hashes for whole Arrow columns of text at once.

A word is a run of bytes other than the six ASCII white-space characters, which
is the same on UTF-8 bytes as on characters. Everything here works on the
column's byte buffer with numpy, a few million bytes at a time, so a task's
memory does not grow with its number of texts, only with its longest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters count as one of two kinds by case, digits as one, other characters as themselves.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91], SHAPE[97:123], SHAPE[48:58], SHAPE[128:] = 65, 97, 48, 97

_STEP = 0x9E3779B97F4A7C15 | 1
_UNSTEP = pow(_STEP, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """The texts of one Arrow string array; null counts as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64,
                                count=column.offset + len(column) + 1)[column.offset:]
        data = column.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else \
            np.zeros(0, dtype=np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = raw[offsets[0]:offsets[-1]]
        if lower:
            self.data = LOWER[self.data]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def starts(self) -> np.ndarray:
        """Byte position of each word's first byte."""
        inside = self.in_word
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        first[edges] = inside[edges]
        return np.flatnonzero(first)

    @cached_property
    def ends(self) -> np.ndarray:
        """Byte position after each word's last byte."""
        inside = self.in_word
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:][self.offsets[1:] > 0] - 1
        last[edges] = inside[edges]
        return np.flatnonzero(last) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.starts, np.where(self.in_word, self.data, 255))

    @cached_property
    def shape_hashes(self) -> np.ndarray:
        """A hash of each word's shape: runs of one kind of character count once, so
        that ``Hello,`` and ``World,`` have the same shape."""
        shapes = SHAPE[self.data]
        kept = self.in_word.copy()
        kept[1:] &= shapes[1:] != shapes[:-1]
        kept[self.starts] = True
        at = np.cumsum(kept)[self.starts] - 1 if len(self.starts) else self.starts
        return self.span_hashes(at, shapes[kept])

    def span_hashes(self, starts: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Hash the bytes from each start to the next; bytes of 255 (never part of
        UTF-8) count as nothing."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        size = 1 << max(20, int(len(data)).bit_length())
        value = (data.astype(np.uint64) + np.uint64(1)) & np.uint64(0xFF)
        value *= _powers(_STEP, size)[:len(data)]
        return mix(np.add.reduceat(value, starts) * _powers(_UNSTEP, size)[starts])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """``(text, hash)`` of every line (between newlines) that holds a word."""
        size = len(self.data)
        starts = np.union1d(self.offsets[:-1], np.flatnonzero(self.data == 10) + 1)
        starts = starts[starts < size]
        ends = np.append(starts[1:], size)[:len(starts)]
        hashes = self.span_hashes(starts, np.where(self.data == 10, 255, self.data))
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        text = np.searchsorted(self.offsets, starts, side="right") - 1
        return text[worded], hashes[worded]

    def windows(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(first word, hash)`` of every run of ``n`` words within one text."""
        h = self.hashes if hashes is None else hashes
        if len(h) < n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        size = len(h) - n + 1
        total = h[:size].copy()
        for i in range(1, n):
            total = total * np.uint64(_STEP) + h[i:size + i]
        whole = np.flatnonzero(self.text_of_word[:size] == self.text_of_word[n - 1:])
        return whole, mix(total[whole])

    def sums(self, values: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
        """Sum per text of one value per word (or per item counted by ``first``)."""
        first = self.first_word if first is None else first
        total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, out=total[1:])
        return total[first[1:]] - total[first[:-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``max_bytes`` of text, or one
    longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_string())
        sizes = pa.compute.fill_null(pa.compute.binary_length(lengths), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


def within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where both the hash and its owner are."""
    return mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    if len(keys) < 2:
        return np.zeros(len(keys), dtype=bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Which keys equal a key before them."""
    found = np.zeros(len(keys), dtype=bool)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        found[order[1:]] = keys[order][1:] == keys[order][:-1]
    return found
