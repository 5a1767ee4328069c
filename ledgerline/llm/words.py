"""Words of whole Arrow batches as numpy arrays, without a Python loop over words.

A batch's texts are one run of UTF-8 bytes. A table of 256 entries says which
bytes belong to words and how they are folded, running sums of weighted bytes
give every word a 64-bit hash, and hashes of neighbouring words combine into
hashes of word runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@dataclass
class Chunk:
    """Some rows of a batch: their bytes, and where each row starts in them (one more entry than rows)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Hash, row and byte range of each word of a chunk."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column of texts into runs of rows; null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield Chunk(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return _powers(int(base), 1 << max(21, int(n).bit_length()))[:n]


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random odd number for every byte."""
    return np.random.default_rng(20_240_917).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def running_sums(data: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Sums from which the hash of any byte range follows; see ``range_hash``."""
    out = np.empty(len(data) + 1, np.uint64)
    out[0] = 0
    np.cumsum((byte_values() if values is None else values)[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The same number for equal byte ranges, wherever they start."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def folding(is_word: str) -> np.ndarray:
    """The word bytes, as a table from byte to its folded byte; 0 parts words. ``is_word``: ``blanks`` or ``letters and digits``."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    apart = [0x20, *range(9, 14)] if is_word == "blanks" else [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
    table[apart] = 0
    return table


def words(chunk: Chunk, table: np.ndarray) -> Words:
    folded = table[chunk.data]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    cut = np.zeros(len(folded) + 1, bool)
    cut[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    row = np.searchsorted(chunk.offsets, starts, "right") - 1
    return Words(range_hash(running_sums(folded), starts, ends), row, starts, ends)


def runs(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``length`` words of one text, and the index of its first word."""
    n = len(found.hash) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(found.row[:n] == found.row[length - 1 :])
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * BASE + found.hash[k : k + n]
    return mix(total[first]), first


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column from flat values and the number of values of each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))
