"""Texts of an Arrow column as one byte array, and its words as positions and 64-bit hashes.

A batch's texts already lie end to end in one buffer, so words are found and hashed with a few
numpy passes over all texts at once instead of one Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLAB_BYTES = 1 << 20
_CHUNK = 1 << 20
_SHORT = 64
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Anything but white space: the bytes 0x20 and 0x09 to 0x0D separate words.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    h = h.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
def byte_values(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """The random 64-bit number that stands for each byte in a hash; another ``seed`` gives other numbers."""
    return (mix(_BYTE_VALUES + np.uint64(seed)) if seed else _BYTE_VALUES)[data]


_powers: dict[str, np.ndarray] = {}

def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _CHUNK + 1)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[start:end]`` of every range; ``start`` must ascend.

    Equal bytes have equal hashes wherever they stand: prefix sums of a polynomial are subtracted
    and shifted back to position 0.  Some strings of a thousand bytes or more always collide in such sums.
    """
    out = np.empty(len(start), dtype=np.uint64)
    if not len(start):
        return out
    cuts = np.searchsorted(start, np.arange(start[0], start[-1] + _CHUNK + 1, _CHUNK))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a == b:
            continue
        lo, hi = start[a], end[a:b].max()
        up, down = powers(int(hi - lo) + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(byte_values(data[lo:hi], seed) * up[: hi - lo], out=sums[1:])
        out[a:b] = (sums[end[a:b] - lo] - sums[start[a:b] - lo]) * down[start[a:b] - lo]
    return mix(out + (end - start).astype(np.uint64))


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word.  The few words of over ``_SHORT`` bytes are hashed one by one, in a way
    without strings that always collide."""
    hashes = hash_ranges(data, start, end, seed)
    for i in np.flatnonzero(end - start > _SHORT):
        hashes[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes(), seed=seed)
    return hashes


def give_back() -> None:
    """Returns freed memory to the system, so that a worker kept for later stages doesn't hold on to it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def all_of(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``start``, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets between its texts (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64) if len(offsets) else np.zeros(1, dtype=np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slabs(batches: Iterable[pa.RecordBatch], text: str, size: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows that hold about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        give_back()


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data``, and the range of words of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_words(self.data, self.start, self.end, seed)


def find_words(column: pa.Array, inside: np.ndarray, lower: bool = True) -> Words:
    """The maximal runs of bytes marked in ``inside``, within each text."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))
