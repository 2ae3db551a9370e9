"""Fingerprints of texts by locally consistent parsing, to tell how much two texts have in common.

A text's bytes are grouped into phrases, the phrases into longer phrases, and so on up to one phrase.
Where a phrase begins depends only on the few symbols around it: *deterministic coin tossing* compares
each symbol with the one before it and keeps the place and value of the lowest differing bit, which after
four rounds leaves six labels, then three colours that never stand side by side.  Local maxima of the
colours begin phrases.  Equal substrings therefore fall into equal phrases wherever they stand, but for a
few symbols at their ends, and a phrase's name is a hash of the names in it.

A fingerprint keeps, in each of ``SLOTS`` slots, one byte of the least phrase name that falls there.  The share
of slots in which two fingerprints agree estimates the share of phrases that their texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dexlens.llm.words import byte_values, mix, slabs, text_bytes

SLOTS = 128
#: Phrases count from this level on: about 25 bytes long.  Shorter ones are common to all texts of a language.
LEVEL = 3
_WINDOW = 1 << 18
_MARGIN = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EDGE = 255


def _toss(label: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a label differs from the one before it, plus its value."""
    differ = label ^ before
    place = np.bitwise_count((differ & (~differ + differ.dtype.type(1))) - differ.dtype.type(1))
    return (2 * place + ((label >> place.astype(label.dtype)) & label.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def _before(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The label before each one; a text's first label is compared with its own with the lowest bit flipped."""
    before = np.empty_like(label)
    before[1:] = label[:-1]
    before[first] = label[first] ^ label.dtype.type(1)
    return before


def _colours(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three colours for the symbols, none next to its like, with each one's left and right neighbour's."""
    label = _toss(names, _before(names, first))
    for _ in range(3):
        label = _toss(label, _before(label, first))

    def neighbours() -> tuple[np.ndarray, np.ndarray]:
        left, right = np.full(len(label), _EDGE, np.uint8), np.full(len(label), _EDGE, np.uint8)
        left[1:], right[:-1] = label[:-1], label[1:]
        left[first] = _EDGE
        right[:-1][first[1:]] = _EDGE
        return left, right

    for colour in (5, 4, 3):
        left, right = neighbours()
        free = np.where((left != 0) & (right != 0), 0, np.where((left != 1) & (right != 1), 1, 2)).astype(np.uint8)
        label = np.where(label == colour, free, label)
    return label, *neighbours()


def _phrase_starts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases begin: at the start of a text and at local maxima of the colours, but never at its last symbol.

    Worked out in windows; a colour depends on fewer than ``_MARGIN`` symbols around it.
    """
    starts = first.copy()
    for a in range(0, len(names), _WINDOW):
        b = min(a + _WINDOW, len(names))
        lo, hi = max(a - _MARGIN, 0), min(b + _MARGIN, len(names))
        own = first[lo:hi].copy()
        own[0] = True
        colour, left, right = _colours(names[lo:hi], own)
        greatest = (colour > left) & (colour > right)
        starts[a:b] |= greatest[a - lo : b - lo]
    return starts


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases that symbols ``names`` group into, and which of them begin a text.

    A run of equal symbols counts as one symbol named after its length.
    """
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    run = np.diff(np.append(at, len(names))).astype(np.uint64)
    names, first = names[at], first[at]
    names = np.where(run > 1, mix(names + run * _STEP), names)
    starts = np.flatnonzero(_phrase_starts(names, first))
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    return mix(np.add.reduceat(mix(names + (place.astype(np.uint64) + np.uint64(1)) * _STEP), starts)), first[starts]


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` bytes per text (null: empty).  An empty slot is 0, and all are for an empty text."""
    data, offsets = text_bytes(column)
    least = np.full(len(column) * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    text = np.flatnonzero(np.diff(offsets))
    names = byte_values(data)
    first = np.zeros(len(data), dtype=bool)
    first[offsets[:-1][text]] = True
    level = 0
    while len(names):
        names, first = parse_level(names, first)
        level += 1
        sizes = np.diff(np.append(np.flatnonzero(first), len(names)))
        # A text that has become one phrase is done; a short one counts with that phrase at least.
        done = sizes == 1
        counted = np.repeat(done | (level >= LEVEL), sizes)
        slot = np.repeat(text, sizes)[counted] * SLOTS + (names[counted] % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(least, slot, names[counted] // np.uint64(SLOTS))
        left = np.repeat(~done, sizes)
        names, first, text = names[left], first[left], text[~done]
    empty = least == np.iinfo(np.uint64).max
    return np.where(empty, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(len(column), SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of slots filled on either side that agree, from 0 to 1; 1 for two empty texts.

    It estimates the texts' common phrases over all their phrases, with a standard error below 0.05.
    """
    filled = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(filled > 0, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(filled, 1), 1.0)


def fingerprint_texts(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with a last column for each text column in ``names``: its fingerprint as hexadecimal text.

    The text columns themselves are left out, so they don't travel further than they must.  Equal texts have
    equal fingerprints; a null text counts as empty.  Other columns with one of the new names are replaced.
    """
    rest = [field for field in df.schema.fields if field.name not in names and field.name not in names.values()]
    kept = [field.name for field in rest]

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, next(iter(names))):
            marks = [pa.array([row.tobytes().hex() for row in fingerprints(slab.column(text))], pa.string()) for text in names]
            yield pa.RecordBatch.from_arrays([*map(slab.column, kept), *marks], names=[*kept, *names.values()])

    return df.select(*kept, *names).mapInArrow(mark, StructType([*rest, *(StructField(n, StringType()) for n in names.values())]))


def compare_fingerprints(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with a last column for each entry of ``pairs``: the likeness of two of its fingerprint columns.

    A missing fingerprint counts as that of an empty text.
    """
    kept = [field for field in df.schema.fields if field.name not in pairs]

    def matrix(column: pa.Array) -> np.ndarray:
        raw = bytes.fromhex("".join(column.fill_null("00" * SLOTS).to_pylist()))
        return np.frombuffer(raw, dtype=np.uint8).reshape(len(column), SLOTS)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(likeness(matrix(batch.column(a)), matrix(batch.column(b)))) for a, b in pairs.values()]
            own = [batch.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays([*own, *found], names=[*(field.name for field in kept), *pairs])

    return df.mapInArrow(compare, StructType([*kept, *(StructField(n, DoubleType()) for n in pairs)]))
