"""Near-duplicate groups by SimHash, with exact comparison of fingerprints.

Two fingerprints link if they differ in at most ``radius`` bits.  Cut into ``radius + 2`` bands, such
a pair agrees in at least two whole bands, so fingerprints meet in buckets keyed by two bands and no
link is lost.  A bucket is compared in tiles, exclusive-or and bit count at a time; tiles hold
fingerprints in order of their bit counts, and a tile is never compared with fingerprints whose bit
counts differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.components import connected_components
from dexlens.llm.storage import stored
from dexlens.llm.words import NON_SPACE, all_of, find_words, slabs

_TILE = 256
_PART = 4096


def fingerprints(column: pa.Array, words: int, seed: int = 42) -> np.ndarray:
    """The 64-bit SimHash of each text over its shingles of ``words`` words, repeats included.

    A-Z count as a-z.  A text of fewer words is one shingle; a text of none has fingerprint 0.
    """
    found = find_words(column, NON_SPACE)
    length = found.end - found.start
    spaced = np.full(int((length + 1).sum()), 0x20, dtype=np.uint8)
    start = np.cumsum(length + 1) - length - 1
    inner = np.repeat(start - found.start, length) + (taken := all_of(found.start, length))
    spaced[inner] = found.data[taken]
    end = start + length
    bounds = found.bounds
    n = np.where(found.counts > 0, np.maximum(found.counts - words + 1, 1), 0)
    first = all_of(bounds[:-1], n)
    last = np.minimum(first + words, np.repeat(bounds[1:], n)) - 1
    view, digest = memoryview(spaced.tobytes()), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(view[a:b], seed) for a, b in zip(start[first].tolist(), end[last].tolist())], dtype=np.uint64
    )
    out = np.zeros(len(n), dtype=np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        starts = (np.cumsum(n) - n)[some]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
            out[some] |= (2 * ones > n[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def linking_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``radius`` bits that connect the distinct ``values`` as all such pairs would.

    Grows each group from one member, a tile of new members at a time, and returns the pair by which
    each further member was reached: fewer pairs than values, however dense the group.
    """
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    left, ones = values[order], ones[order].astype(np.int64)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    while len(left):
        tile, tile_ones = left[:1], ones[:1]
        left, ones = left[1:], ones[1:]
        waiting = []
        while len(tile):
            lo, hi = np.searchsorted(ones, [tile_ones.min() - radius, tile_ones.max() + radius + 1])
            near = np.bitwise_count(tile[:, None] ^ left[None, lo:hi]) <= radius
            reached = np.flatnonzero(near.any(axis=0))
            if len(reached):
                new, new_ones = left[lo:hi][reached], ones[lo:hi][reached]
                pairs.append((tile[near[:, reached].argmax(axis=0)], new))
                rest = np.ones(len(left), dtype=bool)
                rest[lo + reached] = False
                left, ones = left[rest], ones[rest]
                waiting += [(new[i : i + _TILE], new_ones[i : i + _TILE]) for i in range(0, len(new), _TILE)]
            tile, tile_ones = waiting.pop() if waiting and len(left) else (left[:0], ones[:0])
    if not pairs:
        return values[:0], values[:0]
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _small_cells(values: np.ndarray, cell: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within ``radius`` bits inside small cells, compared at growing distance in one pass each."""
    found, step = [], 1
    while step < len(values) and (same := np.flatnonzero(cell[step:] == cell[:-step])).size:
        near = same[np.bitwise_count(values[same] ^ values[same + step]) <= radius]
        found.append((values[near], values[near + step]))
        step += 1
    if not found:
        return values[:0], values[:0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _bucket_keys(radius: int) -> str:
    """SQL for the keys of a fingerprint ``f``: one per pair of its ``radius + 2`` bands."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for number, (a, b) in enumerate(combinations(masks, 2)):
        mask = (a | b) - (1 << 64 if (a | b) >> 63 else 0)
        keys.append(f"xxhash64({number}, f & {mask}L)" if mask != -(1 << 63) else f"xxhash64({number}, f & shiftleft(1L, 63))")
    return f"array({', '.join(keys)})"


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``f`` that connect every near group.

    A bucket of more than ``_PART`` fingerprints is dealt into parts, and every two parts meet in one
    cell, so no task holds more than two parts of a bucket at once.
    """
    keyed = distinct.select("f", F.explode(F.expr(_bucket_keys(radius))).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    dealt = keyed.join(sizes, "bucket").selectExpr(
        "f", "bucket", f"cast(ceil(n / {_PART}) AS int) AS parts", f"cast(pmod(xxhash64(f), ceil(n / {_PART})) AS int) AS part"
    )
    cells = (
        dealt.select("f", "bucket", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("bucket", F.least("part", "other").alias("lower"), F.greatest("part", "other").alias("upper"))
        .agg(F.collect_list("f").alias("members"))
        .where("size(members) > 1")
        .select("members")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            size = np.diff(members.offsets.to_numpy())
            cell = np.repeat(np.arange(len(size)), size)
            small = np.repeat(size <= 32, size)
            found = [_small_cells(values[small], cell[small], radius)]
            ends = np.cumsum(size)
            for i in np.flatnonzero(size > 32):
                found.append(linking_pairs(values[ends[i] - size[i] : ends[i]], radius))
            for a, b in found:
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return cells.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """Per row: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key among all rows reachable over links, the row itself
    included.  Null and empty texts have fingerprint 0 and link like any other.  Rows with equal
    fingerprints are compared once.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "text"):
            prints = fingerprints(slab.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([slab.column("key"), pa.array(prints)], names=["key", "f"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    prints = stored(rows.mapInArrow(hashed, f"key {kind}, f long"), "fingerprints")
    distinct = prints.groupBy("f").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("f"), radius))
    named = distinct.join(groups, distinct.f == groups.node, "left").select(
        "f", "first", F.coalesce("component", "f").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("f", "component_id")
    return prints.join(labels, "f").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )
