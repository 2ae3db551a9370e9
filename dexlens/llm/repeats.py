"""Marks every long byte string that occurs more than once in a corpus, with a run-length index.

Comparing every text with one index of all texts would pass the corpus through each machine, so texts
are first cut by content.  A window of ``size`` bytes is filed under the least hash among its k-grams;
equal windows have equal hashes, and neighbouring windows mostly share one, so a text falls into a few
*stretches* per hundred bytes.  Then:

* a stretch whose whole string occurs twice is repeated throughout, which counting settles;
* a stretch whose k-gram is nowhere else, nor in it twice, has no repeated window;
* the others overlap something in part.  Their strings are gathered by k-gram and indexed: suffixes are
  sorted, the Burrows-Wheeler transform is cut into runs, and match lengths are computed at the run ends
  only.  Between two run ends a match gets one byte shorter per step, so the matching statistics of all
  positions stream from those samples.

The results depend on a stretch's string alone.  They are kept as sorted hash arrays that workers map,
and each text looks its own stretches up; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from dexlens.llm.hash_arrays import HashArrays, shard_of, write_array
from dexlens.llm.storage import mounted_folder, shard_count, small_batches
from dexlens.llm.words import all_of, byte_values, give_back, hash_ranges, mix, powers, slabs, text_bytes

_SLAB = 1 << 19
_CHUNK = 1 << 19
_CLASSES = 250_000
_PLACE = 21
_INDEX_BYTES = 1_000_000
_LONGEST = 192
_TOP = np.uint64(0xFFFF << 48)
TWIN, PARTIAL = 1, 2


def _gram_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """The hash of the ``k`` bytes from every position."""
    out = np.empty(max(len(data) - k + 1, 0), dtype=np.uint64)
    for a in range(0, len(out), _CHUNK):
        b = min(a + _CHUNK, len(out))
        up, down = powers(b - a + k)
        sums = np.zeros(b - a + k, dtype=np.uint64)
        np.cumsum(byte_values(data[a : b + k - 1]) * up[: b - a + k - 1], out=sums[1:])
        out[a:b] = mix((sums[k:] - sums[:-k]) * down[: b - a])
    return out


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, k-gram hash and string hash of each stretch, in order."""
    k = size // 4
    starts = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.flatnonzero(np.diff(offsets) >= size)
    if not len(long):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    starts[offsets[long]] += 1
    starts[offsets[long + 1] - size + 1] -= 1
    least = _window_least(_gram_hashes(data, k), size - k + 1)
    valid = np.flatnonzero(np.cumsum(starts[:-1]))
    value = least[valid]
    new = np.ones(len(valid), dtype=bool)
    new[1:] = (np.diff(valid) != 1) | (value[1:] != value[:-1])
    new[np.searchsorted(valid, offsets[long])] = True
    first = np.flatnonzero(new)
    place = np.arange(len(valid)) - np.repeat(first, np.diff(np.append(first, len(valid))))
    first = np.flatnonzero(place % _LONGEST == 0)
    n = np.diff(np.append(first, len(valid)))
    start = valid[first]
    return start, n, value[first], hash_ranges(data, start, start + n + size - 1)


def recurring(data: np.ndarray, size: int, start: np.ndarray, n: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Whether a stretch holds its k-gram more than once, as it must to repeat a window in itself."""
    k = size // 4
    if not len(start):
        return np.zeros(0, dtype=bool)
    grams = _gram_hashes(data, k)
    ends = np.zeros(size - k, dtype=np.uint64)
    greatest = ~_window_least(~np.concatenate([ends, _window_least(grams, size - k + 1), ends]), size - k + 1)
    chosen = np.flatnonzero(grams == greatest)
    lo, hi = np.searchsorted(chosen, start), np.searchsorted(chosen, start + n + size - k)
    own = grams[chosen[all_of(lo, hi - lo)]] == np.repeat(gram, hi - lo)
    return np.add.reduceat(own.astype(np.int64), np.cumsum(hi - lo) - (hi - lo)) > 1


def class_hashes(gram: np.ndarray, string: np.ndarray) -> np.ndarray:
    """One hash per distinct stretch; its first 16 bits are the k-gram's, so they share a shard."""
    return (gram & _TOP) | (mix(string + gram * np.uint64(3)) & ~_TOP)


def match_lengths(strings: list[bytes]) -> np.ndarray:
    """For every byte of the strings laid end to end, each followed by one separator, the longest match
    of what follows it (within its string) with what follows any other byte."""
    length = np.array([len(s) for s in strings])
    ends = np.cumsum(length + 1) - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    text[ends] = 0
    n = len(text)
    left = np.repeat(ends, length + 1) - np.arange(n)
    # A sort key holds two ranks of 21 bits and the suffix itself, so plain sorting gives the order.
    # Four symbols of nine bits make the first ranks; each further sort doubles their depth.
    place = np.arange(n)
    padded = np.concatenate([text, np.zeros(7, dtype=np.int64)])
    key, depth = np.zeros(n, dtype=np.int64), 4
    for i in range(4):
        key = key << 9 | padded[i : i + n]
    while True:
        key = np.sort(key << _PLACE | place)
        suffixes, key = key & ((1 << _PLACE) - 1), key >> _PLACE
        rank = np.empty(n, dtype=np.int64)
        rank[suffixes] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        if depth > length.max(initial=0) or rank[suffixes[-1]] == n - 1:
            break
        after = np.zeros(n, dtype=np.int64)
        after[: max(n - depth, 0)] = rank[depth:] + 1
        key, depth = rank << _PLACE | after, 2 * depth
    head = np.zeros(n + 1, dtype=np.int64)
    for i in range(7):
        head[:n] = head[:n] << 9 | padded[i : i + n]
    # Rows whose neighbours have the same preceding symbol lie inside a run; the rest are run ends.
    before = text[suffixes - 1]
    change = np.concatenate([[True], before[1:] != before[:-1], [True]])
    sampled = np.flatnonzero(change[:-1] | change[1:] | (before == 0))
    longest = np.zeros(len(sampled), dtype=np.int64)
    for side in (-1, 1):
        inside = np.flatnonzero((sampled + side >= 0) & (sampled + side < n))
        a, b = suffixes[sampled[inside]], suffixes[sampled[inside] + side]
        most = np.minimum(left[a], left[b])
        equal, open_ = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
        while len(open_):
            x = head[np.minimum(a[open_] + equal[open_], n)] ^ head[np.minimum(b[open_] + equal[open_], n)]
            # Without the bit after its highest one, a key cannot round up to the next power of two.
            same = 7 - (np.frexp((x & ~(x >> 1)).astype(np.float64))[1] + 8) // 9
            equal[open_] += same
            open_ = open_[(same == 7) & (equal[open_] < most[open_])]
        longest[inside] = np.maximum(longest[inside], np.minimum(equal, most))
    samples = np.zeros(n, dtype=np.int64)
    at = np.zeros(n, dtype=np.int64)
    samples[suffixes[sampled]] = longest
    at[suffixes[sampled]] = suffixes[sampled]
    at = np.maximum.accumulate(at)
    return samples[at] - (np.arange(n) - at)


def _per_part(size: int) -> int:
    """How many strings around one k-gram make a part; two parts fit into one index."""
    return max(_INDEX_BYTES // (2 * (size + _LONGEST)), 1)


class RepeatTable:
    """What is known of every stretch that is not unique: ``kinds`` by counting, ``masks`` by the index."""

    def __init__(self, folder: str, shards: int, size: int):
        self.size = size
        self.kinds = HashArrays(folder, shards, "class", ("kind", "classes"))
        self.masks = HashArrays(folder, shards, "partial", ())

    def repeated_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For every byte, whether the ``size`` bytes from there occur elsewhere too."""
        start, n, gram, string = stretches(data, offsets, self.size)
        distinct, place = np.unique(class_hashes(gram, string), return_inverse=True)
        bits = np.zeros((len(distinct), _LONGEST // 8), dtype=np.uint8)
        for own, shard, row, found in self.masks.probe(distinct):
            bits[own] = np.where(found[:, None], self.masks.column("mask", shard)[row], 0)
        kind = self.kinds.get(distinct)[0].astype(np.int64)
        bits[kind & TWIN > 0] = 255
        flags = np.zeros(len(data), dtype=bool)
        some = np.flatnonzero(bits.any(axis=1)[place])
        for a in range(0, len(some), 10_000):
            own = some[a : a + 10_000]
            hit = np.unpackbits(bits[place[own]], axis=1).astype(bool) & (np.arange(_LONGEST) < n[own][:, None])
            row, at = np.nonzero(hit)
            flags[start[own][row] + at] = True
        return flags


def build_repeat_table(df: DataFrame, text: str = "text", size: int = 200) -> RepeatTable:
    """Finds the repeated ``size``-byte strings of all texts of ``df`` (null: empty).

    A k-gram with more than ``_per_part`` different strings around it is dealt into parts that are indexed
    two by two, so an index never outgrows a task and no match is lost.
    """
    spark = df.sparkSession
    shards = shard_count(df)
    folder = mounted_folder(spark, "repeats")
    table = RepeatTable(folder, shards, size)
    per_part = _per_part(size)
    texts = df.select(F.col(text).alias("text"))

    def packed(shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        full = np.flatnonzero(np.diff(cuts))
        parts = [[c[order[cuts[s] : cuts[s + 1]]].tobytes() for s in full] for c in columns]
        names = ["shard", *(f"c{i}" for i in range(len(columns)))]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], names=names)

    def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for slab in slabs(batches, "text", _SLAB):
            data, offsets = text_bytes(slab.column("text"))
            start, n, gram, string = stretches(data, offsets, size)
            held.append((gram, string, recurring(data, size, start, n, gram)))
            if sum(len(h[0]) for h in held) > _CLASSES:
                yield flushed(held)
                held = []
        if held:
            yield flushed(held)

    def flushed(held: list) -> pa.RecordBatch:
        gram, string, again = map(np.concatenate, zip(*held))
        _, first, n = np.unique(class_hashes(gram, string), return_index=True, return_counts=True)
        known = (n > 1) * TWIN + again[first] * PARTIAL
        return packed(shard_of(gram[first], shards), gram[first], string[first], known.astype(np.uint8))

    def store_kinds(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        gram, string, known = (joined(group[c], k) for c, k in (("c0", np.uint64), ("c1", np.uint64), ("c2", np.uint8)))
        order = np.lexsort((string, gram))
        gram, string = gram[order], string[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(gram) != 0) | (np.diff(string) != 0)]))
        known = np.bitwise_or.reduceat(known[order], first) | (np.diff(np.append(first, len(order))) > 1) * TWIN
        gram, string = gram[first], string[first]
        _, place, classes = np.unique(gram, return_inverse=True, return_counts=True)
        classes = classes[place]
        kind = (known | (classes > 1) * PARTIAL).astype(np.uint8)
        keys = class_hashes(gram, string)
        kept = np.flatnonzero(kind)[np.argsort(keys[kind > 0])]
        write_array(folder, "class", shard, keys[kept])
        write_array(folder, "kind", shard, kind[kept])
        write_array(folder, "classes", shard, np.where(kind & PARTIAL, classes, 0)[kept].astype(np.uint32))
        return pa.table({"n": pa.array([len(kept)], pa.int64())})

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for slab in slabs(batches, "text", _SLAB):
            data, offsets = text_bytes(slab.column("text"))
            start, n, gram, string = stretches(data, offsets, size)
            keys, first = np.unique(class_hashes(gram, string), return_index=True)
            kind, classes = table.kinds.get(keys)
            new = np.flatnonzero((kind >= PARTIAL) & ~np.isin(keys, seen, assume_unique=True))
            seen = np.union1d(seen, keys[new]) if len(seen) < _CLASSES else keys[new]
            parts = np.ceil(classes[new] / per_part).astype(np.int64)
            part = (keys[new] & np.uint64(0xFFFFFFFF)).astype(np.int64) % np.maximum(parts, 1)
            copy = np.repeat(np.arange(len(new)), parts)
            other = np.arange(len(copy)) - np.repeat(np.cumsum(parts) - parts, parts)
            low, high = np.minimum(part[copy], other), np.maximum(part[copy], other)
            own = first[new[copy]]
            cell = mix(gram[own] + (low * 65537 + high).astype(np.uint64))
            raw = data.tobytes()
            found = [raw[a:b] for a, b in zip(start[own].tolist(), (start[own] + n[own] + size - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard_of(cell, shards)), pa.array(cell.view(np.int64)), pa.array(keys[new[copy]].view(np.int64)), pa.array(found, pa.binary())],
                names=["shard", "cell", "class", "string"],
            )

    def index(group: pa.Table) -> pa.Table:
        cell, keys = (group[c].to_numpy().view(np.uint64) for c in ("cell", "class"))
        order = np.lexsort((keys, cell))
        order = order[np.concatenate([[True], (np.diff(cell[order]) != 0) | (np.diff(keys[order]) != 0)])]
        cell, keys, strings = cell[order], keys[order], group["string"].combine_chunks().take(pa.array(order))
        total = np.cumsum(np.diff(np.frombuffer(strings.buffers()[1], dtype=np.int32)[: len(strings) + 1]))
        # An index takes whole cells until it is full.
        edges = np.append(np.flatnonzero(np.concatenate([[True], np.diff(cell) != 0])), len(cell))
        masks, a = np.zeros((len(keys), _LONGEST // 8), dtype=np.uint8), 0
        while a < len(keys):
            full = np.searchsorted(total, (total[a - 1] if a else 0) + _INDEX_BYTES, side="right")
            b = int(max(edges[np.searchsorted(edges, full, side="right") - 1], edges[np.searchsorted(edges, a, side="right")]))
            # A string that stands in several cells is indexed once, or it would match itself.
            _, first, place = np.unique(keys[a:b], return_index=True, return_inverse=True)
            own = strings.take(pa.array(a + first)).to_pylist()
            long = match_lengths(own) >= size
            begin = np.cumsum([0] + [len(s) + 1 for s in own[:-1]])
            at = np.minimum(begin[:, None] + np.arange(_LONGEST), len(long) - 1)
            windows = np.array([len(s) - size + 1 for s in own])
            masks[a:b] = np.packbits(long[at] & (np.arange(_LONGEST) < windows[:, None]), axis=1)[place]
            a = b
        give_back()
        some = masks.any(axis=1)
        out = packed(shard_of(keys[some], shards), keys[some], masks[some])
        return pa.Table.from_batches([out])

    def store_masks(group: pa.Table) -> pa.Table:
        shard, keys = group["shard"][0].as_py(), joined(group["c0"], np.uint64)
        masks = joined(group["c1"], np.uint8).reshape(len(keys), _LONGEST // 8)
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        write_array(folder, "mask", shard, np.bitwise_or.reduceat(masks[order], first, axis=0))
        write_array(folder, "partial", shard, keys[order][first])
        return pa.table({"n": pa.array([len(first)], pa.int64())})

    counted = texts.mapInArrow(count, "shard int, c0 binary, c1 binary, c2 binary")
    strings = texts.mapInArrow(gather, "shard int, cell long, class long, string binary")
    masks = strings.groupBy("shard").applyInArrow(index, "shard int, c0 binary, c1 binary")
    with small_batches(spark):
        counted.groupBy("shard").applyInArrow(store_kinds, "n long").agg(F.sum("n")).collect()
        masks.groupBy("shard").applyInArrow(store_masks, "n long").agg(F.sum("n")).collect()
    return table


def _cut_characters(data: np.ndarray, edge: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Places of the bytes outside the spans whose character lies partly inside one; ``edge`` bounds the texts."""
    inner = (data & 0xC0) == 0x80
    found = []
    for _ in range(3):
        start = start[~edge[start]]
        start = start[inner[start]] - 1
        end = end[~edge[end]]
        end = end[inner[end]]
        found += [start, end]
        end = end + 1
    return np.concatenate(found)


def mark_repeats(
    df: DataFrame, table: RepeatTable, text: str = "text", spans: str = "repeats", kept: str = "kept", whole: bool = False
) -> DataFrame:
    """``df`` with two last columns: ``spans``, the maximal runs of bytes covered by repeated strings
    (``start`` and ``length`` in UTF-8 bytes), and ``kept``, the other bytes end to end.

    Every occurrence is marked, the first one too.  A null text has no spans and keeps no bytes.  With
    ``whole``, what a span leaves of a character that it cuts in two is not kept.
    Columns of these names that ``df`` has already are replaced.
    """
    df = df.drop(spans, kept)
    span = StructType([StructField("start", LongType()), StructField("length", LongType())])
    schema = StructType([*df.schema.fields, StructField(spans, ArrayType(span)), StructField(kept, BinaryType())])

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, text, _SLAB):
            data, offsets = text_bytes(slab.column(text))
            total = np.concatenate([np.zeros(table.size, dtype=np.int64), np.cumsum(table.repeated_starts(data, offsets))])
            gone = total[table.size :] > total[: -table.size] if len(data) else np.zeros(0, dtype=bool)
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[offsets] = True
            start = np.flatnonzero(gone & (~np.concatenate([[False], gone[:-1]]) | edge[:-1]))
            end = np.flatnonzero(gone & (~np.concatenate([gone[1:], [False]]) | edge[1:])) + 1
            per_text = np.searchsorted(start, offsets)
            own = start - np.repeat(offsets[:-1], np.diff(per_text))
            runs = pa.StructArray.from_arrays([pa.array(own), pa.array(end - start)], names=["start", "length"])
            lists = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), runs)
            if whole:
                gone[_cut_characters(data, edge, start, end)] = True
            rest, at = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
            left = pa.array([rest[a:b] for a, b in zip(at, at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*slab.columns, lists, left], names=[*slab.schema.names, spans, kept])

    return df.mapInArrow(mark, schema)
