"""Aligns the tokens of two tokenizers over a corpus, through inverted bitmaps of token pairs.

A token of one vocabulary is *linked* to a token of the other where their bytes overlap; places where tokens
of both end cut a text into groups.  To tell which links are usual, the corpus is indexed by token pair:

* rows are taken in blocks of up to ``BLOCK`` texts, and a block keeps for each pair a compressed bitmap of the
  texts that hold it, as the non-zero bytes and their places.  Bitmaps of parts of a block are merged by OR.
  Further *planes* hold the binary digits of how many more links of the pair a text has;
* the bits of all blocks are counted by pair, which gives document counts and link counts;
* the counts are stored as sorted hash arrays.  Every block then reads its own postings once more and returns the
  counts to its texts.

Blocks are never merged across the corpus, so a pair that nearly every text holds is no single task's load.

Neither tokenizer joins text across a space that follows other text, so a text is cut there, and what stands
between two cuts is encoded and aligned once for as long as a task remembers it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.hash_arrays import HashArrays, shard_of, write_array
from dexlens.llm.storage import mounted_folder, shard_count, stored
from dexlens.llm.token_counts import BYTE_BPE_SPLIT, byte_alphabet
from dexlens.llm.words import all_of, mix, slabs

BLOCK = 2048
_LINKS = 2_000_000
_REMEMBERED = 400_000
#: Token ids are below 2**26, so a pair and a text's place in its block fit into 63 bits.
_ID_BITS, _PLACE_BITS = 26, 11
_CUT = re.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=2)
def _byte_level(path: str):
    """A byte-level BPE file (``.json``) as an encoding in which special strings are plain text, and its tokens' bytes."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    to_byte = byte_alphabet()
    ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={}), {i: t for t, i in ranks.items()}


@lru_cache(maxsize=2)
def _pieces(path: str):
    """A sentencepiece ``.model`` and its pieces' bytes."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = map(processor.id_to_piece, range(processor.get_piece_size()))
    own = [bytes([int(t[3:5], 16)]) if processor.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
    return processor, own


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists end to end, and where each begins and the last one ends."""
    return np.array([i for own in lists for i in own], dtype=np.int64), np.cumsum([0, *map(len, lists)])


class Aligner:
    """Encodes and aligns parts of texts, each distinct part once.

    A part's entry: whether both tokenizers give back its bytes, its numbers of tokens and groups, its groups as
    text, and its links as pairs of ids.
    """

    def __init__(self, first: str, second: str):
        self.encoding, self.first_bytes = _byte_level(first)
        self.processor, self.second_bytes = _pieces(second)
        self.first_sizes = np.zeros(max(self.first_bytes) + 1, dtype=np.int64)
        self.first_sizes[list(self.first_bytes)] = [len(t) for t in self.first_bytes.values()]
        self.second_sizes = np.array([len(t) for t in self.second_bytes])
        # Ids as text with what follows them: the next id of the same side, the other side, the next group.
        self.shown = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.first_sizes), len(self.second_sizes)))]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.stats = np.zeros((0, 5), dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)

    def entries(self, parts: list[str]) -> np.ndarray:
        """The entry of each part; new parts are encoded."""
        if len(self.place) > _REMEMBERED:
            self.forget()
        if new := [part for part in dict.fromkeys(parts) if part not in self.place]:
            self._add(new)
        return np.fromiter(map(self.place.__getitem__, parts), dtype=np.int64, count=len(parts))

    def _add(self, parts: list[str]) -> None:
        self.place.update(zip(parts, range(len(self.place), len(self.place) + len(parts))))
        first = [self.encoding.encode_ordinary(part) for part in parts]
        # The model puts a space before each text but an empty one, so the part's own first space is left out.
        lone = [self.processor.piece_to_id("▁")]
        second = [ids or lone for ids in self.processor.encode([part[1:] for part in parts], num_threads=1)]
        good = np.array([
            b"".join(map(self.first_bytes.__getitem__, a)) == (own := part.encode()) and b"".join(map(self.second_bytes.__getitem__, b)) == own
            for part, a, b in zip(parts, first, second)
        ])
        first, second = ([own if ok else [] for own, ok in zip(side, good)] for side in (first, second))
        (a, a_bounds), (b, b_bounds) = _flat(first), _flat(second)
        a_end, b_end = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Between two neighbouring token ends lies exactly one link.
        ends = np.union1d(a_end, b_end)
        own_a, own_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        both = np.flatnonzero(np.isin(ends, a_end, assume_unique=True) & np.isin(ends, b_end, assume_unique=True))
        shared = ends[both]
        # Tokens in writing order: a group's first side, then its second side.
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        a_upto, b_upto = np.append(0, np.searchsorted(a_end, shared, side="right")), np.append(0, np.searchsorted(b_end, shared, side="right"))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        vocabulary = len(self.shown) // 3
        order[np.arange(len(a)) + b_upto[a_group]] = a + vocabulary * np.isin(np.arange(len(a)), a_upto[1:] - 1)
        order[np.arange(len(b)) + a_upto[b_group + 1]] = b + 2 * vocabulary * np.isin(np.arange(len(b)), b_upto[1:] - 1)
        shown = list(map(self.shown.__getitem__, order.tolist()))
        bounds = (a_bounds + b_bounds).tolist()
        self.groups += ["".join(shown[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]
        of_part = np.repeat(np.arange(len(parts)), np.diff(a_bounds))
        links = np.bincount(of_part[own_a], minlength=len(parts))
        groups = np.bincount(of_part[own_a[both]], minlength=len(parts))
        stats = np.stack([good, np.diff(a_bounds), np.diff(b_bounds), groups, links], axis=1)
        self.stats = np.concatenate([self.stats, stats])
        self.pairs = np.concatenate([self.pairs, a[own_a] << _ID_BITS | b[own_b]])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its numbers of first and second tokens, groups and links, and its digest; then the pair and the
        text of every link.  Texts that are null, empty or not given back by both tokenizers have no tokens."""
        parts = [_CUT.split(" " + text) if text else [] for text in texts]
        bounds = np.cumsum([0, *map(len, parts)])
        entry = self.entries([part for own in parts for part in own])
        stats = np.concatenate([np.zeros((1, 5), dtype=np.int64), np.cumsum(self.stats[entry], axis=0)])
        stats = stats[bounds[1:]] - stats[bounds[:-1]]
        good = (stats[:, 0] == np.diff(bounds)) & (np.diff(bounds) > 0)
        listed, cuts = entry.tolist(), bounds.tolist()
        digests = [
            hashlib.sha256(";".join(map(self.groups.__getitem__, listed[i:j])).encode()).hexdigest() if ok else ""
            for i, j, ok in zip(cuts, cuts[1:], good.tolist())
        ]
        entry, text = entry[np.repeat(good, np.diff(bounds))], np.repeat(np.flatnonzero(good), np.diff(bounds)[good])
        links = self.stats[:, 4]
        pairs = self.pairs[all_of((np.cumsum(links) - links)[entry], links[entry])]
        return stats[:, 1:] * good[:, None], digests, pairs, np.repeat(text, links[entry])


@dataclass
class Plane:
    """Bitmaps of the texts of a block, one per pair: how many non-zero bytes each has, their places and the bytes."""

    pairs: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, texts: np.ndarray) -> Plane:
        """From one entry per pair and text, in order."""
        byte = pairs << (_PLACE_BITS - 3) | texts >> 3
        first = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]])[: len(byte)])
        bits = np.bitwise_or.reduceat((1 << (texts & 7)).astype(np.uint8), first) if len(first) else np.zeros(0, np.uint8)
        distinct, sizes = np.unique(pairs[first], return_counts=True)
        return cls(distinct, sizes.astype(np.uint16), (texts[first] >> 3).astype(np.uint8), bits)

    def counts(self) -> np.ndarray:
        """The number of texts of each pair."""
        return np.add.reduceat(np.bitwise_count(self.bits).astype(np.int64), np.cumsum(self.sizes, dtype=np.int64) - self.sizes) if len(self.pairs) else np.zeros(0, np.int64)

    def give_back(self, scores: np.ndarray, texts: int) -> np.ndarray:
        """Per text, the sum of the scores (one row each) of the pairs it holds."""
        out = np.zeros((texts + 8, scores.shape[1]), dtype=np.int64)
        pair = np.repeat(np.arange(len(self.pairs)), self.sizes)
        for bit in range(8):
            held = np.flatnonzero(self.bits >> bit & 1)
            np.add.at(out, self.places[held].astype(np.int64) * 8 + bit, scores[pair[held]])
        return out[:texts]

    def packed(self) -> list[bytes]:
        return [values.tobytes() for values in (self.pairs, self.sizes, self.places, self.bits)]

    @classmethod
    def read(cls, row: dict[str, bytes]) -> Plane:
        kinds = {"pairs": np.int64, "sizes": np.uint16, "places": np.uint8, "bits": np.uint8}
        return cls(**{name: np.frombuffer(row[name], dtype=kind) for name, kind in kinds.items()})


def planes_of(pairs: np.ndarray, texts: np.ndarray) -> list[Plane]:
    """The plane of all texts that hold a pair, then one per binary digit of how many more links they have of it."""
    key, links = np.unique(pairs << _PLACE_BITS | texts, return_counts=True)
    pairs, texts, more = key >> _PLACE_BITS, key & ((1 << _PLACE_BITS) - 1), links - 1
    digits = int(more.max(initial=0)).bit_length()
    return [Plane.of(pairs, texts), *(Plane.of(pairs[own], texts[own]) for d in range(digits) for own in [more >> d & 1 > 0])]


_PLANE = pa.struct([(name, pa.binary()) for name in ("pairs", "sizes", "places", "bits")])


def index_pairs(df: DataFrame, first: str, second: str, key: str, text: str) -> DataFrame:
    """One row per block of texts: their keys, figures and digests, and the planes of their pairs."""
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["keys", "figures", "digests", "planes"]

    def block(held: list[tuple]) -> pa.RecordBatch:
        keys, figures, digests, pairs, texts = zip(*held)
        planes = planes_of(np.concatenate(pairs), np.concatenate(texts))
        of_planes = [dict(zip(("pairs", "sizes", "places", "bits"), plane.packed())) for plane in planes]
        whole = pa.concat_arrays(list(keys))
        one = pa.array([0, len(whole)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(one, whole), pa.array([np.concatenate(figures).tobytes()], pa.binary()),
                pa.array([[d for own in digests for d in own]], pa.list_(pa.string())), pa.array([of_planes], pa.list_(_PLANE)),
            ],
            names=names,
        )

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        held: list[tuple] = []
        texts = links = 0
        for slab in slabs(batches, "text"):
            for a in range(0, slab.num_rows, BLOCK):
                part = slab.slice(a, BLOCK)
                figures, digests, pairs, owner = aligner.align(part.column("text").to_pylist())
                if held and (texts + part.num_rows > BLOCK or links + len(pairs) > _LINKS):
                    yield block(held)
                    held, texts, links = [], 0, 0
                held.append((part.column("key"), figures, digests, pairs, owner + texts))
                texts, links = texts + part.num_rows, links + len(pairs)
        if held:
            yield block(held)

    schema = f"keys array<{kind}>, figures binary, digests array<string>, planes array<struct<pairs binary, sizes binary, places binary, bits binary>>"
    return rows.mapInArrow(index, schema)


@dataclass(frozen=True)
class PairCounts:
    """In how many texts each pair is linked, by a hash of the pair, and the highest such count per first id."""

    texts: HashArrays
    highest: np.ndarray

    def scores(self, pairs: np.ndarray) -> np.ndarray:
        """Per pair: its count, and 1 if that is the highest of its first id."""
        hashes = mix(pairs)
        order = np.argsort(hashes)
        counts = np.empty(len(pairs), dtype=np.int64)
        for own, shard, row, found in self.texts.probe(hashes[order]):
            counts[order[own]] = np.where(found, self.texts.column("texts", shard)[row], 0)
        return np.stack([counts, counts == self.highest[pairs >> _ID_BITS]], axis=1)


def count_pairs(index: DataFrame) -> PairCounts:
    """Counts the texts of every pair over all blocks of a stored index."""
    spark = index.sparkSession
    shards = shard_count(index)
    folder = mounted_folder(spark, "pair-counts")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for row in batch.column("held").to_pylist():
                plane = Plane.read({"places": b"", **row})
                held.append((plane.pairs, plane.counts()))
            if sum(len(pairs) for pairs, _ in held) > _LINKS:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def summed(pairs: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = mix(pairs)
        order = np.argsort(hashes)
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])[: len(order)])
        return hashes[order][first], pairs[order][first], np.add.reduceat(texts[order], first) if len(first) else texts

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, pairs, texts = summed(*map(np.concatenate, zip(*held)))
        cuts = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1))
        full = np.flatnonzero(np.diff(cuts))
        packed = lambda values: pa.array([values[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), packed(pairs), packed(texts)], names=["shard", "pairs", "texts"])

    def store(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        joined = lambda name: np.frombuffer(b"".join(group[name].to_pylist()), dtype=np.int64)
        hashes, pairs, texts = summed(joined("pairs"), joined("texts"))
        write_array(folder, "pair", shard, hashes)
        write_array(folder, "texts", shard, texts)
        ids, place = np.unique(pairs >> _ID_BITS, return_inverse=True)
        highest = np.zeros(len(ids), dtype=np.int64)
        np.maximum.at(highest, place, texts)
        return pa.table({"id": ids, "highest": highest})

    held = index.where("size(planes) > 0").selectExpr("struct(planes[0].pairs, planes[0].sizes, planes[0].bits) AS held")
    shares = held.mapInArrow(count, "shard int, pairs binary, texts binary")
    highest = shares.groupBy("shard").applyInArrow(store, "id long, highest long").groupBy("id").agg(F.max("highest").alias("highest"))
    # One row per token of the first vocabulary at most.
    rows = highest.collect()
    best = np.zeros(max((row.id for row in rows), default=0) + 1, dtype=np.int64)
    best[[row.id for row in rows]] = [row.highest for row in rows]
    return PairCounts(HashArrays(folder, shards, "pair", ("texts",)), best)


def align_tokens(df: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``; numbers of first and second tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of links
    ``n_links``; ``n_best``, links whose pair is linked in more texts than any other pair of its first id (or in as many);
    ``count_sum``, the number of texts of every link's pair added up; and ``groups_sha256``.

    ``first`` is the path of a byte-level BPE file (``.json``) and ``second`` that of a sentencepiece ``.model`` that puts a
    space before each text; both are compared over a space and the text.  Special strings are plain text.  Groups
    are digested as ``a1,a2|b1;a3|b2,b3``, ids in order.  A text that is null or empty, or that a tokenizer doesn't give
    back as it was, has no tokens: zeros and an empty digest.
    """
    index = stored(index_pairs(df, first, second, key, text), "token-pairs")
    counts = count_pairs(index)
    kind = index.schema["keys"].dataType.elementType.simpleString()
    names = [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, digests = batch.column("keys")[i].values, batch.column("digests")[i].values
                figures = np.frombuffer(batch.column("figures")[i].as_py(), dtype=np.int64).reshape(len(keys), 4)
                total = np.zeros((len(keys), 2), dtype=np.int64)
                for digit, row in enumerate(batch.column("planes")[i].as_py()):
                    plane = Plane.read(row)
                    total += plane.give_back(counts.scores(plane.pairs), len(keys)) << max(digit - 1, 0)
                columns = [*figures.T, total[:, 1], total[:, 0]]
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(np.ascontiguousarray(c)) for c in columns), digests], names=names)

    return index.mapInArrow(score, f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", groups_sha256 string")
