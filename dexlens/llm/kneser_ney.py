"""Interpolated modified Kneser-Ney bigram model, for ranking texts by how ordinary they read.

Tasks count the word pairs of a few million tokens at a time and send them packed; a shard of pairs
is summed by one task and stored as sorted hash arrays.  Scoring maps those arrays, so neither the
driver nor a task ever holds the model.  A word's successors are dealt to ``SPLITS`` shards, so a word
that starts a large part of all pairs is no single task's load.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.llm.hash_arrays import HashArrays, shard_of, write_array
from dexlens.llm.storage import mounted_folder
from dexlens.llm.words import NON_SPACE, find_words, mix, slabs

BEGIN, END = np.uint64(0x5BEC1A), np.uint64(0xE4D0F7)
SPLITS = 4
_TOKENS = 2_500_000
_WIDE = 255
_TOP = np.uint64(0xFFFF << 48)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash, its predecessor's, and the first token of each text; every text ends in one END."""
    words = find_words(column, NON_SPACE)
    texts = len(words.counts)
    token = np.empty(len(words.start) + texts, dtype=np.uint64)
    token[np.arange(len(words.start)) + words.text] = words.hashes()
    token[words.bounds[1:] + np.arange(texts)] = END
    first = words.bounds[:-1] + np.arange(texts)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first] = BEGIN
    return token, before, first


def context_keys(before: np.ndarray, split: np.ndarray) -> np.ndarray:
    return mix(before + (split.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """A pair's key; its first 16 bits are those of its context's key, so both lie in one shard."""
    context = context_keys(before, token % np.uint64(SPLITS))
    return (context & _TOP) | (mix(before * np.uint64(3) + mix(token)) & ~_TOP)


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, with each column's sum."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[first], *(np.add.reduceat(v[order], first) for v in values)]


def _packed(before: np.ndarray, token: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pair counts of some tokens, one row per shard; a context is written once for all its successors."""
    order = np.lexsort((token, before))
    before, token = before[order], token[order]
    first = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (token[1:] != token[:-1])]))
    n = np.diff(np.append(first, len(token))).astype(np.uint32)
    before, token = before[first], token[first]
    shard = shard_of(pair_keys(before, token), shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = []
    for s in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[s] : cuts[s + 1]]
        start = np.flatnonzero(np.concatenate([[True], before[own][1:] != before[own][:-1]]))
        runs = np.diff(np.append(start, len(own))).astype(np.uint32)
        rows.append([int(s), before[own][start].tobytes(), runs.tobytes(), token[own].tobytes(), n[own].tobytes()])
    kinds = [pa.int32()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["shard", "contexts", "runs", "tokens", "counts"]
    )


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, dtype=kind) for b in column.to_pylist()])


def discounts(n: list[int]) -> list[float]:
    """The discounts of counts 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    if min(n[:4]) == 0:
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return [d if 0 <= d <= k else k / 2 for k, d in enumerate(raw, 1)]


@dataclass(frozen=True)
class BigramModel:
    """The stored model: pair counts, context and word statistics, and the discounts of both orders."""

    pairs: HashArrays
    wide: HashArrays
    contexts: HashArrays
    words: HashArrays
    tokens: int
    vocabulary: int
    distinct_pairs: int
    pair_discounts: list[float]
    word_discounts: list[float]
    rest: float

    def log10(self, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after its predecessor, and the token's training count."""
        distinct, place = np.unique(token, return_inverse=True)
        count, continued = self.words.get(distinct)
        uniform = 1 / (self.vocabulary + 1)
        lower = np.full(len(distinct), uniform)
        if self.distinct_pairs:
            taken = np.array([0.0, *self.word_discounts])[np.minimum(continued, 3).astype(int)]
            lower = (continued - taken + self.rest * uniform) / self.distinct_pairs
        context, context_place = np.unique(before, return_inverse=True)
        total = np.zeros((4, len(context)))
        for split in range(SPLITS):
            keys = context_keys(context, np.full(len(context), split))
            order = np.argsort(keys)
            total[:, order] += self.contexts.get(keys[order])
        pairs, pair_place = np.unique(pair_keys(before, token), return_inverse=True)
        seen = self.pairs.get(pairs)[0]
        if len(wide := np.flatnonzero(seen == _WIDE)):
            seen[wide] = self.wide.get(pairs[wide])[0]
        seen = seen[pair_place]
        left = seen - np.array([0.0, *self.pair_discounts])[np.minimum(seen, 3).astype(int)]
        all_after, *kinds = total[:, context_place]
        held_back = sum(d * n for d, n in zip(self.pair_discounts, kinds))
        after = np.maximum(all_after, 1)
        p = np.where(all_after > 0, left / after + held_back / after * lower[place], lower[place])
        return np.log10(p), count[place]


def fit_bigrams(df: DataFrame, text: str = "text") -> BigramModel:
    """Counts all texts of ``df`` (null: empty) and stores the model in a new shared folder.

    Words are runs of anything but the six ASCII white-space characters, with A-Z as a-z.
    """
    spark = df.sparkSession
    shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    folder = mounted_folder(spark, "bigrams")
    os.makedirs(folder, exist_ok=True)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for slab in slabs(batches, "text"):
            token, before, _ = tokens_of(slab.column("text"))
            held.append((before, token))
            if sum(len(t) for _, t in held) >= _TOKENS:
                yield _packed(*map(np.concatenate, zip(*held)), shards)
                held = []
        if held:
            yield _packed(*map(np.concatenate, zip(*held)), shards)

    def store_pairs(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        before = np.repeat(_joined(group["contexts"], np.uint64), _joined(group["runs"], np.uint32))
        token, n = _joined(group["tokens"], np.uint64), _joined(group["counts"], np.uint32).astype(np.int64)
        keys = pair_keys(before, token)
        order = np.argsort(keys)
        keys, first = keys[order], np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        n, before, token = np.add.reduceat(n[order], first), before[order][first], token[order][first]
        keys = keys[first]
        write_array(folder, "pair", shard, keys)
        write_array(folder, "pair_count", shard, np.minimum(n, _WIDE).astype(np.uint8))
        wide = n >= _WIDE
        write_array(folder, "wide", shard, keys[wide])
        write_array(folder, "wide_count", shard, n[wide])
        context = context_keys(before, token % np.uint64(SPLITS))
        stats = _summed(context, n, *((n == k).astype(np.int64) for k in (1, 2)), (n >= 3).astype(np.int64))
        write_array(folder, "context", shard, stats[0])
        for name, values in zip(("total", "once", "twice", "more"), stats[1:]):
            write_array(folder, name, shard, values.astype(np.min_scalar_type(values.max())))
        write_array(folder, "pair_sizes", shard, np.array([(n == k).sum() for k in (1, 2, 3, 4)] + [len(n)]))
        word, count, continued = _summed(token, n, np.ones_like(n))
        cuts = np.searchsorted(shard_of(word, shards), np.arange(shards + 1))
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.table(
            {
                "shard": pa.array(range(shards), pa.int32()),
                "word": pa.array([word[p].tobytes() for p in parts], pa.binary()),
                "count": pa.array([count[p].tobytes() for p in parts], pa.binary()),
                "continued": pa.array([continued[p].tobytes() for p in parts], pa.binary()),
            }
        )

    def store_words(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        columns = [_joined(group["word"], np.uint64), _joined(group["count"], np.int64), _joined(group["continued"], np.int64)]
        word, n, continued = _summed(*columns) if len(columns[0]) else columns
        for name, values in (("word", word), ("word_count", n), ("continued", continued)):
            write_array(folder, name, shard, values)
        sizes = [int((continued == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({"sizes": pa.array([[int(n.sum()), len(word), *sizes]], pa.list_(pa.int64()))})

    packed = "contexts binary, runs binary, tokens binary, counts binary"
    pairs = df.select(F.col(text).alias("text")).mapInArrow(count, f"shard int, {packed}")
    words = pairs.groupBy("shard").applyInArrow(store_pairs, "shard int, word binary, count binary, continued binary")
    rows = words.groupBy("shard").applyInArrow(store_words, "sizes array<long>").collect()
    sizes = np.array([r.sizes for r in rows], dtype=np.int64).reshape(len(rows), 6).sum(axis=0).tolist()
    files = [f"{folder}/{name}" for name in os.listdir(folder) if name.startswith("pair_sizes") and name.endswith(".npy")]
    pair_sizes = sum((np.load(f) for f in files), np.zeros(5, dtype=np.int64)).tolist()
    of_pairs, of_words = discounts(pair_sizes), discounts(sizes[2:])
    more = sizes[1] - sizes[2] - sizes[3]
    table = lambda key, *names: HashArrays(folder, shards, key, names)
    return BigramModel(
        table("pair", "pair_count"), table("wide", "wide_count"), table("context", "total", "once", "twice", "more"),
        table("word", "word_count", "continued"), sizes[0], sizes[1], pair_sizes[4], of_pairs, of_words,
        float(np.dot(of_words, [sizes[2], sizes[3], more])),
    )


def score_texts(df: DataFrame, model: BigramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 under smoothed single-token counts) and ``score`` (log10 under the model).

    A null text is empty: one end token.  Perplexity is ``10 ** (-score / n_tokens)``.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "text"):
            token, before, first = tokens_of(slab.column("text"))
            logs, count = model.log10(token, before)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
            sums = [np.add.reduceat(v, first) for v in ((count > 0).astype(np.int64), base, logs)]
            columns = [np.diff(np.append(first, len(token))), *sums]
            yield pa.RecordBatch.from_arrays(
                [slab.column("key"), *map(pa.array, columns)],
                names=[key, "n_tokens", "n_known", "base_score", "score"],
            )

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double")
