"""BPE encoding through a table of distinct words, and decoding through the table of pieces.

A tokenizer that never merges across white space gives a word the same ids wherever it stands.  So
the corpus is split into words, every distinct word is encoded once, and the ids are joined back to
the words' positions.  In natural text that is a small part of the work of encoding every text.

The word table grows with the corpus, so it is neither broadcast nor held by a task: it is stored as
sorted hash arrays that workers map.  A shuffle join on exploded positions would instead move every
word of the corpus twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dexlens.llm.hash_arrays import HashArrays, shard_of, write_array
from dexlens.llm.storage import mounted_folder, shard_count, small_batches
from dexlens.llm.words import NON_SPACE, Words, all_of, find_words, hash_words, slabs, text_bytes

#: Words that a task remembers at a time: 8 bytes each.  A power of two.
_REMEMBERED = 1 << 22
#: Seed of the second hash, which tells words apart that share the first.
_CHECK = 1


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    # Tasks already use every core; the library's own threads would only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pieces(path: str) -> list[str]:
    tokenizer = _tokenizer(path)
    return [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]


class WordTable(HashArrays):
    """Where each stored word's ids begin and how many there are, and the tokenizer they are of."""

    def __init__(self, folder: str, shards: int, tokenizer: str):
        super().__init__(folder, shards, "word", ("first", "length"))
        self.tokenizer = tokenizer


class Remembered:
    """The hashes met last, one in each of ``size`` places (a power of two); the place follows from the hash.

    Asking costs the same however many hashes are known.  A hash that lost its place to another is new again.
    """

    def __init__(self, size: int = _REMEMBERED):
        # No place begins with a hash that belongs there, so that none is taken as known.
        self.places = np.arange(1, size + 1, dtype=np.uint64)

    def new(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash that isn't known stands first in ``hashes``; remembers them."""
        place = (hashes & np.uint64(len(self.places) - 1)).astype(np.int64)
        unknown = np.flatnonzero(self.places[place] != hashes)
        at = unknown[np.unique(hashes[unknown], return_index=True)[1]]
        self.places[place[at]] = hashes[at]
        return at


def distinct_words(texts: DataFrame, shards: int) -> DataFrame:
    """The words of column ``text`` with their shard; a task repeats a word only if another took its place meanwhile."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Remembered()
        for slab in slabs(batches, "text"):
            words = find_words(slab.column("text"), NON_SPACE, lower=False)
            hashes = words.hashes()
            new = seen.new(hashes)
            raw = words.data.tobytes()
            found = [raw[a:b] for a, b in zip(words.start[new].tolist(), words.end[new].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard_of(hashes[new], shards)), pa.array(found, pa.binary()).cast(pa.string())],
                names=["shard", "word"],
            )

    return texts.select("text").mapInArrow(split, "shard int, word string")


def build_word_table(df: DataFrame, tokenizer: str, text: str = "text") -> WordTable:
    """Encodes every distinct word of ``df`` once and stores the ids by the word's hash."""
    spark = df.sparkSession
    shards = shard_count(df)
    folder = mounted_folder(spark, "word-ids")

    def encode(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        words = group["word"].combine_chunks().unique()
        data, offsets = text_bytes(words)
        hashes = hash_words(data, offsets[:-1], offsets[1:])
        checks = hash_words(data, offsets[:-1], offsets[1:], _CHECK)
        order = np.lexsort((checks, hashes))
        # Of words that share a hash one is stored; texts encode the others themselves.
        order = order[np.concatenate([[True], np.diff(hashes[order]) != 0])]
        ids: list[np.ndarray] = []
        for a in range(0, len(order), 1000):
            batch = words.take(pa.array(order[a : a + 1000])).to_pylist()
            encoded = _tokenizer(tokenizer).encode_batch(batch, add_special_tokens=False)
            ids += [np.array(e.ids, dtype=np.uint32) for e in encoded]
        write_array(folder, "ids", shard, np.concatenate(ids))
        write_array(folder, "length", shard, np.array([len(i) for i in ids], dtype=np.int32))
        write_array(folder, "first", shard, np.cumsum([0] + [len(i) for i in ids[:-1]]).astype(np.int64))
        write_array(folder, "check", shard, checks[order])
        write_array(folder, "word", shard, hashes[order])
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": pa.array([len(order)], pa.int64())})

    words = distinct_words(df.select(F.col(text).alias("text")), shards)
    with small_batches(spark):
        words.groupBy("shard").applyInArrow(encode, "shard int, words long").agg(F.sum("words")).collect()
    return WordTable(folder, shards, tokenizer)


def lookup_ids(table: WordTable, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every word in order, end to end, and how many each word has.

    A word that another one has taken the place of, because they share a hash, is encoded here.
    """
    hashes, checks = words.hashes(), words.hashes(_CHECK)
    distinct, place = np.unique(hashes, return_inverse=True)
    length = np.zeros(len(distinct), dtype=np.int64)
    stored = np.zeros(len(distinct), dtype=np.uint64)
    parts = []
    for own, shard, row, found in table.probe(distinct):
        if not found.all():
            raise KeyError("a word is missing from the word table; build it from the same texts")
        length[own], stored[own] = table.column("length", shard)[row], table.column("check", shard)[row]
        parts.append(table.column("ids", shard)[all_of(table.column("first", shard)[row], length[own])])
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
    first = np.cumsum(length) - length
    first, length = first[place], length[place]
    if len(others := np.flatnonzero(stored[place] != checks)):
        texts = [words.data[words.start[i] : words.end[i]].tobytes().decode() for i in others]
        encoded = [np.array(e.ids, dtype=np.uint32) for e in _tokenizer(table.tokenizer).encode_batch(texts, add_special_tokens=False)]
        length[others] = [len(ids) for ids in encoded]
        first[others] = len(flat) + np.cumsum([0, *length[others][:-1]])
        flat = np.concatenate([flat, *encoded])
    return flat[all_of(first, length)], length


def encode_texts(
    df: DataFrame, table: WordTable, key: str = "doc_id", text: str = "text", decode_with: str | None = None
) -> DataFrame:
    """Per row: ``key``, ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    A null text is empty and has no ids.  No begin, end or padding ids are added.  With the tokenizer's
    path in ``decode_with``, a last column ``decoded`` holds the text that the ids stand for.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "text"):
            words = find_words(slab.column("text"), NON_SPACE, lower=False)
            ids, length = lookup_ids(table, words)
            ends = np.concatenate([[0], np.cumsum(length)])[words.bounds]
            raw = ids.astype("<u4").tobytes()
            packed = [raw[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = {key: slab.column("key"), "n_tokens": pa.array(np.diff(ends)), "ids": pa.array(packed, pa.binary())}
            if decode_with:
                columns["decoded"] = pa.array(decode_ids(columns["ids"], decode_with), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"`{key}` {rows.schema['key'].dataType.simpleString()}, n_tokens long, ids binary"
    return rows.mapInArrow(encode, schema + ", decoded string" * bool(decode_with))


def decode_ids(ids: pa.Array, tokenizer: str) -> list[str]:
    """The text of each packed id list, as the tokenizer's own ``decode`` gives it."""
    pieces, decoder = _pieces(tokenizer), _tokenizer(tokenizer).decoder
    lists = ([pieces[i] for i in np.frombuffer(raw, dtype="<u4").tolist()] for raw in ids.to_pylist())
    return [" ".join(tokens) if decoder is None else decoder.decode(tokens) for tokens in lists]


def decode_texts(encoded: DataFrame, tokenizer: str, name: str = "decoded") -> DataFrame:
    """``encoded`` with the decoded text of column ``ids`` as a last column; special tokens are kept."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                part = batch.slice(a, 200)
                texts = pa.array(decode_ids(part.column("ids"), tokenizer), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, name])

    schema = StructType([*encoded.schema.fields, StructField(name, StringType())])
    return encoded.mapInArrow(decode, schema)
