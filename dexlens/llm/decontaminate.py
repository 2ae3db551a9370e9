"""Finds benchmark passages inside documents, as a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a document contains a window only if
it contains all of the window's shingles (runs of up to three words).  So it is enough to join on one
shingle per window, its rarest in the documents.  A join hit says where the window would have to lie;
hits that would run over the end of the text found there are dropped, and the rest are verified word
by word.

Documents are read once.  A bitmap of the benchmark's shingles, of fixed size, picks the stretches of
each document that could hold a window, and only those stretches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dexlens.llm.storage import stored
from dexlens.llm.words import ALPHANUMERIC, Words, find_words, mix, slabs

SHINGLE = 3
FILTER_BITS = 24
_BUCKET = 32768


def _split(column: pa.Array) -> list[list[str]]:
    words = find_words(column, ALPHANUMERIC)
    raw = words.data.tobytes()
    flat = [raw[a:b].decode() for a, b in zip(words.start.tolist(), words.end.tolist())]
    return [flat[a:b] for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())]


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one text."""
    hashes = words.hashes()
    ends = np.repeat(words.bounds[1:], words.counts)
    first = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    total = np.full(len(first), size, dtype=np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[first + i])
    return first, total


def benchmark_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Each distinct window with the items that hold it: ``window`` (its words), ``item`` (as string).

    An item of fewer than ``size`` words, but not none, is one window.  Repeated rows count once.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "text"):
            lists = pa.array(_split(slab.column("text")), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([slab.column("item"), lists], names=["item", "words"])

    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    words = rows.mapInArrow(split, "item string, words array<string>").where("size(words) > 0")
    at = F.explode(F.expr(f"sequence(1, greatest(size(words) - {size} + 1, 1))"))
    return words.withColumn("at", at).selectExpr("item", f"slice(words, at, {size}) AS window").distinct()


def shingle_filter(windows: DataFrame) -> tuple[dict[int, int], np.ndarray]:
    """The shingle sizes that windows are found by, each with the fewest shingles of such a window,
    and a bitmap of all shingles' hashes.

    The bitmap has ``2 ** FILTER_BITS`` bits however many windows there are.
    """
    lengths = [r.n for r in windows.select(F.size("window").alias("n")).distinct().collect()]
    sizes = {min(SHINGLE, n): 0 for n in lengths}
    for s in sizes:
        sizes[s] = min(n - s + 1 for n in lengths if min(SHINGLE, n) == s)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "text"):
            words = find_words(slab.column("text"), ALPHANUMERIC)
            for s in sizes:
                own = np.repeat(np.minimum(words.counts, SHINGLE) == s, words.counts)
                first, values = _shingles(words, s)
                bit = values[own[first]] >> np.uint64(64 - FILTER_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(bit).astype(np.int64))], names=["bit"])

    texts = windows.select(F.array_join("window", " ").alias("text")).distinct()
    parts = (
        texts.mapInArrow(hashed, "bit long")
        .groupBy((F.col("bit") / _BUCKET).cast("long").alias("bucket"))
        .agg(F.expr(f"bitmap_construct_agg(bit % {_BUCKET})").alias("bits"))
        .collect()
    )
    bits = np.zeros((1 << FILTER_BITS) // _BUCKET * (_BUCKET // 8), dtype=np.uint8)
    for row in parts:
        own = np.frombuffer(bytes(row.bits), dtype=np.uint8)
        bits[row.bucket * len(own) : (row.bucket + 1) * len(own)] = own
    return sizes, bits


def candidate_stretches(docs: DataFrame, key: str, text: str, sizes: dict[int, int], bits: np.ndarray) -> DataFrame:
    """Per document: ``key``, ``n_words`` and ``stretches``, the runs of words whose shingles are all
    in the filter and that are long enough for a window found by shingles of that size."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "text"):
            words = find_words(slab.column("text"), ALPHANUMERIC)
            found: list[list[dict]] = [[] for _ in range(slab.num_rows)]
            for s, fewest in sizes.items():
                first, values = _shingles(words, s)
                bit = values >> np.uint64(64 - FILTER_BITS)
                hit = first[(shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                text_of = np.searchsorted(words.bounds, hit, side="right") - 1
                new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(text_of) != 0)])) if len(hit) else hit
                length = np.diff(np.append(new, len(hit)))
                for at, n in zip(new[length >= fewest].tolist(), length[length >= fewest].tolist()):
                    a, doc = int(hit[at]), int(text_of[at])
                    run = [bytes(words.data[words.start[i] : words.end[i]]).decode() for i in range(a, a + n + s - 1)]
                    found[doc].append({"shingle": s, "first": a - int(words.bounds[doc]), "words": run})
            columns = [slab.column("key"), pa.array(words.counts.astype(np.int64)), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "stretches"])

    stretch = [("shingle", pa.int32()), ("first", pa.int64()), ("words", pa.list_(pa.string()))]
    kind = pa.list_(pa.struct(stretch))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (
        f"key {rows.schema['key'].dataType.simpleString()}, n_words long, "
        "stretches array<struct<shingle: int, first: long, words: array<string>>>"
    )
    return rows.mapInArrow(scan, schema)


def contained_windows(stretches: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place ``at`` (from 0) of document ``row`` where the words of a ``window`` stand."""
    shingle = "array_join(slice({0}, at, {1}), ' ') AS shingle"
    here = stretches.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    here = here.withColumn("at", F.explode(F.expr("sequence(1, size(words) - shingle + 1)")))
    here = here.select("row", "first", "words", "at", F.expr(shingle.format("words", "shingle")))
    frequency = here.groupBy("shingle").agg(F.count("*").alias("n"))
    own = windows.select("window").distinct().withColumn("size", F.least(F.lit(SHINGLE), F.size("window")))
    own = own.withColumn("at", F.explode(F.expr("sequence(1, size(window) - size + 1)")))
    own = own.select("window", "at", F.expr(shingle.format("window", "size")))
    # A window with a shingle that no document has cannot occur: its rarest shingle has frequency 0.
    ranked = own.join(frequency, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    prefix = ranked.groupBy("window").agg(F.min(F.struct("n", "shingle", "at")).alias("p")).where("p.n > 0")
    prefix = prefix.select("window", "p.shingle", F.col("p.at").alias("offset"))
    return (
        here.join(prefix, "shingle")
        .where("at >= offset AND at - offset + size(window) <= size(words)")
        .where("slice(words, at - offset + 1, size(window)) = window")
        .selectExpr("row", "first + at - offset AS at", "window")
        .distinct()
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", size: int = 10,
) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit`` (words inside any occurring window) and
    ``items`` (the ids, as sorted strings, of items with an occurring window).

    Words are runs of digits, letters A-Z in either case, and non-ASCII characters.  Null texts have
    no words; items without words match nothing; an item whose id is null counts its words as hit but
    is not listed.  Rows that share a key are judged one by one.
    """
    windows = stored(benchmark_windows(benchmark, item_key, item_text, size), "windows")
    scanned = candidate_stretches(docs, key, text, *shingle_filter(windows))
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "stretches")
    places = stored(contained_windows(scanned, windows), "contained")
    reach = F.max(F.col("at") + F.size("window")).over(
        Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    )
    ends = F.col("at") + F.size("window")
    spans = places.withColumn("new", F.greatest(ends - F.greatest("at", F.coalesce(reach, F.lit(0))), F.lit(0)))
    hit = spans.groupBy("row").agg(F.sum("new").alias("n_hit"))
    items = (
        places.select("row", "window").distinct().join(windows, "window").select("row", "item").distinct()
        .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    found = hit.join(items, "row")
    return scanned.select("row", "key", "n_words").join(found, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
