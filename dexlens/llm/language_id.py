"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is bound from three of them, each
rotated by its place, so "abc" and "bca" differ; a text is the sum (bundle) of its trigrams, and a
language is the bundle of its unit-length texts.  A text gets the language whose profile has the
largest cosine with it.  Spaces around words count as a letter; digits and marks are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dexlens.llm.words import mix, slabs

UNDETERMINED = "und"
_SLAB = 1 << 19
_BLOCK = 4096
_MERGE = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for every other character."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            table[ord(c)] = ord(c.lower()[0])
    return table


def letter_vectors(letters: np.ndarray, dims: int, seed: int) -> np.ndarray:
    """One random row of +1 and -1 per letter, the same on every machine."""
    cells = letters.astype(np.uint64)[:, None] * np.uint64(dims) + np.arange(dims // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(cells + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))).view(np.uint8), axis=1)
    return 1 - 2 * bits.astype(np.int8)


def _distinct(codes: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and each code's place among them; small ranges need no sort."""
    if below > 1 << 24:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(below, dtype=bool)
    seen[codes] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(below, dtype=np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[codes]


def text_vectors(texts: list[str | None], dims: int, seed: int) -> np.ndarray:
    """The unit-length bundle of each text; all zero for a text without letters."""
    texts = [t or "" for t in texts]
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), dtype=np.uint32)
    letters = _letters()[points]
    at = np.flatnonzero(letters)
    out = np.zeros((len(texts), dims), dtype=np.float32)
    if not len(at):
        return out
    text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts]), at, side="right") - 1
    alphabet, place = _distinct(letters, 0x110000)
    n = len(alphabet)
    grams, gram = _distinct((place[at - 1].astype(np.int64) * n + place[at]) * n + place[at + 1], n**3)
    base = letter_vectors(alphabet, dims, seed)
    first, second = np.roll(base, 2, axis=1), np.roll(base, 1, axis=1)
    for lo in range(0, len(grams), _BLOCK):
        g = grams[lo : lo + _BLOCK]
        bound = first[g // (n * n)] * second[g // n % n] * base[g % n]
        here = (gram >= lo) & (gram < lo + _BLOCK) if len(grams) > _BLOCK else slice(None)
        for a in range(0, len(texts), 512):
            b = min(a + 512, len(texts))
            t = text[here]
            own = slice(*np.searchsorted(t, [a, b]))
            counts = np.bincount((t[own] - a) * len(g) + gram[here][own] - lo, minlength=(b - a) * len(g))
            out[a:b] += counts.reshape(b - a, len(g)).astype(np.float32) @ bound.astype(np.float32)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norm, out=out, where=norm > 0)


@dataclass(frozen=True)
class LanguageProfiles:
    """Unit-length profile of each language, one row per name."""

    names: list[str]
    vectors: np.ndarray
    seed: int

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The closest language of each text and its cosine, cut to 0..1 (no letters: ``und``, 0)."""
        vectors = text_vectors(texts, self.vectors.shape[1], self.seed)
        known = vectors.any(axis=1)
        if not self.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosine = vectors @ self.vectors.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(np.float64)
        return [self.names[i] if k else UNDETERMINED for i, k in zip(best, known)], np.where(known, score, 0.0)


def fit_profiles(
    df: DataFrame, text: str = "text", language: str = "lang", dims: int = 1024, seed: int = 7
) -> LanguageProfiles:
    """Bundles all rows with a language into one profile per language.

    Rows whose language is null are skipped; texts without letters add nothing.  Each task sends one
    vector per language, and those are summed in ``_MERGE`` groups per language before the few that
    are left reach the driver.  ``dims`` must be a multiple of 64.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for slab in slabs(batches, "text", _SLAB):
            vectors = text_vectors(slab.column("text").to_pylist(), dims, seed)
            names = np.array(slab.column("language").to_pylist(), dtype=object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"language": list(sums), "vector": [v.tolist() for v in sums.values()]})

    def merge(group: pa.Table) -> pa.Table:
        total = np.stack(group["vector"].to_numpy(zero_copy_only=False)).sum(axis=0)
        return pa.table({"language": group["language"].slice(0, 1), "vector": [total.tolist()]})

    schema = "language string, vector array<double>"
    rows = df.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    parts = rows.where("language IS NOT NULL").mapInArrow(partial, schema)
    merged = parts.groupBy("language", F.spark_partition_id() % _MERGE).applyInArrow(
        lambda group: merge(group.select(["language", "vector"])), schema
    )
    sums: dict[str, np.ndarray] = {}
    for row in merged.collect():
        sums[row.language] = sums.get(row.language, 0) + np.array(row.vector)
    names = sorted(name for name, v in sums.items() if v.any())
    vectors = np.array([sums[n] / np.linalg.norm(sums[n]) for n in names], dtype=np.float32)
    return LanguageProfiles(names, vectors.reshape(len(names), dims), seed)


def identify_language(
    df: DataFrame, profiles: LanguageProfiles, text: str = "text", name: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``df`` with the predicted language and its score (0 to 1) as the last two columns.

    Columns of these names that ``df`` has already are replaced.  A null text, or one without a
    letter, is ``und`` with score 0.
    """
    df = df.drop(name, score)
    schema = StructType([*df.schema.fields, StructField(name, StringType()), StructField(score, DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, text, _SLAB):
            names, scores = profiles.predict(slab.column(text).to_pylist())
            arrays = [*slab.columns, pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*slab.schema.names, name, score])

    return df.mapInArrow(predict, schema)
