"""Exact top-k search by inner product, with MaxScore pruning.

A vector's components are its terms.  In a shard of vectors each term has a least and a greatest value, so a query
knows what every term can add to a score there.  Its terms are ordered by how far apart these bounds are.  The
*essential* terms are the widest ones, as few as it takes for all others together not to lift a vector into the best
``k``.  Only their postings produce candidates; the other terms are probed a few at a time, for the vectors that can
still compete.  As the ``k``-th best score rises, fewer terms are essential.

Bounds and partial scores are doubles, compared with a margin for their rounding; what is left is scored in whole
numbers.  Every query keeps its best ``k`` of each shard, and Spark merges the shards' lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.llm.storage import stored

# Vectors of a shard while there are fewer shards than cores, and numbers in a shard beyond that (8 bytes each).
SHARD = 4096
NUMBERS = 1 << 21
_CHUNK = 512
_PROBE = 8


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows; shorter lists end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width), dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Shard:
    """Vectors of whole numbers with their keys and row numbers, and the bounds of each term."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray, rows: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.exact, self.keys, self.rows = vectors[order], keys[order], rows[order]
        self.postings = np.ascontiguousarray(self.exact.T.astype(np.float64))
        self.bounds = self.postings.min(axis=1), self.postings.max(axis=1)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` best vectors for ``query``, ties to the smaller key; row ``own`` is left out."""
        weights = query.astype(np.float64)
        ends = weights * self.bounds[0], weights * self.bounds[1]
        low, high = np.minimum(*ends), np.maximum(*ends)
        terms = np.argsort(low - high, kind="stable")
        # The best score of a vector that has the least of the first terms, by how many these are.
        rest = np.append(np.cumsum(high[terms][::-1])[::-1], 0.0)
        reach = np.append(0.0, np.cumsum(low[terms])) + rest
        margin = 2.0**-50 * (len(terms) + 1) * np.maximum(np.abs(low), np.abs(high)).sum()
        best, scores, threshold = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), -np.inf
        for a in range(0, len(self.keys), _CHUNK):
            alive = np.arange(a, min(a + _CHUNK, len(self.keys)))
            essential = int(np.argmax(reach < threshold)) if reach[-1] < threshold else len(terms)
            first = terms[:essential]
            score = weights[first] @ self.postings[first, a : a + _CHUNK]
            for b in range(essential, len(terms) + _PROBE, _PROBE):
                keep = score + rest[min(b, len(terms))] >= threshold
                alive, score = alive[keep], score[keep]
                if b >= len(terms) or not len(alive):
                    break
                probed = terms[b : b + _PROBE]
                score = score + weights[probed] @ self.postings[np.ix_(probed, alive)]
            alive = alive[self.rows[alive] != own]
            best, scores = np.append(best, alive), np.append(scores, self.exact[alive] @ query)
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            if len(best) == k:
                threshold = float(scores[-1]) - 2 * margin
        return self.keys[best], scores


def top_inner_products(
    vectors: DataFrame, queries: Column | str, k: int = 10, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` rows with the greatest inner product for each row that ``queries`` (a condition) holds for.

    Every row but the query's own may be found, also one with the same key.  Vectors are arrays of whole numbers whose
    scores fit into 64 bits; shorter ones count as ending in zeros, and rows with a null key, array or component take no
    part.  Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key.  Rows are packed into
    blocks, and every block of vectors meets every block of queries under a key of its own.  Blocks are as large as a
    task can hold, since the number of their pairs grows with the square of the input.
    """
    whole = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), F.coalesce(F.expr(queries) if isinstance(queries, str) else queries, F.lit(False)).alias("asks")
    )
    whole = whole.where("id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    # Stored, so that every reading finds the same row numbers.
    whole = stored(whole.withColumn("row", F.monotonically_increasing_id()), "vectors")

    def packed(df: DataFrame, blocks: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias(name)
        rows = df.groupBy(block).agg(F.collect_list(F.struct("id", "row", "v")).alias("rows"))
        return rows.selectExpr(name, *(f"rows.{c} AS {name}_{c}" for c in ("id", "row", "v")))

    asking = whole.where("asks")
    cores = vectors.sparkSession.sparkContext.defaultParallelism

    numbers = F.size("v") + 2  # with the key and the row number
    n, *sizes = whole.agg(F.count("*"), F.sum(numbers), F.sum(F.when(F.col("asks"), numbers))).first()
    shards, groups = ((size or 0) // NUMBERS + 1 for size in sizes)
    shards = max(shards, min(n // SHARD + 1, cores))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = packed(whole, shards, "shard").withColumn("asked", each(groups))
    pairs = found.join(packed(asking, groups, "asked").withColumn("shard", each(shards)), ["shard", "asked"])

    def search(pair: pa.Table) -> pa.Table:
        part = {name: pair.column(name)[0].values for name in pair.column_names if name not in ("shard", "asked")}
        asked = _matrix(part["asked_v"])
        vectors = _matrix(part["shard_v"], asked.shape[1])
        asked = np.pad(asked, ((0, 0), (0, vectors.shape[1] - asked.shape[1])))
        shard = Shard(vectors, part["shard_id"].to_numpy(), part["shard_row"].to_numpy())
        rows = part["asked_row"].to_numpy()
        out = [shard.top(query, own, k) for query, own in zip(asked, rows)]
        sizes = [len(keys) for keys, _ in out]
        return pa.table(
            {
                "row": np.repeat(rows, sizes), "query_id": np.repeat(part["asked_id"].to_numpy(), sizes),
                "id": np.concatenate([keys for keys, _ in out]), "score": np.concatenate([scores for _, scores in out]),
            }
        )

    # Grouped, so that a Python worker gets one pair of blocks at a time.
    dealt = pairs.repartition(max(shards * groups, cores), "shard", "asked").groupBy("shard", "asked")
    best = dealt.applyInArrow(search, "row long, query_id long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def whole_numbers(df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Vectors with each component x as ``floor(scale * x)``; rows with a null or non-finite component go."""
    finite = f"`{vector}` IS NOT NULL AND NOT exists(`{vector}`, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    scaled = f"transform(`{vector}`, x -> floor({scale} * double(x))) AS vector"
    return df.where(finite).selectExpr(f"`{key}`", scaled)
