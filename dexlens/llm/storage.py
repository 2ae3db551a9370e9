"""Intermediate results in the folder that all executors share (``spark.checkpoint.dir``)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dexlens.session import fresh_folder


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Meanwhile, jobs send at most so many rows at once to Python workers.

    Spark's default of ten thousand is meant for numbers; as many texts take memory several times over on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet in a new shared folder and reads it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not the steps before.
    """
    path = fresh_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder as a plain path, for files that workers map into memory.

    The shared folder must be mounted by every machine (``file:`` or no scheme); a store that only
    Spark reaches cannot be memory-mapped, and raises ``ValueError``.
    """
    path = fresh_folder(spark, name)
    scheme, _, rest = path.rpartition("://") if "://" in path else ("", "", path)
    if path.startswith("file:"):
        return "/" + path[5:].lstrip("/")
    if scheme:
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder to be memory-mapped, not {scheme}://")
    return rest


def shard_count(df: DataFrame, size: int = 64 << 20) -> int:
    """How many shards to cut a table into that grows with ``df``: one for every ``size`` bytes of input, and
    at least one per shuffle partition.  A shard is one task's load, so it must not grow with the corpus.

    Spark knows the size of stored tables only; rows that come from elsewhere count as small.
    """
    read = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    read = read if read < 1 << 60 else 0
    return min(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-read // size)), 1 << 16)
