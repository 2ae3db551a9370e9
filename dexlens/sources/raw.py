"""Typed scans of the raw inputs.

All five inputs are read with explicit schemas (no inference).  ``RawTables``
bundles them so a job can be pointed at a restricted view of the inputs, for
instance only what had arrived by a given instant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens import schemas

RAW_SCHEMAS = {
    "feed_records": schemas.FEED_RECORDS,
    "decode_results": schemas.DECODE_RESULTS,
    "token_metadata": schemas.TOKEN_METADATA,
    "pool_root_results": schemas.POOL_ROOT_RESULTS,
    "board_snapshots": schemas.BOARD,
}

# Parsed feed records that one task keeps: about 1 KB each.
ROWS_PER_TASK = 200_000


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input, ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    The JSON inputs are CPU-heavy to parse; a few large unsplittable files
    would otherwise be parsed by a few tasks.  Large inputs already have many
    partitions and are left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_small_tasks(df: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Deals rows anew if there are more than ``rows`` to a partition.

    A large file of compressed JSON takes many times its size once it is parsed and kept."""
    tasks = -(-df.count() // rows)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


@dataclass(frozen=True)
class RawTables:
    feed_records: DataFrame
    decode_results: DataFrame
    token_metadata: DataFrame
    pool_root_results: DataFrame
    board_snapshots: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawTables":
        tables = {name: read_raw(spark, folder, name) for name in RAW_SCHEMAS}
        for name in ("feed_records", "decode_results"):
            tables[name] = spread(tables[name])
        return cls(**tables)

    def arrived_by(self, epoch_seconds: int) -> "RawTables":
        """The inputs as a live job saw them at an instant: feed records that had
        arrived and lookup answers that had come back by then."""
        at = F.timestamp_seconds(F.lit(epoch_seconds))
        return RawTables(
            feed_records=self.feed_records.where(F.col("arrived_at") <= at),
            decode_results=self.decode_results.where(F.col("fetched_at") <= at),
            token_metadata=self.token_metadata.where(F.col("fetched_at") <= at),
            pool_root_results=self.pool_root_results.where(F.col("fetched_at") <= at),
            board_snapshots=self.board_snapshots.where(F.col("build_time") <= at),
        )
