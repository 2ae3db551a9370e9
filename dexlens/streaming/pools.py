"""Streaming pool tracker.

Syncs arrive as a stream; a streaming aggregation keeps, per pool, the
greatest sync seen so far by ``(created_at, created_lt, id)`` in its state
store, so a sync that arrives after a newer one never moves the pointer
back.  Each micro-batch's updated pools are merged into the newest stored
``dex_pair`` version (token roots re-read every batch) and written as the
next version.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dexlens import schemas
from dexlens.operators import pools as P
from dexlens.plans.chain import Chain
from dexlens.session import fresh_folder
from dexlens.sources.raw import RawTables, read_raw
from dexlens.sources.store import TableStore
from dexlens.streaming.common import parquet_stream, run

POOL_SYNCS = schemas.StructType(
    [
        schemas.StructField("feed_offset", schemas.LongType(), True),
        schemas.StructField("id", schemas.StringType(), True),
        schemas.StructField("pool", schemas.StringType(), True),
        schemas.StructField("created_at", schemas.LongType(), True),
        schemas.StructField("created_lt", schemas.LongType(), True),
        schemas.StructField("reserve0", schemas.AMOUNT, True),
        schemas.StructField("reserve1", schemas.AMOUNT, True),
        schemas.StructField("lp_supply", schemas.AMOUNT, True),
    ]
)


def pool_state_stream(spark: SparkSession, source: str, folder: str, store: TableStore, checkpoint: str, max_files=None, once=True):
    syncs = parquet_stream(spark, source, POOL_SYNCS, max_files)
    state = syncs.groupBy("pool").agg(F.max(P.sync_order()).alias("_s")).select(
        "pool",
        F.col("_s.id").alias("sync_id"),
        F.col("_s.created_at").alias("created_at"),
        F.col("_s.created_lt").alias("created_lt"),
    )

    def each(updated, batch_id):
        roots = P.pool_roots(read_raw(spark, folder, "pool_root_results"))
        previous = store.latest_version("dex_pair", schemas.DEX_PAIR, below=batch_id)
        store.write_version(P.pool_state_upsert(previous, updated, roots), "dex_pair", batch_id)

    return run(state.writeStream.outputMode("update").foreachBatch(each), checkpoint, once)


def arrival_ordered_syncs(raw: RawTables):
    """sync_pools rows with the feed offset of their message's winning record."""
    chain = Chain(raw)
    offsets = chain.first_arrivals.select("id", "feed_offset")
    return chain.pool_syncs.join(offsets, "id").select(*POOL_SYNCS.fieldNames())


def stream_pool_state(spark, folder, source: str | None = None, root: str | None = None, max_files=None):
    """Track pools from syncs delivered as a stream; returns the newest dex_pair version."""
    root = root or fresh_folder(spark, "stream_pool_state")
    store = TableStore(spark, f"{root}/tables")
    if source is None:
        source = f"{root}/syncs"
        arrival_ordered_syncs(RawTables.load(spark, folder)).orderBy("feed_offset").write.parquet(source)
    pool_state_stream(spark, source, folder, store, f"{root}/checkpoints/pools", max_files)
    return store.latest_version("dex_pair", schemas.DEX_PAIR)

