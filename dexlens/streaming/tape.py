"""Live trade tape: every swap with its pool's balances right after it.

Swaps and syncs come as two streams.  A swap's sync may arrive days before or after it, so no state waits for it:
both are stored, and a micro-batch looks again at the swaps of each pool and second that it brings rows for.  What it
finds is stored as the batch's revision of these swaps; of each swap the newest revision counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlens.plans.chain import Chain
from dexlens.schemas import SWAP_TAPE, TAPE_SWAPS, TAPE_SYNCS
from dexlens.session import fresh_folder
from dexlens.sources.raw import RawTables
from dexlens.sources.store import BATCH, TableStore, few, on_days
from dexlens.streaming.common import parquet_stream, run

KEY = ["pool", "created_at"]


def with_next_sync(swaps: DataFrame, syncs: DataFrame) -> DataFrame:
    """Each swap with the first sync after it, by ``(created_lt, id)``, of the same pool and second; null if there is none.

    Read backwards, that is the last sync passed: busy seconds are walked through once, not paired up.
    """
    sync = F.struct(F.col("id").alias("sync_id"), "reserve0", "reserve1")
    trade = F.struct(*[name for name in TAPE_SWAPS.fieldNames() if name not in (*KEY, "id", "created_lt")])
    place = [*KEY, "created_lt", "id"]
    both = swaps.select(*place, trade.alias("trade")).unionByName(syncs.select(*place, sync.alias("sync")), allowMissingColumns=True)
    # Rows without a pool or time have no partner, and are kept apart so that they don't gather in one task.
    alone = F.when(F.col("pool").isNull() | F.col("created_at").isNull(), F.col("id"))
    backwards = Window.partitionBy(*KEY, alone).orderBy(F.desc("created_lt"), F.desc("id"))
    found = F.when(alone.isNull(), F.last("sync", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
    return both.withColumn("_next", found).where(F.col("trade").isNotNull()).select("id", *KEY, "trade.*", "_next.*").select(*SWAP_TAPE.fieldNames())


def _stored_beside(store: TableStore, name: str, schema, keys: DataFrame, batch: int) -> DataFrame:
    """Rows that earlier batches stored for the pools and seconds in ``keys``, read from their days only."""
    rows = store.read_partitioned(name, schema).where((F.col(BATCH) < batch) & on_days(keys))
    return rows.select(*schema.fieldNames()).join(few(keys), KEY, "left_semi").select(*schema.fieldNames())


def tape_batch(arrived: DataFrame, store: TableStore, batch: int) -> None:
    """Stores a micro-batch of swaps and syncs, and the revision of the tape that follows from it."""
    arrived = arrived.persist()
    swaps = arrived.where("is_swap").select(*TAPE_SWAPS.fieldNames())
    syncs = arrived.where("NOT is_swap").select(*TAPE_SYNCS.fieldNames())
    keys = arrived.select(*KEY).dropna().distinct()
    tape = with_next_sync(
        swaps.unionByName(_stored_beside(store, "tape_swaps", TAPE_SWAPS, keys, batch)),
        syncs.unionByName(_stored_beside(store, "tape_syncs", TAPE_SYNCS, keys, batch)),
    )
    store.write_batch(tape, "swap_tape", batch)
    store.write_batch(swaps, "tape_swaps", batch)
    store.write_batch(syncs, "tape_syncs", batch)
    arrived.unpersist()


def read_tape(store: TableStore) -> DataFrame:
    """The tape as it stands: of each swap the newest revision."""
    rest = [name for name in SWAP_TAPE.fieldNames() if name != "id"]
    newest = F.max_by(F.struct(*rest), BATCH).alias("_row")
    return store.read_partitioned("swap_tape", SWAP_TAPE).groupBy("id").agg(newest).select("id", "_row.*")


def tape_stream(spark: SparkSession, swaps: str, syncs: str, store: TableStore, checkpoint: str, max_files=None, once=True):
    """Keeps the tape current from two folders of Parquet files."""
    traded = parquet_stream(spark, swaps, TAPE_SWAPS, max_files).withColumn("is_swap", F.lit(True))
    reported = parquet_stream(spark, syncs, TAPE_SYNCS, max_files).withColumn("is_swap", F.lit(False))
    both = traded.unionByName(reported, allowMissingColumns=True)
    return run(both.writeStream.foreachBatch(lambda rows, batch: tape_batch(rows, store, batch)), checkpoint, once)


def stream_swap_with_sync(spark, folder, root: str | None = None, max_files=None):
    """Streams the swaps and syncs of the raw inputs in order of arrival; returns the stored tape."""
    root = root or fresh_folder(spark, "stream_swap_with_sync")
    store = TableStore(spark, f"{root}/tables")
    chain = Chain(RawTables.load(spark, folder), materialize=True)
    arrivals = chain.merged_senders.select("id", "arrived_at")
    for name, rows, schema in (("swaps", chain.swaps_with_pool, TAPE_SWAPS), ("syncs", chain.pool_syncs.join(arrivals, "id"), TAPE_SYNCS)):
        rows.orderBy("arrived_at", "id").select(*schema.fieldNames()).write.parquet(f"{root}/{name}")
    tape_stream(spark, f"{root}/swaps", f"{root}/syncs", store, f"{root}/checkpoints/tape", max_files)
    return read_tape(store)
