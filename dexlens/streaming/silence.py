"""Alerts for pools that stop reporting.

A pool reports whenever the feed brings a new message that it sent.  The clock is the arrival of feed records, whatever
they hold.  Once it has passed a pool's last report by more than ``silence`` seconds an alert is stored, and the pool's
next report is added to it.

Between micro-batches only the ids heard and each sender's last report are remembered.  Both are stored per batch and
read from older batches only, so a batch that is replayed after a stop stores the same alerts again.  The feed must come
in order of arrival; within a micro-batch any order will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlens.operators import ingest as I
from dexlens.operators import pools as P
from dexlens.plans.indexer import insert_if_absent
from dexlens.schemas import HEARD, LAST_REPORTS, SILENCES
from dexlens.session import fresh_folder
from dexlens.sources.raw import read_raw, spread
from dexlens.sources.store import TableStore
from dexlens.streaming.common import FeedSource, feed_source, feed_stream, run

SILENCE = 21_600


def report_gaps(reports: DataFrame, remembered: DataFrame, clock: int, silence: int) -> DataFrame:
    """Each pool's stretches of reports, the start of the ``next`` one, and whether the pool was ``silent`` in between.

    ``clock`` is in microseconds.  Reports in the same period of ``silence`` seconds need no alert between them, so a
    busy pool comes down to one row per period before any are put in order.
    """
    period = F.expr(f"unix_micros(arrived_at) div {silence * 1_000_000}")
    stretches = reports.groupBy("pool", period.alias("_period")).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    new = stretches.select("pool", "first", "last", F.lit(False).alias("alerted"))
    known = remembered.select("pool", F.col("last").alias("first"), "last", "alerted")
    in_time = Window.partitionBy("pool").orderBy("first", "last")
    gaps = new.unionByName(known).withColumn("next", F.lead("first").over(in_time))
    quiet = F.coalesce(F.unix_micros("next"), F.lit(clock)) - F.unix_micros("last")
    return gaps.withColumn("silent", quiet > silence * 1_000_000)


def silence_batch(feed: DataFrame, store: TableStore, batch: int, silence: int = SILENCE) -> None:
    """Stores the alerts that a micro-batch of feed records raises, and again those that it ends."""
    clock = feed.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    if clock is None:
        return
    valid = I.normalize_messages(feed).select("id", "type", "src", "arrived_at", "feed_offset").persist()
    heard = store.matching("heard_messages", HEARD, valid.select("id"), batch)
    fresh = insert_if_absent(valid, heard, "id", ["arrived_at", "feed_offset"]).persist()
    reports = fresh.where("type = 'ExtOut' AND src IS NOT NULL").select(F.col("src").alias("pool"), "arrived_at")
    gaps = report_gaps(reports, store.latest_version("last_reports", LAST_REPORTS, below=batch), clock, silence).persist()
    alerts = gaps.where("silent AND (next IS NOT NULL OR NOT alerted)").select(
        "pool",
        F.col("last").alias("silent_since"),
        F.timestamp_micros(F.unix_micros("last") + silence * 1_000_000).alias("alerted_at"),
        F.col("next").alias("resumed_at"),
    )
    store.write_batch(alerts, "silences", batch)
    store.write_batch(fresh.select("id"), "heard_messages", batch)
    store.write_version(gaps.where("next IS NULL").select("pool", "last", F.col("silent").alias("alerted")), "last_reports", batch)
    for kept in (gaps, fresh, valid):
        kept.unpersist()


def read_alerts(store: TableStore, pool_roots: DataFrame) -> DataFrame:
    """The alerts as they stand, of the senders that are known as pools."""
    alerts = store.read("silences", SILENCES).groupBy("pool", "silent_since", "alerted_at").agg(F.max("resumed_at").alias("resumed_at"))
    return alerts.join(pool_roots.select("pool"), "pool", "left_semi")


def silence_stream(spark: SparkSession, source: FeedSource, store: TableStore, checkpoint: str, silence=SILENCE, max_files=None, once=True):
    """Keeps the alerts current from the feed."""
    writer = feed_stream(spark, source, max_files).writeStream
    return run(writer.foreachBatch(lambda rows, batch: silence_batch(spread(rows), store, batch, silence)), checkpoint, once)


def pool_silence_alerts(spark, folder, source: str | FeedSource | None = None, root: str | None = None, silence: int = SILENCE, max_files=None):
    """Watches the feed as a stream; returns the alerts of all pools that were silent for more than ``silence`` seconds."""
    root = root or fresh_folder(spark, "pool_silence_alerts")
    store = TableStore(spark, f"{root}/tables")
    silence_stream(spark, feed_source(spark, folder, source), store, f"{root}/checkpoints/silence", silence, max_files)
    return read_alerts(store, P.pool_roots(read_raw(spark, folder, "pool_root_results")))
