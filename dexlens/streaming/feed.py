"""Streaming lag monitor and feed relay over the raw feed."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dexlens.operators import ingest as I
from dexlens.session import fresh_folder
from dexlens.sources import queues
from dexlens.streaming.common import FeedSource, feed_source, feed_stream, run


def lag_stream(spark: SparkSession, source: FeedSource, sink: str, checkpoint: str, max_files=None, once=True):
    """Lag per valid delivery appended to ``sink``; each micro-batch's maximum and
    average are reported in its progress as observed metrics ``lag``."""
    lags = I.ingest_lag(I.normalize_messages(feed_stream(spark, source, max_files)))
    observed = lags.observe("lag", *I.lag_summary(lags))
    return run(observed.writeStream.format("parquet").option("path", sink), checkpoint, once)


def stream_ingest_lag(spark, folder, source: str | FeedSource | None = None, root: str | None = None, max_files=None):
    root = root or fresh_folder(spark, "stream_ingest_lag")
    lag_stream(spark, feed_source(spark, folder, source), f"{root}/lags", f"{root}/checkpoints/lag", max_files)
    return spark.read.parquet(f"{root}/lags")


def _first_start(spark: SparkSession, checkpoint: str, start: int) -> int:
    """The start of the relay's first run, kept beside its checkpoint."""
    path = f"{checkpoint}-start"
    spark.createDataFrame([(start,)], "start long").write.mode("ignore").json(path)
    return int(spark.read.schema("start long").json(path).first()["start"])


def relay_stream(
    spark: SparkSession, source: FeedSource, sink: str | None, checkpoint: str, start: int, max_files=None, once=True,
    format: str = "parquet", options: dict[str, str] | None = None,
):
    """Republish messages created after the first run's ``start`` as envelope
    records with their lag; a restart resumes from the checkpoint.

    With a ``format`` other than Parquet, such as ``kafka`` or ``text``, each
    record is the envelope alone, as ``value``."""
    since = _first_start(spark, checkpoint, start)
    scanned = I.messages_since(I.message_feed_scan(feed_stream(spark, source, max_files)), since)
    relayed = scanned.select(
        "feed_offset",
        queues.envelope().alias("payload"),
        I.lag_seconds().alias("lag_seconds"),
    )
    if format != "parquet":
        relayed = relayed.select(F.col("payload").alias("value"))
    writer = relayed.writeStream.format(format).options(**(options or {}))
    return run(writer if sink is None else writer.option("path", sink), checkpoint, once)


def relay_message_feed(spark, folder, start: int = 1709856000, source: str | FeedSource | None = None, root: str | None = None, max_files=None):
    root = root or fresh_folder(spark, "relay_message_feed")
    relay_stream(spark, feed_source(spark, folder, source), f"{root}/published", f"{root}/checkpoints/relay", start, max_files)
    return spark.read.parquet(f"{root}/published")
