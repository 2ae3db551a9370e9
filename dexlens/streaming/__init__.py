"""Structured Streaming versions of the indexer, decoder, pool tracker, lag
monitor, feed relay, trade tape and pool alerts.

Each takes ``(spark, folder)`` like the batch jobs and returns what it stored
once the available input has been consumed (``trigger(availableNow=True)``);
the building blocks accept an explicit source, store and checkpoint so the
same query runs continuously with a processing-time trigger.
"""
from dexlens.streaming.feed import relay_message_feed, stream_ingest_lag
from dexlens.streaming.pools import stream_pool_state
from dexlens.streaming.silence import pool_silence_alerts
from dexlens.streaming.tape import stream_swap_with_sync

__all__ = [
    "stream_pool_state",
    "stream_ingest_lag",
    "relay_message_feed",
    "stream_swap_with_sync",
    "pool_silence_alerts",
]
