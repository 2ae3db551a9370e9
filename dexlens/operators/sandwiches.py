"""Swaps that another wallet surrounded with a trade in the same direction and a reverse trade.

Both steps work on slices of time, so a busy pool is shared out among tasks: a wallet's next swap is looked for in its
slice and the start of the next one, and victims meet only the sandwiches that are open in their minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60


def _sandwiches(swaps: DataFrame, span: int) -> DataFrame:
    """A wallet's successive swaps in a pool, there and back again within ``span`` seconds: ``front`` and ``back``."""
    width = max(span, 3600)
    own = F.floor(F.col("created_at") / width)
    # A swap at the start of a slice may also close a sandwich of the slice before.
    again = F.when(F.col("created_at") - own * width <= span, F.array(own, own - 1)).otherwise(F.array(own))
    row = F.struct("place", "src_token", "dst_token", "src_amount", "dst_amount")
    after = Window.partitionBy("pool", "wallet", "slice").orderBy("place")
    pairs = swaps.select("pool", "wallet", "place", row.alias("front"), F.explode(again).alias("slice"), own.alias("_own"))
    pairs = pairs.withColumn("back", F.lead("front").over(after)).where(F.col("slice") == F.col("_own"))
    reverse = "back.src_token = front.dst_token AND back.dst_token = front.src_token"
    return pairs.where(f"{reverse} AND back.place.created_at - front.place.created_at <= {span}").select("pool", "wallet", "front", "back")


def sandwich_trades(swaps_with_pool: DataFrame, span: int = 60) -> DataFrame:
    """One row per sandwich and victim: the ids of victim, front and back, ``pool``, the surrounding ``wallet`` and its ``gain``.

    Front and back are successive swaps of one wallet in one pool, in opposite directions and at most ``span`` seconds
    apart; victims are other wallets' swaps between them in the front's direction.  ``gain`` is what the back received less
    what the front spent, in raw units.
    """
    swaps = swaps_with_pool.where(
        "sender IS NOT NULL AND pool IS NOT NULL AND created_at IS NOT NULL AND src_token <> dst_token"
    ).select("pool", F.col("sender").alias("wallet"), "created_at", F.struct("created_at", "created_lt", "id").alias("place"), "src_token", "dst_token", "src_amount", "dst_amount")
    minute = lambda time: F.floor(F.col(time) / MINUTE)
    found = _sandwiches(swaps, span).select(
        "pool", F.col("front.src_token").alias("src_token"), F.col("front.dst_token").alias("dst_token"), F.col("wallet").alias("_wallet"), "front", "back",
        F.explode(F.sequence(minute("front.place.created_at"), minute("back.place.created_at"))).alias("minute"),
    )
    between = "wallet <> _wallet AND place > front.place AND place < back.place"
    victims = swaps.select("pool", "src_token", "dst_token", "wallet", "place", minute("created_at").alias("minute"))
    return victims.join(found, ["pool", "src_token", "dst_token", "minute"]).where(between).select(
        F.col("place.id").alias("victim_id"), F.col("front.place.id").alias("front_id"), F.col("back.place.id").alias("back_id"),
        "pool", F.col("_wallet").alias("wallet"), (F.col("back.dst_amount") - F.col("front.src_amount")).cast("decimal(38,0)").alias("gain"),
    )
