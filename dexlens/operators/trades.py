"""Windowed swaps and their native-valued legs.

Every row carries ``build_time``: the snapshot the swap is counted in.  A
single refresh has one build time; the backfill (``GridLeaderboard``) spreads
per-step aggregates over many, so all snapshots are computed by one plan with
``build_time`` leading every grouping and partitioning key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.functions.amounts import round_to_amount
from dexlens.functions.times import chain_time

TRADE_COLUMNS = [
    "id",
    "platform",
    "swap_time",
    "swap_src_owner",
    "swap_src_token",
    "swap_src_amount",
    "swap_dst_token",
    "swap_dst_amount",
    "pool_fee",
    "src_is_native",
    "dst_is_native",
]
LEG_COLUMNS = ["id", "platform", "swap_time", "swap_owner", "token", "amount_token", "amount_native", "direction"]


def trade_rows(swaps: DataFrame, params: MartParams) -> DataFrame:
    """Swaps (carrying ``build_time``) renamed for the leaderboard, with native-side flags."""
    native = F.lit(params.native)
    return swaps.select(
        "build_time",
        "id",
        F.lit(params.platform).alias("platform"),
        chain_time().alias("swap_time"),
        F.col("sender").alias("swap_src_owner"),
        F.col("src_token").alias("swap_src_token"),
        F.col("src_amount").alias("swap_src_amount"),
        F.col("dst_token").alias("swap_dst_token"),
        F.col("dst_amount").alias("swap_dst_amount"),
        "pool_fee",
        F.coalesce(F.col("src_token") == native, F.lit(False)).alias("src_is_native"),
        F.coalesce(F.col("dst_token") == native, F.lit(False)).alias("dst_is_native"),
    )


def trades_window(swaps: DataFrame, as_of: int, params: MartParams = MartParams()) -> DataFrame:
    """Swaps with ``as_of - lookback < created_at <= as_of``, renamed, with native flags."""
    inside = (F.col("created_at") > F.lit(as_of - params.lookback)) & (F.col("created_at") <= F.lit(as_of))
    windowed = swaps.where(inside).withColumn("build_time", F.timestamp_seconds(F.lit(as_of)))
    return trade_rows(windowed, params)


def direct_trades(trades: DataFrame) -> DataFrame:
    """Legs against the native coin: a sell of src when dst is native, a buy of dst when src is native."""
    sell = F.when(
        F.col("dst_is_native"),
        F.struct(
            F.col("swap_src_token").alias("token"),
            F.col("swap_src_amount").alias("amount_token"),
            F.col("swap_dst_amount").alias("amount_native"),
            F.lit("sell").alias("direction"),
        ),
    )
    buy = F.when(
        F.col("src_is_native"),
        F.struct(
            F.col("swap_dst_token").alias("token"),
            F.col("swap_dst_amount").alias("amount_token"),
            F.col("swap_src_amount").alias("amount_native"),
            F.lit("buy").alias("direction"),
        ),
    )
    legs = trades.where(F.col("src_is_native") | F.col("dst_is_native")).select(
        "build_time",
        "id",
        "platform",
        "swap_time",
        F.col("swap_src_owner").alias("swap_owner"),
        F.explode(F.filter(F.array(sell, buy), lambda x: x.isNotNull())).alias("_leg"),
    )
    return legs.select("build_time", "id", "platform", "swap_time", "swap_owner", "_leg.*")


def counter_legs(trades: DataFrame) -> DataFrame:
    """Both legs of each swap with no native side, with the token and amount on the other side."""
    sell = F.struct(
        F.col("swap_src_token").alias("token"),
        F.col("swap_src_amount").alias("amount_token"),
        F.col("swap_dst_token").alias("counter"),
        F.col("swap_dst_amount").alias("counter_amount"),
        F.lit("sell").alias("direction"),
    )
    buy = F.struct(
        F.col("swap_dst_token").alias("token"),
        F.col("swap_dst_amount").alias("amount_token"),
        F.col("swap_src_token").alias("counter"),
        F.col("swap_src_amount").alias("counter_amount"),
        F.lit("buy").alias("direction"),
    )
    return trades.where(~F.col("src_is_native") & ~F.col("dst_is_native")).select(
        "build_time",
        "id",
        "platform",
        "swap_time",
        F.col("swap_src_owner").alias("swap_owner"),
        F.explode(F.array(sell, buy)).alias("_leg"),
    ).select("build_time", "id", "platform", "swap_time", "swap_owner", "_leg.*")


def counter_value() -> Column:
    """A leg's native value: its counter amount at the counter-token's price."""
    return round_to_amount(F.col("counter_amount").cast("double") * F.col("price_raw"))


def indirect_trades(trades: DataFrame, significant: DataFrame) -> DataFrame:
    """Legs of swaps with no native side, valued through the counter-token's significant price.

    Both candidate legs are generated first, so one equi-join on
    ``(build_time, counter token)`` prices them.
    """
    prices = significant.select("build_time", F.col("token").alias("counter"), "price_raw")
    return counter_legs(trades).join(prices, ["build_time", "counter"]).select(
        "build_time",
        "id",
        "platform",
        "swap_time",
        "swap_owner",
        "token",
        "amount_token",
        counter_value().alias("amount_native"),
        "direction",
    )


def native_trades(direct: DataFrame, indirect: DataFrame) -> DataFrame:
    """All native-valued legs, duplicates kept."""
    return indirect.unionByName(direct)
