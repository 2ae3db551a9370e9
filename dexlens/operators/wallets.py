"""Reports per wallet: what it traded in each pool, what it gained or lost, and when it was active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.functions.amounts import exact_sum, sum_parts


def trader_pool_flows(swaps_with_pool: DataFrame) -> DataFrame:
    """Per wallet, pool and token: swaps, and the raw amounts spent and received.

    A wallet that sends a token round and round through one pool shows large, nearly equal sums.  Sums
    beyond 38 digits are null.
    """
    nothing = "cast(0 AS decimal(38,0))"
    sides = f"""
        CASE WHEN src_token = dst_token THEN array(struct(src_token AS token, src_amount AS spent, dst_amount AS received))
             ELSE array(struct(src_token AS token, src_amount AS spent, {nothing} AS received),
                        struct(dst_token AS token, {nothing} AS spent, dst_amount AS received)) END"""
    return (
        swaps_with_pool.where("sender IS NOT NULL AND pool IS NOT NULL")
        .select(F.col("sender").alias("wallet"), "pool", F.explode(F.expr(sides)).alias("_s"))
        .where("_s.token IS NOT NULL")
        .groupBy("wallet", "pool", F.col("_s.token").alias("token"))
        .agg(
            F.count(F.lit(1)).alias("swaps"),
            exact_sum(F.col("_s.spent")).alias("spent"),
            exact_sum(F.col("_s.received")).alias("received"),
        )
    )


def trader_profit(swaps: DataFrame, tokens: DataFrame, board: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Per wallet: swaps, and the worth in native coins of all it received less all it spent.

    Tokens are valued at their latest price on ``board``.  ``unpriced`` counts the tokens a wallet holds
    more or less of than before, but that have no price or no metadata; they add nothing to ``profit``.
    """
    scale = 10**params.native_decimals
    sides = """array(struct(src_token AS token, src_amount AS amount, 1 AS swap, -1 AS sign),
                     struct(dst_token AS token, dst_amount AS amount, 0 AS swap, 1 AS sign))"""
    nets = (
        swaps.where(F.col("sender").isNotNull())
        .select(F.col("sender").alias("wallet"), F.explode(F.expr(sides)).alias("_s"))
        .select("wallet", "_s.*")
        # Whole units and remainders are summed apart: each is short enough for exact sums of amounts of any size.
        .withColumn("_whole", F.expr(f"sign * cast((amount - amount % {scale}) / {scale} AS decimal({38 - params.native_decimals},0))"))
        .withColumn("_rest", F.expr(f"sign * cast(amount % {scale} AS decimal({params.native_decimals},0))"))
        .groupBy("wallet", "token")
        .agg(F.sum("swap").alias("swaps"), *sum_parts())
        # Carry whole units over, so that a net of zero has two parts of zero.
        .withColumn("_whole", F.expr(f"_whole + cast((_rest - _rest % {scale}) / {scale} AS decimal(38,0))"))
        .withColumn("_rest", F.expr(f"_rest % {scale}"))
        .withColumn("_net", F.expr(f"cast(_whole AS double) * {float(scale)}D + cast(_rest AS double)"))
        .select("wallet", "token", "swaps", "_net")
    )
    latest = board.groupBy(F.col("address").alias("token")).agg(F.max(F.struct("build_time", "price"))["price"].alias("_price"))
    known = tokens.select(F.col("id").alias("token"), F.coalesce("decimals", F.lit(params.native_decimals)).alias("_decimals"))
    is_native = F.col("token") == F.lit(params.native)
    price = F.when(is_native, F.lit(1.0)).otherwise(F.col("_price"))
    decimals = F.when(is_native, F.lit(params.native_decimals)).otherwise(F.col("_decimals"))
    worth = F.col("_net") * price / F.pow(F.lit(10.0), decimals)
    return (
        nets.join(known.join(latest, "token"), "token", "left")
        .withColumn("_worth", F.when(F.col("_net") != 0, worth))
        .groupBy("wallet")
        .agg(
            F.sum("swaps").alias("swaps"),
            F.coalesce(F.sum(F.when(F.col("token").isNotNull(), F.col("_worth"))), F.lit(0.0)).alias("profit"),
            F.count_if(F.col("token").isNotNull() & (F.col("_net") != 0) & F.col("_worth").isNull()).alias("unpriced"),
        )
    )


def trader_sessions(swaps_with_pool: DataFrame, gap: int = 1800) -> DataFrame:
    """Per wallet and burst of trading: first and last swap, swaps, and distinct tokens and pools.

    A swap at most ``gap`` seconds after the wallet's last one belongs to the same session.  Swaps in one slot of
    ``gap`` seconds always do, so slots are summed up first, and only they are put in order: a busy wallet's swaps
    never meet in one task.  Swaps without a sender or a time are left out.
    """
    swaps = swaps_with_pool.where("sender IS NOT NULL AND created_at IS NOT NULL").select(
        F.col("sender").alias("wallet"), F.floor(F.col("created_at") / (gap + 1)).alias("slot"), "created_at", "src_token", "dst_token", "pool"
    )
    in_order = Window.partitionBy("wallet").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    slots = (
        swaps.groupBy("wallet", "slot")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("swaps"))
        .withColumn("_opened", F.when(opens, F.col("first")))
        .withColumn("started_at", F.last("_opened", ignorenulls=True).over(in_order))
    )
    sessions = slots.groupBy("wallet", "started_at").agg(F.max("last").alias("ended_at"), F.sum("swaps").alias("swaps"))
    used = "inline(array(struct('token' AS kind, src_token AS item), struct('token' AS kind, dst_token AS item), struct('pool' AS kind, pool AS item)))"
    items = (
        swaps.selectExpr("wallet", "slot", used).where("item IS NOT NULL").distinct()
        .join(slots.select("wallet", "slot", "started_at"), ["wallet", "slot"])
        .select("wallet", "started_at", "kind", "item").distinct()
        .groupBy("wallet", "started_at")
        .agg(F.count_if(F.col("kind") == "token").alias("tokens"), F.count_if(F.col("kind") == "pool").alias("pools"))
    )
    return sessions.join(items, ["wallet", "started_at"], "left").select(
        "wallet", "started_at", "ended_at", "swaps", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tokens", "pools")]
    )
