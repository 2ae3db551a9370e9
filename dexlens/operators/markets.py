"""Market quality and price reports: candles, fill rates, fee yields and prices along routes of pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.functions.amounts import amount_parts, exact_sum, units_of_parts
from dexlens.functions.times import chain_time
from dexlens.operators.leaderboard import whole_token_price

HOUR, DAY = 3600, 86400

# The order of a chain's events; nulls are lowest.
ORDER = ["created_at", "created_lt", "id"]


def _period(seconds: int, created_at: str = "created_at") -> str:
    """SQL text of the number of whole periods since 1970, rounded down."""
    return f"({created_at} div {seconds} - if({created_at} % {seconds} < 0, 1, 0))"


def token_candles(swaps_with_pool: DataFrame, tokens: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Per token and UTC hour: open, high, low and close price in native coins, trades and volume.

    Only swaps directly against the native coin count.  Within an hour, swaps are ordered by
    ``(created_at, created_lt, id)``, nulls lowest.
    """
    legs = swaps_with_pool.where(chain_time().isNotNull()).selectExpr(
        "id",
        "created_at",
        "created_lt",
        f"""CASE WHEN dst_token = '{params.native}' THEN struct(src_token AS token, src_amount AS amount, dst_amount AS native)
                 WHEN src_token = '{params.native}' THEN struct(dst_token AS token, dst_amount AS amount, src_amount AS native)
            END AS _l""",
    )
    hours = (
        legs.select("id", "created_at", "created_lt", "_l.*")
        .where((F.col("token") != F.lit(params.native)) & (F.col("amount") != 0))
        .withColumn("price", F.col("native").cast("double") / F.col("amount").cast("double"))
        .groupBy("token", F.expr(_period(HOUR)).alias("_hour"))
        .agg(
            F.min(F.struct(*ORDER, "price"))["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(F.struct(*ORDER, "price"))["price"].alias("close"),
            F.count(F.lit(1)).alias("trades"),
            *amount_parts("native", params.native_decimals),
        )
    )
    # Rescaling keeps the order of prices, so only the finished hours meet the token table.
    known = tokens.select(F.col("id").alias("token"), "decimals")
    scaled = [whole_token_price(F.col(c), F.col("decimals"), params.native_decimals).alias(c) for c in ("open", "high", "low", "close")]
    return hours.join(known, "token").select(
        "token",
        F.timestamp_seconds(F.col("_hour") * HOUR).alias("hour"),
        *scaled,
        "trades",
        units_of_parts(params.native_decimals).alias("volume"),
    )


def swap_fill_rates(swaps_with_pool: DataFrame, pool_syncs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every swap with its pool's sync just before it, and what it got relative to that sync's price.

    A busy pool is worked through an hour at a time: each hour starts from the last sync of the hours
    before it, so no task sorts a pool's whole history.
    """
    hour = F.expr(f"coalesce({_period(HOUR)}, {-(2**63) + 1})").alias("_hour")
    state = F.struct(*ORDER, "reserve0", "reserve1")
    swap = F.struct("src_token", "src_amount", "dst_token", "dst_amount")
    syncs = pool_syncs.where(F.col("pool").isNotNull()).select("pool", hour, *ORDER, state.alias("_sync"))
    trades = swaps_with_pool.select("pool", hour, *ORDER, swap.alias("_swap"))
    events = syncs.unionByName(trades, allowMissingColumns=True)

    earlier = Window.partitionBy("pool").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    sides = pairs.select(F.col("id").alias("pool"), F.struct("token0", "token1").alias("_pair"))
    hours = (
        events.where(F.col("pool").isNotNull())
        .groupBy("pool", "_hour")
        .agg(F.max("_sync").alias("_last"))
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
        .join(sides, "pool", "left")
        .select("pool", "_hour", "_carried", "_pair")
    )
    within = Window.partitionBy("pool", "_hour").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        events.withColumn("_before", F.last("_sync", ignorenulls=True).over(within))
        .where(F.col("_swap").isNotNull())
        .join(hours, ["pool", "_hour"], "left")
        .select("id", "pool", "_swap.*", "_pair.*", F.coalesce("_before", "_carried").alias("_s"))
    )
    forth = (F.col("src_token") == F.col("token0")) & (F.col("dst_token") == F.col("token1"))
    back = (F.col("src_token") == F.col("token1")) & (F.col("dst_token") == F.col("token0"))
    reserve0, reserve1 = F.col("_s.reserve0").cast("double"), F.col("_s.reserve1").cast("double")
    different = F.col("src_token") != F.col("dst_token")
    r_src = F.when(different & forth, reserve0).when(different & back, reserve1)
    r_dst = F.when(different & forth, reserve1).when(different & back, reserve0)
    paid = F.col("src_amount").cast("double") * r_dst
    return before.select(
        "id",
        "pool",
        F.col("_s.id").alias("sync_id"),
        F.try_divide(F.col("dst_amount").cast("double") * r_src, paid).alias("fill_rate"),
    )


def pool_fee_yield(swaps_with_pool: DataFrame, pool_syncs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per registered pool and UTC day: fees kept in each token, and their share of that day's reserves.

    Fees are summed by pool, day and token before anything is joined; reserves are those of the pool's
    latest sync by the end of the day.  The yield is the mean of both tokens' shares.
    """
    day = F.expr(_period(DAY)).alias("_day")
    fees = (
        swaps_with_pool.where(chain_time().isNotNull())
        .groupBy("pool", day, "src_token")
        .agg(exact_sum(F.col("pool_fee")).alias("_fee"))
    )
    sides = pairs.select(F.col("id").alias("pool"), "token0", "token1")
    first = F.coalesce(F.col("src_token") == F.col("token0"), F.lit(False))
    second = ~first & F.coalesce(F.col("src_token") == F.col("token1"), F.lit(False))

    def fee_of(side):
        """The side's one sum, null if too long; 0 if the side has none."""
        return F.when(F.max(side), F.max(F.when(side, F.col("_fee")))).otherwise(F.lit(0)).cast("decimal(38,0)")

    per_day = fees.join(sides, "pool").where(first | second).groupBy("pool", "_day").agg(
        fee_of(first).alias("fees0"), fee_of(second).alias("fees1"), F.lit(True).alias("_fees")
    )
    state = F.struct(*ORDER, "reserve0", "reserve1")
    synced = pool_syncs.where(F.col("created_at").isNotNull()).groupBy("pool", day).agg(F.max(state).alias("_sync"))
    so_far = Window.partitionBy("pool").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share0 = F.try_divide(F.col("fees0").cast("double"), F.col("_s.reserve0").cast("double"))
    share1 = F.try_divide(F.col("fees1").cast("double"), F.col("_s.reserve1").cast("double"))
    return (
        per_day.join(synced, ["pool", "_day"], "full_outer")
        .withColumn("_s", F.last("_sync", ignorenulls=True).over(so_far))
        .where(F.col("_fees"))
        .select(
            "pool",
            F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")).alias("day"),
            "fees0",
            "fees1",
            ((share0 + share1) / 2).alias("fee_yield"),
        )
    )


def token_route_prices(pairs: DataFrame, pool_syncs: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Every pooled token's price in native coins along the fewest pools, the deepest pool deciding.

    One step prices all tokens that are one pool further from the native coin.  It joins the links of the
    pools with the tokens priced in the step before, and checkpoints the token table.
    """
    reserves = pool_syncs.select(F.col("id").alias("sync_id"), "reserve0", "reserve1")
    pools = pairs.select("id", "token0", "token1", "sync_id").join(reserves, "sync_id")
    link = "struct({0} AS token, {1} AS other, cast({2} AS double) AS reserve, cast({3} AS double) AS other_reserve)"
    both = f"array({link.format('token0', 'token1', 'reserve0', 'reserve1')}, {link.format('token1', 'token0', 'reserve1', 'reserve0')})"
    links = (
        pools.where("token0 != token1 AND reserve0 > 0 AND reserve1 > 0")
        .select(F.col("id").alias("pool"), F.explode(F.expr(both)).alias("_l"))
        .select("pool", "_l.*")
        .checkpoint()
    )
    native = F.col("token") == F.lit(params.native)
    priced = (
        pairs.select(F.explode(F.array("token0", "token1")).alias("token"))
        .where(F.col("token").isNotNull())
        .distinct()
        .select(
            "token",
            F.when(native, F.lit(0)).cast("long").alias("hops"),
            F.when(native, F.lit(1.0)).alias("price_raw"),
            F.lit(None).cast("string").alias("pool"),
        )
        .checkpoint()
    )
    hops = 0
    while True:
        reached = priced.where(F.col("hops") == hops).select(F.col("token").alias("other"), F.col("price_raw").alias("_other_price"))
        if reached.isEmpty():
            return priced
        hops += 1
        depth = F.col("other_reserve") * F.col("_other_price")
        deepest = F.min(F.struct((-depth).alias("_d"), "pool", (depth / F.col("reserve")).alias("price")))
        found = links.join(reached, "other").groupBy("token").agg(deepest.alias("_f"))
        is_new = F.col("hops").isNull() & F.col("_f").isNotNull()
        priced = (
            priced.join(found, "token", "left")
            .select(
                "token",
                F.when(is_new, F.lit(hops)).otherwise(F.col("hops")).cast("long").alias("hops"),
                F.when(is_new, F.col("_f.price")).otherwise(F.col("price_raw")).alias("price_raw"),
                F.when(is_new, F.col("_f.pool")).otherwise(F.col("pool")).alias("pool"),
            )
            .checkpoint()
        )
