"""Round trips through pools that return more than was put in.

Cycles of tokens are looked for first, each once and with the best rate of every step.  Only where these promise
enough are the pools filled in, step by step, and every choice kept can still be completed to a cycle of the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds are products in another order than gains, so they may differ in the last digits.
MARGIN = 1 - 1e-12


def pool_offers(pairs: DataFrame, pool_syncs: DataFrame, fee: float) -> DataFrame:
    """What each pool gives at its latest balances: ``rate`` units of ``get`` for one of ``give``, both ways round.

    Pools with one token on both sides or with an empty side trade nothing.
    """
    balances = pool_syncs.select(F.col("id").alias("sync_id"), F.col("reserve0").cast("double"), F.col("reserve1").cast("double"))
    both = f"""inline(array(
        struct(token0 AS give, token1 AS get, (1 - {fee}D) * reserve1 / reserve0 AS rate),
        struct(token1 AS give, token0 AS get, (1 - {fee}D) * reserve0 / reserve1 AS rate)))"""
    pools = pairs.where("token0 <> token1").select(F.col("id").alias("pool"), "token0", "token1", "sync_id")
    return pools.join(balances, "sync_id").where("reserve0 > 0 AND reserve1 > 0").selectExpr("pool", both)


def _triangles(links: DataFrame) -> DataFrame:
    """Every three tokens that are all linked, as their ``links`` in order.

    Each is found at its token with the fewest partners.  That one has few others above it even where one token is
    traded against all, so a hub's partners are never paired with each other.
    """
    partners = links.select(F.explode(F.array("a", "b")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ends = links.select("a", "b", F.struct("a", "b", "up", "down").alias("link"))
    for end in ("a", "b"):
        ends = ends.join(partners.select(F.col("token").alias(end), F.struct("n", "token").alias(f"_{end}")), end)
    upward = ends.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"), "link")
    second = upward.select("low", F.col("high").alias("high2"), F.col("link").alias("link2"))
    third = upward.select(F.col("low").alias("high"), F.col("high").alias("high2"), F.col("link").alias("link3"))
    corners = upward.join(second, "low").where("high < high2").join(third, ["high", "high2"])
    return corners.select(F.sort_array(F.array("link", "link2", "link3")).alias("links"))


def _with_pools(cycles: DataFrame, offers: DataFrame, length: int, min_gain: float) -> DataFrame:
    """The cycles' steps filled in with pools, as long as the best pools for the steps left would do."""
    for step in range(1, length + 1):
        names = {"give": f"token{step}", "get": f"token{step % length + 1}", "pool": f"pool{step}", "rate": f"rate{step}"}
        offered = offers.select(*[F.col(name).alias(new) for name, new in names.items()], "share")
        cycles = (
            cycles.join(offered, [names["give"], names["get"]])
            .withColumn("bound", F.col("bound") * F.col("share"))
            .where(F.col("bound") > min_gain * MARGIN)
            .drop("share")
        )
    gain = reduce(lambda x, y: x * y, [F.col(f"rate{step}") for step in range(1, length + 1)])
    return cycles.withColumn("gain", gain).where(F.col("gain") > min_gain)


def arbitrage_cycles(offers: DataFrame, min_gain: float = 1.0) -> DataFrame:
    """One row per cycle with a ``gain`` above ``min_gain``: its two or three tokens from the smallest on, and the pools
    that trade each for the next.  The two directions of a cycle are different cycles."""
    best = offers.groupBy("give", "get").agg(F.max("rate").alias("best"))
    shares = offers.join(best, ["give", "get"]).select("give", "get", "pool", "rate", (F.col("rate") / F.col("best")).alias("share"))
    links = best.groupBy(F.least("give", "get").alias("a"), F.greatest("give", "get").alias("b")).agg(
        F.max(F.when(F.col("give") < F.col("get"), F.col("best"))).alias("up"), F.max(F.when(F.col("give") > F.col("get"), F.col("best"))).alias("down")
    )
    promising = F.col("bound") > min_gain * MARGIN
    pairs = links.selectExpr("a AS token1", "b AS token2", "up * down AS bound").where(promising)
    # Links in order are those of the first and second token, the first and third, and the second and third.
    ways = """inline(array(
        struct(links[0].a AS token1, links[0].b AS token2, links[1].b AS token3, links[0].up * links[2].up * links[1].down AS bound),
        struct(links[0].a AS token1, links[1].b AS token2, links[0].b AS token3, links[1].up * links[2].down * links[0].down AS bound)))"""
    threes = _triangles(links).selectExpr(ways).where(promising)
    there_and_back = _with_pools(pairs, shares, 2, min_gain).where("pool1 <> pool2").selectExpr(
        "token1", "token2", "cast(null AS string) AS token3", "pool1", "pool2", "cast(null AS string) AS pool3", "gain"
    )
    return there_and_back.unionByName(_with_pools(threes, shares, 3, min_gain).select(*there_and_back.columns))
