"""Analyst views and monitoring reports over the chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.functions.amounts import amount_parts, exact_sum, units_of_parts
from dexlens.functions.times import chain_time


def dex_swaps(swaps: DataFrame, tokens: DataFrame) -> DataFrame:
    """All-time swaps with both tokens' symbols and decimals; unknown tokens drop the swap."""
    src = tokens.select(F.col("id").alias("src_token"), F.col("symbol").alias("src_token_symbol"), F.col("decimals").alias("src_decimals"))
    dst = tokens.select(F.col("id").alias("dst_token"), F.col("symbol").alias("dst_token_symbol"), F.col("decimals").alias("dst_decimals"))
    return swaps.join(src, "src_token").join(dst, "dst_token").select(
        "id",
        chain_time().alias("time"),
        "sender",
        "src_token",
        "src_token_symbol",
        "src_amount",
        "src_decimals",
        "dst_token",
        "dst_token_symbol",
        "dst_amount",
        "dst_decimals",
    )


def pool_swap_activity(swaps_with_pool: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Per pool and UTC day: swaps, distinct senders and native volume in whole units."""
    native = F.lit(params.native)
    native_amount = F.when(F.col("src_token") == native, F.col("src_amount")).when(
        F.col("dst_token") == native, F.col("dst_amount")
    )
    return (
        swaps_with_pool.where(F.col("created_at").isNotNull())
        .withColumn("_native", F.coalesce(native_amount, F.lit(0).cast("decimal(38,0)")))
        .groupBy("pool", F.to_date(chain_time()).alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("swaps"),
            F.count_distinct("sender").cast("long").alias("traders"),
            *amount_parts("_native", params.native_decimals),
        )
        .select("pool", "day", "swaps", "traders", units_of_parts(params.native_decimals).alias("native_volume"))
    )


def token_daily_volume(swaps: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Direct buys and sells against the native coin per token and UTC day, all history."""
    native = F.lit(params.native)
    sell = F.when(
        F.col("dst_token") == native,
        F.struct(F.col("src_token").alias("token"), F.col("dst_amount").alias("native_amount"), F.lit("sell").alias("direction")),
    )
    buy = F.when(
        F.col("src_token") == native,
        F.struct(F.col("dst_token").alias("token"), F.col("src_amount").alias("native_amount"), F.lit("buy").alias("direction")),
    )
    legs = swaps.where(F.col("created_at").isNotNull()).select(
        F.to_date(chain_time()).alias("day"),
        F.explode(F.filter(F.array(sell, buy), lambda x: x.isNotNull())).alias("_l"),
    ).select("day", "_l.*")
    sums = legs.groupBy("token", "day").agg(
        F.count(F.when(F.col("direction") == "buy", 1)).cast("long").alias("buys"),
        F.count(F.when(F.col("direction") == "sell", 1)).cast("long").alias("sells"),
        *amount_parts("native_amount", params.native_decimals),
    )
    return sums.select("token", "day", "buys", "sells", units_of_parts(params.native_decimals).alias("volume"))


def beneficiary_fee_totals(swaps: DataFrame) -> DataFrame:
    """Fees per beneficiary and spent token: swap count and exact fee sums (null past 38 digits)."""
    return (
        swaps.where(F.col("beneficiary").isNotNull() & F.col("src_token").isNotNull())
        .groupBy("beneficiary", F.col("src_token").alias("token"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("swaps"),
            exact_sum(F.col("beneficiary_fee")).alias("beneficiary_fee"),
            exact_sum(F.col("pool_fee")).alias("pool_fee"),
        )
    )


def ingest_lag_quantiles(lags_with_arrival: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival hour: count, approximate median and 99th percentile, exact maximum.

    ``percentile_approx`` keeps a bounded sketch per group, so an hour of any
    size is summarised without sorting it in one task.
    """
    rows = lags_with_arrival.where(F.col("lag_seconds").isNotNull())
    pct = F.percentile_approx("lag_seconds", [0.5, 0.99], accuracy)
    return (
        rows.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
        .agg(F.count(F.lit(1)).cast("long").alias("records"), pct.alias("_p"), F.max("lag_seconds").alias("max_lag"))
        .select("hour", "records", F.col("_p")[0].cast("long").alias("p50"), F.col("_p")[1].cast("long").alias("p99"), "max_lag")
    )


def build_grid(spark, first: int, last: int, step: int) -> DataFrame:
    """One row per build instant ``first, first+step, .., last``."""
    return spark.range(first, last + 1, step).select(F.col("id").alias("_t"))


def late_swaps_per_build(swaps_with_arrival: DataFrame, grid: DataFrame, first: int, last: int, step: int, params: MartParams = MartParams()) -> DataFrame:
    """Per build instant t: swaps of its window and how many had not arrived by t.

    Swaps are counted by the first and last window that contain them and the first
    instant by which they had arrived, and those counts are spread over the windows.
    The grid is left-joined so instants with no swaps report zeros.
    """
    lb = params.lookback
    on_grid = f"{first} + ((greatest({{}}, {first}) - {first} + {step - 1}) div {step}) * {step}"
    seen = on_grid.format("coalesce((unix_micros(arrived_at) + 999999) div 1000000, 0)")
    hi = f"{first} + ((least(created_at + {lb - 1}, {last}) - {first}) div {step}) * {step}"
    alike = (
        swaps_with_arrival.where((F.col("created_at") > F.lit(first - lb)) & (F.col("created_at") <= F.lit(last)))
        .selectExpr(f"{on_grid.format('created_at')} AS _from", f"{hi} AS _to", f"{seen} AS _seen")
        .where("_from <= _to")
        .groupBy("_from", "_to", F.expr(f"least(_seen, _to + {step})").alias("_seen"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = alike.withColumn("_t", F.explode(F.expr(f"sequence(_from, _to, {step})"))).groupBy("_t").agg(
        F.sum("_n").alias("window_swaps"), F.sum(F.when(F.col("_t") < F.col("_seen"), F.col("_n"))).alias("late_swaps")
    )
    return grid.join(counts, "_t", "left").select(
        F.timestamp_seconds("_t").alias("build_time"),
        F.coalesce("window_swaps", F.lit(0)).cast("long").alias("window_swaps"),
        F.coalesce("late_swaps", F.lit(0)).cast("long").alias("late_swaps"),
    )
