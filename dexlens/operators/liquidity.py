"""Liquidity that providers move into and out of pools, and whether a pool's balances add up.

Deposits and withdrawals are decoded events that have no table of their own; they are read from the events' bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions import json as J
from dexlens.functions.amounts import amount_from_text_sql, joined_amount, split_amount

AMOUNTS = ["amount0", "amount1", "lp_amount"]
LEAVES = {
    "owner": "$.tokens.owner",
    "amounts": "$.tokens.amounts",
    "amount0": "$.tokens.amounts[0]",
    "amount1": "$.tokens.amounts[1]",
    "lp_amount": "$.tokens.lp_amount",
}

HOUR = 3600
PLACE = ["created_at", "created_lt", "id"]
#: Both balances in whole units and remainders, and the number of events.
PARTS = {"whole0": "decimal(32,0)", "rest0": "decimal(12,0)", "whole1": "decimal(32,0)", "rest1": "decimal(12,0)", "events": "decimal(12,0)"}


def liquidity_events(events: DataFrame) -> DataFrame:
    """Deposits and withdrawals with an owner, at least two amounts and an LP amount; others are left out."""
    typed = J.with_leaves(events.where("name IN ('DepositLiquidity', 'WithdrawLiquidity')"), "_body", LEAVES, "body")
    moved = typed.selectExpr(
        "id",
        "created_at",
        "name = 'DepositLiquidity' AS deposit",
        f"{J.string_of('owner')} AS owner",
        *[f"{amount_from_text_sql(J.integral_text_of(a))} AS {a}" for a in AMOUNTS],
        f"coalesce({J.array_size_of('amounts')} >= 2, false) AS _two",
    )
    return J.barrier(moved).where("_two").drop("_two").dropna(subset=["owner", *AMOUNTS])


def liquidity_positions(liquidity_with_pool: DataFrame) -> DataFrame:
    """Per pool and owner: deposits, withdrawals, and what was deposited less what was withdrawn, in raw units.

    Net amounts are negative where earlier deposits lie before the data, and null beyond 38 digits.
    """
    sums = [
        F.expr(f"sum(if(deposit, {part}, -{part}))").alias(f"_{name}_{a}")
        for a in AMOUNTS
        for name, part in zip(("whole", "rest"), split_amount(a))
    ]
    return (
        liquidity_with_pool.where("pool IS NOT NULL")
        .groupBy("pool", "owner")
        .agg(F.count_if("deposit").alias("deposits"), F.count_if(~F.col("deposit")).alias("withdrawals"), *sums)
        .select("pool", "owner", "deposits", "withdrawals", *[joined_amount(f"_whole_{a}", f"_rest_{a}").alias(a) for a in AMOUNTS])
    )


def _typed(values: list[str]) -> list[str]:
    return [f"cast({value} AS {kind}) AS {part}" for value, (part, kind) in zip(values, PARTS.items())]


def _ledger(pairs: DataFrame, pool_syncs: DataFrame, swaps: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Every sync with the balances it reports, and every swap, deposit and withdrawal with what it changes of them."""
    pools = pairs.where("token0 <> token1").select(F.col("id").alias("pool"), "token0", "token1")
    of_pools = lambda rows: rows.join(pools, "pool")

    (spent, spent_rest), (fee, fee_rest), (paid, paid_rest) = map(split_amount, ("src_amount", "beneficiary_fee", "dst_amount"))
    traded = lambda token, given, kept, taken: f"if(src_token = {token}, {given} - {kept}, 0) - if(dst_token = {token}, {taken}, 0)"
    by_swap = [traded(token, *parts) for token in ("token0", "token1") for parts in ((spent, fee, paid), (spent_rest, fee_rest, paid_rest))]
    moved = [f"if(deposit, {part}, -{part})" for a in ("amount0", "amount1") for part in split_amount(a)]
    reported = [part for r in ("reserve0", "reserve1") for part in split_amount(r)]
    return (
        of_pools(pool_syncs).selectExpr("pool", *PLACE, "true AS sync", *_typed([*reported, "0"]))
        .unionByName(of_pools(swaps).selectExpr("pool", *PLACE, "false AS sync", *_typed([*by_swap, "1"])))
        .unionByName(of_pools(liquidity).selectExpr("pool", *PLACE, "false AS sync", *_typed([*moved, "1"])))
        # Messages without a time come first of all.
        .withColumn("hour", F.coalesce(F.floor(F.col("created_at") / HOUR), F.lit(-(1 << 62))))
    )


def pool_reconciliation(pairs: DataFrame, pool_syncs: DataFrame, swaps_with_pool: DataFrame, liquidity_with_pool: DataFrame) -> DataFrame:
    """Per sync but each pool's first: the sync before it, the events between them, and the change of both balances that
    these events leave unexplained, in raw units (null beyond 38 digits).

    A sync's *level* is its balance less all changes recorded until then, so two levels differ by what is unexplained.
    Changes are summed up per hour and carried from hour to hour: no task takes all of a busy pool.
    """
    # Joins with the pools may have dealt the rows by pool alone, which Spark would keep for the hours.
    ledger = _ledger(pairs, pool_syncs, swaps_with_pool, liquidity_with_pool).repartition("pool", "hour")
    in_hour = Window.partitionBy("pool", "hour").orderBy(*PLACE)
    change = lambda part: F.when(~F.col("sync"), F.col(part)).otherwise(F.lit(0))
    so_far = lambda part: F.sum(change(part)).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    level = F.struct("id", *[(F.col(part) - so_far(part)).alias(part) for part in PARTS])
    placed = ledger.withColumn("level", level).withColumn("place", F.when(F.col("sync"), F.struct(*PLACE)))

    past = Window.partitionBy("pool").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = placed.groupBy("pool", "hour").agg(*[F.sum(change(part)).alias(part) for part in PARTS], F.max_by("level", "place").alias("last"))
    hours = hours.select("pool", "hour", "last", *[F.coalesce(F.sum(part).over(past), F.lit(0)).alias(f"_{part}") for part in PARTS])
    closing = F.struct(F.col("last.id").alias("id"), *[(F.col(f"last.{part}") - F.col(f"_{part}")).alias(part) for part in PARTS])
    hours = hours.withColumn("carried", F.last(F.when(F.col("last").isNotNull(), closing), ignorenulls=True).over(past)).drop("last")

    syncs = placed.where("sync").select("pool", "hour", "id", "level", F.lag("level").over(in_hour).alias("before"))
    apart = [f"if(before IS NOT NULL, level.{p} - before.{p}, level.{p} - _{p} - carried.{p}) AS {p}" for p in PARTS]
    return (
        syncs.join(hours, ["pool", "hour"])
        .selectExpr("id", "pool", "coalesce(before.id, carried.id) AS previous_id", *apart)
        .where("previous_id IS NOT NULL")
        .select(
            "id", "pool", "previous_id", (-F.col("events")).cast("long").alias("events"),
            joined_amount("whole0", "rest0").alias("unexplained0"), joined_amount("whole1", "rest1").alias("unexplained1"),
        )
    )
