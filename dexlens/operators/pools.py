"""Pool dimension: syncs attributed to pools, token roots, the latest sync.

A pool's tokens come from the token-roots lookup, whose answer has two
shapes: ``{left, right, lp}`` or ``{roots: [a, b], lp}``.  A pool's current
state is its latest sync ordered by ``(created_at, created_lt, id)`` with
nulls lowest, so replays and out-of-order arrival never move it backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions import json as J
from dexlens.functions.times import chain_time
from dexlens.operators.common import first_per_key

PAIR_COLUMNS = ["id", "token0", "token1", "lp", "sync_id", "sync_created_at", "sync_created_lt", "inserted_at"]


def pool_roots(results: DataFrame) -> DataFrame:
    """One row per pool with a usable answer: its earliest (then smallest) usable one."""
    parsed = J.parse_once(results.select("pool", "output", "fetched_at"), "output", "_v")
    typed = J.with_leaves(
        parsed,
        "_v",
        {"left": "$.left", "right": "$.right", "lp": "$.lp", "roots": "$.roots", "r0": "$.roots[0]", "r1": "$.roots[1]"},
    )
    pair = (
        f"(NOT {J.absent_or_null('left')} AND {J.is_('left', 'STRING')} "
        f"AND {J.is_('right', 'STRING')} AND {J.is_('lp', 'STRING')})"
    )
    listed = (
        f"({J.absent_or_null('left')} AND coalesce(startswith(_t_roots, 'ARRAY<'), false) "
        f"AND {J.is_('r0', 'STRING')} AND {J.is_('r1', 'STRING')} AND {J.is_('lp', 'STRING')})"
    )
    is_obj = "coalesce(startswith(schema_of_variant(_v), 'OBJECT<'), false)"
    usable = typed.where(f"{is_obj} AND ({pair} OR {listed})").selectExpr(
        "pool",
        "output",
        "fetched_at",
        f"CASE WHEN {pair} THEN {J.string_of('left')} ELSE {J.string_of('r0')} END AS token0",
        f"CASE WHEN {pair} THEN {J.string_of('right')} ELSE {J.string_of('r1')} END AS token1",
        f"{J.string_of('lp')} AS lp",
    )
    return first_per_key(usable, ["pool"], ["fetched_at", "output"]).select("pool", "token0", "token1", "lp")


def sync_pools(syncs: DataFrame, messages: DataFrame) -> DataFrame:
    """Each sync with the pool that sent it (the message's src) and its logical time."""
    senders = messages.select("id", F.col("src").alias("pool"), "created_lt")
    return syncs.join(senders, "id").select(
        "id", "pool", "created_at", "created_lt", "reserve0", "reserve1", "lp_supply"
    )


def sync_order():
    """Ordering of a pool's syncs: (created_at, created_lt, id), nulls lowest."""
    return F.struct("created_at", "created_lt", "id")


def latest_sync(pool_syncs: DataFrame) -> DataFrame:
    """Per pool, the greatest sync by (created_at, created_lt, id); a map-side-combined max."""
    return (
        pool_syncs.groupBy("pool")
        .agg(F.max(sync_order()).alias("_s"))
        .select("pool", F.col("_s.id").alias("sync_id"), F.col("_s.created_at").alias("created_at"), F.col("_s.created_lt").alias("created_lt"))
    )


def register_pools(latest: DataFrame, roots: DataFrame, inserted_at=None) -> DataFrame:
    """dex_pair rows for synced pools whose roots are known."""
    stamp = F.current_timestamp() if inserted_at is None else inserted_at
    return latest.join(roots, "pool").select(
        F.col("pool").alias("id"),
        "token0",
        "token1",
        "lp",
        "sync_id",
        F.col("created_at").alias("sync_created_at"),
        F.col("created_lt").alias("sync_created_lt"),
        stamp.alias("inserted_at"),
    )


def unknown_pools(pool_syncs: DataFrame, roots: DataFrame) -> DataFrame:
    """Synced pools with no usable roots answer yet, with their sync counts."""
    counts = pool_syncs.groupBy("pool").agg(F.count(F.lit(1)).cast("long").alias("syncs"))
    return counts.join(roots.select("pool"), "pool", "left_anti")


def pool_state_upsert(pairs: DataFrame, new_latest: DataFrame, roots: DataFrame, inserted_at=None) -> DataFrame:
    """Merge the latest new sync per pool into the pool table.

    Known pools keep their tokens, LP token and ``inserted_at`` and move their
    pointer to the later of the stored and the new sync; new pools are added
    when their roots are known.  Merging the same input twice changes nothing.
    """
    stamp = F.current_timestamp() if inserted_at is None else inserted_at
    stored = pairs.select(
        "id",
        "token0",
        "token1",
        "lp",
        "inserted_at",
        F.struct(
            F.col("sync_created_at").alias("created_at"),
            F.col("sync_created_lt").alias("created_lt"),
            F.col("sync_id").alias("id"),
        ).alias("_old"),
    )
    incoming = new_latest.select(
        F.col("pool").alias("id"),
        F.struct("created_at", "created_lt", F.col("sync_id").alias("id")).alias("_new"),
    ).join(roots.withColumnRenamed("pool", "id").select(
        "id", F.col("token0").alias("_t0"), F.col("token1").alias("_t1"), F.col("lp").alias("_lp"),
        F.lit(True).alias("_rooted"),
    ), "id", "left")
    merged = stored.join(incoming, "id", "full_outer")
    known = F.col("_old").isNotNull()
    pointer = F.when(F.col("_new").isNull(), F.col("_old")).when(~known, F.col("_new")).otherwise(
        F.greatest(F.col("_old"), F.col("_new"))
    )
    return merged.where(known | F.col("_rooted").isNotNull()).select(
        "id",
        F.when(known, F.col("token0")).otherwise(F.col("_t0")).alias("token0"),
        F.when(known, F.col("token1")).otherwise(F.col("_t1")).alias("token1"),
        F.when(known, F.col("lp")).otherwise(F.col("_lp")).alias("lp"),
        pointer["id"].alias("sync_id"),
        pointer["created_at"].alias("sync_created_at"),
        pointer["created_lt"].alias("sync_created_lt"),
        F.when(known, F.col("inserted_at")).otherwise(stamp).alias("inserted_at"),
    )


def pool_reserve_history(pool_syncs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every sync of a registered pool, with the pool's tokens; raw amounts unscaled."""
    tokens = pairs.select(F.col("id").alias("pool"), "token0", "token1")
    return pool_syncs.join(tokens, "pool").select(
        "id",
        "pool",
        chain_time().alias("time"),
        "created_lt",
        "token0",
        "token1",
        "reserve0",
        "reserve1",
        "lp_supply",
    )


def pool_price_history(pool_syncs: DataFrame, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Implied price of each registered pool at every sync: whole token1 per whole token0.

    ``price = (reserve1 / 10^decimals1) / (reserve0 / 10^decimals0)``, as a double;
    null when a reserve is zero or a token's decimals are unknown.  Pools whose
    tokens have no metadata row are left out.
    """
    sides = pairs.select(F.col("id").alias("pool"), "token0", "token1")
    d0 = tokens.select(F.col("id").alias("token0"), F.col("decimals").alias("decimals0"))
    d1 = tokens.select(F.col("id").alias("token1"), F.col("decimals").alias("decimals1"))
    whole0 = F.col("reserve0").cast("double") / F.pow(F.lit(10.0), F.col("decimals0"))
    whole1 = F.col("reserve1").cast("double") / F.pow(F.lit(10.0), F.col("decimals1"))
    return (
        pool_syncs.join(sides, "pool")
        .join(d0, "token0")
        .join(d1, "token1")
        .select(
            "id",
            "pool",
            chain_time().alias("time"),
            "created_lt",
            "token0",
            "token1",
            F.try_divide(whole1, F.when(whole0 != 0, whole0)).alias("price"),
        )
    )
