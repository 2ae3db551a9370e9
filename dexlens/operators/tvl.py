"""Total value locked per pool and token, in native units.

Rows carry ``at``, the instant the state is evaluated at, so one plan can
value a single refresh or every step of a backfill.

* Pools with the native coin on a side value **both** tokens at the native
  reserve, unrounded (``native_tvl``), collapsed by ``max`` (``pool_token_tvl``).
* Other pools value each side at its token's latest board price, rounded half
  to even on the double (``non_native_tvl``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.functions.times import chain_time

AT = "at"
# A row that holds at many instants has the first second at which it does, and the first at which it no longer does (null: none).
SPAN = ["_from", "_until"]
RESERVE_COLUMNS = [
    "id",
    "update_time",
    "reserve0",
    "reserve1",
    "token0_decimals",
    "token1_decimals",
    "token0_symbol",
    "token1_symbol",
    "token0",
    "token1",
]


def dex_reserves(pairs: DataFrame, pool_syncs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each registered pool's current reserves with both tokens' symbols and decimals.

    Pairs and tokens are dimensions (one row per pool / token; pairs optionally
    with an instant ``at`` or a ``SPAN`` of them); a pool missing either token's
    row drops out of the inner joins.
    """
    keyed = [c for c in [AT, *SPAN] if c in pairs.columns]
    syncs = pool_syncs.select(F.col("id").alias("sync_id"), "created_at", "reserve0", "reserve1")

    def side(i):
        return tokens.select(
            F.col("id").alias(f"token{i}"),
            F.col("decimals").alias(f"token{i}_decimals"),
            F.col("symbol").alias(f"token{i}_symbol"),
        )

    return (
        pairs.select(*keyed, "id", "token0", "token1", "sync_id")
        .join(syncs, "sync_id")
        .join(side(0), "token0")
        .join(side(1), "token1")
        .select(*keyed, "id", chain_time().alias("update_time"), *RESERVE_COLUMNS[2:])
    )


def latest_prices(board: DataFrame, as_of: int | None = None) -> DataFrame:
    """Per address, every board row at its greatest build time (ties kept)."""
    rows = board if as_of is None else board.where(F.col("build_time") <= F.timestamp_seconds(F.lit(as_of)))
    w = Window.partitionBy("address").orderBy(F.col("build_time").desc())
    return rows.select("address", "build_time", "price", F.rank().over(w).alias("_r")).where("_r = 1").drop("_r")


def native_tvl(reserves: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Both tokens of a native pool at the native reserve in whole native units (doubles)."""
    native = F.lit(params.native)
    v = F.col("reserve0").cast("double") / F.pow(F.lit(10.0), F.col("token0_decimals"))
    w = F.col("reserve1").cast("double") / F.pow(F.lit(10.0), F.col("token1_decimals"))
    first = F.coalesce(F.col("token0") == native, F.lit(False))
    second = F.coalesce(F.col("token1") == native, F.lit(False))

    def row(cond, token, value):
        return F.when(cond, F.struct(F.col(token).alias("token"), value.alias("tvl_native")))

    rows = F.array(row(first, "token0", v), row(first, "token1", v), row(second, "token0", w), row(second, "token1", w))
    return reserves.where(first | second).select(
        AT, "id", F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("_r")
    ).select(AT, "id", "_r.token", "_r.tvl_native")


def non_native_tvl(reserves: DataFrame, prices: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    """Each side of a pool without the native coin at its token's latest price, half to even."""
    native = F.lit(params.native)
    sides = F.array(
        F.struct(F.col("token0").alias("token"), F.col("reserve0").alias("reserve"), F.col("token0_decimals").alias("decimals")),
        F.struct(F.col("token1").alias("token"), F.col("reserve1").alias("reserve"), F.col("token1_decimals").alias("decimals")),
    )
    per_side = reserves.where((F.col("token0") != native) & (F.col("token1") != native)).select(
        AT, "id", F.explode(sides).alias("_s")
    ).select(AT, "id", "_s.*")
    priced = per_side.join(
        prices.select(AT, F.col("address").alias("token"), "price"), [AT, "token"], "left"
    )
    value = F.bround(F.col("reserve").cast("double") * F.col("price") / F.pow(F.lit(10.0), F.col("decimals")), 0)
    return priced.select(AT, "id", "token", value.alias("tvl_native"))


def collapse(rows: DataFrame) -> DataFrame:
    """One value per (pool, token): the largest non-null one."""
    return rows.groupBy(AT, "id", "token").agg(F.max("tvl_native").alias("tvl_native"))


def tvl_current(reserves: DataFrame, prices: DataFrame, params: MartParams = MartParams()) -> DataFrame:
    return collapse(non_native_tvl(reserves, prices, params)).unionByName(collapse(native_tvl(reserves, params)))


def tvl_history_rows(tvl: DataFrame) -> DataFrame:
    """Stored form: whole native units, half away from zero; null beyond 38 digits."""
    return tvl.select(
        F.col(AT).alias("build_time"),
        F.col("id").alias("pool"),
        "token",
        F.col("tvl_native").try_cast("decimal(38,0)").alias("reserve"),
    )


def at_literal(df: DataFrame, as_of: int) -> DataFrame:
    return df.withColumn(AT, F.timestamp_seconds(F.lit(as_of)))


# -- as-of state on a grid of instants -------------------------------------
def _grid_ceil(col: str, first: int, step: int) -> str:
    """Smallest grid instant >= col (grid ``first + k*step``, clipped at ``first``)."""
    return f"{first} + ((greatest({col}, {first}) - {first} + {step - 1}) div {step}) * {step}"


def at_instants(df: DataFrame, first: int, last: int, step: int) -> DataFrame:
    """Each row once per grid instant ``at`` of its ``SPAN``.

    Spark takes the result for as small as ``df``, and would send it to every task of a join.  So joins come
    before this where they can, and the others are merges.
    """
    start_col, end_col = SPAN
    lo = _grid_ceil(start_col, first, step)
    hi = f"least(coalesce({end_col} - 1, {last}), {last})"
    seq = f"if({lo} <= {hi}, sequence({lo}, {first} + (({hi} - {first}) div {step}) * {step}, {step}), array())"
    return df.where(F.col(start_col) <= last).select("*", F.explode(F.expr(seq)).alias("_t")).withColumn(
        AT, F.timestamp_seconds("_t")
    ).drop("_t", *SPAN)


def latest_sync_spans(pool_syncs: DataFrame, first: int, last: int, step: int) -> DataFrame:
    """(pool, sync_id) with the ``SPAN`` of grid instants at which the sync is the pool's latest.

    Syncs are first reduced to the latest per (pool, grid step) with a
    map-side-combined aggregate, so a hot pool never sorts whole in one task;
    the remaining window runs over at most one row per pool and step.
    """
    step_of = F.expr(_grid_ceil("created_at", first, step))
    order = F.struct("created_at", "created_lt", "id")
    per_step = (
        pool_syncs.where(F.col("created_at").isNotNull() & (F.col("created_at") <= last))
        .groupBy("pool", step_of.alias("_step"))
        .agg(F.max(order).alias("_s"))
    )
    w = Window.partitionBy("pool").orderBy("_step")
    return per_step.select(
        "pool",
        F.col("_s.id").alias("sync_id"),
        F.col("_step").alias("_from"),
        F.lead("_step").over(w).alias("_until"),
    )


def known_since(df: DataFrame, key: str, since_col: str) -> DataFrame:
    """(key, since) with the key's first appearance."""
    return df.where(F.col(since_col).isNotNull()).groupBy(key).agg(F.min(since_col).alias("since"))


def latest_prices_grid(board: DataFrame, first: int, last: int, step: int) -> DataFrame:
    """(at, address, build_time, price): board rows at the address's greatest build time <= at."""
    # a row applies from the first whole second at or after its build time
    ceil_s = F.expr("(unix_micros(build_time) + 999999) div 1000000")
    times = board.select("address", ceil_s.alias("_bt"), "build_time").distinct()
    w = Window.partitionBy("address").orderBy("_bt", "build_time")
    spans = times.select("address", "build_time", F.col("_bt").alias("_from"), F.lead("_bt").over(w).alias("_until"))
    priced = spans.join(board.select("address", "build_time", "price"), ["address", "build_time"])
    return at_instants(priced, first, last, step).select("address", "build_time", AT, "price").hint("merge")
