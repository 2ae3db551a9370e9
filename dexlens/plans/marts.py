"""The two marts at an instant, and over a grid of instants.

A refresh at ``as_of`` needs only messages created in ``(as_of - lookback,
as_of]`` for the leaderboard and those created up to ``as_of`` for TVL, so
each builds a ``Chain`` restricted to that range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.config import MartParams
from dexlens.operators import tokens as K
from dexlens.operators import trades as T
from dexlens.operators import tvl as V
from dexlens.operators.leaderboard import TOP_COLUMNS, GridLeaderboard, Leaderboard, LiveGridLeaderboard
from dexlens.plans.chain import Chain
from dexlens.sources.raw import RawTables


def window_chain(raw: RawTables, as_of: int, params: MartParams = MartParams(), materialize: bool = True) -> Chain:
    """The chain state a leaderboard at ``as_of`` reads: its window's messages only."""
    return Chain(raw, params, created_after=as_of - params.lookback, created_until=as_of, materialize=materialize)


def leaderboard(chain: Chain, as_of: int) -> Leaderboard:
    trades = T.trades_window(chain.swaps, as_of, chain.params)
    return Leaderboard(trades, chain.tokens, chain.params)


def top_tokens(chain: Chain, as_of: int) -> DataFrame:
    return leaderboard(chain, as_of).top.select(*TOP_COLUMNS)


def board_with(board: DataFrame, top: DataFrame) -> DataFrame:
    """The board table with new snapshot rows appended."""
    return board.select(*TOP_COLUMNS).unionByName(top.select(*TOP_COLUMNS))


def reserves_at(chain: Chain, as_of: int) -> DataFrame:
    """dex_reserves over a chain restricted to ``created_at <= as_of``, keyed by ``at``."""
    pairs = V.at_literal(chain.pairs, as_of)
    return V.dex_reserves(pairs, chain.pool_syncs, chain.tokens)


def tvl_at(chain: Chain, board: DataFrame, as_of: int) -> DataFrame:
    """tvl_current at ``as_of``, priced with the latest board rows at or before it."""
    prices = V.at_literal(V.latest_prices(board, as_of), as_of)
    return V.tvl_current(reserves_at(chain, as_of), prices, chain.params)


# -- grids ------------------------------------------------------------------
def top_tokens_grid(chain: Chain, first: int, last: int, step: int) -> DataFrame:
    """The leaderboard at every grid instant, in one plan keyed by build_time."""
    return GridLeaderboard(chain.swaps, chain.tokens, first, last, step, chain.params).top.select(*TOP_COLUMNS)


def live_top_tokens_grid(chain: Chain, first: int, last: int, step: int) -> DataFrame:
    """The leaderboard at every grid instant from only what had arrived on the feed and from the lookups by then."""
    answered = chain.raw.decode_results.groupBy("id").agg(F.min("fetched_at").alias("_answered"))
    arrived = chain.merged_senders.select("id", "arrived_at")
    swaps = chain.swaps.join(arrived, "id").join(answered, "id").withColumn("known_at", F.greatest("arrived_at", "_answered"))
    described = chain.raw.token_metadata.groupBy(F.col("address").alias("id")).agg(F.min("fetched_at").alias("known_at"))
    tokens = chain.tokens.join(described, "id")
    return _top_in_steps(LiveGridLeaderboard(swaps, tokens, first, last, step, chain.params))


def _top_in_steps(board: GridLeaderboard) -> DataFrame:
    """The board with its prices and volumes stored first: later steps read them many times, and plans stay short."""
    for step in ("vwap", "market_volume"):
        setattr(board, step, getattr(board, step).checkpoint())
    return board.top.select(*TOP_COLUMNS).checkpoint()


def board_revisions(chain: Chain, first: int, last: int, step: int) -> DataFrame:
    """Each token of each snapshot with what a live refresh published (``live_*``) and what complete data gives (``final_*``)."""
    values = {"price": "price", "volume": "market_volume", "rank": "market_volume_rank", "traders": "active_traders_24"}

    def side(board: DataFrame, name: str) -> DataFrame:
        return board.select("build_time", "address", *[F.col(column).alias(f"{name}_{short}") for short, column in values.items()])

    live = side(live_top_tokens_grid(chain, first, last, step), "live")
    final = _top_in_steps(GridLeaderboard(chain.swaps, chain.tokens, first, last, step, chain.params))
    return live.join(side(final, "final"), ["build_time", "address"], "full_outer")


def reserves_grid(chain: Chain, first: int, last: int, step: int) -> DataFrame:
    """dex_reserves as it stood at every grid instant.

    A pool is registered from its first sync on, points at its latest sync at
    the instant, and needs both tokens to have been traded by then.
    """
    latest = V.latest_sync_spans(chain.pool_syncs, first, last, step)
    pairs = latest.join(chain.roots, "pool").withColumnRenamed("pool", "id")
    known = V.known_since(K.swap_tokens(chain.swaps), "token", "created_at")
    for i in (0, 1):
        pairs = pairs.join(known.select(F.col("token").alias(f"token{i}"), F.col("since").alias(f"_since{i}")), f"token{i}")
    pairs = pairs.withColumn("_from", F.greatest("_from", "_since0", "_since1"))
    tokens = K.first_metadata(chain.raw.token_metadata).withColumnRenamed("address", "id")
    return V.at_instants(V.dex_reserves(pairs, chain.pool_syncs, tokens), first, last, step)


def tvl_grid(chain: Chain, board: DataFrame, first: int, last: int, step: int) -> DataFrame:
    prices = V.latest_prices_grid(board, first, last, step)
    return V.tvl_current(reserves_grid(chain, first, last, step), prices, chain.params)

