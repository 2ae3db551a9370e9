"""Runnable jobs: each takes a session and the folder holding the raw inputs.

Every function reads the raw Parquet inputs of one folder
(``feed_records``, ``decode_results``, ``token_metadata``,
``pool_root_results``, ``board_snapshots``) and returns a DataFrame; jobs
that store tables write them under a fresh folder of the session's shared
root (``spark.checkpoint.dir``) and return what they stored.  Instants are
epoch seconds; the defaults are example instants inside the sample span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dexlens.config import REFRESH_PERIOD, MartParams
from dexlens.operators import addresses, arbitrage, correlation
from dexlens.operators import decode as D
from dexlens.operators import ingest as I
from dexlens.operators import liquidity
from dexlens.operators import markets as Q
from dexlens.operators import pools as P
from dexlens.operators import profits
from dexlens.operators import reports as R
from dexlens.operators import sandwiches
from dexlens.operators import tokens as K
from dexlens.operators import trader_sketches
from dexlens.operators import trades as T
from dexlens.operators import tvl as V
from dexlens.operators import wallets as W
from dexlens.operators.leaderboard import KEY, TOP_COLUMNS
from dexlens.plans import marts as M
from dexlens.plans.chain import Chain, CurrentChain, StoredChain
from dexlens.plans import decoder, indexer, pool_tracker, refresh
from dexlens.session import fresh_folder, shared_root
from dexlens.sources import queues
from dexlens.sources.raw import RawTables
from dexlens.sources.store import TableStore, few
from dexlens import schemas

AS_OF = 1710244800  # 2024-03-12 12:00 UTC
START = 1709856000  # 2024-03-08 00:00 UTC
PRICES_AS_OF = 1709251200  # 2024-03-01 00:00 UTC
GRID_FIRST = 1709337600  # 2024-03-02 00:00 UTC
GRID_LAST = 1710460800  # 2024-03-15 00:00 UTC
FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 14)


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.load(spark, folder)


def _chain(spark, folder, params=MartParams(), **options) -> Chain:
    return Chain(_raw(spark, folder), params, **options)


def _drop_key(df: DataFrame) -> DataFrame:
    return df.drop(*KEY)


# -- feed and messages --------------------------------------------------------
def message_feed_scan(spark, folder):
    return I.message_feed_scan(_raw(spark, folder).feed_records)


def messages_since(spark, folder, start: int = START):
    return I.messages_since(message_feed_scan(spark, folder), start)


def normalize_messages(spark, folder):
    return _chain(spark, folder).normalized


def route_external_messages(spark, folder):
    return I.route_external_messages(_chain(spark, folder).normalized)


def ingest_lag(spark, folder, observation: Observation | None = None):
    """Lag per valid delivery.  The overall maximum and average lag are observed
    while the result is computed: into ``observation`` when one is given (read
    them with ``observation.get``), else as metrics named ``ingest_lag``."""
    lags = I.ingest_lag(_chain(spark, folder).normalized)
    return lags.observe(observation or "ingest_lag", *I.lag_summary(lags))


def ingest_lag_quantiles(spark, folder):
    chain = _chain(spark, folder)
    lags = chain.normalized.select("arrived_at", I.lag_seconds().alias("lag_seconds"))
    return R.ingest_lag_quantiles(lags)


def duplicate_delivery_report(spark, folder):
    return I.duplicate_delivery_report(_chain(spark, folder).normalized)


# -- decoder ------------------------------------------------------------------
def attach_decodes(spark, folder):
    return _chain(spark, folder).attached


def classify_decodes(spark, folder):
    return _chain(spark, folder).classified.select("id", "created_at", "outcome")


def decode_outcome_summary(spark, folder):
    return D.decode_outcome_summary(_chain(spark, folder).classified)


def decoded_events(spark, folder):
    return D.events_table(_chain(spark, folder).events)


def exchange_events(spark, folder):
    return _chain(spark, folder).swaps


def sync_events(spark, folder):
    return _chain(spark, folder).syncs


def rejected_records(spark, folder):
    return _chain(spark, folder, materialize=True).rejected


# -- tokens ---------------------------------------------------------------------
def unknown_tokens(spark, folder):
    chain = _chain(spark, folder)
    return K.unknown_tokens(chain.swaps, chain.raw.token_metadata)


def enrich_tokens(spark, folder):
    return _chain(spark, folder).tokens


def token_metadata_drift(spark, folder):
    return K.token_metadata_drift(_raw(spark, folder).token_metadata)


# -- pools ----------------------------------------------------------------------
def pool_roots(spark, folder):
    return P.pool_roots(_raw(spark, folder).pool_root_results)


def sync_pools(spark, folder):
    return _chain(spark, folder).pool_syncs


def latest_sync(spark, folder):
    return _chain(spark, folder).latest_syncs


def unknown_pools(spark, folder):
    chain = _chain(spark, folder)
    return P.unknown_pools(chain.pool_syncs, chain.roots)


def register_pools(spark, folder):
    return _chain(spark, folder).pairs


def pool_reserve_history(spark, folder):
    chain = _chain(spark, folder)
    return P.pool_reserve_history(chain.pool_syncs, chain.pairs)


def pool_price_history(spark, folder):
    """Each registered pool's implied price (token1 per token0, whole units) at every sync."""
    chain = _chain(spark, folder, materialize=True)
    return P.pool_price_history(chain.pool_syncs, chain.pairs, chain.tokens)


def pool_state_upsert(spark, folder, cut: int = START):
    """Pools registered from syncs before ``cut`` merged with the syncs from ``cut`` on."""
    chain = _chain(spark, folder)
    before = F.coalesce(F.col("created_at") < F.lit(cut), F.lit(True))
    old = P.register_pools(P.latest_sync(chain.pool_syncs.where(before)), chain.roots)
    new_latest = P.latest_sync(chain.pool_syncs.where(~before)).select(
        "pool", "sync_id", "created_at", "created_lt"
    )
    return P.pool_state_upsert(old, new_latest, chain.roots)


# -- leaderboard ----------------------------------------------------------------
def _board(spark, folder, as_of, params=MartParams()):
    return M.leaderboard(M.window_chain(_raw(spark, folder), as_of, params), as_of)


def trades_window(spark, folder, as_of: int = AS_OF):
    chain = M.window_chain(_raw(spark, folder), as_of)
    return _drop_key(T.trades_window(chain.swaps, as_of, chain.params))


def direct_trades(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).direct)


def direct_volume(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).direct_volume)


def last_trades(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).last_trades)


def recent_vwap(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).vwap)


def significant_prices(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).significant)


def indirect_trades(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).indirect)


def native_trades(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).native)


def market_volume(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).market_volume)


def volume_rank(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).ranked)


def token_prices(spark, folder, as_of: int = AS_OF):
    return _board(spark, folder, as_of).prices.select("token", "price")


def listed_tokens(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).listed)


def token_swaps(spark, folder, as_of: int = AS_OF):
    return _board(spark, folder, as_of).token_swaps.select("token", "id", "swap_src_owner")


def active_traders(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).active())


def approx_active_traders(spark, folder, as_of: int = AS_OF):
    return _drop_key(_board(spark, folder, as_of).active(approximate=True))


def top_tokens(spark, folder, as_of: int = AS_OF):
    return _board(spark, folder, as_of).top.select(*TOP_COLUMNS)


def top_tokens_as_seen(spark, folder, as_of: int = AS_OF):
    """The leaderboard from only what had arrived on the feed (and from the lookups) by ``as_of``."""
    raw = _raw(spark, folder).arrived_by(as_of)
    return M.top_tokens(M.window_chain(raw, as_of), as_of)


def trader_volume_24h(spark, folder, as_of: int = AS_OF):
    from dexlens.operators.leaderboard import trader_volume

    return _drop_key(trader_volume(_board(spark, folder, as_of).native))


def top_tokens_grid(spark, folder, first: int = GRID_FIRST, last: int = GRID_LAST, step: int = REFRESH_PERIOD):
    return M.top_tokens_grid(_chain(spark, folder, materialize=True), first, last, step)


# -- analyst views and TVL ------------------------------------------------------
def dex_swaps(spark, folder):
    chain = _chain(spark, folder)
    return R.dex_swaps(chain.swaps, chain.tokens)


def dex_reserves(spark, folder, as_of: int = AS_OF):
    chain = _chain(spark, folder, created_until=as_of, materialize=True)
    return M.reserves_at(chain, as_of).drop(V.AT)


def latest_prices(spark, folder, as_of: int = PRICES_AS_OF):
    return V.latest_prices(_raw(spark, folder).board_snapshots, as_of)


def native_tvl(spark, folder, as_of: int = AS_OF):
    chain = _chain(spark, folder, created_until=as_of, materialize=True)
    return V.native_tvl(M.reserves_at(chain, as_of), chain.params).drop(V.AT)


def pool_token_tvl(spark, folder, as_of: int = AS_OF):
    chain = _chain(spark, folder, created_until=as_of, materialize=True)
    return V.collapse(V.native_tvl(M.reserves_at(chain, as_of), chain.params)).drop(V.AT)


def _priced_board(chain: Chain, as_of: int) -> DataFrame:
    """The board at ``as_of``: earlier snapshots plus the leaderboard built at ``as_of``."""
    top = M.top_tokens(chain, as_of)
    return M.board_with(chain.raw.board_snapshots, top)


def non_native_tvl(spark, folder, as_of: int = AS_OF):
    chain = _chain(spark, folder, created_until=as_of, materialize=True)
    prices = V.at_literal(V.latest_prices(_priced_board(chain, as_of), as_of), as_of)
    return V.non_native_tvl(M.reserves_at(chain, as_of), prices, chain.params).drop(V.AT)


def tvl_current(spark, folder, as_of: int = AS_OF):
    chain = _chain(spark, folder, created_until=as_of, materialize=True)
    return M.tvl_at(chain, _priced_board(chain, as_of), as_of).drop(V.AT)


# -- reports ----------------------------------------------------------------------
def pool_swap_activity(spark, folder):
    return R.pool_swap_activity(_chain(spark, folder).swaps_with_pool)


def token_daily_volume(spark, folder):
    return R.token_daily_volume(_chain(spark, folder).swaps)


def beneficiary_fee_totals(spark, folder):
    return R.beneficiary_fee_totals(_chain(spark, folder).swaps)


def late_swaps_per_build(spark, folder, first: int = GRID_FIRST, last: int = GRID_LAST, step: int = REFRESH_PERIOD):
    chain = _chain(spark, folder)
    grid = R.build_grid(spark, first, last, step)
    return R.late_swaps_per_build(chain.swaps_with_pool, grid, first, last, step, chain.params)


def trader_pool_flows(spark, folder):
    return W.trader_pool_flows(_chain(spark, folder).swaps_with_pool)


def trader_profit(spark, folder, as_of: int = AS_OF):
    chain = _chain(spark, folder, created_until=as_of, materialize=True)
    board = _priced_board(chain, as_of).where(F.col("build_time") <= F.timestamp_seconds(F.lit(as_of)))
    return W.trader_profit(chain.swaps, chain.tokens, board, chain.params)


def token_candles(spark, folder):
    chain = _chain(spark, folder, materialize=True)
    return Q.token_candles(chain.swaps_with_pool, chain.tokens, chain.params)


def swap_fill_rates(spark, folder):
    chain = _chain(spark, folder, materialize=True)
    return Q.swap_fill_rates(chain.swaps_with_pool, chain.pool_syncs, chain.pairs)


def pool_fee_yield(spark, folder):
    chain = _chain(spark, folder, materialize=True)
    return Q.pool_fee_yield(chain.swaps_with_pool, chain.pool_syncs, chain.pairs)


def token_route_prices(spark, folder):
    chain = _chain(spark, folder, materialize=True)
    return Q.token_route_prices(chain.pairs, chain.pool_syncs, chain.params)


# -- jobs that store tables -------------------------------------------------------
def _store(spark, name: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, name))


def _index(raw: RawTables, store: TableStore) -> RawTables:
    indexer.index_batch(raw.feed_records, store, 0)
    return raw


def _decode(raw: RawTables, store: TableStore) -> RawTables:
    requests = D.decode_requests(indexer.messages_table(store))
    decoder.decode_batch(requests, raw.decode_results, raw.token_metadata, store, 0)
    return raw


def _track(raw: RawTables, store: TableStore) -> DataFrame:
    pool_syncs = P.sync_pools(store.read("sync_event", schemas.SYNC_EVENT), indexer.messages_table(store))
    return pool_tracker.track_batch(pool_syncs, P.pool_roots(raw.pool_root_results), store, 0)


def index_messages(spark, folder):
    """Store the messages table (first arrival per id) with rejects and the decode
    queue, and return the stored messages."""
    store = _store(spark, "index_messages")
    _index(_raw(spark, folder), store)
    return indexer.messages_table(store)


def insert_if_absent(spark, folder, cut: int = START):
    """Index the records that arrived before ``cut``, then insert the later ones;
    returns the rows the second insert added."""
    store = _store(spark, "insert_if_absent")
    feed = _raw(spark, folder).feed_records
    at = F.timestamp_seconds(F.lit(cut))
    indexer.index_batch(feed.where(F.col("arrived_at") < at), store, 0)
    indexer.index_batch(feed.where(F.col("arrived_at") >= at), store, 1)
    return store.of_batch("messages", schemas.MESSAGES, 1)


def decode_events(spark, folder):
    """Index the feed, decode every request into the stored tables; returns rows per table."""
    store = _store(spark, "decode_events")
    _decode(_index(_raw(spark, folder), store), store)
    return decoder.summary(store, 0)


def token_info_view(spark, folder):
    """The stored token dimension read with its schema and exposed as view ``token_info``."""
    store = _store(spark, "token_info_view")
    _decode(_index(_raw(spark, folder), store), store)
    store.read("tokens_info", schemas.TOKENS_INFO).createOrReplaceTempView("token_info")
    return spark.table("token_info")


def track_pool_state(spark, folder):
    """Index, decode, then register pools from the stored syncs as a new dex_pair version."""
    store = _store(spark, "track_pool_state")
    return _track(_decode(_index(_raw(spark, folder), store), store), store)


def decode_queue_roundtrip(spark, folder):
    """Write the decode requests as JSON text records and read them back."""
    path = fresh_folder(spark, "decode_queue")
    requests = I.route_external_messages(_chain(spark, folder).normalized)
    queues.write_records(queues.request_json(requests), path)
    return queues.parse_requests(queues.read_records(spark, path))


def message_feed_publish(spark, folder):
    """Publish every scanned message as a keyless envelope record; returns the records read back."""
    path = fresh_folder(spark, "message_feed")
    queues.write_records(queues.envelope_json(message_feed_scan(spark, folder)), path)
    return queues.read_records(spark, path).withColumnRenamed("value", "payload")


def _seeded(spark, folder, name):
    store = _store(spark, name)
    raw = _raw(spark, folder)
    refresh.seed_board(store, raw.board_snapshots)
    return store, raw


def top_tokens_snapshot(spark, folder, as_of: int = AS_OF):
    """Append the leaderboard at ``as_of`` to a board seeded with the earlier snapshots."""
    store, raw = _seeded(spark, folder, "top_tokens_snapshot")
    refresh.append_top_tokens(store, M.window_chain(raw, as_of), as_of)
    return refresh.board(store)


def tvl_history_snapshot(spark, folder, as_of: int = AS_OF):
    """Append the leaderboard, then TVL at ``as_of``; returns the TVL rows appended."""
    store, raw = _seeded(spark, folder, "tvl_history_snapshot")
    chain = Chain(raw, created_until=as_of, materialize=True)
    refresh.append_top_tokens(store, chain, as_of)
    return refresh.append_tvl(store, chain, as_of)


def refresh_marts(spark, folder, as_of: int = AS_OF):
    """One scheduled refresh at ``as_of``; returns rows appended per mart."""
    store, raw = _seeded(spark, folder, "refresh_marts")
    return refresh.refresh(store, Chain(raw, created_until=as_of, materialize=True), as_of)


def top_tokens_backfill(spark, folder, first: int = GRID_FIRST, last: int = GRID_LAST, step: int = REFRESH_PERIOD):
    """The leaderboard at every 20-minute build time of the span, stored one snapshot each."""
    store = _store(spark, "top_tokens_backfill")
    return refresh.backfill_top_tokens(store, _chain(spark, folder, materialize=True), first, last, step)


def tvl_history_backfill(spark, folder, first: int = GRID_FIRST, last: int = GRID_LAST, step: int = REFRESH_PERIOD):
    """TVL history at every 20-minute build time, each priced by the board as it stood."""
    store, raw = _seeded(spark, folder, "tvl_history_backfill")
    return refresh.backfill_tvl(store, Chain(raw, materialize=True), first, last, step)


def refresh_from_tables(spark, folder, tables_root: str, as_of: int = AS_OF):
    """The scheduled refresh as it runs in production: the leaderboard and TVL at
    ``as_of`` from the fact tables stored under ``tables_root`` by the indexer and
    decoder (read pruned to the window's days), appended to the marts there.
    TVL reads the tracked pools and the syncs they point at, or for an ``as_of`` in
    the past all syncs up to it.  ``folder`` provides the earlier board snapshots and
    the token-roots lookup."""
    store = TableStore(spark, tables_root)
    raw = _raw(spark, folder)
    if store.read_snapshots(refresh.BOARD, schemas.BOARD).limit(1).count() == 0:
        refresh.seed_board(store, raw.board_snapshots)
    top, tvl = (rows.count() for rows in _refresh_stored(store, raw, as_of))
    return spark.createDataFrame(
        [(refresh.BOARD, as_of, top), (refresh.TVL, as_of, tvl)], "mart string, epoch long, rows long"
    ).select("mart", F.timestamp_seconds("epoch").alias("build_time"), "rows")


def _refresh_stored(store: TableStore, raw: RawTables, as_of: int) -> tuple[DataFrame, DataFrame]:
    """Appends the leaderboard and then TVL at ``as_of`` from the stored tables; returns the rows of each."""
    window = StoredChain(store, raw, created_after=as_of - MartParams().lookback, created_until=as_of)
    top = refresh.append_top_tokens(store, window, as_of)
    state = CurrentChain if CurrentChain.holds_at(store, as_of) else StoredChain
    return top, refresh.append_tvl(store, state(store, raw, created_until=as_of), as_of)


def tvl_refresh_stored(spark, folder, as_of: int = AS_OF):
    """The TVL rows a live refresh appends at ``as_of``, from tables that hold what had arrived by then."""
    store = _store(spark, "tvl_refresh_stored")
    raw = _raw(spark, folder).arrived_by(as_of)
    refresh.seed_board(store, raw.board_snapshots)
    _track(_decode(_index(raw, store), store), store)
    return _refresh_stored(store, raw, as_of)[1]


def realized_profit_fifo(spark, folder):
    """Profit of every wallet and token, with what was sold matched to the oldest purchases."""
    return profits.realized_profit_fifo(_chain(spark, folder, materialize=True).swaps_with_pool)


def sandwich_trades(spark, folder, span: int = 60):
    """Swaps that another wallet surrounded within ``span`` seconds."""
    return sandwiches.sandwich_trades(_chain(spark, folder, materialize=True).swaps_with_pool, span)


def trader_sessions(spark, folder, gap: int = 1800):
    """Bursts of trading per wallet, ended by more than ``gap`` seconds without a swap."""
    return W.trader_sessions(_chain(spark, folder, materialize=True).swaps_with_pool, gap)


def liquidity_positions(spark, folder):
    """What each provider has put into and taken out of each pool."""
    return liquidity.liquidity_positions(_chain(spark, folder).liquidity_with_pool)


def pool_reconciliation(spark, folder):
    """How much of each pool's balance change between two syncs the stored events leave unexplained."""
    chain = _chain(spark, folder, materialize=True)
    return liquidity.pool_reconciliation(few(chain.pairs), chain.pool_syncs, chain.swaps_with_pool, chain.liquidity_with_pool)


def address_activity(spark, folder):
    """Messages, native value, counterparties and first and last activity of every address."""
    return addresses.address_activity(_chain(spark, folder).messages)


def arbitrage_cycles(spark, folder, fee: float = 0.003, min_gain: float = 1.0):
    """Round trips through two or three pools that return more than ``min_gain`` times what was put in."""
    chain = _chain(spark, folder, materialize=True)
    offers = arbitrage.pool_offers(chain.pairs, chain.pool_syncs, fee).checkpoint()
    return arbitrage.arbitrage_cycles(offers, min_gain)


def distinct_traders_any_range(spark, folder, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY):
    """Distinct traders of every token over every range of days, from stored daily sketches."""
    path = f"{fresh_folder(spark, 'distinct_traders_any_range')}/trader_sketches"
    trader_sketches.store_sketches(trader_sketches.daily_sketches(_chain(spark, folder).swaps), path)
    return trader_sketches.traders_of_all_ranges(trader_sketches.stored_sketches(spark, path, first, last), first, last)


def address_influence(spark, folder):
    """Importance of every address in the flow of native value."""
    shared_root(spark)
    return addresses.address_influence(_chain(spark, folder).messages)


def board_revisions(spark, folder, first: int = GRID_FIRST, last: int = GRID_LAST, step: int = REFRESH_PERIOD):
    """Every leaderboard snapshot as users saw it live, beside what complete data gives."""
    return M.board_revisions(_chain(spark, folder, materialize=True), first, last, step)


def token_return_correlation(spark, folder, first: int = PRICES_AS_OF, last: int = GRID_LAST):
    """Correlation of hourly returns for every pair of tokens, over the hours from ``first`` to before ``last``."""
    return correlation.return_correlation(token_candles(spark, folder), first, last)
